"""Helpers for building small test corpora. All texts, URLs and archives in this directory are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

Document = tuple[int | None, str | None]

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (None, "a row that has no id at all"),
    (None, None),
    (9004, "one row that is delivered twice"),
    (9004, "one row that is delivered twice"),
    (9005, "the first text under a shared id"),
    (9005, "another text, under the same id"),
    (-(2**62), "Ünïcödé 😀 no break space and a \x00 byte\x0bor two\x1f"),
]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Document], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a documents DataFrame, adding ``odd.name``, ``_result`` and ``extra_columns``, all set to 'mine'."""
    df = frame(
        spark,
        "doc_id bigint, text string",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.withColumns(
        {name: F.lit("mine") for name in ("odd.name", "_result", *extra_columns)}
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], count: int
) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    indices = set(rng.sample(range(len(words)), count))
    return [
        f"x{rng.randrange(10**6)}" if i in indices else word
        for i, word in enumerate(words)
    ]


def to_sorted_tuples(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns as sorted tuples, for order-independent comparison."""
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)


def preserves_extra_columns(rows: Sequence[dict], *extra_columns: str) -> bool:
    return {
        row[name] for row in rows for name in ("odd.name", "_result", *extra_columns)
    } == {"mine"}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
