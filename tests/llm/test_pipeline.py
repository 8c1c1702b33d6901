import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, encode, keep_one_of_each_group, run
from tests.llm.corpus import to_sorted_tuples, documents, preserves_extra_columns
from tests.support import make_arrow_table, append_input_file, records
from tickloom.llm.pieces import decode_ids
from tickloom.workspace import get_shared_folder, stage


def generate_sentence(seed, num_words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ka ki ku na ni to mo re su".split(), k=3))
        for _ in range(num_words)
    )


@pytest.fixture
def data_dir(tmp_path):
    items = [{"item_id": 1, "text": generate_sentence(9, 20)}]
    append_input_file(
        tmp_path, "benchmark", make_arrow_table("item_id bigint, text string", items)
    )
    return tmp_path


def test_each_stage_applies_its_transform_and_preserves_columns(spark, data_dir):
    footer = generate_sentence(0, 12)
    long_text = generate_sentence(8, 50_000)
    rows = [
        (1, f"{generate_sentence(1)}\n{footer}"),
        (2, f"{generate_sentence(2)}\n{footer}"),
        (3, f"{generate_sentence(1)}\n{footer}"),
        (4, f"{generate_sentence(2)} kakaka"),
        (5, f"{generate_sentence(5)} {generate_sentence(9, 20)}"),
        *[(6, generate_sentence(6))] * 2,
        (None, generate_sentence(7)),
        (8, long_text),
        *enumerate([None, "", "12 34", "совсем другое письмо"], 10),
    ]
    conflicting_columns = [
        "score",
        "row",
        "removed_lines",
        "kept",
        "count",
        "contaminated",
        "leaks",
    ]
    docs = documents(spark, rows, conflicting_columns).withColumns(
        {
            "lang": F.when(F.col("doc_id") < 8, "aa"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    doc_ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, transform in STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(data_dir)))
        doc_ids_by_stage[name] = [
            row["doc_id"] for row in records(docs.select("doc_id"), "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 3, 4, 5, 6, 6, 8],
        "line_dedup": [None, 1, 2, 4, 5, 6, 6, 8],
        "near_dedup": [None, 1, 2, 5, 6, 8],
        "decontamination": [None, 1, 2, 6, 8],
        "sentencepiece": [None, 1, 2, 6, 8],
    }
    decoded = records(decode_ids(docs))
    expected = [
        rows[0],
        (2, generate_sentence(2)),
        (6, generate_sentence(6)),
        (None, generate_sentence(7)),
        (8, long_text),
    ]
    assert to_sorted_tuples(decoded, "doc_id", "text", "n_chars") == sorted(
        ((*row, len(row[1])) for row in expected), key=repr
    )
    assert preserves_extra_columns(decoded, *conflicting_columns)


def test_removes_near_duplicates_trimmed_by_line_dedup_and_deletes_intermediate_tables(
    spark, data_dir
):
    lines = [generate_sentence(seed, 30) for seed in range(100, 120)]
    texts = {
        1: lines,
        2: [*lines[:7], f"kakaka {lines[7]}", *lines[8:]],
        3: [lines[0], generate_sentence(3)],
        4: lines,
    }
    rows = [
        {"doc_id": doc_id, "text": "\n".join(text), "lang": "aa"}
        for doc_id, text in texts.items()
    ]
    append_input_file(
        data_dir,
        "documents",
        make_arrow_table("doc_id bigint, text string, lang string", rows),
    )
    shared_dir = Path(get_shared_folder(spark))
    before = set(shared_dir.glob("stage-*"))
    assert [row["doc_id"] for row in records(run(spark, str(data_dir)), "doc_id")] == [
        1,
        3,
    ]
    assert len(set(shared_dir.glob("stage-*")) - before) == 1

    unrelated_docs = documents(
        spark,
        [(1, generate_sentence(1)), (2, generate_sentence(2)), (3, None), (4, "")],
    )
    assert keep_one_of_each_group(spark, unrelated_docs, str(data_dir)).count() == 4


def test_fails_fast_when_tokenizer_model_is_missing(spark, data_dir, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        run(spark, str(data_dir))


def test_downstream_stages_preserve_null_and_empty_texts(spark, data_dir):
    docs = documents(
        spark, [(1, None), (2, ""), (3, generate_sentence(3))], ["n_tokens"]
    )
    for _, transform in STAGES[1:]:
        docs = stage(transform(spark, docs, str(data_dir)))
    assert [(row["token_ids"], row["n_tokens"]) for row in records(docs, "doc_id")][
        :2
    ] == [(None, 0), ([], 0)]


def test_encoding_flags_text_that_does_not_round_trip(spark, data_dir):
    # Synthetic input: the second text contains U+2581, which SentencePiece treats as a space.
    docs = documents(spark, [(1, "plain words"), (2, "low\u2581block")])
    encoded_df = encode(spark, docs, str(data_dir))
    assert to_sorted_tuples(records(encoded_df), "doc_id", "round_trip") == [
        (1, True),
        (2, False),
    ]
    assert "text" not in encoded_df.columns


def test_all_stages_handle_empty_input(spark, data_dir):
    append_input_file(
        data_dir,
        "documents",
        make_arrow_table("doc_id bigint, text string, lang string, n_chars bigint", []),
    )
    result = run(spark, str(data_dir))
    assert result.isEmpty() and "token_ids" in result.columns
