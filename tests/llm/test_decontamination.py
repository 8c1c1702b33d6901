import random
from itertools import chain, product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    preserves_extra_columns,
)
from tests.support import frame, records
from tickloom.llm.alignment import GAP, MATCH, MISMATCH, align
from tickloom.llm.decontamination import drop_contaminated, flag_contamination
from tickloom.llm.jobs import benchmark_leaks

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] + GAP, scores[row + 1, column] + GAP
        )
    return scores.max()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (
        alignment.score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[alignment.start : alignment.end])
    )


def test_flags_only_verbatim_and_edited_benchmark_copies(spark):
    rng = random.Random(0)
    item = generate_words(rng, 40)
    short_item = generate_words(rng, 20)
    stopwords = "of the and to in is it of a the to and".split()
    stopword_run = "it a is a in a of it to it and it the".split()

    def pad_with_noise(words, prefix_length=30):
        return " ".join(
            [*generate_words(rng, prefix_length), *words, *generate_words(rng, 30)]
        )

    paraphrase = [f"new{i}" if i % 4 == 1 else word for i, word in enumerate(item)]
    contaminated_cases = {
        1: (pad_with_noise(item), [(1, 1, 30, 70)]),
        2: (pad_with_noise([f"{word.upper()}!! |" for word in item]), [(1, 1, 30, 70)]),
        3: (
            pad_with_noise(
                item[:10] + ["three", "more", "words"] + item[10:25] + item[27:]
            ),
            [(1, 71 / 80, 30, 71)],
        ),
        4: (pad_with_noise(item[5:20]), [(1, 30 / 80, 30, 45)]),
        5: (
            pad_with_noise(short_item + item + short_item),
            [(1, 1, 50, 90), (2, 1, 30, 50)],
        ),
        6: (
            pad_with_noise(short_item, prefix_length=300_000),
            [(2, 1, 300_000, 300_020)],
        ),
        7: (pad_with_noise(stopwords), [(3, 1, 30, 42)]),
        8: (pad_with_noise(stopword_run), [(7, 26 / 80, 30, 43)]),
        9: (pad_with_noise("Who painted Guernica in 1937?".split()), [(4, 1, 30, 35)]),
        10: (
            pad_with_noise(["two", "words", "and", "alone"]),
            [(8, 1, 30, 32), (9, 1, 33, 34)],
        ),
        None: (" ".join(short_item), [(2, 1, 0, 20)]),
        **{
            1000 + n: (pad_with_noise(paraphrase), [(1, 50 / 80, 30, 70)])
            for n in range(200)
        },
    }
    clean_texts = [
        pad_with_noise(item[:5]),
        pad_with_noise(rng.sample(item, 40)),
        "who painted Guernica back in 1937",
        " ".join(short_item[:6]),
    ]
    clean_texts += [
        " ".join(short_item[6:12]),
        *(pad_with_noise(rng.choices(stopwords, k=6)) for _ in range(300)),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in contaminated_cases.items()),
        *enumerate(clean_texts, 2000),
        *EDGE_CASE_DOCUMENTS,
    ]
    item_texts = {
        1: " ".join(item),
        2: " ".join(short_item),
        3: " ".join(stopwords),
        5: None,
        6: "",
        None: clean_texts[0],
    }
    item_texts[7] = " ".join(
        [*generate_words(rng, 14), *stopword_run, *clean_texts[-1].split()[:26:2]]
    )
    item_texts |= {4: "who painted guernica in 1937", 8: "Two words", 9: "alone"}
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [{"item_id": item_id, "text": text} for item_id, text in item_texts.items()]
        * 2,
    )

    actual = records(
        flag_contamination(
            documents(spark, rows + rows[:1], ["leaks", "text_hash", "item_id"]),
            items_df,
        )
    )
    assert len(actual) == len(rows) + 1 and preserves_extra_columns(
        actual, "text_hash", "item_id"
    )
    expected_leaks = dict(contaminated_cases.values())
    for row in actual:
        assert [tuple(leak.values()) for leak in row["leaks"]] == list(
            map(approx, expected_leaks.get(row["text"], []))
        )
        assert row["contaminated"] == (row["text"] in expected_leaks)


# Each edit maps (word, index, random number, new word) to the list of words that replaces the original word.
EDITS = {
    "random replacements": lambda word, index, roll, new_word: (
        [new_word] if roll < 0.25 else [word]
    ),
    "random edits": lambda word, index, roll, new_word: [
        [],
        [new_word],
        [word, new_word],
        *[[word]] * 7,
    ][int(10 * roll)],
    "every third replaced": lambda word, index, roll, new_word: (
        [new_word] if index % 3 == 2 else [word]
    ),
    "every second replaced": lambda word, index, roll, new_word: (
        [new_word] if index % 2 else [word]
    ),
    "every third deleted": lambda word, index, roll, new_word: (
        [] if index % 3 == 2 else [word]
    ),
    "one inserted after every second": lambda word, index, roll, new_word: (
        [word, new_word] if index % 2 else [word]
    ),
    "one inserted after each": lambda word, index, roll, new_word: [word, new_word],
}


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(2)
    vocabulary = generate_words(rng, 5000)

    def sample_zipf_words(count):
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 5001)], k=count)

    items = [sample_zipf_words(rng.randint(16, 70)) for _ in range(30)]
    docs = []
    for edit_name, item in product(EDITS, items):
        edited_parts = map(
            EDITS[edit_name],
            item,
            range(len(item)),
            [rng.random() for _ in item],
            sample_zipf_words(len(item)),
        )
        docs.append(
            (
                edit_name,
                [*sample_zipf_words(40), *chain(*edited_parts), *sample_zipf_words(40)],
            )
        )
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [
            {"item_id": item_id, "text": " ".join(item)}
            for item_id, item in enumerate(items)
        ],
    )
    flagged_df = flag_contamination(
        documents(
            spark, [(doc_id, " ".join(words)) for doc_id, (_, words) in enumerate(docs)]
        ),
        items_df,
    )
    actual = {
        (row["doc_id"], leak["item_id"])
        for row in records(flagged_df)
        for leak in row["leaks"]
    }

    expected_by_edit = {edit_name: set() for edit_name in EDITS}
    for (doc_id, (edit_name, words)), (item_id, item) in product(
        enumerate(docs), enumerate(items)
    ):
        if align(np.array(item), np.array(words)).score >= MATCH * min(
            len(item) / 2, 13
        ):
            expected_by_edit[edit_name].add((doc_id, item_id))
    assert actual == set().union(*expected_by_edit.values()) and all(
        expected_by_edit.values()
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, []))
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_DOCUMENTS),
    )
    assert flag_contamination(
        documents(spark, []),
        frame(spark, ITEMS_SCHEMA, [{"item_id": 1, "text": "a b " * 9}]),
    ).isEmpty()


def test_job_flags_only_documents_containing_benchmark_items(spark, data_root):
    docs, items = (
        pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in docs.to_pylist()
        for item in items.to_pylist()
        if item["text"].casefold() in doc["text"].casefold()
    }
    actual = records(benchmark_leaks(spark, str(data_root / "sf0.01")))
    assert len(actual) == docs.num_rows
    assert (
        {(row["doc_id"], leak["item_id"]) for row in actual for leak in row["leaks"]}
        == expected
        != set()
    )
