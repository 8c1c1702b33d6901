import random
from itertools import takewhile

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    documents,
    preserves_extra_columns,
    uses_python_udf,
)
from tests.support import make_arrow_table, append_input_file, frame, records
from tickloom.llm.jobs import deduplicated_lines
from tickloom.llm.line_dedup import MinRunSize, remove_repeated_lines
from tickloom.llm.suffix_array import build_suffix_array, find_longest_previous_matches


def common_prefix_length(first, second):
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


def test_suffix_array_and_longest_previous_matches_agree_with_brute_force(spark):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 14))] for _ in range(30)
    ]
    sequences += [[7] * 14, [7] * 3, list(range(10, 23)), [5, *range(10, 23), 5], [99]]
    suffixes = {
        100 * n + offset: symbols[offset:]
        for n, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    }
    rows = [
        {"position": pos, "remaining": len(suffix), "symbol": suffix[0]}
        for pos, suffix in suffixes.items()
    ]
    suffix_array = build_suffix_array(
        frame(spark, "position bigint, remaining int, symbol bigint", rows)
    )

    sorted_positions = [
        row["position"] for row in records(suffix_array.suffixes, "ranks", "position")
    ]
    assert sorted_positions == sorted(suffixes, key=lambda pos: (suffixes[pos], pos))
    expected = []
    for pos, suffix in suffixes.items():
        previous_matches = [
            (common_prefix_length(suffix, other), -start)
            for start, other in suffixes.items()
            if start < pos
        ]
        match_length, negated_start = max(previous_matches, default=(0, 0))
        expected += [(pos, match_length, -negated_start)] * bool(match_length)
    assert to_sorted_tuples(
        records(find_longest_previous_matches(suffix_array)),
        "position",
        "depth",
        "first",
    ) == sorted(expected, key=repr)


def reference_line_dedup(texts, min_run_size):
    seen_suffixes, results = [], []
    for text in texts:
        lines, removed_positions = text.split("\n"), set()
        for pos in range(len(lines)):
            length = max(
                (common_prefix_length(lines[pos:], suffix) for suffix in seen_suffixes),
                default=0,
            )
            if (
                length >= min_run_size.min_lines
                and sum(map(len, lines[pos : pos + length])) >= min_run_size.min_chars
            ):
                removed_positions.update(range(pos, pos + length))
            seen_suffixes.append(lines[pos:])
        results.append(
            (
                "\n".join(
                    line
                    for pos, line in enumerate(lines)
                    if pos not in removed_positions
                ),
                len(removed_positions),
            )
        )
    return results


MIN_RUN_SIZE = MinRunSize(min_lines=2, min_chars=9)
LONG_TEXT = "\n".join(f"line number {number}" for number in range(60_000))
CASES = [
    (
        (1000, "\n\nheader one\n\n \nheader two\nbody"),
        "\n\nheader one\n\n \nheader two\nbody",
    ),
    ((1001, "intro\n\n  header one\r\nheader two\n\nend\n"), "intro\n\nend\n"),
    (
        (1002, "header one\nsomething between\nheader two"),
        "header one\nsomething between\nheader two",
    ),
    ((1003, "header one"), "header one"),
    ((1004, "header two"), "header two"),
    ((None, "header one\nheader two\nno id"), "no id"),
    ((1005, "sent twice\nbut one document"), "sent twice\nbut one document"),
    ((1005, "sent twice\nbut one document"), "sent twice\nbut one document"),
    ((1006, f"{LONG_TEXT}\nheader one\nheader two"), LONG_TEXT),
    *(((2000 + number, "sent twice\nbut one document"), "") for number in range(300)),
    *((row, row[1]) for row in EDGE_CASE_DOCUMENTS),
]


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(1)
    return [
        "\n".join(rng.choices(["a", "bb", "cccc", "dddddddd"], k=rng.randrange(1, 12)))
        for _ in range(60)
    ]


@pytest.fixture(scope="module")
def cleaned(spark, random_texts):
    rows = [*enumerate(random_texts), *(row for row, _ in CASES)]
    result_df = remove_repeated_lines(
        documents(spark, rows[::-1], ["removed_lines", "text_hash", "runs"]),
        MIN_RUN_SIZE,
    )
    assert not uses_python_udf(result_df)
    return records(result_df, "doc_id")


def test_removes_only_later_duplicates_of_runs_meeting_min_size(cleaned, random_texts):
    actual = [
        (row["text"], row["removed_lines"])
        for row in cleaned
        if row["doc_id"] in range(1000)
    ]
    assert actual == reference_line_dedup(random_texts, MIN_RUN_SIZE)
    assert (
        0
        < sum(n_removed for _, n_removed in actual)
        < sum(text.count("\n") for text in random_texts)
    )


def test_handles_edge_case_rows_blank_lines_and_large_duplicate_group(cleaned):
    actual = [row for row in cleaned if row["doc_id"] not in range(1000)]
    assert to_sorted_tuples(actual, "doc_id", "text") == sorted(
        ((row[0], expected) for row, expected in CASES), key=repr
    )
    assert next(row for row in actual if row["doc_id"] == 1001)["removed_runs"] == [
        {"start": 1, "end": 3}
    ]
    assert preserves_extra_columns(actual, "text_hash", "runs")


def test_keeps_first_occurrence_of_short_lines_between_unique_lines(spark):
    middle_lines = [
        "Share this" if n % 3 == 0 else "Ad" if n in (1, 2) else f"middle {n}"
        for n in range(90)
    ]
    texts = [f"opening {n}\n{line}\nending {n}" for n, line in enumerate(middle_lines)]
    actual = records(
        remove_repeated_lines(documents(spark, enumerate(texts))), "doc_id"
    )
    expected = [
        f"opening {n}\nending {n}" if middle_lines[n] in middle_lines[:n] else text
        for n, text in enumerate(texts)
    ]
    assert [row["text"] for row in actual] == expected
    assert sum(row["removed_lines"] for row in actual) == 30


def test_job_reports_every_maximal_duplicate_run_with_its_source(
    spark, random_texts, tmp_path
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(random_texts)
    ]
    append_input_file(
        tmp_path, "documents", make_arrow_table("doc_id bigint, text string", rows)
    )
    actual = records(deduplicated_lines(spark, str(tmp_path)), "doc_id")
    assert [
        (row["text"], row["removed_lines"]) for row in actual
    ] == reference_line_dedup(random_texts, MinRunSize())

    lines_by_doc = [text.split("\n") for text in random_texts]
    seen_suffixes = []
    for lines, row in zip(lines_by_doc, actual):
        starts_by_end = {}
        for pos in range(len(lines)):
            if length := max(
                (common_prefix_length(lines[pos:], suffix) for suffix in seen_suffixes),
                default=0,
            ):
                starts_by_end.setdefault(pos + length, pos)
            seen_suffixes.append(lines[pos:])
        assert [(run["end"], run["start"]) for run in row["copies"]] == list(
            starts_by_end.items()
        )
        for start, end, source_id, source_line in map(dict.values, row["copies"]):
            assert (source_id, source_line) < (row["doc_id"], start) and lines_by_doc[
                source_id
            ][source_line:][: end - start] == lines[start:end]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
