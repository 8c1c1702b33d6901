import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    documents,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import frame, records
from tickloom.llm import near_duplicates
from tickloom.llm.components import connected_components
from tickloom.llm.jobs import duplicate_groups
from tickloom.llm.minhash import (
    Shingles,
    SimilaritySettings,
    SimilarityVerifier,
    compute_signatures,
)
from tickloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickloom.llm.prefix_filter import get_prefix_shingles

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text):
    words = words_of(text, lower=True)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(rows, threshold_pct):
    sets, postings, root = (
        [get_shingles(text) for _, text in rows],
        defaultdict(list),
        {row[0]: row[0] for row in rows},
    )
    for index, (doc_id, _) in enumerate(rows):
        shingles = sets[index] if doc_id is not None else set()
        for other, overlap in Counter(
            other for shingle in shingles for other in postings[shingle]
        ).items():
            labels = root[doc_id], root[rows[other][0]]
            if labels[0] != labels[1] and 100 * overlap >= threshold_pct * (
                len(shingles) + len(sets[other]) - overlap
            ):
                root = {
                    node: min(labels) if label in labels else label
                    for node, label in root.items()
                }
        for shingle in shingles:
            postings[shingle].append(index)
    return sorted(
        (
            (n, len(shingles), root[n], n == root[n])
            for (n, _), shingles in zip(rows, sets)
        ),
        key=repr,
    )


def test_groups_match_all_pairs_reference_when_clusters_span_many_blocks(spark):
    rng = random.Random(0)
    original, template, chain, boundary = (
        generate_words(rng, size) for size in (150, 120, 400, 104)
    )
    texts = [
        original,
        *(replace_random_words(rng, original, rng.randrange(1, 6)) for _ in range(150)),
        *[original] * 200,
    ]
    # These variants are similar but their template is not in the corpus, so their few edges cross block boundaries.
    variants = [replace_random_words(rng, template, 2) for _ in range(80)]
    texts += variants + [
        replace_random_words(rng, variant, 1) for variant in variants[:40]
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        ["Short", "one"],
        ["short", "ONE"],
        ["short"],
        ["É", "x"],
        ["é", "x"],
    ]
    long_text = generate_words(rng, 60_000)
    texts += [
        long_text,
        long_text[:-9],
        long_text[:40_000] + generate_words(rng, 20_000),
    ]
    rows = [
        *zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows += [
        (None, " ".join(original)),
        (9005, " ".join(boundary)),
        (9006, ""),
        (9007, EDGE_CASE_DOCUMENTS[7][1]),
    ]

    df = documents(spark, rows, ["kept", "digest", "label"])
    actual = records(
        find_near_duplicate_groups(df, SimilaritySettings(), block_bytes=30_000)
    )
    assert to_sorted_tuples(actual, *COLUMNS) == reference_duplicate_groups(rows, 80)


def test_shared_passage_and_heavy_edits_need_no_cross_block_comparisons(
    spark, monkeypatch
):
    assign_blocks = near_duplicates._seats_across_blocks
    compared_ids = set()

    def record_compared_ids(pending_df):
        compared_ids.update(row["doc_id"] for row in records(pending_df))
        return assign_blocks(pending_df)

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", record_compared_ids)
    rng = random.Random(3)
    passage = generate_words(rng, 100)
    original = generate_words(rng, 150)
    texts = [passage + generate_words(rng, 30) for _ in range(300)]
    texts += [[*words, "again"] for words in texts[:100]]
    texts += [
        original,
        *(replace_random_words(rng, original, rng.randrange(1, 7)) for _ in range(300)),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = records(
        find_near_duplicate_groups(documents(spark, rows), block_bytes=60_000)
    )
    assert to_sorted_tuples(actual, *COLUMNS) == reference_duplicate_groups(rows, 80)
    split_pair_ids = {doc_id for doc_id in compared_ids if doc_id < 100}
    assert (
        compared_ids == split_pair_ids | {doc_id + 300 for doc_id in split_pair_ids}
        and len(split_pair_ids) < 10
    )


def make_template_pages(count):
    """Generate pages from one template plus four phrases. Each phrase is on two pages, too little overlap to match."""
    rng = random.Random(4)
    template = generate_words(rng, 200)
    slots = [
        rng.sample([generate_words(rng, 10) for _ in range(count // 2)] * 2, count)
        for _ in range(4)
    ]
    pages = [sum(phrases, template) for phrases in zip(*slots)]
    above_threshold = [
        page[:214] + generate_words(rng, 26) for page in pages[: count // 20]
    ]
    below_threshold = [
        page[:213] + generate_words(rng, 27) for page in pages[-count // 20 :]
    ]
    return list(enumerate(map(" ".join, pages + above_threshold + below_threshold)))


def test_pages_just_below_threshold_have_bounded_fan_out_and_no_missed_matches(
    spark, monkeypatch
):
    assign_blocks = near_duplicates._seats_across_blocks
    assignment_counts = []

    def count_assignments(pending_df):
        assignment_counts.append(assign_blocks(pending_df).count())
        return assign_blocks(pending_df)

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", count_assignments)
    rows = make_template_pages(400)
    actual = records(
        find_near_duplicate_groups(documents(spark, rows), block_bytes=30_000)
    )
    assert to_sorted_tuples(actual, *COLUMNS) == reference_duplicate_groups(rows, 80)
    assert 20 <= sum(not row["kept"] for row in actual) < 40
    assert 0 < sum(assignment_counts) < 6 * len(rows)


def test_every_similar_pair_shares_a_prefix_shingle_marked_leading_in_either_document(
    spark,
):
    rng = random.Random(5)
    sets = [set(rng.sample(range(14), rng.randrange(13))) for _ in range(200)]
    rows = [
        {"doc_id": doc_id, "shingles": list(shingles)}
        for doc_id, shingles in enumerate(sets)
    ]
    prefixes = defaultdict(dict)
    for row in records(
        get_prefix_shingles(
            frame(spark, "doc_id bigint, shingles array<bigint>", rows), 75
        )
    ):
        prefixes[row["doc_id"]][row["shingle"]] = row["leading"]
    pairs = combinations(enumerate(sets), 2)
    similar = [
        (prefixes[m], prefixes[n])
        for (m, a), (n, b) in pairs
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert (
        len(similar) > 100
        and sum(map(len, prefixes.values())) < sum(map(len, sets)) / 2
    )
    assert all(
        any(a[shingle] or b[shingle] for shingle in a.keys() & b.keys())
        for a, b in similar
    )


def test_job_matches_all_pairs_reference(spark, data_root):
    input_rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    actual = records(duplicate_groups(spark, str(data_root / "sf0.01")))
    assert to_sorted_tuples(actual, *COLUMNS) == reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in input_rows], 85
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = records(
        connected_components(
            frame(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
        )
    )
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(1001, 3000), 5000], 1000),
    }
    assert to_sorted_tuples(actual, "node", "root") == sorted(
        expected.items(), key=repr
    )


def test_posterior_matches_beta_tail_probability():
    settings = SimilaritySettings()
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**35 * (1 - grid) ** 13
    assert settings.posterior(35, 48) == approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-4
    )
    min_matches = settings.fewest_matches(96)
    assert (
        settings.posterior(min_matches - 1, 96)
        < settings.miss_probability
        <= settings.posterior(min_matches, 96)
    )
    assert settings.banding_miss_probability() < 1e-6


def test_minhash_collisions_behave_like_independent_trials():
    rng = random.Random(1)
    settings = SimilaritySettings()
    pairs = [
        (words, words[:84]) for words in (generate_words(rng, 104) for _ in range(600))
    ]
    shingles = Shingles(
        pa.array([" ".join(words) for pair in pairs for words in pair]), 5
    )
    signatures = compute_signatures(shingles.hashes(), shingles.offsets, settings)
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == approx(0.8, abs=0.004)
    assert match_rates.var() == approx(0.8 * 0.2 / settings.hashes, rel=0.2)


def test_pruning_drops_dissimilar_candidates_and_keeps_those_at_threshold():
    rng = random.Random(2)
    words = generate_words(rng, 104)
    similar = [words[start : start + 84] for start in range(21)]
    dissimilar = [words[start : start + 54] for start in range(50)]
    verifier = SimilarityVerifier(
        pa.array(map(" ".join, [words, *similar, *dissimilar])), SimilaritySettings()
    )
    assert verifier.plausible(0, np.arange(1, 72)).tolist() == list(range(1, 22))
