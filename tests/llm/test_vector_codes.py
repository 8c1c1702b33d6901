import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from tests.llm.corpus import to_sorted_tuples, preserves_extra_columns
from tests.llm.embeddings import (
    INVALID_VECTORS,
    scale_and_pad,
    run_reference_sql,
    make_embeddings_table,
    make_embeddings_df,
)
from tests.support import assert_tables_equal, append_input_file, frame, records
from tickloom.llm.cell_search import CellSearch
from tickloom.llm.jobs import vector_codes
from tickloom.llm.jobs_sql import VECTOR_CODES
from tickloom.llm.vector_codes import (
    Codebooks,
    QuantizationConfig,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)


def distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def points_strategy(count):
    return arrays(np.int64, (count, 3), elements=st.integers(-9, 9))


@settings(deadline=None)
@given(points_strategy(40), points_strategy(6), st.integers(1, 12), st.integers(1, 6))
def test_cell_search_is_exact_for_any_cell_width_despite_hash_collisions(
    points, entries, cell_width, cache_bits
):
    search = CellSearch(entries, cell_width, cache_bits)
    for batch in (points[:25], points):
        nearest, distance = search.nearest(batch)
        assert nearest.tolist() == distances(batch, entries).argmin(axis=1).tolist()
        assert distance.tolist() == distances(batch, entries).min(axis=1).tolist()


def test_dominated_centroids_are_pruned_once_per_cell(monkeypatch):
    search = CellSearch(np.array([[0, 0], [12, 0], [100, 100]]), cell_width=10)
    original_remember = search._remember
    cached_cells = []
    monkeypatch.setattr(
        search,
        "_remember",
        lambda slots, cells: (
            cached_cells.extend(cells),
            original_remember(slots, cells),
        ),
    )
    candidate_mask = search.candidates(np.array([[1, 1], [9, 2], [95, 99]]))
    assert candidate_mask.tolist() == [
        [True, True, False],
        [True, True, False],
        [False, False, True],
    ]
    search.candidates(np.array([[5, 5], [90, 90]]))
    assert len(cached_cells) == 2


def test_codes_match_reference_kmeans_and_decode_to_centroids(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-8, 8) / 7 for _ in range(5)], None) for n in range(200)]
    rows += [
        (-1, rows[0][1], 1),
        rows[3],
        rows[3],
        (None, [1.0] * 5, 1),
        (300, [], 1),
        (301, [-0.01], 1),
    ]
    embeddings_df = make_embeddings_df(
        spark, rows + INVALID_VECTORS, ["code", "component", "total"]
    ).repartition(3)
    codebooks = train_codebooks(
        embeddings_df, QuantizationConfig(scale=4, parts=3, entries=5, rounds=4)
    )

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    subvectors = (
        np.array([scale_and_pad(vector, 4, 6) for _, vector, _ in rows])
        .reshape(-1, 3, 2)
        .swapaxes(0, 1)
    )
    expected_codebooks = subvectors[:, :5].copy()
    for points, codebook in [*zip(subvectors, expected_codebooks)] * 4:
        nearest = distances(points, codebook).argmin(axis=1)
        for cluster in set(nearest):
            codebook[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    assert codebooks.entries.tolist() == expected_codebooks.tolist()

    codebooks.save(spark, str(tmp_path / "codebooks"))
    loaded = Codebooks.load(spark, str(tmp_path / "codebooks"))
    actual = records(decode_vectors(encode_vectors(embeddings_df, codebooks), loaded))
    final_distances = np.array(
        list(map(distances, subvectors, expected_codebooks))
    ).swapaxes(0, 1)
    expected = [
        (
            row[0],
            bytes(code.tolist()),
            int(error),
            (expected_codebooks[range(3), code].ravel() / 4).tolist(),
        )
        for row, code, error in zip(
            rows,
            final_distances.argmin(axis=2),
            final_distances.min(axis=2).sum(axis=1),
        )
    ]
    assert to_sorted_tuples(actual, "vec_id", "code", "error", "embedding") == sorted(
        expected, key=repr
    )
    assert preserves_extra_columns(actual, "component", "total")


@pytest.mark.parametrize("count", [0, 1, 3])
def test_encoding_is_lossless_with_fewer_vectors_than_centroids(spark, count):
    embeddings_df = make_embeddings_df(
        spark, [(n, [float(n)] * 8, 0) for n in range(count)] + INVALID_VECTORS[:count]
    )
    actual = records(encode_vectors(embeddings_df, train_codebooks(embeddings_df)))
    assert to_sorted_tuples(actual, "vec_id", "code", "error") == [
        (n, bytes([n] * 8), 0) for n in range(count)
    ]


def test_null_code_decodes_to_null_and_oversized_components_raise(spark):
    codebooks = train_codebooks(make_embeddings_df(spark, [(1, [0.5] * 8, 0)]))
    codes_df = frame(spark, "code binary", [{"code": None}, {"code": bytes(8)}])
    assert [
        row["embedding"] for row in records(decode_vectors(codes_df, codebooks), "code")
    ] == [None, [0.5] * 8]
    with pytest.raises(PythonException, match="too large"):
        encode_vectors(
            make_embeddings_df(spark, [(1, [1e9] * 8, 0)]), codebooks
        ).collect()


def test_job_matches_reference_sql(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    assert_tables_equal(
        vector_codes(spark, str(sample_dir)),
        run_reference_sql(VECTOR_CODES, sample_dir / "embeddings.parquet"),
    )

    rng = random.Random(1)
    rows = [
        (
            n,
            [rng.gauss(0, 1) * (n % 3 > 0) for _ in range(16)],
            rng.choice([None, 0, 1]),
        )
        for n in range(90)
    ]
    append_input_file(
        tmp_path, "embeddings", make_embeddings_table(rows + INVALID_VECTORS)
    )
    assert_tables_equal(
        vector_codes(spark, str(tmp_path)),
        run_reference_sql(VECTOR_CODES, tmp_path / "embeddings.parquet" / "*"),
    )
