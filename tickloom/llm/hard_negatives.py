"""Mine triplets for contrastive training: an anchor, a same-label positive, and a hard negative with another label.

The search is exact. Anchors and candidates are hash-partitioned into blocks by row id, so frequent labels or vectors
cause no skew. Each task handles one pair of anchor and candidate blocks, multiplying them tile by tile and keeping
top-k heaps per anchor, which Spark then merges. The search runs twice: the first pass finds the positives, whose
scores define the score ranges for negatives in the second. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.heaps import NO_SCORE, TopKHeaps
from tickloom.llm.staging import stage, stored
from tickloom.llm.strassen import inner_products
from tickloom.llm.vectors import (
    VectorStats,
    to_integer_matrix,
    is_valid_embedding,
    check_no_overflow,
)

# Anchors and candidates per matrix multiplication, sized so that the scores fit in one core's cache.
TILE_ANCHORS, TILE_CANDIDATES = 128, 512


@dataclass(frozen=True)
class NegativeMiningSettings:
    """A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive.

    Vector components are quantized by multiplying by ``scale`` and rounding down. A block holds about
    ``block_components`` components, which bounds task memory without affecting results.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    block_components: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.scale, self.positives, self.negatives, self.block_components) < 1:
            raise ValueError(
                f"The scale, the counts and the block size must be positive: {self}"
            )


@stored
def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    settings: NegativeMiningSettings = NegativeMiningSettings(),
) -> DataFrame:
    """Return one row per triplet: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` must have ``vec_id``, ``embedding`` and a ``label`` of any atomic type; other columns are ignored. Rows
    are ranked by descending integer inner product with the anchor, with ties broken by the smaller id.
    An anchor's positives are the top other rows with its label. For each positive, the top rows with a different label
    in its score range are returned, ranked from 1. A positive that scores below zero has an empty range.

    Rows with a null id, label or vector, or a null, NaN or infinite component, are excluded. Short and empty vectors
    are zero-padded. Rows are not deduplicated, so an anchor's duplicate can be its positive. Input that is empty or
    has no anchors returns no rows. Components too large for exact scores raise ``OverflowError``.
    """
    valid_df = vectors.filter(
        is_valid_embedding() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    )
    candidates = stage(
        valid_df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("bigint"),
            "label",
            "embedding",
            is_anchor.alias("is_anchor"),
        )
    )
    anchors = candidates.filter("is_anchor")
    grid = _BlockGrid.of(candidates, anchors.count(), settings)

    positives = _merge_heaps(
        grid.search(anchors, candidates, _find_top_positives), settings.positives
    )
    positives_by_anchor = positives.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best")
    )
    anchors = stage(anchors.join(positives_by_anchor, "row"))
    queries = anchors.withColumn("positive_scores", F.col("best.score")).drop("best")
    negatives = _merge_heaps(
        grid.search(queries, candidates, _find_top_negatives), settings.negatives
    )
    return negatives.join(anchors.select("row", "vec_id", "best"), "row").selectExpr(
        "vec_id AS anchor_id",
        "best[heap].id AS positive_id",
        "rank",
        "id AS negative_id",
        "best[heap].score AS positive_score",
        "score AS negative_score",
    )


def _merge_heaps(heaps: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per anchor and heap across all blocks. Spark also applies the limit before the shuffle."""
    heap_window = Window.partitionBy("row", "heap").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(heap_window)).filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Block:
    """A task's in-memory block of rows. Anchor and candidate blocks share the same label encoding."""

    table: pa.Table
    settings: NegativeMiningSettings
    dimensions: int

    def sorted_by(self, *columns: str) -> _Block:
        return _Block(
            self.table.sort_by([(name, "ascending") for name in columns]),
            self.settings,
            self.dimensions,
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy()

    def matrix(self) -> np.ndarray:
        return to_integer_matrix(
            self.table["embedding"].combine_chunks(),
            self.settings.scale,
            self.dimensions,
        )


@dataclass(frozen=True)
class _BlockGrid:
    """The partitioning of anchors and candidates into blocks."""

    anchor_blocks: int
    candidate_blocks: int
    dimensions: int
    settings: NegativeMiningSettings

    @classmethod
    def of(
        cls, df: DataFrame, anchors: int, settings: NegativeMiningSettings
    ) -> _BlockGrid:
        stats = VectorStats.of(df, settings.scale)
        max_percent = max(abs(settings.low_percent), abs(settings.high_percent), 1)
        check_no_overflow(max_percent * stats.dimensions * stats.largest**2)
        rows_per_block = max(settings.block_components // max(stats.dimensions, 1), 1)
        anchor_blocks = max(math.ceil(anchors / rows_per_block), 1)
        min_candidate_blocks = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / anchor_blocks
        )
        return cls(
            anchor_blocks,
            max(math.ceil(stats.count / rows_per_block), min_candidate_blocks),
            stats.dimensions,
            settings,
        )

    def search(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        search_fn: Callable[[_Block, _Block], pa.Table],
    ) -> DataFrame:
        """Apply ``search_fn`` to every block pair, returning anchor ``row``, ``heap``, ``score`` and candidate ``id``."""
        candidate_blocks = self.candidate_blocks
        num_pairs = self.anchor_blocks * self.candidate_blocks
        settings = self.settings
        dimensions = self.dimensions

        def replicate_to_pairs(
            df: DataFrame, is_anchor: bool, pair_ids: Column
        ) -> DataFrame:
            return df.withColumn("is_anchor", F.lit(is_anchor)).withColumn(
                "pair", F.explode(pair_ids)
            )

        def search_pair(table: pa.Table) -> pa.Table:
            label_codes = table["label"].combine_chunks().dictionary_encode().indices
            table = table.drop_columns("label").append_column("label", label_codes)
            sides = table.filter(table["is_anchor"]), table.filter(
                pc.invert(table["is_anchor"])
            )
            return search_fn(*(_Block(side, settings, dimensions) for side in sides))

        first_pair = (
            F.pmod(F.xxhash64("row"), F.lit(self.anchor_blocks)).cast("int")
            * candidate_blocks
        )
        grid_column = F.pmod(F.xxhash64("row"), F.lit(candidate_blocks)).cast("int")
        replicated_df = replicate_to_pairs(
            anchors, True, F.sequence(first_pair, first_pair + candidate_blocks - 1)
        ).unionByName(
            replicate_to_pairs(
                candidates,
                False,
                F.sequence(grid_column, F.lit(num_pairs - 1), F.lit(candidate_blocks)),
            ),
            allowMissingColumns=True,
        )
        grouped_by_pair = replicated_df.repartitionById(num_pairs, "pair").groupBy(
            "pair"
        )
        return grouped_by_pair.applyInArrow(
            search_pair, "row bigint, heap int, score bigint, id bigint"
        )


def _iter_tiles(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def _push_to_heaps(
    heaps: TopKHeaps,
    heap_ids: np.ndarray,
    scores: np.ndarray,
    is_eligible: np.ndarray,
    item_offset: int,
) -> None:
    """Push each tile row's eligible scores to its heap. Tiles arrive in id order, so ties with the root are skipped."""
    rows, columns = np.nonzero(is_eligible & (scores > heaps.roots[heap_ids, None]))
    if len(rows):
        heaps.merge(heap_ids[rows], scores[rows, columns], item_offset + columns)


def _found(
    heaps: TopKHeaps, heaps_per_anchor: int, anchors: _Block, candidates: _Block
) -> pa.Table:
    heap_ids, scores, candidate_idx = heaps.contents()
    anchor_idx, heap_idx = np.divmod(heap_ids, heaps_per_anchor)
    return pa.table(
        {
            "row": anchors["row"][anchor_idx],
            "heap": heap_idx.astype(np.int32),
            "score": scores,
            "id": candidates["vec_id"][candidate_idx],
        }
    )


def _find_top_positives(anchors: _Block, candidates: _Block) -> pa.Table:
    """Find the top positives using one heap per anchor. Sorting limits each tile to candidates in its label range."""
    anchors = anchors.sorted_by("label")
    candidates = candidates.sorted_by("label", "vec_id")
    left = anchors.matrix()
    left_labels = anchors["label"]
    left_rows = anchors["row"]
    right = candidates.matrix()
    right_labels = candidates["label"]
    right_rows = candidates["row"]
    heaps = TopKHeaps(len(left), anchors.settings.positives)
    for left_tile in _iter_tiles(0, len(left), TILE_ANCHORS):
        start, stop = np.searchsorted(
            right_labels, [left_labels[left_tile][0], left_labels[left_tile][-1] + 1]
        )
        for right_tile in _iter_tiles(start, stop, TILE_CANDIDATES):
            is_eligible = (left_labels[left_tile, None] == right_labels[right_tile]) & (
                left_rows[left_tile, None] != right_rows[right_tile]
            )
            scores = inner_products(left[left_tile], right[right_tile])
            _push_to_heaps(
                heaps,
                np.arange(left_tile.start, left_tile.stop),
                scores,
                is_eligible,
                right_tile.start,
            )
    return _found(heaps, 1, anchors, candidates)


def _find_top_negatives(anchors: _Block, candidates: _Block) -> pa.Table:
    """Find the top negatives using one heap per anchor-positive pair. Scores are reused across an anchor's heaps."""
    settings = anchors.settings
    candidates = candidates.sorted_by("vec_id")
    left = anchors.matrix()
    left_labels = anchors["label"]
    right = candidates.matrix()
    right_labels = candidates["label"]
    min_scores, max_scores = _compute_score_ranges(
        anchors.table["positive_scores"].combine_chunks(), settings
    )
    heaps = TopKHeaps(min_scores.size, settings.negatives)
    heap_ids = np.arange(min_scores.size).reshape(min_scores.shape)
    for left_tile in _iter_tiles(0, len(left), TILE_ANCHORS):
        for right_tile in _iter_tiles(0, len(right), TILE_CANDIDATES):
            scores = inner_products(left[left_tile], right[right_tile])
            scores[left_labels[left_tile, None] == right_labels[right_tile]] = NO_SCORE
            for positive_idx in range(settings.positives):
                in_range = (min_scores[left_tile, positive_idx, None] <= scores) & (
                    scores <= max_scores[left_tile, positive_idx, None]
                )
                _push_to_heaps(
                    heaps,
                    heap_ids[left_tile, positive_idx],
                    scores,
                    in_range,
                    right_tile.start,
                )
    return _found(heaps, settings.positives, anchors, candidates)


def _compute_score_ranges(
    positive_scores: pa.ListArray, settings: NegativeMiningSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score bounds for each anchor-positive pair's negatives. Missing positives get an empty range."""
    has_positive = (
        np.arange(settings.positives)
        < positive_scores.value_lengths().to_numpy()[:, None]
    )
    scores = positive_scores.flatten().to_numpy()
    min_scores = np.ones(has_positive.shape, np.int64)
    max_scores = np.zeros(has_positive.shape, np.int64)
    min_scores[has_positive], max_scores[has_positive] = (
        -(-settings.low_percent * scores // 100),
        settings.high_percent * scores // 100,
    )
    return min_scores, max_scores
