"""Group near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

Candidate pairs are never materialized as rows. Instead, documents that share buckets are co-located in tiles of
bounded size, where ``minhash.SimilarityVerifier`` checks their candidates:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Group each document that shares a bucket by its hub, the most central document in its buckets. Partition the
   groups into blocks, co-locating the members of small buckets, and verify each block together with its hub. This
   resolves a group of near duplicates of any size in linear time.
3. In buckets that still span multiple blocks and components, prune documents with too many unique shingles to reach
   the threshold with any other. This resolves, also in linear time, large groups that only share a passage, and most
   heavily edited copies.
4. Split skewed buckets, where many blocks still hold documents outside the main component, with an exact prefix
   filter. Their members are then compared only with documents that share one of their rarest shingles.
5. Verify the remainder exhaustively, comparing each block that holds such a document with every other block in its
   bucket. This is quadratic only for large groups of non-matching documents whose rarest shingles are also common.
6. Compute connected components over the verified links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bloom import with_bloom_matches
from tickloom.llm.components import connected_components
from tickloom.llm.frames import with_group_aggregates, with_lookup
from tickloom.llm.minhash import (
    SimilaritySettings,
    SimilarityVerifier,
    compute_shingle_sets,
    compute_sketches,
)
from tickloom.llm.prefix_filter import get_prefix_shingles
from tickloom.llm.staging import stage, stored
from tickloom.llm.tasks import iter_chunk_slices, sanitize_text, add_computed_columns

BLOCK_BYTES = 3 << 20
# Limit each group of co-located documents to this fraction of a block to keep block sizes balanced.
_CLIQUE_SHARE = 0.25
# Split a bucket if its texts would otherwise be shuffled to more than this many blocks for comparison.
_CROWD_BLOCKS = 4
_SHINGLES_AT_ONCE = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` for every row.

    Every link is verified on the full shingle sets of the untruncated texts, and the threshold is inclusive. With the
    default bands, the false negative rate is about one in two million at 80 percent similarity, and far lower for
    more similar pairs. ``block_bytes`` bounds the work per task and does not affect the result.

    Texts that are null or contain no words never match. Rows that share an ID are treated as one document with the
    links of all their texts. Rows with a null ID never match, have no component and are kept. Empty input returns no
    rows, and other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = stage(
        add_computed_columns(
            texts,
            F.col("text"),
            lambda chunk: compute_sketches(chunk, settings),
            schema,
        ).drop("text")
    )
    return with_lookup(
        sketches.select("doc_id", "n_shingles"),
        _find_component_roots(sketches, texts, settings, block_bytes),
        {"node": F.col("doc_id")},
        lambda entry: {
            "component_id": F.coalesce(entry["root"], "doc_id"),
            "kept": entry["root"].isNull(),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns and repeated rows deduplicated.

    Line-level deduplication reduces a near duplicate to its edited lines, which no longer resemble the source. If it
    has already been applied, pass the ``originals``: a document is then also dropped if its original is in the same
    group as the original of a document with a smaller ID. An original counts only if it contains every line of its
    document.
    """
    keep_flags = (
        find_near_duplicate_groups(docs, settings)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", "kept")
    )
    if originals is not None:
        keep_flags = keep_flags.union(
            _find_residual_duplicates(docs, originals, settings).withColumn(
                "kept", F.lit(False)
            )
        )
    doc_status = keep_flags.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("count")
    )
    affected_ids = stage(doc_status.filter("NOT kept OR count > 1"))
    deduplicated = docs.join(
        affected_ids.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        docs.limit(0)
        .unionByName(docs.join(affected_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )


@stored
def _find_residual_duplicates(
    docs: DataFrame, originals: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        hashes = F.transform(
            F.array_remove(F.split("text", "\n"), ""), lambda line: F.xxhash64(line)
        )
        return df.select("doc_id", hashes.alias(output_col))

    duplicates = find_near_duplicate_groups(originals, settings).filter("NOT kept")
    members = stage(
        duplicates.selectExpr(
            "explode(array(doc_id, component_id)) AS doc_id", "component_id"
        ).distinct()
    )
    remaining = (
        members.join(hash_lines(docs, "left"), "doc_id")
        .join(hash_lines(originals, "whole"), "doc_id")
        .filter(F.array_size(F.array_except("left", "whole")) == 0)
        .select("doc_id", "component_id")
    )
    with_min_id = with_group_aggregates(
        stage(remaining), ["component_id"], "doc_id", first=(F.min, "doc_id")
    )
    return with_min_id.filter("doc_id > first").select("doc_id")


@stored
def _find_component_roots(
    sketches: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    block_bytes: int,
) -> DataFrame:
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = stage(
        valid_sketches.groupBy("digest", "buckets").agg(F.min("doc_id").alias("doc_id"))
    )
    exact_matches = valid_sketches.join(
        distinct_sets.selectExpr("digest", "doc_id AS label"), "digest"
    ).select("doc_id", "label")
    links = _find_verified_links(
        _find_shared_buckets(distinct_sets), texts, settings, block_bytes
    )
    return connected_components(links.unionByName(exact_matches))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``bucket`` with a bucket ``count`` above 1; ``centrality`` sums a document's counts."""
    shared_buckets = stage(
        sketches.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    buckets_by_doc = (
        with_bloom_matches(sketches, F.col("buckets"), shared_buckets.select("bucket"))
        .select("doc_id", F.explode("likely").alias("bucket"))
        .join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_set(F.struct("bucket", "count")).alias("buckets"),
        )
    )
    return stage(buckets_by_doc).select("doc_id", "centrality", F.inline("buckets"))


def _find_verified_links(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Return enough verified (``doc_id``, ``label``) links to give the same components as checking all candidate pairs."""
    clique_bytes = math.ceil(_CLIQUE_SHARE * block_bytes)
    candidates = stage(_candidates(members, texts, settings, clique_bytes))
    doc_sizes = candidates.groupBy("doc_id", "hub").agg(
        F.sum("load").alias("load"), F.min("local_hub").alias("local_hub")
    )
    cliques = stage(
        _assign_blocks(doc_sizes, ["local_hub"], clique_bytes).withColumnRenamed(
            "block", "clique"
        )
    )
    initial_blocks = stage(
        _assign_blocks(
            cliques, ["hub"], block_bytes, together="clique"
        ).withColumnRenamed("block", "home")
    )

    def verify(tile_assignments: DataFrame) -> DataFrame:
        return stage(_verify_tiles(tile_assignments, candidates, settings, block_bytes))

    initial_tiles = initial_blocks.select(
        F.explode(F.array("doc_id", "hub")).alias("doc_id"), F.col("home").alias("tile")
    )
    links = verify(
        initial_tiles.distinct().withColumns(
            {"label": F.col("doc_id"), "home": F.col("doc_id")}
        )
    )

    labelled = (
        initial_blocks.join(
            links.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id", "left"
        )
        .withColumn("label", F.coalesce("label", "doc_id"))
        .withColumn("with_hub", F.col("label") == F.col("hub"))
    )
    regrouped = stage(
        _assign_blocks(labelled, ["hub", "with_hub"], block_bytes).select(
            "doc_id", "label", "home", "block"
        )
    )
    unresolved = _filter_unresolved_buckets(
        members.drop("count").join(regrouped, "doc_id")
    )
    if unresolved.isEmpty():
        return links
    shingle_sets = _stage_shingle_sets(unresolved, candidates, settings)
    unresolved = _filter_unresolved_buckets(
        _prune_unlinkable_members(unresolved, shingle_sets, settings)
    )
    if unresolved.isEmpty():
        return links
    return links.unionByName(
        verify(
            _seats_across_blocks(
                _split_skewed_buckets(unresolved, shingle_sets, settings)
            )
        )
    )


def _candidates(
    members: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    clique_bytes: int,
) -> DataFrame:
    """Return each member's text with its ``load`` in bytes, its ``hub``, and the ``local_hub`` of its small buckets."""
    hubs = (
        with_group_aggregates(
            members, ["bucket"], "doc_id", hub=(F.max, F.struct("centrality", "doc_id"))
        )
        .groupBy("doc_id", "centrality")
        .agg(F.collect_list(F.struct("hub", "count")).alias("buckets"))
    )
    id_hash = F.xxhash64("doc_id")
    candidate_texts = (
        with_bloom_matches(texts, F.array(id_hash), members.select(id_hash))
        .filter("size(likely) > 0")
        .drop("likely")
    )
    small_buckets = F.filter(
        "buckets", lambda bucket: bucket["count"] * F.col("load") <= clique_bytes
    )
    # Include the signature size in the load so that blocks of very short texts are also bounded.
    return (
        hubs.join(candidate_texts.filter(F.col("text").rlike(r"\S")), "doc_id")
        .withColumn("load", F.octet_length("text") + 4 * settings.hashes)
        .withColumn("hub", F.array_max("buckets.hub")["doc_id"])
        .withColumn(
            "local_hub",
            F.coalesce(F.array_max(small_buckets["hub"])["doc_id"], "doc_id"),
        )
        .drop("buckets")
        .distinct()
    )


def _assign_blocks(
    documents: DataFrame,
    group_cols: list[str],
    block_bytes: int,
    together: str = "doc_id",
) -> DataFrame:
    with_group_size = with_group_aggregates(
        documents, group_cols, "doc_id", family_load=(F.sum, "load")
    )
    salt = F.pmod(F.xxhash64(together), F.ceil(F.col("family_load") / block_bytes))
    return with_group_size.withColumn("block", F.xxhash64(*group_cols, salt)).drop(
        "family_load"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple labels and multiple initial (``home``) blocks.

    ``outside`` flags members whose label differs from that of the bucket's most central document.
    """
    members = stage(members)
    buckets = members.groupBy("bucket").agg(
        F.max_by("label", "centrality").alias("main_label"),
        ((F.min("label") < F.max("label")) & (F.min("home") < F.max("home"))).alias(
            "unsettled"
        ),
    )
    unresolved = members.join(
        stage(buckets.filter("unsettled").drop("unsettled")), "bucket"
    )
    return stage(
        unresolved.withColumn("outside", F.col("label") != F.col("main_label")).drop(
            "main_label"
        )
    )


def _stage_shingle_sets(
    waiting: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    texts = candidates.select("doc_id", "text").join(
        waiting.select("doc_id", "label").distinct(), "doc_id"
    )
    shingle_sets = add_computed_columns(
        texts,
        F.col("text"),
        lambda chunk: [compute_shingle_sets(chunk, settings)],
        "shingles array<bigint>",
    )
    return stage(shingle_sets.drop("text").withColumn("size", F.size("shingles")))


def _prune_unlinkable_members(
    waiting: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Drop members that provably have no further match in their bucket.

    Sets of sizes a and b need at least t * (a + b) / (1 + t) common shingles to reach Jaccard similarity t. Only
    shingles that also occur in an unresolved text of another component can contribute, which gives an upper bound on
    the size of any matching set. Bloom filter false positives only loosen the bound.
    """
    max_match_size_sql = (
        f"size(likely) * {100 + settings.percent}L DIV {settings.percent} - size"
    )
    size_bounds = stage(
        with_bloom_matches(
            shingle_sets,
            F.col("shingles"),
            stage(_find_cross_label_shingles(shingle_sets)),
        )
        .withColumn("largest_partner", F.expr(max_match_size_sql))
        .filter(f"100 * largest_partner >= {settings.percent}L * size")
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
    )
    with_min_size = with_group_aggregates(
        waiting.join(size_bounds, "doc_id"),
        ["bucket"],
        "doc_id",
        smallest=(F.min, "size"),
    )
    return with_min_size.filter("largest_partner >= smallest").select(*waiting.columns)


def _find_cross_label_shingles(shingle_sets: DataFrame) -> DataFrame:
    def compute_label_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["shingles"], _SHINGLES_AT_ONCE):
                shingle_lists = batch["shingles"][chunk]
                labels = np.repeat(
                    batch["label"][chunk].to_numpy(),
                    shingle_lists.value_lengths().to_numpy(),
                )
                by_shingle = pa.table(
                    {"shingle": shingle_lists.flatten(), "label": labels}
                ).group_by("shingle", use_threads=False)
                yield from by_shingle.aggregate(
                    [("label", "min"), ("label", "max")]
                ).to_batches()

    return (
        shingle_sets.select("label", "shingles")
        .mapInArrow(
            compute_label_ranges, "shingle bigint, label_min bigint, label_max bigint"
        )
        .groupBy("shingle")
        .agg((F.min("label_min") < F.max("label_max")).alias("is_shared"))
        .filter("is_shared")
        .select("shingle")
    )


def _split_skewed_buckets(
    waiting: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Replace buckets whose ``outside`` members span many blocks with one bucket per shared prefix shingle.

    Any missing link has both a ``leading`` endpoint in one of the new buckets and an endpoint outside that bucket's
    main component. Either set of members can therefore be flagged as ``outside``, so the smaller one is used.
    """
    block_counts = (
        waiting.filter("outside")
        .groupBy("bucket")
        .agg(F.count_distinct("block").alias("blocks"))
    )
    skewed_buckets = stage(
        block_counts.filter(F.col("blocks") > _CROWD_BLOCKS).select("bucket")
    )
    if skewed_buckets.isEmpty():
        return waiting
    members = stage(
        waiting.join(skewed_buckets, "bucket").drop("bucket", "outside").distinct()
    )
    prefix_shingles = get_prefix_shingles(
        shingle_sets.join(members, "doc_id", "left_semi"), settings.percent
    )
    split_buckets = _filter_unresolved_buckets(
        prefix_shingles.withColumnRenamed("shingle", "bucket").join(members, "doc_id")
    )
    with_surplus = with_group_aggregates(
        split_buckets,
        ["bucket"],
        "doc_id",
        surplus=(F.sum, F.expr("int(outside) - int(leading)")),
    )
    split_buckets = with_surplus.withColumn(
        "outside", F.expr("IF(surplus > 0, leading, outside)")
    ).select(*waiting.columns)
    return stage(
        waiting.join(skewed_buckets, "bucket", "left_anti").unionByName(split_buckets)
    )


def _seats_across_blocks(waiting: DataFrame) -> DataFrame:
    """Assign each document to one ``tile`` (block pair) per block that holds an unresolved candidate from its buckets."""
    blocks = stage(
        waiting.groupBy("bucket", F.col("block").alias("other")).agg(
            F.max("outside").alias("has_outside")
        )
    )
    outside_pairs = waiting.filter("outside").join(blocks, "bucket")
    main_component_pairs = waiting.filter("NOT outside").join(
        blocks.filter("has_outside"), "bucket"
    )
    tile = F.xxhash64(F.sort_array(F.array("block", "other"))).alias("tile")
    return (
        outside_pairs.unionByName(main_component_pairs)
        .select("doc_id", "label", "home", tile)
        .distinct()
    )


def _verify_tiles(
    tile_assignments: DataFrame,
    candidates: DataFrame,
    settings: SimilaritySettings,
    block_bytes: int,
) -> DataFrame:
    """Link each document to the most central member of its component within a tile. Small tiles are batched together."""

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("centrality", "descending"), ("doc_id", "descending")])
        labels = batch["label"].to_numpy()
        roots = SimilarityVerifier(batch["text"].combine_chunks(), settings).leaders(
            labels, batch["home"].to_numpy()
        )
        label_changed = labels != labels[roots]
        return pa.table(
            {"doc_id": labels[label_changed], "label": labels[roots][label_changed]}
        )

    tile_assignments = stage(tile_assignments)
    total_bytes = (
        tile_assignments.join(candidates, "doc_id").agg(F.sum("load")).first()[0] or 1
    )
    num_batches = math.ceil(2 * total_bytes / block_bytes)
    num_partitions = min(
        num_batches,
        int(tile_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        tile_assignments.select(
            F.pmod("tile", F.lit(num_batches)).cast("int").alias("batch"),
            "doc_id",
            "label",
            "home",
        )
        .distinct()
        .join(candidates.select("doc_id", "centrality", "text"), "doc_id")
        .repartitionById(num_partitions, "batch")
        .groupBy("batch")
        .applyInArrow(verify_batch, "doc_id bigint, label bigint")
    )
