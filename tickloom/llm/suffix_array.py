"""A distributed suffix array over many sequences, and its longest-common-prefix (LCP) intervals.

The input has one row per symbol: ``position``, ``symbol`` and ``remaining``, the length of the suffix that starts
there. Positions are globally unique and consecutive within a sequence. Suffixes never cross a sequence boundary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import salt, with_group_aggregates
from tickloom.llm.staging import stage

_SUFFIX_COLUMNS = ("position", "remaining", "ranks", "firsts")


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array, given by sorting ``suffixes`` by ``ranks``. Identical suffixes tie.

    ``ranks[k]`` ranks a suffix by its first ``2 ** k`` symbols, and the list ends once the suffix's order is resolved.
    Suffixes that share a prefix of that length form an interval of the array; ``firsts[k]`` is the interval's minimum
    position, or null if the suffix is in no interval. ``levels`` counts the values of ``k`` that have an interval.
    """

    suffixes: DataFrame
    levels: int


def _empty_long_array() -> Column:
    return F.array().cast("array<bigint>")


def build_suffix_array(symbols_df: DataFrame) -> SuffixArray:
    """Build a suffix array by prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

    Each pass ranks only the suffixes that are still tied and discards sequences with no ties left. The number of
    passes is logarithmic in the longest repeat. Each pass is materialized, so losing an executor only requires
    recomputing part of one pass.
    """
    pending_df = symbols_df.withColumns(
        {
            "ranks": _empty_long_array(),
            "firsts": _empty_long_array(),
            "tied": F.lit(True),
            "head": F.col("symbol"),
            "tail": _empty_long_array(),
        }
    )
    resolved_dfs = []
    while True:
        prefix_length = 1 << len(resolved_dfs)
        ranked_df = _rank_prefixes(
            pending_df.filter("tied"), prefix_length
        ).unionByName(pending_df.filter("NOT tied").select(*_SUFFIX_COLUMNS, "tied"))
        state_df = stage(_pair_ranks(ranked_df, prefix_length))
        resolved_dfs.append(state_df.filter("NOT needed").select(*_SUFFIX_COLUMNS))
        pending_df = state_df.filter("needed")
        if pending_df.isEmpty():
            return SuffixArray(
                stage(reduce(DataFrame.unionByName, resolved_dfs)),
                len(resolved_dfs) - 1,
            )


def _rank_prefixes(tied_df: DataFrame, prefix_length: int) -> DataFrame:
    """Rank prefixes by their two halves. Frequent prefixes are pre-aggregated to a few salted rows to avoid skew."""
    prefix_keys = ["head", "tail"]
    salted_df = tied_df.withColumn("salt", salt("position"))
    prefix_window = Window.partitionBy(*prefix_keys)
    ranks_df = (
        salted_df.groupBy(*prefix_keys, "salt")
        .agg(F.min("position").alias("first"), F.count("*").alias("copies"))
        .repartitionByRange(*prefix_keys)
        .sortWithinPartitions(*prefix_keys)
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumns(
            {name: F.min(name).over(prefix_window) for name in ("rank", "first")}
        )
        .withColumn("copies", F.sum("copies").over(prefix_window))
    )
    still_tied = (F.col("copies") > 1) & (F.col("remaining") >= prefix_length)
    return salted_df.join(ranks_df, [*prefix_keys, "salt"]).select(
        "position",
        "remaining",
        F.concat("ranks", F.array("rank")).alias("ranks"),
        F.concat("firsts", F.array(F.when(still_tied, F.col("first")))).alias("firsts"),
        still_tied.alias("tied"),
    )


def _pair_ranks(ranked_df: DataFrame, prefix_length: int) -> DataFrame:
    """Pair each rank with the ranks ``prefix_length`` symbols ahead, forming the sort key for the doubled prefix."""
    sequence_window = Window.partitionBy("end").orderBy("position")
    full_sequence_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranked_df.withColumn("end", F.col("position") + F.col("remaining")).select(
        *_SUFFIX_COLUMNS,
        "tied",
        F.try_element_at("ranks", F.lit(-1)).alias("head"),
        F.coalesce(
            F.lead("ranks", prefix_length).over(sequence_window), _empty_long_array()
        ).alias("tail"),
        F.max("tied").over(full_sequence_window).alias("needed"),
    )


def find_longest_previous_matches(suffix_array: SuffixArray) -> DataFrame:
    """Find the longest previous match of each suffix that shares a prefix with an earlier one.

    Returns the suffix's ``position``, the match length ``depth`` and the match's earliest position ``first``.

    The match is the deepest enclosing LCP interval in which the suffix is not the earliest. Prefix doubling has found
    the intervals of depth 1, 2, 4 and so on; intermediate depths are found by repeatedly halving the step size
    (Apostolico et al., 1988). An interval is keyed by ``first`` and ``depth``, and only its first suffix represents
    it in enclosing intervals, so suffixes are never compared pairwise.
    """

    def get_interval_members(level: int) -> DataFrame:
        first = F.get("firsts", level)
        inner_first = F.get("firsts", level + 1)
        is_representative = F.coalesce(inner_first, "position") == F.col("position")
        return suffix_array.suffixes.filter(
            first.isNotNull() & is_representative
        ).select(
            "position",
            "remaining",
            first.alias("first"),
            F.lit(1 << level).alias("depth"),
        )

    max_level = max(suffix_array.levels - 1, 0)
    members_df = get_interval_members(max_level)
    for level in reversed(range(max_level)):
        members_df = stage(
            _refine_lcp_intervals(members_df, suffix_array.suffixes, level)
        ).unionByName(get_interval_members(level))
    return members_df.filter("position > first").select("position", "depth", "first")


def _refine_lcp_intervals(
    members_df: DataFrame, suffixes_df: DataFrame, level: int
) -> DataFrame:
    """Create a nested interval wherever members of an interval also share their next ``2 ** level`` symbols."""
    step = 1 << level
    repeated_df = suffixes_df.filter(F.get("firsts", level).isNotNull()).select(
        F.col("position").alias("ahead"), F.get("ranks", level).alias("rank")
    )
    singleton_rank = -1 - F.col("position")
    extended_df = (
        members_df.withColumn("ahead", F.col("position") + F.col("depth"))
        .join(repeated_df, "ahead", "left")
        .withColumn(
            "rank",
            F.coalesce(
                F.when(F.col("depth") + step <= F.col("remaining"), F.col("rank")),
                singleton_rank,
            ),
        )
    )
    grouped_df = with_group_aggregates(
        extended_df,
        ["first", "depth", "rank"],
        "position",
        leader=(F.min, "position"),
        last=(F.max, "position"),
    )
    outer_interval = F.when(
        F.col("position") == F.col("leader"), F.struct("first", "depth")
    )
    inner_interval = F.when(
        F.col("last") > F.col("leader"),
        F.struct(
            F.col("leader").alias("first"), (F.col("depth") + step).alias("depth")
        ),
    )
    return grouped_df.select(
        "position",
        "remaining",
        F.inline(F.array_compact(F.array(outer_interval, inner_interval))),
    )
