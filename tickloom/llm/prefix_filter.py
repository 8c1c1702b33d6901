"""Exact prefix filtering for set similarity joins (Xiao, Wang, Lin and Yu, 2008).

Sort each set's shingles by ascending document frequency. If two sets share c shingles, the first shared shingle comes
before the last c - 1 entries of each set. At Jaccard similarity t, c is at least t times the size of the larger set
and 2t / (1 + t) times the size of the smaller one. That shingle must therefore be in a short prefix of the larger set
and in an even shorter prefix of the smaller set. Shingles in this shorter prefix are marked ``leading``.

Pages that share a template but fall below the threshold have enough rarer shingles to fill their leading positions.
Template shingles are then never leading, so they generate no candidate pairs between those pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.staging import stage


def get_prefix_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``doc_id``, ``shingle`` and ``leading`` for shared prefix shingles that are leading in at least one set.

    ``sets_df`` has ``doc_id`` and an array of distinct ``shingles``. Any two sets with a Jaccard similarity of at
    least ``threshold_pct`` percent each get a row for the same shingle, and at least one of those rows is leading.
    """
    indexed_df = stage(
        sets_df.select(
            "doc_id", "shingles", F.monotonically_increasing_id().alias("number")
        )
    )
    exploded_df = indexed_df.select(
        "number",
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_counts_df = stage(exploded_df.groupBy("shingle").count().filter("count > 1"))
    # Rank by descending frequency so that shingles unique to one set can be omitted without shifting the ranks.
    ranked_df = (
        exploded_df.join(shared_counts_df, "shingle")
        .groupBy("number", "doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False).alias(
                "by_frequency"
            )
        )
        .selectExpr(
            "doc_id", "size", "posexplode(by_frequency.shingle) AS (commoner, shingle)"
        )
    )
    prefix_df = stage(
        ranked_df.filter(
            f"100L * (commoner + 1) >= {threshold_pct}L * size"
        ).selectExpr(
            "doc_id",
            "shingle",
            f"{100 + threshold_pct}L * (commoner + 1) >= {2 * threshold_pct}L * size AS leading",
        )
    )
    return prefix_df.join(
        stage(prefix_df.filter("leading").select("shingle").distinct()), "shingle"
    )
