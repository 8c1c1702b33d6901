"""Deduplicate runs of lines with a suffix array, keeping the first occurrence. No Python runs on executors."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import with_group_aggregates, with_lookup
from tickloom.llm.staging import stage, stored
from tickloom.llm.suffix_array import build_suffix_array, find_longest_previous_matches

_DOCUMENT_KEYS = ("doc_id", "text_hash")
# Match a line break only before a non-blank line, so that blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\x0B\f\r]*+\S)"


@dataclass(frozen=True)
class MinRunSize:
    """Minimum line and character counts that a repeated run must both reach to be removed.

    The defaults remove every repeated run, because boilerplate is often a single short line.
    """

    min_lines: int = 1
    min_chars: int = 0


def remove_repeated_lines(
    docs: DataFrame, size: MinRunSize = MinRunSize()
) -> DataFrame:
    """Remove from ``text`` every maximal run of lines that meets ``size`` and also starts at an earlier position.

    Positions are ordered by ``doc_id``, then line, so the first occurrence of every line is kept. Runs never cross
    documents, but may repeat within one. Lines are trimmed and compared by a 128-bit hash. Blank lines are not
    compared and stay attached to the preceding line. Adds ``removed_lines`` and ``removed_runs``, the latter as
    half-open ``[start, end)`` ranges; neither counts those blank lines. ``copies`` lists the maximal runs
    themselves, which may overlap, each with the ``source_id`` and ``source_line`` of its earlier occurrence.

    Every row is returned, possibly with empty text. Null, empty and blank texts are unchanged, and long texts are
    not truncated. Null ids sort last. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Empty input returns no rows.
    """
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    return with_lookup(docs, _find_runs_to_delete(docs, size), join_keys, _remove_runs)


@stored
def _find_runs_to_delete(docs: DataFrame, size: MinRunSize) -> DataFrame:
    meets_min_size = (F.col("end") - F.col("start") >= size.min_lines) & (
        F.col("chars") >= size.min_chars
    )
    return _merge_runs_by_document(find_repeated_runs(docs).filter(meets_min_size))


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find right-maximal runs that also start at an earlier position. These include all maximal repeated runs.

    The earlier position is returned as ``source_id`` and ``source_line``.
    A segment of consecutive repeated lines that exactly duplicates an earlier segment is returned as is. Only
    distinct segments enter the suffix array, so its size does not grow with the number of duplicates.
    """
    segments = stage(_group_consecutive_lines(_find_repeated_lines(docs)))
    segments_with_earliest = stage(
        with_group_aggregates(
            segments, ["line_ids"], "place", earliest=(F.min, "place")
        ).drop("line_ids")
    )
    duplicate_segments = segments_with_earliest.filter("place > earliest").selectExpr(
        *_DOCUMENT_KEYS,
        "start",
        "end",
        "chars",
        "earliest.doc_id AS source_id",
        "earliest.start AS source_line",
    )

    symbols = stage(
        segments_with_earliest.filter("place = earliest")
        .orderBy("place")
        .select(*_DOCUMENT_KEYS, "end", F.inline("lines"))
        .withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "remaining": F.col("end") - F.col("line"),
            }
        )
    )
    suffix_array = build_suffix_array(
        symbols.select("position", "remaining", F.col("line_id").alias("symbol"))
    )
    partial_matches = (
        find_longest_previous_matches(suffix_array)
        .join(symbols, "position")
        .withColumn("last", F.col("position") + F.col("depth") - 1)
        .join(
            symbols.selectExpr(
                "position AS last", "chars_before + chars AS chars_at_end"
            ),
            "last",
        )
        .join(
            symbols.selectExpr(
                "position AS first", "doc_id AS source_id", "line AS source_line"
            ),
            "first",
        )
        .withColumns({"start": F.col("line"), "end": F.col("line") + F.col("depth")})
        .withColumn("chars", F.col("chars_at_end") - F.col("chars_before"))
    )
    return duplicate_segments.unionByName(
        partial_matches.select(*duplicate_segments.columns)
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, each with a ``line_id``. Only these can be in a repeated run."""
    hash_cols = ["high", "low"]
    lines = stage(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEYS,
            F.posexplode(F.split("text", _LINE_BREAK)).alias("line", "content"),
        )
        .withColumn("content", F.btrim("content", F.lit(string.whitespace)))
        .select(
            *_DOCUMENT_KEYS,
            "line",
            F.length("content").alias("chars"),
            *(
                F.xxhash64(F.lit(hash_col), "content").alias(hash_col)
                for hash_col in hash_cols
            ),
        )
    ).filter("chars > 0")
    repeated_hashes = lines.groupBy(*hash_cols).count().filter("count > 1")
    # Materializing keeps the ids stable and lets adaptive execution split join partitions skewed by frequent lines.
    line_ids = stage(
        repeated_hashes.select(
            *hash_cols, F.monotonically_increasing_id().alias("line_id")
        )
    )
    return lines.join(line_ids, hash_cols).drop(*hash_cols).distinct()


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Return one row per maximal segment of consecutive lines in a document (gaps and islands)."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("line")
    return (
        lines.withColumn("stretch", F.col("line") - F.row_number().over(doc_window))
        .withColumn("chars_before", F.sum("chars").over(doc_window) - F.col("chars"))
        .groupBy(*_DOCUMENT_KEYS, "stretch")
        .agg(
            F.min("line").alias("start"),
            (F.max("line") + 1).alias("end"),
            F.sum("chars").alias("chars"),
            F.sort_array(
                F.collect_list(F.struct("line", "line_id", "chars", "chars_before"))
            ).alias("lines"),
        )
        .withColumn("line_ids", F.col("lines.line_id"))
        .withColumn(
            "place",
            F.struct(F.isnull("doc_id").alias("unnumbered"), *_DOCUMENT_KEYS, "start"),
        )
    )


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's maximal runs as ``copies`` and merge them into non-overlapping ranges as ``runs``."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    copy_struct = F.struct("start", "end", "source_id", "source_line")
    return (
        runs.withColumn(
            "reached",
            F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("reached IS NULL OR end > reached")
        .withColumn(
            "opened_at",
            F.max(F.expr("IF(start < reached, NULL, start)")).over(doc_window),
        )
        .groupBy(*_DOCUMENT_KEYS, "opened_at")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_list(copy_struct).alias("copies"),
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"),
            F.sort_array(F.flatten(F.collect_list("copies"))).alias("copies"),
        )
    )


def _remove_runs(found: Column) -> dict[str, Column]:
    runs = found["runs"]

    def drop_duplicate_lines(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines to a lambda argument so that the text is split once rather than once per run.
    remaining_lines = F.transform(
        F.array(F.split("text", _LINE_BREAK)), drop_duplicate_lines
    )[0]
    removed_runs = F.coalesce(runs, F.array())
    return {
        "text": F.when(runs.isNull(), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "removed_lines": F.aggregate(
            removed_runs,
            F.lit(0).cast("long"),
            lambda acc, run: acc + run["end"] - run["start"],
        ),
        "removed_runs": removed_runs,
        "copies": F.coalesce(found["copies"], F.array()),
    }
