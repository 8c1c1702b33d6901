"""DataFrame helpers shared by the corpus operators: skew-safe aggregation and joins without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256

ResultColumnsFn = Callable[[Column], Mapping[str, Column]]
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def unique_column_name(df: DataFrame, name: str = "_result") -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salt(*cols: str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(NUM_SALT_BUCKETS))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_col: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates, such as ``first=(F.min, "id")``, to each row without shuffling a whole group to one task.

    Groups are salted by ``salt_col`` and aggregated per bucket. Only the partial aggregates are merged in one task,
    so each function must be able to merge its own results, as min, max and sum can. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", salt(salt_col))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [*keys, "_salt"]).drop("_salt")


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    result_fn: ResultColumnsFn,
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns ``result_fn`` builds from the matched struct (null if unmatched).

    ``keys`` maps lookup columns to expressions over ``df``; the join is null-safe. Materialize ``lookup_df`` first
    so that adaptive query execution can split skewed join keys.
    """
    entry_col = unique_column_name(df)
    entry = F.col(entry_col)
    join_conditions = [entry[key].eqNullSafe(expr) for key, expr in keys.items()]
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(entry_col)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(result_fn(entry))).drop(entry_col)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )
