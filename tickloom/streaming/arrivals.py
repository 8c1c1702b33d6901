"""Stream deduplication and detection of out-of-order rows.

A job tracks a high-water mark for each key within which ids increase, such as a symbol or a topic partition.
Rows above the mark are new. Only the remaining rows are looked up in the job's log of processed rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickloom.functions.columns import aggregate_by
from tickloom.streaming.tables import AppendTable
from tickloom.workspace import stage_and_measure

logger = logging.getLogger(__name__)

QUARANTINE_SETTING = "spark.tickloom.quarantineOutOfOrder"


class OutOfOrder(Exception):
    """A new row arrived after a higher id, so a job that requires id order cannot process it."""


def deduplicate_batch(df: DataFrame, is_rejected: str) -> tuple[DataFrame, int, int]:
    """Return the staged distinct rows of a batch, the input row count, and the count of distinct rejected rows."""
    deduplicated = aggregate_by(df, df.columns, _deliveries="count(*)")
    staged, counts = stage_and_measure(
        deduplicated, "coalesce(sum(_deliveries), 0)", f"count_if({is_rejected})"
    )
    return staged.drop("_deliveries"), *counts


def drop_redeliveries(
    df: DataFrame, id_col: str, last_ids: DataFrame, log: AppendTable, batch_id: int
) -> DataFrame:
    """Drop rows logged by earlier batches, allowing any arrival order. ``last_ids`` holds ``last_id`` per key."""
    if not batch_id:
        return df
    in_order, late = _split_by_high_water_mark(df, id_col, last_ids, log, batch_id)
    return in_order.unionByName(late)


def enforce_id_order(
    df: DataFrame, id_col: str, last_ids: DataFrame, log: AppendTable, batch_id: int
) -> DataFrame:
    """Like ``drop_redeliveries``, but raise ``OutOfOrder`` for a new row below its high-water mark.

    The error is raised before the batch has any side effects. If ``QUARANTINE_SETTING`` is true, such rows are
    quarantined in the table ``<log>_out_of_order`` instead, and the job continues.
    """
    if not batch_id:
        return df
    in_order, late = _split_by_high_water_mark(df, id_col, last_ids, log, batch_id)
    if example := late.select(id_col).first():
        message = (
            f"{id_col} {example[0]} arrived in batch {batch_id}, after a higher id."
        )
        if log.spark.conf.get(QUARANTINE_SETTING, "false") != "true":
            raise OutOfOrder(
                f"{message} Run the job on all its input in a new folder, or set {QUARANTINE_SETTING}."
            )
        quarantine = AppendTable(
            log.spark,
            f"{log.folder.path}_out_of_order",
            late.schema.toNullable().toDDL(),
        )
        count = quarantine.append(late, batch_id)
        logger.warning(
            "%s %d such rows are set aside in %s",
            message,
            count,
            quarantine.folder.path,
        )
    return in_order


def _split_by_high_water_mark(
    df: DataFrame, id_col: str, last_ids: DataFrame, log: AppendTable, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    joined = df.join(last_ids, last_ids.drop("last_id").columns, "left")
    is_late = f"coalesce({id_col} <= last_id, false)"
    late = joined.filter(is_late).select(*df.columns)
    return joined.filter(f"NOT {is_late}").select(*df.columns), log.without_logged(
        late, [id_col], batch_id
    )
