"""Shards of nearly equal bytes by histogram sort (Kale and Krishnan, 1993), with built-in functions only."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import unique_column_name
from tickloom.workspace import scratch_scope, stage

KEY_BITS = 56
PROBE_BITS = 8
ROW_OVERHEAD_BYTES = 16
MAX_PARTS = 1 << 15
_ID_BITS = 24


@dataclass(frozen=True)
class ShardingConfig:
    """``tolerance`` is how far a splitter may miss its target, as a share of one shard's bytes.

    A shard larger than ``part_bytes`` is sorted and written by several tasks. Beyond ``MAX_PARTS`` in all, the
    parts grow instead.
    """

    shards: int = 40
    tolerance: float = 0.002
    part_bytes: int = 256 << 20


class Probe(NamedTuple):
    """A key, with the exact bytes and rows of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class SplitTarget(NamedTuple):
    bytes_below: float
    slack: float
    starts_shard: bool


def row_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def content_key(seed: int = 0) -> Column:
    """A key that shuffles the texts and keeps equal ones adjacent; only its lowest bits tell their ids apart."""
    of_text = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "text"), 64 - KEY_BITS + _ID_BITS
    )
    return F.shiftleft(of_text, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - _ID_BITS
    )


def assign_shards(
    docs: DataFrame,
    settings: ShardingConfig = ShardingConfig(),
    key: Column | None = None,
) -> DataFrame:
    """Sort documents into shards of nearly equal bytes in one exchange, adding ``shard`` and a gapless ``slot``.

    ``key`` is an integer, taken modulo ``2 ** KEY_BITS`` and as 0 where null; the default is ``content_key()``.
    With it, equal texts share a shard unless no splitter around their group meets the tolerance.

    A null or empty text weighs only the row overhead, and a null id is an id like any other. Rows with the same
    key, such as repeated rows, get separate slots of one shard. Neither they nor a very long text can be divided,
    so the splitter then goes to the nearer side, and shards may stay empty. An empty table gives no rows.
    """
    key = F.coalesce(
        F.pmod(
            (content_key() if key is None else key).cast("long"), F.lit(1 << KEY_BITS)
        ),
        F.lit(0),
    )
    with scratch_scope():
        sized = stage(docs.select(key.alias("key"), row_bytes().alias("bytes")))
        splitters = find_splitters(
            sized,
            _compute_split_targets(sized.agg(F.sum("bytes")).first()[0] or 0, settings),
        )

    shard_of_part = [
        0,
        *accumulate(int(target.starts_shard) for _, target in splitters),
    ]
    rows_before_part = [0, *(probe.rows_below for probe, _ in splitters)]
    rows_before_shard = [
        0,
        *(probe.rows_below for probe, target in splitters if target.starts_shard),
    ]
    first_slots = [
        rows - rows_before_shard[shard]
        for rows, shard in zip(rows_before_part, shard_of_part)
    ]

    order = unique_column_name(docs, "_key")
    part = unique_column_name(docs, "_part")
    in_part = Window.partitionBy("shard", part).orderBy(order, "doc_id", "text")
    return (
        docs.withColumn(order, key)
        .withColumn(
            part, _bisect_right(F.col(order), [probe.key for probe, _ in splitters])
        )
        .withColumn(
            "shard", _long_array_literal(shard_of_part)[F.col(part)].cast("int")
        )
        .repartitionById(len(shard_of_part), F.col(part))
        .withColumn(
            "slot",
            _long_array_literal(first_slots)[F.col(part)]
            + F.row_number().over(in_part)
            - 1,
        )
        .drop(order, part)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    settings: ShardingConfig = ShardingConfig(),
    key: Column | None = None,
) -> DataFrame:
    """Write ``assign_shards`` to a new Parquet table with one folder per shard, and return that table."""
    sharded = assign_shards(docs, settings, key)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _compute_split_targets(
    total_bytes: int, settings: ShardingConfig
) -> list[SplitTarget]:
    shard_bytes = total_bytes / settings.shards
    parts = max(
        1,
        min(math.ceil(shard_bytes / settings.part_bytes), MAX_PARTS // settings.shards),
    )
    step = shard_bytes / parts
    return [
        SplitTarget(
            number * step,
            step / 2 if number % parts else settings.tolerance * shard_bytes,
            number % parts == 0,
        )
        for number in range(1, settings.shards * parts)
    ]


def find_splitters(
    sized: DataFrame, targets: Sequence[SplitTarget]
) -> list[tuple[Probe, SplitTarget]]:
    """A splitter for each target, in key order, from a table of ``key`` and ``bytes``.

    Each pass divides the key ranges that still hold an unmet target by ``2 ** PROBE_BITS`` probes and counts the
    bytes between them. That many rows per unmet target are all that is collected.
    """
    found = []
    unmet = {0: (Probe(0, 0, 0), list(targets))}
    shift = KEY_BITS
    while unmet:
        shift -= PROBE_BITS
        searched, unmet = unmet, {}
        for prefix, group in groupby(
            _collect_histogram(sized, list(searched), shift),
            lambda cell: cell.prefix >> PROBE_BITS,
        ):
            cells = list(group)
            start, wanted = searched[prefix]
            probes = _build_probes(cells, start, shift)
            for target in wanted:
                above = bisect_right(
                    probes,
                    target.bytes_below,
                    hi=len(cells),
                    key=lambda probe: probe.bytes_below,
                )
                miss, nearest = min(
                    (abs(p.bytes_below - target.bytes_below), p)
                    for p in probes[above - 1 : above + 1]
                )
                if miss <= target.slack or cells[above - 1].indivisible:
                    found.append((nearest, target))
                else:
                    unmet.setdefault(cells[above - 1].prefix, (probes[above - 1], []))[
                        1
                    ].append(target)
    return sorted(found)


def _collect_histogram(sized: DataFrame, prefixes: list[int], shift: int) -> list[Row]:
    cells = (
        sized.filter(F.shiftright("key", shift + PROBE_BITS).isin(prefixes))
        .groupBy(F.shiftright("key", shift).alias("prefix"))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.count("*").alias("rows"),
            (F.min("key") == F.max("key")).alias("indivisible"),
        )
    )
    return sorted(cells.collect())


def _build_probes(cells: Sequence[Row], start: Probe, shift: int) -> list[Probe]:
    probes = [start]
    for cell in cells:
        last = probes[-1]
        probes.append(
            Probe(
                (cell.prefix + 1) << shift,
                last.bytes_below + cell.bytes,
                last.rows_below + cell.rows,
            )
        )
    return probes


def _long_array_literal(values: Sequence[int]) -> Column:
    """An array constant that is one node of the plan, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _bisect_right(key: Column, bounds: Sequence[int]) -> Column:
    """How many of the sorted bounds are at most ``key``, by binary search."""
    table = _long_array_literal([*bounds, 1 << KEY_BITS])
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range((len(bounds) + 1).bit_length())))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(
            F.get(table, at + step - 1) <= key, at + step
        ).otherwise(at),
    )
