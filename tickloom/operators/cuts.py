"""Range-partition large keys into blocks and assign rows to those blocks. See ``series`` for usage."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.workspace import estimate_size_bytes, stage

BLOCK_ROWS_SETTING = "spark.tickloom.blockRows"

# Below these sizes, finding boundaries and propagating state across them costs more time than it saves.
SMALL_TABLE_BYTES = 8 << 20
SHORT_KEY_ROWS = 50_000
MIN_BLOCK_ROWS = 10_000
USUAL_BLOCK_ROWS = 1_000_000
# Caps the sample, the boundary table and all broadcast carry-over state, regardless of input size.
MAX_CUTS = 50_000

MIN_TASKS = 4
MIN_TASK_ROWS = 18_000
MIN_TASK_BYTES = 256 << 10
# Keys and blocks are hash-partitioned across tasks, so each core needs several of each to balance the load.
BLOCKS_PER_CORE = 12
TASKS_PER_CORE = 3
# Once MAX_CUTS forces larger blocks, use more tasks than blocks so that few tasks receive two.
MAX_TASKS = 4 * MAX_CUTS

SAMPLES_PER_BLOCK = 64
# Samples per block for each row of lookback or lookahead; overlap then adds about an eighth to a split key.
SAMPLES_PER_OVERLAP_ROW = 8
NODE_BITS = 5


def _configured_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, "0"))


def is_small(df: DataFrame) -> bool:
    """Return whether a table is small enough to skip profiling. Affects only the query plan, never the result."""
    return (
        not _configured_block_rows(df) and estimate_size_bytes(df) <= SMALL_TABLE_BYTES
    )


@dataclass(frozen=True)
class PartitionSizing:
    """A table's task count and block size. Keys above ``longest_whole`` rows split into blocks of about ``block_rows``."""

    total: int
    longest_whole: int
    block_rows: int
    tasks: int
    long_keys: Mapping[object, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, key: str, task_rows: int = USUAL_BLOCK_ROWS
    ) -> PartitionSizing:
        """Compute the sizing from one count per key, which gives the total and the large keys. Small tables skip the count."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        if is_small(df):
            num_tasks = max(
                MIN_TASKS, min(cores, estimate_size_bytes(df) // MIN_TASK_BYTES)
            )
            return replace(cls.for_rows(0, cores), tasks=num_tasks)
        configured_rows = _configured_block_rows(df)
        # Every count is also added to the null key, which therefore holds the grand total and sorts first.
        is_split_candidate = (
            f"{key} IS NOT NULL AND _rows > {configured_rows or SHORT_KEY_ROWS}"
        )
        label_expr = (
            f"explode(IF({is_split_candidate}, array({key}, NULL), array(NULL)))"
        )
        counts_df = select_exprs(
            aggregate_by(df, [key], _rows="count(*)"), "_rows", label=label_expr
        )
        totals_df = aggregate_by(counts_df, ["label"], _rows="sum(_rows)")
        row_counts = dict(totals_df.orderBy(F.desc("_rows")).take(MAX_CUTS + 1))
        sizing = cls.for_rows(
            row_counts.pop(None, 0), cores, configured_rows, task_rows
        )
        return replace(
            sizing,
            long_keys={
                name: n for name, n in row_counts.items() if n > sizing.longest_whole
            },
        )

    @classmethod
    def for_rows(
        cls,
        total: int,
        cores: int,
        configured_rows: int = 0,
        task_rows: int = USUAL_BLOCK_ROWS,
    ) -> PartitionSizing:
        """Compute the sizing for ``total`` rows.

        Unless a block size is configured, a key is split when it would cause a straggler or overload a task.
        """
        split_threshold = configured_rows or min(
            max(min(2 * total // cores, total // 4), SHORT_KEY_ROWS), task_rows
        )
        block_rows = configured_rows or min(
            max(total // (cores * BLOCKS_PER_CORE), MIN_BLOCK_ROWS), task_rows
        )
        min_rows = total // MAX_CUTS + 1
        parallelism = min(total // MIN_TASK_ROWS, TASKS_PER_CORE * cores)
        num_tasks = max(MIN_TASKS, parallelism, min(total // task_rows, MAX_TASKS))
        return cls(
            total, max(split_threshold, min_rows), max(block_rows, min_rows), num_tasks
        )


@dataclass(frozen=True)
class BlockBoundaries:
    """Block boundaries of the large keys, materialized as a table of *edges*, at most three per boundary.

    A row's *point* is its sort key, a struct of its order columns, so any type that Spark can sort is supported.
    An edge marks where rows start belonging to the next ``home`` block, or where the ``first`` or ``last`` block
    that needs them as overlap changes. A key's edges form a search tree with ``2 ** NODE_BITS`` edges per node.
    Each level is identified by the stride between its edges and takes one broadcast join to search.
    """

    is_cut: Column
    is_neighbour: str
    key: str
    point: str
    tree: DataFrame
    strides: Sequence[int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        sizing: PartitionSizing,
        before: int,
        after: int,
        neighbours: str,
        fading: int = 0,
    ) -> BlockBoundaries | None:
        """Choose boundaries at regular intervals in a sample of the large keys. Return None if no key needs splitting."""
        if not sizing.long_keys:
            return None
        is_split_key = F.col(key).isin(list(sizing.long_keys))
        sort_key = f"struct({', '.join(f'{name} AS by_{index}' for index, name in enumerate(order))})"
        samples_per_block = min(
            sizing.block_rows,
            max(SAMPLES_PER_BLOCK, SAMPLES_PER_OVERLAP_ROW * (before + after)),
        )
        max_boundaries = 2 * max(sizing.long_keys.values()) // sizing.block_rows
        strides = list(
            takewhile(
                lambda stride: stride <= 3 * max_boundaries,
                (1 << bits for bits in count(0, NODE_BITS)),
            )
        )

        fraction = samples_per_block / sizing.block_rows
        sample_df = df.filter(is_split_key).sample(fraction, seed=0)
        before = max(before, _sample_size_upper_bound(fading, fraction))
        # Deduplicate: rows with the same sort key cannot be separated, so they must not count as each other's neighbours.
        points_df = (
            select_exprs(sample_df, _key=key, point=sort_key, is_neighbour=neighbours)
            .repartition("_key")
            .distinct()
        )
        tree = _build_search_tree(
            _compute_edges(points_df, samples_per_block, max_boundaries, before, after),
            strides,
        )
        return cls(is_split_key, neighbours, key, sort_key, stage(tree), strides[::-1])

    def locate(self, df: DataFrame, block_col: str) -> DataFrame:
        """Add each row's block ID (0 for unsplit keys) and ``_reach``, the offsets of all blocks that need the row."""
        located_df = with_exprs(df, _probe=_edge_sql(self.point), _passed="0")
        for stride in self.strides:
            nodes = F.broadcast(self.tree.filter(f"stride = {stride}").drop("stride"))
            located_df = with_exprs(
                located_df.join(
                    nodes, F.expr(f"{self.key} = _key AND _passed = _node"), "left"
                ),
                _slot="0",
            )
            for bit in reversed(range(NODE_BITS)):
                candidate_slot = f"_slot + {1 << bit}"
                located_df = with_exprs(
                    located_df,
                    _slot=f"IF(get(_edges, {candidate_slot}) <= _probe, {candidate_slot}, _slot)",
                )
            located_df = with_exprs(
                located_df,
                _passed=f"shiftleft(_passed, {NODE_BITS}) + _slot",
                _found="get(_blocks, _slot)",
            )
            located_df = located_df.drop(*nodes.columns, "_slot")
        overlap_offsets = (
            "sequence(_found.first - _found.home, _found.last - _found.home)"
        )
        block_offsets = f"IF(_found IS NOT NULL AND {self.is_neighbour}, {overlap_offsets}, array(0))"
        return with_exprs(
            located_df, _reach=block_offsets, **{block_col: "coalesce(_found.home, 0)"}
        ).drop("_probe", "_passed", "_found")


def _sample_size_upper_bound(num_rows: int, fraction: float) -> int:
    """Return a size that a sample of ``num_rows`` rows exceeds with probability below 2**-64 (Bernstein's inequality)."""
    return min(
        num_rows,
        math.ceil(num_rows * fraction + 10 * math.sqrt(num_rows * fraction) + 30),
    )


def _edge_sql(point: str, after: bool = False) -> str:
    """Return SQL for an edge at or just after ``point``. An edge with a null point sorts before all rows."""
    return f"named_struct('point', {point}, 'after', {after})"


def _compute_edges(
    points_df: DataFrame, step: int, max_boundaries: int, before: int, after: int
) -> DataFrame:
    """Return each key's edges, numbered from 0, with the ``blocks`` assigned to rows from that edge onward."""
    ordered_window = "OVER (PARTITION BY _key ORDER BY point)"
    neighbour_point = "IF(is_neighbour, point, NULL)"
    # If the sample has too few neighbours, the bound is null and the overlap extends to that end of the key.
    boundaries = with_exprs(
        points_df,
        needed_from=(
            f"lag({neighbour_point}, {before}) IGNORE NULLS {ordered_window}"
            if before
            else "point"
        ),
        needed_until=(
            f"lead({neighbour_point}, {after}) IGNORE NULLS {ordered_window}"
            if after
            else "point"
        ),
        position=f"row_number() {ordered_window}",
        length="count(*) OVER (PARTITION BY _key)",
    ).filter(
        f"position % {step} = 0 AND position <= {step * max_boundaries} AND length - position >= {step // 2}"
    )
    edge_exprs = {
        "origin": f"IF(position = {step}, {_edge_sql('IF(false, point, NULL)')}, NULL)",
        "first": f"IF(needed_until IS NULL, NULL, {_edge_sql('needed_until', after > 0)})",
        "home": _edge_sql("point"),
        "last": _edge_sql("needed_from"),
    }
    edge_structs = ", ".join(
        f"named_struct('kind', '{kind}', 'edge', {edge})"
        for kind, edge in edge_exprs.items()
    )
    cumulative_window = (
        "OVER (PARTITION BY _key ORDER BY edge ROWS UNBOUNDED PRECEDING)"
    )
    running_counts = ", ".join(
        f"'{kind}', int(count_if(kind = '{kind}') {cumulative_window})"
        for kind in ("first", "home", "last")
    )
    edges = boundaries.selectExpr("_key", f"inline(array({edge_structs}))").filter(
        "edge IS NOT NULL"
    )
    return with_exprs(
        edges,
        number=f"int(count(*) {cumulative_window}) - 1",
        blocks=f"named_struct({running_counts})",
    )


def _build_search_tree(edges: DataFrame, strides: Sequence[int]) -> DataFrame:
    levels = edges.selectExpr(
        "*", f"explode(array({', '.join(map(str, strides))})) AS stride"
    )
    node_edges = with_exprs(
        levels.filter("number % stride = 0"),
        _node=f"int(number div shiftleft(stride, {NODE_BITS}))",
    )
    node_keys = ["_key", "stride", "_node"]
    nodes = aggregate_by(
        node_edges,
        node_keys,
        entries="sort_array(collect_list(struct(number, edge, blocks)))",
    )
    return select_exprs(
        nodes, *node_keys, _edges="entries.edge", _blocks="entries.blocks"
    )
