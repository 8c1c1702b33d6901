"""Point-in-time lookups: as-of joins and latest-row selection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.timing import DAY, shift
from tickloom.operators.series import BLOCK_COLUMN, Series
from tickloom.workspace import stage

# Right rows (side 0) sort before left rows (side 1) at the same timestamp, so exact matches are included.
_TIMELINE_ORDER = ("_at", "_side", "_tie")
_MAX_LISTED_SYMBOLS = 1000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    right_id: str,
    latest: Mapping[str, str],
    **options,
) -> DataFrame:
    """Join each left row to the latest right row for its symbol at or before its timestamp.

    See ``asof_join_in_blocks`` for the arguments.
    """
    _, joined_df = asof_join_in_blocks(left, right, right_id, latest, **options)
    return joined_df.drop(BLOCK_COLUMN, *_TIMELINE_ORDER)


def asof_join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    right_id: str,
    latest: Mapping[str, str],
    *,
    following: Mapping[str, str] | None = None,
    decode: Callable[[DataFrame], DataFrame] | None = None,
    max_age: timedelta | None = None,
    left_id: str | None = None,
    left_time: str = "ts",
    numbered: bool = False,
) -> tuple[Series, DataFrame]:
    """Run an as-of join, keeping the returned series' block partitioning so later windows need no shuffle.

    ``latest`` maps output column names to expressions over the latest right row, with ties on ``ts`` broken by
    the highest ``right_id``. The columns are null if there is no match or the match is older than ``max_age``.
    ``following`` does the same for the first right row strictly after the left timestamp, with no time limit.
    ``decode`` adds expensive right-side columns needed by those expressions and is skipped during planning.

    Both sides are unioned into one timeline and the right values are forward-filled, which takes one shuffle
    and never materialises row pairs. The integer ``left_id`` breaks ties between left rows and allows a skewed
    timestamp to be split across blocks. ``numbered`` adds each left row's ``position`` within its symbol.
    """
    structs = {
        "_latest": {"_known_at": "ts", **latest},
        **({"_following": following} if following else {}),
    }
    right = right.filter("symbol IS NOT NULL AND ts IS NOT NULL")
    left_events = with_exprs(
        left, _at=f"timestamp(`{left_time}`)", _side="1", _tie=left_id or "0L"
    )

    def build_timeline(right_events: DataFrame, **exprs: str) -> DataFrame:
        right_events = select_exprs(
            right_events, "symbol", _at="ts", _side="0", _tie=right_id, **exprs
        )
        return left_events.unionByName(right_events, allowMissingColumns=True)

    planning_df = build_timeline(right)
    series = Series.plan(
        planning_df,
        _TIMELINE_ORDER,
        before=1,
        after=1 if following else 0,
        neighbours="_side = 0",
    )
    df = build_timeline(
        decode(right) if decode else right,
        **{col: _named_struct_sql(structs[col]) for col in structs},
    )
    fill_exprs = {"_latest": f"last(_latest, true) {series.so_far}"}
    if following:
        fill_exprs["_following"] = (
            f"IF(_at IS NULL, NULL, lead(_following) IGNORE NULLS {series.in_order})"
        )
    df = with_exprs(series.spread(df), **fill_exprs)
    if numbered:
        df = series.running(df, planning_df, position="_side")
    df = series.trim(df).filter("_side = 1")
    if max_age is not None:
        df = with_exprs(
            df,
            _latest=f"IF(_at <= {shift('_latest._known_at', max_age)}, _latest, NULL)",
        )
    matched_cols = [
        *(f"_latest.{name}" for name in latest),
        *(f"_following.{name}" for name in following or ()),
    ]
    return series, df.selectExpr("*", *matched_cols).drop(*structs)


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    )


def row_hash(rows: DataFrame, id_col: str | None = None) -> str:
    """Build a ``left_id`` expression that hashes ``id_col`` (of any type), or all hashable columns if omitted."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    quoted_cols = (
        f"`{name.replace('`', '``')}`"
        for name in ([id_col] if id_col else hashable_cols)
    )
    return f"xxhash64({', '.join(quoted_cols)})"


def identity_mapping(*columns: str) -> dict[str, str]:
    """Return an ``asof_join`` column mapping that passes ``columns`` through unchanged."""
    return {name: name for name in columns}


def newest(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, "max_by", order, keys)


def oldest(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the first row per key by ``order``. Unlike ``dropDuplicates``, this defines which row is kept."""
    return _select_row_per_key(rows, "min_by", order, keys)


def _select_row_per_key(
    rows: DataFrame, agg_func: str, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    deduped_df = aggregate_by(
        rows, keys, _row=f"{agg_func}(struct({value_cols}), struct({', '.join(order)}))"
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def get_latest_per_symbol(
    rows: DataFrame, order: Sequence[str], limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return the latest ``limit`` rows per symbol, with rank 1 for the most recent.

    Spark pushes rank limits of up to 1,000 into each task before the shuffle.
    """
    order_by = ", ".join(f"{name} DESC" for name in order)
    ranked_df = with_exprs(
        rows,
        **{rank_col: f"row_number() OVER (PARTITION BY symbol ORDER BY {order_by})"},
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` appear in ``keys_df``, using a null-safe semi join."""
    renamed_df = select_exprs(keys_df, **{f"_wanted_{key}": key for key in keys})
    join_condition = F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys))
    return _prefilter_by_key(rows, keys_df, keys[0]).join(
        renamed_df.distinct(), join_condition, "left_semi"
    )


def _prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose ``key`` appears in ``keys_df``.

    Unlike a join, a short IN list can be pushed down so the scan skips data.
    """
    values = [
        value
        for (value,) in keys_df.select(key).distinct().take(_MAX_LISTED_SYMBOLS + 1)
    ]
    return (
        rows
        if len(values) > _MAX_LISTED_SYMBOLS or None in values
        else rows.filter(F.col(key).isin(values))
    )


def prune_history_for_batch(
    right: DataFrame, right_id: str, left: DataFrame, following: bool = False
) -> DataFrame:
    """Prune a long history to the rows that an as-of join with a micro-batch can match.

    For each symbol, keep the rows within its time range in the batch, plus the nearest row before that range (and
    after it, if ``following`` is set). The search for that row covers one day beyond the batch and is widened only
    for symbols with no match.
    """
    ranges = stage(
        aggregate_by(
            left.dropna(subset=["symbol", "ts"]),
            ["symbol"],
            _start="min(ts)",
            _end="max(ts)",
        )
    )
    bounds = ranges.selectExpr(
        "unix_micros(min(_start))", "unix_micros(max(_end))"
    ).first()
    if bounds[0] is None:
        return right.filter("false")
    start, end = (f"timestamp_micros({bound})" for bound in bounds)
    scan_start = shift(start, -DAY)
    scan_end = shift(end, DAY) if following else end

    def scan_history(symbols: DataFrame, time_filter: str) -> DataFrame:
        return _prefilter_by_key(right.filter(time_filter), symbols, "symbol").join(
            symbols, "symbol"
        )

    candidates_df = scan_history(ranges, f"ts BETWEEN {scan_start} AND {scan_end}")
    pruned_df = candidates_df.filter("ts BETWEEN _start AND _end")
    directions = [
        (newest, "ts < _start", f"ts < {scan_start}"),
        (oldest, "ts > _end", f"ts > {scan_end}"),
    ]
    for get_nearest, near_filter, far_filter in directions[: 1 + following]:
        near_df = stage(
            get_nearest(candidates_df.filter(near_filter), ("ts", right_id))
        )
        far_df = get_nearest(
            scan_history(ranges.join(near_df, "symbol", "left_anti"), far_filter),
            ("ts", right_id),
        )
        pruned_df = pruned_df.unionByName(near_df).unionByName(far_df)
    return stage(pruned_df.select(*right.columns))
