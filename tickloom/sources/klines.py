"""Parsing, deduplication and fetch cursors for the exchange's paginated candle history API."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import (
    with_exprs,
    with_column_no_pushdown,
    first_failed_rule,
    select_exprs,
    aggregate_by,
)
from tickloom.functions.json_values import (
    END_TOKEN,
    parse_decimal,
    parse_with_end_marker,
)
from tickloom.functions.numeric import is_finite
from tickloom.functions.timing import timeframe_ms
from tickloom.operators.asof import oldest
from tickloom.operators.bars import OHLCV
from tickloom.operators.series import Series

# The supported timestamp range (years 1 to 9999) in epoch milliseconds.
_EARLIEST_MS = -62_135_596_800_000
_LATEST_MS = 253_402_300_799_999


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with its ``candles``, or a ``failure`` reason if it is invalid.

    A response body is an array of arrays, each starting with the open time, open, high, low, close and volume.
    One invalid candle fails the whole page, since a partially stored page would hide a gap from the cursor.
    """
    df = with_column_no_pushdown(
        pages,
        "_pair",
        parse_with_end_marker("body", f'[["{END_TOKEN}"]]', "array<array<string>>"),
    )
    open_time_expr = (
        r"IF(get(cells, 0) RLIKE r'^-?\d+\z', try_cast(get(cells, 0) AS bigint), NULL)"
    )
    ohlcv_exprs = (
        f"{parse_decimal(f'get(cells, {index})')} AS {name}"
        for index, name in enumerate(OHLCV, start=1)
    )
    is_complete = f"size(_pair) = 2 AND get(_pair, 1) = array(array('{END_TOKEN}'))"
    candles_expr = f"transform(get(_pair, 0), cells -> struct({open_time_expr} AS opened, {', '.join(ohlcv_exprs)}))"
    df = with_column_no_pushdown(
        df, "candles", f"IF({is_complete}, {candles_expr}, NULL)"
    )
    checks = [f"candle.opened BETWEEN {_EARLIEST_MS} AND {_LATEST_MS}"]
    checks += [is_finite(f"candle.{name}") for name in OHLCV]
    # Parsing values as strings hides whether they were quoted. The regex limits reparsing to bodies that may be affected.
    has_quoted_time = r"""body RLIKE r'\[\s*"' AND exists(
        from_json(body, 'array<array<variant>>'), cells -> schema_of_variant(get(cells, 0)) = 'STRING')"""
    rules = {
        "the request did not succeed": "NOT http_status <=> 200",
        "the body is not a JSON array of arrays": "candles IS NULL",
        "a candle is unreadable": f"exists(candles, candle -> ({' AND '.join(checks)}) IS NOT TRUE)",
        "an open time is text": has_quoted_time,
    }
    return select_exprs(
        df,
        "page_id",
        "symbol",
        "timeframe",
        "http_status",
        "candles",
        failure=first_failed_rule(rules),
    )


def get_failed_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter("failure IS NOT NULL").drop("candles")


def explode_candles(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per candle with its ``position`` in the page, keeping duplicates."""
    df = parsed_pages.filter("failure IS NULL").selectExpr(
        "page_id", "symbol", "timeframe", "posexplode(candles)"
    )
    ohlcv_exprs = {name: f"col.{name}" for name in OHLCV}
    return select_exprs(
        df,
        "page_id",
        "pos + 1 AS position",
        "symbol",
        "timeframe",
        ts="timestamp_millis(col.opened)",
        **ohlcv_exprs,
    )


def deduplicate_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate by symbol, timeframe and open time, keeping the first candle fetched."""
    deduplicated = oldest(
        candles, ("page_id", "position"), ("symbol", "timeframe", "ts")
    )
    return deduplicated.select("symbol", "timeframe", "ts", *OHLCV, "page_id")


def compute_fetch_cursors(candles: DataFrame) -> DataFrame:
    """Compute the fetched time range, gap count and next start time per symbol and timeframe."""
    open_times = with_exprs(
        candles.select("symbol", "timeframe", "ts").distinct(),
        history="to_json(array(symbol, timeframe))",
    )
    series, open_times = Series.plan_derived(
        open_times, candles, ("ts",), "history", before=1
    )
    intervals = with_exprs(
        series.spread(open_times),
        step_ms=timeframe_ms("timeframe"),
        _distance=f"unix_millis(ts) - unix_millis(lag(ts) {series.in_order})",
    )
    return aggregate_by(
        series.trim(intervals),
        ["symbol", "timeframe", "step_ms"],
        candle_count="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        next_start="timestamp_millis(unix_millis(max(ts)) + step_ms)",
        gap_count="count_if(_distance > step_ms)",
    )
