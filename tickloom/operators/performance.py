"""PnL, drawdown and risk metrics over ordered trades. A trade is an order with a non-null ``pnl``.

A segment of trades is summarized by its total PnL, its maximum and minimum cumulative PnL, and its
maximum drawdown. Summaries of consecutive segments are mergeable. The same merge logic combines the
blocks of a long series and incrementally updates a stream's stored statistics with new orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs, select_exprs, aggregate_by
from tickloom.functions.numeric import double, safe_divide
from tickloom.operators.series import BLOCK_COLUMN, Series

ORDER_SORT_COLUMNS = ("ts", "order_id")
STARTING_CAPITAL = 1000.0


def profit_by_symbol(
    orders: DataFrame, order: Sequence[str] = ORDER_SORT_COLUMNS
) -> DataFrame:
    """Compute the ``profit_summary`` of each symbol in ``orders``."""
    series = Series.plan(orders, order)
    return profit_summary(series.assign(orders), series)


def profit_summary(orders: DataFrame, series: Series, **sum_exprs: str) -> DataFrame:
    """Compute trade counts, win rate, PnL extremes, maximum drawdown and the sums of ``sum_exprs`` per key.

    ``orders`` must already be assigned to the blocks of ``series``.
    """
    summary_df = _summarize_blocks(orders, series, **sum_exprs)
    if series.is_split:
        summary_df = combine_summaries(
            summary_df, series.keys, BLOCK_COLUMN, list(sum_exprs)
        )
    return add_rates(summary_df)


def add_rates(summary_df: DataFrame) -> DataFrame:
    """Add ``losing_trades`` and ``win_rate``. Break-even trades count as losses."""
    return with_exprs(
        summary_df,
        losing_trades="total_trades - winning_trades",
        win_rate=safe_divide("100 * winning_trades", "total_trades"),
    )


def combine_summaries(
    segments_df: DataFrame,
    keys: Sequence[str],
    order: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive segment summaries, sorted by ``order``, into one summary per key."""
    return aggregate_by(
        _chain_segments(segments_df, keys, order),
        keys,
        **{
            name: f"sum({name})"
            for name in ("total_trades", "winning_trades", "total_pnl", *sum_cols)
        },
        max_pnl="max(_start + max_pnl)",
        min_pnl="min(_start + min_pnl)",
        max_drawdown="max(_fall)",
    )


def _add_block_cumulative_pnl(df: DataFrame, series: Series) -> DataFrame:
    """Add the cumulative PnL and its running peak within each block, both starting at 0."""
    df = with_exprs(df, _total=f"sum(coalesce(pnl, 0)) {series.so_far}")
    return with_exprs(df, _peak=f"greatest(max(_total) {series.so_far}, 0)")


def _summarize_blocks(df: DataFrame, series: Series, **sum_exprs: str) -> DataFrame:
    return aggregate_by(
        _add_block_cumulative_pnl(df, series),
        series.partition,
        total_trades="count(pnl)",
        winning_trades="count_if(pnl > 0)",
        total_pnl="sum(coalesce(pnl, 0))",
        max_pnl="max(_peak)",
        min_pnl="least(min(_total), 0)",
        max_drawdown="max(_peak - _total)",
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )


def _chain_segments(
    segments_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add each segment's starting cumulative PnL and peak, and its maximum drawdown given those values."""
    preceding_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    df = with_exprs(
        segments_df, _start=f"coalesce(sum(total_pnl) {preceding_window}, 0)"
    )
    df = with_exprs(
        df, _start_peak=f"coalesce(max(_start + max_pnl) {preceding_window}, 0)"
    )
    return with_exprs(
        df, _fall="greatest(max_drawdown, _start_peak - (_start + min_pnl))"
    )


def profit_curve(
    orders: DataFrame, order: Sequence[str] = ORDER_SORT_COLUMNS
) -> DataFrame:
    """Return each order with its sequence number and the cumulative PnL, peak and drawdown after it."""
    series = Series.plan(orders, order)
    df = series.assign(orders)
    curve_df = with_exprs(
        _add_block_cumulative_pnl(df, series),
        trade_number=f"bigint(row_number() {series.in_order})",
    )
    max_drawdown_expr = f"max(_peak - _total) {series.so_far}"
    if series.is_split:
        blocks_df = _chain_segments(
            _summarize_blocks(series.cut_rows(df), series, _orders="1"),
            series.keys,
            BLOCK_COLUMN,
        )
        carry_df = select_exprs(
            blocks_df,
            *series.partition,
            "_start",
            "_start_peak",
            _start_number=f"sum(_orders) {series.earlier_blocks}",
            _start_fall=f"max(_fall) {series.earlier_blocks}",
        )
        curve_df = with_exprs(
            series.attach(curve_df, carry_df),
            trade_number="trade_number + coalesce(_start_number, 0)",
            _total="coalesce(_start, 0) + _total",
            _peak="greatest(_start_peak, coalesce(_start, 0) + _peak)",
        )
        max_drawdown_expr = f"greatest(_start_fall, {max_drawdown_expr})"
    return select_exprs(
        curve_df,
        *orders.columns,
        "trade_number",
        cumulative_pnl="_total",
        peak_pnl="_peak",
        drawdown="_peak - _total",
        max_drawdown=max_drawdown_expr,
    )


def risk_summary(orders: DataFrame, capital: float = STARTING_CAPITAL) -> DataFrame:
    """Compute the gross profit factor, per-trade Sharpe ratio and drawdown for each symbol with trades.

    Percentage drawdown is relative to peak equity: ``capital`` plus the peak PnL.
    """
    if capital <= 0:
        raise ValueError(f"Starting capital must be positive, not {capital}.")
    trades_df = orders.filter("pnl IS NOT NULL").select(
        "symbol", *ORDER_SORT_COLUMNS, "pnl"
    )
    gross_profit_expr = "sum(greatest(pnl, 0))"
    gross_loss_expr = "sum(greatest(0, -pnl))"
    return aggregate_by(
        profit_curve(trades_df),
        ["symbol"],
        trades_count="count(*)",
        win_rate="100 * count_if(pnl > 0) / count(*)",
        total_pnl="sum(pnl)",
        gross_profit=gross_profit_expr,
        gross_loss=gross_loss_expr,
        profit_factor=f"try_divide({gross_profit_expr}, {gross_loss_expr})",
        sharpe_ratio="IF(min(pnl) = max(pnl), NULL, try_divide(avg(pnl), stddev_samp(pnl)))",
        max_drawdown="max(drawdown)",
        capital=double(capital),
        max_drawdown_pct=f"max(100 * drawdown / ({double(capital)} + peak_pnl))",
    )


def order_summary(orders: DataFrame) -> DataFrame:
    """Compute order counts by side and outcome, mean confidence and net PnL per symbol."""
    return aggregate_by(
        orders,
        ["symbol"],
        order_count="count(*)",
        buy_count="count_if(side = 'BUY')",
        sell_count="count_if(NOT side <=> 'BUY')",
        winning_trades="count_if(pnl > 0)",
        losing_trades="count_if(pnl <= 0)",
        avg_confidence="avg(confidence)",
        net_pnl="sum(coalesce(pnl, 0))",
    )
