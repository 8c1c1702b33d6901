"""Building blocks of the ``*_sql`` modules.

Each of those states in plain DuckDB SQL, over views named like the input tables, what the jobs of the
module beside it return. The statements ignore scale and share no code with the jobs; tests compare the two.
"""

TICK_WINDOW = "w AS (PARTITION BY symbol ORDER BY ts, tick_id)"
CANDLE_WINDOW = "w AS (PARTITION BY symbol ORDER BY ts)"


def last(count: int) -> str:
    return f"OVER (w ROWS {count - 1} PRECEDING)"


def safe_divide(numerator: str, denominator: str, default: object = 0) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


def try_parse_json(text: str, kind: str = "OBJECT") -> str:
    """The text as JSON if it is a complete value of that kind, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{kind}' THEN {text}::JSON END END"


def number(document: str, path: str) -> str:
    text = f"json_extract_string({document}, '{path}')"
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN {text}::DOUBLE END"


def string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def extract_json_integer(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN json_extract_string({document}, '{path}')::BIGINT END"


def bucket(ts: str, minutes: object) -> str:
    return f"timezone('UTC', time_bucket(to_minutes({minutes}), timezone('UTC', {ts})))"


def milliseconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1000"


def deduplicate_by_timestamp(table: str, row_id: str) -> str:
    """The table without rows that another of the same symbol and time supersedes."""
    return f"(FROM {table} QUALIFY {row_id} = max({row_id}) OVER (PARTITION BY symbol, ts))"


def with_macd(source: str, value: str, order: str) -> str:
    """The source's rows with whole-history averages, by recursion one row at a time."""
    fast = f"ema_12 + (numbered.{value} - ema_12) * 2 / 13"
    slow = f"ema_26 + (numbered.{value} - ema_26) * 2 / 27"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {order}) AS step FROM {source}
    ), averages AS (
        SELECT symbol, step, {value} AS ema_12, {value} AS ema_26, 0::DOUBLE AS macd_signal FROM numbered WHERE step = 1
        UNION ALL
        SELECT numbered.symbol, numbered.step, {fast}, {slow}, macd_signal + (({fast}) - ({slow}) - macd_signal) / 5
        FROM averages JOIN numbered ON numbered.symbol = averages.symbol AND numbered.step = averages.step + 1
    )
    SELECT *, ema_12 - ema_26 AS macd, ema_12 - ema_26 - macd_signal AS macd_histogram
    FROM numbered JOIN averages USING (symbol, step)"""


def with_drawdown(source: str, order: str, keys: str = "symbol") -> str:
    """The source's rows with cumulative profit, its peak and the fall from it."""
    window = f"OVER (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return f"""
    SELECT *, greatest(0, max(cumulative_pnl) {window}) AS peak_pnl, peak_pnl - cumulative_pnl AS drawdown
    FROM (SELECT *, sum(coalesce(pnl, 0)) {window} AS cumulative_pnl FROM {source})"""


TRADE_METRICS = f"""
    count(pnl) AS total_trades,
    count(*) FILTER (pnl > 0) AS winning_trades,
    count(*) FILTER (pnl <= 0) AS losing_trades,
    {safe_divide("100 * winning_trades", "total_trades")} AS win_rate,
    coalesce(sum(pnl), 0) AS total_pnl,
    coalesce(max(drawdown), 0) AS max_drawdown"""
