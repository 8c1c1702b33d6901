"""A made-up, deliberately damaged copy of the sample tables that keeps only their keys and required columns."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import append_input_file
from tickloom.sources.tables import SCHEMAS

EDGE_CASE_STRINGS = {
    "symbol": ["", "it's \\ 100%", "x" * 300, "1e3", "雲"],
    "side": ["buy", ""],
    "prediction": ["up", "HOLD"],
    "route": ["LIVE", ""],
    "timeframe": ["", "15M", "1/2 h"],
    "model_version": ["010", ""],
}
NULLABLE_COLUMNS = {
    "market_ticks": (
        "volume",
        "bid",
        "ask",
        "high_24h",
        "low_24h",
        "price_change_pct",
        "source",
    ),
    "executed_orders": ("status", "pnl", "model_version", "confidence"),
    "tick_messages": ("message_key", "payload"),
    "performance_metrics": ("tags",),
    "model_runs": ("version", "metrics"),
}
# Shifts timestamps to around the Unix epoch (1970-01-01), where epoch arithmetic changes sign.
TIMESTAMP_SHIFT = timedelta(days=20147)


def _inject_edge_cases(table_name: str, row: dict) -> dict:
    """Inject edge-case values into a row. The RNG is seeded from the row, so duplicate rows stay identical."""
    rng = random.Random(repr(row))

    def mutate_value(column: str, value: object) -> object:
        roll = rng.random()
        if value is None or (
            roll < 0.1 and column in NULLABLE_COLUMNS.get(table_name, ())
        ):
            return None
        if column == "symbol" and roll > 0.6:
            return "HOT"
        if column in EDGE_CASE_STRINGS and roll < 0.25:
            return rng.choice(EDGE_CASE_STRINGS[column])
        if isinstance(value, float) or column == "direction":
            return -value if roll > 0.95 else 0 * value if roll > 0.9 else value
        if isinstance(value, int) and column.endswith("_id"):
            return value - 160_000_000_000
        if column == "version":
            return value % 12
        if column in ("ts", "logged_at", "received_at"):
            return (
                value.replace(second=0, microsecond=0) if roll < 0.5 else value
            ) - TIMESTAMP_SHIFT
        return value

    return {column: mutate_value(column, value) for column, value in row.items()}


def write_edge_case_tables(sample_dir: Path, data_dir: Path) -> None:
    for table_name in SCHEMAS:
        rows = [
            _inject_edge_cases(table_name, row)
            for row in pq.read_table(sample_dir / f"{table_name}.parquet").to_pylist()
        ]
        if table_name == "candles":
            rows = list({(row["symbol"], row["ts"]): row for row in rows}.values())
        append_input_file(data_dir, table_name, rows[::2])
        append_input_file(data_dir, table_name, rows[1::2])
