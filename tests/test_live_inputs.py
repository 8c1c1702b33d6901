"""Live inputs for a symbol's most recent ticks require only one buffer of lookback."""

import pytest

from tests.support import assert_tables_equal, at, override_block_size, frame
from tickloom.operators import training_sets
from tickloom.operators.live_indicators import BUFFER_TICKS


@pytest.mark.parametrize("block_rows", [None, 30])
def test_skipping_early_tick_indicators_preserves_later_inputs(
    spark, monkeypatch, block_rows
):
    rows = [
        {
            "tick_id": n,
            "symbol": "AB"[n >= 400],
            "ts": at(n),
            "price": 100.0 + n * n % 37,
            "volume": 1.0 + n % 7,
        }
        for n in range(440)
    ]
    ticks_df = frame(spark, "market_ticks", rows)
    row_counts = []
    expected_table = (
        training_sets.build_numbered_live_inputs(ticks_df)
        .filter("position > 8 * length div 10")
        .toArrow()
    )

    def add_indicators_spy(
        df, series, add_indicators=training_sets.add_live_indicators
    ):
        row_counts.append(series.trim(df).count())
        return add_indicators(df, series)

    monkeypatch.setattr(training_sets, "add_live_indicators", add_indicators_spy)
    with override_block_size(spark, block_rows):
        assert_tables_equal(
            training_sets.build_numbered_live_inputs(
                ticks_df, after="8 * length div 10"
            ),
            expected_table,
        )
    assert (expected_table.num_rows, row_counts) == (80 + 8, [80 + BUFFER_TICKS + 40])
