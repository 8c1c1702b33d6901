"""Market time-series analytics on Spark: indicators, feature serving, models and backtests."""

__version__ = "0.1.0"
