"""Apply named SQL expressions to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_exprs(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns in one projection. Every expression is resolved against the input ``df``."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def select_exprs(df: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named expression."""
    return df.selectExpr(
        *kept, *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one aggregate per named expression."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items())
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that it is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the expression at every reference to the
    column in the predicate. It does not push such a filter below a generator.
    """
    return df.selectExpr("*", f"explode_outer(array({expr})) AS {name}")


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Build a CASE expression for the first reason in ``rules`` whose failure condition is true, or null if none is."""
    return "CASE {} END".format(
        " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
        )
    )
