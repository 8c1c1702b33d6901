"""Safe arithmetic expressions that work with or without ANSI mode."""

INFINITY = "double('inf')"


def double(value: float) -> str:
    """Build a double literal; Spark SQL would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def safe_divide(numerator: str, denominator: str, default: float = 0) -> str:
    """Return the quotient, or ``default`` if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), {double(default)})"


def is_finite(value: str) -> str:
    """Check whether a value is finite. This also excludes NaN, which Spark orders above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite(value: str, default: float = 0) -> str:
    """Replace null, NaN and infinite values with ``default``."""
    return f"IF({is_finite(value)}, {value}, {double(default)})"


def percent_change(value: str, base: str) -> str:
    """Compute the percentage change from ``base`` to ``value``, or 0 if ``base`` is 0 or either is null."""
    return safe_divide(f"100 * ({value} - {base})", base)


def true_range(high: str, low: str, prev_close: str) -> str:
    """Compute the true range, falling back to ``high - low`` if the previous close is null."""
    return f"greatest({high} - {low}, abs({high} - {prev_close}), abs({low} - {prev_close}))"
