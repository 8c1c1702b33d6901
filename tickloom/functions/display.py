"""Format numbers, times and status labels for the dashboard."""

from decimal import Decimal

from tickloom.functions.numeric import double
from tickloom.functions.timing import DAY, to_micros


def format_grouped_decimal(value: str, places: int) -> str:
    """Format a double like ``1,234.50``, applying half-even rounding to its exact binary value.

    ``format_number`` does the same, except that it treats the double closest to half a unit in the last
    decimal place as an exact tie. That value is rounded explicitly here.
    """
    unit = Decimal(1).scaleb(-places)
    half = float(unit / 2)
    rounded_half = double(unit if Decimal(half) > unit / 2 else 0)
    return f"format_number(IF(abs({value}) = {double(half)}, sign({value}) * {rounded_half}, {value}), {places})"


def format_plain_decimal(value: str, places: int) -> str:
    """Format a double like ``format_grouped_decimal``, but without thousands separators."""
    return f"replace({format_grouped_decimal(value, places)}, ',', '')"


def format_time_of_day(ts: str) -> str:
    """Format a timestamp as ``HH:mm:ss`` in UTC."""
    seconds = f"(pmod(unix_micros({ts}), {to_micros(DAY)}) div 1000000)"
    return f"format_string('%02d:%02d:%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"


def confidence_band(confidence: str) -> str:
    return f"CASE WHEN {confidence} >= 0.60 THEN 'High' WHEN {confidence} >= 0.55 THEN 'Moderate' ELSE 'Low' END"


def latency_status(latency_ms: str) -> str:
    return f"CASE WHEN {latency_ms} < 10 THEN 'Good' WHEN {latency_ms} < 50 THEN 'Fair' ELSE 'Poor' END"


def win_status(win_rate: str) -> str:
    return f"IF({win_rate} >= 50, 'Pass', 'Low')"
