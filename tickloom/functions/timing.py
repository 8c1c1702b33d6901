"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime.fromtimestamp(0, UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Bar intervals supported by the exchange.
TIMEFRAMES = {
    "1m": MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "1h": HOUR,
    "4h": 4 * HOUR,
    "1d": DAY,
}
DEFAULT_TIMEFRAME = "15m"

_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_ISO_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_GENERAL_ISO_PATTERN = (
    r"(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Build a timestamp literal from a timezone-aware datetime."""
    return f"timestamp_micros({to_micros(dt - EPOCH)})"


def from_epoch_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime; PySpark collects timestamps as naive local datetimes."""
    return EPOCH + timedelta(microseconds=micros)


def floor_time(ts: str, interval: timedelta | str) -> str:
    """Floor ``ts`` to a multiple of ``interval``, given as a timedelta or a SQL expression in microseconds."""
    interval_micros = (
        to_micros(interval) if isinstance(interval, timedelta) else interval
    )
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {interval_micros}))"


def shift(ts: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {to_micros(offset)})"


def elapsed_ms(start: str, end: str) -> str:
    """Return ``end - start`` in signed, fractional milliseconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000)"


def utc_day(ts: str) -> str:
    return f"date_from_unix_date(int(unix_micros({floor_time(ts, DAY)}) div {to_micros(DAY)}))"


def utc_hour(ts: str) -> str:
    return f"int(pmod(unix_micros({ts}), {to_micros(DAY)}) div {to_micros(HOUR)})"


def utc_weekday(ts: str) -> str:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return f"weekday({utc_day(ts)})"


def timeframe_ms(timeframe: str) -> str:
    """Return a timeframe's duration in milliseconds; unknown names fall back to ``DEFAULT_TIMEFRAME``."""
    durations_ms = {
        name: to_micros(duration) // 1000 for name, duration in TIMEFRAMES.items()
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {millis}L" for name, millis in durations_ms.items()
    )
    return (
        f"CASE {timeframe} {when_clauses} ELSE {durations_ms[DEFAULT_TIMEFRAME]}L END"
    )


def parse_iso(text: str, need_zone: bool = False) -> str:
    """Parse an ISO 8601 timestamp, returning null if invalid. A missing zone means UTC, or null if ``need_zone``.

    Spark's built-in cast is both too lenient (it accepts ``2025``) and too strict (it rejects
    ``2025-03-01T10:00Z``), so the format is validated first and uncommon formats are normalized.
    """
    zone = _TIMEZONE_PATTERN if need_zone else f"{_TIMEZONE_PATTERN}?"
    rewritten = rf"regexp_replace({text}, r'^{_GENERAL_ISO_PATTERN}{zone}\z', '$1-$2-$3T$4:$5:$6.$7$8')"
    normalized = rf"concat(replace({rewritten}, ':.', ':00.'), IF({text} RLIKE r'^{_GENERAL_ISO_PATTERN}\z', 'Z', ''))"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^{_COMMON_ISO_PATTERN}{_TIMEZONE_PATTERN}\z' THEN {text}
        WHEN {text} RLIKE r'^{_GENERAL_ISO_PATTERN}{zone}\z' THEN {normalized}
    END AS timestamp)"""
