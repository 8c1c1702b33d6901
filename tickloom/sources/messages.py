"""Wire formats of the live feed: exchange ticker frames and internal tick messages.

Malformed input never raises. Invalid rows get a ``rejection`` reason or null values instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs, first_failed_rule, select_exprs
from tickloom.functions.json_values import (
    JsonObject,
    as_integer,
    as_number,
    as_string,
    as_whole_number,
    is_present,
    is_not_null,
)
from tickloom.functions.timing import elapsed_ms, parse_iso
from tickloom.operators.live_indicators import TICK_INPUTS
from tickloom.sources.market_store import TEXT_LIMITS

SOURCE = "exchange"
NOT_AN_OBJECT = "payload is not a JSON object"
# Matches the ``parse_feed_messages`` rows that have the fields required to compute features.
IS_TICK = "(symbol IS NOT NULL AND price IS NOT NULL)"

# Maps each field to its one-letter key in a ticker frame.
FRAME_KEYS = {
    "price": "c",
    "volume": "v",
    "bid": "b",
    "ask": "a",
    "high_24h": "h",
    "low_24h": "l",
    "price_change_24h": "p",
    "price_change_pct": "P",
}
TRADES_KEY = "n"
EVENT_TIME_KEY = "E"

MESSAGE_FIELDS = {
    "timestamp": "timestamp",
    "event_time": "bigint",
    "symbol": "string",
    **dict.fromkeys(FRAME_KEYS, "double"),
    "trades_count": "bigint",
    "source": "string",
}
_WIRE_OPTIONS = r"map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSxxx', 'ignoreNullFields', 'false')"


def frames_to_messages(frames: DataFrame) -> DataFrame:
    """Convert ticker frames to tick messages, each with its source ``frame`` and any ``rejection`` reason.

    A missing numeric field defaults to 0, but a non-numeric value rejects the frame.
    """
    frame = JsonObject("payload", [*FRAME_KEYS.values(), TRADES_KEY, EVENT_TIME_KEY])
    df = with_exprs(
        frame.parse(frames),
        **{name: as_number(frame[key]) for name, key in FRAME_KEYS.items()},
        trades_count=as_whole_number(frame[TRADES_KEY]),
    )
    field_keys = {**FRAME_KEYS, "trades_count": TRADES_KEY}
    rules = {
        f"{name} is unreadable": f"{name} IS NULL AND {is_present(frame[key])}"
        for name, key in field_keys.items()
    }
    df = with_exprs(
        df,
        rejection=first_failed_rule(
            {NOT_AN_OBJECT: f"NOT {frame.is_complete}", **rules}
        ),
        timestamp="received_at",
        event_time=as_integer(frame[EVENT_TIME_KEY]),
        source=f"'{SOURCE}'",
        **{name: f"coalesce({name}, 0)" for name in field_keys},
    )
    return select_exprs(
        with_exprs(df, frame="payload"),
        message_id="frame_id",
        logged_at="received_at",
        message_key="symbol",
        payload=f"to_json(struct({', '.join(MESSAGE_FIELDS)}), {_WIRE_OPTIONS})",
        frame="frame",
        rejection="rejection",
    )


def with_partition(messages: DataFrame) -> DataFrame:
    """Default ``topic_partition`` to 0 for sources without that column, such as a file-based topic."""
    return (
        messages
        if "topic_partition" in messages.columns
        else with_exprs(messages, topic_partition="0")
    )


def decode_published_ticks(messages: DataFrame) -> DataFrame:
    """Decode messages produced by ``frames_to_messages``, which need no validation."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    decoded = select_exprs(
        messages, "message_id", tick=f"from_json(payload, '{schema}')"
    )
    return decoded.select("message_id", "tick.*").withColumnRenamed("timestamp", "ts")


def validate_archive_ticks(messages: DataFrame) -> DataFrame:
    """Validate messages against the archive's column constraints, filling missing fields with defaults.

    The raw ``payload`` is retained only for rejected messages.
    """
    numeric_fields = ("price", "volume", "bid", "ask")
    message = JsonObject("payload", ["timestamp", "symbol", *numeric_fields, "source"])
    df = with_exprs(
        message.parse(with_partition(messages)),
        timestamp=parse_iso(as_string(message["timestamp"])),
        **{name: as_string(message[name]) for name in ("symbol", "source")},
        **{name: as_number(message[name]) for name in numeric_fields},
    )
    rules = {
        NOT_AN_OBJECT: f"NOT {message.is_complete}",
        "symbol is missing": "symbol IS NULL",
        **{
            f"{name} is too long": f"length({name}) > {TEXT_LIMITS[name]}"
            for name in ("symbol", "source")
        },
        **{
            f"{name} is unreadable": f"{name} IS NULL AND {is_not_null(message[name])}"
            for name in message.keys
        },
    }
    return select_exprs(
        with_exprs(df, rejection=first_failed_rule(rules)),
        "message_id",
        "topic_partition",
        "logged_at",
        "rejection",
        payload="IF(rejection IS NULL, NULL, payload)",
        ts="coalesce(timestamp, logged_at)",
        symbol="symbol",
        **{name: f"coalesce({name}, 0)" for name in numeric_fields},
        source="coalesce(source, 'unknown')",
    )


def parse_feed_ticks(
    messages: DataFrame, numeric_fields: tuple[str, ...] = TICK_INPUTS
) -> DataFrame:
    """Return the ``parse_feed_messages`` rows with a non-null symbol."""
    return parse_feed_messages(messages, numeric_fields).filter("symbol IS NOT NULL")


def parse_feed_messages(
    messages: DataFrame, numeric_fields: tuple[str, ...] = TICK_INPUTS
) -> DataFrame:
    """Parse all messages permissively: a field that is missing or has the wrong type becomes null.

    ``data_age_ms`` is 0 unless the message timestamp is valid and includes a time zone.
    """
    message = JsonObject("payload", ["timestamp", "symbol", *numeric_fields])
    sent_at = parse_iso(as_string(message["timestamp"]), need_zone=True)
    return select_exprs(
        message.parse(messages),
        "message_id",
        ts="logged_at",
        symbol=as_string(message["symbol"]),
        **{name: as_number(message[name]) for name in numeric_fields},
        data_age_ms=f"coalesce({elapsed_ms(sent_at, 'logged_at')}, 0)",
    )


def compute_delivery_latencies(messages: DataFrame) -> DataFrame:
    """Compute each parseable message's delivery latency; 0 if its timestamp is invalid or after ``logged_at``."""
    message = JsonObject("payload", ["timestamp", "symbol"])
    sent_at = parse_iso(as_string(message["timestamp"]))
    return select_exprs(
        message.parse(with_partition(messages)).filter(message.is_complete),
        "message_id",
        "topic_partition",
        symbol=as_string(message["symbol"]),
        latency_ms=f"greatest({elapsed_ms(sent_at, 'logged_at')}, 0)",
    )
