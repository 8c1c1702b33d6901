"""Tests for JSON and timestamp parsing and number formatting. Payloads are synthetic, many deliberately malformed."""

import json
import random
from datetime import UTC, datetime

from tests.support import at, frame, records
from tickloom.functions.columns import select_exprs
from tickloom.functions.display import format_grouped_decimal, format_plain_decimal
from tickloom.functions.json_values import (
    JsonObject,
    as_integer,
    as_number,
    as_string,
    as_whole_number,
)
from tickloom.functions.timing import parse_iso, utc_day, utc_hour, utc_weekday
from tickloom.operators.feature_store import parse_request_vectors, snapshot_vectors
from tickloom.sources.kafka import from_records, to_records
from tickloom.sources.klines import (
    get_failed_pages,
    deduplicate_candles,
    explode_candles,
    parse_pages,
)
from tickloom.sources.messages import (
    validate_archive_ticks,
    parse_feed_ticks,
    frames_to_messages,
)


def texts(spark, values, column_name="text"):
    return frame(
        spark,
        f"n int, {column_name} string",
        [{"n": n, column_name: value} for n, value in enumerate(values)],
    )


def column(df, name, order="n"):
    return [row[name] for row in records(df, order)]


def test_json_parser_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {"a": 1} \n', '{"a": 1, "a": 2}', '{"other": {"k": 1, "k": [2]}}']
    invalid = [
        None,
        "",
        "null",
        "5",
        '"text"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{}, {}",
    ]
    invalid += [
        '{"a": 1}]',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"b": "\\q"}',
        '{"b": "\n"}',
    ]
    invalid += ['{"a": 1},{"_end_of_document": ""}] and a forged end']
    document = JsonObject("text", ["a"])
    df = select_exprs(
        document.parse(texts(spark, valid + invalid)),
        "n",
        complete=document.is_complete,
        a=as_number(document["a"]),
    )
    assert column(df, "complete") == [True] * len(valid) + [False] * len(invalid)
    assert column(df, "a") == [None, 1, 2, None] + [None] * len(invalid)


def test_value_converters_respect_json_types(spark):
    expected = {
        "7": (7, 7, 7, None),
        "7.0": (7, 7, None, None),
        '"7"': (7, 7, None, "7"),
        "1e3": (1000, 1000, None, None),
        '"+1.5E1"': (15, 15, None, "+1.5E1"),
        '"-6e-05"': (-6e-05, None, None, "-6e-05"),
        "0.30000000000000004": (0.30000000000000004, None, None, None),
        "9007199254740993": (
            9007199254740992,
            9007199254740993,
            9007199254740993,
            None,
        ),
        **{
            value: (None,) * 4 for value in ("null", "true", "[1]", '{"a": 1}', "1e999")
        },
        **{
            json.dumps(text): (None, None, None, text)
            for text in ("", " 7", "7\n", "7d", "0x10", "NaN", "inf", "٧")
        },
    }
    document = JsonObject("text", ["p", "P"])
    converters = (as_number, as_whole_number, as_integer, as_string)
    df = document.parse(
        texts(spark, [f'{{"P": 99, "p": {value}}}' for value in expected])
    )
    df = select_exprs(
        df,
        "n",
        **{converter.__name__: converter(document["p"]) for converter in converters},
    )
    assert (
        dict(zip(expected, (tuple(row.values())[1:] for row in records(df, "n"))))
        == expected
    )


def test_parses_iso_timestamps(spark):
    expected_ts = datetime(2025, 3, 1, 10, tzinfo=UTC)
    aware = [
        "2025-03-01T10:00:00Z",
        "2025-03-01T15:30:00.000000+05:30",
        "2025-03-01T08:00-02",
        "20250301T110000+0100",
    ]
    naive = ["2025-03-01T10:00:00", "2025-03-01 10:00", "2025-03-01T10:00:00,000"]
    invalid = [
        None,
        "",
        "2025",
        "2025-03-01",
        "now",
        "2025-02-30T10:00:00Z",
        "2025-03-01T10:00:00 UTC",
        "1740823200",
    ]
    df = select_exprs(
        texts(spark, aware + naive + invalid),
        "n",
        any=parse_iso("text"),
        zoned=parse_iso("text", need_zone=True),
    )
    assert column(df, "any") == [expected_ts] * len(aware + naive) + [None] * len(
        invalid
    )
    assert column(df, "zoned") == [expected_ts] * len(aware) + [None] * len(
        naive + invalid
    )


def test_utc_date_parts_handle_pre_epoch_timestamps(spark):
    ts = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    df = frame(spark, "ts timestamp", [{"ts": ts}]).selectExpr(
        utc_day("ts"), utc_hour("ts"), utc_weekday("ts")
    )
    assert tuple(df.first()) == (ts.date(), 23, 2)


def test_decimal_formatting_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        0.00005,
        0.00015,
        0.05,
        999.995,
        1234567.895,
        0.0,
        1e-9,
        -0.00005,
        -2.675,
    ]
    values += [
        (rng.randrange(10 ** rng.randrange(1, 9)) * 10 + 5) / 10**digits
        for digits in (2, 3, 5) * 900
    ]
    df = frame(spark, "value double", [{"value": value} for value in values])
    df = select_exprs(
        df,
        "value",
        one=format_plain_decimal("value", 1),
        two=format_grouped_decimal("value", 2),
        four=format_plain_decimal("value", 4),
    )
    for value, *formatted in df.collect():
        assert formatted == [f"{value:.1f}", f"{value:,.2f}", f"{value:.4f}"]


def test_frames_default_missing_fields_and_reject_malformed_values(spark):
    payloads = [
        '{"c": "2.5", "p": 1, "P": "-3", "n": "4", "E": "5"}',
        '{"id": 1}',
        '{"c": null}',
        '{"n": 1.5}',
        "pong",
    ]
    rows = [
        {"frame_id": n, "received_at": at(0.25), "symbol": "A/B", "payload": text}
        for n, text in enumerate(payloads)
    ]
    messages = records(
        frames_to_messages(frame(spark, "ticker_frames", rows)), "message_id"
    )
    assert [message["rejection"] for message in messages] == [
        None,
        None,
        "price is unreadable",
        "trades_count is unreadable",
        "payload is not a JSON object",
    ]
    tick = json.loads(messages[0]["payload"])
    assert tick["timestamp"] == "2025-03-01T23:50:00.250000+00:00"
    names = (
        "price",
        "volume",
        "price_change_24h",
        "price_change_pct",
        "trades_count",
        "event_time",
    )
    assert [tick[name] for name in names] == [2.5, 0, 1, -3, 4, None]
    assert messages[0]["message_key"] == "A/B"


def topic(spark, ticks):
    rows = [
        {
            "message_id": n,
            "logged_at": at(1),
            "message_key": "A",
            "payload": json.dumps(t),
        }
        for n, t in enumerate(ticks)
    ]
    return frame(spark, "tick_messages", rows)


def test_archive_validation_reports_rejection_reasons(spark):
    ticks_by_reason = {
        None: {"symbol": "😀" * 20, "price": None, "timestamp": None},
        "symbol is too long": {"symbol": "A" * 21},
        "symbol is missing": {"symbol": 5},
        "source is unreadable": {"symbol": "A", "source": 5},
        "bid is unreadable": {"symbol": "A", "bid": True},
        "timestamp is unreadable": {"symbol": "A", "timestamp": 1740823200},
    }
    rows = records(
        validate_archive_ticks(topic(spark, ticks_by_reason.values())), "message_id"
    )
    assert [row["rejection"] for row in rows] == list(ticks_by_reason)
    assert (rows[0]["ts"], rows[0]["price"], rows[0]["source"]) == (at(1), 0, "unknown")
    assert json.loads(rows[2]["payload"]) == {"symbol": 5}


def test_data_age_requires_timezone_and_can_be_negative(spark):
    timestamps = [
        "2025-03-01T23:50:00.9995Z",
        "2025-03-01T23:50:02Z",
        "2025-03-01T23:50:00",
    ]
    ticks_df = parse_feed_ticks(
        topic(spark, [{"symbol": "A", "timestamp": ts} for ts in timestamps])
    )
    assert column(ticks_df, "data_age_ms", "message_id") == [0.5, -1000, 0]


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = topic(spark, [{"symbol": "雲"}])
    kafka_df = select_exprs(
        to_records(messages_df),
        "key",
        "value",
        partition="3",
        offset="7L",
        timestamp="timestamp_seconds(0)",
    )
    (row,) = records(from_records(kafka_df))
    assert (row["message_id"], row["message_key"], json.loads(row["payload"])) == (
        70003,
        "A",
        {"symbol": "雲"},
    )


def test_kafka_records_are_partitioned_by_key_and_ordered(spark):
    messages_df = select_exprs(
        spark.range(99, -1, -1, 4),
        message_id="id",
        message_key="string(id % 3)",
        payload="string(id)",
    )
    kafka_records = records(
        select_exprs(to_records(messages_df), "*", task="spark_partition_id()")
    )
    for key in range(3):
        key_records = [record for record in kafka_records if int(record["key"]) == key]
        assert [int(record["value"]) for record in key_records] == list(
            range(key, 100, 3)
        )
        assert len({record["task"] for record in key_records}) == 1


def test_malformed_candle_invalidates_only_its_page(spark):
    valid = '[0, "1", 2, "3e0", 4.5, "5", ["ignored"], null]'
    invalid = [
        '["0", 1, 2, 3, 4, 5]',
        "[0.0, 1, 2, 3, 4, 5]",
        "[0, 1, 2, 3, 4]",
        '[0, 1, 2, 3, 4, "n/a"]',
        "null",
        "{}",
        "7",
    ]
    invalid += [
        "[0, 1, 2, 3, 4, null]",
        "[0, 1, 2, 3, 4, true]",
        "[0, 1, 2, 3, 4, [5]]",
        f"[{10**18}, 1, 2, 3, 4, 5]",
        '""',
    ]
    bodies = [
        f"[{valid}, [0, 9, 9, 9, 9, 9]]",
        "[]",
        *(f"[{valid}, {candle}, {valid}]" for candle in invalid),
    ]
    bodies += [
        f"[{valid}",
        f"[{valid}] x",
        f'[{valid}],[["end"]]] x',
        '{"code": -1}',
        "null",
        None,
    ]
    pages = [
        {"page_id": n, "symbol": "A", "timeframe": "1m", "http_status": 200, "body": b}
        for n, b in enumerate(bodies)
    ]
    pages.append(pages[0] | {"page_id": len(pages), "http_status": None})
    parsed_df = parse_pages(frame(spark, "kline_pages", pages))
    assert column(get_failed_pages(parsed_df), "page_id", "page_id") == list(
        range(2, len(pages))
    )
    assert column(explode_candles(parsed_df), "close", "position") == [4.5, 9]
    assert column(deduplicate_candles(explode_candles(parsed_df)), "close", "ts") == [
        4.5
    ]


def test_snapshot_vectors(spark):
    snapshots = [
        '{"rsi_14": "6e1", "macd": "-inf", "MACD_SIGNAL": 1, "obv": null}',
        "{}",
        '{"macd": null}',
        "null",
    ]
    vectors_df = snapshot_vectors(texts(spark, snapshots, "features"))
    assert column(vectors_df, "feature_vector") == [
        [60] + [0] * 10,
        [0] * 11,
        None,
        None,
    ]
    assert column(vectors_df, "defaulted") == [10, 11, None, None]


def test_request_body_requires_all_features_to_be_valid(spark):
    valid = [
        '{"features": {"macd": "2", "rsi_14": "nan", "extra": 1}, "note": null}',
        '{"features": {}}',
    ]
    invalid = [
        '{"features": {"extra": "calm"}}',
        '{"features": {"extra": null}}',
        '{"features": {"macd": true}}',
    ]
    invalid += [
        '{"features": [1]}',
        '{"features": "{}"}',
        '{"features": null}',
        '{"Features": {}}',
        '{"features": {',
        None,
    ]
    vectors = column(
        parse_request_vectors(texts(spark, valid + invalid, "body")), "feature_vector"
    )
    assert vectors == [[0, 2] + [0] * 9, [0] * 11] + [None] * len(invalid)
