"""Feature snapshots: serialization, defensive parsing and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_exprs, with_column_no_pushdown, select_exprs
from tickloom.functions.json_values import (
    JsonObject,
    as_number,
    as_string,
    is_numeric,
    is_present,
    to_fields,
)
from tickloom.functions.timing import HOUR, MINUTE, elapsed_ms, shift
from tickloom.operators.asof import asof_join, row_hash, identity_mapping
from tickloom.operators.live_indicators import (
    INDICATOR_FEATURES,
    LIVE_FEATURES,
    QUOTE_FEATURES,
)
from tickloom.operators.training_sets import MODEL_INPUTS

FEATURE_TTL = HOUR
PRICE_TTL = MINUTE
STORED_FEATURES = (*QUOTE_FEATURES, *INDICATOR_FEATURES, "latency_ms", "data_age_ms")


def snapshot_columns(feature_names: Sequence[str] = LIVE_FEATURES) -> dict[str, str]:
    """Return the SQL expressions that convert a row of live features into a ``feature_snapshots`` row."""
    return {
        "snapshot_id": "tick_id",
        **identity_mapping("ts", "symbol"),
        "features": f"to_json(struct({', '.join(feature_names)}))",
    }


def _is_valid_feature(field: str) -> str:
    """Return a SQL predicate that accepts a number or 'nan', 'inf' or '-inf'. The model receives those strings as 0."""
    return f"({is_numeric(field)} OR coalesce({as_string(field)} IN ('nan', 'inf', '-inf'), false))"


def snapshot_vectors(snapshots: DataFrame) -> DataFrame:
    """Replace ``features`` with the model's ``feature_vector`` and the count of ``defaulted`` entries.

    Missing and non-finite inputs default to 0. Both columns are null if ``features`` is not a JSON object or
    an input has any other non-numeric value.
    """
    document = JsonObject("features", MODEL_INPUTS)
    fields = [document[name] for name in MODEL_INPUTS]
    numeric_exprs = [as_number(field) for field in fields]
    checks = [
        document.is_complete,
        *(
            f"({_is_valid_feature(field)} OR NOT {is_present(field)})"
            for field in fields
        ),
    ]
    return select_exprs(
        with_exprs(
            document.parse(snapshots),
            _numbers=f"IF({' AND '.join(checks)}, array({', '.join(numeric_exprs)}), NULL)",
        ),
        *(name for name in snapshots.columns if name != "features"),
        feature_vector="transform(_numbers, number -> coalesce(number, 0))",
        defaulted="array_size(_numbers) - array_size(array_compact(_numbers))",
    )


def parse_request_vectors(requests: DataFrame) -> DataFrame:
    """Add the ``feature_vector`` parsed from the request ``body``; null if any feature, even an unused one, is invalid."""
    document = JsonObject("body", ["features"])
    df = with_exprs(
        document.parse(requests),
        _object=f"try_cast({document['features']}.value AS map<string, variant>)",
    )
    df = with_column_no_pushdown(
        df,
        "_posted",
        f"map_from_arrays(map_keys(_object), {to_fields('map_values(_object)')})",
    )
    inputs = ", ".join(
        f"coalesce({as_number(f'_posted[{name!r}]')}, 0)" for name in MODEL_INPUTS
    )
    is_valid = f"forall(map_values(_posted), field -> {_is_valid_feature('field')})"
    return select_exprs(
        df, *requests.columns, feature_vector=f"IF({is_valid}, array({inputs}), NULL)"
    )


def lookup_vectors(
    requests: DataFrame, snapshots: DataFrame, ttl: timedelta = FEATURE_TTL
) -> DataFrame:
    """Join each request to the feature vector that the online store held at request time.

    A malformed snapshot still overwrites the previous one, so there is no fallback to older snapshots.
    """
    fields = {"_stored_at": "ts", **identity_mapping("snapshot_id", "feature_vector")}
    df = asof_join(
        requests,
        snapshots,
        "snapshot_id",
        fields,
        decode=snapshot_vectors,
        max_age=ttl,
        left_id="request_id",
    )
    df = with_exprs(
        df,
        age_ms=elapsed_ms("_stored_at", "ts"),
        available="feature_vector IS NOT NULL",
    )
    return df.select(
        *requests.columns, "snapshot_id", "age_ms", "feature_vector", "available"
    )


def lookup_prices(
    requests: DataFrame, ticks: DataFrame, ttl: timedelta = PRICE_TTL
) -> DataFrame:
    """Join each request to its symbol's latest price at request time, unless that price has expired."""
    fields = {"_quoted_at": "ts", **identity_mapping("tick_id", "price")}
    df = asof_join(
        requests, ticks, "tick_id", fields, max_age=ttl, left_id="request_id"
    )
    return with_exprs(df, age_ms=elapsed_ms("_quoted_at", "ts")).drop("_quoted_at")


def features_as_of(
    entities: DataFrame,
    snapshots: DataFrame,
    ttl: timedelta = FEATURE_TTL,
    time: str = "ts",
    entity_id: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Point-in-time join the stored features onto any rows with a ``symbol`` and a ``time`` column.

    A row's values all come from a single snapshot, never a future one. ``prefix`` is prepended to the added columns,
    for entities that already have a column such as ``volume``; a name collision raises ValueError. Entities with
    the same timestamp are distributed across tasks by a hash of ``entity_id`` (any type), or of all their columns
    if it is omitted.
    """
    added_cols = {
        f"{prefix}{name}".lower()
        for name in ("snapshot_id", "feature_ts", *STORED_FEATURES)
    }
    if conflicting_cols := [
        name for name in entities.columns if name.lower() in added_cols
    ]:
        raise ValueError(
            f"The entities have {', '.join(conflicting_cols)} already; choose a prefix for the features."
        )
    document = JsonObject("features", STORED_FEATURES)
    fields = {
        f"{prefix}snapshot_id": "snapshot_id",
        f"{prefix}feature_ts": "ts",
        "_numbers": f"transform({document.fields}, field -> {as_number('field')})",
    }
    df = asof_join(
        entities,
        snapshots,
        "snapshot_id",
        fields,
        decode=document.parse,
        max_age=ttl,
        left_id=row_hash(entities, entity_id),
        left_time=time,
    )
    feature_exprs = {
        prefix + name: f"_numbers[{index}]"
        for index, name in enumerate(STORED_FEATURES)
    }
    return with_exprs(df, **feature_exprs).drop("_numbers")


def get_unexpired_entries(entries: DataFrame, as_of: str) -> DataFrame:
    """Return the online store entries (each symbol's latest snapshot) that have not expired at ``as_of``."""
    document = JsonObject("features", ["price_current"])
    return select_exprs(
        document.parse(entries.filter(f"{as_of} <= {shift('ts', FEATURE_TTL)}")),
        "symbol",
        store_key="replace(symbol, '/', '_')",
        **identity_mapping("snapshot_id", "ts", "features"),
        price=f"IF({as_of} <= {shift('ts', PRICE_TTL)}, {as_number(document['price_current'])}, NULL)",
    )
