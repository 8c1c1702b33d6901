"""Feature snapshots stored as ``VARIANT``, so that their JSON is parsed only once.

A variant preserves unknown keys, nested values and value types. Spark shreds common keys into separate Parquet
columns, so reading one feature scans only that column.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import with_column_no_pushdown, select_exprs
from tickloom.functions.json_values import DECIMAL_PATTERN, END_TOKEN
from tickloom.operators.asof import asof_join, row_hash
from tickloom.operators.feature_store import FEATURE_TTL
from tickloom.session import settings_in_force
from tickloom.sources.sinks import upsert_by_day
from tickloom.sources.tables import SCHEMAS, read_if_present
from tickloom.workspace import scratch_scope, stage_and_measure

log = logging.getLogger(__name__)

_ID_COLUMNS = ("snapshot_id", "ts", "symbol")
# Keep the last value of a duplicate JSON key. Without this setting, Spark rejects the object.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


class SnapshotArchive:
    """Stores snapshots partitioned by UTC day and sorted by symbol and time.

    Snapshots that are not JSON objects are quarantined unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, snapshots: DataFrame) -> int:
        """Upsert snapshots by ID and day, and return the number quarantined."""
        with scratch_scope():
            with settings_in_force(self.spark, _ALLOW_DUPLICATE_KEYS_CONF):
                parsed, (invalid_count,) = stage_and_measure(
                    _parse_snapshots(snapshots), "count_if(features IS NULL)"
                )
            self._store(parsed.filter("features IS NOT NULL").drop("text"), "snapshots")
            if invalid_count:
                self._store(
                    select_exprs(
                        parsed.filter("features IS NULL"), *_ID_COLUMNS, features="text"
                    ),
                    "set_aside",
                )
                log.warning(
                    "%d snapshots are no JSON object and were set aside in %s/set_aside",
                    invalid_count,
                    self.path,
                )
        return invalid_count

    def read(self) -> DataFrame:
        schema = "snapshot_id bigint, ts timestamp, symbol string, features variant, day date"
        return read_if_present(self.spark, f"{self.path}/snapshots", schema)

    def set_aside(self) -> DataFrame:
        return read_if_present(
            self.spark,
            f"{self.path}/set_aside",
            f"{SCHEMAS['feature_snapshots']}, day date",
        )

    def values(self, *features: str) -> DataFrame:
        """Return all snapshots with ``features`` as columns, null unless a finite number or decimal string."""
        return self.read().select(
            *_ID_COLUMNS,
            "day",
            *(to_finite_number(feature(name)).alias(name) for name in features),
        )

    def as_of(
        self, entities: DataFrame, features: Sequence[str], ttl: timedelta = FEATURE_TTL
    ) -> DataFrame:
        """Add ``snapshot_id`` and ``features`` to ``entities`` with a point-in-time join on ``symbol`` and ``ts``."""
        aliases = {f"_value_{index}": name for index, name in enumerate(features)}
        snapshots = self.read().select(
            *_ID_COLUMNS,
            *(
                to_finite_number(feature(aliases[alias])).alias(alias)
                for alias in aliases
            ),
        )
        output_exprs = {name: name for name in ("snapshot_id", *aliases)}
        joined = asof_join(
            entities,
            snapshots,
            "snapshot_id",
            output_exprs,
            max_age=ttl,
            left_id=row_hash(entities),
        )
        return joined.withColumnsRenamed(aliases)

    def _store(self, df: DataFrame, table: str) -> None:
        upsert_by_day(df, f"{self.path}/{table}", ["snapshot_id"], ["symbol", "ts"])


def feature(name: str) -> Column:
    """Extract the variant with the exact key ``name`` from ``features``; null if the key is missing."""
    if name.isidentifier():
        return F.variant_get("features", f"$.{name}", "variant")
    return F.try_element_at(F.col("features").cast("map<string, variant>"), F.lit(name))


def to_finite_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number or decimal string; otherwise return null."""
    number = F.when(
        value.try_cast("string").rlike(DECIMAL_PATTERN), value.try_cast("double")
    )
    return F.when(F.abs(number) < float("inf"), number)


def _parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse ``features`` as a variant, or set it to null and keep the raw ``text`` if it is not a JSON object.

    A sentinel is appended before parsing to detect trailing content.
    """
    df = with_column_no_pushdown(
        snapshots,
        "_pair",
        f"""try_parse_json(concat('[', features, ',"{END_TOKEN}"]'))""",
    )
    is_object = rf"features RLIKE r'^\s*[{{]' AND try_variant_get(_pair, '$[1]', 'string') = '{END_TOKEN}'"
    return select_exprs(
        df,
        *_ID_COLUMNS,
        features=f"IF({is_object}, variant_get(_pair, '$[0]'), NULL)",
        text=f"IF({is_object}, NULL, features)",
    )
