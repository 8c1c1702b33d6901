"""Kafka source and sink for the tick topic. Both require Spark's Kafka connector on the classpath."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import select_exprs

MAX_PARTITIONS = 10_000


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    name: str = "market_ticks"

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "latest",
        max_batch_size: int = 0,
    ) -> DataFrame:
        """Stream the topic as ``tick_messages`` rows, with at most ``max_batch_size`` per micro-batch if nonzero."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if max_batch_size:
            options["maxOffsetsPerTrigger"] = max_batch_size
        return from_records(spark.readStream.format("kafka").options(**options).load())

    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Write one batch. Spark's Kafka sink is at-least-once: a batch interrupted by a crash is resent."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        to_records(messages).write.format("kafka").options(**options).save()


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to tick messages.

    Message IDs increase within a ``topic_partition``, and therefore within a symbol, which is the record key.
    """
    return select_exprs(
        records,
        message_id=f"`offset` * {MAX_PARTITIONS} + `partition`",
        logged_at="`timestamp`",
        message_key="string(key)",
        payload="string(value)",
        topic_partition="`partition`",
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert tick messages to Kafka records.

    Kafka only guarantees ordering per producer, so a single task sends all of a key's messages in the batch.
    """
    ordered = messages.repartition("message_key").sortWithinPartitions("message_id")
    return select_exprs(ordered, key="binary(message_key)", value="binary(payload)")
