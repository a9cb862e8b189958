"""Tick topics backed by Kafka or by a file-based substitute.

With either backend, subscribers receive `message_id`, `topic`, `msg_key`, `msg_value` and `received_at`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import configure
from tickloom.sources.files import Folder
from tickloom.sources.inputs import SCHEMAS, stream_files
from tickloom.sources.loads import LOAD_PREFIX_GLOB, LoadFolder

_MESSAGE_SCHEMA = SCHEMAS["tick_messages"]
_PARTITION_BITS = 16


class Broker(Protocol):
    """The message broker interface used by jobs."""

    def publish(self, topic: str, load: str, messages: DataFrame) -> None:
        """Publish a load of rows with `message_id`, `msg_key` and `msg_value`, unless it is already published."""

    def subscribe(self, topic: str) -> DataFrame:
        """Return the topic as a streaming DataFrame."""


class FolderBroker:
    """A broker that stores topics as Parquet directories. Loads are delivered exactly once and keep their message ids."""

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int | None = None
    ) -> None:
        self._spark = configure(spark)
        self._root = root
        self._files_per_batch = files_per_batch

    def publish(self, topic: str, load: str, messages: DataFrame) -> None:
        """Atomically add the load to the topic's directory."""
        received_at = F.current_timestamp().alias("received_at")
        df = messages.select(
            "message_id",
            F.lit(topic).alias("topic"),
            "msg_key",
            "msg_value",
            received_at,
        )
        self._topic(topic).write(load, df, staged=True)

    def subscribe(self, topic: str) -> DataFrame:
        """Stream the topic from its earliest message."""
        load_glob = self._topic(topic).folder.pattern(f"{LOAD_PREFIX_GLOB}*")
        return stream_files(
            self._spark, load_glob, _MESSAGE_SCHEMA, self._files_per_batch
        )

    def read(self, topic: str) -> DataFrame:
        """Return all messages published to the topic so far."""
        return self._topic(topic).read(_MESSAGE_SCHEMA)

    def _topic(self, topic: str) -> LoadFolder:
        return LoadFolder(self._spark, f"{self._root}/{topic}")


class KafkaBroker:
    """A broker that uses Spark's Kafka connector. `options` are passed through to the connector.

    A marker file in `receipts_dir` prevents a completed load from being published again. An interrupted load
    is resent in full, so delivery is at least once.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        receipts_dir: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = configure(spark)
        self._receipts = Folder(spark, receipts_dir)
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, topic: str, load: str, messages: DataFrame) -> None:
        """Publish the load, keyed by symbol."""
        marker_file = f"{topic}.{load}"
        if not self._receipts.exists(marker_file):
            to_kafka_records(messages, topic).write.format("kafka").options(
                **self._options
            ).mode("append").save()
            self._receipts.create_file(marker_file, b"")

    def subscribe(self, topic: str) -> DataFrame:
        """Stream the topic. A new checkpoint starts at the latest offsets unless overridden in the options."""
        options = {"startingOffsets": "latest", **self._options, "subscribe": topic}
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    return messages.select(F.lit(topic), "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique per topic and increase per partition, and so per symbol."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )
