"""Kafka and file-backed quote topics. Both return `msg_partition`, `msg_offset`, `received_at` and `payload`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from troylake.schemas import QUOTE_MESSAGES
from troylake.sources import storage

# Default micro-batch limit in messages per cluster core, so that a backlog is processed in bounded batches.
BATCH_MESSAGES_PER_CORE = 500_000


class Topic(Protocol):
    """An append-only log of keyless binary messages."""

    def append(self, messages: DataFrame) -> None:
        """Publish the `payload` of each row as a message; raise if any cannot be written."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset in micro-batches of bounded size."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package; `options` are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame) -> None:
        values = messages.select(col("payload").alias("value"))
        values.write.format("kafka").mode("append").save(
            **self._options(topic=self.name)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_records(
            spark.read.format("kafka").load(**self._options(subscribe=self.name))
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self.as_records(
            spark.readStream.format("kafka").load(**self.stream_options(spark))
        )

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the connector options for a streaming read."""
        batch_size = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(batch_size),
        )

    @staticmethod
    def as_records(df: DataFrame) -> DataFrame:
        """Select and rename the connector's columns to match the schema that the jobs expect."""
        return df.select("partition", "offset", "timestamp", "value").toDF(
            "msg_partition", *QUOTE_MESSAGES.names
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition topic backed by Parquet files, for replays and deployments without a broker.

    Concurrent producers are unsupported. `options` are passed to the Parquet writer and the file stream source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        storage.make_folder(spark, self.path)
        next_offset = (
            self.read(spark).agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]
        )
        records = messages.select(
            (monotonically_increasing_id() + next_offset).alias("msg_offset"),
            current_timestamp().alias("received_at"),
            "payload",
        )
        records.write.mode("append").options(**self.options).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_records(spark.read.schema(QUOTE_MESSAGES).parquet(self.path))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._as_records(
            storage.stream_files(spark, self.path, QUOTE_MESSAGES, **self.options)
        )

    @staticmethod
    def _as_records(df: DataFrame) -> DataFrame:
        return df.select(lit(0).alias("msg_partition"), *QUOTE_MESSAGES.names)


def open_topic(address: str) -> Topic:
    """Return the topic at `kafka://SERVERS/NAME` or a directory path. Both accept options as `?option=value&...`."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith("kafka://"):
        return FolderTopic(location, options)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://SERVERS/NAME, not {location}")
    return KafkaTopic(servers, name, options)
