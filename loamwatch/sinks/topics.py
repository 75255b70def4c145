"""Publish rows as keyed JSON messages to Kafka or a file-based broker."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamwatch.functions.parsing import evaluate_once
from loamwatch.schemas import BIGINT, TEXT, fields
from loamwatch.sinks.base import BatchLoad, Output
from loamwatch.workspace import exists, create_empty_df, get_output_codec

RECORD_SCHEMA = StructType(fields(TEXT, "key", "value") + fields(BIGINT, "offset"))

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "ignoreNullFields": "true",
}


class Broker(Protocol):
    """Interface for writing to and reading from named topics."""

    def send(self, topic: str, records: DataFrame, load: BatchLoad) -> None:
        """Publish ``key``/``value`` records with at-least-once delivery."""

    def records(self, topic: str) -> DataFrame:
        """Return all published records. For a given key, later records have higher offsets."""


def encode(rows: DataFrame, output: Output) -> DataFrame:
    """Serialize each row to a JSON ``value`` with millisecond timestamps, omitting null fields.

    The JSON ``key`` preserves the order of a row's versions and enables log compaction. It includes
    the message ``kind``, since several message types may share a topic.
    """
    kind = F.lit(output.name).alias("kind")
    return output.conform(rows).select(
        F.to_json(F.struct(kind, *output.key), _JSON_OPTIONS).alias("key"),
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"),
    )


def publish(broker: Broker, output: Output, rows: DataFrame, load: BatchLoad) -> None:
    """Serialize ``rows`` and publish them to the output's topic."""
    broker.send(output.topic, encode(rows, output), load)


def read_latest_messages(broker: Broker, output: Output, *columns: str) -> DataFrame:
    """Read the whole topic and return the output's latest decoded message for each key.

    If ``columns`` are given, only those are decoded and shuffled.
    """
    schema = StructType(
        [output.schema[name] for name in columns or output.schema.names]
    )
    return (
        broker.records(output.topic)
        .where(F.col("key").startswith(f'{{"kind":"{output.name}"'))
        .withColumn("decoded", evaluate_once(F.from_json("value", schema)))
        .groupBy("key")
        .agg(F.max_by("decoded", "offset").alias("latest"))
        .select("latest.*")
    )


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. ``names`` maps logical topic names to Kafka topic names.

    Requires Spark's Kafka connector on the classpath.
    """

    spark: SparkSession
    servers: str
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, topic: str, records: DataFrame, load: BatchLoad) -> None:
        """Publish the records. Replaying a load resends them with the same keys."""
        writer = records.write.format("kafka").options(**self._connection())
        writer.option("topic", self.names.get(topic, topic)).save()

    def records(self, topic: str) -> DataFrame:
        """Return the records currently retained in the topic."""
        reader = self.spark.read.format("kafka").options(**self._connection())
        kafka_df = reader.option("subscribe", self.names.get(topic, topic)).load()
        return kafka_df.select(
            F.col("key").cast("string"), F.col("value").cast("string"), "offset"
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores topics as Parquet directories, for backfills and running without Kafka."""

    spark: SparkSession
    path: str

    def send(self, topic: str, records: DataFrame, load: BatchLoad) -> None:
        """Write records with the send time as their offset. Replaying a load overwrites them."""
        with_offset_df = records.withColumn("offset", F.lit(time.time_ns()))
        writer = with_offset_df.write.mode("overwrite")
        writer.parquet(
            f"{self.path}/{topic}/load={load}", compression=get_output_codec(self.spark)
        )

    def records(self, topic: str) -> DataFrame:
        """Return all records in the topic."""
        topic_path = f"{self.path}/{topic}"
        if not exists(self.spark, topic_path):
            return create_empty_df(self.spark, RECORD_SCHEMA)
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .parquet(topic_path)
            .select(*RECORD_SCHEMA.names)
        )
