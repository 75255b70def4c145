"""Streaming sources backed by a Kafka topic or by incoming Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamwatch.functions.times import from_instant
from loamwatch.schemas import MESSAGE_SCHEMA
from loamwatch.sources.tables import repartition_by_id, has_low_parallelism
from loamwatch.workspace import make_folder

# Number of low bits in a message id that hold the Kafka offset. The high bits hold the partition.
_OFFSET_BITS = 48


class StreamSource(Protocol):
    """Interface for a streaming source."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that starts at the earliest row."""

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the stream, for example to replay part of an archive."""


@dataclass(frozen=True)
class KafkaSource:
    """Kafka source for sensor messages. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages from the earliest offset."""
        reader = spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_records(reader.load())

    def deliver(self, df: DataFrame) -> None:
        """Publish the payloads with at-least-once delivery. They get new message ids from Kafka."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        df.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        subscription_options = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription_options,
            **self.options,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a deterministic id based on partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        message_id.alias("message_id"),
        from_instant(F.col("timestamp")).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class ParquetSource:
    """Streaming source for a Parquet file or directory. Uses the message schema by default."""

    path: str
    schema: StructType = field(default_factory=lambda: MESSAGE_SCHEMA, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the existing rows, in one batch unless ``options`` limit it, then any new rows."""
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        glob_pattern = f"{parent}{slash}{{{name}}}"
        stream_df = (
            spark.readStream.schema(self.schema)
            .options(**self.options)
            .parquet(glob_pattern)
        )
        return (
            repartition_by_id(stream_df)
            if self._parses_on_few_cores(spark)
            else stream_df
        )

    def deliver(self, df: DataFrame) -> None:
        """Append the rows to the directory as new files."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def _parses_on_few_cores(self, spark: SparkSession) -> bool:
        if "payload" not in self.schema.names:
            return False
        return has_low_parallelism(spark.read.schema(self.schema).parquet(self.path))


def create_inbox_source(
    spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA
) -> ParquetSource:
    """Create a Parquet source and its directory, so a stream can start before any data arrives."""
    make_folder(spark, path)
    return ParquetSource(path, schema)
