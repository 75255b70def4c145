"""Helpers for sending test readings to a deployment with file-based sinks."""

import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from loamwatch.deployment import Deployment
from loamwatch.sinks.jdbc import JdbcStore
from loamwatch.sources.streams import create_inbox_source
from loamwatch.streaming.runner import QueryRunner
from loamwatch.workspace import cached
from tests.builders import message, table


def create_deployment(spark: SparkSession, base_dir) -> Deployment:
    """Create a deployment with an empty inbox and console output disabled."""
    inbox = create_inbox_source(spark, f"{base_dir}/inbox")
    return replace(Deployment.in_folder(spark, inbox, str(base_dir)), console_rows=0)


def create_embedded_database(spark: SparkSession) -> JdbcStore:
    """Create an in-memory Derby database. Derby ships with Spark and runs in its JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcStore(spark, url, text_type="VARCHAR(1000)", connections=2)


def send(deployment: Deployment, *readings: dict) -> None:
    """Write readings to the inbox as a single file of messages with new IDs."""
    spark, inbox = deployment.spark, deployment.source
    sent_count = spark.read.schema(inbox.schema).parquet(inbox.path).count()
    inbox.deliver(
        table(
            spark, "sensor_messages", map(message, readings), sent_count + 1
        ).coalesce(1)
    )


class _CrashingRunner(QueryRunner):
    def for_each_batch(self, name, df, output_mode, write_batch):
        def write_and_crash(batch_df, load):
            with cached(batch_df):
                row_count = batch_df.count()
                write_batch(batch_df, load)
            if row_count:
                raise InterruptedError("written but not committed")

        return super().for_each_batch(name, df, output_mode, write_and_crash)
