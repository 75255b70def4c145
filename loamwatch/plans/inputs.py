"""Input loaders and helpers shared by most jobs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loamwatch.deployment import Deployment
from loamwatch.operators.enrichment import clean_and_enrich
from loamwatch.sources.streams import ParquetSource
from loamwatch.sources.tables import load, table_path
from loamwatch.streaming.runner import run_together
from loamwatch.workspace import new_folder


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw archived readings."""
    return load(spark, data_dir, "sensor_readings")


def load_archived_events(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Load, clean and enrich the archived readings.

    ``where`` is applied to the raw values. Unlike a filter on a derived flag, it is pushed down
    to the scan.
    """
    readings = archive(spark, data_dir)
    return clean_and_enrich(readings if where is None else readings.where(where))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location register (the ``farm_locations`` dimension table)."""
    return load(spark, data_dir, "farm_locations")


def backlog(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a deployment in the shared folder that streams the stored messages as one backlog."""
    source = ParquetSource(table_path(data_dir, "sensor_messages"))
    deployment = Deployment.in_folder(spark, source, new_folder(spark, "backlog"))
    return replace(deployment, console_rows=5)


def run_until_caught_up(
    deployment: Deployment, start_query: Callable[..., StreamingQuery], **options
) -> Deployment:
    """Run a streaming query until all available input is processed, then return the deployment."""
    run_together([lambda: start_query(deployment, **options)])
    return deployment
