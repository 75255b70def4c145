"""SparkSession creation and the default configuration that the jobs expect."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loamwatch.workspace import is_local

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by high-volume locations.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep generated code cached and share it across all queries in the application.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "loamwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    for key, value in get_unset_defaults(spark, get_local_mode_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Task overhead is negligible in local mode, so use all cores to write even small results.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        # On local disk, the default checkpoint file manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
