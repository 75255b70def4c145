"""Read the input tables of a data directory, each stored as Parquet under ``<name>.parquet``."""

from collections.abc import Collection
from datetime import date
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch import schemas
from loamwatch.sinks.loads import Loads, is_rewritten
from loamwatch.workspace import file_size

SCHEMAS = {
    "sensor_messages": schemas.MESSAGE_SCHEMA,
    "sensor_readings": schemas.ARCHIVE_SCHEMA,
    "farm_locations": schemas.LOCATION_SCHEMA,
    "csv_exports": schemas.LOGGER_FILE_SCHEMA,
    "json_exports": schemas.LOGGER_FILE_SCHEMA,
    "kpi_emissions": schemas.KPI_EMISSION_SCHEMA,
    "inspections": schemas.INSPECTION_SCHEMA,
}

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived readings from ``path``, including the date partition column if present.

    For a stream's raw archive, ``message_id`` is used as ``reading_id``.
    """
    archive_df = (
        Loads.of(spark, path).read()
        if is_rewritten(spark, path)
        else spark.read.parquet(path)
    )
    partition_columns = [
        name for name in archive_df.columns if name == schemas.DATE_PARTITION_COLUMN
    ]
    renamed_df = archive_df.withColumnRenamed("message_id", "reading_id")
    return renamed_df.select(*schemas.ARCHIVE_SCHEMA.names, *partition_columns)


def get_distinct_dates(df: DataFrame, time_column: str = "event_ts") -> list[date]:
    """Return the distinct dates in ``time_column`` in ascending order."""
    return sorted(df.agg(F.collect_set(F.col(time_column).cast("date"))).first()[0])


def filter_by_dates(
    df: DataFrame, dates: Collection[date | None], time_column: str = "event_ts"
) -> DataFrame:
    """Filter to ``dates`` with a predicate that allows partition pruning or row group skipping."""
    sorted_dates = sorted(filter(None, dates))
    if schemas.DATE_PARTITION_COLUMN in df.columns:
        time_column, date_literals = schemas.DATE_PARTITION_COLUMN, ", ".join(
            f"DATE '{day}'" for day in sorted_dates
        )
        predicates = [f"{time_column} IN ({date_literals})"] if sorted_dates else []
    else:
        consecutive_runs = groupby(
            enumerate(sorted_dates), lambda pair: pair[1].toordinal() - pair[0]
        )
        predicates = [
            f"{time_column} BETWEEN TIMESTAMP_NTZ '{run[0][1]}'"
            f" AND TIMESTAMP_NTZ '{run[-1][1]} 23:59:59.999999'"
            for run in (list(run) for _, run in consecutive_runs)
        ]
    return df.where(
        " OR ".join(
            [*predicates, f"{time_column} IS NULL" if None in dates else "false"]
        )
    )


def load_for_text_processing(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for text parsing or formatting, which costs more than a shuffle.

    The table is repartitioned only if its scan is too small to keep the cluster busy.
    """
    scan_df = load(spark, data_dir, name)
    return repartition_by_id(scan_df) if has_low_parallelism(scan_df) else scan_df


def has_low_parallelism(scan_df: DataFrame) -> bool:
    """Return whether a Parquet scan's estimated row group count is below half the core count."""
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    min_parallelism = spark.sparkContext.defaultParallelism / 2
    if not 0 < len(files) < min_parallelism:
        return False
    sizes = [file_size(spark, unquote(file)) for file in files]
    return sum(1 + size // _ROW_GROUP_BYTES for size in sizes) < min_parallelism


def repartition_by_id(df: DataFrame) -> DataFrame:
    """Repartition into one partition per core by the first column, which must be an id."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
