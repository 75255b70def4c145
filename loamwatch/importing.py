"""Backfill the archive with readings that exist only in logger files, e.g. after an outage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.parsing import parse_time
from loamwatch.functions.times import from_instant
from loamwatch.operators.duplicates import DEDUP_KEY_COLUMNS
from loamwatch.operators.skew import join_null_safe
from loamwatch.schemas import READING_COLUMNS
from loamwatch.sinks.base import Table
from loamwatch.sources.logger_files import (
    CORRUPT_TEXT_COLUMN,
    parse_csv_contents,
    parse_json_contents,
)
from loamwatch.sources.tables import get_distinct_dates
from loamwatch.workspace import materialize

_FILE_KEY_COLUMNS = ["source", "run_id"]


def import_files(
    csv_files: DataFrame, json_files: DataFrame, archive: Table, quarantine: str
) -> DataFrame:
    """Append readings missing from ``archive`` and return import counts for every file.

    Each input row is one file, with ``run_id`` and ``content`` columns. A new reading is attributed
    to the first file that contains it (CSV before JSON, then by id), and the import is idempotent.
    New readings get a negative ``reading_id``, which the broker never assigns. Malformed lines and
    files, and readings without a valid timestamp, are appended to the ``quarantine`` directory.

    The result has each file's ``readings`` count, broken down into ``rejected``, ``already_held``
    and ``added``.
    """
    files_by_format = {"csv": csv_files, "json": json_files}
    parsers = {"csv": parse_csv_contents, "json": parse_json_contents}
    tagged_dfs = {
        fmt: df.withColumn("source", F.lit(fmt)) for fmt, df in files_by_format.items()
    }
    parsed_dfs = [
        parsers[fmt](df).quarantine(quarantine) for fmt, df in tagged_dfs.items()
    ]
    readings_df = reduce(DataFrame.unionByName, parsed_dfs).withColumn(
        "event_ts", parse_time(F.col("timestamp_text"))
    )
    has_null_ts = F.col("event_ts").isNull()
    rejected_df = readings_df.where(has_null_ts).select(
        *_FILE_KEY_COLUMNS, F.to_json(F.struct(*READING_COLUMNS))
    )
    rejected_df.toDF(*_FILE_KEY_COLUMNS, CORRUPT_TEXT_COLUMN).write.mode(
        "append"
    ).parquet(quarantine)

    dates = get_distinct_dates(readings_df)
    min_reading_id = (
        archive.read().agg(F.least(F.min("reading_id"), F.lit(0))).first()[0]
    )
    deduped_df = (
        readings_df.where(~has_null_ts)
        .groupBy(*DEDUP_KEY_COLUMNS)
        .agg(F.min(F.struct(*_FILE_KEY_COLUMNS)))
    )
    new_readings_df = join_null_safe(
        deduped_df.toDF(*DEDUP_KEY_COLUMNS, "file"),
        archive.read(dates),
        DEDUP_KEY_COLUMNS,
        "left_anti",
    ).select(
        (F.lit(min_reading_id - 1) - F.monotonically_increasing_id()).alias(
            "reading_id"
        ),
        from_instant(F.current_timestamp()).alias("received_at"),
        *DEDUP_KEY_COLUMNS,
        "file.*",
    )
    # The generated ids depend on row order, so materialize them before any shuffle.
    archive.merge(materialize(new_readings_df, "imported"))

    count_inputs = [
        *(df.select(*_FILE_KEY_COLUMNS) for df in tagged_dfs.values()),
        readings_df.select(*_FILE_KEY_COLUMNS, has_null_ts.alias("is_rejected")),
        archive.read(dates)
        .where(F.col("reading_id") < min_reading_id)
        .select(*_FILE_KEY_COLUMNS, "reading_id"),
    ]
    total_count = F.count("is_rejected")
    rejected_count = F.count_if("is_rejected")
    added_count = F.count("reading_id")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_inputs
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            total_count.alias("readings"),
            rejected_count.alias("rejected"),
            (total_count - rejected_count - added_count).alias("already_held"),
            added_count.alias("added"),
        )
    )
