"""Deduplication of redelivered readings and re-emitted results.

These are plain aggregations, so map-side partial aggregation reduces any number of duplicates to
one row per task before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.schemas import MEASURES, READING_COLUMNS

# Archived readings are duplicates if they match on all of these columns.
DEDUP_KEY_COLUMNS = ("event_ts", "location", *MEASURES, "is_error")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate archived readings, keeping the earliest arrival and a count of ``copies``."""
    return (
        readings.groupBy(*DEDUP_KEY_COLUMNS)
        .agg(
            F.min(F.struct("received_at", "reading_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.reading_id", "first.received_at", *DEDUP_KEY_COLUMNS, "copies")
    )


def distinct_readings(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct readings across sources, with a ``<source>_copies`` count per source."""
    tagged = [
        readings.select(*READING_COLUMNS, F.lit(name).alias("source"))
        for name, readings in sources.items()
    ]
    counts = [
        F.count_if(F.col("source") == name).alias(f"{name}_copies") for name in sources
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy(*READING_COLUMNS).agg(*counts)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key, with ``extra_aggs`` appended.

    Rows with the same key and version must be identical.
    """
    latest_values = [
        F.max_by(column, version).alias(column) for column in df.drop(*keys).columns
    ]
    return df.groupBy(*keys).agg(*latest_values, *extra_aggs)
