"""Joins between readings and the location register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.operators.skew import join_null_safe, join_lookup

SITE_COLUMNS = ("location_id", "crop_type", "latitude", "longitude")


def build_site_lookup(register: DataFrame) -> DataFrame:
    """Build a lookup table with one site per name, keeping the lowest id for duplicate names."""
    return (
        register.where(F.col("location_name").isNotNull())
        .groupBy(F.col("location_name").alias("location"))
        .agg(F.min_by(F.struct(*SITE_COLUMNS), "location_id").alias("site"))
        .select("location", "site.*")
    )


def join_sites(df: DataFrame, register: DataFrame) -> DataFrame:
    """Left-join the site id, crop and coordinates on an exact match of the ``location`` name.

    Every input row appears once; unknown or null names get null site columns. Intended for data
    already aggregated by location or window, where the join key is not skewed.
    """
    return join_null_safe(df, build_site_lookup(register), ["location"], "left")


def join_sites_skew_aware(
    readings: DataFrame, register: DataFrame, id_column: str = "reading_id"
) -> DataFrame:
    """Like :func:`join_sites`, but for individual readings, which may be skewed by location."""
    return join_lookup(readings, build_site_lookup(register), "location", id_column)


def find_unmatched_locations(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Return unregistered location names with the count, share and time range of their readings."""
    location_stats = readings.groupBy("location").agg(
        F.count("*").alias("readings"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    total_count = readings.select(F.count("*")).scalar()
    return location_stats.join(
        build_site_lookup(register), "location", "left_anti"
    ).select(
        "location",
        "readings",
        (F.col("readings") / total_count).alias("share_of_readings"),
        "first_event_ts",
        "last_event_ts",
    )
