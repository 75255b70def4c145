"""Per-crop roll-ups for dashboards. Unregistered locations are grouped under a null crop.

Mergeable statistics are pre-aggregated by location name before joining the register, so that
high-volume locations do not skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions import calendar
from loamwatch.functions.rules import health_grade, round_for_comparison
from loamwatch.functions.statistics import (
    Statistic,
    count_flagged,
    two_phase_aggregates,
    mean,
    records,
)
from loamwatch.functions.times import start_of_day
from loamwatch.operators.locations import join_sites, join_sites_skew_aware
from loamwatch.schemas import (
    AIR_HUMIDITY,
    AIR_TEMP,
    LIGHT,
    MEASURES,
    PH,
    SALINITY,
    SOIL_HUMIDITY,
    SOIL_TEMP,
    WATER_LEVEL,
)


def aggregate_by_crop(
    readings: DataFrame,
    register: DataFrame,
    group_by: Mapping[str, Column],
    statistics: Mapping[str, Statistic],
) -> DataFrame:
    """Compute ``statistics`` and a ``locations`` count per crop and ``group_by`` key."""
    partial_aggs, final_aggs = two_phase_aggregates(statistics)
    group_columns = [column.alias(name) for name, column in group_by.items()]
    per_location = readings.groupBy("location", *group_columns).agg(*partial_aggs)
    # Each site has one name, so counting ids counts distinct sites.
    site_count = F.count("location_id").alias("locations")
    return (
        join_sites(per_location, register)
        .groupBy(*group_by, "crop_type")
        .agg(site_count, *final_aggs)
    )


def daily_crop_health(scored_events: DataFrame, register: DataFrame) -> DataFrame:
    """Compute health score, grade, dry share, ML anomalies and sensor errors per day and crop."""
    daily_stats = aggregate_by_crop(
        scored_events.where(F.col("event_ts").isNotNull()),
        register,
        {"window_start": start_of_day(F.col("event_ts"))},
        {
            "readings": records(),
            "avg_env_health_score": mean("env_health_score"),
            "pct_time_dry": mean("needs_watering"),
            "ml_anomalies": count_flagged("ml_anomaly_score"),
            "sensor_errors": count_flagged("is_sensor_error"),
        },
    )
    return daily_stats.withColumn(
        "health_grade",
        health_grade(round_for_comparison(F.col("avg_env_health_score"))),
    )


def growing_conditions(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the mean of each measure per crop, season and period of the day."""
    event_ts = F.col("event_ts")
    group_by = {
        "season": calendar.season(event_ts),
        "day_period": calendar.day_period(event_ts),
    }
    statistics = {
        "readings": records(),
        "avg_soil_temp": mean(SOIL_TEMP),
        "avg_air_temp": mean(AIR_TEMP),
        "avg_soil_humidity": mean(SOIL_HUMIDITY),
        "avg_air_humidity": mean(AIR_HUMIDITY),
        "avg_soil_ph": mean(PH),
        "avg_salinity": mean(SALINITY),
        "avg_light": mean(LIGHT),
        "avg_water_level": mean(WATER_LEVEL),
    }
    profile = aggregate_by_crop(
        readings.where(event_ts.isNotNull()), register, group_by, statistics
    )
    return profile.select("crop_type", *group_by, *statistics)


def percentiles_by_crop(
    readings: DataFrame, register: DataFrame, sketch_size: int = 4000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per crop.

    Uses KLL sketches built map-side by each task. At the default size, 99% of estimates have a
    rank error below 0.1%.
    """
    sketches = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.kll_sketch_agg_double(measure, sketch_size).alias("sketch"),
        )
        for measure in MEASURES
    ]
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items()
    ]
    return (
        join_sites_skew_aware(readings, register)
        .groupBy("crop_type")
        .agg(F.array(*sketches).alias("measures"))
        .select("crop_type", F.inline("measures"))
        .where(F.col("value_count") > 0)
        .select("crop_type", "measure", "value_count", *estimates)
    )


def summarise_episodes_by_crop(episodes: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the episode count, affected site count and duration statistics per crop.

    Episodes are pre-aggregated by duration. Durations are whole seconds, so the input size of the
    exact median is bounded by the longest duration, regardless of the number of episodes.
    """
    minutes = F.col("session_duration_minutes")
    is_first = (
        F.row_number().over(Window.partitionBy("location").orderBy("session_start"))
        == 1
    )
    duration_counts = (
        join_sites(episodes.withColumn("is_first", is_first), register)
        .groupBy("crop_type", minutes)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("is_first") & F.col("location_id").isNotNull()).alias(
                "new_sites"
            ),
        )
    )
    return duration_counts.groupBy("crop_type").agg(
        F.sum("copies").alias("spells"),
        F.sum("new_sites").alias("locations"),
        F.sum(minutes * F.col("copies")).alias("total_minutes"),
        F.percentile(minutes, 0.5, F.col("copies")).alias("median_minutes"),
        F.max(minutes).alias("longest_minutes"),
    )
