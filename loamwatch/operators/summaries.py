"""Soil statistics and KPIs per location and window, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import flag, health_grade, round_for_comparison
from loamwatch.functions.statistics import (
    Statistic,
    deviation,
    count_flagged,
    mean,
    records,
)
from loamwatch.functions.times import (
    TUMBLING_DAYS,
    SLIDING_5_MINUTES,
    SLIDING_HOURS,
    TUMBLING_WEEKS,
    Windows,
)
from loamwatch.operators.windows import aggregate_windows
from loamwatch.schemas import SALINITY, SOIL_HUMIDITY, SOIL_TEMP


def compute_short_term_summary(
    events: DataFrame, windows: Windows = SLIDING_5_MINUTES
) -> DataFrame:
    """Compute soil averages, standard deviations and anomaly counts over short windows."""
    statistics = {
        "avg_soil_temp_5m": mean(SOIL_TEMP),
        "avg_soil_humidity_5m": mean(SOIL_HUMIDITY),
        "avg_salinity_5m": mean(SALINITY),
        "avg_env_health_score_5m": mean("env_health_score"),
        "std_soil_temp_5m": deviation(SOIL_TEMP),
        "std_soil_humidity_5m": deviation(SOIL_HUMIDITY),
        "anomaly_temp_count_5m": count_flagged("is_anomaly_temp"),
        "anomaly_humidity_count_5m": count_flagged("is_anomaly_humidity"),
        "error_count_5m": count_flagged("is_sensor_error"),
        "records_5m": records(),
    }
    return aggregate_windows(events, windows, statistics)


def compute_hourly_summary(
    events: DataFrame, windows: Windows = SLIDING_HOURS
) -> DataFrame:
    """Compute the :func:`hourly_statistics` for each location and window."""
    return aggregate_windows(events, windows, hourly_statistics())


def hourly_statistics() -> dict[str, Statistic]:
    """Define the hourly soil averages, temperature standard deviation, error and anomaly counts."""
    return {
        "avg_soil_temp_1h": mean(SOIL_TEMP),
        "avg_soil_humidity_1h": mean(SOIL_HUMIDITY),
        "avg_salinity_1h": mean(SALINITY),
        "avg_env_health_score_1h": mean("env_health_score"),
        "std_soil_temp_1h": deviation(SOIL_TEMP),
        "error_count_1h": count_flagged("is_sensor_error"),
        "records_1h": records(),
        "anomaly_temp_count_1h": count_flagged("is_anomaly_temp"),
    }


def compute_daily_summary(
    events: DataFrame, windows: Windows = TUMBLING_DAYS
) -> DataFrame:
    """Compute daily soil averages and counts of dry, overheating and sensor error events."""
    statistics = {
        "avg_env_health_score_1d": mean("env_health_score"),
        "avg_soil_humidity_1d": mean(SOIL_HUMIDITY),
        "avg_soil_temp_1d": mean(SOIL_TEMP),
        "avg_salinity_1d": mean(SALINITY),
        "needs_watering_count_1d": count_flagged("needs_watering"),
        "overheat_count_1d": count_flagged("possible_overheating"),
        "error_count_1d": count_flagged("is_sensor_error"),
        "records_1d": records(),
    }
    return aggregate_windows(events, windows, statistics)


def daily_kpis(events: DataFrame, windows: Windows = TUMBLING_DAYS) -> DataFrame:
    """Compute the daily health score, grade, dry ratio (0 to 1), and anomaly and error counts."""
    statistics = {
        "avg_env_health_score_day": mean("env_health_score"),
        "pct_time_dry": mean("needs_watering"),
        "anomaly_count_day": count_flagged("is_anomaly_temp"),
        "error_count_day": count_flagged("is_sensor_error"),
        "records_day": records(),
    }
    return with_grade(aggregate_windows(events, windows, statistics))


def with_grade(daily_df: DataFrame) -> DataFrame:
    """Add a grade from A to D based on the daily average health score."""
    grade = health_grade(round_for_comparison(F.col("avg_env_health_score_day")))
    return daily_df.withColumn("farm_health_grade", grade)


def compute_weekly_kpis(
    events: DataFrame, windows: Windows = TUMBLING_WEEKS
) -> DataFrame:
    """Compute the weekly health score, dry ratio (0 to 1) and anomaly count."""
    statistics = {
        "avg_env_health_score_week": mean("env_health_score"),
        "pct_time_dry_week": mean("needs_watering"),
        "anomaly_count_week": count_flagged("is_anomaly_temp"),
        "records_week": records(),
    }
    return aggregate_windows(events, windows, statistics)


def compute_normal_ratios(
    events: DataFrame, windows: Windows = TUMBLING_DAYS
) -> DataFrame:
    """Compute the ratios of events with and without a temperature, humidity or sensor problem."""
    flag_sum = (
        F.col("is_anomaly_temp")
        + F.col("is_anomaly_humidity")
        + F.col("is_sensor_error")
    )
    counts_df = aggregate_windows(
        events.withColumns(
            {"is_normal": flag(flag_sum == 0), "is_abnormal": flag(flag_sum > 0)}
        ),
        windows,
        {
            "records_day": records(),
            "normal_count": count_flagged("is_normal"),
            "abnormal_count": count_flagged("is_abnormal"),
        },
    )
    return counts_df.drop("window_end").withColumns(
        {
            "normal_ratio": F.col("normal_count") / F.col("records_day"),
            "abnormal_ratio": F.col("abnormal_count") / F.col("records_day"),
        }
    )
