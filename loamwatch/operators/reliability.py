"""Sensor reliability scores per location, based on error rate and temperature variability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import round_for_comparison
from loamwatch.functions.times import SLIDING_HOURS, Windows
from loamwatch.operators.ranking import DEFAULT_TOP_N, get_top_n_per_group
from loamwatch.operators.summaries import compute_hourly_summary

# Scoring parameters: the maximum score, the penalties per unit of error ratio and of temperature
# coefficient of variation, and the epsilon added to the mean temperature in the denominator.
MAX_RELIABILITY_SCORE = 100.0
ERROR_WEIGHT = 200.0
VARIABILITY_WEIGHT = 50.0
MEAN_EPSILON = 0.0001


def compute_sensor_reliability(
    events: DataFrame,
    windows: Windows = SLIDING_HOURS,
    error_weight: float = ERROR_WEIGHT,
    variability_weight: float = VARIABILITY_WEIGHT,
) -> DataFrame:
    """Compute a reliability score per location and window.

    The score is not clamped, and is null for windows with fewer than two soil temperatures.
    """
    return with_reliability(
        compute_hourly_summary(events, windows), error_weight, variability_weight
    )


def with_reliability(
    hourly_df: DataFrame,
    error_weight: float = ERROR_WEIGHT,
    variability_weight: float = VARIABILITY_WEIGHT,
) -> DataFrame:
    """Derive the :func:`compute_sensor_reliability` output from :func:`compute_hourly_summary`."""
    error_ratio = F.col("error_count_1h") / F.col("records_1h")
    variability = F.try_divide(
        "std_soil_temp_1h", F.col("avg_soil_temp_1h") + MEAN_EPSILON
    )
    score = (
        MAX_RELIABILITY_SCORE
        - error_ratio * error_weight
        - variability * variability_weight
    )
    return hourly_df.drop(
        "avg_env_health_score_1h", "anomaly_temp_count_1h"
    ).withColumns(
        {
            "error_ratio_1h": error_ratio,
            "variance_ratio_temp": variability,
            "sensor_reliability_score": score,
        }
    )


def rank_least_reliable(scores: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each day's locations with the lowest mean :func:`compute_sensor_reliability` score."""
    score = F.col("sensor_reliability_score")
    daily_scores = (
        scores.groupBy(
            F.col("window_start").cast("date").alias("score_date"), "location"
        )
        .agg(
            F.count(score).alias("scored_windows"),
            F.avg(score).alias("avg_score"),
            F.min(score).alias("min_score"),
        )
        .where(F.col("location").isNotNull() & (F.col("scored_windows") > 0))
    )
    order_by = [round_for_comparison(F.col("avg_score")), F.col("location")]
    return get_top_n_per_group(daily_scores, ["score_date"], order_by, top_n).select(
        "score_date", "rank", "location", "scored_windows", "avg_score", "min_score"
    )
