"""Unsupervised detection of readings that are multivariate outliers for their crop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.linear_algebra import (
    dot,
    solve_lower,
    lower_triangular_columns,
    with_cholesky,
)
from loamwatch.functions.rules import flag
from loamwatch.functions.statistics import covariance, greatest, least, mean, records
from loamwatch.models.scoring import FEATURES, has_features
from loamwatch.operators.crops import aggregate_by_crop
from loamwatch.operators.skew import join_lookup
from loamwatch.workspace import materialize

MIN_READINGS = 20
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
NOVELTY_THRESHOLD = 18.47

_MEASURES = tuple(FEATURES.values())
_NUM_FEATURES = len(_MEASURES)


def crop_norms(
    readings: DataFrame, site_registry: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute each crop's feature means and the Cholesky factor of its sample covariance matrix.

    Crops with fewer than ``min_readings`` complete readings or a constant feature are excluded.
    """
    aggregates = {"readings": records()}
    for i, measure in enumerate(_MEASURES):
        aggregates[f"mean_{i}"] = mean(measure)
        aggregates[f"least_{i}"], aggregates[f"greatest_{i}"] = least(
            measure
        ), greatest(measure)
        for j, other_measure in enumerate(_MEASURES[: i + 1]):
            aggregates[f"covariance_{i}_{j}"] = covariance(measure, other_measure)
    all_features_vary = F.least(
        *[F.col(f"least_{i}") < F.col(f"greatest_{i}") for i in range(_NUM_FEATURES)]
    )
    moments_df = aggregate_by_crop(
        readings.where(has_features()), site_registry, {}, aggregates
    ).where(all_features_vary & (F.col("readings") >= min_readings))
    baselines_df = with_cholesky(
        moments_df, lower_triangular_columns("covariance", _NUM_FEATURES), "factor"
    )
    return materialize(baselines_df, "crop-norms")


def score_novelty(
    enriched_readings: DataFrame,
    baselines: DataFrame,
    threshold: float = NOVELTY_THRESHOLD,
) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance from the crop's baseline.

    The distance is null if the crop has no baseline or its covariance matrix is singular.
    """
    deviations = [
        F.col(measure) - F.col(f"mean_{i}") for i, measure in enumerate(_MEASURES)
    ]
    whitened = solve_lower(
        lower_triangular_columns("factor", _NUM_FEATURES), deviations
    )
    return (
        join_lookup(
            enriched_readings.where(has_features()),
            baselines,
            "crop_type",
            "reading_id",
        )
        .select(
            "reading_id", "crop_type", dot(whitened, whitened).alias("anomaly_distance")
        )
        .withColumn("is_unusual", flag(F.col("anomaly_distance") > threshold))
    )
