"""Per-group least-squares regressions, computed from moments aggregated in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions import calendar
from loamwatch.functions.climate import REFERENCE_AIR_TEMP
from loamwatch.functions.linear_algebra import (
    dot,
    solve_lower,
    solve_upper,
    lower_triangular_columns,
    with_cholesky,
)
from loamwatch.functions.rules import (
    DEFAULT_RULES,
    Range,
    Rules,
    health_score,
    health_penalties,
)
from loamwatch.operators.locations import join_sites_skew_aware
from loamwatch.schemas import AIR_HUMIDITY, AIR_TEMP

MIN_EXAMPLES = 10

# Air readings outside these ranges are sensor faults and would dominate the squared error.
PLAUSIBLE_AIR_TEMP = Range(-10.0, 50.0)
PLAUSIBLE_AIR_HUMIDITY = Range(0.0, 100.0)


def fit_air_humidity(
    readings: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Regress air humidity on air temperature per location and season, and report the RMSE.

    ``base_humidity`` is the predicted humidity at ``REFERENCE_AIR_TEMP``. Estimates are null for
    groups with too few readings or a constant temperature.
    """
    humidity = F.col(AIR_HUMIDITY)
    temp_delta = F.col(AIR_TEMP) - REFERENCE_AIR_TEMP
    valid_df = readings.where(
        F.col("location").isNotNull()
        & F.col("event_ts").isNotNull()
        & PLAUSIBLE_AIR_TEMP.holds(F.col(AIR_TEMP))
        & PLAUSIBLE_AIR_HUMIDITY.holds(humidity)
    )
    can_fit = (F.count("*") >= min_examples) & (F.min(AIR_TEMP) < F.max(AIR_TEMP))
    covariance = F.covar_pop(humidity, temp_delta)
    slope = F.when(can_fit, F.try_divide(covariance, F.var_pop(temp_delta)))
    residual_variance = Range(low=0.0).clamp(F.var_pop(humidity) - slope * covariance)
    return valid_df.groupBy(
        "location", calendar.season(F.col("event_ts")).alias("season")
    ).agg(
        F.count("*").alias("readings"),
        (F.avg(humidity) - slope * F.avg(temp_delta)).alias("base_humidity"),
        slope.alias("slope"),
        F.sqrt(residual_variance).alias("rmse"),
    )


def fit_health_weights(
    inspections: DataFrame,
    readings: DataFrame,
    site_registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Fit per-crop health score weights to growers' ratings of cleaned readings.

    The regression fits corrections to the weights in ``rules``, so ``rmse`` cannot exceed
    ``default_rmse``. Estimates are null for crops with too few examples or collinear penalty terms.
    """
    penalties = health_penalties(rules)
    num_terms = len(penalties)
    terms = list(penalties.values())
    residual = F.col("excess")
    examples_df = (
        join_sites_skew_aware(
            inspections.join(readings, "reading_id"), site_registry, "inspection_id"
        )
        .withColumn("excess", health_score(rules) - F.col("health_rating"))
        .where(residual.isNotNull())
    )
    moments_df = examples_df.groupBy("crop_type").agg(
        F.count("*").alias("examples"),
        F.avg(residual * residual).alias("default_mse"),
        *[F.avg(terms[i] * residual).alias(f"pull_{i}") for i in range(num_terms)],
        *[
            F.avg(terms[i] * terms[j]).alias(f"gram_{i}_{j}")
            for i in range(num_terms)
            for j in range(i + 1)
        ],
    )

    cholesky_factor = lower_triangular_columns("factor", num_terms)
    rhs = [
        F.when(F.col("examples") >= min_examples, F.col(f"pull_{i}"))
        for i in range(num_terms)
    ]
    forward_solution = [F.col(f"gain_{i}") for i in range(num_terms)]
    weights = [
        (correction + getattr(rules, name)).alias(name)
        for name, correction in zip(
            penalties, solve_upper(cholesky_factor, forward_solution)
        )
    ]
    mse = Range(low=0.0).clamp(
        F.col("default_mse") - dot(forward_solution, forward_solution)
    )
    return (
        with_cholesky(moments_df, lower_triangular_columns("gram", num_terms), "factor")
        .withColumns(
            {
                f"gain_{i}": value
                for i, value in enumerate(solve_lower(cholesky_factor, rhs))
            }
        )
        .select(
            "crop_type",
            "examples",
            *weights,
            F.sqrt(mse).alias("rmse"),
            F.sqrt("default_mse").alias("default_rmse"),
        )
    )
