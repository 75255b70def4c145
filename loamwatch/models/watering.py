"""Forecast whether a location's soil will be dry in the next hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions.rules import DEFAULT_RULES, Rules, flag, is_dry
from loamwatch.functions.times import HOUR, TUMBLING_HOURS
from loamwatch.models.additive import AdditiveModel
from loamwatch.schemas import SOIL_HUMIDITY

# Knot positions for each hourly feature. Margins are soil humidity minus the dry-soil threshold,
# in percentage points.
KNOTS = {
    "dry_share": [0.0, 1.0],
    "mean_margin": [-10.0, 0.0, 10.0],
    "last_margin": [-10.0, -3.0, 0.0, 3.0, 10.0, 30.0],
}


def build_hourly_examples(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one training example per location and hour, labelled with ``dry_next_hour``.

    Features use only that hour's readings. Hours with no data for the next hour are dropped.
    """
    margin = F.col(SOIL_HUMIDITY) - rules.dry_below
    features = (
        readings.where(F.col("location").isNotNull() & F.col(SOIL_HUMIDITY).isNotNull())
        .groupBy("location", TUMBLING_HOURS.start_of().alias("window_start"))
        .agg(
            F.avg(flag(is_dry(rules))).alias("dry_share"),
            F.avg(margin).alias("mean_margin"),
            F.max_by(margin, F.struct("event_ts", "reading_id")).alias("last_margin"),
        )
    )
    window = Window.partitionBy("location").orderBy("window_start")
    has_next_hour = F.lead("window_start").over(window) == F.col(
        "window_start"
    ) + F.lit(HOUR)
    label = F.when(has_next_hour, F.lead("dry_share").over(window) > 0.5)
    return features.withColumn("dry_next_hour", label).where(
        F.col("dry_next_hour").isNotNull()
    )


def train(examples: DataFrame) -> AdditiveModel:
    """Fit the forecast model on the output of :func:`build_hourly_examples`."""
    return AdditiveModel.fit(examples, F.struct(*KNOTS), F.col("dry_next_hour"), KNOTS)


def with_forecast(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the ``probability`` that most of the next hour's readings will be dry."""
    return features.withColumn("probability", model.probability(F.struct(*KNOTS)))
