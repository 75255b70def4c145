"""Train and evaluate a plant stress classifier on readings labelled by growers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import flag
from loamwatch.models.additive import AdditiveModel
from loamwatch.models.scoring import (
    FEATURES,
    AnomalyModel,
    feature_struct,
    has_features,
    hot_dry_rule,
)
from loamwatch.operators.outliers import with_z_scores
from loamwatch.operators.sequences import split_into_slices
from loamwatch.workspace import materialize

# Piecewise linear knots per feature, placed around the values where growers observe plant stress.
KNOTS = {
    "soil_temp": [0.0, 20.0, 30.0, 35.0, 40.0, 50.0],
    "soil_hum": [10.0, 30.0, 40.0, 60.0, 90.0],
    "soil_ph": [4.0, 6.0, 7.0, 8.0, 10.0],
    "light_intensity_lux": [0.0, 30_000.0, 60_000.0, 100_000.0],
}
ANOMALY_THRESHOLD = 0.5


def build_labelled_examples(inspections: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one example per labelled inspection whose cleaned reading has all features."""
    labels_df = inspections.where(F.col("is_anomaly").isNotNull())
    return labels_df.join(readings.where(has_features()), "reading_id").select(
        "inspection_id", "reading_id", "event_ts", "is_anomaly", *FEATURES.values()
    )


def train(examples: DataFrame) -> AdditiveModel:
    """Fit the stress model on the output of :func:`build_labelled_examples`."""
    return AdditiveModel.fit(examples, feature_struct(), F.col("is_anomaly"), KNOTS)


def as_anomaly_model(model: AdditiveModel) -> AnomalyModel:
    """Wrap a trained model as a drop-in replacement for the baseline rule."""

    def predict(features: Column) -> Column:
        return flag(model.probability(features) >= ANOMALY_THRESHOLD)

    return predict


def with_probability(readings: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score cleaned readings. Rows missing a feature get a null probability and a score of 0."""
    return readings.withColumns(
        {
            "has_features": has_features(),
            "probability": model.probability(feature_struct()),
        }
    ).withColumn("ml_anomaly_score", flag(F.col("probability") >= ANOMALY_THRESHOLD))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the trained model and the baseline rule, giving ties half credit.

    Examples are first aggregated into counts per score, which are then ranked in slices.
    """
    scores_df = predictions.select(
        "is_anomaly",
        F.col("probability").alias("trained_model"),
        hot_dry_rule(feature_struct()).cast("double").alias("stand_in_rule"),
    ).unpivot("is_anomaly", None, "detector", "score")
    counts_df = scores_df.groupBy("detector", "score").agg(
        F.count_if("is_anomaly").cast("double").alias("stressed"),
        F.count_if(~F.col("is_anomaly")).cast("double").alias("healthy"),
    )
    positives = F.col("stressed")
    negatives = F.col("healthy")
    slices = split_into_slices(
        materialize(counts_df, "scores"), ["detector"], ["score"], F.lit(0)
    )
    return (
        slices.with_running("healthy_so_far", F.sum, "healthy")
        .withColumn(
            "pairs_in_order", positives * (F.col("healthy_so_far") - negatives / 2)
        )
        .groupBy("detector")
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("examples"),
            F.try_divide(
                F.sum("pairs_in_order"), F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
        )
    )


def detector_agreement(scored_events: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count readings and inspection labels per combination of rule, z-score and model flags."""
    label_counts_df = inspections.groupBy("reading_id").agg(
        F.count("is_anomaly").alias("verdicts"),
        F.count_if("is_anomaly").alias("confirmed"),
    )
    flags_df = with_z_scores(scored_events).select(
        "reading_id",
        "is_sensor_error",
        F.greatest("is_anomaly_temp", "is_anomaly_humidity").alias("rule_flag"),
        F.greatest("is_outlier_temp_z", "is_outlier_hum_z").alias("z_flag"),
        F.col("ml_anomaly_score").alias("model_flag"),
    )
    return (
        flags_df.join(label_counts_df, "reading_id", "left")
        .groupBy("rule_flag", "z_flag", "model_flag")
        .agg(
            F.count("*").alias("readings"),
            F.sum("is_sensor_error").alias("sensor_errors"),
            F.sum(F.zeroifnull("verdicts")).alias("verdicts"),
            F.sum(F.zeroifnull("confirmed")).alias("confirmed"),
        )
    )
