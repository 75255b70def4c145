"""Jobs that train and evaluate models on archived readings and grower inspections."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.models import (
    climate_groups,
    novelty,
    plant_stress,
    regressions,
    watering,
)
from loamwatch.models.scoring import with_model_score
from loamwatch.operators.locations import join_sites_skew_aware
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, load_archived_events, register
from loamwatch.sources.tables import load
from loamwatch.workspace import materialize, new_folder, write_text

log = logging.getLogger(__name__)

# Data on or after this date is excluded from training and used for evaluation.
HOLDOUT_START_DATE = date(2025, 9, 8)


def _with_holdout(
    examples: DataFrame, timestamp_col: str, start_date: date
) -> DataFrame:
    """Drop null timestamps, flag rows from ``start_date`` on as ``held_out``, and materialize."""
    is_held_out = F.col(timestamp_col).cast("date") >= F.lit(start_date)
    valid_examples = examples.where(F.col(timestamp_col).isNotNull())
    return materialize(valid_examples.withColumn("held_out", is_held_out), "examples")


def train_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train the plant stress model on pre-holdout examples and score all labelled examples.

    Saves the model to ``model.json`` in ``model_folder``. Holdout metrics for both the model and
    the baseline rule are written to ``quality.json`` in the same folder.
    """
    output_dir = model_folder or new_folder(spark, "anomaly-model")
    labelled = plant_stress.build_labelled_examples(
        load(spark, data_dir, "inspections"), load_archived_events(spark, data_dir)
    )
    examples = _with_holdout(labelled, "event_ts", held_out_from)
    model = plant_stress.train(examples.where(~F.col("held_out")))
    model.save(spark, f"{output_dir}/model.json")

    scored = plant_stress.with_probability(examples, model)
    detector_metrics = plant_stress.evaluate(scored.where("held_out")).collect()
    metrics_json = "\n".join(json.dumps(row.asDict()) for row in detector_metrics)
    write_text(spark, f"{output_dir}/quality.json", metrics_json)
    log.info(
        "Saved the model in %s. On held-out verdicts:\n%s", output_dir, metrics_json
    )
    return scored.select(
        "inspection_id",
        "reading_id",
        "held_out",
        "is_anomaly",
        "probability",
        "ml_anomaly_score",
    )


def watering_need_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a model and predict the probability of a dry next hour for each location and hour."""
    hourly_examples = watering.build_hourly_examples(archive(spark, data_dir))
    examples = _with_holdout(hourly_examples, "window_start", held_out_from)
    model = watering.train(examples.where(~F.col("held_out")))
    return watering.with_forecast(examples, model).select(
        "location", "window_start", "held_out", "dry_next_hour", "probability"
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule, z-score and model detectors with each other and with grower labels."""
    scored = with_model_score(load_archived_events(spark, data_dir))
    return plant_stress.detector_agreement(scored, load(spark, data_dir, "inspections"))


DETECTOR_AGREEMENT_SQL = f"""
SELECT greatest(hot, odd_humidity) AS rule_flag,
    greatest(is_outlier_temp_z, is_outlier_hum_z) AS z_flag, hot_and_dry AS model_flag,
    count(DISTINCT reading_id) AS readings,
    count(DISTINCT reading_id) FILTER (is_error) AS sensor_errors, count(is_anomaly) AS verdicts,
    count(*) FILTER (is_anomaly) AS confirmed
FROM {sql.z_scored(sql.windowed(sql.ARCHIVED_EVENTS, 5))} LEFT JOIN inspections USING (reading_id)
GROUP BY ALL
"""


def multivariate_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's anomaly score over the four model features, relative to its crop."""
    events = load_archived_events(spark, data_dir)
    sites = register(spark, data_dir)
    return novelty.score_novelty(
        join_sites_skew_aware(events, sites), novelty.crop_norms(events, sites)
    )


def location_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four similar-soil groups to share thresholds and watering plans."""
    profiles = climate_groups.location_profiles(load_archived_events(spark, data_dir))
    return climate_groups.cluster_locations(profiles)


def fit_crop_health_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three health score weights for each crop to grower ratings."""
    return regressions.fit_health_weights(
        load(spark, data_dir, "inspections"),
        load_archived_events(spark, data_dir),
        register(spark, data_dir),
    )


def fit_air_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of air humidity on air temperature per location and season."""
    return regressions.fit_air_humidity(archive(spark, data_dir))


FIT_AIR_HUMIDITY_MODEL_SQL = f"""
WITH points AS (
    SELECT location, {sql.SEASON} AS season, air_temperature_c - 25 AS x, air_humidity_percent AS y
    FROM sensor_readings
    WHERE event_ts IS NOT NULL AND location IS NOT NULL
        AND air_temperature_c BETWEEN -10 AND 50 AND air_humidity_percent BETWEEN 0 AND 100),
lines AS (
    SELECT location, season, regr_intercept(y, x) AS base_humidity, regr_slope(y, x) AS slope
    FROM points GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT location, season, count(*) AS readings, base_humidity, slope,
    sqrt(avg(pow(y - base_humidity - slope * x, 2))) AS rmse
FROM points LEFT JOIN lines USING (location, season) GROUP BY ALL
"""
