"""Jobs that return one row per archived reading. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.functions import climate
from loamwatch.functions.alerts import triggered_alert_codes
from loamwatch.functions.calendar import calendar_columns
from loamwatch.functions.rules import plausibility_label
from loamwatch.models.scoring import (
    FEATURES,
    AnomalyModel,
    hot_dry_rule,
    with_model_score,
)
from loamwatch.operators.enrichment import clean, enrich
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive
from loamwatch.schemas import AIR_HUMIDITY, AIR_TEMP, LIGHT, MEASURES, SOIL_TEMP


def clean_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures with out-of-range soil temperature and pH values nulled and flagged."""
    return clean(archive(spark, data_dir)).select(
        "reading_id",
        *MEASURES,
        "temp_out_of_range",
        "ph_out_of_range",
        "was_out_of_range",
    )


CLEAN_RANGES_SQL = f"""
SELECT reading_id, {sql.MEASURES}, temp_out_of_range, ph_out_of_range,
    greatest(temp_out_of_range, ph_out_of_range) AS was_out_of_range
FROM {sql.ARCHIVED_EVENTS} JOIN (
    SELECT reading_id,
        {sql.flag("soil_temperature_c NOT BETWEEN -10 AND 60")} AS temp_out_of_range,
        {sql.flag("soil_ph NOT BETWEEN 0 AND 14")} AS ph_out_of_range
    FROM sensor_readings) USING (reading_id)
"""


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive air-soil deltas, soil classes, rule flags and a health score per cleaned reading."""
    cleaned = clean(archive(spark, data_dir))
    return enrich(cleaned).drop(*cleaned.drop("reading_id").columns)


ENRICH_READINGS_SQL = f"""
SELECT reading_id, air_temperature_c - soil_temperature_c AS temp_diff_air_soil,
    air_humidity_percent - soil_humidity_percent AS humidity_diff_air_soil,
    CASE WHEN soil_ph < 6 THEN 'Acidic' WHEN soil_ph <= 8 THEN 'Normal'
        WHEN soil_ph > 8 THEN 'Alkaline' ELSE 'Unknown' END AS ph_status,
    CASE WHEN soil_salinity_ds_m < 2 THEN 'Low' WHEN soil_salinity_ds_m < 4 THEN 'Moderate'
        ELSE 'High' END AS salinity_status,
    hot AS is_anomaly_temp, odd_humidity AS is_anomaly_humidity, faulty AS is_sensor_error,
    dry AS needs_watering, hot AS possible_overheating,
    {sql.flag("soil_ph NOT BETWEEN 6 AND 8")} AS ph_not_optimal, health AS env_health_score
FROM {sql.ARCHIVED_EVENTS}
"""


def anomaly_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw reading with its first failed plausibility check, to triage new data."""
    return archive(spark, data_dir).select(
        "reading_id", plausibility_label().alias("anomaly_flag")
    )


ANOMALY_LABEL_SQL = """
SELECT reading_id, CASE
    WHEN soil_temperature_c NOT BETWEEN 0 AND 60 THEN 'temp_anomaly'
    WHEN air_temperature_c NOT BETWEEN -10 AND 50 THEN 'air_anomaly'
    WHEN soil_ph NOT BETWEEN 3 AND 9 THEN 'ph_anomaly'
    WHEN soil_humidity_percent NOT BETWEEN 10 AND 90 THEN 'humidity_anomaly'
    ELSE 'normal' END AS anomaly_flag
FROM sensor_readings
"""


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, time, season, day period and daytime from the event time.

    The device-reported values of these fields are ignored.
    """
    columns = calendar_columns(F.col("event_ts"))
    return archive(spark, data_dir).withColumns(columns).select("reading_id", *columns)


CALENDAR_FIELDS_SQL = f"""
SELECT reading_id, strftime(event_ts, '%Y-%m-%d') AS date_text,
    strftime(event_ts, '%H:%M:%S') AS time_text, {sql.SEASON} AS season,
    {sql.DAY_PERIOD} AS day_period, hour(event_ts) BETWEEN 6 AND 18 AS daytime
FROM sensor_readings
"""


def alert_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the operator alerts triggered by each raw reading."""
    alerts = archive(spark, data_dir).select(
        "reading_id", triggered_alert_codes().alias("alerts")
    )
    return alerts.withColumn("alert_count", F.size("alerts"))


ALERT_CODES_SQL = f"""
SELECT reading_id, [test.code FOR test IN {sql.ALERT_CHECKS} IF test.is_on] AS alerts,
    len(alerts)::INT AS alert_count
FROM sensor_readings
"""


def deviation_from_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw air and soil temperature deviations from the baseline for the season and hour."""
    expected_air, expected_soil = climate.expected_temperatures(F.col("event_ts"))
    return archive(spark, data_dir).select(
        "reading_id",
        expected_air.alias("expected_air_temp"),
        expected_soil.alias("expected_soil_temp"),
        (F.col(AIR_TEMP) - expected_air).alias("air_temp_deviation"),
        (F.col(SOIL_TEMP) - expected_soil).alias("soil_temp_deviation"),
    )


DEVIATION_FROM_CLIMATE_SQL = f"""
WITH usual (season, air, soil) AS (VALUES
    ('winter', [18, 25, 20, 12], [16, 22, 19, 15]), ('spring', [25, 32, 28, 20], [22, 28, 26, 23]),
    ('summer', [30, 38, 35, 26], [28, 35, 33, 30]), ('autumn', [22, 28, 24, 18], [20, 25, 23, 21]))
SELECT reading_id, air[period]::DOUBLE AS expected_air_temp,
    soil[period]::DOUBLE AS expected_soil_temp,
    air_temperature_c - expected_air_temp AS air_temp_deviation,
    soil_temperature_c - expected_soil_temp AS soil_temp_deviation
FROM (
    SELECT *, {sql.SEASON} AS season,
        list_position(['morning', 'afternoon', 'evening', 'night'], {sql.DAY_PERIOD}) AS period
    FROM sensor_readings) LEFT JOIN usual USING (season)
"""


def expected_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation from expected daylight to detect shading and dirty sensors."""
    expected_lux = climate.expected_light(F.col("event_ts"))
    return archive(spark, data_dir).select(
        "reading_id",
        expected_lux.alias("expected_light_lux"),
        (F.col(LIGHT) - expected_lux).alias("light_deviation_lux"),
    )


EXPECTED_LIGHT_SQL = f"""
SELECT reading_id,
    CASE WHEN hour(event_ts) BETWEEN 6 AND 18 THEN least(100000, greatest(0,
        sin((hour(event_ts) - 6) / 12 * pi()) * 80000 * CASE {sql.SEASON}
            WHEN 'winter' THEN 0.7 WHEN 'spring' THEN 1.0 WHEN 'summer' THEN 1.2 ELSE 0.9 END))
    END AS expected_light_lux,
    light_intensity_lux - expected_light_lux AS light_deviation_lux
FROM sensor_readings
"""


def expected_air_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation from the air humidity expected for the season and air temperature."""
    expected_humidity = climate.expected_air_humidity(
        F.col("event_ts"), F.col(AIR_TEMP)
    )
    return archive(spark, data_dir).select(
        "reading_id",
        expected_humidity.alias("expected_air_humidity"),
        (F.col(AIR_HUMIDITY) - expected_humidity).alias("air_humidity_deviation"),
    )


EXPECTED_AIR_HUMIDITY_SQL = f"""
SELECT reading_id,
    CASE WHEN event_ts IS NOT NULL AND air_temperature_c IS NOT NULL THEN least(90, greatest(30,
        CASE {sql.SEASON} WHEN 'winter' THEN 70 WHEN 'spring' THEN 60 WHEN 'summer' THEN 50
            ELSE 65 END - 0.5 * (air_temperature_c - 25)))
    END AS expected_air_humidity,
    air_humidity_percent - expected_air_humidity AS air_humidity_deviation
FROM sensor_readings
"""


def ml_anomaly_score(
    spark: SparkSession, data_dir: str, model: AnomalyModel = hot_dry_rule
) -> DataFrame:
    """Score each cleaned reading with ``model`` and return its four features and anomaly score."""
    scored = with_model_score(clean(archive(spark, data_dir)), model)
    return scored.select("reading_id", *FEATURES, "ml_anomaly_score")


ML_ANOMALY_SCORE_SQL = f"""
SELECT reading_id, soil_temperature_c AS soil_temp, soil_humidity_percent AS soil_hum, soil_ph,
    light_intensity_lux, hot_and_dry AS ml_anomaly_score
FROM {sql.ARCHIVED_EVENTS}
"""
