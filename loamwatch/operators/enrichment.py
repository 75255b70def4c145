"""Cleaning and enrichment of single readings. Both work on batches and on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.reuse import built_once
from loamwatch.functions.rules import (
    DEFAULT_RULES,
    Rules,
    flag,
    health_score,
    is_dry,
    is_overheating,
    ph_status,
    salinity_status,
)
from loamwatch.schemas import AIR_HUMIDITY, AIR_TEMP, PH, SOIL_HUMIDITY, SOIL_TEMP


def clean(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace impossible soil temperatures and pH values by null, and flag where that happened."""
    return readings.withColumns(_build_cleaned_columns(rules))


def enrich(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add air-soil differences, soil classes, rule flags and the health score.

    The columns are one projection, so those that a job does not use cost nothing.
    """
    return readings.withColumns(_build_derived_columns(rules))


def clean_and_enrich(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean, then enrich. The result is what the other operators call events."""
    return enrich(clean(readings, rules), rules)


@built_once
def _build_cleaned_columns(rules: Rules) -> dict[str, Column]:
    soil_temp, ph = F.col(SOIL_TEMP), F.col(PH)
    bad_temp = rules.possible_soil_temp.excludes(soil_temp)
    bad_ph = rules.possible_ph.excludes(ph)
    return {
        "temp_out_of_range": flag(bad_temp),
        "ph_out_of_range": flag(bad_ph),
        "was_out_of_range": flag(bad_temp | bad_ph),
        SOIL_TEMP: F.when(~bad_temp, soil_temp),
        PH: F.when(~bad_ph, ph),
    }


@built_once
def _build_derived_columns(rules: Rules) -> dict[str, Column]:
    hot, dry = is_overheating(rules), is_dry(rules)
    return {
        "temp_diff_air_soil": F.col(AIR_TEMP) - F.col(SOIL_TEMP),
        "humidity_diff_air_soil": F.col(AIR_HUMIDITY) - F.col(SOIL_HUMIDITY),
        "ph_status": ph_status(rules),
        "salinity_status": salinity_status(rules),
        "is_anomaly_temp": flag(hot | (F.col(SOIL_TEMP) < rules.frozen_below)),
        "is_anomaly_humidity": flag(
            dry | (F.col(SOIL_HUMIDITY) > rules.saturated_above)
        ),
        "is_sensor_error": flag(F.col("is_error")),
        "needs_watering": flag(dry),
        "possible_overheating": flag(hot),
        "ph_not_optimal": flag(rules.optimal_ph.excludes(F.col(PH))),
        "env_health_score": health_score(rules),
    }
