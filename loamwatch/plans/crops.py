"""Jobs for the per-crop dashboards."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.functions.rules import is_dry
from loamwatch.models.scoring import with_model_score
from loamwatch.operators import crops
from loamwatch.operators.sessions import dry_sessions
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import load_archived_events, register

_LOCATED_EVENTS = f"{sql.ARCHIVED_EVENTS} LEFT JOIN {sql.SITES} USING (location)"


def crop_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health score, grade, dry ratio, model anomalies and sensor errors per crop."""
    scored_df = with_model_score(load_archived_events(spark, data_dir))
    return crops.daily_crop_health(scored_df, register(spark, data_dir))


CROP_HEALTH_SQL = f"""
SELECT {sql.DAY_START} AS window_start, crop_type, count(DISTINCT location_id) AS locations,
    count(*) AS readings, avg(health) AS avg_env_health_score, avg(dry) AS pct_time_dry,
    sum(hot_and_dry)::BIGINT AS ml_anomalies, sum(faulty)::BIGINT AS sensor_errors,
    {sql.grade("avg(health)")} AS health_grade
FROM {_LOCATED_EVENTS} WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def season_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average growing conditions per crop, season and period of the day."""
    return crops.growing_conditions(
        load_archived_events(spark, data_dir), register(spark, data_dir)
    )


SEASON_PERIOD_PROFILE_SQL = f"""
SELECT crop_type, {sql.SEASON} AS season, {sql.DAY_PERIOD} AS day_period, count(*) AS readings,
    avg(soil_temperature_c) AS avg_soil_temp, avg(air_temperature_c) AS avg_air_temp,
    avg(soil_humidity_percent) AS avg_soil_humidity, avg(air_humidity_percent) AS avg_air_humidity,
    avg(soil_ph) AS avg_soil_ph, avg(soil_salinity_ds_m) AS avg_salinity,
    avg(light_intensity_lux) AS avg_light, avg(water_level_percent) AS avg_water_level
FROM {_LOCATED_EVENTS} WHERE event_ts IS NOT NULL GROUP BY ALL
"""


def crop_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every measure per crop, as a basis for alert thresholds."""
    return crops.percentiles_by_crop(
        load_archived_events(spark, data_dir), register(spark, data_dir)
    )


def dry_spells_per_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dry spell counts, affected sites and durations per crop."""
    sessions = dry_sessions(load_archived_events(spark, data_dir, where=is_dry()))
    return crops.summarise_episodes_by_crop(sessions, register(spark, data_dir))


DRY_SPELLS_PER_CROP_SQL = f"""
SELECT crop_type, count(*) AS spells, count(DISTINCT location_id) AS locations,
    sum(session_duration_minutes) AS total_minutes,
    median(session_duration_minutes) AS median_minutes,
    max(session_duration_minutes) AS longest_minutes
FROM ({sql.dry_sessions(sql.ARCHIVED_EVENTS)}) LEFT JOIN {sql.SITES} USING (location) GROUP BY ALL
"""
