"""Jobs that load, backfill and analyse warehouse tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loamwatch import warehouse
from loamwatch.functions.times import HOUR
from loamwatch.operators.kpi_history import (
    is_late_arrival,
    compare_daily_kpis,
    get_latest_daily_kpis,
    find_poor_grade_streaks,
)
from loamwatch.operators.locations import join_sites_skew_aware
from loamwatch.operators.summaries import daily_kpis
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, load_archived_events, register
from loamwatch.sinks.outputs import DAILY_FARM_KPIS, FINAL_DAILY_KPIS
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.sources.tables import load
from loamwatch.workspace import materialize, new_folder


def _create_warehouse(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, new_folder(spark, "warehouse"))


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load farm locations into the warehouse's ``dim_location`` table and return it."""
    return warehouse.load_dimension(_create_warehouse(spark), register(spark, data_dir))


DIM_LOCATION_LOAD_SQL = """
SELECT location_id, location_name, crop_type, latitude, longitude FROM farm_locations
"""


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived readings with location ID, crop and coordinates, or nulls if unmatched."""
    readings_df = archive(spark, data_dir).select("reading_id", "location")
    return join_sites_skew_aware(readings_df, register(spark, data_dir))


ENRICH_LOCATION_SQL = f"""
SELECT reading_id, location, location_id, crop_type, latitude, longitude
FROM sensor_readings LEFT JOIN {sql.SITES} USING (location)
"""


def fact_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the archive: location ID, cleaned measures, scores and outlier flags."""
    facts_df = warehouse.archived_facts(
        load_archived_events(spark, data_dir), register(spark, data_dir)
    )
    return facts_df.withColumnRenamed("message_id", "reading_id")


FACT_SENSOR_EVENTS_SQL = f"""
SELECT reading_id, event_ts, window_start, location_id, {sql.SEASON} AS season,
    {sql.DAY_PERIOD} AS day_period, {sql.MEASURES}, health AS env_health_score, is_outlier_temp_z,
    is_outlier_hum_z, hot_and_dry AS ml_anomaly_score, faulty AS is_sensor_error
FROM {sql.z_scored(sql.windowed(sql.ARCHIVED_EVENTS, 5))} LEFT JOIN {sql.SITES} USING (location)
"""


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the full archive and return reconciliation metrics per site."""
    store = _create_warehouse(spark)
    warehouse.rebuild(store, archive(spark, data_dir), register(spark, data_dir))
    return warehouse.reconcile_by_site(store)


WAREHOUSE_REBUILD_SQL = f"""
WITH spells AS (
    SELECT location_id AS site, count(*) AS spells
    FROM ({sql.dry_sessions(sql.ARCHIVED_EVENTS)}) LEFT JOIN {sql.SITES} USING (location)
    GROUP BY ALL)
SELECT location_id, count(*) AS fact_rows, avg(health) AS avg_env_health_score,
    sum(hot_and_dry)::BIGINT AS ml_anomalies,
    count(DISTINCT (event_ts::DATE, location)) AS kpi_rows,
    coalesce(min(spells.spells), 0) AS dry_sessions
FROM {sql.ARCHIVED_EVENTS} LEFT JOIN {sql.SITES} USING (location)
    LEFT JOIN spells ON site IS NOT DISTINCT FROM location_id
WHERE event_ts IS NOT NULL GROUP BY location_id
"""


def latest_kpi_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily KPI emission log to the latest version per window and location."""
    table = _create_warehouse(spark).table(FINAL_DAILY_KPIS)
    table.replace(get_latest_daily_kpis(load(spark, data_dir, "kpi_emissions")))
    return table.read()


LATEST_KPI_PER_WINDOW_SQL = f"SELECT * FROM {sql.LATEST_KPI_EMISSIONS}"


def poor_grade_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive days on which a location was graded C or D."""
    return find_poor_grade_streaks(
        get_latest_daily_kpis(load(spark, data_dir, "kpi_emissions"))
    )


POOR_GRADE_STREAKS_SQL = f"""
SELECT location, min(day) AS first_day, max(day) AS last_day, count(*) AS streak_days,
    count(*) FILTER (farm_health_grade = 'D') AS grade_d_days,
    min(avg_env_health_score_day) AS worst_score
FROM (
    SELECT *, window_start::DATE AS day,
        day - (row_number() OVER (PARTITION BY location ORDER BY window_start))::INT AS streak
    FROM {sql.LATEST_KPI_EMISSIONS} WHERE farm_health_grade IN ('C', 'D'))
GROUP BY location, streak HAVING streak_days >= 2
"""


def late_readings_kpi_backfill(
    spark: SparkSession, data_dir: str, allowed_lateness: timedelta = HOUR
) -> DataFrame:
    """Store daily KPIs for on-time readings, backfill late ones and compare before and after."""
    events_df = load_archived_events(spark, data_dir)
    is_late = is_late_arrival(allowed_lateness)
    store = _create_warehouse(spark)
    kpi_table = store.table(DAILY_FARM_KPIS)
    on_time_kpis_df = materialize(
        daily_kpis(events_df.where(~is_late)), "punctual-days"
    )
    kpi_table.replace(on_time_kpis_df)
    warehouse.merge_late_events(store, events_df, events_df.where(is_late))
    return compare_daily_kpis(on_time_kpis_df, kpi_table.read())


LATE_READINGS_KPI_BACKFILL_SQL = f"""
SELECT window_start, location,
    CASE records_before WHEN 0 THEN 'inserted' WHEN records_day THEN 'unchanged' ELSE 'updated' END
        AS merge_action,
    records_before, records_day, avg_env_health_score_day, pct_time_dry,
    if(records_before > 0, {sql.grade("health_before")}, NULL) AS grade_before,
    {sql.grade("avg_env_health_score_day")} AS farm_health_grade
FROM (
    SELECT {sql.DAY_START} AS window_start, location, count(*) AS records_day,
        count(*) FILTER (received_at <= event_ts + INTERVAL 1 HOUR) AS records_before,
        avg(health) FILTER (received_at <= event_ts + INTERVAL 1 HOUR) AS health_before,
        avg(health) AS avg_env_health_score_day, avg(dry) AS pct_time_dry
    FROM {sql.ARCHIVED_EVENTS} WHERE event_ts IS NOT NULL GROUP BY ALL)
"""
