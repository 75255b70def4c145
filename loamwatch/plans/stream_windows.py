"""Streaming window and session jobs. Each returns its output as read back from the sink."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.operators.kpi_history import get_latest_daily_kpis
from loamwatch.operators.summaries import with_grade
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import backlog, run_until_caught_up
from loamwatch.sinks import outputs
from loamwatch.sinks.topics import read_latest_messages
from loamwatch.sources.tables import load
from loamwatch.streaming import comparisons, hourly, windowed

_SLIDING_HOURS = sql.windowed(sql.STREAMED_EVENTS, 60, 5)


def stream_trends_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each location's 5-minute soil averages and their deltas from the previous window."""
    broker = run_until_caught_up(
        backlog(spark, data_dir), comparisons.start_trends
    ).broker
    return read_latest_messages(broker, outputs.TREND_MESSAGE)


STREAM_TRENDS_TO_TOPIC_SQL = sql.trends(sql.STREAMED_EVENTS)


def stream_daily_kpis_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each location's running daily KPIs and health grade to the KPI topic."""
    broker = run_until_caught_up(
        backlog(spark, data_dir), windowed.start_daily_kpis
    ).broker
    return read_latest_messages(broker, outputs.DAILY_KPI_MESSAGE)


STREAM_DAILY_KPIS_TO_TOPIC_SQL = sql.daily_kpis(sql.STREAMED_EVENTS)


def stream_daily_kpis_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily KPI table from a previous deployment, then upsert streaming updates."""
    deployment = backlog(spark, data_dir)
    table = deployment.warehouse.table(outputs.DAILY_FARM_KPIS)
    table.replace(
        with_grade(get_latest_daily_kpis(load(spark, data_dir, "kpi_emissions")))
    )
    run_until_caught_up(deployment, windowed.start_daily_kpis)
    return table.read()


STREAM_DAILY_KPIS_UPSERT_SQL = f"""
WITH streamed AS ({STREAM_DAILY_KPIS_TO_TOPIC_SQL})
SELECT * FROM streamed
UNION ALL
SELECT old.* EXCLUDE (batch_id, versions)
    REPLACE ({sql.grade("old.avg_env_health_score_day")} AS farm_health_grade)
FROM {sql.LATEST_KPI_EMISSIONS} old ANTI JOIN streamed
    ON old.window_start = streamed.window_start
    AND old.location IS NOT DISTINCT FROM streamed.location
"""


def stream_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly KPIs per location and store each week's latest version in the lake."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), windowed.start_weekly_kpis
    ).lake
    return lake.table(outputs.WEEKLY_FARM_KPIS).read()


STREAM_WEEKLY_KPIS_SQL = sql.weekly_kpis(sql.STREAMED_EVENTS)


def stream_reliability_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sensor reliability per location and closed 1-hour sliding window to the lake."""
    lake = run_until_caught_up(backlog(spark, data_dir), hourly.start_reliability).lake
    return lake.table(outputs.RELIABILITY).read()


STREAM_RELIABILITY_TO_FILES_SQL = f"""
SELECT * FROM ({sql.reliability(sql.STREAMED_EVENTS)}) WHERE window_end <= {sql.WATERMARK}
"""


def stream_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five locations by temperature anomaly rate per 1-hour sliding window."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), hourly.start_top_anomalies
    ).lake
    return lake.table(outputs.TOP_ANOMALIES).read()


STREAM_TOP_ANOMALIES_SQL = sql.top_anomalies(_SLIDING_HOURS, "1h")


def stream_provisional_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the five highest anomaly rates among the 1-hour windows updated by each micro-batch."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), hourly.start_provisional_top_anomalies
    ).lake
    return lake.table(outputs.PROVISIONAL_TOP_ANOMALIES).read()


STREAM_PROVISIONAL_TOP_ANOMALIES_SQL = f"""
SELECT 0::BIGINT AS batch_id, (row_number() OVER (ORDER BY anomaly_rate_1h DESC, records_1h DESC,
    window_start DESC, location NULLS LAST))::INT AS rank, *
FROM {sql.anomaly_rates(_SLIDING_HOURS, "1h")} QUALIFY rank <= 5
"""


def stream_dry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append closed dry sessions from the stream to the warehouse."""
    warehouse = run_until_caught_up(
        backlog(spark, data_dir), windowed.start_dry_sessions
    ).warehouse
    return warehouse.table(outputs.FARM_DRY_SESSIONS).read()


STREAM_DRY_SESSIONS_SQL = f"""
SELECT * FROM ({sql.dry_sessions(sql.STREAMED_EVENTS)}) WHERE session_end <= {sql.WATERMARK}
"""
