"""Jobs that run the streaming applications end to end over the stored messages."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.plans import shared_sql as sql
from loamwatch.plans import stream_events, stream_windows
from loamwatch.plans.inputs import backlog, register
from loamwatch.sinks.outputs import PLAIN_TREND_MESSAGE
from loamwatch.sinks.topics import read_latest_messages
from loamwatch.streaming.apps import run_basic_insights, run_insights
from loamwatch.streaming.audit import output_sizes


def insights_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream to every topic, lake and warehouse sink and return their row counts."""
    deployment = backlog(spark, data_dir)
    run_insights(deployment, register(spark, data_dir))
    return output_sizes(deployment)


INSIGHTS_APP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "dim_location": "FROM farm_locations",
        "all_events": stream_events.STREAM_EVENTS_TO_LAKE_SQL,
        "insights_topic": stream_events.STREAM_EVENTS_TO_TOPIC_SQL,
        "fact_sensor_events": stream_events.STREAM_FACT_SENSOR_EVENTS_SQL,
        "trends_topic": stream_windows.STREAM_TRENDS_TO_TOPIC_SQL,
        "kpis_topic": stream_windows.STREAM_DAILY_KPIS_TO_TOPIC_SQL,
        "daily_farm_kpis": stream_windows.STREAM_DAILY_KPIS_TO_TOPIC_SQL,
        "reliability_1h": stream_windows.STREAM_RELIABILITY_TO_FILES_SQL,
        "top_anomalies": stream_windows.STREAM_TOP_ANOMALIES_SQL,
        "farm_dry_sessions": stream_windows.STREAM_DRY_SESSIONS_SQL,
    }.items()
)


def basic_insights_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic application, which needs no site registry, and return its published trends."""
    deployment = backlog(spark, data_dir)
    run_basic_insights(deployment)
    return read_latest_messages(deployment.broker, PLAIN_TREND_MESSAGE)


BASIC_INSIGHTS_APP_SQL = f"""
SELECT window_start, window_end, location, avg(soil_temperature_c) AS avg_soil_temp_5m,
    avg(soil_humidity_percent) AS avg_soil_humidity_5m,
    count(*) FILTER (soil_temperature_c NOT BETWEEN -20 AND 40 OR air_temperature_c > 40)
        AS anomaly_temp_count_5m,
    count(*) FILTER (is_error) AS error_count_5m
FROM {sql.windowed(sql.VALID_MESSAGES, 5, 1)} GROUP BY ALL
"""
