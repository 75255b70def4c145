"""Streaming jobs for sensor monitoring. Each returns its output as read back from the sink."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.deployment import Deployment
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, backlog, run_until_caught_up
from loamwatch.sinks import outputs
from loamwatch.sources.streams import create_inbox_source
from loamwatch.streaming import status, windowed
from loamwatch.streaming.replay import replay_by_week
from loamwatch.workspace import new_folder


def stream_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest raw reading per location and flag locations inactive for over an hour."""
    lake = run_until_caught_up(backlog(spark, data_dir), status.start_live_status).lake
    return lake.table(outputs.LIVE_STATUS).read()


STREAM_LIVE_STATUS_SQL = f"""
SELECT location, message_id, event_ts, is_error, {sql.MEASURES},
    count(*) OVER (PARTITION BY location) AS messages,
    event_ts + INTERVAL 1 HOUR < max(event_ts) OVER () AS is_silent
FROM {sql.VALID_MESSAGES} WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY event_ts DESC, message_id DESC) = 1
"""


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record alert state transitions per location, so operators are notified only once."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), status.start_alert_changes
    ).lake
    return lake.table(outputs.ALERT_CHANGES).read()


STREAM_ALERT_CHANGES_SQL = f"""
SELECT message_id, test.code AS alert_code, location, event_ts,
    if(test.is_on, 'raised', 'cleared') AS transition, test.value AS measured_value
FROM (SELECT *, unnest({sql.ALERT_CHECKS}) AS test FROM {sql.VALID_MESSAGES})
WHERE location IS NOT NULL AND test.value IS NOT NULL AND event_ts < {sql.WATERMARK}
QUALIFY test.is_on <> lag(test.is_on, 1, false)
    OVER (PARTITION BY location, test.code ORDER BY event_ts, message_id)
"""


def stream_active_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an approximate distinct count of active locations per 1-hour sliding window."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), windowed.start_active_locations
    ).lake
    return lake.table(outputs.ACTIVE_LOCATIONS).read()


def stream_iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate daily soil temperature quartiles and IQR fences per location."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), windowed.start_soil_temp_fences
    ).lake
    return lake.table(outputs.SOIL_TEMP_FENCES).read()


def stream_late_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive by week of arrival, counting readings per hour and location.

    All readings within the allowed lateness are counted; later readings may be dropped.
    """
    readings_df = archive(spark, data_dir).select("received_at", "event_ts", "location")
    replay_dir = new_folder(spark, "replay")
    inbox = create_inbox_source(spark, f"{replay_dir}/inbox", readings_df.schema)
    deployment = Deployment.in_folder(spark, inbox, replay_dir)
    stream_df = inbox.read(spark)
    replay_by_week(
        readings_df, inbox, lambda: windowed.start_hourly_counts(deployment, stream_df)
    )
    return deployment.lake.table(outputs.HOURLY_COUNTS).read()
