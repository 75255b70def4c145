"""Batch jobs that decode stored messages into readings and replay the archive as messages."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.plans import shared_sql as sql
from loamwatch.plans.readings import CALENDAR_FIELDS_SQL
from loamwatch.sources.messages import to_messages, decode
from loamwatch.sources.streams import ParquetSource
from loamwatch.sources.tables import load_for_text_processing, table_path
from loamwatch.workspace import new_folder


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stored messages into typed readings to inspect the topic in batch mode."""
    return decode(load_for_text_processing(spark, data_dir, "sensor_messages")).drop(
        "payload", "reason"
    )


DECODE_MESSAGES_SQL = f"""
SELECT message_id, received_at, event_ts, {sql.READING_FIELDS} FROM {sql.DECODED_MESSAGES}
"""


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new source as device messages, then read and decode them."""
    replay_dir = new_folder(spark, "replay")
    source = ParquetSource(table_path(replay_dir, "sensor_messages"))
    source.deliver(
        to_messages(load_for_text_processing(spark, data_dir, "sensor_readings"))
    )
    return decode_messages(spark, replay_dir)


REPLAY_ARCHIVE_SQL = f"""
SELECT reading_id AS message_id, received_at, event_ts,
    strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text, date_text, time_text, season,
    day_period, daytime, is_error, {sql.ROUNDED_MEASURES}, location
FROM sensor_readings JOIN ({CALENDAR_FIELDS_SQL}) USING (reading_id)
"""
