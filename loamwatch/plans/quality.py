"""Data quality jobs that report malformed, duplicate, late and unmatched input."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.operators.duplicates import deduplicate_readings
from loamwatch.operators.locations import find_unmatched_locations
from loamwatch.operators.quality import compute_delivery_delays, compute_message_quality
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, register
from loamwatch.sources.messages import OBSERVED_COLUMNS, decode
from loamwatch.sources.tables import load_for_text_processing


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping each reading's first delivery and counting its copies."""
    return deduplicate_readings(archive(spark, data_dir))


DEDUP_READINGS_SQL = f"""
SELECT *, count(*) OVER copy_set AS copies FROM sensor_readings
WINDOW copy_set AS (PARTITION BY event_ts, location, {sql.MEASURES}, is_error)
QUALIFY row_number() OVER (copy_set ORDER BY received_at, reading_id) = 1
"""


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names missing from the location register and count the affected readings."""
    return find_unmatched_locations(archive(spark, data_dir), register(spark, data_dir))


UNMATCHED_LOCATIONS_SQL = """
SELECT location, count(*) AS readings,
    count(*) / (SELECT count(*) FROM sensor_readings) AS share_of_readings,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM sensor_readings ANTI JOIN farm_locations ON location = location_name GROUP BY location
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable, resent, incomplete, out-of-range and unmatched messages per arrival date."""
    decoded = decode(
        load_for_text_processing(spark, data_dir, "sensor_messages"), OBSERVED_COLUMNS
    )
    return compute_message_quality(decoded, register(spark, data_dir))


DATA_QUALITY_REPORT_SQL = f"""
SELECT received_at::DATE AS received_date, count(*) AS messages,
    count(*) FILTER (NOT usable) AS unusable, count(*) FILTER (usable AND delivery > 1) AS resent,
    count(*) FILTER (usable AND list_count([{sql.MEASURES}]) < 8) AS incomplete,
    count(*) FILTER (usable AND (soil_temperature_c NOT BETWEEN -10 AND 60
        OR soil_ph NOT BETWEEN 0 AND 14)) AS out_of_range,
    count(*) FILTER (usable AND location_id IS NULL) AS unmatched,
    count(*) FILTER (usable AND is_error) AS sensor_errors
FROM (
    SELECT *, event_ts IS NOT NULL AS usable,
        row_number() OVER (PARTITION BY payload ORDER BY received_at, message_id) AS delivery
    FROM {sql.DECODED_MESSAGES} LEFT JOIN {sql.SITES} USING (location))
GROUP BY ALL
"""


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays and count the readings that a one-hour watermark could drop."""
    return compute_delivery_delays(archive(spark, data_dir))


LATE_READINGS_AUDIT_SQL = """
SELECT received_at::DATE AS received_date, location, count(*) AS readings,
    count(*) FILTER (is_late) AS late_readings, count(*) FILTER (is_late) / count(*) AS late_share,
    max(epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS max_delay_seconds,
    count(*) FILTER (event_ts > received_at) AS ahead_readings
FROM (
    SELECT *, event_ts + INTERVAL 1 HOUR < max(event_ts) OVER (ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
    FROM sensor_readings WHERE event_ts IS NOT NULL)
GROUP BY ALL
"""
