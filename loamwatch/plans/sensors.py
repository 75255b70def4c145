"""Jobs that monitor sensor health for maintenance."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.operators import histories
from loamwatch.operators.reliability import (
    rank_least_reliable,
    compute_sensor_reliability,
)
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, load_archived_events


def reliability_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sensor reliability from faults and noise per location and sliding 1-hour window."""
    return compute_sensor_reliability(load_archived_events(spark, data_dir))


RELIABILITY_1H_SQL = sql.reliability(sql.ARCHIVED_EVENTS)


def least_reliable_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the lowest average sensor reliability for each day."""
    return rank_least_reliable(reliability_1h(spark, data_dir))


LEAST_RELIABLE_LOCATIONS_SQL = f"""
SELECT score_date,
    (row_number() OVER (PARTITION BY score_date ORDER BY round(avg_score, 6), location))::INT
        AS rank,
    * EXCLUDE (score_date)
FROM (
    SELECT window_start::DATE AS score_date, location, count(*) AS scored_windows,
        avg(sensor_reliability_score) AS avg_score, min(sensor_reliability_score) AS min_score
    FROM ({RELIABILITY_1H_SQL})
    WHERE location IS NOT NULL AND sensor_reliability_score IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
"""


def reading_change_arrows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soil and air temperature changes between consecutive readings per location."""
    return histories.temperature_changes(archive(spark, data_dir))


READING_CHANGE_ARROWS_SQL = f"""
SELECT reading_id, location, event_ts,
    coalesce(soil_temperature_c - lag(soil_temperature_c) OVER w, 0) AS soil_temp_change,
    {sql.direction("soil_temp_change")} AS soil_temp_arrow,
    coalesce(air_temperature_c - lag(air_temperature_c) OVER w, 0) AS air_temp_change,
    {sql.direction("air_temp_change")} AS air_temp_arrow
FROM sensor_readings WHERE event_ts IS NOT NULL AND location IS NOT NULL
WINDOW w AS (PARTITION BY location ORDER BY event_ts, reading_id)
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between a location's consecutive readings."""
    return histories.find_reporting_gaps(archive(spark, data_dir))


REPORTING_GAPS_SQL = """
SELECT location, lag(event_ts) OVER (PARTITION BY location ORDER BY event_ts) AS gap_start,
    event_ts AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM sensor_readings WHERE event_ts IS NOT NULL AND location IS NOT NULL
QUALIFY gap_seconds > 900
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of twelve or more identical soil values.

    These indicate stuck sensors, which would otherwise appear perfectly reliable.
    """
    return histories.stuck_runs(archive(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = """
SELECT measure, first(reading_id ORDER BY event_ts, reading_id) AS first_reading_id, location,
    min(event_ts) AS run_start, max(event_ts) AS run_end, stuck_value, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY location, measure ORDER BY event_ts, reading_id)
        - row_number() OVER (PARTITION BY location, measure, stuck_value
                             ORDER BY event_ts, reading_id) AS run
    FROM (UNPIVOT sensor_readings ON soil_temperature_c, soil_humidity_percent
          INTO NAME measure VALUE stuck_value)
    WHERE event_ts IS NOT NULL AND location IS NOT NULL)
GROUP BY measure, location, stuck_value, run HAVING readings >= 12
"""
