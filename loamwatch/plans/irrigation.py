"""Jobs that analyse soil dryness, overheating and water usage."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.functions.rules import is_dry, is_overheating
from loamwatch.operators import histories, sessions
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, load_archived_events


def dry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize archived dry-soil readings, including sessions still open in the stream."""
    return sessions.dry_sessions(load_archived_events(spark, data_dir, where=is_dry()))


DRY_SESSIONS_SQL = sql.dry_sessions(sql.ARCHIVED_EVENTS)


def overheating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings with soil or air above 40 °C and report peak temperatures."""
    return sessions.overheating_sessions(
        load_archived_events(spark, data_dir, where=is_overheating())
    )


OVERHEATING_SESSIONS_SQL = f"""
SELECT * EXCLUDE (last_ts, avg_humidity_during_dry_session)
FROM {sql.sessions(sql.ARCHIVED_EVENTS, "hot = 1")}
"""


def dry_spell_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long soil humidity took to recover after each dry session."""
    return sessions.dry_spell_recovery(load_archived_events(spark, data_dir))


DRY_SPELL_RECOVERY_SQL = f"""
SELECT *, (epoch_us(recovered_ts) - epoch_us(last_dry_ts)) / 6e7 AS recovery_minutes FROM (
    SELECT s.location, session_start, last_ts AS last_dry_ts, min(r.event_ts) AS recovered_ts
    FROM {sql.sessions(sql.ARCHIVED_EVENTS, "dry = 1")} s
    LEFT JOIN (FROM sensor_readings WHERE soil_humidity_percent BETWEEN 40 AND 100) r
        ON r.location = s.location AND r.event_ts > last_ts
    WHERE s.location IS NOT NULL GROUP BY ALL)
"""


def time_weighted_dryness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily dry-soil fraction, weighted by time, not by reading count."""
    return histories.compute_time_weighted_dryness(archive(spark, data_dir))


TIME_WEIGHTED_DRYNESS_SQL = f"""
SELECT {sql.DAY_START} AS window_start, location, sum(held) / 1e6 AS observed_seconds,
    sum(held * dry) / 1e6 AS dry_seconds, sum(held * dry) / nullif(sum(held), 0) AS pct_time_dry
FROM (
    SELECT *, least(900000000, coalesce(epoch_us(lead(event_ts) OVER w) - epoch_us(event_ts), 0))
        AS held
    FROM {sql.ARCHIVED_EVENTS}
    WHERE event_ts IS NOT NULL AND location IS NOT NULL AND soil_humidity_percent IS NOT NULL
    WINDOW w AS (PARTITION BY location ORDER BY event_ts, reading_id))
GROUP BY ALL
"""


def water_tank_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily water usage, refill counts and low-level reading counts per location.

    Usage is measured in percentage points of tank level.
    """
    return histories.compute_tank_usage(archive(spark, data_dir))


WATER_TANK_USAGE_SQL = f"""
SELECT {sql.DAY_START} AS window_start, location, count(*) FILTER (is_step AND is_refill) AS refills,
    coalesce(sum(earlier - level) FILTER (is_step AND NOT is_refill), 0) AS used_points,
    count(*) FILTER (level < 20) AS low_water_readings, min(level) AS min_water_level
FROM (
    SELECT location, event_ts, water_level_percent AS level,
        lag(water_level_percent) OVER w AS earlier, earlier < 20 AND level >= 85 AS is_refill,
        event_ts <= lag(event_ts) OVER w + INTERVAL 15 MINUTE AS is_step
    FROM sensor_readings
    WHERE event_ts IS NOT NULL AND location IS NOT NULL AND water_level_percent IS NOT NULL
    WINDOW w AS (PARTITION BY location ORDER BY event_ts, reading_id))
GROUP BY ALL
"""
