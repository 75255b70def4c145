"""Batch jobs that aggregate the archive by location and event-time window."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.functions.times import SLIDING_DAYS, SLIDING_HOURS
from loamwatch.operators import monitoring, ranking, summaries, trends
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, load_archived_events
from loamwatch.sinks.outputs import CHART_POINTS, TREND_MESSAGE
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.workspace import new_folder


def agg_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soil statistics and anomaly counts over 5-minute windows sliding every minute."""
    return summaries.compute_short_term_summary(load_archived_events(spark, data_dir))


AGG_5M_SQL = f"""
SELECT window_start, window_end, location, avg(soil_temperature_c) AS avg_soil_temp_5m,
    avg(soil_humidity_percent) AS avg_soil_humidity_5m, avg(soil_salinity_ds_m) AS avg_salinity_5m,
    avg(health) AS avg_env_health_score_5m, stddev_samp(soil_temperature_c) AS std_soil_temp_5m,
    stddev_samp(soil_humidity_percent) AS std_soil_humidity_5m,
    sum(hot)::BIGINT AS anomaly_temp_count_5m,
    sum(odd_humidity)::BIGINT AS anomaly_humidity_count_5m,
    sum(faulty)::BIGINT AS error_count_5m, count(*) AS records_5m
FROM {sql.windowed(sql.ARCHIVED_EVENTS, 5, 1)} GROUP BY ALL
"""


def agg_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soil statistics, error and anomaly counts over 1-hour windows (5-minute slide)."""
    return summaries.compute_hourly_summary(load_archived_events(spark, data_dir))


AGG_1H_SQL = f"""
SELECT window_start, window_end, location, avg(soil_temperature_c) AS avg_soil_temp_1h,
    avg(soil_humidity_percent) AS avg_soil_humidity_1h, avg(soil_salinity_ds_m) AS avg_salinity_1h,
    avg(health) AS avg_env_health_score_1h, stddev_samp(soil_temperature_c) AS std_soil_temp_1h,
    sum(faulty)::BIGINT AS error_count_1h, count(*) AS records_1h,
    sum(hot)::BIGINT AS anomaly_temp_count_1h
FROM {sql.windowed(sql.ARCHIVED_EVENTS, 60, 5)} GROUP BY ALL
"""


def agg_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily soil averages and counts of dry, overheating and sensor error readings."""
    return summaries.compute_daily_summary(load_archived_events(spark, data_dir))


AGG_1D_SQL = f"""
SELECT window_start, window_end, location, avg(health) AS avg_env_health_score_1d,
    avg(soil_humidity_percent) AS avg_soil_humidity_1d, avg(soil_temperature_c) AS avg_soil_temp_1d,
    avg(soil_salinity_ds_m) AS avg_salinity_1d, sum(dry)::BIGINT AS needs_watering_count_1d,
    sum(hot)::BIGINT AS overheat_count_1d, sum(faulty)::BIGINT AS error_count_1d,
    count(*) AS records_1d
FROM {sql.windowed(sql.ARCHIVED_EVENTS, 1440)} GROUP BY ALL
"""


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs and grades from the archive, including late data the stream dropped."""
    return summaries.daily_kpis(load_archived_events(spark, data_dir))


KPI_DAILY_SQL = sql.daily_kpis(sql.ARCHIVED_EVENTS)


def kpi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly health KPIs from the archive."""
    return summaries.compute_weekly_kpis(load_archived_events(spark, data_dir))


KPI_WEEKLY_SQL = sql.weekly_kpis(sql.ARCHIVED_EVENTS)


def kpi_normal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratios of normal and abnormal readings."""
    return summaries.compute_normal_ratios(load_archived_events(spark, data_dir))


KPI_NORMAL_RATIO_SQL = f"""
SELECT *, normal_count / records_day AS normal_ratio, abnormal_count / records_day AS abnormal_ratio
FROM (
    SELECT {sql.DAY_START} AS window_start, location, count(*) AS records_day,
        count(*) FILTER (hot + odd_humidity + faulty = 0) AS normal_count,
        count(*) FILTER (hot + odd_humidity + faulty > 0) AS abnormal_count
    FROM {sql.ARCHIVED_EVENTS} WHERE event_ts IS NOT NULL GROUP BY ALL)
"""


def trend_delta_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the trends topic history: 5-minute averages and deltas from the previous window."""
    windowed_df = trends.aggregate_trend_windows(load_archived_events(spark, data_dir))
    return TREND_MESSAGE.conform(trends.with_deltas(windowed_df))


TREND_DELTA_5M_SQL = sql.trends(sql.ARCHIVED_EVENTS)


def trend_labels_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label soil temperature and humidity trends relative to the preceding five minutes."""
    return trends.label_trends(
        trends.aggregate_trend_windows(load_archived_events(spark, data_dir))
    )


TREND_LABELS_5M_SQL = f"""
WITH means AS ({AGG_5M_SQL})
SELECT a.window_start, a.window_end, a.location,
    coalesce(a.avg_soil_temp_5m - b.avg_soil_temp_5m, 0) AS delta_temp_5m,
    {sql.direction("delta_temp_5m")} AS temp_label,
    coalesce(a.avg_soil_humidity_5m - b.avg_soil_humidity_5m, 0) AS delta_humidity_5m,
    {sql.direction("delta_humidity_5m")} AS humidity_label
FROM means a LEFT JOIN means b
    ON a.location IS NOT DISTINCT FROM b.location AND a.window_start = b.window_end
"""


def top_anomalies_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five locations by temperature anomaly rate per 1-hour sliding window."""
    rates_df = ranking.compute_anomaly_rates(
        load_archived_events(spark, data_dir), SLIDING_HOURS, "1h"
    )
    return ranking.rank_anomaly_rates(rates_df, "1h")


TOP_ANOMALIES_1H_SQL = sql.top_anomalies(sql.windowed(sql.ARCHIVED_EVENTS, 60, 5), "1h")


def top_anomalies_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five locations by temperature anomaly rate per 24-hour window (1-hour slide)."""
    rates_df = ranking.compute_anomaly_rates(
        load_archived_events(spark, data_dir), SLIDING_DAYS, "1d"
    )
    return ranking.rank_anomaly_rates(rates_df, "1d")


TOP_ANOMALIES_1D_SQL = sql.top_anomalies(
    sql.windowed(sql.ARCHIVED_EVENTS, 1440, 60), "1d"
)


def alerts_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by day, location and alert code, with first and last timestamps."""
    return monitoring.count_alerts(archive(spark, data_dir))


ALERTS_PER_ZONE_SQL = f"""
SELECT {sql.DAY_START} AS window_start, location, test.code AS alert_code, count(*) AS alert_count,
    min(event_ts) AS first_alert_ts, max(event_ts) AS last_alert_ts
FROM (SELECT *, unnest({sql.ALERT_CHECKS}) AS test FROM sensor_readings)
WHERE event_ts IS NOT NULL AND test.is_on GROUP BY ALL
"""


def monitoring_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample raw measures to 15-minute windows and write the time-series table for charts."""
    chart_table = ParquetStore(spark, new_folder(spark, "lake")).table(CHART_POINTS)
    chart_table.replace(monitoring.downsample(archive(spark, data_dir)))
    return chart_table.read()


MONITORING_DOWNSAMPLE_SQL = f"""
SELECT window_start, location, measure, count(*) AS points, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS avg_value,
    last(value ORDER BY event_ts, reading_id) AS latest_value
FROM (UNPIVOT {sql.windowed("sensor_readings", 15)} ON {sql.MEASURES} INTO NAME measure VALUE value)
GROUP BY ALL
"""
