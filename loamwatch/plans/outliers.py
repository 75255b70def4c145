"""Jobs that detect statistical outliers in each location's readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.functions.times import TUMBLING_DAYS, SLIDING_5_MINUTES
from loamwatch.operators.clipping import sigma_clip
from loamwatch.operators.outliers import (
    SOIL_MEASURES,
    quartile_outliers,
    with_z_scores,
    z_outliers,
)
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import load_archived_events
from loamwatch.schemas import SOIL_TEMP

_SOIL_VALUES = f"""(
    UNPIVOT (SELECT * FROM {sql.ARCHIVED_EVENTS} WHERE location IS NOT NULL)
    ON soil_temperature_c, soil_humidity_percent INTO NAME measure VALUE measured_value)"""


def event_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived reading with statistics and z-scores for its five sliding windows."""
    columns = ["reading_id", "event_ts", "location", *SOIL_MEASURES]
    return with_z_scores(
        load_archived_events(spark, data_dir).select(*columns), SLIDING_5_MINUTES
    )


EVENT_WINDOW_STATS_SQL = f"""
SELECT reading_id, event_ts, location, soil_temperature_c, soil_humidity_percent, window_start,
    window_end, if(location NOT NULL, avg(soil_temperature_c) OVER w, NULL) AS avg_soil_temp_5m,
    if(location NOT NULL, stddev_samp(soil_temperature_c) OVER w, NULL) AS std_soil_temp_5m,
    z_temp, is_outlier_temp_z,
    if(location NOT NULL, avg(soil_humidity_percent) OVER w, NULL) AS avg_soil_humidity_5m,
    if(location NOT NULL, stddev_samp(soil_humidity_percent) OVER w, NULL) AS std_soil_humidity_5m,
    z_hum, is_outlier_hum_z
FROM {sql.z_scored(sql.windowed(sql.ARCHIVED_EVENTS, 5, 1))}
WINDOW w AS (PARTITION BY window_start, location)
"""


def outliers_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find soil temperature and humidity outliers (|z-score| > 3) in sliding 5-minute windows."""
    return z_outliers(load_archived_events(spark, data_dir))


OUTLIERS_Z_SQL = f"""
SELECT reading_id, window_start, measure, location, measured_value,
    avg(measured_value) OVER w AS window_mean, stddev_samp(measured_value) OVER w AS window_std,
    (measured_value - window_mean) / window_std AS z_score
FROM {sql.windowed(_SOIL_VALUES, 5, 1)}
WINDOW w AS (PARTITION BY window_start, location, measure)
QUALIFY min(measured_value) OVER w < max(measured_value) OVER w AND abs(z_score) > 3
"""


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find soil temperature and humidity values outside their hourly IQR fences.

    Unlike a z-score, this works on small samples, and a spike cannot inflate its own threshold.
    """
    return quartile_outliers(load_archived_events(spark, data_dir))


OUTLIERS_IQR_SQL = f"""
SELECT reading_id, measure, window_start, location, measured_value,
    quantile_cont(measured_value, 0.25) OVER w AS q1,
    quantile_cont(measured_value, 0.75) OVER w AS q3,
    CASE WHEN measured_value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN measured_value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM {sql.windowed(_SOIL_VALUES, 60)}
WINDOW w AS (PARTITION BY window_start, location, measure) QUALIFY side IS NOT NULL
"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily soil temperature baseline by sigma clipping to convergence."""
    events = load_archived_events(spark, data_dir).where(F.col("location").isNotNull())
    windowed_events = events.withColumn("window_start", TUMBLING_DAYS.start_of())
    return sigma_clip(windowed_events, ["window_start", "location"], SOIL_TEMP)


SIGMA_CLIPPED_BASELINE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT {sql.DAY_START} AS window_start, location, 0 AS rounds, count(*) AS size,
        list(soil_temperature_c) AS remaining
    FROM sensor_readings
    WHERE event_ts IS NOT NULL AND location IS NOT NULL AND soil_temperature_c BETWEEN -10 AND 60
    GROUP BY 1, 2
    UNION ALL
    SELECT window_start, location, rounds + 1, size, inliers FROM (
        SELECT *, [x FOR x IN remaining IF abs(x - center) <= reach] AS inliers FROM (
            SELECT *, list_avg(remaining) AS center, 3 * list_stddev_samp(remaining) AS reach
            FROM passes WHERE list_min(remaining) < list_max(remaining)))
    WHERE len(inliers) < len(remaining))
SELECT window_start, location, rounds, len(remaining) AS kept, size - kept AS removed,
    list_avg(remaining) AS baseline_mean, list_stddev_samp(remaining) AS baseline_std
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY window_start, location)
"""
