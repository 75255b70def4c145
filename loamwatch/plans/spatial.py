"""Jobs that compare neighbouring sites to distinguish local issues from regional ones."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.operators.spatial import cluster_dry_sites, compute_neighbour_deviation
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive, register

_GEOLOCATED_READINGS = f"""(
    FROM sensor_readings JOIN {sql.SITES} USING (location)
    WHERE event_ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""

_DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""


def neighbour_temperature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's hourly air temperature to sites within 10 km, which share its weather."""
    return compute_neighbour_deviation(
        archive(spark, data_dir), register(spark, data_dir)
    )


NEIGHBOUR_TEMPERATURE_DEVIATION_SQL = f"""
WITH site_hours AS (
    SELECT window_start, location_id, latitude, longitude, avg(air_temperature_c) AS avg_air_temp
    FROM {sql.windowed(_GEOLOCATED_READINGS, 60)} WHERE air_temperature_c IS NOT NULL GROUP BY ALL)
SELECT a.window_start, a.location_id, a.avg_air_temp, count(b.location_id) AS neighbours,
    avg(b.avg_air_temp) AS neighbour_air_temp, a.avg_air_temp - avg(b.avg_air_temp) AS deviation
FROM site_hours a LEFT JOIN site_hours b
    ON a.window_start = b.window_start AND a.location_id <> b.location_id AND {_DISTANCE_KM} <= 10
GROUP BY 1, 2, 3
"""


def dry_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's dry sites into connected components, linking sites within 5 km."""
    return cluster_dry_sites(archive(spark, data_dir), register(spark, data_dir))


DRY_AREA_CLUSTERS_SQL = f"""
WITH RECURSIVE dry AS (
    SELECT DISTINCT {sql.DAY_START} AS window_start, location_id, latitude, longitude
    FROM {_GEOLOCATED_READINGS} WHERE soil_humidity_percent < 30),
links AS (
    SELECT a.window_start, a.location_id AS member, b.location_id AS next_member
    FROM dry a JOIN dry b ON a.window_start = b.window_start AND {_DISTANCE_KM} <= 5),
reached AS (
    SELECT window_start, location_id, location_id AS member FROM dry
    UNION
    SELECT window_start, location_id, next_member
    FROM reached JOIN links USING (window_start, member))
SELECT window_start, location_id, min(member) AS area_id, count(*) AS area_size
FROM reached GROUP BY ALL
"""
