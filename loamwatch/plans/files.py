"""Jobs that read or write logger CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession

from loamwatch.importing import import_files
from loamwatch.operators.duplicates import distinct_readings
from loamwatch.operators.file_statistics import compute_daily_statistics
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import archive
from loamwatch.sinks.exports import CsvExport, JsonExport
from loamwatch.sinks.outputs import ARCHIVE
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.sources.logger_files import (
    infer_csv_types,
    parse_csv_contents,
    parse_json_contents,
)
from loamwatch.sources.tables import load_for_text_processing
from loamwatch.workspace import new_folder


def _load_logger_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_for_text_processing(spark, data_dir, table).select("run_id", "content")


def _parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


_CSV_LINES = r"""(
    SELECT run_id, line_number,
        [if(cell LIKE '"%', replace(regexp_replace(cell, '^"|"$', '', 'g'), '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS cells
    FROM (
        SELECT run_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (SELECT run_id, regexp_split_to_array(content, '\r?\n') AS lines FROM csv_exports))
    WHERE line <> '')"""


def read_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logger CSV files into typed readings, quarantining rows with the wrong field count."""
    parsed = parse_csv_contents(_load_logger_files(spark, data_dir, "csv_exports"))
    return parsed.quarantine(new_folder(spark, "quarantine"))


_CSV_MEASURES = ", ".join(
    f"{_parse_number_sql(f'cells[{index}]')} AS {name}"
    for index, name in enumerate(sql.MEASURE_NAMES, -9)
)

READ_CSV_READINGS_SQL = f"""
SELECT run_id, nullif(cells[1], '') AS timestamp_text, nullif(cells[2], '') AS date_text,
    nullif(cells[3], '') AS time_text, nullif(cells[4], '') AS season,
    nullif(cells[5], '') AS day_period,
    if(len(cells) = 16 AND cells[6] IN ('True', 'False'), cells[6] = 'True', NULL) AS daytime,
    if(len(cells) = 16 AND cells[7] IN ('True', 'False'), cells[7] = 'True', NULL) AS is_error,
    {_CSV_MEASURES}, nullif(cells[-1], '') AS location
FROM {_CSV_LINES} WHERE line_number > 1 AND len(cells) IN (14, 16)
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each logger CSV file to detect shifted or corrupt columns."""
    return infer_csv_types(_load_logger_files(spark, data_dir, "csv_exports"))


INFER_CSV_SCHEMA_SQL = f"""
WITH cells AS (
    SELECT run_id, line_number, generate_subscripts(cells, 1)::INT AS column_position,
        unnest(cells) AS cell
    FROM {_CSV_LINES}),
kinds AS (
    SELECT run_id, column_position, CASE WHEN cell IN ('True', 'False') THEN 'boolean'
        WHEN {_parse_number_sql("cell")} IS NOT NULL THEN 'double'
        WHEN {sql.parse_timestamp("cell")} IS NOT NULL THEN 'timestamp'
        WHEN {sql.parse_timestamp("(cell || 'T00:00:00')")} IS NOT NULL THEN 'date'
        ELSE 'string' END AS kind
    FROM cells WHERE line_number > 1 AND cell <> '')
SELECT run_id, column_position, cell AS column_name,
    if(count(DISTINCT kind) = 1, min(kind), 'string') AS inferred_type, count(kind) AS value_count
FROM cells LEFT JOIN kinds USING (run_id, column_position) WHERE line_number = 1 GROUP BY ALL
"""


def read_json_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logger JSON files into typed readings, quarantining files that are not valid arrays."""
    parsed = parse_json_contents(_load_logger_files(spark, data_dir, "json_exports"))
    return parsed.quarantine(new_folder(spark, "quarantine"))


_JSON_MEASURES = ", ".join(
    _parse_number_sql(f"(doc ->> '$.{name}')") + f" AS {name}"
    for name in sql.MEASURE_NAMES
)

READ_JSON_READINGS_SQL = f"""
SELECT run_id, nullif({sql.json_field("timestamp", "VARCHAR")}, '') AS timestamp_text,
    nullif({sql.json_field("date", "VARCHAR")}, '') AS date_text,
    nullif({sql.json_field("time", "VARCHAR")}, '') AS time_text,
    nullif({sql.json_field("season", "VARCHAR")}, '') AS season,
    nullif({sql.json_field("day_period", "VARCHAR")}, '') AS day_period,
    {sql.json_field("daytime", "BOOLEAN")} AS daytime,
    {sql.json_field("is_error", "BOOLEAN")} AS is_error, {_JSON_MEASURES},
    nullif({sql.json_field("location", "VARCHAR")}, '') AS location
FROM (
    SELECT run_id, unnest(json_extract(if(json_valid(content), content, NULL), '$[*]')) AS doc
    FROM json_exports)
WHERE json_type(doc) = 'OBJECT'
"""


def union_file_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate the CSV and JSON readings, counting occurrences per file format."""
    return distinct_readings(
        {
            "csv": parse_csv_contents(
                _load_logger_files(spark, data_dir, "csv_exports")
            ).readings,
            "json": parse_json_contents(
                _load_logger_files(spark, data_dir, "json_exports")
            ).readings,
        }
    )


UNION_FILE_SOURCES_SQL = f"""
SELECT {sql.READING_FIELDS}, count(*) FILTER (is_csv) AS csv_copies,
    count(*) FILTER (NOT is_csv) AS json_copies
FROM (
    SELECT *, true AS is_csv FROM ({READ_CSV_READINGS_SQL})
    UNION ALL SELECT *, false FROM ({READ_JSON_READINGS_SQL}))
GROUP BY ALL
"""


def file_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics and anomaly counts over the deduplicated logger file readings."""
    return compute_daily_statistics(union_file_sources(spark, data_dir))


FILE_DAILY_STATS_SQL = f"""
SELECT date_text, count(*) AS readings,
    count(*) FILTER (soil_temperature_c NOT BETWEEN 0 AND 60
        OR air_temperature_c NOT BETWEEN -10 AND 50 OR soil_ph NOT BETWEEN 3 AND 9
        OR soil_humidity_percent NOT BETWEEN 10 AND 90) AS anomalies,
    avg(soil_temperature_c) AS avg_soil_temp, min(soil_temperature_c) AS min_soil_temp,
    max(soil_temperature_c) AS max_soil_temp, avg(air_temperature_c) AS avg_air_temp,
    min(air_temperature_c) AS min_air_temp, max(air_temperature_c) AS max_air_temp,
    avg(soil_humidity_percent) AS avg_soil_humidity,
    min(soil_humidity_percent) AS min_soil_humidity,
    max(soil_humidity_percent) AS max_soil_humidity, avg(air_humidity_percent) AS avg_air_humidity,
    min(air_humidity_percent) AS min_air_humidity, max(air_humidity_percent) AS max_air_humidity
FROM ({UNION_FILE_SOURCES_SQL}) GROUP BY ALL
"""


def import_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import logger file readings missing from the archive and return per-file import counts."""
    lake = ParquetStore(spark, new_folder(spark, "lake"))
    archive_table = lake.table(ARCHIVE)
    archive_table.replace(archive(spark, data_dir))
    files = (
        _load_logger_files(spark, data_dir, table)
        for table in ("csv_exports", "json_exports")
    )
    return import_files(*files, archive_table, quarantine=f"{lake.path}/unreadable")


IMPORT_LOGGER_FILES_SQL = f"""
WITH readings AS (
    SELECT *, {sql.parse_timestamp("timestamp_text")} AS event_ts FROM (
        SELECT 'csv' AS source, * FROM ({READ_CSV_READINGS_SQL})
        UNION ALL SELECT 'json', * FROM ({READ_JSON_READINGS_SQL}))),
judged AS (
    SELECT source, run_id, event_ts, row_number() OVER (
        PARTITION BY event_ts, location, {sql.MEASURES}, is_error
        ORDER BY source NULLS FIRST, run_id) = 1 AS is_first
    FROM (FROM readings UNION ALL BY NAME FROM sensor_readings))
SELECT source, run_id, count(is_first) AS readings, readings - count(event_ts) AS rejected,
    count(event_ts) FILTER (NOT is_first) AS already_held,
    count(event_ts) FILTER (is_first) AS added
FROM (
    SELECT 'csv' AS source, run_id FROM csv_exports
    UNION ALL SELECT 'json', run_id FROM json_exports)
LEFT JOIN judged USING (source, run_id) GROUP BY source, run_id
"""


def export_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV rounded to two decimal places, then read the export back."""
    export = CsvExport(spark, new_folder(spark, "export"))
    export.write(load_for_text_processing(spark, data_dir, "sensor_readings"))
    return export.read()


EXPORT_CSV_READINGS_SQL = f"""
SELECT reading_id, event_ts, is_error, {sql.ROUNDED_MEASURES}, nullif(location, '') AS location
FROM sensor_readings
"""


def export_json_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON arrays in the logger format, then read the export back."""
    export = JsonExport(spark, new_folder(spark, "export"))
    export.write(archive(spark, data_dir))
    return export.read()


EXPORT_JSON_READINGS_SQL = f"""
SELECT reading_id, event_ts, is_error, {sql.MEASURES}, location FROM sensor_readings
"""
