"""Schemas and keys of all tables and messages that the jobs write or publish."""

from dataclasses import replace

from pyspark.sql.types import StructField

from loamwatch.schemas import (
    ARCHIVE_SCHEMA,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LOCATION_SCHEMA,
    MEASURES,
    READING_SCHEMA,
    TEXT,
    TIME,
    fields,
)
from loamwatch.sinks.base import Output

_MESSAGE_ID_FIELDS = fields(BIGINT, "message_id")
_WINDOW_FIELDS = fields(TIME, "window_start", "window_end")
_LOCATION_FIELDS = fields(TEXT, "location")
_MESSAGE_FIELDS = (
    _MESSAGE_ID_FIELDS + fields(TIME, "received_at", "event_ts") + READING_SCHEMA.fields
)
_SITE_FIELDS = (
    fields(BIGINT, "location_id")
    + fields(TEXT, "crop_type")
    + fields(DOUBLE, "latitude", "longitude")
)
_ENRICHMENT_FIELDS = (
    fields(DOUBLE, "temp_diff_air_soil", "humidity_diff_air_soil")
    + fields(TEXT, "ph_status", "salinity_status")
    + fields(INT, "is_anomaly_temp", "is_anomaly_humidity", "is_sensor_error")
    + fields(INT, "needs_watering", "possible_overheating", "ph_not_optimal")
    + fields(DOUBLE, "env_health_score")
)
_OUTLIER_FLAG_FIELDS = fields(INT, "is_outlier_temp_z", "is_outlier_hum_z")
_Z_SCORE_FIELDS = (
    _WINDOW_FIELDS
    + fields(DOUBLE, "avg_soil_temp_5m", "std_soil_temp_5m")
    + fields(DOUBLE, "avg_soil_humidity_5m", "std_soil_humidity_5m", "z_temp", "z_hum")
    + _OUTLIER_FLAG_FIELDS
)
_MODEL_SCORE_FIELDS = fields(DOUBLE, "soil_temp", "soil_hum") + fields(
    INT, "ml_anomaly_score"
)
_BASIC_EVENT_FIELDS = _MESSAGE_FIELDS + _ENRICHMENT_FIELDS + _Z_SCORE_FIELDS
_FULL_EVENT_FIELDS = (
    _BASIC_EVENT_FIELDS
    + fields(INT, "was_out_of_range")
    + _SITE_FIELDS
    + _MODEL_SCORE_FIELDS
)
_ANOMALY_RATE_FIELDS = (
    _LOCATION_FIELDS
    + fields(BIGINT, "anomaly_temp_count_1h", "records_1h")
    + fields(DOUBLE, "anomaly_rate_1h")
)


def _build_message_output(
    name: str, columns: list[StructField], rebuilt: bool = False
) -> Output:
    return Output(
        name, columns, key=("message_id",), dated_by="event_ts", rebuilt=rebuilt
    )


def _build_window_output(
    name: str, metrics: list[StructField], revised: bool = True
) -> Output:
    columns = _WINDOW_FIELDS + _LOCATION_FIELDS + metrics
    return Output(name, columns, ("window_start", "location"), "window_start", revised)


# Star schema tables in the warehouse.

DIM_LOCATION = Output(
    "dim_location", LOCATION_SCHEMA.fields, key=("location_id",), revised=True
)

FACT_SENSOR_EVENTS = _build_message_output(
    "fact_sensor_events",
    _MESSAGE_ID_FIELDS
    + fields(TIME, "event_ts", "window_start")
    + fields(BIGINT, "location_id")
    + fields(TEXT, "season", "day_period")
    + fields(DOUBLE, *MEASURES, "env_health_score")
    + _OUTLIER_FLAG_FIELDS
    + fields(INT, "ml_anomaly_score", "is_sensor_error"),
    rebuilt=True,
)

DAILY_FARM_KPIS = _build_window_output(
    "daily_farm_kpis",
    fields(DOUBLE, "avg_env_health_score_day", "pct_time_dry")
    + fields(BIGINT, "anomaly_count_day", "error_count_day", "records_day")
    + fields(TEXT, "farm_health_grade"),
)

FINAL_DAILY_KPIS = replace(
    DAILY_FARM_KPIS,
    name="final_daily_kpis",
    columns=DAILY_FARM_KPIS.columns + fields(BIGINT, "batch_id", "versions"),
)

FARM_DRY_SESSIONS = Output(
    "farm_dry_sessions",
    fields(TIME, "session_start", "session_end")
    + _LOCATION_FIELDS
    + fields(DOUBLE, "avg_humidity_during_dry_session")
    + fields(BIGINT, "event_count_in_session")
    + fields(DOUBLE, "session_duration_minutes"),
    key=("session_start", "location"),
    dated_by="session_start",
    rebuilt=True,
)

# Event tables in the lake.

RAW_READINGS = _build_message_output("raw_readings", _MESSAGE_FIELDS)
ACCEPTED_READINGS = _build_message_output("accepted_readings", _MESSAGE_FIELDS)
DISTINCT_READINGS = _build_message_output("distinct_readings", _MESSAGE_FIELDS)
EARLY_READINGS = _build_message_output("early_readings", _MESSAGE_FIELDS)

# Archived readings. Those ingested from a logger file record that file in `source`.
ARCHIVE = Output(
    "archive",
    ARCHIVE_SCHEMA.fields + fields(TEXT, "source") + fields(BIGINT, "run_id"),
    key=("reading_id",),
    dated_by="event_ts",
)

QUARANTINE = Output(
    "quarantine",
    _MESSAGE_ID_FIELDS
    + fields(TIME, "received_at")
    + fields(TEXT, "reason", "payload"),
    key=("message_id",),
    dated_by="received_at",
)

LOGGER_READINGS = Output(
    "logger_readings",
    fields(TEXT, "file_path") + fields(TIME, "event_ts") + READING_SCHEMA.fields,
    key=(),
    dated_by="event_ts",
)

LOCATED_EVENTS = _build_message_output("located_events", _MESSAGE_FIELDS + _SITE_FIELDS)

MODEL_SCORES = _build_message_output(
    "model_scores",
    _MESSAGE_ID_FIELDS
    + fields(TIME, "event_ts")
    + _LOCATION_FIELDS
    + fields(BOOLEAN, "has_features")
    + fields(DOUBLE, "probability")
    + fields(INT, "ml_anomaly_score"),
)

ALL_EVENTS = Output(
    "all_events", _FULL_EVENT_FIELDS, ("message_id", "window_start"), "event_ts"
)
BASIC_ALL_EVENTS = replace(ALL_EVENTS, columns=_BASIC_EVENT_FIELDS)

# Monitoring tables in the lake.

# Dry sessions still open at the last recovery, based on the data archived at that time.
OPEN_DRY_SESSIONS = Output(
    "open_dry_sessions", FARM_DRY_SESSIONS.columns, FARM_DRY_SESSIONS.key
)

RELIABILITY = _build_window_output(
    "reliability_1h",
    fields(DOUBLE, "avg_soil_temp_1h", "avg_soil_humidity_1h", "avg_salinity_1h")
    + fields(DOUBLE, "std_soil_temp_1h")
    + fields(BIGINT, "error_count_1h", "records_1h")
    + fields(
        DOUBLE, "error_ratio_1h", "variance_ratio_temp", "sensor_reliability_score"
    ),
    revised=False,
)

WEEKLY_FARM_KPIS = _build_window_output(
    "weekly_farm_kpis",
    fields(DOUBLE, "avg_env_health_score_week", "pct_time_dry_week")
    + fields(BIGINT, "anomaly_count_week", "records_week"),
)

HOURLY_COUNTS = _build_window_output("hourly_counts", fields(BIGINT, "records_1h"))

TOP_ANOMALIES = Output(
    "top_anomalies",
    _WINDOW_FIELDS + fields(INT, "rank") + _ANOMALY_RATE_FIELDS,
    key=("window_start", "rank"),
    dated_by="window_start",
    revised=True,
)

PROVISIONAL_TOP_ANOMALIES = Output(
    "provisional_top_anomalies",
    fields(BIGINT, "batch_id")
    + fields(INT, "rank")
    + _WINDOW_FIELDS
    + _ANOMALY_RATE_FIELDS,
    key=("batch_id", "rank"),
    dated_by="window_start",
)

ACTIVE_LOCATIONS = Output(
    "active_locations",
    _WINDOW_FIELDS + fields(BIGINT, "messages", "active_locations"),
    key=("window_start",),
    dated_by="window_start",
    revised=True,
)

SOIL_TEMP_FENCES = Output(
    "soil_temp_fences",
    fields(TIME, "window_start")
    + _LOCATION_FIELDS
    + fields(BIGINT, "value_count")
    + fields(DOUBLE, "q1", "q3", "lower_fence", "upper_fence"),
    key=("window_start", "location"),
    dated_by="window_start",
    revised=True,
)

CHART_POINTS = Output(
    "chart_points",
    fields(TIME, "window_start")
    + fields(TEXT, "location", "measure")
    + fields(BIGINT, "points")
    + fields(DOUBLE, "min_value", "max_value", "avg_value", "latest_value"),
    key=("window_start", "location", "measure"),
    dated_by="window_start",
    revised=True,
)

LIVE_STATUS = Output(
    "live_status",
    _LOCATION_FIELDS
    + _MESSAGE_ID_FIELDS
    + fields(TIME, "event_ts")
    + fields(BOOLEAN, "is_error")
    + fields(DOUBLE, *MEASURES)
    + fields(BIGINT, "messages")
    + fields(BOOLEAN, "is_silent"),
    key=("location",),
    revised=True,
)

ALERT_CHANGES = Output(
    "alert_changes",
    _MESSAGE_ID_FIELDS
    + fields(TEXT, "alert_code", "location")
    + fields(TIME, "event_ts")
    + fields(TEXT, "transition")
    + fields(DOUBLE, "measured_value"),
    key=("message_id", "alert_code"),
    dated_by="event_ts",
)

# Messages published to topics.

INSIGHT_MESSAGE = Output("event", _FULL_EVENT_FIELDS, ("message_id",), topic="insights")
BASIC_INSIGHT_MESSAGE = replace(INSIGHT_MESSAGE, columns=_BASIC_EVENT_FIELDS)

TREND_MESSAGE = Output(
    "trend",
    _WINDOW_FIELDS
    + _LOCATION_FIELDS
    + fields(DOUBLE, "avg_soil_temp_5m", "delta_temp_5m")
    + fields(DOUBLE, "avg_soil_humidity_5m", "delta_humidity_5m")
    + fields(BIGINT, "anomaly_temp_count_5m", "error_count_5m"),
    key=("window_start", "location"),
    topic="trends",
)
PLAIN_TREND_MESSAGE = replace(
    TREND_MESSAGE,
    columns=[
        column
        for column in TREND_MESSAGE.columns
        if not column.name.startswith("delta_")
    ],
)

DAILY_KPI_MESSAGE = replace(DAILY_FARM_KPIS, name="day", topic="kpis")
WEEKLY_KPI_MESSAGE = replace(WEEKLY_FARM_KPIS, name="week", topic="kpis")
