"""Schemas for sensor readings and input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
# Timestamps are stored without a time zone and interpreted as UTC.
TIME = TimestampNTZType()

# Partition column for date-partitioned tables.
DATE_PARTITION_COLUMN = "event_date"


def fields(
    data_type: DataType, *names: str, nullable: bool = True
) -> list[StructField]:
    """Create a list of fields of the same type. Concatenate these lists to build a schema."""
    return [StructField(name, data_type, nullable) for name in names]


SOIL_TEMP = "soil_temperature_c"
AIR_TEMP = "air_temperature_c"
SOIL_HUMIDITY = "soil_humidity_percent"
AIR_HUMIDITY = "air_humidity_percent"
PH = "soil_ph"
SALINITY = "soil_salinity_ds_m"
LIGHT = "light_intensity_lux"
WATER_LEVEL = "water_level_percent"
MEASURES = (
    SOIL_TEMP,
    AIR_TEMP,
    SOIL_HUMIDITY,
    AIR_HUMIDITY,
    PH,
    SALINITY,
    LIGHT,
    WATER_LEVEL,
)

# The 16 fields of a reading, named and ordered as devices send them.
WIRE_SCHEMA = StructType(
    fields(TEXT, "timestamp", "date", "time", "season", "day_period")
    + fields(BOOLEAN, "daytime", "is_error")
    + fields(DOUBLE, *MEASURES)
    + fields(TEXT, "location")
)
# Timestamp format and decimal places of measures in device payloads.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WIRE_DECIMAL_PLACES = 2


def column_name(wire_name: str) -> str:
    """Map a payload field to its column name, appending ``_text`` to names that are SQL types."""
    return (
        f"{wire_name}_text" if wire_name in ("timestamp", "date", "time") else wire_name
    )


READING_SCHEMA = StructType(
    [StructField(column_name(field.name), field.dataType) for field in WIRE_SCHEMA]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

MESSAGE_SCHEMA = StructType(
    fields(BIGINT, "message_id") + fields(TIME, "received_at") + fields(TEXT, "payload")
)

ARCHIVE_SCHEMA = StructType(
    fields(BIGINT, "reading_id")
    + fields(TIME, "received_at", "event_ts")
    + fields(TEXT, "location")
    + fields(DOUBLE, *MEASURES)
    + fields(BOOLEAN, "is_error")
)

LOCATION_SCHEMA = StructType(
    fields(BIGINT, "location_id", nullable=False)
    + fields(TEXT, "location_name", "crop_type")
    + fields(DOUBLE, "latitude", "longitude")
)

LOGGER_FILE_SCHEMA = StructType(
    fields(BIGINT, "run_id") + fields(TEXT, "file_name", "content")
)

KPI_EMISSION_SCHEMA = StructType(
    fields(BIGINT, "batch_id")
    + fields(TIME, "window_start", "window_end")
    + fields(TEXT, "location")
    + fields(DOUBLE, "avg_env_health_score_day", "pct_time_dry")
    + fields(BIGINT, "anomaly_count_day", "error_count_day", "records_day")
)

INSPECTION_SCHEMA = StructType(
    fields(BIGINT, "inspection_id", "reading_id")
    + fields(BOOLEAN, "is_anomaly")
    + fields(DOUBLE, "health_rating")
)
