"""Helpers for building small test tables from lists of dictionaries. All data is synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamwatch import schemas
from loamwatch.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 8, 18)

# Maps each measure's alias to its column name and a default value that violates no rule.
HEALTHY_MEASURES = {
    "temp": (schemas.SOIL_TEMP, 20.0),
    "air": (schemas.AIR_TEMP, 25.0),
    "hum": (schemas.SOIL_HUMIDITY, 50.0),
    "air_hum": (schemas.AIR_HUMIDITY, 60.0),
    "ph": (schemas.PH, 7.0),
    "salt": (schemas.SALINITY, 1.0),
    "light": (schemas.LIGHT, 30_000.0),
    "water": (schemas.WATER_LEVEL, 70.0),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def reading(
    minutes: float | None,
    location: str | None = "north",
    is_error: bool | None = False,
    **measures,
) -> dict:
    """Build a reading with healthy defaults, overridden by ``measures`` (keyed by alias)."""
    assert measures.keys() <= HEALTHY_MEASURES.keys()
    return {
        "received_at": at(minutes or 0),
        "event_ts": None if minutes is None else at(minutes),
        "location": location,
        "is_error": is_error,
        **{
            column: measures.get(alias, default)
            for alias, (column, default) in HEALTHY_MEASURES.items()
        },
    }


def as_sent(row: dict) -> dict:
    """Convert a :func:`reading` to the 16-field wire format that devices send."""
    timestamp = row["event_ts"].isoformat() if row["event_ts"] else "no clock"
    time_fields = {
        "timestamp": timestamp,
        "date": timestamp[:10],
        "time": timestamp[11:19],
        "daytime": True,
    }
    fields = row | time_fields | {"season": "summer", "day_period": "morning"}
    return {name: fields[name] for name in schemas.WIRE_SCHEMA.names}


def message(row: dict) -> dict:
    """Serialize a :func:`reading` as a message with a JSON payload."""
    return {"received_at": row["received_at"], "payload": json.dumps(as_sent(row))}


def site(
    name: str | None, crop: str | None = "Tomato", latitude=None, longitude=None
) -> dict:
    """Build a location registry row."""
    return {
        "location_name": name,
        "crop_type": crop,
        "latitude": latitude,
        "longitude": longitude,
    }


def to_arrow(schema: StructType, rows: Iterable[dict], first_id: int = 1) -> pa.Table:
    """Build an Arrow table, filling the first column with sequential IDs where rows omit it."""
    rows_with_ids = [
        {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema.toNullable()))


def table(
    spark: SparkSession, name: str, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    schema = SCHEMAS[name].toNullable()
    return spark.createDataFrame(to_arrow(schema, rows, first_id), schema)


def archive(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of archived readings with the ``sensor_readings`` schema."""
    return table(spark, "sensor_readings", rows)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as values or several as tuples, sorted on ``by`` or else ``columns``."""
    sorted_rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]
