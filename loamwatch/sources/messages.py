"""Decode and encode the JSON messages sent by devices."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loamwatch.functions.calendar import calendar_columns
from loamwatch.functions.parsing import (
    finite_or_null,
    unwrap_json_envelope,
    parse_json_envelope,
    evaluate_once,
    parse_time,
    round_half_even,
    null_unless_json_string,
)
from loamwatch.functions.reuse import built_once
from loamwatch.schemas import (
    DOUBLE,
    ISO_TIME_FORMAT,
    MEASURES,
    READING_COLUMNS,
    WIRE_DECIMAL_PLACES,
    TEXT,
    WIRE_SCHEMA,
    column_name,
)

# A reading's non-time columns. Calendar fields are excluded as redundant with the timestamp.
OBSERVED_COLUMNS = ("is_error", *MEASURES, "location")


def decode(
    messages_df: DataFrame, columns: tuple[str, ...] = READING_COLUMNS
) -> DataFrame:
    """Parse each message's payload, adding ``event_ts``, the requested ``columns`` and ``reason``.

    Missing and mistyped fields are null and do not affect the others. ``reason`` is null unless the
    message has no event time: then it is ``not_an_object``, ``no_timestamp`` or ``bad_timestamp``.
    Fields of the 16-field schema that are not in ``columns`` are skipped without conversion.
    """
    expressions = _build_decode_expressions(columns)
    return (
        messages_df.withColumn("_envelope", expressions.envelope)
        .withColumn("_reading", expressions.reading)
        .withColumn("event_ts", expressions.event_time)
        .select(*messages_df.columns, "event_ts", *expressions.results)
    )


def filter_valid_readings(decoded_df: DataFrame) -> DataFrame:
    """Return the readings from :func:`decode` that have a valid event time."""
    return decoded_df.where(F.col("event_ts").isNotNull()).drop("payload", "reason")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the :func:`decode` rows with no event time, with their reason and raw payload."""
    rejected_df = decoded_df.where(F.col("event_ts").isNull())
    return rejected_df.select("message_id", "received_at", "reason", "payload")


def to_messages(readings_df: DataFrame) -> DataFrame:
    """Serialize archived readings as messages in the current device format.

    Calendar fields are derived from the event time, and measures are rounded half to even. Null
    fields are omitted, so a reading without a timestamp is rejected again when decoded.
    """
    event_time = F.col("event_ts")
    derived_columns = {"timestamp_text": event_time, **calendar_columns(event_time)}
    derived_columns |= {
        measure: round_half_even(F.col(measure), WIRE_DECIMAL_PLACES)
        for measure in MEASURES
    }
    record = F.struct(
        *[F.col(column_name(name)).alias(name) for name in WIRE_SCHEMA.names]
    )
    return readings_df.withColumns(derived_columns).select(
        F.col("reading_id").alias("message_id"),
        "received_at",
        F.to_json(record, {"timestampNTZFormat": ISO_TIME_FORMAT}).alias("payload"),
    )


class _DecodeExpressions(NamedTuple):
    envelope: Column
    reading: Column
    event_time: Column
    results: list[Column]


@built_once
def _build_decode_expressions(columns: tuple[str, ...]) -> _DecodeExpressions:
    requested_fields = [
        field for field in WIRE_SCHEMA if column_name(field.name) in columns
    ]
    parsed_fields = [
        field
        for field in WIRE_SCHEMA
        if field in requested_fields or field.name == "timestamp"
    ]
    reading = F.col("_reading")
    reason = (
        F.when(F.col("event_ts").isNotNull(), None)
        .when(reading.isNull(), "not_an_object")
        .when(reading["timestamp"].isNull(), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    return _DecodeExpressions(
        envelope=evaluate_once(
            parse_json_envelope(F.col("payload"), StructType(parsed_fields))
        ),
        reading=unwrap_json_envelope(F.col("_envelope"), F.col("payload")),
        # Only a JSON string can parse as a timestamp, so no type check is needed.
        event_time=evaluate_once(parse_time(reading["timestamp"])),
        results=[
            *[_cast_field(reading, field) for field in requested_fields],
            reason.alias("reason"),
        ],
    )


def _cast_field(reading: Column, field: StructField) -> Column:
    value = reading[field.name]
    if field.dataType == TEXT:
        value = null_unless_json_string(value, F.col("payload"), field.name)
    elif field.dataType == DOUBLE:
        value = finite_or_null(value)
    return value.alias(column_name(field.name))
