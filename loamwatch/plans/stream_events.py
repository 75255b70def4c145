"""Message-level streaming jobs. Each returns its output as read back from the sink."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loamwatch.models import plant_stress
from loamwatch.operators.locations import SITE_COLUMNS
from loamwatch.plans import shared_sql as sql
from loamwatch.plans.inputs import (
    load_archived_events,
    backlog,
    register,
    run_until_caught_up,
)
from loamwatch.schemas import PH, READING_COLUMNS, SOIL_HUMIDITY, SOIL_TEMP
from loamwatch.sinks import outputs
from loamwatch.sinks.topics import read_latest_messages, publish
from loamwatch.sources.tables import load
from loamwatch.streaming import ingest
from loamwatch.streaming.events import start_scored_events
from loamwatch.warehouse import load_dimension
from loamwatch.workspace import materialize, new_folder


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every decoded message without cleaning it, partitioned by event date."""
    lake = run_until_caught_up(backlog(spark, data_dir), ingest.start_raw_archive).lake
    raw_df = lake.table(outputs.RAW_READINGS).read_dated()
    return raw_df.select(
        "message_id", "received_at", "event_ts", "event_date", *READING_COLUMNS
    )


STREAM_RAW_ARCHIVE_SQL = f"""
SELECT message_id, received_at, event_ts, event_ts::DATE AS event_date, {sql.READING_FIELDS}
FROM {sql.DECODED_MESSAGES}
"""


def stream_reject_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that windowed jobs would silently drop, with a rejection reason."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), ingest.start_reject_routing
    ).lake
    return lake.table(outputs.QUARANTINE).read()


STREAM_REJECT_ROUTING_SQL = f"""
SELECT message_id, received_at,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN coalesce(json_type(doc, '$.timestamp'), 'NULL') = 'NULL' THEN 'no_timestamp'
        ELSE 'bad_timestamp' END AS reason,
    payload
FROM {sql.DECODED_MESSAGES} WHERE event_ts IS NULL
"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that readings resent by devices are stored only once."""
    lake = run_until_caught_up(
        backlog(spark, data_dir), ingest.start_distinct_readings
    ).lake
    return (
        lake.table(outputs.DISTINCT_READINGS)
        .read()
        .select("event_ts", *READING_COLUMNS)
    )


STREAM_DEDUP_MESSAGES_SQL = f"""
SELECT DISTINCT event_ts, {sql.READING_FIELDS} FROM {sql.VALID_MESSAGES}
"""


def _closed_window_events_sql(slide: int) -> str:
    return f"""{sql.z_scored(sql.windowed(sql.STREAMED_EVENTS, 5, slide))}
        LEFT JOIN {sql.SITES} USING (location) WHERE window_end <= {sql.WATERMARK}"""


def stream_events_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to the lake with site attributes and z-scores for each sliding window."""
    deployment = backlog(spark, data_dir)
    load_dimension(deployment.warehouse, register(spark, data_dir))
    table = deployment.lake.table(outputs.ALL_EVENTS)
    run_until_caught_up(deployment, start_scored_events, per_window=[table.merge])
    return table.read().select(
        "message_id",
        "window_start",
        "window_end",
        "event_ts",
        "location",
        *SITE_COLUMNS,
        SOIL_TEMP,
        SOIL_HUMIDITY,
        PH,
        "z_temp",
        "z_hum",
        "is_outlier_temp_z",
        "is_outlier_hum_z",
    )


STREAM_EVENTS_TO_LAKE_SQL = f"""
SELECT message_id, window_start, window_end, event_ts, location, location_id, crop_type, latitude,
    longitude, soil_temperature_c, soil_humidity_percent, soil_ph, z_temp, z_hum,
    is_outlier_temp_z, is_outlier_hum_z
FROM {_closed_window_events_sql(slide=1)}
"""


def stream_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event once to the insights topic, with its flags and scores."""
    deployment = backlog(spark, data_dir)
    load_dimension(deployment.warehouse, register(spark, data_dir))
    publish_insights = partial(publish, deployment.broker, outputs.INSIGHT_MESSAGE)
    run_until_caught_up(deployment, start_scored_events, per_event=[publish_insights])
    return read_latest_messages(
        deployment.broker,
        outputs.INSIGHT_MESSAGE,
        "message_id",
        "event_ts",
        "location",
        "crop_type",
        SOIL_TEMP,
        SOIL_HUMIDITY,
        "is_outlier_temp_z",
        "is_outlier_hum_z",
        "needs_watering",
        "possible_overheating",
        "env_health_score",
        "ml_anomaly_score",
    )


STREAM_EVENTS_TO_TOPIC_SQL = f"""
SELECT message_id, make_timestamp(epoch_us(event_ts) // 1000 * 1000) AS event_ts, location,
    crop_type, soil_temperature_c, soil_humidity_percent, is_outlier_temp_z, is_outlier_hum_z,
    dry AS needs_watering, hot AS possible_overheating, health AS env_health_score,
    hot_and_dry AS ml_anomaly_score
FROM {_closed_window_events_sql(slide=5)}
"""


def stream_fact_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema's fact table from the stream, one row per event."""
    deployment = backlog(spark, data_dir)
    load_dimension(deployment.warehouse, register(spark, data_dir))
    table = deployment.warehouse.table(outputs.FACT_SENSOR_EVENTS)
    run_until_caught_up(deployment, start_scored_events, per_event=[table.merge])
    return table.read()


STREAM_FACT_SENSOR_EVENTS_SQL = f"""
SELECT message_id, event_ts, window_start, location_id, season, day_period, {sql.MEASURES},
    health AS env_health_score, is_outlier_temp_z, is_outlier_hum_z,
    hot_and_dry AS ml_anomaly_score, faulty AS is_sensor_error
FROM {_closed_window_events_sql(slide=5)}
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the plant stress model on all inspection labels, save it and score the stream."""
    training_df = plant_stress.build_labelled_examples(
        load(spark, data_dir, "inspections"), load_archived_events(spark, data_dir)
    )
    model_path = f"{new_folder(spark, 'anomaly-model')}/model.json"
    plant_stress.train(materialize(training_df, "examples")).save(spark, model_path)
    deployment = backlog(spark, data_dir)
    run_until_caught_up(deployment, ingest.start_model_scoring, model_path=model_path)
    return deployment.lake.folder(outputs.MODEL_SCORES).read()
