"""Test streaming queries across micro-batches: restarts, late data, failures and approximations."""

import json
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from loamwatch.deployment import Deployment
from loamwatch.models import plant_stress
from loamwatch.operators.enrichment import clean
from loamwatch.plans import inputs, stream_events, stream_monitoring
from loamwatch.plans import shared_sql as sql
from loamwatch.schemas import WIRE_SCHEMA
from loamwatch.session import temporary_settings
from loamwatch.sinks import parquet
from loamwatch.sources.messages import filter_valid_readings, decode
from loamwatch.sources.tables import load
from loamwatch.streaming import hourly
from tests.builders import archive, at, reading, table, values
from tests.comparison import assert_estimates_quantile, assert_same_rows, run_sql
from tests.streams import create_deployment, send

pytestmark = pytest.mark.streaming


@pytest.fixture(scope="module", autouse=True)
def few_states(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deployment(spark, tmp_path) -> Deployment:
    return replace(create_deployment(spark, tmp_path), decode_once=False)


def make_out_of_order_batches(spark, data_dir: str, *boundaries: str) -> list:
    """Delay each message by up to an hour and split into batches at the given arrival times."""
    delay = F.make_dt_interval(mins=F.pmod(F.hash("message_id"), 60))
    arrival_ts = F.coalesce(F.col("event_ts") + delay, "received_at").cast("string")
    messages = decode(load(spark, data_dir, "sensor_messages"), columns=())
    return [
        messages.where((arrival_ts >= lo) & (arrival_ts < hi))
        for lo, hi in pairwise(["", *boundaries, "9"])
    ]


def test_hourly_sliding_windows_keep_one_state_row_per_pane(deployment):
    send(deployment, *map(reading, range(100)))
    query = hourly.start_hourly_outputs(deployment)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 20


class FailingBroker:
    def send(self, topic, records, load):
        raise ConnectionError("the broker is down")


def test_active_location_estimate_is_within_tolerance_and_message_count_is_exact(
    spark, awkward_dir
):
    estimates = stream_monitoring.stream_active_locations_approx(spark, awkward_dir)
    expected_rows = run_sql(
        f"""SELECT window_start, count(*) AS messages, count(DISTINCT location) AS locations
        FROM {sql.windowed(sql.VALID_MESSAGES, 60, 5)} GROUP BY ALL ORDER BY ALL""",
        awkward_dir,
    ).to_pylist()
    actual_rows = values(estimates, "window_start", "messages", "active_locations")
    for (window_start, message_count, location_count), expected in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert (window_start, message_count) == (
            expected["window_start"],
            expected["messages"],
        )
        assert location_count == pytest.approx(expected["locations"], rel=0.05)


def test_streaming_iqr_fences_use_quartiles_within_rank_error(spark, awkward_dir):
    fences = stream_monitoring.stream_iqr_fences_approx(spark, awkward_dir).collect()
    daily_rows = run_sql(
        f"""SELECT {sql.DAY_START} AS start, location, list(soil_temperature_c) AS temperatures
        FROM {sql.STREAMED_EVENTS} WHERE soil_temperature_c NOT NULL GROUP BY ALL""",
        awkward_dir,
    ).to_pylist()
    temperatures_by_key = {
        (day["start"], day["location"]): day["temperatures"] for day in daily_rows
    }
    assert len(fences) == len(temperatures_by_key)
    for row in fences:
        temperatures = temperatures_by_key[row.window_start, row.location]
        assert row.value_count == len(temperatures)
        assert_estimates_quantile(row.q1, temperatures, 0.25, rank_error=0.01)
        assert_estimates_quantile(row.q3, temperatures, 0.75, rank_error=0.01)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - margin, row.q3 + margin)
        )


def test_replay_in_arrival_order_counts_all_on_time_readings(spark, awkward_dir):
    actual_rows = stream_monitoring.stream_late_tolerance(spark, awkward_dir).collect()
    counts_by_key = {
        (row.window_start, row.location): row.records_1h for row in actual_rows
    }
    assert len(counts_by_key) == len(actual_rows)
    flagged_readings_sql = """(
        SELECT *, event_ts + INTERVAL 1 HOUR < max(event_ts) OVER (ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
        FROM sensor_readings)"""
    expected_counts = run_sql(
        f"""SELECT window_start, location, count(*) FILTER (is_late IS NOT TRUE) AS punctual,
        count(*) AS readings FROM {sql.windowed(flagged_readings_sql, 60)} GROUP BY ALL""",
        awkward_dir,
    )
    for expected in expected_counts.to_pylist():
        actual_count = counts_by_key.pop(
            (expected["window_start"], expected["location"]), 0
        )
        assert expected["punctual"] <= actual_count <= expected["readings"]
    assert not counts_by_key


def test_saved_model_streaming_scores_match_batch_scores(spark, awkward_dir):
    examples = plant_stress.build_labelled_examples(
        load(spark, awkward_dir, "inspections"),
        inputs.load_archived_events(spark, awkward_dir),
    )
    readings = clean(
        filter_valid_readings(decode(load(spark, awkward_dir, "sensor_messages")))
    )
    batch_scores = plant_stress.with_probability(readings, plant_stress.train(examples))
    assert_same_rows(
        stream_events.stream_model_scoring(spark, awkward_dir), batch_scores
    )


def test_hot_and_dry_messages_get_higher_probabilities(spark, sample_dir):
    scores = stream_events.stream_model_scoring(spark, sample_dir)
    readings = clean(
        filter_valid_readings(decode(load(spark, sample_dir, "sensor_messages")))
    )
    is_hot_and_dry = F.expr("soil_temperature_c > 35 AND soil_humidity_percent < 40")
    scored = readings.join(scores, "message_id")
    mean_probabilities = dict(
        scored.groupBy(is_hot_and_dry).avg("probability").collect()
    )
    assert mean_probabilities[True] > 2 * mean_probabilities[False]
