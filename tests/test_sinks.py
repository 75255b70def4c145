"""Test round trips and idempotent writes for table, topic and export sinks."""

import json
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest

from loamwatch import workspace
from loamwatch.operators.enrichment import clean_and_enrich
from loamwatch.operators.summaries import daily_kpis, compute_weekly_kpis
from loamwatch.plans.warehouse import WAREHOUSE_REBUILD_SQL
from loamwatch.sinks import parquet
from loamwatch.sinks.base import BatchLoad
from loamwatch.sinks.delta import DeltaStore
from loamwatch.sinks.exports import CsvExport, JsonExport
from loamwatch.sinks.outputs import (
    DAILY_FARM_KPIS,
    DAILY_KPI_MESSAGE,
    FACT_SENSOR_EVENTS,
    WEEKLY_KPI_MESSAGE,
)
from loamwatch.sinks.topics import FolderBroker, encode, read_latest_messages, publish
from loamwatch.sources.messages import decode
from tests.builders import archive, at, reading, table, values
from tests.comparison import assert_same_rows
from tests.streams import create_embedded_database


@pytest.fixture(params=["parquet", "jdbc", "delta"])
def store(request, spark, tmp_path):
    if request.param == "parquet":
        return parquet.ParquetStore(spark, str(tmp_path / "with space"))
    if request.param == "jdbc":
        return create_embedded_database(spark)
    if "delta" not in spark.conf.get("spark.sql.extensions", "").lower():
        pytest.skip("the session has no Delta Lake connector")
    return DeltaStore(spark, str(tmp_path))


def compute_daily_kpis(spark, *readings: dict):
    return daily_kpis(clean_and_enrich(archive(spark, readings)))


def test_upsert_replaces_only_rows_with_matching_keys(spark, store):
    kpi_table = store.table(DAILY_FARM_KPIS)
    assert kpi_table.read().isEmpty()
    kpi_table.merge(
        compute_daily_kpis(
            spark, *[reading(0, name) for name in (None, "a", "a ")], reading(1440, "a")
        )
    )
    updates = compute_daily_kpis(
        spark, *[reading(0, name) for name in (None, "a", "")] * 2
    )
    for _ in range(2):
        kpi_table.merge(updates, BatchLoad("query", 1))
    assert values(kpi_table.read(), "window_start", "location", "records_day") == [
        (at(0), None, 2),
        (at(0), "", 2),
        (at(0), "a", 2),
        (at(0), "a ", 1),
        (at(1440), "a", 1),
    ]


def test_parquet_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    kpi_table = parquet.ParquetStore(spark, str(tmp_path)).table(DAILY_FARM_KPIS)
    kpi_table.replace(compute_daily_kpis(spark, reading(0), reading(1440)))
    unaffected_partition = tmp_path / "daily_farm_kpis" / "event_date=2025-08-18"
    files_before = set(unaffected_partition.iterdir())
    kpi_table.merge(compute_daily_kpis(spark, reading(1440, "south")))
    assert set(unaffected_partition.iterdir()) == files_before


def test_interrupted_parquet_upsert_recovers_on_retry(spark, tmp_path, monkeypatch):
    kpi_table = parquet.ParquetStore(spark, str(tmp_path)).table(DAILY_FARM_KPIS)
    kpi_table.replace(compute_daily_kpis(spark, reading(0, "unchanged")))
    original_write = parquet._write

    def delete_partition_files_and_fail(df, path, *args, **kwargs):
        if path != kpi_table.path:
            return original_write(df, path, *args, **kwargs)
        for file in Path(path).glob("*/*.parquet"):
            file.unlink()
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(parquet, "_write", delete_partition_files_and_fail)
        kpi_table.merge(compute_daily_kpis(spark, reading(0, "new")))
    kpi_table.merge(compute_daily_kpis(spark, reading(0, "new")))
    assert values(kpi_table.read(), "location") == ["new", "unchanged"]


def test_delta_merge_prunes_partitions_and_uses_null_safe_keys(spark):
    kpi_table = DeltaStore(spark, "/lake").table(DAILY_FARM_KPIS)
    statement = kpi_table.merge_statement([date(2025, 8, 18)])
    assert "ON stored.event_date IN (DATE '2025-08-18') AND " in statement
    assert "stored.location <=> changed.location" in statement
    spark._jsparkSession.sessionState().sqlParser().parsePlan(
        statement.format(rows="changes")
    )


def test_encode_omits_null_fields_and_sets_message_key(spark):
    (record,) = encode(
        compute_daily_kpis(spark, reading(0, ph=None)), DAILY_KPI_MESSAGE
    ).collect()
    assert "avg_env_health_score_day" not in json.loads(record.value)
    assert json.loads(record.key) == {
        "kind": "day",
        "window_start": "2025-08-18T00:00:00.000",
        "location": "north",
    }


def test_consumer_keeps_latest_message_per_key_for_requested_type(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    publish(
        broker,
        DAILY_KPI_MESSAGE,
        compute_daily_kpis(spark, reading(0, None), reading(0, "")),
        BatchLoad("q", 9),
    )
    publish(
        broker,
        DAILY_KPI_MESSAGE,
        compute_daily_kpis(spark, *[reading(0, None)] * 2),
        BatchLoad("q", 10),
    )
    weekly_kpis = compute_weekly_kpis(
        clean_and_enrich(archive(spark, [reading(0, None)]))
    )
    publish(broker, WEEKLY_KPI_MESSAGE, weekly_kpis, BatchLoad("other", 0))
    latest_messages = read_latest_messages(broker, DAILY_KPI_MESSAGE)
    assert values(latest_messages, "location", "records_day") == [(None, 2), ("", 1)]


@pytest.mark.parametrize("kind", [CsvExport, JsonExport])
def test_export_overwrites_previous_output(spark, tmp_path, kind):
    (tmp_path / "unrelated").touch()
    export = kind(spark, str(tmp_path))
    export.write(archive(spark, [reading(0, "old")] * 9))
    locations = [
        "two\nlines",
        "two\r\nlines",
        ' a,"b" ',
        "#",
        "back\\",
        '""',
        "null",
        None,
    ]
    readings = archive(
        spark, [reading(0.123456, name, temp=None) for name in locations]
    )
    export.write(readings)
    assert_same_rows(export.read(), readings)
    assert (tmp_path / "unrelated").exists()


def test_csv_export_rounds_half_to_even(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.write(
        archive(spark, [reading(0, temp=temp) for temp in (-0.125, 2.665, 2.675, 7.1)])
    )
    assert values(export.read(), "soil_temperature_c") == [-0.12, 2.66, 2.68, 7.1]


def test_json_export_writes_one_bounded_array_per_file(spark, tmp_path):
    export = JsonExport(spark, str(tmp_path), readings_per_file=3)
    export.write(archive(spark, [reading(minute) for minute in range(20)]).coalesce(2))
    arrays = [json.loads(file.read_text()) for file in Path(export.path).glob("part-*")]
    assert max(map(len, arrays)) == 3
    timestamps = [
        datetime.fromisoformat(row["event_ts"]) for array in arrays for row in array
    ]
    assert sorted(timestamps) == [at(minute) for minute in range(20)]


def test_json_export_runs_in_single_stage(spark, tmp_path):
    sc = spark.sparkContext
    readings = archive(spark, [reading(0)] * 20)
    sc.setJobGroup("json-export", "")
    JsonExport(spark, str(tmp_path)).write(readings)
    sc.setLocalProperty("spark.jobGroup.id", None)
    (job_id,) = sc.statusTracker().getJobIdsForGroup("json-export")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1


def test_working_files_cleans_up_only_files_created_in_context(spark):
    outer_df = workspace.materialize(spark.range(3), "kept")
    with workspace.working_files(spark):
        temp_file, *_ = workspace.materialize(spark.range(3), "passing").inputFiles()
        assert workspace.exists(spark, temp_file)
    assert not workspace.exists(spark, temp_file)
    assert outer_df.count() == 3
