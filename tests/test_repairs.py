"""Test recovery, rebuilds, imports and compaction, and their effect on streaming queries."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from loamwatch.importing import import_files
from loamwatch.operators.enrichment import clean_and_enrich
from loamwatch.operators.kpi_history import is_late_arrival, recompute_daily_kpis
from loamwatch.session import temporary_settings
from loamwatch.sinks import outputs
from loamwatch.sinks.base import BatchLoad
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.sources.tables import read_archive
from tests.builders import archive, as_sent, at, reading, site, table, values
from tests.streams import create_embedded_database, create_deployment, send

MINUTES_PER_DAY = 1440


@pytest.fixture(scope="module", autouse=True)
def few_states(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["parquet", "jdbc"])
def farm(request, spark, tmp_path):
    parquet_deployment = create_deployment(spark, tmp_path)
    if request.param == "parquet":
        return parquet_deployment
    return replace(
        parquet_deployment, warehouse=create_embedded_database(spark), decode_once=False
    )


def register(spark):
    return table(spark, "farm_locations", [site("north")])


def dry(*minutes: float, location: str = "north") -> list[dict]:
    return [reading(minute, location, hum=10) for minute in minutes]


def read_fact_rows(deployment, *columns: str) -> list:
    return values(
        deployment.warehouse.table(outputs.FACT_SENSOR_EVENTS).read(), *columns
    )


def read_daily_counts(deployment) -> list:
    kpis = deployment.warehouse.table(outputs.DAILY_FARM_KPIS).read()
    return values(kpis, "window_start", "location", "records_day")


def spells(deployment) -> list:
    sessions = deployment.warehouse.table(outputs.FARM_DRY_SESSIONS).read()
    return values(
        sessions, "location", "session_start", "session_end", "event_count_in_session"
    )


def test_backfill_scans_only_partitions_with_late_readings(spark, tmp_path, capsys):
    archive_table = ParquetStore(spark, str(tmp_path)).table(outputs.ARCHIVE)
    late_rows = [
        reading(day * MINUTES_PER_DAY) | {"received_at": at(9 * MINUTES_PER_DAY)}
        for day in (0, 4)
    ]
    archive_table.merge(
        archive(
            spark, [*late_rows, *(reading(day * MINUTES_PER_DAY) for day in range(6))]
        )
    )
    events = clean_and_enrich(read_archive(spark, archive_table.path))
    recomputed_kpis = recompute_daily_kpis(events, events.where(is_late_arrival()))
    recomputed_kpis.explain("formatted")
    assert (
        "IN (2025-08-18,2025-08-22)"
        in capsys.readouterr().out.split("PartitionFilters")[1]
    )
    assert values(recomputed_kpis, "window_start", "records_day") == [
        (at(0), 2),
        (at(4 * MINUTES_PER_DAY), 2),
    ]


def test_file_import_deduplicates_readings_and_is_idempotent(spark, tmp_path):
    def make_files_df(*contents: str):
        return spark.createDataFrame(
            enumerate(contents, 1), "run_id long, content string"
        )

    def to_csv(*readings: dict) -> str:
        return "\n".join(
            ["header", *(",".join(map(str, as_sent(r).values())) for r in readings)]
        )

    existing = reading(0)
    first = reading(1)
    second = reading(MINUTES_PER_DAY, None, temp=None)
    # The truncated CSV line and JSON file are synthetic test data.
    csv_files = make_files_df(
        to_csv(existing, first, first, reading(None)) + "\ncut,off", "", to_csv(first)
    )
    json_files = make_files_df(json.dumps([as_sent(first), as_sent(second)]), "[{")
    archive_table = ParquetStore(spark, str(tmp_path)).table(outputs.ARCHIVE)
    archive_table.replace(archive(spark, [existing]))

    assert sorted(
        import_files(csv_files, json_files, archive_table, f"{tmp_path}/bad").collect()
    ) == [
        ("csv", 1, 4, 1, 2, 1),
        ("csv", 2, 0, 0, 0, 0),
        ("csv", 3, 1, 0, 1, 0),
        ("json", 1, 2, 0, 1, 1),
        ("json", 2, 0, 0, 0, 0),
    ]
    quarantined = values(spark.read.parquet(f"{tmp_path}/bad"), "source", "run_id")
    assert quarantined == [("csv", 1), ("csv", 1), ("json", 2)]
    rerun_summary = import_files(
        csv_files, json_files, archive_table, f"{tmp_path}/bad"
    )
    assert values(rerun_summary, "added") == [0] * 5
    assert values(archive_table.read(), "source", by="event_ts") == [
        None,
        "csv",
        "json",
    ]
    assert len(set(values(archive_table.read(), "reading_id"))) == 3


@pytest.fixture
def scattered(spark, tmp_path):
    """Return a table loaded in three batches and a function that appends a batch by ID."""
    archive_table = ParquetStore(spark, str(tmp_path / "with space")).table(
        outputs.ARCHIVE
    )

    def append_batch(batch_id: int) -> None:
        rows = [
            reading(0.0123456, " a "),
            reading(None, None),
            reading((batch_id + 1) * MINUTES_PER_DAY),
        ]
        archive_table.merge(
            archive(spark, rows).withColumn("run_id", F.lit(batch_id)),
            BatchLoad("q", batch_id),
        )

    for batch_id in range(3):
        append_batch(batch_id)
    return archive_table, append_batch
