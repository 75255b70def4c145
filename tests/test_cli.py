"""Test the CLI and settings files. All hosts and credentials are dummy values."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from loamwatch.cli import main
from loamwatch.functions.rules import DEFAULT_RULES
from loamwatch.plans.catalog import all_jobs
from loamwatch.settings import SettingsError, build_deployment, read_settings
from loamwatch.sinks.exports import JsonExport
from loamwatch.sinks.outputs import DAILY_FARM_KPIS, FACT_SENSOR_EVENTS
from loamwatch.sources.tables import read_archive, table_path
from loamwatch.workspace import create_empty_df
from tests.builders import as_sent, at, reading, site, values, write_tables

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
FOLDERS_CONFIG_PATH = str(EXAMPLES_DIR / "folders.toml")


@pytest.fixture(autouse=True)
def environment(monkeypatch, tmp_path):
    env_vars = {
        "FARM_HOME": str(tmp_path / "farm"),
        "MESSAGES": str(tmp_path / "messages"),
        "KAFKA_SERVERS": "broker.invalid:9092",
        "WAREHOUSE_URL": "jdbc:postgresql://warehouse.invalid/farm",
        "WAREHOUSE_USER": "grower",
        "WAREHOUSE_PASSWORD": "made-up-password",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)


def test_services_and_credentials_are_loaded_from_settings(spark):
    deployment = build_deployment(spark, read_settings(EXAMPLES_DIR / "services.toml"))
    assert (
        deployment.source.servers == deployment.broker.servers == "broker.invalid:9092"
    )
    assert deployment.warehouse.properties["password"] == "made-up-password"
    assert deployment.runner.interval == timedelta(seconds=30)
    assert deployment.rules == DEFAULT_RULES
    assert "made-up-password" not in repr(deployment)


def test_settings_error_names_missing_env_var(monkeypatch):
    monkeypatch.delenv("FARM_HOME")
    with pytest.raises(SettingsError, match="FARM_HOME"):
        read_settings(FOLDERS_CONFIG_PATH)


@pytest.mark.parametrize(
    "mistake", [{"lake": {"kind": "tape"}}, {"stream": {}}, {"rules": {"dry_blow": 1}}]
)
def test_settings_error_names_invalid_section(spark, mistake):
    with pytest.raises(SettingsError, match=next(iter(mistake))):
        build_deployment(spark, read_settings(FOLDERS_CONFIG_PATH) | mistake)


def test_all_jobs_are_listed_and_documented(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    readme = (EXAMPLES_DIR.parent / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"{name}: " not in stdout] == []
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_run_and_export_write_to_output_path(spark, tmp_path):
    data_dir = write_tables(tmp_path, sensor_readings=[reading(0), reading(1)])
    main(["run", "kpi_daily", "--data", data_dir, "--to", f"{tmp_path}/days"])
    assert values(spark.read.parquet(f"{tmp_path}/days"), "records_day") == [2]
    main(
        [
            "export",
            "json",
            "--archive",
            table_path(data_dir, "sensor_readings"),
            "--to",
            data_dir,
        ]
    )
    assert JsonExport(spark, data_dir).read().count() == 2


def test_file_stats_deduplicates_readings_across_csv_and_json(spark, tmp_path):
    duplicate = as_sent(reading(0))
    anomaly = as_sent(reading(1, temp=70))
    (tmp_path / "run.csv").write_text(
        "header\n" + ",".join(map(str, duplicate.values()))
    )
    (tmp_path / "run.json").write_text(json.dumps([duplicate, anomaly]))
    main(["file-stats", "--folder", str(tmp_path), "--to", f"{tmp_path}/days"])
    daily_stats_df = spark.read.parquet(f"{tmp_path}/days")
    assert values(daily_stats_df, "readings", "anomalies", "avg_soil_temp") == [
        (2, 1, 45)
    ]


@pytest.mark.streaming
def test_insights_prints_events_and_archives_them_for_backfill_and_recovery(
    spark, tmp_path, capfd
):
    settings_path = tmp_path / "defaults.toml"
    settings_path.write_text(
        Path(FOLDERS_CONFIG_PATH).read_text().replace("console_rows = 5", "")
    )
    deployment = build_deployment(spark, read_settings(settings_path))
    readings = [reading(0, air=45), reading(1) | {"received_at": at(500)}, reading(200)]
    data_dir = write_tables(
        tmp_path, sensor_readings=readings, farm_locations=[site("north")]
    )
    main(
        [
            "replay",
            "--settings",
            str(settings_path),
            "--archive",
            table_path(data_dir, "sensor_readings"),
        ]
    )
    register_args = ["--register", table_path(data_dir, "farm_locations")]
    main(["insights", "--settings", str(settings_path), *register_args])
    stdout = capfd.readouterr().out
    assert re.search(r"ml_anomaly_score.*\n.*\n\|2025-08-18 00:0[01]:00\|north", stdout)
    assert re.search(
        r"\|rank\|.*anomaly_rate_1h.*\n.*\n.*\|north *\|1 +\|2 +\|0.5", stdout
    )

    daily_kpis = deployment.warehouse.table(DAILY_FARM_KPIS)
    for command in ("backfill", "recover"):
        daily_kpis.replace(create_empty_df(spark, DAILY_FARM_KPIS.schema))
        main([command, "--settings", str(settings_path)])
        assert values(daily_kpis.read(), "records_day") == [3]


def test_imported_files_are_compacted(spark, tmp_path, capsys):
    (logger_dir := tmp_path / "loggers").mkdir()
    for minute in range(2):
        (logger_dir / f"{minute}.json").write_text(
            json.dumps([as_sent(reading(minute))])
        )
        main(
            [
                "import-files",
                "--settings",
                FOLDERS_CONFIG_PATH,
                "--folder",
                str(logger_dir),
            ]
        )
    main(["compact", "--table", archive_path := f"{tmp_path}/farm/lake/archive"])
    assert capsys.readouterr().out.count("event_date=2025-08-18/load=") == 2
    assert values(read_archive(spark, archive_path), "event_ts") == [at(0), at(1)]


@pytest.mark.streaming
def test_replay_stream_backfill_and_rebuild_end_to_end(
    spark, tmp_path, tmp_path_factory, caplog
):
    settings_args = ["--settings", FOLDERS_CONFIG_PATH]
    warehouse = build_deployment(spark, read_settings(FOLDERS_CONFIG_PATH)).warehouse
    late_reading = reading(2) | {"received_at": at(3000)}
    for rows in (
        [reading(0), reading(1), reading(2000)],
        [reading(2001)],
        [late_reading],
    ):
        batch_dir = tmp_path_factory.mktemp("data")
        data_dir = write_tables(
            batch_dir, sensor_readings=rows, farm_locations=[site("north")]
        )
        main(
            [
                "replay",
                *settings_args,
                "--archive",
                table_path(data_dir, "sensor_readings"),
            ]
        )
        main(["stream", "daily-kpis", "raw-archive", *settings_args])
    assert values(
        warehouse.table(DAILY_FARM_KPIS).read(), "records_day", by="window_start"
    ) == [2, 2]
    assert "dropped 1 as too late" in caplog.text

    archive_args = [*settings_args, "--archive", f"{tmp_path}/farm/lake/raw_readings"]
    main(["backfill", *archive_args, "--since", "2025-08-20"])
    assert values(
        warehouse.table(DAILY_FARM_KPIS).read(), "records_day", by="window_start"
    ) == [3, 2]

    main(
        ["rebuild", *archive_args, "--register", table_path(data_dir, "farm_locations")]
    )
    assert values(warehouse.table(FACT_SENSOR_EVENTS).read(), "location_id") == [1] * 5
