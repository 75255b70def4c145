"""Check every built-in job against its reference SQL and inspect its physical plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from loamwatch.plans import inputs
from loamwatch.plans.catalog import all_jobs
from loamwatch.streaming.replay import split_by_arrival_week
from tests.comparison import assert_same_table, run_sql

JOBS = all_jobs()
STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if job.group.startswith(("stream", "applications"))
]
WITH_SQL = [name for name, job in JOBS.items() if job.sql]


def make_job_params(job_names: list[str], *data_fixtures: str) -> list:
    return [
        pytest.param(
            name, data, marks=[pytest.mark.streaming] if name in STREAMING_JOBS else []
        )
        for name in job_names
        for data in data_fixtures
    ]


@pytest.fixture(scope="module")
def runs(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Start the selected tests' jobs concurrently, since query planning dominates each run."""

    def run_job(name: str, data_dir: str) -> tuple[DataFrame, pa.Table]:
        result_df = JOBS[name].run(spark.newSession(), data_dir)
        return result_df, result_df.toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "runs" in item.fixturenames:
            name, data = item.callspec.params["name"], item.callspec.params["data"]
            futures[name, data] = pool.submit(
                run_job, name, request.getfixturevalue(data)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "data"), make_job_params(WITH_SQL, "awkward_dir", "sample_dir")
)
def test_job_matches_reference_sql_without_cross_joins(
    runs, request, capsys, name, data
):
    result_df, result_table = runs[name, data].result()
    assert_same_table(
        result_table, run_sql(JOBS[name].sql, request.getfixturevalue(data))
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df, capsys),
    )


@pytest.mark.parametrize(("name", "data"), make_job_params(list(JOBS), "empty_dir"))
def test_job_handles_empty_tables(runs, name, data):
    _, result_table = runs[name, data].result()
    if name == "insights_app":
        assert set(result_table["row_count"].to_pylist()) == {0}
    else:
        assert result_table.num_rows == 0


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.group == "readings"]
)
def test_row_level_job_does_not_shuffle(spark, sample_dir, capsys, name):
    assert "Exchange" not in get_physical_plan(
        JOBS[name].run(spark, sample_dir), capsys
    )


def test_daily_kpis_shuffle_once_and_prune_columns(spark, sample_dir, capsys):
    plan = get_physical_plan(JOBS["kpi_daily"].run(spark, sample_dir), capsys)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan
    assert "light_intensity_lux" not in plan


def test_dry_sessions_push_down_threshold_filter(spark, sample_dir, capsys):
    plan = get_physical_plan(JOBS["dry_sessions"].run(spark, sample_dir), capsys)
    assert "LessThan(soil_humidity_percent,30.0)" in plan


def test_replay_scans_archive_once(spark, sample_dir):
    readings = inputs.archive(spark, sample_dir)
    weekly_batches = list(split_by_arrival_week(readings))
    assert (
        len(weekly_batches) > 3
        and sum(batch.count() for batch in weekly_batches) == readings.count()
    )
    assert not any(
        set(batch.inputFiles()) & set(readings.inputFiles()) for batch in weekly_batches
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_physical_plan(JOBS["top_anomalies_1d"].run(spark, sample_dir), capsys)
    assert "row_number(), 5, Partial" in plan
