"""Greenhouse sensor analytics: run a job, a streaming application or a warehouse repair."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch import recovery, warehouse
from loamwatch.deployment import Deployment
from loamwatch.functions.times import time_literal
from loamwatch.importing import import_files
from loamwatch.operators.duplicates import distinct_readings
from loamwatch.operators.file_statistics import compute_daily_statistics
from loamwatch.operators.kpi_history import is_late_arrival
from loamwatch.plans.catalog import all_jobs
from loamwatch.plans.learning import train_anomaly_model
from loamwatch.schemas import LOCATION_SCHEMA
from loamwatch.session import build_session
from loamwatch.settings import SettingsError, build_deployment, read_settings
from loamwatch.sinks import compaction, outputs
from loamwatch.sinks.exports import CsvExport, JsonExport
from loamwatch.sinks.loads import Loads
from loamwatch.sources.logger_files import (
    read_file_contents,
    read_csv_folder,
    read_json_folder,
)
from loamwatch.sources.messages import to_messages
from loamwatch.sources.tables import read_archive
from loamwatch.streaming import apps, ingest
from loamwatch.streaming.progress import logged_progress
from loamwatch.workspace import working_files

_EXPORTS = {"csv": CsvExport, "json": JsonExport}


def list_jobs(args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for group, jobs in groupby(all_jobs().items(), key=lambda entry: entry[1].group):
        print(f"\n{group}")
        for name, job in jobs:
            print(f"  {name}: {job.summary}")


def run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory and show or write its result."""
    spark = build_session()
    with working_files(spark):
        _show_or_write(all_jobs()[args.job].run(spark, args.data), args)


def describe_files(args: argparse.Namespace) -> None:
    """Compute daily statistics over the CSV and JSON logger files in a directory."""
    spark = build_session()
    readers = {"csv": read_csv_folder, "json": read_json_folder}
    sources = {fmt: read(spark, args.folder).readings for fmt, read in readers.items()}
    _show_or_write(compute_daily_statistics(distinct_readings(sources)), args)


def run_insights(args: argparse.Namespace, deployment: Deployment) -> None:
    """Load the location dimension, then stream to all topics, tables and files."""
    extra_queries = apps.with_raw_feed(_get_query_starters(args))
    apps.run_insights(
        deployment, _read_location_registry(deployment.spark, args), extra_queries
    )


def run_basic_insights(args: argparse.Namespace, deployment: Deployment) -> None:
    """Run the lightweight application, which skips cleaning and needs no location registry."""
    apps.run_basic_insights(deployment, apps.with_raw_feed(_get_query_starters(args)))


def feed_warehouse(args: argparse.Namespace, deployment: Deployment) -> None:
    """Stream only to the star schema, the raw archive and the quarantine."""
    apps.run_warehouse_feed(deployment, _read_location_registry(deployment.spark, args))


def run_queries(args: argparse.Namespace, deployment: Deployment) -> None:
    """Run only the named streaming queries."""
    apps.run_queries(deployment, _get_query_starters(args))


def watch_folder(args: argparse.Namespace, deployment: Deployment) -> None:
    """Watch a directory and load each new logger CSV file into the lake exactly once."""
    ingest.load_csv_folder(args.folder, deployment.lake, deployment.runner)


def import_folder(args: argparse.Namespace, deployment: Deployment) -> None:
    """Import deduplicated readings from CSV and JSON logger files into the lake's archive."""
    run_id = F.xxhash64("file_path").alias("run_id")
    file_dfs = [
        read_file_contents(deployment.spark, args.folder, fmt).select(run_id, "content")
        for fmt in ("csv", "json")
    ]
    archive = deployment.lake.table(outputs.ARCHIVE)
    quarantine = f"{deployment.lake.path}/unreadable"
    import_files(*file_dfs, archive, quarantine).drop("run_id").groupBy(
        "source"
    ).sum().show()


def rebuild(args: argparse.Namespace, deployment: Deployment) -> None:
    """Rebuild the warehouse tables from the archive. Stop the streams first and resume them after."""
    archive_df = _read_archive(args, deployment)
    registry_df = _read_location_registry(deployment.spark, args)
    warehouse.rebuild(
        deployment.warehouse,
        archive_df,
        registry_df,
        deployment.rules,
        deployment.model,
    )


def backfill(args: argparse.Namespace, deployment: Deployment) -> None:
    """Backfill the warehouse's daily aggregates with late-arriving and future-dated readings."""
    events_df = deployment.prepare(_read_archive(args, deployment))
    backfill_df = events_df.where(
        is_late_arrival(deployment.lateness) | deployment.is_early()
    )
    if args.since:
        backfill_df = backfill_df.where(
            F.col("received_at") >= time_literal(args.since)
        )
    warehouse.merge_late_events(deployment.warehouse, events_df, backfill_df)


def recover(args: argparse.Namespace, deployment: Deployment) -> None:
    """Repair facts, daily aggregates and dry spells with data the stopped application missed."""
    recovery.recover(deployment, args.since)


def compact(args: argparse.Namespace) -> None:
    """Compact small files in an append-only Parquet table and list its unused directories."""
    spark = build_session()
    compaction.compact(spark, args.table, args.megabytes * 2**20)
    print(*Loads.of(spark, args.table).unused(), sep="\n")


def replay(args: argparse.Namespace, deployment: Deployment) -> None:
    """Replay archived readings to the source as device messages to seed a new deployment."""
    deployment.source.deliver(to_messages(read_archive(deployment.spark, args.archive)))


def export(args: argparse.Namespace) -> None:
    """Export the archive as CSV or JSON files, overwriting any previous export."""
    spark = build_session()
    _EXPORTS[args.format](spark, args.to).write(read_archive(spark, args.archive))


def train(args: argparse.Namespace) -> None:
    """Train the anomaly model on grower labels and save it with its holdout metrics."""
    spark = build_session()
    with working_files(spark):
        train_anomaly_model(spark, args.data, args.held_out_from, args.to)


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(truncate=False)


def _run_on_deployment(args: argparse.Namespace) -> None:
    settings = read_settings(args.settings)
    spark = build_session()
    with working_files(spark), logged_progress(spark):
        args.action(args, build_deployment(spark, settings))


def _get_query_starters(args: argparse.Namespace) -> list[apps.QueryStarter]:
    return [apps.QUERIES[name] for name in args.queries]


def _read_archive(args: argparse.Namespace, deployment: Deployment) -> DataFrame:
    if args.archive:
        return read_archive(deployment.spark, args.archive)
    raw_df = deployment.lake.table(outputs.RAW_READINGS).read_dated()
    if raw_df.isEmpty():
        raise SettingsError("the lake has no raw archive; name another with --archive")
    return raw_df.withColumnRenamed("message_id", "reading_id")


def _read_location_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(LOCATION_SCHEMA).parquet(args.register)


_PATH_ARGUMENTS = {
    "settings": "the TOML file that describes the deployment",
    "register": "the location register, as Parquet",
    "archive": "archived readings as Parquet, such as the lake's raw_readings",
    "data": "the folder that holds the input tables",
    "folder": "the folder that loggers write to",
    "table": "the folder of a table, such as the lake's raw_readings or all_events",
    "to": "the folder to write to",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loamwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENTS[path_arg]
            )
        return subparser

    add_command("jobs", list_jobs)
    run_cmd = add_command("run", run_job, "data")
    run_cmd.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="one of those in `jobs`"
    )
    for report_cmd in (run_cmd, add_command("file-stats", describe_files, "folder")):
        report_cmd.add_argument(
            "--to", help="a new folder for the result; else 20 rows are shown"
        )

    query_opts = {
        "nargs": "+",
        "choices": apps.QUERIES,
        "metavar": "QUERY",
        "help": "%(choices)s",
    }
    extra_query_opts = {"dest": "queries", "default": [], **query_opts}
    add_command("insights", run_insights, "settings", "register").add_argument(
        "--also", **extra_query_opts
    )
    add_command("basic-insights", run_basic_insights, "settings").add_argument(
        "--also", **extra_query_opts
    )
    add_command("warehouse-feed", feed_warehouse, "settings", "register")
    add_command("stream", run_queries, "settings").add_argument("queries", **query_opts)
    add_command("watch-csv", watch_folder, "settings", "folder")

    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    rebuild_cmd = add_command("rebuild", rebuild, "settings", "register")
    backfill_cmd = add_command("backfill", backfill, "settings")
    for repair_cmd in (rebuild_cmd, backfill_cmd):
        repair_cmd.add_argument(
            "--archive", help="archived readings; by default the raw archive"
        )
    for repair_cmd in (backfill_cmd, add_command("recover", recover, "settings")):
        repair_cmd.add_argument(
            "--since", help="the first day of arrival to look at", **date_opts
        )
    add_command("compact", compact, "table").add_argument(
        "--megabytes",
        type=int,
        default=compaction.TARGET_BYTES // 2**20,
        help="the size of a file",
    )
    add_command("import-files", import_folder, "settings", "folder")
    add_command("replay", replay, "settings", "archive")
    add_command("export", export, "archive", "to").add_argument(
        "format", choices=_EXPORTS
    )
    add_command("train", train, "data", "to").add_argument(
        "--held-out-from",
        required=True,
        help="the first day that the model must not see",
        **date_opts,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Exit with an error on any failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loamwatch").setLevel(logging.INFO)
    handler = _run_on_deployment if "settings" in args else args.action
    try:
        handler(args)
    except SettingsError as exc:
        parser.error(str(exc))
