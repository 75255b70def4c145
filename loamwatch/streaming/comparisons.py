"""Trend queries that compare each 5-minute window with the previous one.

A micro-batch contains only the changed windows, but deltas also depend on unchanged ones. Each
batch therefore saves the windows that are still needed as state for the next. The state is bounded
to about an hour of windows, regardless of how long the query has been running.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamwatch.concurrency import run_concurrently
from loamwatch.deployment import Deployment
from loamwatch.operators.skew import upsert_rows
from loamwatch.operators.trends import aggregate_trend_windows, with_deltas
from loamwatch.sinks import outputs
from loamwatch.sinks.base import BatchLoad
from loamwatch.sinks.topics import publish
from loamwatch.streaming.runner import make_cached_writer

_WINDOW_KEY = ("window_start", "location")


def _may_change(previous_df: DataFrame, lateness: timedelta) -> Column:
    """Return whether the next batch could update a window, given the windows of previous batches.

    Spark drops late data using the previous batch's watermark, so the current batch is ignored.
    The latest window start is a conservative lower bound for the maximum event time.
    """
    max_window_start = previous_df.select(F.max("window_start")).scalar()
    return F.coalesce(
        F.col("window_end") + F.lit(lateness) > max_window_start, F.lit(True)
    )


def start_plain_trends(deployment: Deployment) -> StreamingQuery:
    """Publish each new or changed 5-minute window, without deltas."""
    write_batch = partial(publish, deployment.broker, outputs.PLAIN_TREND_MESSAGE)
    windows_df = aggregate_trend_windows(deployment.events())
    return deployment.runner.for_each_batch(
        "plain_trends", windows_df, "update", write_batch
    )


def start_trends(deployment: Deployment) -> StreamingQuery:
    """Publish each new or changed 5-minute window with its delta from the previous window.

    The window following a changed one is also republished, because its delta has changed.
    """
    windows_df = aggregate_trend_windows(deployment.events())
    snapshot_store = deployment.runner.carried_rows(
        deployment.spark, "trends", windows_df.schema
    )
    window_spec = Window.partitionBy("location").orderBy("window_start")

    def write_batch(changed_df: DataFrame, load: BatchLoad) -> None:
        previous_df = snapshot_store.read(before=load.number)
        merged_df = upsert_rows(
            previous_df.withColumn("is_changed", F.lit(False)),
            changed_df.withColumn("is_changed", F.lit(True)),
            _WINDOW_KEY,
        )
        should_publish = F.col("is_changed") | F.lag("is_changed", default=False).over(
            window_spec
        )
        to_publish_df = (
            with_deltas(merged_df).withColumn("is_due", should_publish).where("is_due")
        )
        # Retain only the last finalized window per location, as the baseline for the next delta.
        retained_df = (
            merged_df.withColumn(
                "may_change", _may_change(previous_df, deployment.lateness)
            )
            .withColumn(
                "is_needed", F.lead("may_change", default=True).over(window_spec)
            )
            .where("is_needed")
        )
        run_concurrently(
            deployment.spark,
            lambda: publish(
                deployment.broker, outputs.TREND_MESSAGE, to_publish_df, load
            ),
            lambda: snapshot_store.write(
                retained_df.select(*changed_df.columns), load.number
            ),
        )

    return deployment.runner.for_each_batch(
        "trends", windows_df, "update", make_cached_writer(write_batch)
    )
