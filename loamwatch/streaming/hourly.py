"""Queries over 1-hour sliding windows, computed from one aggregate per pane and location.

Spark's sliding windows would copy each message twelve times before the shuffle, and again for each
query. Instead, the state holds only 5-minute panes. Each batch saves the panes of open windows for
the next batch, and merges panes into 1-hour windows once for all outputs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamwatch.concurrency import run_concurrently
from loamwatch.deployment import Deployment
from loamwatch.functions.statistics import two_phase_aggregates
from loamwatch.functions.times import SLIDING_HOURS, saturating_subtract, time_literal
from loamwatch.operators.ranking import (
    DEFAULT_TOP_N,
    rank_anomaly_rates,
    get_top_n_per_group,
    with_anomaly_rate,
    anomaly_rate_sort_order,
)
from loamwatch.operators.reliability import with_reliability
from loamwatch.operators.skew import upsert_rows
from loamwatch.operators.summaries import hourly_statistics
from loamwatch.operators.windows import merge_panes, to_stored_time, window_bounds
from loamwatch.sinks import outputs
from loamwatch.sinks.base import BatchLoad
from loamwatch.streaming.runner import BatchWriter, make_cached_writer
from loamwatch.workspace import cached


def start_hourly_outputs(deployment: Deployment) -> StreamingQuery:
    """Write reliability scores and rankings, and show each batch's highest anomaly rates."""
    writers = [
        partial(_write_reliability, deployment),
        partial(_write_rankings, deployment),
    ]
    if deployment.console_rows:
        writers.append(
            lambda hours, load: _get_top_anomaly_rates(hours, load).show(truncate=False)
        )
    return _start(deployment, "hourly", writers)


def start_reliability(deployment: Deployment) -> StreamingQuery:
    """Append the reliability score of each closed 1-hour sliding window to the monitoring files."""
    return _start(
        deployment, outputs.RELIABILITY.name, [partial(_write_reliability, deployment)]
    )


def start_top_anomalies(deployment: Deployment) -> StreamingQuery:
    """Maintain a ranking of locations by anomaly rate for each 1-hour sliding window."""
    return _start(
        deployment, outputs.TOP_ANOMALIES.name, [partial(_write_rankings, deployment)]
    )


def start_provisional_top_anomalies(deployment: Deployment) -> StreamingQuery:
    """Write and show the highest anomaly rates among the windows updated by each batch."""
    output = outputs.PROVISIONAL_TOP_ANOMALIES

    def write_batch(hours: DataFrame, load: BatchLoad) -> None:
        with cached(_get_top_anomaly_rates(hours, load)) as ranked_df:
            deployment.lake.table(output).merge(ranked_df, load)
            if deployment.console_rows:
                ranked_df.show(truncate=False)

    return _start(deployment, output.name, [write_batch])


def _write_reliability(
    deployment: Deployment, hours: DataFrame, load: BatchLoad
) -> None:
    deployment.lake.table(outputs.RELIABILITY).merge(
        with_reliability(hours.where("closes")), load
    )


def _write_rankings(deployment: Deployment, hours: DataFrame, load: BatchLoad) -> None:
    """Re-rank all locations in each open window, since a top-ranked location's rate can fall."""
    rankings_df = rank_anomaly_rates(with_anomaly_rate(hours, "1h"), "1h")
    deployment.lake.table(outputs.TOP_ANOMALIES).merge(rankings_df, load)


def _get_top_anomaly_rates(hours: DataFrame, load: BatchLoad) -> DataFrame:
    """Return the top rates in changed windows, breaking ties by most readings, then recency."""
    by_rate, by_name = anomaly_rate_sort_order("1h")
    sort_order = [by_rate, F.desc("records_1h"), F.desc("window_start"), by_name]
    changed_df = with_anomaly_rate(hours.where("is_changed"), "1h")
    top_df = (
        changed_df.orderBy(*sort_order)
        .limit(DEFAULT_TOP_N)
        .withColumn("batch_id", F.lit(load.number))
    )
    return outputs.PROVISIONAL_TOP_ANOMALIES.conform(
        get_top_n_per_group(top_df, ["batch_id"], sort_order)
    )


def _start(
    deployment: Deployment, name: str, writers: Sequence[BatchWriter]
) -> StreamingQuery:
    """Start a query that passes the writers all windows that were open before each batch, with the
    flags ``is_changed`` and ``closes``. Each window closes in exactly one batch."""
    events_df, (partial_aggs, final_aggs) = deployment.events(), two_phase_aggregates(
        hourly_statistics()
    )
    max_event_ts = to_stored_time(events_df, F.max("event_ts")).alias("newest")
    panes_df = (
        events_df.groupBy(SLIDING_HOURS.panes.of(), "location")
        .agg(window_bounds(events_df)[0], max_event_ts, *partial_aggs)
        .drop("window")
    )
    snapshot_store = deployment.runner.carried_rows(
        deployment.spark, name, panes_df.schema
    )
    write_outputs = writers[0] if len(writers) == 1 else make_cached_writer(*writers)

    def compute_watermark(df: DataFrame) -> datetime:
        latest_time = df.agg(F.max("newest")).first()[0]
        return saturating_subtract(latest_time or datetime.min, deployment.lateness)

    def write_batch(changed_df: DataFrame, load: BatchLoad) -> None:
        previous_df = snapshot_store.read(before=load.number)
        previous_watermark = compute_watermark(previous_df)
        watermark = time_literal(max(previous_watermark, compute_watermark(changed_df)))
        merged_df = upsert_rows(
            previous_df.withColumn("is_changed", F.lit(False)),
            changed_df.withColumn("is_changed", F.lit(True)),
            ["window_start", "location"],
        )
        aggregates = [*final_aggs, F.bool_or("is_changed").alias("is_changed")]
        hours = (
            merge_panes(merged_df, SLIDING_HOURS, aggregates, ["location"])
            .where(F.col("window_end") > time_literal(previous_watermark))
            .withColumn("closes", F.col("window_end") <= watermark)
        )
        retained_df = merged_df.where(
            F.col("window_start") + F.lit(SLIDING_HOURS.length) > watermark
        )
        run_concurrently(
            deployment.spark,
            lambda: write_outputs(hours, load),
            lambda: snapshot_store.write(
                retained_df.select(*changed_df.columns), load.number
            ),
        )

    return deployment.runner.for_each_batch(
        name, panes_df, "update", make_cached_writer(write_batch)
    )
