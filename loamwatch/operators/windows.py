"""Aggregation over tumbling and sliding event-time windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.statistics import Statistic, two_phase_aggregates
from loamwatch.functions.times import (
    Windows,
    epoch_seconds,
    from_epoch_micros,
    to_interval_string,
    to_micros,
    to_instant,
)
from loamwatch.operators.skew import repartition_by_keys

# Panes are merged in blocks that span this many window lengths. Only the panes in a block's first
# window length are also replicated to the previous block.
_WINDOW_LENGTHS_PER_BLOCK = 24

# Spark's watermark starts at the Unix epoch and would drop readings from clocks that were reset.
# Streaming event times are therefore shifted forward by more than the span from year 1 to 1970.
# The number of days is divisible by every integer from 1 to 16, so windows stay aligned.
_SHIFT_MICROS = to_micros(timedelta(days=720_720))
_SHIFT_METADATA = {"shift_micros": _SHIFT_MICROS}


def with_watermark(readings: DataFrame, lateness: timedelta) -> DataFrame:
    """Convert ``event_ts`` to a shifted instant and watermark it; see :func:`to_stored_time`."""
    shifted_ts = F.timestamp_micros(
        F.unix_micros(to_instant(F.col("event_ts"))) + _SHIFT_MICROS
    )
    shifted_df = readings.withColumn("event_ts", shifted_ts).withMetadata(
        "event_ts", _SHIFT_METADATA
    )
    return shifted_df.withWatermark("event_ts", to_interval_string(lateness))


def to_stored_time(events: DataFrame, timestamp: Column) -> Column:
    """Convert a timestamp derived from ``event_ts`` to its stored form, undoing any stream shift."""
    if not events.isStreaming:
        return timestamp
    shift_micros = events.schema["event_ts"].metadata.get("shift_micros", 0)
    return from_epoch_micros(F.unix_micros(timestamp) - shift_micros)


def window_bounds(events: DataFrame) -> list[Column]:
    """Extract ``window_start`` and ``window_end`` from the ``window`` grouping column."""
    bounds = {f"window_{field}": F.col("window")[field] for field in ("start", "end")}
    return [
        to_stored_time(events, timestamp).alias(name)
        for name, timestamp in bounds.items()
    ]


def aggregate_windows(
    events: DataFrame,
    windows: Windows,
    statistics: Mapping[str, Statistic],
    keys: Sequence[str] = ("location",),
) -> DataFrame:
    """Return one row per key and non-empty window, with its bounds and the named statistics.

    Supports batches and watermarked streams. Events with a null ``event_ts`` are dropped. In batch
    mode each event is aggregated once, into its pane, no matter how many windows contain it.
    """
    if windows.overlap > 1 and not events.isStreaming:
        partial_aggs, final_aggs = two_phase_aggregates(statistics)
        panes = events.groupBy(
            windows.panes.start_of().alias("window_start"), *keys
        ).agg(*partial_aggs)
        return merge_panes(panes, windows, final_aggs, keys)
    if events.isStreaming and _SHIFT_MICROS % to_micros(windows.slide):
        raise ValueError(f"a stream's windows cannot slide by {windows.slide}")
    agg_exprs = [statistic.direct.alias(name) for name, statistic in statistics.items()]
    return (
        events.groupBy(windows.of(), *keys)
        .agg(*agg_exprs)
        .select(*window_bounds(events), *keys, *statistics)
    )


def merge_panes(
    panes: DataFrame, windows: Windows, agg_exprs: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    """Aggregate panes, identified by ``window_start``, into the windows that contain them.

    Panes and windows are indexed by slide intervals since the epoch. Panes are shuffled by key and
    block before being exploded into windows, so the exploded rows are never shuffled, and block
    size does not depend on a key's event volume.
    """
    pane_index = F.floor(
        epoch_seconds(F.col("window_start")) / windows.slide.total_seconds()
    )
    block_size = windows.overlap * _WINDOW_LENGTHS_PER_BLOCK
    first_window = F.col("_pane") - (windows.overlap - 1)
    last_window = F.col("_pane")
    blocks = F.sequence(
        F.floor(first_window / block_size), F.floor(last_window / block_size)
    )
    block_panes = panes.withColumn("_pane", pane_index).withColumn(
        "_block", F.explode(blocks)
    )

    block_start = F.col("_block") * block_size
    windows_in_block = F.sequence(
        F.greatest(first_window, block_start),
        F.least(last_window, block_start + (block_size - 1)),
    )
    start_micros = F.col("_window") * to_micros(windows.slide)
    return (
        repartition_by_keys(block_panes, *keys, "_block")
        .withColumn("_window", F.explode(windows_in_block))
        .groupBy(*keys, "_block", "_window")
        .agg(*agg_exprs)
        .select(
            from_epoch_micros(start_micros).alias("window_start"),
            from_epoch_micros(start_micros + to_micros(windows.length)).alias(
                "window_end"
            ),
            "*",
        )
        .drop("_block", "_window")
    )
