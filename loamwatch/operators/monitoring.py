"""Operational monitoring views of raw readings: alerts, charts, live status and fleet size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.alerts import ALERTS, Alert
from loamwatch.functions.statistics import iqr_bounds
from loamwatch.functions.times import (
    TUMBLING_DAYS,
    HOUR,
    TUMBLING_HOURS,
    TUMBLING_15_MINUTES,
    SLIDING_HOURS,
    Windows,
)
from loamwatch.operators.sequences import SLICE_COLUMNS, Slices, split_into_slices
from loamwatch.operators.skew import MAX_GROUP_ROWS
from loamwatch.operators.windows import window_bounds
from loamwatch.schemas import MEASURES, SOIL_TEMP
from loamwatch.workspace import materialize

ALERT_KEY = ("location", "alert_code")


def count_alerts(
    readings: DataFrame,
    windows: Windows = TUMBLING_DAYS,
    alerts: Sequence[Alert] = ALERTS,
) -> DataFrame:
    """Compute each alert's count and first and last timestamps per window and location."""
    alert_aggs = []
    for alert in alerts:
        raised_at = F.when(alert.is_on(), F.col("event_ts"))
        alert_aggs.append(
            F.struct(
                F.lit(alert.code).alias("alert_code"),
                F.count(raised_at).alias("alert_count"),
                F.min(raised_at).alias("first_alert_ts"),
                F.max(raised_at).alias("last_alert_ts"),
            )
        )
    return (
        readings.groupBy(windows.start_of().alias("window_start"), "location")
        .agg(F.array(*alert_aggs).alias("tallies"))
        .select("window_start", "location", F.inline("tallies"))
        .where(F.col("alert_count") > 0)
    )


def alert_changes(
    messages: DataFrame,
    active_alerts: DataFrame | None = None,
    alerts: Sequence[Alert] = ALERTS,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the messages at which a location's alert transitions to ``raised`` or ``cleared``.

    A message with a null measure leaves that alert's state unchanged. Alerts are initially cleared,
    except those in ``active_alerts``: rows from a previous result, all older than ``messages``.
    """
    order_by = ["event_ts", "message_id"]
    valid_messages = messages.where(F.col("location").isNotNull())
    slices = split_into_slices(
        valid_messages, ["location"], order_by, TUMBLING_HOURS.start_of(), max_rows
    )
    states = materialize(_find_state_changes_per_slice(slices, alerts), "alert-states")
    states = states.withColumn("is_new", F.lit(True))
    if active_alerts is not None:
        states = states.unionByName(active_alerts, allowMissingColumns=True)
    previous_state = F.coalesce("previous_transition", F.lit("cleared"))
    return (
        Slices(states, ALERT_KEY, order_by)
        .with_previous("transition")
        .where(F.col("is_new") & (F.col("transition") != previous_state))
        .select(
            "message_id",
            "alert_code",
            "location",
            "event_ts",
            "transition",
            "measured_value",
        )
    )


def _find_state_changes_per_slice(slices: Slices, alerts: Sequence[Alert]) -> DataFrame:
    """Return each alert's first state and subsequent state changes within each slice."""
    evaluated = slices.rows.withColumns({alert.code: alert.is_on() for alert in alerts})
    states = [
        F.struct(
            F.lit(alert.code).alias("alert_code"),
            F.when(F.col(alert.code), "raised")
            .otherwise("cleared")
            .alias("transition"),
            F.col(alert.measure).alias("measured_value"),
            F.col(alert.code)
            .eqNullSafe(slices.nearest_in_slice(alert.code))
            .alias("repeats"),
        )
        for alert in alerts
    ]
    return (
        evaluated.withColumn("states", F.array(*states))
        .select("location", *SLICE_COLUMNS, *slices.order, F.inline("states"))
        .where(F.col("measured_value").isNotNull() & ~F.col("repeats"))
        .drop("repeats")
    )


def downsample(
    readings: DataFrame, windows: Windows = TUMBLING_15_MINUTES
) -> DataFrame:
    """Downsample to one chart point per window, location and measure with non-null values.

    Measures are aggregated in wide format before being unpivoted into rows.
    """
    measure_aggs = []
    for measure in MEASURES:
        sort_key = F.when(
            F.col(measure).isNotNull(), F.struct("event_ts", "reading_id")
        )
        measure_aggs.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(measure).alias("points"),
                F.min(measure).alias("min_value"),
                F.max(measure).alias("max_value"),
                F.avg(measure).alias("avg_value"),
                F.max_by(measure, sort_key).alias("latest_value"),
            )
        )
    return (
        readings.groupBy(windows.start_of().alias("window_start"), "location")
        .agg(F.array(*measure_aggs).alias("measures"))
        .select("window_start", "location", F.inline("measures"))
        .where(F.col("points") > 0)
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message by event time and the message count per non-null location.

    The result is independent of arrival order. Streaming queries need no watermark because the
    state is one row per location.
    """
    valid_messages = messages.where(
        F.col("location").isNotNull() & F.col("event_ts").isNotNull()
    )
    return _newest(valid_messages, F.count("*"))


def merge_statuses(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two :func:`get_latest_messages` results.

    Keeps the later message and the higher message count for each location.
    """
    return _newest(existing.select(*updates.columns).union(updates), F.max("messages"))


def _newest(df: DataFrame, message_count: Column) -> DataFrame:
    latest = F.max(F.struct("event_ts", "message_id", "is_error", *MEASURES))
    statuses = df.groupBy("location").agg(
        latest.alias("newest"), message_count.alias("messages")
    )
    return statuses.select("location", "newest.*", "messages")


def flag_stale_locations(statuses: DataFrame, max_lag: timedelta = HOUR) -> DataFrame:
    """Flag locations whose latest message is more than ``max_lag`` behind the fleet's latest."""
    max_event_ts = statuses.select(F.max("event_ts")).scalar()
    return statuses.withColumn(
        "is_silent", F.col("event_ts") + F.lit(max_lag) < max_event_ts
    )


def active_locations(
    messages: DataFrame, windows: Windows = SLIDING_HOURS, sketch_bits: int = 14
) -> DataFrame:
    """Compute the message count and approximate distinct location count per window.

    The theta sketch is exact up to ``2 ** sketch_bits`` names. Beyond that it stops growing and has
    a standard error of 0.8% at the default size. Supports batch and streaming DataFrames.
    """
    # Sketches ignore empty strings, so add a prefix to count the empty name too.
    prefixed_name = F.concat(F.lit("@"), F.col("location"))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(prefixed_name, sketch_bits))
    return (
        messages.groupBy(windows.of())
        .agg(F.count("*").alias("messages"), estimate.alias("active_locations"))
        .select(*window_bounds(messages), "messages", "active_locations")
    )


def estimate_iqr_fences(
    events: DataFrame,
    measure: str = SOIL_TEMP,
    windows: Windows = TUMBLING_DAYS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quartiles and outlier fences per window and location using bounded-size sketches.

    The relative rank error is at most ``1 / accuracy``. Supports batch and streaming DataFrames.
    """
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    lower, upper = iqr_bounds(q1, q3)
    window_start, _ = window_bounds(events)
    return (
        events.groupBy(windows.of(), "location")
        .agg(
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, [0.25, 0.75], accuracy).alias("quartiles"),
        )
        .where(F.col("value_count") > 0)
        .select(
            window_start,
            "location",
            "value_count",
            q1.alias("q1"),
            q3.alias("q3"),
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
        )
    )
