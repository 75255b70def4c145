"""Time-series analyses of each location's readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions.alerts import LOW_WATER_THRESHOLD
from loamwatch.functions.rules import (
    DEFAULT_RULES,
    Rules,
    delta_or_zero,
    trend_direction,
    flag,
    is_dry,
)
from loamwatch.functions.times import MINUTE, Windows, start_of_day, seconds_between
from loamwatch.operators.sequences import (
    SLICE_COLUMNS,
    Slices,
    slice_location_histories,
)
from loamwatch.operators.skew import MAX_GROUP_ROWS
from loamwatch.schemas import AIR_TEMP, SOIL_HUMIDITY, SOIL_TEMP, WATER_LEVEL

# The slowest devices report at this interval; a longer gap is an outage.
MAX_REPORTING_INTERVAL = 15 * MINUTE


def temperature_changes(
    readings: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute soil and air temperature deltas and trend directions between consecutive readings."""
    measures = {"soil_temp": SOIL_TEMP, "air_temp": AIR_TEMP}
    columns = []
    for name, measure in measures.items():
        delta = delta_or_zero(F.col(measure), F.col(f"previous_{measure}"))
        columns += [
            delta.alias(f"{name}_change"),
            trend_direction(delta).alias(f"{name}_arrow"),
        ]
    return (
        slice_location_histories(readings, list(measures.values()), max_rows)
        .with_previous(*measures.values())
        .select("reading_id", "location", "event_ts", *columns)
    )


def compute_time_weighted_dryness(
    readings: DataFrame,
    max_interval: timedelta = MAX_REPORTING_INTERVAL,
    rules: Rules = DEFAULT_RULES,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the fraction of observed time that the soil was dry, per day and location.

    Each reading is weighted by the time until the next one, capped at ``max_interval``, so that
    devices that report more often are not overrepresented.
    """
    humidity_readings = readings.where(F.col(SOIL_HUMIDITY).isNotNull())
    start = F.col("event_ts")
    next_ts = F.col("next_event_ts")
    end = F.least(F.coalesce(next_ts, start), start + F.lit(max_interval))
    duration_seconds = seconds_between(start, end).cast("double")
    return (
        slice_location_histories(humidity_readings, [SOIL_HUMIDITY], max_rows)
        .with_next("event_ts")
        .withColumn("held", duration_seconds)
        .groupBy(start_of_day(start).alias("window_start"), "location")
        .agg(
            F.sum("held").alias("observed_seconds"),
            F.sum(F.col("held") * flag(is_dry(rules))).alias("dry_seconds"),
        )
        .withColumn("pct_time_dry", F.try_divide("dry_seconds", "observed_seconds"))
    )


def compute_tank_usage(
    readings: DataFrame,
    low_threshold: float = LOW_WATER_THRESHOLD,
    full_threshold: float = 85.0,
    max_interval: timedelta = MAX_REPORTING_INTERVAL,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute water usage, refills and low-water readings per day and location.

    A jump from low to full counts as a refill rather than negative usage. Level changes across an
    outage (a gap longer than ``max_interval``) are unobserved and count as neither.
    """
    level = F.col(WATER_LEVEL)
    previous_level = F.col(f"previous_{WATER_LEVEL}")
    is_contiguous = F.col("event_ts") <= F.col("previous_event_ts") + F.lit(
        max_interval
    )
    is_refill = (previous_level < low_threshold) & (level >= full_threshold)
    usage = F.when(is_contiguous & ~is_refill, previous_level - level).otherwise(0.0)
    return (
        slice_location_histories(
            readings.where(level.isNotNull()), [WATER_LEVEL], max_rows
        )
        .with_previous("event_ts", WATER_LEVEL)
        .groupBy(start_of_day(F.col("event_ts")).alias("window_start"), "location")
        .agg(
            F.count_if(is_contiguous & is_refill).alias("refills"),
            F.sum(usage).alias("used_points"),
            F.count_if(level < low_threshold).alias("low_water_readings"),
            F.min(level).alias("min_water_level"),
        )
    )


def find_reporting_gaps(
    readings: DataFrame, max_interval: timedelta = MAX_REPORTING_INTERVAL
) -> DataFrame:
    """Find gaps longer than ``max_interval`` between a location's consecutive readings.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first and
    last timestamps are kept. The per-location sort then scales with the time range rather than
    the number of readings.
    """
    time_ranges = (
        readings.where(F.col("location").isNotNull())
        .groupBy("location", Windows.tumbling(max_interval).of())
        .agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_ts"))
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy("location").orderBy("gap_end")
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        time_ranges.select("location", previous_ts.alias("gap_start"), "gap_end")
        .where(end > start + F.lit(max_interval))
        .withColumn("gap_seconds", seconds_between(start, end).cast("double"))
    )


def stuck_runs(
    readings: DataFrame,
    measures: Sequence[str] = (SOIL_TEMP, SOIL_HUMIDITY),
    min_readings: int = 12,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find maximal runs of at least ``min_readings`` readings in which a measure is constant.

    Nulls and reporting gaps do not end a run. Runs are detected within each slice of a location's
    history and then merged across slice boundaries.
    """
    if min_readings < 2:
        raise ValueError("a run has at least two readings")
    slice_runs = _find_runs_per_slice(
        slice_location_histories(readings, measures, max_rows), measures
    )
    at_boundary = F.col("opens_slice") | F.col("closes_slice")
    # A run that touches no slice boundary is already complete, so it gets its own group.
    candidates = slice_runs.where(
        at_boundary | (F.col("readings") >= min_readings)
    ).withColumn("inner_run", F.when(~at_boundary, F.col("first_reading_id")))
    group_keys = ["location", "measure", "inner_run"]
    window = Window.partitionBy(*group_keys).orderBy("run_start", "first_reading_id")
    extends_run = F.col("opens_slice") & (
        F.col("stuck_value") == F.lag("stuck_value").over(window)
    )
    return (
        candidates.withColumn(
            "starts_run", F.when(flag(extends_run) == 0, F.col("first_reading_id"))
        )
        .withColumn(
            "first_reading_id", F.last("starts_run", ignorenulls=True).over(window)
        )
        .groupBy(*group_keys, "first_reading_id")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("readings").alias("readings"),
        )
        .where(F.col("readings") >= min_readings)
        .select(
            "measure",
            "first_reading_id",
            "location",
            "run_start",
            "run_end",
            "stuck_value",
            "readings",
        )
    )


def _find_runs_per_slice(slices: Slices, measures: Sequence[str]) -> DataFrame:
    """Find runs of equal values within each slice, keyed by their first reading id.

    All measures share a single sort, after which only the first and last reading of each run are
    kept. Single-reading runs are dropped unless they lie on a slice boundary.
    """
    measure_structs = []
    for measure in measures:
        value = F.col(measure)
        measure_structs.append(
            F.struct(
                F.lit(measure).alias("measure"),
                value.alias("value"),
                slices.nearest_in_slice(measure).alias("before"),
                slices.nearest_in_slice(measure, later=True).alias("after"),
                F.count(value).over(slices.so_far()).alias("position"),
            )
        )
    value = F.col("value")
    previous_value = F.col("before")
    next_value = F.col("after")
    is_start = ~value.eqNullSafe(previous_value)
    is_end = ~value.eqNullSafe(next_value)
    first_id = F.last(F.when(is_start, F.col("reading_id")), ignorenulls=True)
    return (
        slices.rows.withColumn("marks", F.array(*measure_structs))
        .select("location", *SLICE_COLUMNS, *slices.order, F.inline("marks"))
        .where(
            value.isNotNull()
            & ((is_start != is_end) | previous_value.isNull() | next_value.isNull())
        )
        .withColumn("first_reading_id", first_id.over(slices.so_far("measure")))
        .groupBy("location", *SLICE_COLUMNS, "measure", "first_reading_id")
        .agg(
            F.min("event_ts").alias("run_start"),
            F.max("event_ts").alias("run_end"),
            F.min(value).alias("stuck_value"),
            (F.max("position") - F.min("position") + 1).alias("readings"),
            F.bool_or(previous_value.isNull()).alias("opens_slice"),
            F.bool_or(next_value.isNull()).alias("closes_slice"),
        )
    )
