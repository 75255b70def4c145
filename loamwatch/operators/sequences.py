"""Lag, lead and running aggregates that avoid sorting an entire key in one task.

A plain window would send a hot location's whole history to a single task. Instead, each key's rows
are split into consecutive slices that are sorted independently. Only one or two rows per slice are
then shuffled by key, to propagate values across slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamwatch.functions.times import TUMBLING_HOURS
from loamwatch.operators.skew import (
    MAX_GROUP_ROWS,
    get_shuffle_partitions,
    split_skewed_groups,
)
from loamwatch.workspace import materialize

SLICE_COLUMNS = ("_period", "_part")


@dataclass(frozen=True)
class Slices:
    """Sliced rows whose :data:`SLICE_COLUMNS` are non-decreasing in each key's ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window spec partitioned by slice."""
        # The period comes first because sorts compare timestamps much faster than strings.
        return Window.partitionBy(*SLICE_COLUMNS, *self.keys, *extra_keys).orderBy(
            *self.order
        )

    def so_far(self, *extra_keys: str) -> WindowSpec:
        """Return a window spec from the start of the slice through the current row."""
        return self.window(*extra_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def nearest_in_slice(self, column: str, later: bool = False) -> Column:
        """Return the previous non-null value within the slice, or the next one if ``later``."""
        return F.expr(f"{'lead' if later else 'lag'}(`{column}`) IGNORE NULLS").over(
            self.window()
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` from the key's preceding row, or null for its first row."""
        return self._with_neighbour(columns, "previous", F.lag)

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the key's following row, or null for its last row."""
        return self._with_neighbour(columns, "next", F.lead)

    def _with_neighbour(
        self, columns: Sequence[str], prefix: str, offset_fn: Callable[..., Column]
    ) -> DataFrame:
        slice_window = self.window()
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        shifted_df = self.rows.withColumns(
            {f"{prefix}_{col}": offset_fn(col).over(slice_window) for col in columns}
            | {
                "_lacks_previous": F.lag("_part").over(slice_window).isNull(),
                "_lacks_next": F.lead("_part").over(slice_window).isNull(),
            }
        )
        is_boundary = F.col(f"_lacks_{prefix}")
        boundary_df = (
            shifted_df.where(F.col("_lacks_previous") | F.col("_lacks_next"))
            .withColumns(
                {f"{prefix}_{col}": offset_fn(col).over(key_window) for col in columns}
            )
            .where(is_boundary)
        )
        combined_df = shifted_df.where(~is_boundary).unionByName(boundary_df)
        return combined_df.drop(*SLICE_COLUMNS, "_lacks_previous", "_lacks_next")

    def with_running(
        self, output_col: str, agg_fn: Callable[[Column | str], Column], column: str
    ) -> DataFrame:
        """Add a running aggregate (``F.sum``, ``F.max``) of ``column`` per key.

        The aggregate of all preceding slices is prepended to each slice as a temporary row.
        """
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(*SLICE_COLUMNS)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            self.rows.groupBy(*self.keys, *SLICE_COLUMNS)
            .agg(agg_fn(column).alias(column))
            .withColumns(
                {column: agg_fn(column).over(preceding_slices), "_carried": F.lit(True)}
            )
        )
        running_window = (
            Window.partitionBy(*self.keys, *SLICE_COLUMNS)
            .orderBy(F.asc_nulls_last("_carried"), *self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            self.rows.unionByName(carryover_df, allowMissingColumns=True)
            .withColumn(output_col, agg_fn(column).over(running_window))
            .where(F.col("_carried").isNull())
            .drop(*SLICE_COLUMNS, "_carried")
        )


def split_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
    max_rows: int = MAX_GROUP_ROWS,
) -> Slices:
    """Slice each key's rows by ``period``, which must be non-decreasing in ``order_by`` order.

    ``order_by`` must be unique within a key. Periods with more than ``max_rows`` rows are
    range-partitioned and split further, even if all of their rows share one timestamp.
    """
    regular_df, skewed_df = split_skewed_groups(
        df.withColumn("_period", period), [*keys, "_period"], max_rows
    )
    sliced_df = regular_df.withColumn("_part", F.lit(0))
    if skewed_df is not None:
        sliced_df = sliced_df.unionByName(
            _assign_range_partitions(skewed_df, [*keys, *order_by])
        )
    return Slices(sliced_df, keys, order_by)


def _assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and assign a ``_part`` id to each consecutive range.

    Spark picks range boundaries by sampling, so the result is materialized before it is used.
    Each part holds about sqrt(n) of the n rows, which bounds both the sort within a part and the
    later sort of boundary rows: a million rows per task for a key with a trillion.
    """
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *order_by)
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_part", F.monotonically_increasing_id()), "slices"
    )
    return indexed_df.withColumn(
        "_part", F.floor(F.col("_part") / math.isqrt(indexed_df.count()))
    )


def slice_location_histories(
    readings: DataFrame, measures: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> Slices:
    """Slice each location's ``measures``, ordered by event time and then by reading id.

    Readings with a null location or event time are dropped.
    """
    order_by = ["event_ts", "reading_id"]
    valid_df = readings.select("location", *order_by, *measures).where(
        F.col("location").isNotNull() & F.col("event_ts").isNotNull()
    )
    return split_into_slices(
        valid_df, ["location"], order_by, TUMBLING_HOURS.start_of(), max_rows
    )
