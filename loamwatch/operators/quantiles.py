"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.operators.sequences import split_into_slices
from loamwatch.operators.skew import MAX_GROUP_ROWS, join_null_safe
from loamwatch.workspace import materialize


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the named quantiles of ``column`` per group, with linear interpolation.

    Results match ``percentile``, which holds all of a group's distinct values in one task's memory.
    To avoid that, this builds a histogram, ranks the values with a sliced cumulative sum and
    selects only the values at the required ranks.
    """
    value_counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_copies"))
    )
    histogram = materialize(value_counts, "histogram")
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    slices = split_into_slices(histogram, keys, [column], F.lit(0), max_rows)
    ranked_df = slices.with_running("_at_most", F.sum, "_copies")
    quantile_exprs = [
        _interpolate(column, q).alias(name) for name, q in quantiles.items()
    ]
    return (
        join_null_safe(ranked_df, group_sizes, keys).groupBy(*keys).agg(*quantile_exprs)
    )


def _interpolate(column: str, quantile: float) -> Column:
    position = (F.col("_size") - 1) * quantile
    lower = F.min(F.when(F.col("_at_most") > F.floor(position), F.col(column)))
    upper = F.min(F.when(F.col("_at_most") > F.ceil(position), F.col(column)))
    return lower + (upper - lower) * F.first(position - F.floor(position))
