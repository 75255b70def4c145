"""Sigma clipping: compute the mean and standard deviation after iteratively removing outliers."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.operators.outliers import Z_LIMIT
from loamwatch.operators.skew import MAX_GROUP_ROWS, join_null_safe, split_skewed_groups
from loamwatch.workspace import materialize

_BASELINE_COLUMN_TYPES = {
    "rounds": "int",
    "kept": "bigint",
    "removed": "bigint",
    "baseline_mean": "double",
    "baseline_std": "double",
}


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    z_limit: float = Z_LIMIT,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the sigma-clipped baseline of ``column`` per group, with iteration and value counts.

    Each iteration removes values more than ``z_limit`` sample standard deviations from the mean of
    the remaining values. Only a histogram of distinct values is shuffled, which is small for
    low-precision measures. Groups with up to ``max_rows`` distinct values are clipped in a single
    task. Larger groups run one distributed aggregation per iteration.
    """
    if z_limit < 1:
        raise ValueError("a limit below one deviation could remove every value")
    values = df.select(*keys, F.col(column).alias("value")).where(
        F.col("value").isNotNull()
    )
    histogram = values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    small, large = split_skewed_groups(
        materialize(histogram, "histogram"), keys, max_rows
    )
    baselines = _clip_in_memory(small, keys, z_limit)
    if large is None:
        return baselines
    large_group_values = join_null_safe(
        values, large.select(*keys).distinct(), keys, "left_semi"
    )
    return baselines.unionByName(_clip_iteratively(large_group_values, keys, z_limit))


def _clip_in_memory(
    histogram: DataFrame, keys: Sequence[str], z_limit: float
) -> DataFrame:
    def clip_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        total_count = counts.sum()
        for iteration in count():
            inlier_count = counts.sum()
            mean = values @ counts / inlier_count
            deviations = np.abs(values - mean)
            std = (
                np.sqrt(deviations**2 @ counts / (inlier_count - 1))
                if inlier_count > 1
                else None
            )
            if values.min() == values.max() or deviations.max() <= z_limit * std:
                return iteration, inlier_count, total_count - inlier_count, mean, std
            is_inlier = deviations <= z_limit * std
            values = values[is_inlier]
            counts = counts[is_inlier]

    @F.pandas_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _BASELINE_COLUMN_TYPES.items()
        )
    )
    def compute_baseline(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip_group, values, counts), columns=list(_BASELINE_COLUMN_TYPES)
        )

    return (
        histogram.groupBy(*keys)
        .agg(F.collect_list(F.struct("value", "copies")).alias("group"))
        .select(
            *keys, compute_baseline("group.value", "group.copies").alias("baseline")
        )
        .select(*keys, "baseline.*")
    )


def _clip_iteratively(
    values: DataFrame, keys: Sequence[str], z_limit: float
) -> DataFrame:
    """Tighten each group's clipping bounds until no outliers remain.

    The values are materialized once. Each iteration reads them and writes one row per group that
    has not yet converged.
    """
    values = materialize(values, "clipping-values")
    value = F.col("value")
    max_deviation = F.stddev_samp(value) * z_limit
    low = F.avg(value) - max_deviation
    high = F.avg(value) + max_deviation
    has_outlier = (F.min(value) < F.max(value)) & (
        (F.min(value) < low) | (F.max(value) > high)
    )

    converged = []
    remaining = values.withColumn("size", F.lit(None).cast("bigint"))
    while True:
        aggregated = remaining.groupBy(*keys).agg(
            F.coalesce(F.first("size"), F.count("*")).alias("size"),
            F.count("*").alias("kept"),
            F.avg(value).alias("baseline_mean"),
            F.stddev_samp(value).alias("baseline_std"),
            F.greatest(low, F.min(value)).alias("low"),
            F.least(high, F.max(value)).alias("high"),
            has_outlier.alias("has_outlier"),
        )
        group_stats = materialize(aggregated, "clipping-pass")
        count_columns = {
            "rounds": F.lit(len(converged)),
            "removed": F.col("size") - F.col("kept"),
        }
        converged.append(
            group_stats.where(~F.col("has_outlier")).withColumns(count_columns)
        )
        unconverged = group_stats.where("has_outlier").select(
            *keys, "size", "low", "high"
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged).select(
                *keys, *_BASELINE_COLUMN_TYPES
            )
        remaining = join_null_safe(values, unconverged, keys).where(
            value.between(F.col("low"), F.col("high"))
        )
