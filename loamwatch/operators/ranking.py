"""Location rankings by temperature anomaly rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions.statistics import count_flagged, records
from loamwatch.functions.times import Windows
from loamwatch.operators.windows import aggregate_windows

DEFAULT_TOP_N = 5


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a ``rank`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``top_n`` rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= top_n)


def compute_anomaly_rates(
    events: DataFrame, windows: Windows, suffix: str
) -> DataFrame:
    """Compute the temperature anomaly rate per window and location.

    ``suffix`` is appended to the metric column names.
    """
    anomaly_col = f"anomaly_temp_count_{suffix}"
    total_col = f"records_{suffix}"
    statistics = {anomaly_col: count_flagged("is_anomaly_temp"), total_col: records()}
    return with_anomaly_rate(aggregate_windows(events, windows, statistics), suffix)


def with_anomaly_rate(counts_df: DataFrame, suffix: str) -> DataFrame:
    """Derive the :func:`compute_anomaly_rates` output from per-window anomaly and record counts."""
    anomalies = F.col(f"anomaly_temp_count_{suffix}")
    total = F.col(f"records_{suffix}")
    rate = (anomalies / total).alias(f"anomaly_rate_{suffix}")
    return counts_df.select(
        "window_start", "window_end", "location", anomalies, total, rate
    )


def anomaly_rate_sort_order(suffix: str) -> list[Column]:
    """Return sort expressions for descending anomaly rate, breaking ties by location."""
    return [F.desc(f"anomaly_rate_{suffix}"), F.asc_nulls_last("location")]


def rank_anomaly_rates(
    rates: DataFrame, suffix: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` locations per window from the :func:`compute_anomaly_rates` output."""
    window_cols = ["window_start", "window_end"]
    ranked_df = get_top_n_per_group(
        rates, ["window_start"], anomaly_rate_sort_order(suffix), top_n
    )
    return ranked_df.select(*window_cols, "rank", *rates.drop(*window_cols).columns)
