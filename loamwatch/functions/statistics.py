"""Aggregates that can be computed in one step, or from the partial results of disjoint panes."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Statistic(NamedTuple):
    """An aggregate computed from rows (``direct``) or from per-pane ``partials`` (``merge``)."""

    direct: Column
    partials: tuple[Column, ...]
    merge: Callable[..., Column]


def two_phase_aggregates(
    statistics: Mapping[str, Statistic],
) -> tuple[list[Column], list[Column]]:
    """Build the per-pane partial aggregates and final merge aggregates for the named statistics."""
    partial_aggs, merge_aggs = [], []
    for name, statistic in statistics.items():
        aliases = [f"_{name}_{index}" for index in range(len(statistic.partials))]
        partial_aggs += [
            partial.alias(alias) for partial, alias in zip(statistic.partials, aliases)
        ]
        merge_aggs.append(statistic.merge(*map(F.col, aliases)).alias(name))
    return partial_aggs, merge_aggs


def _single_partial_statistic(
    aggregate: Column, merge: Callable[[Column], Column]
) -> Statistic:
    return Statistic(aggregate, (aggregate,), merge)


def records() -> Statistic:
    """Count all rows."""
    return _single_partial_statistic(F.count("*"), F.sum)


def count_flagged(flag_column: str) -> Statistic:
    """Count the rows where a 0/1 flag is set."""
    return _single_partial_statistic(F.sum(flag_column), F.sum)


def least(column: str) -> Statistic:
    """Compute the minimum value."""
    return _single_partial_statistic(F.min(column), F.min)


def greatest(column: str) -> Statistic:
    """Compute the maximum value."""
    return _single_partial_statistic(F.max(column), F.max)


def mean(column: str) -> Statistic:
    """Compute the mean of the non-null values."""
    return Statistic(
        F.avg(column),
        (F.sum(column), F.count(column)),
        lambda total, count: F.try_divide(F.sum(total), F.sum(count)),
    )


def deviation(column: str) -> Statistic:
    """Compute the sample standard deviation, or null for fewer than two non-null values."""

    def merge(total: Column, count: Column, variance: Column) -> Column:
        return F.sqrt(F.abs(_merge_covariance(total, total, count, variance)))

    partials = (F.sum(column), F.count(column), F.var_pop(column))
    return Statistic(F.stddev_samp(column), partials, merge)


def covariance(column: str, other: str) -> Statistic:
    """Compute the sample covariance of two columns, which must not contain nulls."""
    partials = (F.sum(column), F.sum(other), F.count("*"), F.covar_pop(column, other))
    return Statistic(F.covar_samp(column, other), partials, _merge_covariance)


def _merge_covariance(
    total: Column, other_total: Column, count: Column, pane_cov: Column
) -> Column:
    """Combine within-pane and between-pane co-moments into a sample covariance.

    The between-pane term uses covariances, which Spark accumulates around running means. Raw sums
    of squares would suffer catastrophic cancellation on a nearly constant signal.
    """
    n = F.sum(count)
    overall_mean = F.try_divide(F.sum(total), n)
    other_mean = F.try_divide(other_total, count)
    within = F.sum(count * pane_cov)
    between = F.count(total) * (
        F.covar_pop(total, other_mean) - overall_mean * F.covar_pop(count, other_mean)
    )
    return F.when(n > 1, (within + between) / (n - 1))


def z_score(
    value: Column, center: Column, scale: Column, has_variance: Column
) -> Column:
    """Return ``(value - center) / scale`` if the group ``has_variance``, otherwise 0.

    The separate flag is needed because rounding can give identical values a tiny non-zero ``scale``.
    """
    return F.when(has_variance, F.try_divide(value - center, scale)).otherwise(0.0)


def iqr_bounds(
    q1: Column, q3: Column, multiplier: float = 1.5
) -> tuple[Column, Column]:
    """Return the outlier bounds ``q1 - multiplier * IQR`` and ``q3 + multiplier * IQR``."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin
