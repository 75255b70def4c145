"""Agronomic rules and thresholds for evaluating a single reading."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamwatch.schemas import AIR_TEMP, PH, SALINITY, SOIL_HUMIDITY, SOIL_TEMP

# Computed values are rounded to this many decimals before threshold comparisons, so floating-point
# summation order never affects a grade, label or rank.
COMPARISON_DECIMALS = 6


class Range(NamedTuple):
    """A closed interval. Range checks return null for null values."""

    low: float = -math.inf
    high: float = math.inf

    def holds(self, value: Column) -> Column:
        """Return whether the value is within the bounds, inclusive."""
        return value.between(self.low, self.high)

    def excludes(self, value: Column) -> Column:
        """Return whether the value is strictly outside the bounds."""
        return (value < self.low) | (value > self.high)

    def clamp(self, value: Column) -> Column:
        """Clamp the value to the bounds, preserving nulls."""
        low, high = self
        return F.when(value < low, low).when(value > high, high).otherwise(value)


@dataclass(frozen=True)
class Rules:
    """Thresholds and weights for cleaning, flagging and scoring readings."""

    # Valid ranges for a working probe.
    possible_soil_temp: Range = Range(-10.0, 60.0)
    possible_ph: Range = Range(0.0, 14.0)

    # Plant stress thresholds.
    hot_above: float = 40.0
    frozen_below: float = -20.0
    dry_below: float = 30.0
    saturated_above: float = 100.0
    optimal_ph: Range = Range(6.0, 8.0)
    moderate_salinity_from: float = 2.0
    high_salinity_from: float = 4.0

    # Health score penalties per pH unit from neutral, per dS/m of salinity, and for dry soil.
    ph_weight: float = 12.0
    salinity_weight: float = 6.0
    dry_penalty: float = 12.0


DEFAULT_RULES = Rules()

MAX_HEALTH_SCORE = 100.0
NEUTRAL_PH = 7.0

# Minimum average health score for each grade.
GRADE_THRESHOLDS = {"A": 80.0, "B": 60.0, "C": 40.0}
LOWEST_GRADE = "D"

# Plausible ranges of raw measures, in evaluation order.
PLAUSIBILITY_CHECKS = (
    ("temp_anomaly", SOIL_TEMP, Range(0.0, 60.0)),
    ("air_anomaly", AIR_TEMP, Range(-10.0, 50.0)),
    ("ph_anomaly", PH, Range(3.0, 9.0)),
    ("humidity_anomaly", SOIL_HUMIDITY, Range(10.0, 90.0)),
)
NORMAL_LABEL = "normal"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_dry(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether soil humidity is below the dry threshold."""
    return F.col(SOIL_HUMIDITY) < rules.dry_below


def is_overheating(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the soil or air temperature exceeds the heat threshold."""
    return (F.col(SOIL_TEMP) > rules.hot_above) | (F.col(AIR_TEMP) > rules.hot_above)


def ph_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Classify pH as Normal, Acidic or Alkaline, or Unknown if it is null."""
    ph = F.col(PH)
    return (
        F.when(rules.optimal_ph.holds(ph), "Normal")
        .when(ph < rules.optimal_ph.low, "Acidic")
        .when(ph > rules.optimal_ph.high, "Alkaline")
        .otherwise("Unknown")
    )


def salinity_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Classify salinity as Low, Moderate or High. Null is treated as High."""
    salinity = F.col(SALINITY)
    return (
        F.when(salinity < rules.moderate_salinity_from, "Low")
        .when(salinity < rules.high_salinity_from, "Moderate")
        .otherwise("High")
    )


def health_penalties(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the unweighted health penalties, keyed by their weight's name in :class:`Rules`."""
    return {
        "ph_weight": F.abs(F.col(PH) - NEUTRAL_PH),
        "salinity_weight": F.col(SALINITY),
        "dry_penalty": flag(is_dry(rules)).cast("double"),
    }


def health_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Subtract the weighted penalties from the maximum health score.

    The result is not clamped, and is null if pH or salinity is null.
    """
    score = F.lit(MAX_HEALTH_SCORE)
    for weight_name, penalty in health_penalties(rules).items():
        score -= penalty * getattr(rules, weight_name)
    return score


def round_for_comparison(value: Column) -> Column:
    """Round a computed value to remove floating-point noise."""
    return F.round(value, COMPARISON_DECIMALS)


def health_grade(score: Column) -> Column:
    """Return the highest grade whose threshold the score meets. Null gets the lowest grade."""
    grades = [
        F.when(score >= threshold, grade)
        for grade, threshold in GRADE_THRESHOLDS.items()
    ]
    return F.coalesce(*grades, F.lit(LOWEST_GRADE))


def plausibility_label() -> Column:
    """Return the label of the first plausibility check a raw reading fails, or ``normal``."""
    failure_labels = [
        F.when(valid_range.excludes(F.col(measure)), label)
        for label, measure, valid_range in PLAUSIBILITY_CHECKS
    ]
    return F.coalesce(*failure_labels, F.lit(NORMAL_LABEL))


def delta_or_zero(current: Column, previous: Column) -> Column:
    """Return ``current - previous``, or 0 if either is null."""
    return F.coalesce(current - previous, F.lit(0.0))


def trend_direction(delta: Column, tolerance: float = 0.01) -> Column:
    """Classify a delta as ``up`` or ``down``, or ``flat`` if it is within the tolerance.

    The comparison uses the same precision as :func:`round_for_comparison`.
    """
    # Smallest value that rounds above the tolerance. Rounding every row would be much slower.
    threshold = round(
        tolerance + 0.5 * 10**-COMPARISON_DECIMALS, COMPARISON_DECIMALS + 1
    )
    return (
        F.when(delta >= threshold, "up")
        .when(delta <= -threshold, "down")
        .otherwise("flat")
    )
