"""Check row-level and window rules at their boundaries against hand-computed values."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loamwatch.functions.alerts import triggered_alert_codes
from loamwatch.functions.calendar import calendar_columns
from loamwatch.functions.rules import (
    Rules,
    trend_direction,
    health_grade,
    plausibility_label,
)
from loamwatch.functions.times import MINUTE, Windows
from loamwatch.operators.enrichment import clean, clean_and_enrich
from loamwatch.operators.summaries import (
    compute_hourly_summary,
    compute_short_term_summary,
    compute_weekly_kpis,
)
from loamwatch.schemas import PH, SOIL_TEMP
from tests.builders import archive, at, reading, values


def evaluate_rule(spark, column: str, **measure: list) -> list:
    """Enrich one reading per value of the given measure and return `column` for each."""
    ((measure_name, measure_values),) = measure.items()
    events = clean_and_enrich(
        archive(
            spark, [reading(0, **{measure_name: value}) for value in measure_values]
        )
    )
    return values(events, column, by="reading_id")


def test_clean_keeps_boundary_values_and_flags_out_of_range_values(spark):
    rows = [
        reading(0, temp=60, ph=0),
        reading(0, temp=60.01),
        reading(0, temp=None, ph=25.5),
    ]
    cleaned = clean(archive(spark, rows))
    flag_columns = ["temp_out_of_range", "ph_out_of_range"]
    assert values(cleaned, SOIL_TEMP, PH, *flag_columns, by="reading_id") == [
        (60, 0, 0, 0),
        (None, 7, 1, 0),
        (None, None, 0, 1),
    ]
    assert values(clean(cleaned), "was_out_of_range") == [0, 0, 0]


def test_ph_and_salinity_status_thresholds(spark):
    ph_statuses = evaluate_rule(spark, "ph_status", ph=[5.99, 6, 8, 8.01, None, 25.5])
    assert ph_statuses == [
        "Acidic",
        "Normal",
        "Normal",
        "Alkaline",
        "Unknown",
        "Unknown",
    ]
    salinity_statuses = evaluate_rule(spark, "salinity_status", salt=[1.99, 2, 4, None])
    assert salinity_statuses == ["Low", "Moderate", "High", "High"]


def test_out_of_range_temperature_is_not_flagged_as_overheating(spark):
    assert evaluate_rule(
        spark, "possible_overheating", temp=[40, 40.01, 60, 61, None]
    ) == [0, 1, 1, 0, 0]


def test_health_score_is_not_clamped_and_requires_ph_and_salinity(spark):
    assert evaluate_rule(spark, "env_health_score", hum=[30, 29.9, None]) == [
        94,
        82,
        94,
    ]
    assert evaluate_rule(spark, "env_health_score", ph=[5.5, 8.5, None]) == [
        76,
        76,
        None,
    ]
    assert evaluate_rule(spark, "env_health_score", salt=[20, None]) == [-20, None]


def test_rules_are_configurable(spark):
    events = clean_and_enrich(
        archive(spark, [reading(0, hum=50)]), Rules(dry_below=55, dry_penalty=30)
    )
    assert values(events, "needs_watering", "env_health_score") == [(1, 64)]


def test_plausibility_label_uses_first_failed_check(spark):
    rows = [
        reading(0, temp=-1, air=99),
        reading(0, air=99, ph=1),
        reading(0, hum=90, temp=None),
    ]
    labelled = archive(spark, rows).withColumn("label", plausibility_label())
    assert values(labelled, "label", by="reading_id") == [
        "temp_anomaly",
        "air_anomaly",
        "normal",
    ]


def test_alerts_are_ordered_and_thresholds_are_exclusive(spark):
    rows = [
        reading(0, temp=35, water=20, ph=7.5),
        reading(0, ph=7.51, temp=35.1, hum=None),
    ]
    alerts = archive(spark, rows).withColumn("codes", triggered_alert_codes())
    assert values(alerts, "codes", by="reading_id") == [
        [],
        ["soil_temp_high", "ph_out_of_range"],
    ]


def test_health_grade_and_trend_direction_thresholds(spark):
    grades = [
        health_grade(F.lit(score)) for score in (80.0, 79.9, 60.0, 40.0, 39.9, None)
    ]
    directions = [
        trend_direction(F.lit(change))
        for change in (20.01 - 20.0, 0.010001, -0.01, -0.02)
    ]
    assert list(spark.range(1).select(*grades).first()) == list("ABBCDD")
    assert list(spark.range(1).select(*directions).first()) == [
        "flat",
        "up",
        "flat",
        "down",
    ]


def test_day_period_boundaries(spark):
    readings = archive(
        spark, [reading(hours * 60) for hours in (4.99, 5, 12, 18.99, 19, 22)]
    )
    calendar_df = readings.withColumns(calendar_columns(F.col("event_ts")))
    assert values(calendar_df, "time_text", "day_period", "daytime") == [
        ("04:59:24", "night", False),
        ("05:00:00", "morning", False),
        ("12:00:00", "afternoon", True),
        ("18:59:24", "evening", True),
        ("19:00:00", "evening", False),
        ("22:00:00", "night", False),
    ]


def test_window_includes_start_and_excludes_end(spark):
    windows = compute_short_term_summary(
        clean_and_enrich(archive(spark, [reading(10), reading(None)]))
    )
    assert values(windows, "window_start") == [at(minute) for minute in range(6, 11)]


def test_weekly_windows_start_on_thursday(spark):
    weekly_kpis = compute_weekly_kpis(clean_and_enrich(archive(spark, [reading(0)])))
    assert values(weekly_kpis, "window_start") == [datetime(2025, 8, 14)]


@pytest.mark.parametrize("slide", [2 * MINUTE, 10 * MINUTE, timedelta(0)])
def test_window_duration_must_be_multiple_of_slide(slide):
    with pytest.raises(ValueError):
        Windows(5 * MINUTE, slide)


def test_stddev_is_numerically_stable_when_merging_panes(spark):
    rows = [reading(minute, temp=50 + minute % 2 * 2e-7) for minute in range(0, 60, 5)]
    hourly_summary = compute_hourly_summary(
        clean_and_enrich(archive(spark, rows))
    ).where("records_1h = 12")
    assert values(hourly_summary, "std_soil_temp_1h") == [
        pytest.approx(1e-7 * (12 / 11) ** 0.5, rel=1e-6)
    ]
