"""Operations on stored daily KPIs: latest versions, streaks and late-data corrections."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions.rules import LOWEST_GRADE, health_grade
from loamwatch.functions.times import HOUR, start_of_day
from loamwatch.operators.duplicates import latest_per_key
from loamwatch.operators.skew import join_null_safe
from loamwatch.operators.summaries import daily_kpis
from loamwatch.sources.tables import get_distinct_dates, filter_by_dates
from loamwatch.workspace import materialize

DAILY_KPI_KEY = ("window_start", "location")


def get_latest_daily_kpis(kpi_history: DataFrame) -> DataFrame:
    """Return the latest KPIs per day and location, with a health grade and ``versions`` count."""
    version_count = F.count_distinct("batch_id").alias("versions")
    latest = latest_per_key(kpi_history, DAILY_KPI_KEY, "batch_id", version_count)
    return latest.withColumn(
        "farm_health_grade", health_grade(F.col("avg_env_health_score_day"))
    )


def find_poor_grade_streaks(
    kpis: DataFrame, poor_grades: Sequence[str] = ("C", "D"), min_days: int = 2
) -> DataFrame:
    """Find each location's maximal runs of consecutive calendar days with a poor grade."""
    grade = F.col("farm_health_grade")
    day = F.col("window_start").cast("date")
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("location").orderBy("window_start")
    )
    return (
        kpis.where(grade.isin(*poor_grades))
        .withColumn("streak", F.date_sub(day, row_number))
        .groupBy("location", "streak")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("streak_days"),
            F.count_if(grade == LOWEST_GRADE).alias("grade_d_days"),
            F.min("avg_env_health_score_day").alias("worst_score"),
        )
        .where(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def is_late_arrival(allowed_lateness: timedelta = HOUR) -> Column:
    """Check whether a reading was received more than ``allowed_lateness`` after its event time."""
    return F.col("received_at") > F.col("event_ts") + F.lit(allowed_lateness)


def recompute_daily_kpis(events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Recompute KPIs from all ``events`` for the days and locations affected by ``late_events``.

    The date filter is pushed down to the scan, which skips other dates' partitions or row groups.
    """
    day = start_of_day(F.col("event_ts")).alias("window_start")
    affected_keys = materialize(
        late_events.select(day, "location").distinct(), "touched-days"
    )
    kpis = daily_kpis(
        filter_by_dates(events, get_distinct_dates(affected_keys, "window_start"))
    )
    return join_null_safe(kpis, affected_keys, DAILY_KPI_KEY, "left_semi")


def compare_daily_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each recomputed row as inserted, updated or unchanged, with its old and new grades."""
    previous_kpis = before.select(
        *DAILY_KPI_KEY,
        F.col("records_day").alias("records_before"),
        F.col("farm_health_grade").alias("grade_before"),
    )
    records_before = F.col("records_before")
    merge_action = (
        F.when(records_before.isNull(), "inserted")
        .when(records_before == F.col("records_day"), "unchanged")
        .otherwise("updated")
    )
    return join_null_safe(after, previous_kpis, DAILY_KPI_KEY, "left").select(
        *DAILY_KPI_KEY,
        merge_action.alias("merge_action"),
        F.coalesce(records_before, F.lit(0)).alias("records_before"),
        "records_day",
        "avg_env_health_score_day",
        "pct_time_dry",
        "grade_before",
        "farm_health_grade",
    )
