"""Data quality metrics for malformed, duplicate and late messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import DEFAULT_RULES, Rules
from loamwatch.functions.times import HOUR, MINUTE, Windows, seconds_between
from loamwatch.operators.enrichment import clean
from loamwatch.operators.locations import join_sites_skew_aware
from loamwatch.operators.sequences import split_into_slices
from loamwatch.operators.skew import MAX_GROUP_ROWS
from loamwatch.schemas import MEASURES


def compute_message_quality(
    decoded: DataFrame, register: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count unusable messages, and quality issues in usable ones, per arrival date.

    A day's ``resent`` count is its usable messages minus the payloads first seen that day. Grouping
    sets on day and payload digest let each message be decoded once and avoid shuffling payloads.
    """
    is_usable = F.col("reason").isNull()
    issues = {
        "incomplete": F.col("lacks_measure"),
        "out_of_range": F.col("was_out_of_range") == 1,
        "unmatched": F.col("location_id").isNull(),
        "sensor_errors": F.col("is_error"),
    }
    checks = {"messages": F.lit(True), "unusable": ~is_usable}
    checks |= {name: is_usable & condition for name, condition in issues.items()}
    is_incomplete = F.greatest(*[F.col(measure).isNull() for measure in MEASURES])
    digest = F.when(is_usable, F.unhex(F.sha2("payload", 256)))
    cleaned = clean(
        decoded.withColumns({"lacks_measure": is_incomplete, "digest": digest}), rules
    )
    check_results = join_sites_skew_aware(cleaned, register, "message_id").select(
        F.col("received_at").cast("date").alias("day"),
        "digest",
        *[check.alias(name) for name, check in checks.items()],
    )
    grouped_counts = check_results.groupingSets(
        [["day"], ["digest"]], "day", "digest"
    ).agg(
        F.min("day").alias("received_date"),
        *[F.count_if(name).alias(name) for name in checks],
    )
    daily_counts = {
        name: F.sum(F.when(F.col("day").isNotNull(), F.col(name))) for name in checks
    }
    resent = daily_counts["messages"] - daily_counts["unusable"] - F.count("digest")
    return (
        grouped_counts.groupBy("received_date")
        .agg(
            resent.alias("resent"),
            *[count.alias(name) for name, count in daily_counts.items()],
        )
        .select("received_date", "messages", "unusable", "resent", *issues)
    )


def compute_delivery_delays(
    readings: DataFrame,
    allowed_lateness: timedelta = HOUR,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute delivery delays and late reading counts per arrival date and location.

    A reading is late, and could be dropped by a watermark, if its event time is more than
    ``allowed_lateness`` behind that of a reading that arrived strictly earlier. Simultaneous
    arrivals are ordered by event time, so they cannot make each other late.
    """
    order_by = ["received_at", "event_ts", "reading_id"]
    received_at = F.col("received_at")
    event_ts = F.col("event_ts")
    valid_readings = readings.where(event_ts.isNotNull()).select(*order_by, "location")
    arrival_minute = Windows.tumbling(MINUTE).start_of(received_at)
    late_count = F.count_if(event_ts + F.lit(allowed_lateness) < F.col("newest_so_far"))
    return (
        split_into_slices(valid_readings, [], order_by, arrival_minute, max_rows)
        .with_running("newest_so_far", F.max, "event_ts")
        .groupBy(received_at.cast("date").alias("received_date"), "location")
        .agg(
            F.count("*").alias("readings"),
            late_count.alias("late_readings"),
            (late_count / F.count("*")).alias("late_share"),
            F.max(seconds_between(event_ts, received_at))
            .cast("double")
            .alias("max_delay_seconds"),
            F.count_if(event_ts > received_at).alias("ahead_readings"),
        )
    )
