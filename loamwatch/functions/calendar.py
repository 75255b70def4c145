"""Season and day period expressions. All return null for a null timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each season spans three months, with winter starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")

# Start hour of each period. Night wraps past midnight until morning starts.
PERIOD_START_HOURS = {"morning": 5, "afternoon": 12, "evening": 18, "night": 22}

# First and last daytime hours, inclusive.
SUNRISE_HOUR, SUNSET_HOUR = 6, 18


def season_index(ts: Column) -> Column:
    """Return the index of the timestamp's season in :data:`SEASONS`."""
    return F.floor(F.month(ts) % 12 / 3).cast("int")


def period_index(ts: Column) -> Column:
    """Return the index of the timestamp's day period in :data:`PERIOD_START_HOURS`."""
    starts = PERIOD_START_HOURS.values()
    index_by_hour = [
        (sum(start <= hour for start in starts) - 1) % len(starts) for hour in range(24)
    ]
    return F.get(F.lit(index_by_hour), F.hour(ts))


def season(ts: Column) -> Column:
    """Return the season name for a timestamp."""
    return F.get(F.lit(list(SEASONS)), season_index(ts))


def day_period(ts: Column) -> Column:
    """Return the day period name for a timestamp."""
    return F.get(F.lit(list(PERIOD_START_HOURS)), period_index(ts))


def is_daytime(ts: Column) -> Column:
    """Return whether a timestamp falls within daytime hours."""
    return F.hour(ts).between(SUNRISE_HOUR, SUNSET_HOUR)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Derive a reading's five calendar columns from its event time."""
    return {
        "date_text": ts.cast("date").cast("string"),
        # Slice the string form, because date_format would convert through the session time zone.
        "time_text": F.substring(F.substring_index(ts.cast("string"), " ", -1), 1, 8),
        "season": season(ts),
        "day_period": day_period(ts),
        "daytime": is_daytime(ts),
    }
