"""Time arithmetic and event-time windows that do not depend on the session time zone.

Timestamps are stored as ``TIMESTAMP_NTZ`` in UTC. Watermarks require a time-zone-aware
``TIMESTAMP`` (an instant), so streams convert their event time on input and back on output.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    whole_seconds, remainder = divmod(to_micros(duration), MICROS_PER_SECOND)
    return (
        f"{to_micros(duration)} microseconds"
        if remainder
        else f"{whole_seconds} seconds"
    )


def saturating_subtract(time: datetime, duration: timedelta) -> datetime:
    """Subtract ``duration`` from ``time``, clamping the result at ``datetime.min``."""
    return max(time, datetime.min + duration) - duration


def floor_time(time: datetime, step: timedelta) -> datetime:
    """Round ``time`` down to a multiple of ``step`` since the Unix epoch."""
    return saturating_subtract(time, (time - datetime(1970, 1, 1)) % step)


def time_literal(time: date | None) -> Column:
    """Convert a Python date or datetime to a ``TIMESTAMP_NTZ`` literal.

    Passing it directly to ``F.lit`` would interpret it in the system time zone.
    """
    return F.lit(None if time is None else time.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in seconds, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return F.floor(seconds_between(_epoch(), time)).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_instant(time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a time-zone-aware ``TIMESTAMP``."""
    return F.timestamp_seconds(seconds_between(_epoch(), time))


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return from_epoch_micros(F.unix_micros(instant))


def start_of_day(time: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return time.cast("date").cast("timestamp_ntz")


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned event-time windows with a fixed ``length`` and ``slide`` interval."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if self.slide <= timedelta(0) or self.slide.microseconds:
            raise ValueError("the slide must be a positive number of whole seconds")
        if self.length < self.slide or self.length % self.slide:
            raise ValueError("the length must be a multiple of the slide")

    @classmethod
    def tumbling(cls, length: timedelta) -> "Windows":
        """Create non-overlapping windows of the given length."""
        return cls(length, length)

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    @property
    def panes(self) -> "Windows":
        """The tumbling windows, one slide long, that make up these windows."""
        return Windows.tumbling(self.slide)

    def of(self, time: Column | str = "event_ts") -> Column:
        """Return the ``(start, end)`` of each window containing ``time``.

        Rows with a null timestamp are dropped.
        """
        return F.window(
            time, to_interval_string(self.length), to_interval_string(self.slide)
        )

    def start_of(self, time: Column | str = "event_ts") -> Column:
        """Return the start of each window from :meth:`of`."""
        return self.of(time)["start"]


SLIDING_5_MINUTES = Windows(5 * MINUTE, MINUTE)
SLIDING_HOURS = Windows(HOUR, 5 * MINUTE)
SLIDING_DAYS = Windows(DAY, HOUR)
TUMBLING_5_MINUTES = Windows.tumbling(5 * MINUTE)
TUMBLING_15_MINUTES = Windows.tumbling(15 * MINUTE)
TUMBLING_HOURS = Windows.tumbling(HOUR)
TUMBLING_DAYS = Windows.tumbling(DAY)
# These weeks start on Thursday because they are aligned to the Unix epoch.
TUMBLING_WEEKS = Windows.tumbling(7 * DAY)
