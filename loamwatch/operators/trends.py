"""Window-over-window trends in each location's short-term soil averages.

These operators sort aggregated windows rather than raw readings, so a location has at most one row
per slide interval regardless of its event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.functions.rules import delta_or_zero, trend_direction
from loamwatch.functions.statistics import count_flagged, mean
from loamwatch.functions.times import SLIDING_5_MINUTES, Windows, epoch_seconds
from loamwatch.operators.windows import aggregate_windows
from loamwatch.schemas import SOIL_HUMIDITY, SOIL_TEMP

# Maps each delta column to the average it is computed from.
DELTA_SOURCE_COLUMNS = {
    "delta_temp_5m": "avg_soil_temp_5m",
    "delta_humidity_5m": "avg_soil_humidity_5m",
}


def aggregate_trend_windows(
    events: DataFrame, windows: Windows = SLIDING_5_MINUTES
) -> DataFrame:
    """Compute the windowed metrics used for trends. Supports batch and streaming input."""
    statistics = {
        "avg_soil_temp_5m": mean(SOIL_TEMP),
        "avg_soil_humidity_5m": mean(SOIL_HUMIDITY),
        "anomaly_temp_count_5m": count_flagged("is_anomaly_temp"),
        "error_count_5m": count_flagged("is_sensor_error"),
    }
    return aggregate_windows(events, windows, statistics)


def with_deltas(windowed_df: DataFrame) -> DataFrame:
    """Add each average's change since the location's previous window, regardless of time gaps."""
    location_window = Window.partitionBy("location").orderBy("window_start")
    return windowed_df.withColumns(
        {
            delta_col: delta_or_zero(
                F.col(avg_col), F.lag(avg_col).over(location_window)
            )
            for delta_col, avg_col in DELTA_SOURCE_COLUMNS.items()
        }
    )


def label_trends(
    windowed_df: DataFrame, lookback: timedelta = SLIDING_5_MINUTES.length
) -> DataFrame:
    """Compute each average's delta and trend against the window exactly ``lookback`` earlier."""
    offset_seconds = -int(lookback.total_seconds())
    lookback_window = (
        Window.partitionBy("location")
        .orderBy(epoch_seconds(F.col("window_start")))
        .rangeBetween(offset_seconds, offset_seconds)
    )
    deltas = {
        delta_col: delta_or_zero(F.col(avg_col), F.first(avg_col).over(lookback_window))
        for delta_col, avg_col in DELTA_SOURCE_COLUMNS.items()
    }
    return windowed_df.withColumns(deltas).select(
        "window_start",
        "window_end",
        "location",
        "delta_temp_5m",
        trend_direction(F.col("delta_temp_5m")).alias("temp_label"),
        "delta_humidity_5m",
        trend_direction(F.col("delta_humidity_5m")).alias("humidity_label"),
    )
