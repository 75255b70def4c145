"""Summary statistics for readings from logger files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import NORMAL_LABEL, plausibility_label
from loamwatch.schemas import AIR_HUMIDITY, AIR_TEMP, SOIL_HUMIDITY, SOIL_TEMP

_SUMMARY_MEASURES = {
    "soil_temp": SOIL_TEMP,
    "air_temp": AIR_TEMP,
    "soil_humidity": SOIL_HUMIDITY,
    "air_humidity": AIR_HUMIDITY,
}


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute reading and anomaly counts and each measure's mean and range per raw logger date."""
    measure_aggs = [
        agg_func(measure).alias(f"{agg_name}_{name}")
        for name, measure in _SUMMARY_MEASURES.items()
        for agg_name, agg_func in (("avg", F.avg), ("min", F.min), ("max", F.max))
    ]
    return (
        readings.withColumn("anomaly_flag", plausibility_label())
        .groupBy("date_text")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("anomaly_flag") != NORMAL_LABEL).alias("anomalies"),
            *measure_aggs,
        )
    )


def summarize_load(readings: DataFrame, source_column: str = "file_path") -> DataFrame:
    """Compute the reading count, time range, mean soil temperature and error count per source."""
    return readings.groupBy(source_column).agg(
        F.count("*").alias("readings"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.avg(SOIL_TEMP).alias("avg_soil_temp"),
        F.count_if("is_error").alias("error_count"),
    )
