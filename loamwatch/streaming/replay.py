"""Replay an archive through a streaming query in its original arrival order."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamwatch.sources.streams import ParquetSource
from loamwatch.streaming.runner import run_together
from loamwatch.workspace import find, new_folder


def split_by_arrival_week(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per calendar week (starting Monday) of ``received_at``, oldest first.

    The input is scanned once and written out partitioned by week.
    """
    spark = df.sparkSession
    arrival_date = F.col("received_at").cast("date")
    with_week_df = df.withColumn(
        "monday", F.date_sub(arrival_date, F.weekday(arrival_date))
    )
    with_week_df.write.partitionBy("monday").parquet(
        staging_dir := new_folder(spark, "weeks")
    )
    for partition_path in sorted(find(spark, f"{staging_dir}/monday=*")):
        yield spark.read.schema(df.schema).parquet(partition_path)


def replay_by_week(
    df: DataFrame, inbox: ParquetSource, start_query: Callable[[], StreamingQuery]
) -> None:
    """Append one week at a time to ``inbox``, resuming the query from its checkpoint for each."""
    for week_df in split_by_arrival_week(df):
        inbox.deliver(week_df)
        run_together([start_query])
