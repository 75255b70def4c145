"""Deployment configuration: source, sinks, checkpoints and rules."""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.functions.rules import DEFAULT_RULES, Rules
from loamwatch.functions.times import HOUR
from loamwatch.models.scoring import AnomalyModel, hot_dry_rule
from loamwatch.operators.enrichment import clean, enrich
from loamwatch.operators.windows import with_watermark
from loamwatch.schemas import READING_COLUMNS
from loamwatch.sinks.base import Store
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.sinks.topics import Broker, FolderBroker
from loamwatch.sources.messages import OBSERVED_COLUMNS, filter_valid_readings, decode
from loamwatch.sources.streams import StreamSource
from loamwatch.streaming.runner import QueryRunner

CONSOLE_ROWS = 20


@dataclass(frozen=True)
class Deployment:
    """Runtime configuration shared by the streaming queries.

    ``lateness`` is the watermark delay: how far a message may lag the latest event and still be
    counted. A device whose clock runs far ahead would therefore make all other devices late. If
    ``clock_lead`` is set, readings whose event time exceeds their arrival time by more than that
    are excluded from windows. Applications write them to ``early_readings``, and ``backfill`` and
    ``recover`` merge them in. With ``cleaning`` disabled, even impossible values pass through.

    With ``decode_once``, an application first decodes the source to Parquet files alongside its
    checkpoints and passes them to its queries as the ``decoded`` stream. This suits backlogs and
    scheduled runs, but file listings would keep growing for a query that runs for months. Changing
    this setting requires new checkpoints.
    """

    spark: SparkSession
    source: StreamSource
    broker: Broker
    lake: ParquetStore
    warehouse: Store
    runner: QueryRunner
    lateness: timedelta = HOUR
    clock_lead: timedelta | None = None
    rules: Rules = DEFAULT_RULES
    model: AnomalyModel = hot_dry_rule
    cleaning: bool = True
    console_rows: int = CONSOLE_ROWS
    decode_once: bool = False
    decoded: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, source: StreamSource, base_dir: str
    ) -> "Deployment":
        """Create a deployment with all sinks under ``base_dir`` and no external services."""
        return cls(
            spark,
            source,
            broker=FolderBroker(spark, f"{base_dir}/topics"),
            lake=ParquetStore(spark, f"{base_dir}/lake"),
            warehouse=ParquetStore(spark, f"{base_dir}/warehouse"),
            runner=QueryRunner(f"{base_dir}/checkpoints"),
            decode_once=True,
        )

    def messages(self, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
        """Return the stream of all messages, with ``columns`` decoded where possible."""
        return decode(self.source.read(self.spark), columns)

    def is_early(self) -> Column:
        """Return whether event time exceeds arrival time by more than ``clock_lead``."""
        if self.clock_lead is None:
            return F.lit(False)
        return F.col("event_ts") > F.col("received_at") + F.lit(self.clock_lead)

    def timed(self, columns: tuple[str, ...] = OBSERVED_COLUMNS) -> DataFrame:
        """Return the stream of raw readings eligible for windowing, with timestamps as stored."""
        valid_df = (
            filter_valid_readings(self.messages(columns))
            if self.decoded is None
            else self.decoded
        )
        eligible_df = valid_df.where(~self.is_early())
        return eligible_df.select("message_id", "received_at", "event_ts", *columns)

    def readings(self, columns: tuple[str, ...] = OBSERVED_COLUMNS) -> DataFrame:
        """Return the :meth:`timed` stream with a watermark."""
        return with_watermark(self.timed(columns), self.lateness)

    def prepare(self, readings: DataFrame) -> DataFrame:
        """Clean (if enabled) and enrich raw readings into events using this deployment's rules."""
        return enrich(
            clean(readings, self.rules) if self.cleaning else readings, self.rules
        )

    def events(self) -> DataFrame:
        """Return the watermarked stream of events."""
        return self.prepare(self.readings())
