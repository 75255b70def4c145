"""Lake and warehouse tables in Parquet format, with idempotent batch writes."""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamwatch.operators.skew import (
    REPARTITION_DATE_COLUMN,
    join_null_safe,
    upsert_rows,
)
from loamwatch.schemas import DATE, DATE_PARTITION_COLUMN, fields
from loamwatch.sinks.base import BatchLoad, Output, Table
from loamwatch.sinks.loads import Loads, date_folder, get_load_partitions, is_rewritten
from loamwatch.sources.tables import get_distinct_dates, filter_by_dates
from loamwatch.workspace import (
    cached,
    exists,
    find,
    materialize,
    create_empty_df,
    get_output_codec,
    read_text,
    write_text,
)

# Load ID for rows written by a full table overwrite.
_INITIAL = "initial"


@dataclass(frozen=True)
class ParquetStore:
    """A directory of Parquet tables, with one subdirectory per table."""

    spark: SparkSession
    path: str

    def table(self, output: Output) -> Table:
        """Return a snapshot, upsert or append-only table, based on the output definition."""
        if output.dated_by is None:
            table_cls = SnapshotTable
        else:
            table_cls = UpsertTable if output.revised else AppendOnlyTable
        return table_cls(self.spark, f"{self.path}/{output.name}", output)

    def folder(self, output: Output) -> "DatedFolder":
        """Return the dataset for an output written by a streaming file sink."""
        return DatedFolder(self.spark, f"{self.path}/{output.name}", output)


@dataclass(frozen=True)
class DatedFolder:
    """A Parquet dataset partitioned by date."""

    spark: SparkSession
    path: str
    output: Output

    @property
    def schema(self) -> StructType:
        """The output schema plus the date partition column."""
        return StructType(self.output.columns + fields(DATE, DATE_PARTITION_COLUMN))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the stored rows, optionally filtered to ``dates``."""
        df = self.read_dated()
        return (df if dates is None else filter_by_dates(df, dates)).drop(
            DATE_PARTITION_COLUMN
        )

    def read_dated(self) -> DataFrame:
        """Read all rows with the date partition column; filtering on it prunes partitions."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows``, add the date partition column and rebalance on it for writing.

        Small partitions are coalesced into one task and large ones are split. The rebalance is
        skipped if the input is already repartitioned by date.
        """
        partition_date = F.col(self.output.dated_by).cast("date")
        df = self.output.conform(rows).withColumn(DATE_PARTITION_COLUMN, partition_date)
        return (
            df
            if REPARTITION_DATE_COLUMN in rows.columns
            else df.hint("rebalance", DATE_PARTITION_COLUMN)
        )


def _write(
    rows: DataFrame, path: str, partition_columns: list[str], keep_others: bool
) -> None:
    mode = "dynamic" if keep_others else "static"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_columns).parquet(
        path, compression=get_output_codec(rows.sparkSession)
    )


class AppendOnlyTable(DatedFolder):
    """A table for rarely updated rows, partitioned by date and load. Replays overwrite their load.

    Compactions and corrections rewrite whole date partitions out of place; see :class:`Loads`.
    """

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the stored rows. If ``dates`` is given, list and scan only those partitions."""
        if dates is None:
            return super().read()
        return self._rows_of(Loads.of(self.spark, self.path, dates)).drop(
            DATE_PARTITION_COLUMN
        )

    def read_dated(self) -> DataFrame:
        """Read all rows with the date partition column; filtering on it prunes partitions."""
        if is_rewritten(self.spark, self.path):
            return self._rows_of(Loads.of(self.spark, self.path))
        return super().read_dated()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write_load(rows, _INITIAL, keep_others=False)

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Append ``rows`` under ``load``, or under a generated load ID if none is given.

        Keys are looked up only in partitions written by a rebuild, to replace the backfilled rows.
        """
        load_id = str(load or uuid.uuid4())
        key = self.output.key
        if not (
            rebuilt_partitions := self.output.rebuilt
            and get_load_partitions(self.spark, self.path, _INITIAL)
        ):
            self._write_load(rows, load_id, keep_others=True)
            return
        with cached(rows):
            source_df = self.output.conform(rows)
            dates = get_distinct_dates(source_df, self.output.dated_by)
            target_df = self.read(
                [day for day in dates if date_folder(day) in rebuilt_partitions]
            )
            matched_df = materialize(
                join_null_safe(source_df, target_df, key, "left_semi"), "known"
            )
            self.correct(matched_df)
            self._write_load(
                join_null_safe(source_df, matched_df, key, "left_anti"),
                load_id,
                keep_others=True,
            )

    def correct(self, rows: DataFrame, obsolete_rows: DataFrame | None = None) -> None:
        """Atomically delete the keys in ``obsolete_rows`` and upsert ``rows``."""
        source_df = self.output.conform(rows)
        deletes_df = (
            source_df
            if obsolete_rows is None
            else source_df.union(self.output.conform(obsolete_rows))
        )
        if dates := get_distinct_dates(deletes_df, self.output.dated_by):
            loads = Loads.of(self.spark, self.path, dates)
            unchanged_df = join_null_safe(
                self._rows_of(loads), deletes_df, self.output.key, "left_anti"
            )
            corrected_df = self.arrange(
                unchanged_df.drop(DATE_PARTITION_COLUMN).union(source_df)
            )
            writer = corrected_df.write.option(
                "compression", get_output_codec(self.spark)
            )
            writer.partitionBy(DATE_PARTITION_COLUMN).parquet(
                rewrite_path := loads.new_folder()
            )
            loads.publish(rewrite_path, dates)

    def _rows_of(self, loads: Loads) -> DataFrame:
        if not loads.appended:
            return create_empty_df(self.spark, self.schema)
        return loads.read(self.schema).select(*self.schema.names)

    def _write_load(self, rows: DataFrame, load_id: str, keep_others: bool) -> None:
        load_df = self.arrange(rows).withColumn("load", F.lit(load_id))
        _write(load_df, self.path, [DATE_PARTITION_COLUMN, "load"], keep_others)


class UpsertTable(DatedFolder):
    """A table with one row per key. A merge rewrites only the affected date partitions.

    Overwriting a partition is not atomic, so an interrupted write could lose unchanged rows.
    Merged partitions are therefore staged next to the table first, and a state file records
    whether they still need to be copied in.
    """

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._finish_merge()
        _write(
            self.arrange(rows), self.path, [DATE_PARTITION_COLUMN], keep_others=False
        )

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Upsert ``rows`` by key."""
        self._finish_merge()
        if not exists(self.spark, self.path):
            self.replace(rows)
            return
        with cached(rows):
            source_df = self.output.conform(rows)
            target_df = self.read(get_distinct_dates(source_df, self.output.dated_by))
            merged_df = self.arrange(upsert_rows(target_df, source_df, self.output.key))
            _write(
                merged_df, self._stage.path, [DATE_PARTITION_COLUMN], keep_others=False
            )
        write_text(self.spark, self._note, "staged")
        self._finish_merge()

    @property
    def _stage(self) -> DatedFolder:
        return DatedFolder(self.spark, f"{self.path}.merge/rows", self.output)

    @property
    def _note(self) -> str:
        return f"{self.path}.merge/state"

    def _finish_merge(self) -> None:
        if (
            exists(self.spark, self._note)
            and read_text(self.spark, self._note) == "staged"
        ):
            _write(
                self._stage.read_dated(),
                self.path,
                [DATE_PARTITION_COLUMN],
                keep_others=True,
            )
            write_text(self.spark, self._note, "done")


@dataclass(frozen=True)
class SnapshotStore:
    """Stores the two latest versions of a dataset in alternating directories (double buffering).

    A new version never overwrites its predecessor, so it can be derived from it, and readers and
    retries after a crash always see a complete version.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest complete version, below ``before`` if given; empty if there is none."""
        version, slot = self._newest(before)
        if version < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(slot))

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as ``version``, which defaults to the next version number."""
        previous_version, slot = self._newest(before=version)
        new_version = previous_version + 1 if version is None else version
        slot_path = self._slot(1 - slot)
        rows.write.mode("overwrite").parquet(slot_path)
        write_text(self.spark, f"{slot_path}/_version_{new_version}", "")

    def _slot(self, slot: int) -> str:
        return f"{self.path}/slot_{slot}"

    def _newest(self, before: int | None) -> tuple[int, int]:
        """Return the latest ``(version, slot)``, below ``before`` if given; ``(-1, 1)`` if none."""
        candidates = [(-1, 1)]
        for marker in find(self.spark, f"{self.path}/slot_[01]/_version_*"):
            slot, version = map(
                int, re.search(r"slot_(\d)/_version_(\d+)$", marker).groups()
            )
            if before is None or version < before:
                candidates.append((version, slot))
        return max(candidates)


class SnapshotTable:
    """An unpartitioned table with one row per location. Each write creates a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, output: Output) -> None:
        self._output = output
        self._versions = SnapshotStore(spark, path, output.schema)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._versions.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` without affecting concurrent readers."""
        self._versions.write(self._output.conform(rows))

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Upsert ``rows`` by key."""
        self.replace(
            upsert_rows(self.read(), self._output.conform(rows), self._output.key)
        )
