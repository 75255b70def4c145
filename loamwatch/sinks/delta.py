"""Lake and warehouse tables in the Delta format. Needs the Delta Lake connector in the session."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from loamwatch.schemas import DATE_PARTITION_COLUMN
from loamwatch.sinks.base import BatchLoad, Output
from loamwatch.sinks.parquet import DatedFolder, ParquetStore
from loamwatch.sources.tables import get_distinct_dates
from loamwatch.workspace import cached, exists, create_empty_df

_UPSERT_CLAUSE = "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
_DELETE_CLAUSE = "WHEN MATCHED THEN DELETE"


class DeltaStore(ParquetStore):
    """A directory of Delta tables. Outputs written by a streaming file sink remain Parquet."""

    def table(self, output: Output) -> "DeltaTable":
        """Return the table named after ``output``. It is created on first write."""
        return DeltaTable(self.spark, f"{self.path}/{output.name}", output)


class DeltaTable(DatedFolder):
    """An output stored as a Delta table. Each write is a single transaction."""

    def read_dated(self) -> DataFrame:
        """Read the latest table version, including the date partition column."""
        if not self._exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.format("delta").load(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._writer(rows).mode("overwrite").save(self.path)

    def merge(self, rows: DataFrame, load: BatchLoad | None = None) -> None:
        """Upsert into a revised or rebuilt output; otherwise append, idempotently per ``load``."""
        if (self.output.revised or self.output.rebuilt) and self._exists():
            self._merge(rows, _UPSERT_CLAUSE)
            return
        txn_options = (
            {}
            if load is None
            else {"txnAppId": load.query_id, "txnVersion": load.number}
        )
        self._writer(rows).options(**txn_options).mode("append").save(self.path)

    def correct(self, rows: DataFrame, obsolete_rows: DataFrame | None = None) -> None:
        """Delete the keys in ``obsolete_rows``, then upsert ``rows``."""
        if obsolete_rows is not None and self._exists():
            self._merge(obsolete_rows, _DELETE_CLAUSE)
        self.merge(rows)

    def merge_statement(
        self, dates: Collection[date], when_clauses: str = _UPSERT_CLAUSE
    ) -> str:
        """Build a MERGE from the ``{rows}`` placeholder, using ``dates`` for partition pruning."""
        conditions = [f"stored.{key} <=> changed.{key}" for key in self.output.key]
        if self.output.dated_by:
            date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
            conditions.insert(0, f"stored.{DATE_PARTITION_COLUMN} IN ({date_literals})")
        target_and_source = f"delta.`{self.path}` stored USING {{rows}} changed"
        return f"MERGE INTO {target_and_source} ON {' AND '.join(conditions)} {when_clauses}"

    def _merge(self, rows: DataFrame, when_clauses: str) -> None:
        with cached(rows):
            source_df = self._as_stored(rows)
            dates = (
                get_distinct_dates(source_df, DATE_PARTITION_COLUMN)
                if self.output.dated_by
                else ()
            )
            rows.sparkSession.sql(
                self.merge_statement(dates, when_clauses), rows=source_df
            )

    def _exists(self) -> bool:
        return exists(self.spark, f"{self.path}/_delta_log")

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return self.arrange(rows) if self.output.dated_by else self.output.conform(rows)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = self._as_stored(rows).write.format("delta")
        return (
            writer.partitionBy(DATE_PARTITION_COLUMN)
            if self.output.dated_by
            else writer
        )
