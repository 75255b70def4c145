"""CSV and JSON exports of the archive, for tools that do not read Parquet."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamwatch.functions.parsing import round_half_even
from loamwatch.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    ISO_TIME_FORMAT,
    MEASURES,
    WIRE_DECIMAL_PLACES,
    TEXT,
    TIME,
    fields,
)

EXPORT_SCHEMA = StructType(
    fields(BIGINT, "reading_id")
    + fields(TIME, "event_ts")
    + fields(BOOLEAN, "is_error")
    + fields(DOUBLE, *MEASURES)
    + fields(TEXT, "location")
)

_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": ISO_TIME_FORMAT}
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """Exports readings as CSV files with a header row, under ``<folder>/readings_csv``."""

    spark: SparkSession
    folder: str
    decimals: int = WIRE_DECIMAL_PLACES
    readings_per_file: int = 1_000_000

    @property
    def path(self) -> str:
        """The export directory."""
        return f"{self.folder}/readings_csv"

    def write(self, readings: DataFrame) -> None:
        """Overwrite the export, applying decimal half-even rounding to the measures."""
        measures = {
            measure: round_half_even(F.col(measure), self.decimals)
            for measure in MEASURES
        }
        df = readings.select(*EXPORT_SCHEMA.names).withColumns(measures)
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", self.readings_per_file
        )
        writer.options(**_CSV_DIALECT, **_ISO_TIMESTAMP_OPTIONS).csv(self.path)

    def read(self) -> DataFrame:
        """Read the exported readings. CSV does not distinguish an empty location from null."""
        reader = self.spark.read.schema(EXPORT_SCHEMA).options(**_CSV_DIALECT)
        return reader.csv(self.path, multiLine=True, mode="FAILFAST")


@dataclass(frozen=True)
class JsonExport:
    """Exports readings as one JSON array per file, under ``<folder>/readings_json``."""

    spark: SparkSession
    folder: str
    readings_per_file: int = 100_000

    @property
    def path(self) -> str:
        """The export directory."""
        return f"{self.folder}/readings_json"

    def write(self, readings: DataFrame) -> None:
        """Overwrite the export.

        Each scan task streams its readings line by line and closes its own final array, which
        avoids a shuffle and never buffers a whole array in memory.
        """
        records_per_file = self.readings_per_file

        def wrap_in_json_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            record_count = 0
            for batch in batches:
                records = batch["line"].drop_null()
                line_index = (record_count + np.arange(len(records))) % records_per_file
                prefixes = pc.if_else(line_index == 0, "[", ",")
                suffixes = pc.if_else(line_index == records_per_file - 1, "]", "")
                lines = pc.binary_join_element_wise(prefixes, records, suffixes, "")
                yield pa.record_batch({"line": lines})
                record_count += len(records)
            if record_count % records_per_file or not record_count:
                yield pa.record_batch({"line": ["]" if record_count else "[]"]})

        json_df = readings.select(
            F.to_json(F.struct(*EXPORT_SCHEMA.names), _ISO_TIMESTAMP_OPTIONS)
        )
        # Force at least one task: Spark writes a file even for zero partitions, and that file
        # must also contain a JSON array.
        dummy_df = self.spark.sql("SELECT string(NULL)")
        lines_df = (
            json_df.union(dummy_df)
            .toDF("line")
            .mapInArrow(wrap_in_json_arrays, "line string")
        )
        writer = lines_df.write.mode("overwrite").option(
            "maxRecordsPerFile", self.readings_per_file
        )
        writer.text(self.path)

    def read(self) -> DataFrame:
        """Read the exported readings."""
        reader = self.spark.read.schema(EXPORT_SCHEMA)
        return reader.json(self.path, multiLine=True, mode="FAILFAST")
