"""Parse data logger CSV and JSON files from a directory or from a table of file contents.

Loggers write the same 14-column CSV header whether the rows have 14 or 16 fields, so each line's
schema is determined by its field count, never by the header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loamwatch.functions.parsing import (
    parse_json_boolean,
    parse_json_array,
    extract_json_fields,
    parse_json_string,
    evaluate_once,
    parse_boolean,
    parse_date,
    parse_number,
    parse_time,
)
from loamwatch.schemas import (
    BOOLEAN,
    DOUBLE,
    READING_COLUMNS,
    TEXT,
    WIRE_SCHEMA,
    column_name,
    fields,
)
from loamwatch.workspace import materialize

CORRUPT_TEXT_COLUMN = "broken_text"

# Column in which the CSV parser stores lines whose field count does not match the schema.
_CORRUPT_RECORD_COLUMN = "misfit_line"
_CSV_DIALECT = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NEWER_FIELDS = ("daytime", "is_error")
_FULL_CSV_SCHEMA = StructType(fields(TEXT, *WIRE_SCHEMA.names, _CORRUPT_RECORD_COLUMN))
_LEGACY_CSV_SCHEMA = StructType(
    [field for field in _FULL_CSV_SCHEMA if field.name not in _NEWER_FIELDS]
)

_LINE_END_PATTERN = r"\r?\n"
# Matches one quoted or unquoted field and its leading comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


@dataclass(frozen=True)
class ParseResult:
    """Parsed rows, each holding a typed reading or a corrupt line or file in ``broken_text``."""

    rows: DataFrame

    @property
    def readings(self) -> DataFrame:
        """The successfully parsed readings, with their source metadata columns."""
        return self.rows.where(F.col(CORRUPT_TEXT_COLUMN).isNull()).drop(
            CORRUPT_TEXT_COLUMN
        )

    @property
    def broken(self) -> DataFrame:
        """The raw text of corrupt lines or files, with their source metadata columns."""
        return self.rows.where(F.col(CORRUPT_TEXT_COLUMN).isNotNull()).drop(
            *READING_COLUMNS
        )

    def quarantine(self, path: str) -> DataFrame:
        """Append corrupt records to the Parquet directory ``path`` and return the valid readings.

        The result is materialized so that the files are parsed only once.
        """
        materialized = ParseResult(materialize(self.rows, "parsed"))
        materialized.broken.write.mode("append").parquet(path)
        return materialized.readings


def parse_csv_contents(files_df: DataFrame) -> ParseResult:
    """Parse the CSV files in the ``content`` column, copying the other columns to every line."""
    metadata_columns = files_df.drop("content").columns
    records_df = (
        _explode_lines(files_df)
        .where((F.col("line_number") > 0) & (F.trim("line") != ""))
        .select(
            *metadata_columns, F.inline(F.array(_from_csv("line", _FULL_CSV_SCHEMA)))
        )
    )
    return _parse_csv_readings(records_df, metadata_columns)


def read_csv_folder(
    spark: SparkSession, folder: str, streaming: bool = False, names: str = "*.csv"
) -> ParseResult:
    """Recursively parse the files matching the glob ``names``, adding ``file_path`` to each row.

    If ``streaming`` is true, the results are streaming DataFrames that pick up new files.
    """
    reader = spark.readStream if streaming else spark.read
    records_df = (
        reader.schema(_FULL_CSV_SCHEMA)
        .options(
            header=True, recursiveFileLookup=True, pathGlobFilter=names, **_CSV_DIALECT
        )
        .csv(folder)
    )
    # Prevent column pruning: the reader can only check the field count if it parses every column.
    unpruned = F.inline(F.array(F.struct(*_FULL_CSV_SCHEMA.names)))
    return _parse_csv_readings(
        records_df.select("_metadata.file_path", unpruned), ["file_path"]
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("content", _LINE_END_PATTERN)).alias(
        "line_number", "line"
    )
    return files_df.select(*files_df.drop("content").columns, lines)


def _from_csv(line_column: str, schema: StructType) -> Column:
    return F.from_csv(line_column, schema.toDDL(), _CSV_DIALECT)


def _parse_csv_readings(
    records_df: DataFrame, metadata_columns: list[str]
) -> ParseResult:
    """Fall back to the legacy schema for lines that fail the full schema, then cast the values."""
    reparsed_df = records_df.withColumn(
        "short", evaluate_once(_from_csv(_CORRUPT_RECORD_COLUMN, _LEGACY_CSV_SCHEMA))
    )
    legacy_record = F.col("short")

    def parse_field(field: StructField) -> Column:
        fallback = None if field.name in _NEWER_FIELDS else legacy_record[field.name]
        text = F.when(legacy_record.isNull(), F.col(field.name)).otherwise(fallback)
        convert = {TEXT: _null_if_empty, BOOLEAN: parse_boolean, DOUBLE: parse_number}[
            field.dataType
        ]
        return convert(text).alias(column_name(field.name))

    return ParseResult(
        reparsed_df.select(
            *metadata_columns,
            *map(parse_field, WIRE_SCHEMA),
            legacy_record[_CORRUPT_RECORD_COLUMN].alias(CORRUPT_TEXT_COLUMN),
        )
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


# In order of precedence: a value's inferred type is the first one whose parser succeeds.
_TYPE_PARSERS = {
    "double": parse_number,
    "boolean": parse_boolean,
    "timestamp": parse_time,
    "date": parse_date,
    "string": _null_if_empty,
}


def infer_csv_types(files_df: DataFrame) -> DataFrame:
    """Infer the type that matches all non-empty values for each file and header position.

    Misaligned lines are deliberately not repaired: a column inferred as ``string`` exposes them.
    """
    metadata_columns = files_df.drop("content").columns
    header = F.regexp_replace(F.substring_index("content", "\n", 1), r"\r\z", "")
    raw_value = F.get("values", F.col("index"))
    value = F.when(F.col("line_number") > 0, _null_if_empty(_unquote(raw_value)))
    type_matches = [
        F.when(parse(F.col("value")).isNotNull(), type_index)
        for type_index, parse in enumerate(_TYPE_PARSERS.values())
    ]
    common_type = F.when(
        F.min("kind") == F.max("kind"), F.get(F.lit(list(_TYPE_PARSERS)), F.min("kind"))
    )
    return (
        _explode_lines(
            files_df.where(header != "").withColumn("names", _split_csv_fields(header))
        )
        .where(F.col("line") != "")
        .withColumn("values", _split_csv_fields(F.col("line")))
        .select(
            *metadata_columns,
            "line_number",
            "values",
            F.posexplode("names").alias("index", "name"),
        )
        .withColumn("value", value)
        .withColumn("kind", F.coalesce(*type_matches))
        .groupBy(*metadata_columns, "index", "name")
        .agg(common_type.alias("common_type"), F.count("kind").alias("value_count"))
        .select(
            *metadata_columns,
            (F.col("index") + 1).alias("column_position"),
            _unquote(F.col("name")).alias("column_name"),
            F.coalesce("common_type", F.lit("string")).alias("inferred_type"),
            "value_count",
        )
    )


def _split_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def _unquote(raw_value: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(raw_value, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(raw_value.startswith('"'), unquoted).otherwise(raw_value)


def parse_json_contents(files_df: DataFrame) -> ParseResult:
    """Parse the files in the ``content`` column, each containing one JSON array of readings.

    A file that is not a fully valid array is marked corrupt and yields no readings. Unlike in
    messages, measures may be quoted.
    """
    metadata_columns = files_df.drop("content").columns
    elements = F.col("elements")
    reading = extract_json_fields(F.col("element"), WIRE_SCHEMA.names)

    def parse_field(field: StructField) -> Column:
        raw_value = F.col("reading")[field.name]
        if field.dataType == DOUBLE:
            parsed_value = parse_number(
                F.coalesce(parse_json_string(raw_value), raw_value)
            )
        else:
            parsed_value = (
                _null_if_empty(parse_json_string(raw_value))
                if field.dataType == TEXT
                else parse_json_boolean(raw_value)
            )
        return parsed_value.alias(column_name(field.name))

    return ParseResult(
        files_df.withColumn(
            "elements", evaluate_once(parse_json_array(F.col("content")))
        )
        .select(
            *metadata_columns,
            elements,
            F.when(elements.isNull(), F.col("content")).alias(CORRUPT_TEXT_COLUMN),
        )
        .select(
            *metadata_columns,
            CORRUPT_TEXT_COLUMN,
            F.explode_outer(elements).alias("element"),
        )
        .select(
            *metadata_columns,
            CORRUPT_TEXT_COLUMN,
            evaluate_once(reading).alias("reading"),
        )
        .where(F.col("reading").isNotNull() | F.col(CORRUPT_TEXT_COLUMN).isNotNull())
        .select(*metadata_columns, *map(parse_field, WIRE_SCHEMA), CORRUPT_TEXT_COLUMN)
    )


def read_json_folder(spark: SparkSession, folder: str) -> ParseResult:
    """Recursively parse the ``.json`` files in ``folder``, adding ``file_path`` to each row."""
    return parse_json_contents(read_file_contents(spark, folder, "json"))


def read_file_contents(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively read each file with ``extension`` as a row of ``file_path`` and ``content``."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    files_df = reader.text(folder, wholetext=True)
    return files_df.select("_metadata.file_path", F.col("value").alias("content"))
