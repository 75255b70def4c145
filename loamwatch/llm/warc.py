"""Spark data source for reading and appending WARC (Web ARChive) files.

The reader packs files into partitions by size. It evaluates pushed-down predicates on each record's
headers first, so payloads that are not needed are neither decompressed nor decoded.
"""

import base64
import hashlib
import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loamwatch.llm.arrays import split_by_weight
from loamwatch.llm.warc_records import (
    decode_message,
    encode_record,
    encode_response,
    read_records,
)
from loamwatch.workspace import qualify_path, distribute_package

# Maps column names to WARC headers. These columns support predicate pushdown.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
BLOCK_COLUMNS = ("http_status", "http_content_type", "payload")
SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"content_length": pa.int64(), "headers": pa.map_(pa.string(), pa.string())}
    | dict(zip(BLOCK_COLUMNS, (pa.int32(), pa.string(), pa.binary())))
    | {"file": pa.string()}
)

_HTTP_CONTENT_TYPE = "application/http"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_FILE_BYTES = 2**27

_COMPARISONS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = SCHEMA.names,
    where: Column | str | None = None,
    partition_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    ``headers`` holds all record headers, keyed by lowercase name. ``payload`` is the decoded body
    for HTTP messages and the whole content block otherwise. Spark does not prune columns for Python
    data sources, so pass ``columns`` explicitly: blocks are only read for ``BLOCK_COLUMNS``.

    Predicates in ``where`` on ``HEADER_COLUMNS`` are pushed down. Downstream filters are not,
    because Spark 4.1 caches the filters last pushed into a Python data source and would apply them
    to every other query on the same DataFrame.
    """
    register_warc(spark)
    read_columns = dict.fromkeys([*columns, *(() if where is None else HEADER_COLUMNS)])
    schema = from_arrow_schema(pa.schema([SCHEMA.field(name) for name in read_columns]))
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.read.options(
        partitionBytes=partition_bytes, minPartitions=parallelism
    )
    df = reader.load(qualify_path(spark, path), "warc", schema)
    if where is not None:
        df = df.where(where)
    # Pushdown barrier: always true, but nondeterministic, so Spark cannot push filters past it.
    return df.where(F.spark_partition_id() >= 0).select(*columns)


def write_warc(
    records: DataFrame,
    path: str,
    gzip_level: int | None = 4,
    file_bytes: int = _FILE_BYTES,
) -> None:
    """Append rows to a directory as WARC files of roughly ``file_bytes`` each.

    Accepts the columns of :func:`read_warc`, any of which may be missing or null. The default is a
    response with status 200, an empty payload, a new ID and the current time. Revisit records have
    no content block. Files become visible only once the whole write succeeds; output from failed
    attempts is never committed.
    """
    spark = records.sparkSession
    register_warc(spark)
    options = {"fileBytes": file_bytes} | (
        {} if gzip_level is None else {"gzipLevel": gzip_level}
    )
    output_df = records.select(
        *(name for name in SCHEMA.names if name in records.columns)
    )
    output_df.write.save(qualify_path(spark, path), "warc", "append", **options)


def register_warc(spark: SparkSession) -> None:
    """Register the WARC data source and enable filter pushdown.

    Also makes ``spark`` the calling thread's active session, where Spark looks up Python sources.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    distribute_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(source.DataSource):
    """Python data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", _FILE_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(
            self.options["path"], schema.names, partition_bytes, min_partitions
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        gzip_level = self.options.get("gzipLevel")
        file_bytes = int(self.options.get("fileBytes", _FILE_BYTES))
        return WarcWriter(
            self.options["path"], gzip_level and int(gzip_level), file_bytes
        )


class WarcReader(source.DataSourceReader):
    """Reads the selected columns of records that match the pushed-down filters."""

    def __init__(
        self,
        path: str,
        columns: Sequence[str],
        partition_bytes: int,
        min_partitions: int = 1,
    ):
        self._path = path
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._schema = pa.schema([SCHEMA.field(name) for name in columns])
        self._needs_blocks = any(name in BLOCK_COLUMNS for name in columns)
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[source.InputPartition]:
        filesystem, path = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        files.sort(key=lambda file: file.path)
        # Like Spark's built-in sources, add a file open cost to spread small files over partitions.
        costs = np.array(
            [file.size + self._partition_bytes // 32 for file in files], np.int64
        )
        max_split_bytes = min(
            self._partition_bytes, costs.sum() // self._min_partitions + 1
        )
        splits = split_by_weight(costs, max_split_bytes) or [slice(0)]
        return [
            source.InputPartition([file.path for file in files[split]])
            for split in splits
        ]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            if (size := size + 512 + len(row.get("payload", b""))) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                _evaluate_predicate(predicate, headers) for predicate in self._filters
            )

        def should_read_block(headers: dict[str, str]) -> bool:
            return self._needs_blocks and matches_filters(headers)

        columns = [name for name in self._schema.names if name in HEADER_COLUMNS]
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), 2**18
        ) as file:
            try:
                for headers, block in read_records(file, should_read_block):
                    if block is not None or matches_filters(headers):
                        row = {
                            name: _get_header_value(headers, name) for name in columns
                        }
                        yield row | _decode_block(headers, block) | {
                            "headers": headers,
                            "file": path,
                        }
            except ValueError as error:
                raise ValueError(f"{path} is no valid WARC file: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt and renames them on commit."""

    def __init__(self, path: str, gzip_level: int | None, file_bytes: int):
        self._path = path
        self._gzip_level = gzip_level
        self._file_bytes = file_bytes
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encoded(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in records:
            names.append(
                uuid.uuid4().hex + (".warc" if self._gzip_level is None else ".warc.gz")
            )
            with filesystem.open_output_stream(
                _staging_path(output_dir, names[-1]), None, 2**20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    if (
                        bytes_written := bytes_written + file.write(record)
                    ) >= self._file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages if message for name in message.names):
            filesystem.move(_staging_path(output_dir, name), f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(_staging_path(output_dir, name))

    def _encoded(self, row: dict) -> bytes:
        record_type = row.get("record_type") or "response"
        block = row.get("payload") or b""
        headers = {"WARC-Type": record_type, "WARC-Date": self._now}
        headers |= {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column)
        }
        if "WARC-Record-ID" not in headers:
            headers["WARC-Record-ID"] = f"<{uuid.uuid4().urn}>"
        if record_type == "revisit":
            headers["WARC-Profile"], block = _IDENTICAL_PAYLOAD_PROFILE, b""
        elif record_type == "response":
            if "WARC-Payload-Digest" not in headers:
                digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
                headers["WARC-Payload-Digest"] = f"sha1:{digest}"
            headers["Content-Type"] = f"{_HTTP_CONTENT_TYPE}; msgtype=response"
            status = row.get("http_status") or 200
            block = encode_response(status, row.get("http_content_type"), block)
        headers.pop("Content-Length", None)
        reserved_headers = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in reserved_headers:
                headers[name] = value
        return encode_record(headers, block, self._gzip_level)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _staging_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/.{name}.open"


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def _decode_block(headers: dict[str, str], block: bytes | None) -> dict:
    if block is None:
        return {}
    if headers.get("content-type", "").startswith(_HTTP_CONTENT_TYPE):
        return dict(zip(BLOCK_COLUMNS, decode_message(block)))
    return {"payload": block}


def _is_header_predicate(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_predicate(predicate.child)
    supported = (
        *_COMPARISONS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
        source.In,
    )
    return isinstance(predicate, supported) and predicate.attribute[0] in HEADER_COLUMNS


def _evaluate_predicate(
    predicate: source.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, treating missing headers as null."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, predicate.attribute[0])
    if compare := _COMPARISONS.get(type(predicate)):
        return None if value is None else compare(value, predicate.value)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, source.In):
        found = value is not None and value in predicate.value
        return found or (None if value is None or None in predicate.value else False)
    return (value is None) == isinstance(predicate, source.IsNull)
