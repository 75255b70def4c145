"""Utilities for managing intermediate files on cluster-wide shared storage."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Directories created by `materialize` within the innermost `working_files` block.
_materialized_paths: ContextVar[list[str] | None] = ContextVar(
    "materialized", default=None
)

# Spark contexts whose executors have already received this package.
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loamwatch-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/loamwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the DataFrame.
    """
    spark = df.sparkSession
    path = new_folder(spark, prefix)
    df.write.parquet(path)
    if (tracked_paths := _materialized_paths.get()) is not None:
        tracked_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_files(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created within this block.

    Any results that depend on them must be written before the block exits.
    """
    tracked_paths: list[str] = []
    token = _materialized_paths.set(tracked_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that it need not be installed on them.

    If the package was submitted as an archive, Spark has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{new_folder(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def get_output_codec(spark: SparkSession) -> str:
    """Return the compression codec for topic directories and date-partitioned tables.

    Uses the session's codec if set, otherwise Zstandard. Spark's default, Snappy, has no entropy
    coding, so it compresses the digits of JSON numbers poorly.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a model's coefficients, to a single file."""
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to a new file, so readers never see a partial write."""
    write_text(spark, temp_path := f"{path}.{uuid.uuid4().hex}", text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has been written by someone else")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, which support any storage Spark can access."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
