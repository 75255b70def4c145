"""Helpers for running vectorised Python functions on bounded-size chunks in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.llm.arrays import split_by_weight
from loamwatch.operators.skew import repartition_by_keys
from loamwatch.workspace import distribute_package

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 2**19


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model. The caller is responsible for bounding its size."""
    return SparkSession.active().sparkContext.broadcast(model)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of a string, binary or list array, each of total length near ``chunk_size``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return split_by_weight(length_fn(values).fill_null(0).to_numpy() + 16, chunk_size)


def map_column(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a column in chunks using an Arrow UDF. Other columns stay in the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[chunk]) for chunk in chunk_slices(batch, chunk_size))

    distribute_package(SparkSession.active())
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply :func:`map_column` to the sanitized ``text`` column."""
    return map_column(sanitize_utf8(), func, return_type, chunk_size)


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences, which occur in crawled data, with U+FFFD."""
    return F.make_valid_utf8(column).alias(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the non-null integer ``key``.

    Unlike ``applyInArrow``, the call overhead is per batch rather than per group. The caller is
    responsible for bounding group sizes.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield from func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            elif buffer and buffer[-1][key][0].as_py() != keys[0]:
                yield from func(pa.concat_batches(buffer))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from func(pa.concat_batches(buffer))

    return map_batches(
        repartition_by_keys(df, key).sortWithinPartitions(key), apply, schema
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a struct so :func:`map_column` can return multiple fields."""
    return pa.record_batch(fields).to_struct_array()
