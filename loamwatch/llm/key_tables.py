"""Lookup tables of any size for 63-bit keys extracted from text, such as words or byte n-grams.

Counts are pre-aggregated within each task before the shuffle. Lookups split a table in two: a
bounded number of the most frequent keys is broadcast, which also avoids skew from hot keys, and
only occurrences of the remaining keys go through a shuffle join. Texts are never shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import KeyIndex, Ragged, run_starts, tally
from loamwatch.llm.frames import temp_column_name
from loamwatch.llm.tasks import (
    map_batches,
    map_texts,
    chunk_slices,
    broadcast_model,
    to_struct_array,
    sanitize_utf8,
)
from loamwatch.workspace import materialize

KeyExtractor = Callable[[pa.Array], Ragged]

# Limits on the keys broadcast per table, and on the keys buffered per task while counting.
MAX_BROADCAST_KEYS = 2**19
_HELD_KEYS = 2**20


class KeyTable(NamedTuple):
    """A key extractor and a materialized table of ``key``, ``uses`` and double value columns."""

    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("key", "uses")]


def count_keys(
    texts: DataFrame, flag_col: str, extract_keys: KeyExtractor
) -> DataFrame:
    """Count occurrences of each ``key`` in all rows (``uses``) and in flagged rows (``marked``)."""

    def iter_packed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield large arrays of keys, each key with its row's flag appended as the lowest bit."""
        buffer, size = [], 0
        for batch in batches:
            flags = batch[1].fill_null(False).to_numpy(zero_copy_only=False)
            for chunk in chunk_slices(batch[0]):
                keys = extract_keys(batch[0][chunk])
                buffer.append(keys.values << 1 | np.repeat(flags[chunk], keys.lengths))
                if (size := size + len(keys.values)) >= 2 * _HELD_KEYS:
                    yield np.concatenate(buffer)
                    buffer, size = [], 0
        if buffer:
            yield np.concatenate(buffer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for new_keys, new_counts in map(tally, iter_packed_keys(batches)):
            keys, counts = _sum_by_key(
                np.append(keys, new_keys), np.append(counts, new_counts)
            )
            if len(keys) >= _HELD_KEYS:
                yield from _build_count_batches(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield from _build_count_batches(keys, counts)

    return (
        map_batches(
            texts.select(sanitize_utf8(), flag_col),
            count_partition,
            "key long, uses long, marked long",
        )
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("marked").alias("marked"))
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _build_count_batches(
    packed_keys: np.ndarray, counts: np.ndarray
) -> list[pa.RecordBatch]:
    keys = (packed_keys >> 1).view(np.int64)
    flags = (packed_keys & 1).view(np.int64)
    starts = run_starts(keys)
    totals = np.add.reduceat(counts, starts)
    flagged = np.add.reduceat(counts * flags, starts)
    return pa.table(
        {"key": keys[starts], "uses": totals, "marked": flagged}
    ).to_batches(2**16)


def sum_over_keys(texts: DataFrame, *tables: KeyTable) -> DataFrame:
    """Replace ``text`` with the sum of each table's value columns over the text's keys.

    The tables must contain every key in the texts, and their value column names must be distinct.
    """
    frequent_keys = broadcast_model([_index_frequent_keys(table) for table in tables])
    table_specs = [
        (table.keys_of, table.values, temp_column_name()) for table in tables
    ]

    def sum_frequent_keys(chunk: pa.Array) -> pa.Array:
        fields = {}
        for (extract_keys, names, rare_col), (index, columns) in zip(
            table_specs, frequent_keys.value
        ):
            keys = extract_keys(chunk)
            positions = index.find(keys.values)
            for name, column in zip(names, columns):
                fields[name] = keys.holding(column.take(positions)).reduce()
            fields[rare_col] = (
                keys.holding(keys.values.view(np.int64)).where(positions < 0).to_arrow()
            )
        return to_struct_array(**fields)

    schema = ", ".join(
        ", ".join([*(f"{name} double" for name in names), f"{rare_col} array<long>"])
        for _, names, rare_col in table_specs
    )
    row_id_col = temp_column_name()
    sums_col = temp_column_name()
    partial_sums = materialize(
        texts.withColumn(sums_col, map_texts(sum_frequent_keys, schema))
        .withColumn(row_id_col, F.monotonically_increasing_id())
        .drop("text"),
        "sums",
    )
    result = partial_sums
    for table, (_, names, rare_col) in zip(tables, table_specs):
        rare_sums = (
            partial_sums.select(
                row_id_col, F.explode(F.col(sums_col)[rare_col]).alias("key")
            )
            .join(table.rows, "key")
            .groupBy(row_id_col)
            .agg(F.struct(*(F.sum(name).alias(name) for name in names)).alias(rare_col))
        )
        totals = {
            name: F.col(sums_col)[name] + F.zeroifnull(F.col(rare_col)[name])
            for name in names
        }
        result = (
            result.join(rare_sums, row_id_col, "left")
            .withColumns(totals)
            .drop(rare_col)
        )
    return result.drop(row_id_col, sums_col)


def _index_frequent_keys(table: KeyTable) -> tuple[KeyIndex, list[np.ndarray]]:
    """Index up to ``MAX_BROADCAST_KEYS`` frequent keys; value arrays end with a zero for misses."""
    level = F.floor(4 * F.log2("uses")).alias("level")
    num_keys, min_level = 0, float("inf")
    # Safe to collect: there are at most 256 frequency levels.
    for bucket in sorted(table.rows.groupBy(level).count().collect(), reverse=True):
        if (num_keys := num_keys + bucket["count"]) <= MAX_BROADCAST_KEYS:
            min_level = bucket["level"]
    top = (
        table.rows.where(level >= min_level).toArrow().sort_by([("uses", "descending")])
    )
    return KeyIndex(top["key"].to_numpy()), [
        np.append(top[name], 0.0) for name in table.values
    ]
