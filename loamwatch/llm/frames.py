"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.tasks import sanitize_utf8
from loamwatch.workspace import materialize

# Broadcast row limit: about 30 MB for a few fixed-width columns.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects materialized, fixed-width rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def row_key() -> Column:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")
    )


def num_chunks(size: Column | str, chunk_size: int) -> Column:
    """Return the number of chunks of about ``chunk_size`` needed to cover ``size``."""
    return F.ceil(F.try_divide(size, F.lit(chunk_size)))


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def bounded_sample(rows: DataFrame, key: str, max_rows: int, total: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``key`` hash, independent of partitioning.

    ``total`` is the input row count. Tasks pre-filter by hash so few rows reach the final sort.
    """
    fraction = (1.2 * max_rows + 200) / max(total, 1)
    key_hash = F.xxhash64(F.lit("sample"), key)
    return (
        rows.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize up to ``max_rows`` documents with ``doc_id``, ``text`` and a boolean ``label``.

    Labels with a missing value, id or document are dropped. Multiple labels for an id are resolved
    by majority vote, with ties going to 1; multiple texts resolve to the first in sort order.
    """
    majority_labels = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
        .dropna()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).alias("label"))
    )
    majority_labels = materialize(majority_labels, "labels")
    sampled_labels = bounded_sample(
        majority_labels, "doc_id", max_rows, majority_labels.count()
    )
    texts = documents.select("doc_id", sanitize_utf8()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(sample, "examples")
