"""Join and partitioning helpers for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.workspace import cached, materialize

# Maximum number of rows per group that a single task should sort or hold in memory.
MAX_GROUP_ROWS = 200_000

# Size limit for broadcasting a lookup table, and the number of salt buckets used above that limit.
MAX_BROADCAST_BYTES = 64 * 2**20
_NUM_SALT_BUCKETS = 32

# Added by `repartition_by_date_range`. Date-partitioned writes skip the shuffle if it is present.
REPARTITION_DATE_COLUMN = "_gathered_date"

# Minimum number of rows that justifies a separate task and its output file.
_MIN_TASK_ROWS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the per-group values in ``right`` to ``left``, treating null join keys as equal.

    No broadcast hint is set, so Spark broadcasts ``right`` only below its size threshold. Above
    it, the null-safe condition forces a separate shuffle on both sides, even if ``right`` was just
    aggregated by the same keys. Adaptive execution needs those shuffles to split skewed partitions.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    id_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a large DataFrame to a much smaller lookup table, by broadcasting or salting.

    The lookup table is measured eagerly and broadcast if its JSON size is at most ``max_bytes``.
    Otherwise it is replicated per salt bucket and ``df`` is salted by a hash of ``id_col``, which
    keeps the salt deterministic across task retries.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_bytes:
        return join_null_safe(df, F.broadcast(lookup_df), [join_key], "left")
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), _NUM_SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``updates`` plus the ``target`` rows whose keys have no update."""
    return join_null_safe(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular groups and skewed groups with more than ``max_rows`` rows.

    The second result is None if no group is skewed. Group sizes are counted eagerly, reading only
    the key columns. Operators can then use their cheapest plan for regular groups and add shuffles
    only for skewed ones.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    with cached(
        group_sizes.where(F.col("_rows") > max_rows).select(*keys)
    ) as cached_keys:
        if not cached_keys.count():
            return df, None
        skewed_keys = materialize(cached_keys, "crowded")
    return (
        join_null_safe(df, skewed_keys, keys, "left_anti"),
        join_null_safe(df, skewed_keys, keys, "left_semi"),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into all of the session's shuffle partitions, ahead of a fan-out.

    Adaptive execution would size the partitions before the fan-out and leave most cores idle.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_date_range(
    df: DataFrame, num_partitions: int, time_col: str, *keys: str
) -> DataFrame:
    """Range-partition by date and then ``keys``, so that each task handles only a few dates."""
    dated_df = df.withColumn(REPARTITION_DATE_COLUMN, F.col(time_col).cast("date"))
    return dated_df.repartitionByRange(num_partitions, REPARTITION_DATE_COLUMN, *keys)


def estimate_num_partitions(df: DataFrame, max_rows: int) -> int:
    """Estimate how many partitions keep each within ``max_rows`` and use the available cores.

    This triggers a count. Unlike adaptive execution, it lets the caller account for a fan-out
    after the shuffle.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(row_count / max_rows),
        min(cores, math.ceil(row_count / _MIN_TASK_ROWS)),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
