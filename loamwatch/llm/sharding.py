"""Uniform random shuffle into exactly sized shards, with one exchange and no global sort.

Under a uniform random permutation, the row counts sent from each input partition to each output
partition follow a multivariate hypergeometric distribution (Gustedt, "Efficient Sampling of Random
Permutations", 2008). This allocation matrix is sampled first. Each task randomly assigns its
records to output partitions according to its row of the matrix. After the exchange, each output
partition is sorted by a random key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.llm.frames import temp_column_name
from loamwatch.llm.tasks import broadcast_model, to_struct_array
from loamwatch.workspace import materialize, distribute_package


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, is_file_scan: bool = False
) -> DataFrame:
    """Shuffle uniformly, adding or replacing ``shard`` and ``slot`` (0-based index in the shard).

    Shard sizes differ by at most one row, with larger shards first. Assignment depends only on row
    position, so nulls and duplicates need no special handling and there are no hot keys. Each shard
    is built from partitions about the size of an input partition rather than in a single task.

    The input is read twice, so its partitioning and row order must be deterministic, including
    across task retries. It is therefore materialized first, unless the caller sets ``is_file_scan``
    to guarantee that it is a file scan with only filters and projections. The result is
    reproducible for the same seed and input partitions.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    if not is_file_scan:
        df = materialize(df, "unshuffled")
    input_sizes = _partition_sizes(df)
    partitions_per_shard = -(-len(input_sizes) // shards)
    sizes = np.stack(
        [
            _split_evenly(size, partitions_per_shard)
            for size in _split_evenly(input_sizes.sum(), shards)
        ]
    )
    plan = broadcast_model(
        (input_sizes, sizes.ravel(), (np.cumsum(sizes, axis=1) - sizes).ravel())
    )

    def assign_partitions(partition_ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source_sizes, target_sizes, first_slots = plan.value
        pending = None
        for batch in partition_ids:
            if pending is None:
                source_id = batch[0].as_py()
                rng = np.random.default_rng([seed, 0, source_id])
                counts = sample_allocation_row(
                    source_sizes, target_sizes, source_id, seed
                )
                pending = rng.permutation(
                    np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                )
            assigned = pending[: len(batch)]
            pending = pending[len(batch) :]
            if len(assigned) < len(batch):
                raise RuntimeError("a partition has more rows than when it was counted")
            sort_keys = rng.integers(2**63, size=len(assigned))
            yield to_struct_array(
                part=assigned, first_slot=first_slots[assigned], order=sort_keys
            )
        if pending is not None and len(pending):
            raise RuntimeError("a partition has fewer rows than when it was counted")

    distribute_package(df.sparkSession)
    assignment_col = temp_column_name()
    partition_col = temp_column_name()
    assign_udf = F.arrow_udf(
        assign_partitions, "part int, first_slot long, order long"
    ).asNondeterministic()
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.col(assignment_col).order)
    )
    return (
        df.withColumn(assignment_col, F.spark_partition_id())
        .withColumn(assignment_col, assign_udf(assignment_col))
        .withColumn(partition_col, F.col(assignment_col).part)
        .repartitionById(sizes.size, partition_col)
        .withColumn("shard", (F.col(partition_col) / partitions_per_shard).cast("int"))
        .withColumn("slot", F.col(assignment_col).first_slot + row_number - 1)
        .drop(assignment_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write shuffled rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_allocation_row(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each target partition.

    The source range is bisected repeatedly, sampling the lower half's allocation from the remaining
    target capacity. Sources in the same range use the same seed for that draw, so their allocations
    are consistent without any task building the full matrix.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 1, low, high])
        lower_counts = sample_hypergeometric(
            rng, capacity, int(source_sizes[low:middle].sum())
        )
        if source_id < middle:
            high, capacity = middle, lower_counts
        else:
            low, capacity = middle, capacity - lower_counts
    return capacity


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the count drawn from each category.

    NumPy's sampler is limited to a population of one billion. This version takes a Bernoulli
    sample, then adds or removes a few random items to reach the exact size. Every step treats all
    items alike, so all subsets of size ``n`` are equally likely.
    """
    counts = rng.binomial(population, n / max(population.sum(), 1))
    surplus = int(counts.sum()) - n
    pool = counts if surplus > 0 else population - counts
    indices = rng.choice(pool.sum(), abs(surplus), replace=False)
    categories = np.searchsorted(np.cumsum(pool), indices, side="right")
    return counts - np.sign(surplus) * np.bincount(
        categories, minlength=len(population)
    )


def _split_evenly(total: int, num_splits: int) -> np.ndarray:
    return total // num_splits + (np.arange(num_splits) < total % num_splits)


def _partition_sizes(df: DataFrame) -> np.ndarray:
    counts_df = (
        df.select(F.spark_partition_id().alias("source")).groupBy("source").count()
    )
    partition_ids, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    sizes = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    sizes[partition_ids] = counts
    return sizes
