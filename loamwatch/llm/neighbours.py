"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is assigned to the partition that the router ranks highest. A query probes its top
partitions and is scored exactly against every vector in them. The probe count is tuned to the
minimum that reaches the target recall for held-out vectors against the whole table.

Input rows have ``vec_id`` and ``embedding`` columns. A row is excluded, both as a query and as a
candidate, if its id is null, or if its embedding is null, all zeros, has a null or non-finite
component, or differs from the most common dimension. Duplicate rows count once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamwatch.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    run_starts,
)
from loamwatch.llm.frames import bounded_sample, explode_range
from loamwatch.llm.routing import Router, fit_router
from loamwatch.llm.tasks import map_batches, map_column, map_groups, broadcast_model
from loamwatch.workspace import materialize

_PAIR_SCHEMA = "query_id long, vec_id long, partition long, score double"
_SCORES_PER_BATCH = 2**21
_ROUTING_BATCH_VALUES = 2**16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and querying a vector index.

    At most ``sample_rows`` vectors are sampled to fit the router. Up to ``trial_rows`` of them, and
    no more than a third, are held out to measure recall@k, where k is ``neighbours``.

    The partition count is about sqrt(row count) / 2, capped to leave at least
    ``partition_sample_rows`` training vectors per partition. Each task compares blocks of
    ``block_values`` vector components.
    """

    neighbours: int = 5
    recall: float = 0.98
    sample_rows: int = 16_000
    trial_rows: int = 400
    partition_sample_rows: int = 24
    graph_degree: int = 10
    block_values: int = 2**20


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` with their ``partition``, the partition sizes, the probe count, and
    the holdout recall at that probe count, measured against brute-force search."""

    settings: IndexSettings
    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    trial_recall: float | None = None

    @property
    def dimension(self) -> int:
        return len(self.router.weights)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit a router on a sample and use it to index every valid vector."""
    valid_vectors = _filter_valid_vectors(embeddings)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimension, num_rows = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.where(F.size("embedding") == dimension)

    sample = bounded_sample(
        valid_vectors, "vec_id", settings.sample_rows, num_rows
    ).toArrow()
    holdout = sample[: min(settings.trial_rows, len(sample) // 3)]
    train_vectors = np.unique(
        _to_unit_vectors(sample["embedding"][len(holdout) :], dimension), axis=0
    )
    num_partitions = max(
        1,
        min(
            math.isqrt(num_rows) // 2,
            len(train_vectors) // settings.partition_sample_rows,
        ),
    )
    router = fit_router(train_vectors, num_partitions, settings.graph_degree)

    router_bc = broadcast_model(router)

    def assign_partitions(vectors: pa.Array) -> pa.Array:
        return pa.array(router_bc.value.home(_to_unit_vectors(vectors, dimension)))

    assigned = valid_vectors.withColumn(
        "partition",
        map_column("embedding", assign_partitions, "long", _ROUTING_BATCH_VALUES),
    )
    rows = materialize(assigned, "vectors")
    index = VectorIndex(
        settings,
        rows,
        router,
        _partition_sizes(rows, num_partitions),
        probes=num_partitions,
    )
    return _tune_probe_count(index, holdout)


def nearest_neighbours(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top-k neighbours.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller id. Rows with the query's own id are excluded. A query gets fewer results than
    the index was built for only if the table has fewer candidates.

    Each partition's rows and queries are split into blocks, and a task gets one block of each, so
    that neither a large partition nor a frequently probed one becomes a hot key.
    """
    k = index.settings.neighbours
    dimension = index.dimension
    num_probes = index.probes
    routing_bc = broadcast_model((index.router, index.sizes))

    def route(vectors: pa.Array) -> pa.Array:
        router, sizes = routing_bc.value
        ranking = router.ranking(_to_unit_vectors(vectors, dimension))
        preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = ((np.arange(len(sizes)) < num_probes) | (preceding_rows <= k)) & (
            sizes[ranking] > 0
        )
        return Ragged(
            ranking[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        ).to_arrow()

    def rerank(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts, lengths = np.unique(
            batch["cell"], return_index=True, return_counts=True
        )
        for cell in map(batch.slice, starts, lengths):
            is_query = np.asarray(cell["asks"])
            yield from _top_k_in_block(
                cell.filter(is_query), cell.filter(~is_query), k, dimension
            )

    def count_blocks(sizes: np.ndarray) -> Column:
        block_counts = np.maximum(
            -(-sizes * dimension // index.settings.block_values), 1
        )
        return F.get(F.lit(block_counts), F.col("partition").cast("int"))

    def assign_cells(
        rows: DataFrame, is_query: bool, num_blocks: Column, num_other_blocks: Column
    ) -> DataFrame:
        block_ids = [F.pmod(F.xxhash64("vec_id"), num_blocks), F.col("other")]
        cell = F.xxhash64(
            "partition", *(block_ids if is_query else reversed(block_ids))
        )
        replicated = rows.withColumn("other", explode_range(num_other_blocks))
        return replicated.withColumns({"cell": cell, "asks": F.lit(is_query)}).drop(
            "other"
        )

    valid_queries = (
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == dimension)
        .distinct()
    )
    probed_partitions = map_column(
        "embedding", route, "array<long>", _ROUTING_BATCH_VALUES
    )
    routes = materialize(
        valid_queries.withColumn("probed", probed_partitions), "queries"
    )
    routed_queries = routes.select(
        "vec_id", "embedding", F.explode("probed").alias("partition")
    )
    row_blocks = count_blocks(index.sizes)
    query_blocks = count_blocks(_partition_sizes(routed_queries, len(index.sizes)))
    cells = assign_cells(routed_queries, True, query_blocks, row_blocks).unionByName(
        assign_cells(index.rows, False, row_blocks, query_blocks)
    )
    top_k = _rank_top_k(map_groups(cells, "cell", rerank, _PAIR_SCHEMA), k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _partition_sizes(rows: DataFrame, num_partitions: int) -> np.ndarray:
    partition_ids, counts = rows.groupBy("partition").count().toArrow().columns
    sizes = np.zeros(num_partitions, np.int64)
    sizes[partition_ids.to_numpy()] = counts.to_numpy()
    return sizes


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = Ragged.from_arrow(vectors).values.astype(float).reshape(-1, dimension)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _top_k_in_block(
    queries: pa.RecordBatch | pa.Table, rows: pa.RecordBatch, k: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours within one block of rows."""
    if not len(queries) or not len(rows):
        return
    ids, vectors = rows["vec_id"].to_numpy(), _to_unit_vectors(
        rows["embedding"], dimension
    )
    candidates = _prune_duplicate_vectors(ids, vectors, k + 1)
    ids, vectors, rows = (
        ids[candidates],
        vectors[candidates],
        rows["partition"].take(candidates),
    )
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_unit_vectors(queries["embedding"], dimension)
    for chunk in split_by_weight(
        np.full(len(query_vectors), len(ids) + k * dimension), _SCORES_PER_BATCH
    ):
        approx_scores = query_vectors[chunk] @ vectors.T
        approx_scores[query_ids[chunk, None] == ids] = -np.inf
        cutoff_idx = max(len(ids) - k, 0)
        # Matrix product rounding depends on position, so rescore all pairs near or above the cutoff.
        query_idx, row_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, cutoff_idx)[:, [cutoff_idx]] - 1e-12
        )
        query_idx += chunk.start
        pair_chunks = split_by_weight(
            np.full(len(row_idx), dimension), _SCORES_PER_BATCH
        )
        scores = np.concatenate(
            [
                [],
                *(
                    (query_vectors[query_idx[p]] * vectors[row_idx[p]]).sum(1)
                    for p in pair_chunks
                ),
            ]
        )
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            rows.take(row_idx[top_k]),
            scores[top_k],
        ]
        yield pa.record_batch(
            columns, names=["query_id", "vec_id", "partition", "score"]
        )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices of possible neighbours: the ``max_copies`` smallest ids per vector."""
    row_dtype = np.dtype((np.void, vectors.itemsize * vectors.shape[1]))
    group_ids = np.unique(vectors.view(row_dtype).ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    order = order[run_starts(group_ids[order], ids[order])]
    return order[concat_ranges(0, np.bincount(group_ids[order])) < max_copies]


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(rank_window)).where(
        f"rank <= {k}"
    )


def _tune_probe_count(index: VectorIndex, holdout: pa.Table) -> VectorIndex:
    """Choose the smallest probe count that reaches the target recall on the holdout set."""
    k = index.settings.neighbours
    dimension = index.dimension
    holdout_bc = broadcast_model(holdout)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(holdout_bc.value, batch, k, dimension)

    ground_truth = _rank_top_k(
        map_batches(index.rows, search_brute_force, _PAIR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return index
    holdout = holdout.sort_by("vec_id")
    partition_ranks = np.argsort(
        index.router.ranking(_to_unit_vectors(holdout["embedding"], dimension)), axis=1
    )
    required_ranks = partition_ranks[
        np.searchsorted(holdout["vec_id"], ground_truth["query_id"]),
        ground_truth["partition"],
    ]
    num_probes = (
        int(np.quantile(required_ranks, index.settings.recall, method="higher")) + 1
    )
    return replace(
        index,
        probes=num_probes,
        trial_recall=float(np.mean(required_ranks < num_probes)),
    )
