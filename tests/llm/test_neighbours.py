"""Test k-NN graph partitioning and compare nearest-neighbour search with brute force."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamwatch.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from loamwatch.llm.routing import partition_graph, build_knn_graph
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(num_rows: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    return centres[rng.integers(40, size=num_rows)] + spread * rng.normal(
        size=(num_rows, 24)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_neighbours_brute_force(
    vectors: np.ndarray,
) -> dict[tuple[int, int], tuple[int, float]]:
    expected, unit_vectors = {}, l2_normalize(vectors)
    for query_id in range(0, len(vectors), 10):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = [
            row for row in np.argsort(-scores, kind="stable")[:6] if row != query_id
        ][:5]
        expected |= {
            (query_id, row): (rank, scores[row]) for rank, row in enumerate(nearest, 1)
        }
    return expected


def search(index, df) -> dict[tuple[int, int], tuple[int, float]]:
    rows = nearest_neighbours(index, df.where(F.col("vec_id") % 10 == 0)).collect()
    neighbours = {(row.query_id, row.vec_id): (row.rank, row.score) for row in rows}
    assert len(neighbours) == len(rows)
    return neighbours


def test_partitions_are_balanced_with_small_edge_cut():
    unit_vectors = l2_normalize(generate_clustered_vectors(2000, 0.5))
    graph = build_knn_graph(unit_vectors, 10)
    partition_ids = partition_graph(unit_vectors, graph, 13)
    assert np.ptp(np.bincount(partition_ids)) <= 1
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


@pytest.mark.parametrize(("spread", "probed_share"), [(0.5, 0.25), (100, 1)])
def test_meets_recall_target_and_uses_few_probes_on_clustered_data(
    spark, spread, probed_share
):
    vectors = generate_clustered_vectors(4000, spread)
    df = with_conflicting_columns(
        spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    index = build_index(df, IndexSettings(sample_rows=2000))
    actual = search(index, df)
    expected = find_neighbours_brute_force(vectors)
    assert index.sizes.sum() == len(vectors) and index.probes <= probed_share * len(
        index.sizes
    )
    assert len(actual) == len(expected) and index.trial_recall >= 0.98
    assert len(hits := actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair][1] == pytest.approx(expected[pair][1], abs=1e-14) for pair in hits
    )


def test_duplicate_vectors_in_small_blocks_match_brute_force_tie_breaking(spark):
    vectors = generate_clustered_vectors(900, 1.0)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    index = build_index(df, IndexSettings(block_values=24 * 40))
    actual = search(replace(index, probes=len(index.sizes)), df)
    expected = find_neighbours_brute_force(vectors)
    assert {pair: rank for pair, (rank, _) in actual.items()} == {
        pair: rank for pair, (rank, _) in expected.items()
    }


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        (2, [-1e-300, 0.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *((10 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    assert search(build_index(df), df) == {
        (0, 1): (1, pytest.approx(0.6)),
        (0, 2): (2, -1),
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_results(spark, rows):
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    assert search(build_index(df), df) == {}
