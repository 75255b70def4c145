"""Test that shards have exact sizes, contain each row once and are uniformly shuffled."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamwatch.llm.sharding import (
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    make_documents_df,
    with_conflicting_columns,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, population, 4)) for _ in range(20_000)
    )
    for sample, count in sample_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and count / 20_000 == pytest.approx(
            probability, abs=0.01
        )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_allocation_rows_match_marginal_totals(scale):
    source_sizes = np.array([7, 0, 1, 30, 2]) * scale
    target_sizes = np.array([10, 10, 0, 20]) * scale
    matrix = np.stack(
        [
            sample_allocation_row(source_sizes, target_sizes, source, 3)
            for source in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


@pytest.mark.parametrize(("rows", "shards"), [(30_001, 3), (1000, 40), (5, 40)])
def test_single_shuffle_produces_exact_sizes_and_contiguous_slots(spark, rows, shards):
    skewed_df = spark.range(0, 2 * rows, 1, 20).where(F.col("id") >= rows)
    sharded_df = shuffle_into_shards(skewed_df, shards, is_file_scan=True)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    actual = sharded_df.collect()
    assert sorted(row.id for row in actual) == list(range(rows, 2 * rows))
    sizes = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def get_positions(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(
            spark.range(0, 40_000, 1, 10), 4, seed, is_file_scan=True
        )
        table = sharded_df.toArrow().sort_by("id")
        return table["shard"].to_numpy() * 10_000 + table["slot"].to_numpy()

    positions = get_positions(1)
    assert (positions == get_positions(1)).all() and (
        positions == get_positions(2)
    ).mean() < 0.001
    bin_counts = np.histogram2d(np.arange(40_000), positions, bins=40)[0]
    chi_square = ((bin_counts - 25) ** 2 / 25).sum()
    degrees_of_freedom = 39 * 39
    assert abs(chi_square - degrees_of_freedom) < 4 * math.sqrt(2 * degrees_of_freedom)


def test_recomputed_map_tasks_produce_same_shard_assignment(spark):
    sharded_df = shuffle_into_shards(spark.range(0, 5000, 1, 10), 4, is_file_scan=True)
    sc = spark._jsc.sc()
    shuffle_id = sc.newShuffleId() + 1
    expected = sharded_df.collect()

    # Simulate executor loss by unregistering half of the shuffle map outputs.
    tracker = sc.env().mapOutputTracker()
    for map_index in range(0, 10, 2):
        tracker.unregisterMapOutput(
            shuffle_id, map_index, sc.env().blockManager().shuffleServerId()
        )
    assert tracker.getNumAvailableOutputs(shuffle_id) == 5
    assert sharded_df.collect() == expected
    assert tracker.getNumAvailableOutputs(shuffle_id) == 10


def test_edge_case_rows_are_written_exactly_once_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "same")] * 30]
    input_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    write_shards(
        shuffle_into_shards(input_df.repartition(7), 2), str(tmp_path / "shards")
    )
    files = [
        pq.ParquetFile(file).read().to_pydict()
        for file in tmp_path.glob("*/*/*.parquet")
    ]
    assert all((np.diff(file["slot"]) == 1).all() for file in files)
    written_counts = Counter(
        row for file in files for row in zip(file["doc_id"], file["text"])
    )
    assert written_counts == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 40).collect() == []
