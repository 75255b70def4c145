"""Test that hot-key plans distribute the work and return the same results as the default plans."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamwatch.functions.times import TUMBLING_DAYS
from loamwatch.operators import histories
from loamwatch.operators.clipping import sigma_clip
from loamwatch.operators.components import connected_components
from loamwatch.operators.enrichment import clean_and_enrich
from loamwatch.operators.locations import build_site_lookup
from loamwatch.operators.monitoring import alert_changes
from loamwatch.operators.quantiles import compute_exact_quantiles
from loamwatch.operators.sequences import SLICE_COLUMNS, slice_location_histories
from loamwatch.operators.skew import join_lookup
from loamwatch.plans import inputs, quality
from loamwatch.plans.catalog import all_jobs
from loamwatch.schemas import SOIL_TEMP
from tests.builders import archive, reading, site, table, values, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows

# Low enough that most, but not all, keys in the test data are treated as hot keys.
SMALL_ROW_LIMIT = 6


@pytest.fixture
def tiny_partitions(spark):
    """Configure Spark to plan kilobytes of test data as it would plan gigabytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def sigma_clip_by_day(readings_df, max_rows):
    cleaned_df = clean_and_enrich(readings_df).where(F.col("location").isNotNull())
    windowed_df = cleaned_df.withColumn("window_start", TUMBLING_DAYS.start_of())
    return sigma_clip(
        windowed_df, ["window_start", "location"], SOIL_TEMP, max_rows=max_rows
    )


@pytest.mark.parametrize(
    "operator", [histories.temperature_changes, histories.stuck_runs]
)
def test_multi_row_slices_match_default_plan(spark, awkward_dir, operator):
    readings_df = inputs.archive(spark, awkward_dir)
    assert_same_rows(operator(readings_df, max_rows=50), operator(readings_df))


def test_alert_state_carries_across_slice_boundaries(
    spark, awkward_dir, tiny_partitions
):
    messages_df = inputs.archive(spark, awkward_dir).withColumnRenamed(
        "reading_id", "message_id"
    )
    assert_same_rows(
        alert_changes(messages_df, max_rows=SMALL_ROW_LIMIT), alert_changes(messages_df)
    )


def test_hot_key_with_identical_timestamps_is_split_into_slices(spark):
    skewed_df = archive(spark, [reading(0)] * 800)
    sliced_df = slice_location_histories(skewed_df, [SOIL_TEMP], max_rows=200).rows
    assert max(values(sliced_df.groupBy(*SLICE_COLUMNS).count(), "count")) <= 200
    runs_df = histories.stuck_runs(skewed_df, [SOIL_TEMP], max_rows=200)
    assert values(runs_df, "first_reading_id", "readings") == [(1, 800)]


def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, awkward_dir, tiny_partitions
):
    locations = ["busy"] * 3000 + [None, "north", "unknown"]
    readings_df = archive(spark, [reading(0, location) for location in locations])
    sites_df = build_site_lookup(inputs.register(spark, awkward_dir))
    salted_df = join_lookup(
        readings_df, sites_df, "location", "reading_id", max_bytes=100
    )
    assert_same_rows(
        salted_df, join_lookup(readings_df, sites_df, "location", "reading_id")
    )
    partition_sizes = Counter(
        row.task
        for row in salted_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(locations) / 3


def test_sigma_clip_uses_value_counts_for_hot_keys(spark):
    temperatures = [20] * 200 + [21] * 100 + [25] * 3 + [59] * 2
    readings_df = archive(spark, [reading(0, temp=temp) for temp in temperatures])
    clipped_df = sigma_clip_by_day(readings_df, max_rows=SMALL_ROW_LIMIT)
    assert values(clipped_df, "rounds", "kept", "removed") == [(2, 300, 5)]
    assert_same_rows(clipped_df, sigma_clip_by_day(readings_df, max_rows=1000))


def test_exact_quantiles_interpolate_like_numpy(spark, tiny_partitions):
    rng = Random(1)
    groups = {
        size: [rng.randint(0, 40) / 4 for _ in range(size)] for size in (1, 2, 7, 300)
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    probabilities = {"least": 0.0, "q1": 0.25, "p90": 0.9, "greatest": 1.0}
    df = spark.createDataFrame(rows, "key int, value double")
    for key, *actual in compute_exact_quantiles(
        df, ["key"], "value", probabilities, SMALL_ROW_LIMIT
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


@pytest.mark.parametrize("max_rows", [1000, SMALL_ROW_LIMIT])
def test_connected_components_handles_long_chains(spark, max_rows):
    chain = Random(2).sample(range(100, 140), 40)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])] + [
        (1, 7, 8),
        (1, 9, 9),
        (2, 120, 110),
    ]
    edges_df = spark.createDataFrame(edges * 2, "graph int, node bigint, other bigint")
    components_df = connected_components(edges_df, ["graph"], max_rows)
    expected = [(1, 8, 7), *[(1, node, 100) for node in range(101, 140)], (2, 120, 110)]
    assert values(components_df, "graph", "node", "component") == expected


@pytest.mark.parametrize(
    ("name", "dense"),
    [("neighbour_temperature_deviation", 4000), ("dry_area_clusters", 500)],
)
def test_spatial_grid_matches_brute_force(spark, tmp_path, name, dense):
    rng = Random(3)
    coords = [(0.0, 0.0)] * 60
    coords += [(rng.gauss(0, 0.1), rng.gauss(0, 0.1)) for _ in range(120)]
    coords += [(rng.gauss(9, 0.03), rng.gauss(9, 0.03)) for _ in range(dense)]
    coords += [(rng.uniform(89.85, 90), rng.uniform(-180, 180)) for _ in range(30)]
    coords += [(rng.gauss(50, 0.05), rng.gauss(0, 0.1) % 360 - 180) for _ in range(30)]
    data_dir = write_tables(
        tmp_path,
        farm_locations=[
            site(str(n), "Melon", *lat_lon) for n, lat_lon in enumerate(coords)
        ],
        sensor_readings=[
            reading(0, str(n), air=n % 17, hum=10) for n in range(len(coords))
        ],
    )
    job = all_jobs()[name]
    assert_matches_sql(job.run(spark, data_dir), job.sql, data_dir)
