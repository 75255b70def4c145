"""Neighbour comparison and clustering of sites, using a spatial grid to avoid a cross join.

Sites are assigned to cubic cells small enough that all sites in a cell are within the radius of
each other. Each cell has a bounded number of neighbouring cells. Cell pairs whose bounding boxes
are fully within the radius are handled through their aggregates, so a thousand sites on one farm,
or at the same default coordinates, cost no more than one. Dense cells that are only partly in range
are subdivided repeatedly, so individual distances are computed only near the radius boundary.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.geo import cartesian_km, chord_km, has_valid_coordinates
from loamwatch.functions.rules import DEFAULT_RULES, Rules, is_dry
from loamwatch.functions.statistics import mean, records
from loamwatch.functions.times import TUMBLING_DAYS, TUMBLING_HOURS, Windows
from loamwatch.operators.components import connected_components
from loamwatch.operators.locations import join_sites
from loamwatch.operators.skew import join_null_safe
from loamwatch.operators.windows import aggregate_windows
from loamwatch.schemas import AIR_TEMP
from loamwatch.workspace import materialize

_AXES = ("x", "y", "z")
_CELL_KEY = ["window_start", "cell"]
_POSITION_KEY = [*_CELL_KEY, "place"]

# Subcells per axis when a cell is subdivided. A power of two makes the subcells nest exactly.
_SPLITS_PER_AXIS = 4


def compute_neighbour_deviation(
    readings: DataFrame,
    registry: DataFrame,
    radius_km: float = 10.0,
    windows: Windows = TUMBLING_HOURS,
) -> DataFrame:
    """Compare each site's mean air temperature per window with other sites within ``radius_km``."""
    max_distance = chord_km(radius_km)
    valid_df = readings.where(F.col(AIR_TEMP).isNotNull())
    avg_temps = aggregate_windows(valid_df, windows, {"avg_air_temp": mean(AIR_TEMP)})
    sites = _assign_grid_cells(
        join_sites(avg_temps, registry), max_distance, "avg_air_temp"
    )

    agg_exprs = [F.count("*").alias("sites"), F.sum("avg_air_temp").alias("total")]
    neighbour_totals = F.struct(
        F.sum("other.sites").alias("sites"), F.sum("other.total").alias("total")
    )
    cell_pairs = _find_neighbour_cells(
        sites.groupBy(*_CELL_KEY).agg(*_bounding_box(), *agg_exprs), max_distance
    )
    by_cell = (
        cell_pairs.where("wholly_near")
        .groupBy(*_CELL_KEY)
        .agg(neighbour_totals.alias("inner"))
    )
    by_position = (
        _refine_partial_cell_pairs(cell_pairs, sites, agg_exprs, max_distance)
        .groupBy(*_POSITION_KEY)
        .agg(neighbour_totals.alias("rim"))
    )

    # A site's own cell is always fully in range, so subtract the site itself from the totals.
    site_temp = F.col("avg_air_temp")
    neighbour_count = F.col("inner.sites") + F.zeroifnull("rim.sites") - 1
    neighbour_temp = F.try_divide(
        F.col("inner.total") + F.zeroifnull("rim.total") - site_temp, neighbour_count
    )
    return join_null_safe(
        join_null_safe(sites, by_cell, _CELL_KEY), by_position, _POSITION_KEY, "left"
    ).select(
        "window_start",
        "location_id",
        site_temp,
        neighbour_count.alias("neighbours"),
        neighbour_temp.alias("neighbour_air_temp"),
        (site_temp - neighbour_temp).alias("deviation"),
    )


def cluster_dry_sites(
    readings: DataFrame,
    registry: DataFrame,
    radius_km: float = 5.0,
    windows: Windows = TUMBLING_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster each window's dry sites into connected components of neighbouring sites.

    A cluster's ``area_id`` is its lowest location id. The graph's nodes are cells, not sites.
    """
    max_distance = chord_km(radius_km)
    dry_counts = aggregate_windows(
        readings.where(is_dry(rules)), windows, {"readings": records()}
    )
    sites = _assign_grid_cells(join_sites(dry_counts, registry), max_distance)
    agg_exprs = [F.count("*").alias("sites"), F.min("location_id").alias("node")]
    cells = sites.groupBy(*_CELL_KEY).agg(*_bounding_box(), *agg_exprs)

    cell_pairs = _find_neighbour_cells(cells, max_distance).withColumn(
        "other_node", F.col("other.node")
    )
    unique_pairs = cell_pairs.where(F.col("node") > F.col("other_node"))
    edge_cols = ["window_start", "node", F.col("other_node").alias("other")]
    refined_pairs = _refine_partial_cell_pairs(
        unique_pairs, sites, agg_exprs, max_distance
    )
    edges = (
        unique_pairs.where("wholly_near")
        .select(*edge_cols)
        .unionByName(refined_pairs.select(*edge_cols))
    )

    components = connected_components(edges, ["window_start"])
    labelled_cells = cells.join(components, ["window_start", "node"], "left").select(
        *_CELL_KEY, "sites", F.coalesce("component", "node").alias("area_id")
    )
    area_key = ["window_start", "area_id"]
    area_sizes = labelled_cells.groupBy(*area_key).agg(
        F.sum("sites").alias("area_size")
    )
    return join_null_safe(
        sites, join_null_safe(labelled_cells, area_sizes, area_key), _CELL_KEY
    ).select("window_start", "location_id", "area_id", "area_size")


def _assign_grid_cells(
    df: DataFrame, max_distance: float, *metric_cols: str
) -> DataFrame:
    """Return sites with valid coordinates, adding their Cartesian ``place`` and grid ``cell``."""
    position = F.struct(
        *[coordinate.alias(axis) for axis, coordinate in cartesian_km().items()]
    )
    sites = (
        df.where(has_valid_coordinates())
        .select("window_start", "location_id", *metric_cols, position.alias("place"))
        .withColumn("cell", _grid_cell_at_depth(max_distance))
    )
    return materialize(sites, "sites")


def _grid_cell_at_depth(max_distance: float, depth: int = 0) -> Column:
    """Return the grid cell containing ``place`` after ``depth`` subdivisions."""
    # Keep the cell diagonal slightly below max_distance to allow for rounding errors.
    cell_size = 0.999 * max_distance / math.sqrt(3) / _SPLITS_PER_AXIS**depth
    return F.struct(
        *[F.floor(F.col("place")[axis] / cell_size).alias(axis) for axis in _AXES]
    )


def _bounding_box() -> list[Column]:
    return [
        F.struct(*[agg_fn(F.col("place")[axis]).alias(axis) for axis in _AXES]).alias(
            corner
        )
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    ]


def _check_boxes_in_range(
    box: tuple[str, str], other_box: tuple[str, str], max_distance: float
) -> tuple[Column, Column]:
    """Return predicates for two ``(low, high)`` boxes being at least partly, and fully, in range."""
    min_dist_sq = max_dist_sq = F.lit(0.0)
    for axis in _AXES:
        low, high, other_low, other_high = (
            F.col(corner)[axis] for corner in (*box, *other_box)
        )
        gap = F.greatest(other_low - high, low - other_high, F.lit(0.0))
        span = F.greatest(other_high - low, high - other_low)
        min_dist_sq = min_dist_sq + gap * gap
        max_dist_sq = max_dist_sq + span * span
    return min_dist_sq <= max_distance**2, max_dist_sq <= max_distance**2


def _find_neighbour_cells(cells: DataFrame, max_distance: float) -> DataFrame:
    """Pair each cell with every ``other`` cell that is at least partly in range, including itself.

    Cells are joined on blocks of width ``2 * max_distance``, each holding up to a few dozen cells.
    One side is keyed by the block of its low corner. The other is replicated to every block that
    could contain a neighbour's low corner.
    """
    block_cols = [f"block_{axis}" for axis in _AXES]
    block_size = 2 * max_distance
    cell_size = max_distance / math.sqrt(3)
    indexed_cells = cells.select(
        "window_start",
        F.struct(*cells.drop(*_CELL_KEY).columns).alias("other"),
        F.col("cell").alias("other_cube"),
        *[
            F.floor(F.col("low")[axis] / block_size).alias(col)
            for col, axis in zip(block_cols, _AXES)
        ],
    )
    replicated_cells = cells
    for col, axis in zip(block_cols, _AXES):
        first = F.floor((F.col("low")[axis] - max_distance - cell_size) / block_size)
        last = F.floor((F.col("high")[axis] + max_distance) / block_size)
        replicated_cells = replicated_cells.withColumn(
            col, F.explode(F.sequence(first, last))
        )
    any_in_range, all_in_range = _check_boxes_in_range(
        ("low", "high"), ("other.low", "other.high"), max_distance
    )
    pairs = replicated_cells.join(indexed_cells, ["window_start", *block_cols]).where(
        any_in_range
    )
    return materialize(
        pairs.withColumn("wholly_near", all_in_range).drop(*block_cols), "near-cells"
    )


def _refine_partial_cell_pairs(
    cell_pairs: DataFrame,
    sites: DataFrame,
    agg_exprs: list[Column],
    max_distance: float,
) -> DataFrame:
    """For cell pairs partly in range, match each ``place`` to the other cell's in-range subsets.

    ``other`` holds ``agg_exprs`` for a whole cell, a subcell or a single position. Cells that cross
    the radius boundary are subdivided, to a depth that grows with the densest cell's site count.
    """
    partial_pairs = cell_pairs.where(~F.col("wholly_near")).drop(
        "low", "high", "wholly_near"
    )
    max_sites = partial_pairs.agg(F.max("other.sites")).first()[0] or 1
    # Sites lie on a surface, so each subdivision yields about _SPLITS_PER_AXIS**2 subcells.
    # The last level resolves individual positions.
    depths = range(1 + int(math.log(max_sites, _SPLITS_PER_AXIS**2) - 0.5))
    cell_exprs = [
        *[_grid_cell_at_depth(max_distance, depth) for depth in depths],
        F.col("place"),
    ]

    any_in_range, all_in_range = _check_boxes_in_range(
        ("place", "place"), ("other.low", "other.high"), max_distance
    )
    candidates = join_null_safe(
        sites.select(*_POSITION_KEY).distinct(), partial_pairs, _CELL_KEY
    )
    levels = [materialize(candidates.where(any_in_range), "rims")]
    for parent, child in pairwise(cell_exprs):
        subcells = sites.groupBy(
            "window_start", parent.alias("other_cube"), child.alias("inner")
        ).agg(F.struct(*_bounding_box(), *agg_exprs).alias("other"))
        # Rows that are already fully in range need no refinement and skip the join.
        subdivided = (
            levels[-1]
            .where(~all_in_range)
            .drop("other")
            .join(subcells, ["window_start", "other_cube"])
        )
        candidates = subdivided.withColumn("other_cube", F.col("inner")).drop("inner")
        levels.append(materialize(candidates.where(any_in_range), "rims"))
    return reduce(
        DataFrame.unionByName,
        [df.where(all_in_range).drop("other_cube") for df in levels],
    )
