"""Connected components of graphs stored as edge lists.

Each small graph is solved in a single task. Large graphs use the alternating large-star/small-star
algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), in which each
distributed iteration at least halves the length of a chain and never increases the edge count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.operators.skew import MAX_GROUP_ROWS, join_null_safe, split_skewed_groups
from loamwatch.workspace import materialize, distribute_package


def connected_components(
    edges: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node in its connected component.

    ``edges`` has the columns ``node`` and ``other`` and holds a separate graph for each value of
    ``keys``. Isolated nodes and the minimum node of each component are omitted from the result.
    Graphs with at most ``max_rows`` distinct edges are solved in memory.
    """
    oriented = edges.where(F.col("node") != F.col("other")).select(
        *keys,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other")
    )
    small, large = split_skewed_groups(
        materialize(oriented.distinct(), "links"), keys, max_rows
    )
    stars = _build_stars_in_memory(small, keys)
    if large is not None:
        stars = stars.unionByName(_build_stars_iteratively(large, keys))
    return stars.withColumnRenamed("other", "component")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _build_stars_in_memory(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def to_stars(graph: pa.Table) -> pa.Table:
        nodes, roots = local_connected_components(
            graph["node"].to_numpy(), graph["other"].to_numpy()
        )
        leaves = np.flatnonzero(roots != nodes)
        key_columns = {key: pa.repeat(graph[key][0], len(leaves)) for key in keys}
        return pa.table(key_columns | {"node": nodes[leaves], "other": roots[leaves]})

    distribute_package(edges.sparkSession)
    return edges.groupBy(*keys).applyInArrow(to_stars, edges.schema)


def _build_stars_iteratively(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    while not _is_star_forest(edges, keys):
        edges = materialize(_small_star(_large_star(edges, keys), keys), "links")
    return edges


def _reverse_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.select(
        *keys, F.col("other").alias("node"), F.col("node").alias("other")
    )


def _min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = join_null_safe(
        _reverse_edges(edges, keys),
        _min_neighbours(edges, keys),
        [*keys, "node"],
        "left",
    )
    return reversed_edges.select(
        *keys, F.col("other").alias("node"), F.coalesce("least", "node").alias("other")
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        join_null_safe(edges, _min_neighbours(edges, keys), [*keys, "node"])
        .select(*keys, src.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.withColumn("down", F.lit(True)).unionByName(
        _reverse_edges(edges, keys).withColumn("down", F.lit(False))
    )
    is_unconverged = (F.bool_or("down") & (F.count("*") > 1)).alias("unsettled")
    return (
        endpoints.groupBy(*keys, "node")
        .agg(is_unconverged)
        .where("unsettled")
        .isEmpty()
    )
