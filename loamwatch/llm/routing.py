"""Learned space partitioning for nearest-neighbour search, trained on a bounded sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a lightweight
classifier generalises the partitioning to the whole space (Dong, Indyk, Razenshteyn and Wagner,
"Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from typing import NamedTuple

import numpy as np

from loamwatch.llm.arrays import split_by_weight

_VALUES_AT_ONCE = 2**21


class Router(NamedTuple):
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int, k: int) -> Router:
    """Fit a router on a sample of distinct unit vectors, using ``k`` neighbours per vector."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    sample = sample.astype(np.float32)
    graph = build_knn_graph(sample, min(k, len(sample) - 1))
    labels = partition_graph(sample, graph, num_partitions)
    # Use soft labels that include the neighbours' partitions, since a query must probe those.
    targets = np.zeros((len(sample), num_partitions), np.float32)
    for neighbours in (np.arange(len(sample)), *graph.T):
        targets[np.arange(len(sample)), labels[neighbours]] += 1 / (graph.shape[1] + 1)
    return _fit_softmax_regression(sample, targets)


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, excluding itself."""
    graph = np.empty((len(vectors), k), np.int64)
    for rows in split_by_weight(np.full(len(vectors), len(vectors)), _VALUES_AT_ONCE):
        distances = -vectors[rows] @ vectors.T
        np.fill_diagonal(distances[:, rows], np.inf)
        graph[rows] = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return graph


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions by recursive bisection. Partition sizes differ by at most one."""
    labels = np.empty(len(vectors), np.int64)

    def split(nodes: np.ndarray, edges: np.ndarray, offset: int, count: int) -> None:
        if count == 1:
            labels[nodes] = offset
            return
        half = count // 2
        upper = _bisect(vectors[nodes], edges, len(nodes) * half // count)
        for mask, start, n_parts in (
            (~upper, offset, half),
            (upper, offset + half, count - half),
        ):
            internal_edges = edges[:, mask[edges].all(axis=0)]
            split(nodes[mask], (np.cumsum(mask) - 1)[internal_edges], start, n_parts)

    knn_edges = np.stack(
        [np.repeat(np.arange(len(vectors)), graph.shape[1]), graph.ravel()]
    )
    split(
        np.arange(len(vectors)),
        np.hstack([knn_edges, knn_edges[::-1]]),
        0,
        num_partitions,
    )
    return labels


def _bisect(vectors: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Return a mask selecting all but ``lower_size`` nodes, chosen to keep the edge cut small.

    The initial split uses the projection onto the first principal component. Each iteration smooths
    the assignments over the edges and splits again at the same size. The smallest cut is kept.
    """
    centred = vectors - vectors.mean(axis=0)
    scores = centred @ centred[0]
    for _ in range(10):
        scores = centred @ (scores @ centred)
        scores /= np.abs(scores).max() or 1.0
    best_mask, best_cut = None, np.inf
    for _ in range(30):
        upper = np.ones(len(vectors), bool)
        upper[np.argsort(scores, kind="stable")[:lower_size]] = False
        if (cut := np.count_nonzero(np.not_equal(*upper[edges]))) < best_cut:
            best_mask, best_cut = upper, cut
        scores = 0.5 * scores + np.bincount(
            edges[0], upper[edges[1]] - upper.mean(), len(vectors)
        )
    return best_mask


def _fit_softmax_regression(vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy with full-batch Adam on standardised inputs."""
    mean = vectors.mean(axis=0)
    scale = float((vectors - mean).std()) or 1.0
    inputs = np.column_stack(
        [(vectors - mean) / scale, np.ones(len(vectors), np.float32)]
    )
    weights, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    lr = 0.2 / inputs.shape[1] ** 0.5
    for step in range(1, 81):
        logits = inputs @ weights
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (probs - targets) / len(inputs) + 1e-4 * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
