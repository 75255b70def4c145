"""Context-tree weighting (CTW) over bytes, computed from n-gram counts.

Each byte is decomposed into eight binary decisions, each with its own context tree over the
preceding bytes (Willems, Shtarkov and Tjalkens, 1995; Volf, 2002). A node's weighted probability is
the average of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. Both depend only on counts, not on symbol order, so a corpus can be counted in
parallel and weighted afterwards. A node's prediction is then a mixture of its own estimate and its
child's prediction, weighted by the posterior odds of those two terms.

An n-gram is packed into an integer with the predicted byte as the most significant, followed by its
context from most to least recent byte. Sorting contexts therefore puts them in tree order.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loamwatch.llm.arrays import Ragged, run_lengths, run_starts, sigmoid
from loamwatch.llm.words import to_ragged_bytes, sliding_uint64

# Never occurs in valid UTF-8. Used to pad the initial context and as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

_SMALL_LOG_GAMMAS = np.array(
    [math.inf, *(math.lgamma(twice_x / 2) for twice_x in range(1, 512))]
)


class Mixture(NamedTuple):
    """Mixture terms per n-gram and bit: the probability is ``own + rest * p_deeper``.

    ``p_deeper`` is the prediction from deeper levels. Summing ``evidence`` over the n-grams of a
    node in the last mixed level gives that node's log weighted probability.
    """

    own: np.ndarray
    rest: np.ndarray
    evidence: np.ndarray


def byte_grams(depth: int, texts: pa.Array) -> Ragged:
    """Return an n-gram with ``depth`` context bytes for each byte and each end-of-text symbol."""
    data, offsets = to_ragged_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, depth), BOUNDARY_BYTE)
    ngrams = sliding_uint64(padded)[: len(padded) - depth] & np.uint64(
        256 ** (depth + 1) - 1
    )
    row_indices = np.arange(len(offsets))
    # Only the first boundary byte after a text is predicted; the rest are padding.
    padding_indices = (offsets[1:] + depth * row_indices[:-1])[:, None] + np.arange(
        1, depth
    )
    return Ragged(np.delete(ngrams, padding_indices.ravel()), offsets + row_indices)


def compute_mixture(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    levels: int,
    below: np.ndarray | None = None,
) -> Mixture:
    """Mix ``levels`` levels of complete subtrees, from ``depth``-byte contexts towards the root.

    ``below`` is the evidence from the next deeper level. If omitted, the nodes of the first level
    are treated as leaves.
    """
    symbols, contexts = np.divmod(ngrams, 256**depth)
    mixture = Mixture(*np.zeros((3, len(ngrams), 8)))
    for bit_index in range(8):
        node_keys = (symbols >> (8 - bit_index)) * 256**depth + contexts
        order = np.argsort(node_keys)
        node_keys = node_keys[order]
        sorted_counts = counts[order]
        is_one = (symbols[order] >> (7 - bit_index)) & 1
        evidence = None if below is None else below[order, bit_index]
        partial_prob, deeper_weight = 0.0, 1.0
        for level in range(levels):
            starts = run_starts(node_keys >> 8 * level)
            node_indices = np.repeat(
                np.arange(len(starts)), run_lengths(starts, len(node_keys))
            )
            total = np.add.reduceat(sorted_counts, starts)
            ones = np.add.reduceat(sorted_counts * is_one, starts)
            log_kt = _log_kt_probability(ones, total)
            if evidence is None:
                log_weighted, kt_weight = log_kt, 1.0
            else:
                log_children = np.add.reduceat(evidence, starts)
                log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
                kt_weight = sigmoid(log_kt - log_children)[node_indices]
            same_bit_counts = np.where(
                is_one, ones[node_indices], (total - ones)[node_indices]
            )
            partial_prob = (
                kt_weight * (same_bit_counts + 0.5) / (total[node_indices] + 1)
                + (1 - kt_weight) * partial_prob
            )
            deeper_weight = (1 - kt_weight) * deeper_weight
            evidence = np.zeros(len(node_keys))
            evidence[starts] = log_weighted
        for result, values in zip(mixture, (partial_prob, deeper_weight, evidence)):
            result[order, bit_index] = values
    return mixture


def _log_kt_probability(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with these counts."""
    log_numerator = _log_gamma(2 * ones + 1) + _log_gamma(2 * (total - ones) + 1)
    return log_numerator - _log_gamma(2 * total + 2) - math.log(math.pi)


def _log_gamma(twice_x: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(twice_x / 2)`` by table lookup, or by Stirling's series for large inputs."""
    result = _SMALL_LOG_GAMMAS.take(twice_x, mode="clip")
    large_indices = np.flatnonzero(twice_x >= len(_SMALL_LOG_GAMMAS))
    x = twice_x[large_indices] / 2
    series = 1 / (12 * x) - 1 / (360 * x**3)
    result[large_indices] = (
        (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + series
    )
    return result
