"""A block-max inverted index for batched sparse queries.

Entries are split into blocks by id, and the index stores each term's maximum weight per block.
These maxima give each query a per-block upper bound on the score, so blocks that cannot affect the
result are skipped. Both top-k and threshold searches are exact. See Ding and Suel, "Faster Top-k
Document Retrieval Using Block-Max Indexes" (2011), and Dimopoulos et al. (2013) for block
boundaries shared by all terms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loamwatch.llm.arrays import (
    Ragged,
    SparseRows,
    split_by_weight,
    concat_ranges,
    run_lengths,
    run_starts,
)

# Tolerance added to upper bounds so that rounding errors never prune a matching entry.
_SLACK = 1e-9
_VALUES_AT_ONCE = 2**20


class Hits(NamedTuple):
    """Search results as parallel arrays of query ids, entry ids and dot-product scores."""

    queries: np.ndarray = np.empty(0, np.int64)
    entries: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    @classmethod
    def joined(cls, parts: list["Hits"]) -> "Hits":
        return cls(*map(np.concatenate, zip(cls(), *parts)))


class _Cursors(NamedTuple):
    """Posting list cursors, one per query term and block.

    ``visits`` identifies each cursor's (query, block) pair, ``runs`` its run of postings, and
    ``weights`` holds its query term weight.
    """

    visits: np.ndarray
    runs: np.ndarray
    weights: np.ndarray

    def within(self, visit_mask: np.ndarray) -> "_Cursors":
        indices = np.flatnonzero(visit_mask.ravel()[self.visits])
        return _Cursors(*(column[indices] for column in self))


class BlockMaxIndex:
    """An index for dot-product search over sparse vectors with positive weights."""

    def __init__(self, entries: SparseRows, n_terms: int, block_size: int):
        order = np.argsort(entries.terms.values, kind="stable")
        terms = entries.terms.values[order]
        self._size = max(entries.terms.rows, 1)
        self._blocks = -(-self._size // block_size)
        self._entries = entries.terms.owners[order]
        self._weights = entries.weights[order]
        # A run holds the postings of one term in one block.
        starts = run_starts(terms, self._entries // block_size)
        self._runs = Ragged(self._entries, np.append(starts, len(order)))
        self._run_blocks = self._entries[starts] // block_size
        self._run_lasts = self._runs.reduce(np.maximum)
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_runs = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        self._postings = np.bincount(terms, minlength=n_terms)
        self._places = self._runs.owners * self._size + self._entries

    def top(self, queries: SparseRows, k: int) -> Hits:
        """Return each query's top ``k`` entries among those that share a term with it.

        Results are sorted by descending score, with ties broken by lowest entry id. Blocks are
        scored in descending order of upper bound, doubling the number of blocks each round, until
        no remaining block can reach the query's k-th best score.
        """
        results = []
        for query_offset, cursors, bounds in self._bounded(queries, self._postings):
            block_ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
            top_hits, thresholds, rank_limit = Hits(), np.zeros((len(bounds), 1)), 0
            while (
                pending := (block_ranks >= rank_limit)
                & (bounds > 0)
                & (bounds + _SLACK >= thresholds)
            ).any():
                rank_limit = 2 * rank_limit + 1
                top_hits = Hits.joined(
                    [
                        top_hits,
                        self._scored(
                            cursors.within(pending & (block_ranks < rank_limit))
                        ),
                    ]
                )
                order = np.lexsort(
                    (top_hits.entries, -top_hits.scores, top_hits.queries)
                )
                hit_ranks = concat_ranges(0, np.bincount(top_hits.queries))
                kth_indices = order[hit_ranks == k - 1]
                thresholds[top_hits.queries[kth_indices], 0] = top_hits.scores[
                    kth_indices
                ]
                top_hits = Hits(*(column[order[hit_ranks < k]] for column in top_hits))
            results.append(top_hits._replace(queries=top_hits.queries + query_offset))
        return Hits.joined(results)

    def above(self, queries: SparseRows, threshold: float) -> Hits:
        """Return all pairs scoring at least ``threshold``, running WAND on candidate blocks."""
        results = []
        for query_offset, cursors, bounds in self._bounded(
            queries, np.diff(self._first_runs)
        ):
            for hits in self._wand(
                cursors.within(bounds + _SLACK >= threshold), threshold
            ):
                results.append(hits._replace(queries=hits.queries + query_offset))
        return Hits.joined(results)

    def _bounded(
        self, queries: SparseRows, term_costs: np.ndarray
    ) -> Iterator[tuple[int, _Cursors, np.ndarray]]:
        """Yield the query offset, cursors and per-block upper bounds for each batch of queries."""
        costs = (
            queries.terms.holding(term_costs[queries.terms.values]).reduce()
            + self._blocks
        )
        for batch in split_by_weight(costs, _VALUES_AT_ONCE):
            terms, weights = queries.take(np.arange(batch.start, batch.stop))
            first_runs = self._first_runs[terms.values]
            counts = self._first_runs[terms.values + 1] - first_runs
            runs = concat_ranges(first_runs, counts)
            weights = np.repeat(weights, counts)
            visits = (
                np.repeat(terms.owners * self._blocks, counts) + self._run_blocks[runs]
            )
            max_scores = weights * self._run_maxima[runs]
            bounds = np.bincount(visits, max_scores, terms.rows * self._blocks)
            yield batch.start, _Cursors(visits, runs, weights), bounds.reshape(
                terms.rows, -1
            )

    def _scored(self, cursors: _Cursors) -> Hits:
        starts = self._runs.offsets[cursors.runs]
        counts = self._runs.offsets[cursors.runs + 1] - starts
        positions = concat_ranges(starts, counts)
        pairs = (
            np.repeat(cursors.visits // self._blocks * self._size, counts)
            + self._entries[positions]
        )
        pairs, pair_indices = np.unique(pairs, return_inverse=True)
        scores = np.bincount(
            pair_indices, np.repeat(cursors.weights, counts) * self._weights[positions]
        )
        return Hits(*np.divmod(pairs, self._size), scores)

    def _wand(self, cursors: _Cursors, threshold: float) -> Iterator[Hits]:
        """Run WAND on all (query, block) pairs in lockstep, one pivot per pair per iteration."""
        visits, runs, weights = cursors
        positions = self._runs.offsets[runs]
        while len(positions):
            order = np.argsort(
                visits * self._size + self._entries[positions], kind="stable"
            )
            visits = visits[order]
            runs = runs[order]
            weights = weights[order]
            positions = positions[order]
            entries = self._entries[positions]
            starts = run_starts(visits)
            visit_indices = np.repeat(
                np.arange(len(starts)), run_lengths(starts, len(positions))
            )

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            max_scores = weights * self._run_maxima[runs]
            cumulative_bounds = np.cumsum(max_scores)
            cumulative_bounds -= (cumulative_bounds - max_scores)[starts][visit_indices]
            candidates = np.where(
                cumulative_bounds + _SLACK >= threshold, entries, self._size
            )
            pivots = np.minimum.reduceat(candidates, starts)

            is_aligned = entries[starts] == pivots
            on_pivot = is_aligned[visit_indices] & (entries == pivots[visit_indices])
            scores = np.add.reduceat(
                weights * self._weights[positions] * on_pivot, starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield Hits(
                visits[starts[is_hit]] // self._blocks, pivots[is_hit], scores[is_hit]
            )

            # Skip to the pivot, or past it once it has been scored. Drop exhausted cursors.
            targets = (pivots + is_aligned)[visit_indices]
            active = np.flatnonzero(self._run_lasts[runs] >= targets)
            lagging = active[entries[active] < targets[active]]
            positions[lagging] = np.searchsorted(
                self._places, runs[lagging] * self._size + targets[lagging]
            )
            visits = visits[active]
            runs = runs[active]
            weights = weights[active]
            positions = positions[active]
