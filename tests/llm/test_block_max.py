"""Tests that block-max top-k and threshold searches match a dense matrix product."""

import numpy as np
import pytest

from loamwatch.llm import block_max
from loamwatch.llm.arrays import Ragged, SparseRows
from loamwatch.llm.block_max import BlockMaxIndex


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(dense)
    return SparseRows(Ragged.from_owners(terms, rows, len(dense)), dense[rows, terms])


@pytest.fixture(params=[(0, 4), (1, 1), (7, 8), (300, 4), (300, 32)])
def case(request, monkeypatch):
    """Build an index, queries and reference scores. Weights are multiples of 1/8 for exact ties."""
    monkeypatch.setattr(block_max, "_VALUES_AT_ONCE", 2000)
    num_entries, block_size = request.param
    rng = np.random.default_rng(num_entries)
    dense = rng.integers(1, 9, (num_entries + 80, 40)) / 8
    dense *= rng.random(dense.shape) < 0.7 / np.arange(1, 41)
    index = BlockMaxIndex(to_sparse_rows(dense[:num_entries]), 40, block_size)
    return (
        index,
        to_sparse_rows(dense[num_entries:]),
        dense[num_entries:] @ dense[:num_entries].T,
    )


@pytest.mark.parametrize("count", [1, 5])
def test_top_k_is_exact_and_breaks_ties_by_lowest_index(case, count):
    index, queries, scores = case
    expected = [
        (query, entry, row[entry])
        for query, row in enumerate(scores)
        for entry in np.argsort(-row, kind="stable")[:count]
        if row[entry]
    ]
    assert list(zip(*index.top(queries, count))) == expected


@pytest.mark.parametrize("threshold", [0.01, 0.5, 1.0])
def test_wand_returns_exactly_the_entries_at_or_above_threshold(case, threshold):
    index, queries, scores = case
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert sorted(zip(*index.above(queries, threshold))) == expected
