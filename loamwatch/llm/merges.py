"""Vectorized byte-pair encoding: tokenize greedily, verify, and fall back to exact merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A cheap longest-match tokenization can therefore be verified pair by pair.

Token ids here follow merge rank: the base alphabet first, then one id per merge.
"""

import heapq
from functools import cached_property

import numpy as np

from loamwatch.llm.arrays import KeyIndex, Ragged, lengths_to_offsets

_NO_MERGE_RANK = 2**31
# Words up to this length are merged as a batch, taking one iteration per merge of the longest.
_SHORT_WORD_LENGTH = 64


class BpeMerges:
    """BPE merge table. ``merge_pairs[i]`` holds the two earlier tokens forming ``alphabet_size + i``."""

    def __init__(self, alphabet_size: int, merge_pairs: np.ndarray):
        self._alphabet = alphabet_size
        self._left, self._right = (
            np.append(np.arange(alphabet_size), side) for side in merge_pairs.T
        )
        self._pairs = KeyIndex(merge_pairs[:, 0] << 32 | merge_pairs[:, 1])
        self._tokens = np.append(
            np.arange(len(merge_pairs)) + alphabet_size, _NO_MERGE_RANK
        )
        self._edges, self._ends = self._trie()

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word, given as a row of alphabet symbols, into tokens."""
        candidates = self.longest_matches(words)
        failed = np.flatnonzero(~self.verify(candidates))
        row_indices = np.arange(words.rows)
        row_indices[failed] = words.rows + np.arange(len(failed))
        return Ragged.stacked([candidates, self.merge(words.take(failed))]).take(
            row_indices
        )

    def longest_matches(self, words: Ragged) -> Ragged:
        """Tokenize by greedy longest match, traversing the trie for all words at once."""
        matches = np.full(len(words.values), -1)
        non_empty = words.lengths > 0
        starts = words.offsets[:-1][non_empty]
        ends = words.offsets[1:][non_empty]
        while len(starts):
            active = np.arange(len(starts))
            pos = starts
            state = np.full(len(starts), -1)
            next_starts = np.empty_like(starts)
            while len(active):
                state = self._edges.find(state << 32 | words.values[pos]).astype(
                    np.int64
                )
                pos, token = pos + 1, self._ends[state]
                terminal = np.flatnonzero(token >= 0)
                matches[starts[active[terminal]]], next_starts[active[terminal]] = (
                    token[terminal],
                    pos[terminal],
                )
                pending = np.flatnonzero((state >= 0) & (pos < ends[active]))
                active = active[pending]
                pos = pos[pending]
                state = state[pending]
            starts = next_starts[next_starts < ends]
            ends = ends[next_starts < ends]
        return words.holding(matches).where(matches >= 0)

    def verify(self, candidates: Ragged) -> np.ndarray:
        """Return a mask of the token rows in which all adjacent pairs are compatible."""
        row_indices = candidates.owners
        pos = np.flatnonzero(row_indices[1:] == row_indices[:-1])
        left = candidates.values[pos]
        right = candidates.values[pos + 1]
        is_valid = np.ones(candidates.rows, bool)
        is_valid[
            row_indices[
                pos[~self._compatible(left, right, np.full(len(pos), _NO_MERGE_RANK))]
            ]
        ] = False
        return is_valid

    def merge(self, words: Ragged) -> Ragged:
        """Run exact BPE: merge the lowest-rank pair, leftmost first, until none remain."""
        long_indices = np.flatnonzero(words.lengths > _SHORT_WORD_LENGTH)
        word_indices = [long_indices]
        results = [self._merge_long(words.row(i)) for i in long_indices]
        active = np.flatnonzero(words.lengths <= _SHORT_WORD_LENGTH)
        rows = words.take(active)
        ranks = self._with_next(rows, np.arange(len(rows.values)))
        while len(active):
            best = rows.holding(ranks << 31 | np.arange(len(ranks))).reduce(np.minimum)
            can_merge = (best >> 31 != _NO_MERGE_RANK) & (rows.lengths > 1)
            word_indices.append(active[~can_merge])
            results.append(rows.take(np.flatnonzero(~can_merge)))

            pos = best[can_merge] % 2**31
            keep_mask = np.repeat(can_merge, rows.lengths)
            rows.values[pos], keep_mask[pos + 1] = ranks[pos], False
            pos -= rows.offsets[:-1][can_merge]
            rows = Ragged(
                rows.values[keep_mask], lengths_to_offsets(rows.lengths[can_merge] - 1)
            )
            active = active[can_merge]
            ranks = ranks[keep_mask]
            pos = pos + rows.offsets[:-1]
            changed = np.append(pos, pos[pos > 0] - 1)
            ranks[changed] = self._with_next(rows, changed)
        return Ragged.stacked(results).take(np.argsort(np.concatenate(word_indices)))

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._tokens[self._pairs.find(left << 32 | right)]

    def _with_next(self, rows: Ragged, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the token at each position with the next token in its row."""
        is_last = np.zeros(len(rows.values) + 1, bool)
        is_last[rows.offsets - 1] = True
        ranks = self._joined(
            rows.values[positions], rows.values.take(positions + 1, mode="clip")
        )
        return np.where(is_last[positions], _NO_MERGE_RANK, ranks)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Merges are undone in reverse order by splitting the later of the two boundary tokens. The
        resulting boundary pair must not merge before the split token would have been formed.
        """
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._joined(left, right) < rank_limit
            compatible[pairs[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= self._alphabet)
            )
            pairs = pairs[pending]
            left = left[pending]
            right = right[pending]
            left_is_later = left > right
            # On equal rank, a boundary merge applies after one on its left, before one on its right.
            rank_limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return compatible

    def _merge_long(self, symbols: np.ndarray) -> Ragged:
        """Merge one word in O(n log n) time, using a heap over a linked list."""
        tokens = [*symbols.tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        initial_merges = self._joined(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (token, pos)
            for pos, token in enumerate(initial_merges)
            if token != _NO_MERGE_RANK
        )
        while heap:
            token, pos = heapq.heappop(heap)
            if self._by_pair.get((tokens[pos], tokens[next_pos[pos]])) != token:
                continue
            tokens[pos], tokens[next_pos[pos]] = token, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merged_token := self._by_pair.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (merged_token, left))
        merged = np.array([token for token in tokens if token >= 0])
        return Ragged(merged, np.array([0, len(merged)]))

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], int]:
        merges = enumerate(zip(self._left.tolist(), self._right.tolist()))
        return {pair: token for token, pair in merges if token >= self._alphabet}

    def _trie(self) -> tuple[KeyIndex, np.ndarray]:
        """Build the trie: edges keyed by (state, symbol), and the token ending at each state.

        An edge's index is its target state. Tokens that BPE would not produce from their own
        symbols are excluded.
        """
        merged_tokens = self._tokens[:-1]
        is_reachable = self._compatible(
            self._left[merged_tokens], self._right[merged_tokens], merged_tokens
        )
        token_symbols = {symbol: (symbol,) for symbol in range(self._alphabet)}
        for token in merged_tokens[is_reachable].tolist():
            left = int(self._left[token])
            right = int(self._right[token])
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges, terminal_tokens = {}, {}
        for token, symbols in token_symbols.items():
            state = -1
            for symbol in symbols:
                state = edges.setdefault(state << 32 | symbol, len(edges))
            terminal_tokens[state] = token
        tokens = np.full(len(edges) + 1, -1)
        tokens[list(terminal_tokens)] = list(terminal_tokens.values())
        return KeyIndex(np.array(list(edges))), tokens
