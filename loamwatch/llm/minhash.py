"""Shingle sets, MinHash signatures and the sequential Bayesian test on pairs of signatures.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), in the variant that verifies the remaining candidates exactly.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from loamwatch.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64
from loamwatch.llm.words import (
    distinct_per_row,
    ngrams,
    unpack_binary,
    tokenize_whitespace,
)

SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and false negative bound for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent. A pair exactly at the threshold is missed with probability at most
    ``miss_probability``, split evenly between LSH banding and the Bayesian test; more similar pairs
    are missed far less often. Signatures have ``batches`` times ``batch_hashes`` values.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    batches: int = 8
    batch_hashes: int = 32

    @property
    def hashes(self) -> int:
        return self.batches * self.batch_hashes

    @cached_property
    def bands(self) -> tuple[int, int]:
        """Count and width of the widest LSH bands that fit the signature and the error bound."""
        for band_width in range(self.batch_hashes, 0, -1):
            band_miss_prob = 1 - (self.percent / 100) ** band_width
            for num_bands in range(1, self.hashes // band_width + 1):
                if band_miss_prob**num_bands <= self.miss_probability / 2:
                    return num_bands, band_width
        raise ValueError(f"{self} needs more hashes to reach its miss probability")

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Under a uniform prior, the posterior probability that the similarity is at least t, given m
        matches in n hashes, is P(Binomial(n + 1, t) <= m). Pruning pairs with a posterior below b
        misses a pair at the threshold with probability at most b / (1 - t) per batch, which
        determines b.
        """
        threshold = self.percent / 100
        min_posterior = self.miss_probability / 2 * (1 - threshold) / self.batches
        min_matches = []
        for n in range(self.batch_hashes, self.hashes + 1, self.batch_hashes):
            posteriors = accumulate(
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n + 1)
            )
            min_matches.append(
                sum(posterior < min_posterior for posterior in posteriors)
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        shingles = ngrams(
            tokenize_whitespace(texts), self.shingle_words, whole_if_shorter=True
        )
        return distinct_per_row(shingles)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute MinHash signatures: a 16-bit hash of each set's minimum per permutation."""
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingles = sets.values.astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty_rows]
        permuted = np.empty_like(shingles)
        min_hashes = np.empty((self.hashes, len(nonempty_rows)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((sets.rows, self.hashes), SIGNATURE_TYPE)
        signatures[nonempty_rows] = (min_hashes.T * GOLDEN_RATIO_64) >> 48
        return signatures

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode a binary column into a matrix with one signature per row."""
        return unpack_binary(signatures, SIGNATURE_TYPE).values.reshape(-1, self.hashes)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs that pass the test. Pruned pairs skip later batches."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.least_matches
        ):
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            passed = matches >= min_matches
            active, matches = active[passed], matches[passed]
        return active

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band, for signature pairs known to share one."""
        num_bands, width = self.bands
        return (
            (left == right)[:, : num_bands * width]
            .reshape(-1, num_bands, width)
            .all(2)
            .argmax(1)
        )

    def are_near(self, shingles: np.ndarray, candidates: Ragged) -> np.ndarray:
        """Flag candidates whose exact Jaccard similarity to ``shingles`` meets the threshold.

        ``shingles`` must not be empty.
        """
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidates.values), mode="clip")
            == candidates.values
        )
        overlap = candidates.where(is_shared).lengths
        return 100 * overlap >= self.percent * (
            len(shingles) + candidates.lengths - overlap
        )
