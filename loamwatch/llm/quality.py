"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In each
epoch, one task per shard makes an online pass starting from the shared state, and Spark averages
the deltas (McDonald et al., 2010). Shard assignment and example order are derived from the document
ids, so the model does not depend on input partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import Ragged, SparseRows, sigmoid
from loamwatch.llm.frames import labelled_sample
from loamwatch.llm.tasks import map_batches, map_texts, chunk_slices, broadcast_model
from loamwatch.llm.words import ngrams, tokenize_with_punctuation
from loamwatch.workspace import cached

# Sentinel that replaces any token equal to one of the two preceding tokens.
_ECHO = np.uint64(1)


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings. Training uses at most ``max_examples`` labelled documents.

    The model has 2**``bits`` weights and a bias. ``alpha`` and ``beta`` set the per-coordinate
    learning rate; ``l1`` keeps the weights of uninformative features at zero.
    """

    max_examples: int = 40_000
    shard_examples: int = 2_500
    epochs: int = 4
    ngram_words: int = 2
    bits: int = 18
    alpha: float = 4.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.001

    def features(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized square roots of n-gram counts. Punctuation runs count as tokens."""
        words = tokenize_with_punctuation(texts)
        tokens = words.values.copy()
        row_ids = words.owners
        for lag in (1, 2):
            is_repeat = words.values[lag:] == words.values[:-lag]
            tokens[lag:][is_repeat & (row_ids[lag:] == row_ids[:-lag])] = _ECHO
        ngram_hashes = [
            ngrams(words.holding(tokens), size + 1) for size in range(self.ngram_words)
        ]
        indices = [
            rows.holding((rows.values >> 64 - self.bits).view(np.int64))
            for rows in ngram_hashes
        ]
        terms, counts = SparseRows.counting(*indices)
        return SparseRows(terms, np.sqrt(counts)).unit_length()

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: bool
    ) -> None:
        """Apply one example's FTRL update in place. The rows of ``state`` are ``z`` and ``n``."""
        z, n = state[0, indices], state[1, indices]
        weights = self.weights(z, n)
        gradients = (sigmoid(weights @ values) - label) * values
        state[1, indices] = new_n = n + gradients**2
        state[0, indices] = z + gradients - (new_n**0.5 - n**0.5) / self.alpha * weights


class QualityModel(NamedTuple):
    """A trained classifier with one weight per hashed feature, followed by the bias."""

    settings: QualitySettings
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        terms, values = self.settings.features(texts)
        products = Ragged(self.weights[terms.values] * values, terms.offsets)
        return pa.array(sigmoid(products.reduce() + self.weights[-1]))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a bounded sample of the documents labelled in ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored. With no training examples, all weights are zero and every score is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", settings.max_examples)
    num_shards = max(1, -(-sample.count() // settings.shard_examples))
    id_hash = F.xxhash64("doc_id")
    sharded = (
        sample.withColumn("shard", F.pmod(id_hash, F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", id_hash)
    )
    state = np.zeros((2, 2**settings.bits + 1))
    with cached(sharded.select("shard", "label", "text")) as examples:
        for _ in range(settings.epochs):
            state = state + _train_epoch(examples, state, settings) / num_shards
    return QualityModel(settings, settings.weights(*state))


def with_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add or replace a column with the probability that the whole text is high quality.

    Does not shuffle. Null texts and texts without tokens are scored from the bias alone.
    """
    model_bc = broadcast_model(model)
    return documents.withColumn(
        output_col, map_texts(lambda texts: model_bc.value.scores(texts), "double")
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Run one training pass over each shard and return the sum of the state deltas."""
    state_bc = broadcast_model(state)
    bias_idx = 2**settings.bits

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
                indices, values = settings.features(chunk["text"])
                shard_labels = zip(
                    chunk["shard"].to_pylist(), chunk["label"].to_pylist()
                )
                for row, (shard, label) in enumerate(shard_labels):
                    row_values = indices.holding(values).row(row)
                    yield shard, np.append(indices.row(row), bias_idx), np.append(
                        row_values, 1.0
                    ), label

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(iter_examples(batches), key=lambda example: example[0]):
            local_state = state_bc.value.copy()
            for _, indices, values, label in shard:
                settings.update(local_state, indices, values, label)
            changed = np.flatnonzero((local_state != state_bc.value).any(axis=0))
            z_delta, n_delta = (local_state - state_bc.value)[:, changed].astype(
                np.float32
            )
            yield pa.record_batch(
                {"slot": changed, "pull": z_delta, "squares": n_delta}
            )

    deltas = map_batches(examples, train_shards, "slot long, pull float, squares float")
    indices, *sums = deltas.groupBy("slot").sum("pull", "squares").toArrow().columns
    state_bc.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, indices.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta
