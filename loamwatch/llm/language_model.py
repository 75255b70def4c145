"""Score the likelihood of each text under language models trained on the corpus itself."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import Ragged
from loamwatch.llm.context_tree import byte_grams, compute_mixture
from loamwatch.llm.key_tables import KeyTable, count_keys, sum_over_keys
from loamwatch.llm.tasks import map_batches, map_groups, broadcast_model
from loamwatch.llm.words import tokenize_whitespace
from loamwatch.workspace import materialize

_PROBABILITY_COLUMNS = [f"chance_{bit}" for bit in range(8)]
_EVIDENCE_COLUMNS = [f"evidence_{bit}" for bit in range(8)]
_END_TOKEN = 0


def score_texts(documents: DataFrame, learn_from: Column, depth: int = 4) -> DataFrame:
    """Score every row with a context-tree model trained on the rows where ``learn_from`` is true.

    The model mixes contexts of 0 to ``depth`` bytes (2 to 6). Returns ``doc_id``, ``learned`` and:

    - ``log10_probability`` of the text's ``n_bytes`` bytes and its end marker, and the code length
      in ``bits_per_byte``, where the end marker counts as one byte;
    - ``word_log10_probability``, a baseline from a unigram model with add-0.5 smoothing. Tokens are
      whitespace-delimited, ASCII-lowercased words plus one end token. ``n_known`` of the text's
      ``n_tokens`` occur among the ``train_tokens``.

    A null or empty text has only the end marker. Duplicate rows are each counted and scored. A null
    condition is treated as false, and with no training data every byte costs eight bits. Nothing is
    pruned: the model holds every n-gram and word in the corpus, and stays distributed.
    """
    if not 2 <= depth <= 6:
        raise ValueError(f"depth must be from 2 to 6, not {depth}")
    texts = documents.select(
        "doc_id",
        "text",
        F.coalesce(learn_from, F.lit(False)).alias("learned"),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )
    unigram_model, train_tokens = _fit_unigram_model(texts)
    bits = -F.col("log10_probability") / math.log10(2)
    return sum_over_keys(
        texts, _fit_context_tree_model(texts, depth), unigram_model
    ).withColumns(
        {
            "n_tokens": F.col("n_tokens").cast("long"),
            "n_known": F.col("n_known").cast("long"),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "bits_per_byte": bits / (F.col("n_bytes") + 1),
        }
    )


def _fit_context_tree_model(texts: DataFrame, depth: int) -> KeyTable:
    """Compute the probability of the last byte of every n-gram, including held-out ones.

    Subtrees below two bytes of context are independent, so they are weighted on the executors. The
    top two levels have one row per byte pair, at most 65,536, and are weighted on the driver.
    """

    def mix_subtrees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        mixture = compute_mixture(
            batch["key"].to_numpy(), batch["marked"].to_numpy(), depth, depth - 1
        )
        columns = [*batch.columns[:3], *mixture.own.T, *mixture.evidence.T]
        yield pa.record_batch(
            columns,
            names=["key", "uses", "marked", *_PROBABILITY_COLUMNS, *_EVIDENCE_COLUMNS],
        )

    extract_keys = partial(byte_grams, depth)
    subtree = F.shiftright("key", 8 * (depth - 2)) % 256**2
    counts = count_keys(texts, "learned", extract_keys).withColumn("subtree", subtree)
    double_fields = ", ".join(
        f"{name} double" for name in _PROBABILITY_COLUMNS + _EVIDENCE_COLUMNS
    )
    schema = f"key long, uses long, marked long, {double_fields}"
    ngrams = materialize(
        map_groups(counts, "subtree", mix_subtrees, schema), "subtrees"
    )
    top_levels = broadcast_model(_mix_top_levels(ngrams, depth))

    def compute_log_probs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs, top_probs, subtree_weights = top_levels.value
        for batch in batches:
            pair_idx = np.searchsorted(
                pairs, batch["key"].to_numpy() >> 8 * (depth - 1)
            )
            bit_probs = top_probs[pair_idx] + subtree_weights[
                pair_idx
            ] * np.column_stack(batch.columns[2:])
            log_probs = pa.array(np.log10(bit_probs).sum(axis=1))
            yield batch.select(["key", "uses"]).append_column(
                "log10_probability", log_probs
            )

    schema = "key long, uses long, log10_probability double"
    model = map_batches(
        ngrams.select("key", "uses", *_PROBABILITY_COLUMNS), compute_log_probs, schema
    )
    return KeyTable(extract_keys, materialize(model, "grams"))


def _mix_top_levels(
    ngrams: DataFrame, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted byte pairs and their mixture terms from the root and its children."""
    sums = (
        ngrams.groupBy(F.shiftright("key", 8 * (depth - 1)).alias("pair"))
        .sum("marked", *_EVIDENCE_COLUMNS)
        .toArrow()
        .sort_by("pair")
    )
    pairs, counts, *evidence = (column.to_numpy() for column in sums.columns)
    mixture = compute_mixture(
        pairs, counts, depth=1, levels=2, below=np.column_stack(evidence)
    )
    return pairs, mixture.own, mixture.rest


def _tokens(texts: pa.Array) -> Ragged:
    words = tokenize_whitespace(texts)
    tokens = np.insert(words.values >> 1, words.offsets[1:], _END_TOKEN)
    return Ragged(tokens, words.offsets + np.arange(len(words.offsets)))


def _fit_unigram_model(texts: DataFrame) -> tuple[KeyTable, int]:
    """Return the smoothed log10 probability of every token, and the number of training tokens."""
    counts = materialize(count_keys(texts, "learned", _tokens), "words")
    train_count = F.col("marked")
    total, vocab_size = counts.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    table = counts.select(
        "key",
        "uses",
        F.log10((train_count + 0.5) / (total + 0.5 * (vocab_size + 1))).alias(
            "word_log10_probability"
        ),
        F.lit(1.0).alias("n_tokens"),
        (train_count > 0).cast("double").alias("n_known"),
    )
    return KeyTable(_tokens, table), total
