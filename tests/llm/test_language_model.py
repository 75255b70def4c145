"""Test distributed context-tree weighting (CTW) against a reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loamwatch.llm import key_tables
from loamwatch.llm.language_model import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    make_documents_df,
    spaced,
    with_conflicting_columns,
)


class ReferenceCTW:
    """Sequential CTW, in which a bit's probability is the ratio of two weighted probabilities."""

    def __init__(self, depth: int):
        self.depth = depth
        # Per node: zero count, one count, log estimate, and the log weighted probabilities
        # of its children and of the node itself.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def log10(self, text: str | None, learn: bool = False) -> float:
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_pos in range(8):
                path = [
                    (bits[:bit_pos], data[pos - d : pos])
                    for d in range(self.depth, -1, -1)
                ]
                log_prob += self._step(path, int(bits[bit_pos]), learn)
        return log_prob / math.log(10)

    def _step(self, path: list, bit: int, learn: bool) -> float:
        delta = None
        for key in path:
            zeros, ones, estimate, children, prev_weighted = self.nodes[key]
            estimate += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            weighted = estimate
            if delta is not None:
                children += delta
                abs_diff = abs(estimate - children)
                weighted = max(estimate, children) + math.log(
                    (1 + math.exp(-abs_diff)) / 2
                )
            delta = weighted - prev_weighted
            if learn:
                self.nodes[key] = (
                    zeros + 1 - bit,
                    ones + bit,
                    estimate,
                    children,
                    weighted,
                )
        return delta


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 300), (6, 2**19)])
def test_scores_match_reference_implementation(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(key_tables, "MAX_BROADCAST_KEYS", broadcast_keys)
    texts = [
        *(generate_text(seed, 60) for seed in range(12)),
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 60),
    ]
    input_df = with_conflicting_columns(documents(spark, texts))
    scores = collect_by_id(score_texts(input_df, F.col("doc_id") % 3 > 0, depth))

    model = ReferenceCTW(depth)
    word_counts = Counter()
    for text in (text for doc_id, text in enumerate(texts) if doc_id % 3):
        model.log10(text, learn=True)
        word_counts.update([*spaced(text), None])
    normalizer = word_counts.total() + 0.5 * (len(word_counts) + 1)
    for doc_id, text in enumerate(texts):
        row, tokens = scores[doc_id], [*spaced(text), None]
        assert row.log10_probability == pytest.approx(model.log10(text), rel=1e-8)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), word_counts.total())
        assert row.n_known == sum(token in word_counts for token in tokens)
        unigram_log10 = sum(
            math.log10((word_counts[token] + 0.5) / normalizer) for token in tokens
        )
        assert row.word_log10_probability == pytest.approx(unigram_log10, rel=1e-12)


def test_held_out_text_compresses_better_than_noise_and_long_text_is_not_truncated(
    spark,
):
    texts = [
        generate_text(1, 400),
        generate_text(1, 400)[::-1],
        generate_text(2, 400_000),
    ]
    scores = collect_by_id(score_texts(documents(spark, texts), F.col("doc_id") == 2))
    assert scores[0].bits_per_byte < 2.2 < 5 < scores[1].bits_per_byte
    assert (scores[2].n_bytes, scores[2].n_tokens) == (len(texts[2].encode()), 400_001)


def test_untrained_model_scores_eight_bits_per_byte_with_duplicates_and_nulls(spark):
    df = make_documents_df(spark, [(1, "abc"), (1, "abc"), (None, "é"), (None, None)])
    scores = score_texts(df, F.lit(None).cast("boolean")).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx([8] * 4)
    assert {(row.n_known, row.train_tokens) for row in scores} == {(0, 0)}


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
