"""Tests for the toxicity and quality classifiers, using held-out texts and reference formulas."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loamwatch.llm.quality import QualitySettings, fit_quality, with_quality
from loamwatch.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

# These insults are made up for the test.
INSULTS = ["grumblewort", "snarkfish", "blightling", "mudwit", "drosselk"]
TRAINING_SIZE = 600


def labels(spark, column: str, values: list):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {column} int")


def rude(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [generate_text(seed, 80), *rng.choices(INSULTS, k=rng.randint(1, 4))]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [generate_text(seed, 80) if seed % 5 else rude(seed) for seed in range(800)]
    y_true = [int(seed % 5 == 0) for seed in range(800)]
    model = fit_toxicity(
        documents(spark, texts), labels(spark, "toxic", y_true[:TRAINING_SIZE])
    )
    return texts, y_true, model


def test_toxicity_classifies_held_out_texts_by_exact_nearest_neighbors(spark, toxicity):
    texts, y_true, model = toxicity
    results = collect_by_id(
        with_toxicity(documents(spark, texts), model).select("doc_id", "toxicity.*")
    )
    terms = [
        word[:size] for word in INSULTS for size in range(4, min(len(word), 8) + 1)
    ]
    terms += [*INSULTS, ""]
    counts = np.array(
        [[f" {text}".count(f" {term}") for term in terms] for text in texts]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    counts[~counts[:, :-1].any(axis=1)] = 0
    vectors = np.where(counts, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for doc_id in range(TRAINING_SIZE, len(texts)):
        cosines, (_, score, neighbors) = (
            vectors[:TRAINING_SIZE] @ vectors[doc_id],
            results[doc_id],
        )
        assert abs(score - y_true[doc_id]) < 0.05
        similarities = [neighbor.similarity for neighbor in neighbors]
        assert similarities == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:3]
        )
        assert similarities == pytest.approx(
            [cosines[neighbor.doc_id] for neighbor in neighbors]
        )


def test_toxicity_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(1)
    texts = [
        generate_text(seed, 40) if seed % 15 else rude(seed) for seed in range(6000)
    ]
    y_true = [int(rng.random() < (0.02 if seed % 15 else 0.7)) for seed in range(6000)]
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", y_true))
    held_out = [
        [make_text(seed) for seed in range(7000, 7200)]
        for make_text in (rude, lambda s: generate_text(s, 40))
    ]
    mean_scores = [
        np.mean(model.judge(pa.array(group)).field("score")) for group in held_out
    ]
    assert mean_scores == [pytest.approx(0.7, abs=0.07), pytest.approx(0.02, abs=0.01)]


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    neutral_text = " ".join(f"subject{i}" for i in range(300))
    texts = [generate_text(seed, 80) if seed % 5 else rude(seed) for seed in range(400)]
    y_true = [int(seed % 5 == 0) for seed in range(400)] + [1] * 50
    texts += [
        f"{replace_random_words(neutral_text, seed, 1)} mudwit" for seed in range(50)
    ]
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", y_true))
    assert model.judge(pa.array([neutral_text]))[0]["score"].as_py() < 0.1


def test_detects_unseen_insult_variant_by_stem(spark):
    texts = [
        generate_text(seed, 60) + ("" if seed % 5 else f" mudwit{seed}")
        for seed in range(200)
    ]
    y_true = [int(seed % 5 == 0) for seed in range(200)]
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", y_true))
    held_out = [f"{generate_text(300, 60)} {word}" for word in ("Mudwittery", "mud")]
    assert np.round(model.judge(pa.array(held_out)).field("score")).tolist() == [1, 0]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # These insults are made up for the test. Including their stems, they produce 3,000 terms.
    insults = [f"{i:04}mudwit" for i in range(500)]
    chunks = [insults[start : start + 10] for start in range(0, 500, 10)]
    groups = chunks[:40] * 8 + chunks[40:] * 6
    texts = [f" x{i} ".join(group) for i, group in enumerate(groups)]
    y_true = [1] * len(texts) + [0] * 2000
    texts += [generate_text(seed, 20) for seed in range(2000)]
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", y_true))
    held_out = pa.array([f"{generate_text(3000, 10)} {insult}" for insult in insults])
    assert np.round(model.judge(held_out).field("score")).sum() == len(insults)


def test_distinguishes_single_mention_in_long_text_from_abuse(spark):
    def make_abusive_text(seed: int) -> str:
        return generate_text(seed, 30) + " mudwit" * (2 + seed % 3)

    def make_mention_text(seed: int) -> str:
        return f"{generate_text(seed, 2000 + seed)} mudwit"

    factories = (
        [make_abusive_text] * 60
        + [make_mention_text] * 20
        + [lambda seed: generate_text(seed, 30)] * 600
    )
    texts = [make_text(seed) for seed, make_text in enumerate(factories)]
    y_true = [int(make_text is make_abusive_text) for make_text in factories]
    model = fit_toxicity(documents(spark, texts), labels(spark, "toxic", y_true))
    scores = model.judge(
        pa.array([make_abusive_text(900), make_mention_text(901)])
    ).field("score")
    assert np.round(scores).tolist() == [1, 0]


def test_drop_toxic_scans_full_text_and_keeps_edge_cases_without_shuffle(
    spark, toxicity
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm"),
        (3, "x"),
        (50, f"{generate_text(0, 200_000)} MUDWIT!"),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = drop_toxic(input_df, toxicity[2])
    assert (
        filtered_df.columns == input_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(rows[:-1])


def test_fit_toxicity_respects_max_examples(spark, toxicity):
    texts, y_true, _ = toxicity
    settings = ToxicitySettings(max_examples=100)
    model = fit_toxicity(
        documents(spark, texts), labels(spark, "toxic", y_true), settings
    )
    assert len(model.doc_ids) == 100


@pytest.mark.parametrize(
    ("texts", "verdicts"),
    [([], []), (EDGE_CASE_TEXTS, [None]), (EDGE_CASE_TEXTS, [0] * 9)],
)
def test_drop_toxic_keeps_all_rows_without_toxic_examples(spark, texts, verdicts):
    documents_df = documents(spark, texts)
    model = fit_toxicity(documents_df, labels(spark, "toxic", verdicts))
    assert drop_toxic(documents_df, model).count() == len(texts)


def generate_low_quality_text(seed: int) -> str:
    """Generate text that is deliberately degraded with symbol noise or repeated words."""
    words = generate_text(seed, 60).split()
    variants = [" ~~ ".join(words), "?? ".join(words), " ".join(sorted(words[:6] * 10))]
    return variants[seed % 3]


def test_quality_model_is_sparse_partition_invariant_and_accurate_on_held_out_texts(
    spark,
):
    texts = [
        generate_text(seed, 60) if seed % 4 else generate_low_quality_text(seed)
        for seed in range(800)
    ]
    y_true = [int(seed % 4 > 0) for seed in range(800)]
    documents_df = documents(spark, texts)
    labels_df = labels(spark, "quality", y_true[:TRAINING_SIZE])
    settings = QualitySettings(shard_examples=200)
    model = fit_quality(with_conflicting_columns(documents_df), labels_df, settings)
    assert model.weights == pytest.approx(
        fit_quality(documents_df.repartition(5), labels_df, settings).weights
    )
    num_features = len(
        np.unique(settings.features(pa.array(texts[:TRAINING_SIZE])).terms.values)
    )
    assert 0 < np.count_nonzero(model.weights) < num_features / 5

    scored_df = with_quality(documents_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert [
        round(row.quality) for row in sorted(scored_df.collect())[TRAINING_SIZE:]
    ] == y_true[TRAINING_SIZE:]


def test_updates_match_reference_ftrl_proximal():
    settings = QualitySettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    rng = random.Random(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(200):
        x = {feature: rng.random() for feature in rng.sample(range(6), 3)}
        settings.update(state, np.array(list(x)), np.array(list(x.values())), 0 in x)
        soft_thresholded = {
            i: math.copysign(0.3, z[i]) - z[i] if abs(z[i]) > 0.3 else 0 for i in x
        }
        w = {i: soft_thresholded[i] / ((1 + n[i] ** 0.5) / 0.5 + 0.2) for i in x}
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - (0 in x)) * x[i]
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += g * g
    assert state == pytest.approx(np.array([z, n]))


def test_quality_score_is_independent_of_other_rows(spark):
    documents_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x"), (3, "x x")]
    )
    model = fit_quality(
        documents_df, labels(spark, "quality", [0, 0, None, 1, 1, 1, 1, 1, 1, 0, 0])
    )
    results = with_quality(documents_df, model).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 3
    for row in results:
        expected_score = model.scores(pa.array([row.text], pa.string()))[0].as_py()
        assert 0 <= row.quality <= 1 and row.quality == pytest.approx(expected_score)


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_quality_score_is_neutral_without_training_examples(spark, texts):
    documents_df = documents(spark, texts)
    scored_df = with_quality(
        documents_df, fit_quality(documents_df, labels(spark, "quality", []))
    )
    assert [row.quality for row in scored_df.collect()] == [0.5] * len(texts)
