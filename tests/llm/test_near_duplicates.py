"""Test near-duplicate grouping against brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loamwatch.llm import frames, near_duplicates
from loamwatch.llm.minhash import SimilaritySettings
from loamwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    make_documents_df,
    spaced,
    with_conflicting_columns,
)

STRICT_SIMILARITY = SimilaritySettings(shingle_words=3, percent=85)


def deduplicate_brute_force(texts: list, similarity: SimilaritySettings) -> list[tuple]:
    size = similarity.shingle_words
    shingles = [
        {
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(spaced, texts)
    ]
    group_ids = list(range(len(shingles)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if (
            a
            and group_ids[i] != group_ids[j]
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(shingles))
    ]


def make_adversarial_corpus() -> list:
    """Build a shuffled corpus that is hard to deduplicate.

    It contains variants near the similarity threshold (without their original), a chain of
    successive edits, texts with a shared footer, exact duplicates and edge cases.
    """
    variants = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 6)
        for seed in range(150)
    ]
    edit_chain = [generate_text(2, 120)]
    for seed in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], 1000 + seed, 2))
    footer = generate_text(3, 40)
    with_footer = [
        f"{generate_text(100 + seed, 3 + seed)} {footer}" for seed in range(30)
    ]
    texts = [
        *variants,
        *edit_chain,
        *with_footer,
        *[generate_text(4, 50)] * 120,
        generate_text(4, 50).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    return [texts[i] for i in np.random.default_rng(0).permutation(len(texts))]


def test_groups_match_brute_force(spark):
    texts = make_adversarial_corpus()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), STRICT_SIMILARITY
    )
    assert sorted(groups_df.collect()) == deduplicate_brute_force(
        texts, STRICT_SIMILARITY
    )


def test_groups_match_brute_force_with_small_tiles_and_cells_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 8)
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 2000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    texts = make_adversarial_corpus()
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert sorted(groups_df.collect()) == deduplicate_brute_force(
        texts, SimilaritySettings()
    )


def test_documents_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 4)
    tiles, make_tiles = [], near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[0],
    )
    texts = [
        f"{generate_text(seed, 25)} {generate_text(-1000, 100)}" for seed in range(500)
    ]
    texts += [f"{text} more" for text in texts[:100]]
    groups_df = find_near_duplicate_groups(documents(spark, texts), STRICT_SIMILARITY)
    assert sorted(groups_df.collect()) == deduplicate_brute_force(
        texts, STRICT_SIMILARITY
    )
    # Filtering leaves only a few small buckets. Without it, each text would be in hundreds of tiles.
    assert tiles[0].count() < len(texts)


def test_threshold_is_exact_and_null_or_duplicate_ids_are_grouped_by_text(spark):
    words = [f"w{i}" for i in range(102)]
    long_text = generate_text(5, 200_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:87])),
        (3, " ".join(words[16:])),
        (None, " ".join(words)),
        (None, "alone without an id"),
        (4, "one id"),
        (4, "one id"),
        (4, long_text),
        (0, f"{long_text} and more"),
    ]
    actual = (
        find_near_duplicate_groups(make_documents_df(spark, rows), STRICT_SIMILARITY)
        .drop("n_shingles")
        .collect()
    )
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (None, 1, False),
        (None, None, True),
    ]
    expected += [(4, 4, True), (4, 4, True), (4, 0, False), (0, 0, True)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(6, 200)
    rows = [
        (7, text),
        (5, replace_random_words(text, 1, 1)),
        (5, replace_random_words(text, 1, 1)),
        (8, None),
        (9, None),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(deduplicated_df.select("doc_id", "key").collect()) == [
        (n, "key") for n in (5, 8, 9)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
@pytest.mark.parametrize("miss", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_is_within_miss_probability(percent, miss):
    similarity = SimilaritySettings(percent=percent, miss_probability=miss)
    jaccard = percent / 100
    batch_pmf = [
        math.comb(32, k) * jaccard**k * (1 - jaccard) ** (32 - k) for k in range(33)
    ]
    unpruned_mass = np.ones(1)
    for min_matches in similarity.least_matches:
        unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
        unpruned_mass[:min_matches] = 0
    num_bands, rows_per_band = similarity.bands
    assert 1 - unpruned_mass.sum() + (1 - jaccard**rows_per_band) ** num_bands <= miss


def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned():
    num_pairs = 400
    words = [[f"p{pair}w{word}" for word in range(100)] for pair in range(400)]
    similarity = SimilaritySettings(shingle_words=1, percent=85)
    texts = [" ".join(row[:num_words]) for num_words in (100, 85, 55) for row in words]
    signatures = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
    left = np.arange(num_pairs)
    match_rates = (signatures[left] == signatures[left + num_pairs]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.85, abs=0.005)
    assert match_rates.std() == pytest.approx(math.sqrt(0.85 * 0.15 / 256), rel=0.15)
    assert len(similarity.survivors(signatures, left, left + num_pairs)) == num_pairs
    assert len(similarity.survivors(signatures, left, left + 2 * num_pairs)) == 0
