"""Test the vectorised helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loamwatch.llm.arrays import KeyIndex, Ragged
from loamwatch.llm.frames import bounded_sample, labelled_sample
from loamwatch.llm.tasks import map_groups
from loamwatch.llm.words import (
    tokenize_alphanumeric,
    distinct_per_row,
    ngrams,
    tokenize_whitespace,
    tokenize_with_stems,
)
from loamwatch.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, spaced

TEXTS = st.lists(st.none() | st.text("abA é\0\t\n\x1c🙂", max_size=40), max_size=8)


def assert_hashes_one_to_one(hashes, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    pairs = set(zip(hashes.values.tolist(), (item for row in expected for item in row)))
    assert len(pairs) == len(dict(pairs)) == len({item for _, item in pairs})


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_map_one_to_one_to_hashes(texts):
    texts = [*texts, *EDGE_CASE_TEXTS, "abcdefgh12345678 12345678abcdefgh"]
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert_hashes_one_to_one(
        tokenize_whitespace(sliced), [spaced(text) for text in texts]
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_ngrams_do_not_cross_document_boundaries(texts, size):
    expected = [
        [
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(spaced, texts)
    ]
    ngram_hashes = ngrams(
        tokenize_whitespace(pa.array(texts, pa.string())), size, whole_if_shorter=True
    )
    assert_hashes_one_to_one(ngram_hashes, expected)
    assert distinct_per_row(ngram_hashes).lengths.tolist() == [
        len(set(row)) for row in expected
    ]


def test_tokenize_alphanumeric_ignores_case_whitespace_and_punctuation():
    words = tokenize_alphanumeric(
        pa.array(["école l ami 42", "“ÉCOLE”, l’ami — (42)!"])
    )
    assert words.row(0).tolist() == words.row(1).tolist()


@given(st.lists(st.none() | st.text("abé ", max_size=40), max_size=8))
@settings(deadline=None, database=None)
def test_stems_are_byte_prefixes_of_sufficiently_long_words(texts):
    expected = [
        [
            *words,
            *(
                w.encode()[:size]
                for size in (2, 8)
                for w in words
                if len(w.encode()) >= size
            ),
        ]
        for words in map(spaced, texts)
    ]
    words_and_stems = tokenize_with_stems(pa.array(texts, pa.string()), (2, 8))
    assert_hashes_one_to_one(Ragged.side_by_side(words_and_stems), expected)


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-3, 3)))
@settings(deadline=None, database=None)
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    positions = {key: pos for pos, key in enumerate(keys)}
    actual = KeyIndex(np.array(list(keys), np.int64)).find(
        np.array([*keys, *probe_keys], np.int64)
    )
    assert actual.tolist() == [positions.get(key, -1) for key in [*keys, *probe_keys]]


def test_key_index_resolves_collisions():
    keys = np.random.default_rng(0).permutation(2**20)[:200_000] ** 3
    assert (KeyIndex(keys).find(keys) == np.arange(len(keys))).all()


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"], return_counts=True)
        yield pa.record_batch({"key": keys, "size": counts})

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = map_groups(df, "key", count_by_key, "key long, size long").collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]


def test_bounded_sample_is_independent_of_partitioning(spark):
    dfs = [spark.range(0, 5000, 1, num_partitions) for num_partitions in (1, 7)]
    first, second = (bounded_sample(df, "id", 50, total=5000).collect() for df in dfs)
    assert first == second and len(first) == 50


def test_labelled_sample_returns_one_row_per_id_with_conflicting_or_null_labels(spark):
    documents_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "c"), (2, "c"), (3, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample_df = labelled_sample(documents_df, labels_df, "toxic", 10).select(
        "doc_id", "text", "label"
    )
    assert Counter(map(tuple, sample_df.collect())) == {
        (1, "a", True): 1,
        (2, "c", False): 1,
    }
