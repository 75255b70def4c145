"""Test speculative BPE encoding and decoding against the tokenizers library."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loamwatch.llm.arrays import Ragged
from loamwatch.llm.jobs import VOCABULARY_FILE
from loamwatch.llm.merges import BpeMerges
from loamwatch.llm.tokenizer import Tokenizer, with_decoded, with_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

PIECES = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "''",
    " ",
    "Σ",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 12.5% <|endoftext|>a<|startoftext|><|endoftext|>!!'re ½² ª ŉ",
    "ab" * 40_000,
    "!" * 999,
    generate_text(1, 3000).replace(" ", ""),
    generate_text(2, 20_000),
]


@pytest.fixture(scope="module")
def own() -> Tokenizer:
    return Tokenizer.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer, reference, texts: list) -> None:
    expected = [
        encoding.ids
        for encoding in reference.encode_batch([text or "" for text in texts])
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_arrow().to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(PIECES)).map("".join), max_size=5
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_matches_library_on_arbitrary_texts(own, library, texts):
    assert_tokenizers_match(own, library, texts)


def test_matches_library_on_low_code_points_in_context(own, library):
    assert_tokenizers_match(
        own, library, [f"A{c}b {c}{c} 1{c}'s.{c}" for c in map(chr, range(0x600))]
    )


def test_matches_library_on_every_vocabulary_token(own, library):
    tokens = [token.removesuffix("</w>") for token in library.get_vocab()]
    assert_tokenizers_match(
        own,
        library,
        [
            f"{token} {token}{next_token}"
            for token, next_token in zip(tokens, tokens[1:])
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_verify_accepts_candidate_iff_it_matches_reference_bpe(seed):
    rng = np.random.default_rng(seed)
    vocab = ["a", "b"]
    merge_pairs = []
    while len(merge_pairs) < 12:
        left, right = rng.integers(len(vocab), size=2)
        if len(token := vocab[left] + vocab[right]) < 6 and token not in vocab:
            vocab.append(token)
            merge_pairs.append((left, right))
    merges = BpeMerges(2, np.array(merge_pairs))
    words = [
        rng.integers(2, size=size).tolist() for size in [*range(1, 12)] * 20 + [70, 300]
    ]

    def apply_merges(word: list[int]) -> list[int]:
        while matches := [
            (merge_pairs.index(p), pos)
            for pos, p in enumerate(pairwise(word))
            if p in merge_pairs
        ]:
            rank, pos = min(matches)
            word = [*word[:pos], 2 + rank, *word[pos + 2 :]]
        return word

    symbols = Ragged.from_arrow(pa.array(words))
    expected = list(map(apply_merges, words))
    candidates = merges.longest_matches(symbols)
    right = [
        ids == expected_ids
        for ids, expected_ids in zip(candidates.to_arrow().to_pylist(), expected)
    ]
    assert merges.verify(candidates).tolist() == right and any(right)
    assert merges.merge(symbols).to_arrow().to_pylist() == expected
    assert merges.encode(symbols).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_is_encoded_and_decoded_without_shuffle(spark, own, library, packed):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = with_decoded(with_token_ids(input_df, own, packed), own)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = library.encode(row.text or "").ids
        assert row.token_ids == (np.array(ids, "<u4").tobytes() if packed else ids)
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, False))


def test_decode_skips_null_and_unknown_ids(spark, own):
    df = spark.createDataFrame(
        [(None,), ([320, None, -1, 10**6, 320],)], "token_ids array<int>"
    )
    assert [row.decoded for row in with_decoded(df, own).collect()] == [
        "",
        "a</w> a</w>",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, own, library):
    # The malformed text is synthetic test data.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        with_token_ids(malformed_df, own).first().token_ids
        == library.encode("a\ufffdb").ids
    )


def test_empty_input_returns_no_tokens(spark, own):
    assert with_token_ids(documents(spark, []), own).collect() == []


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        Tokenizer.load("byte_bpe_50k.json")
