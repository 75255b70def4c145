"""Byte-level BPE encoding and decoding for vocabularies with an end-of-word suffix.

Output matches the ``tokenizers`` library for the same file. Each task splits its texts on
whitespace, then deduplicates the chunks and words in a batch so that each is processed only once.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import Ragged, lengths_to_offsets
from loamwatch.llm.merges import BpeMerges
from loamwatch.llm.tasks import map_column, map_texts, broadcast_model
from loamwatch.llm.words import pack_binary, to_ragged_bytes, unpack_binary

# Required tokenizer configuration. It guarantees that no word spans whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Matches anything outside the Latin ranges whose composition, lowercasing and character classes
# are stable across Unicode versions.
_NON_PLAIN_CHAR_PATTERN = r"[^\x21-\x7E\x{A1}-\x{24F}]"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + rank): byte
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_ID_TYPE = np.dtype("<u4")
# Larger batches contain more repeated words, which makes deduplication more effective.
_ENCODE_CHUNK_BYTES = 2**22


class Tokenizer:
    """A BPE tokenizer built from a ``tokenizers`` JSON config. Rejects unsupported configs."""

    def __init__(self, config: dict):
        _validate_definition(config)
        model = config["model"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        tokens = [
            *alphabet,
            *(char + (model["end_of_word_suffix"] or "") for char in alphabet),
        ]
        tokens += ["".join(pair) for pair in model["merges"]]
        token_index = {token: index for index, token in enumerate(tokens)}
        pairs = np.array(
            [token_index[part] for pair in model["merges"] for part in pair], np.int64
        )
        pairs = pairs.reshape(-1, 2)
        if (
            len(token_index) < len(tokens)
            or (pairs.T >= 512 + np.arange(len(pairs))).any()
        ):
            raise ValueError(
                "word ends must be marked, and each merge must make a new token"
            )
        self._merges = BpeMerges(512, pairs)
        self._ids = np.array([model["vocab"][token] for token in tokens], _ID_TYPE)
        id_to_token = {
            id_: token for token, id_ in (model["vocab"] | self._added).items()
        }
        self._names = pa.array(
            [id_to_token.get(id_) for id_ in range(max(id_to_token) + 2)]
        )

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Tokenizer":
        """Load a local tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` env var."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each text."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        distinct = chunks.flatten().dictionary_encode()
        ids = self._encode_chunks(distinct.dictionary).take(distinct.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[chunks.offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to space-separated tokens, skipping unknown IDs."""
        known = np.asarray(self._names.is_valid()).take(ids.values, mode="clip") & (
            ids.values >= 0
        )
        ids = ids if known.all() else ids.where(known)
        return pc.binary_join(ids.holding(self._names.take(ids.values)).to_arrow(), " ")

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        needs_fallback = pc.match_substring_regex(chunks, _NON_PLAIN_CHAR_PATTERN)
        for added_token in self._added:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, added_token)
            )
        order = np.argsort(np.asarray(needs_fallback), kind="stable")

        # Flatten all chunks into one word list, terminating each chunk with a newline sentinel.
        plain = to_ragged_bytes(
            pc.binary_join_element_wise(
                chunks.filter(pc.invert(needs_fallback)), "", "\n"
            )
        )
        words = regex.findall(
            _WORD_PATTERN + r"|\n", str(plain.values, "utf-8").lower()
        )
        for chunk in chunks.filter(needs_fallback).to_pylist():
            words += [*self._words_of(chunk), "\n"]
        words = pa.array(words, pa.string())
        chunk_ends = np.flatnonzero(pc.equal(words, "\n"))

        distinct = words.dictionary_encode()
        ids = self._encode_words(distinct.dictionary).take(distinct.indices.to_numpy())
        return Ragged(ids.values, np.append(0, ids.offsets[chunk_ends])).take(
            np.argsort(order)
        )

    def _words_of(self, chunk: str) -> list[str]:
        """Pre-tokenize using ``tokenizers``' Unicode tables. Added tokens get a newline prefix."""
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                words.append("\n" + part)
                continue
            normalized = self._library.normalizer.normalize_str(part)
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(
                normalized
            ):
                words.append(bytes(map(_CHAR_TO_BYTE.get, pre_token)).decode())
        return words

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_special = np.asarray(pc.starts_with(words, "\n"))
        data, offsets = to_ragged_bytes(words.filter(~is_special))
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        tokens = self._merges.encode(Ragged(symbols, offsets))

        specials = [word[1:] for word in words.filter(is_special).to_pylist()]
        added_ids = np.array(
            [self._added[token] for token in specials if token], _ID_TYPE
        )
        lengths = np.append(
            tokens.lengths, np.array([bool(token) for token in specials], np.int64)
        )
        ids = Ragged(
            np.append(self._ids[tokens.values], added_ids), lengths_to_offsets(lengths)
        )
        return ids.take(
            np.argsort(np.argsort(is_special, kind="stable"), kind="stable")
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._splitter)

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def with_token_ids(
    documents: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens`` for each text, without truncation or a shuffle.

    IDs are stored as an array or, if ``packed``, as a binary of little-endian uint32 values that
    training jobs can memory-map. Special tokens are recognised in the text but never inserted.
    Null and whitespace-only texts produce no tokens.
    """
    tokenizer_bc = broadcast_model(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return (
            pack_binary(ids)
            if packed
            else ids.holding(ids.values.view(np.int32)).to_arrow()
        )

    ids = map_texts(encode, "binary" if packed else "array<int>", _ENCODE_CHUNK_BYTES)
    token_count = (
        F.length("token_ids") / _ID_TYPE.itemsize if packed else F.size("token_ids")
    )
    return documents.withColumn("token_ids", ids).withColumn(
        "n_tokens", token_count.cast("long")
    )


def with_decoded(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` from array or packed ``token_ids``. Nulls yield no tokens."""
    tokenizer_bc = broadcast_model(tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        if pa.types.is_list(ids.type):
            ragged_ids = Ragged.from_arrow(ids).holding(
                ids.flatten().fill_null(-1).to_numpy()
            )
            return tokenizer_bc.value.decode(ragged_ids)
        return tokenizer_bc.value.decode(unpack_binary(ids, _ID_TYPE))

    return df.withColumn("decoded", map_column("token_ids", decode, "string"))


def _validate_definition(config: dict) -> None:
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or config["decoder"]
        or any(
            t[option] for t in config["added_tokens"] for option in _ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with marked word ends is supported"
        )
