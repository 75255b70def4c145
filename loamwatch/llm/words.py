"""Tokenize text batches into words and n-grams, stored as 64-bit hashes of their UTF-8 bytes."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loamwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _LETTER, _SIGN = 0, 1, 2


def _byte_classes(signs_are: int) -> bytes:
    """Build a lookup table from byte to character class. Non-ASCII bytes count as letters."""
    chars = [bytes([code]) for code in range(128)]
    ascii_classes = [
        _SPACE if c.isspace() else _LETTER if c.isalnum() else signs_are for c in chars
    ]
    return bytes(ascii_classes + [_LETTER] * 128)


# Split on whitespace only, also split on ASCII punctuation, or keep punctuation runs as tokens.
_WHITESPACE_SPLIT_CLASSES = _byte_classes(signs_are=_LETTER)
_DROP_PUNCTUATION_CLASSES = _byte_classes(signs_are=_SPACE)
_KEEP_PUNCTUATION_CLASSES = _byte_classes(signs_are=_SIGN)

# The Latin-1, general and CJK punctuation ranges, and their UTF-8 lead bytes.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_UNICODE_PUNCTUATION_LEAD_BYTES = (b"\xc2", b"\xe2", b"\xe3")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert string or binary values to a ragged byte array. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def pack_binary(rows: Ragged) -> pa.Array:
    """Pack each row's raw bytes into one Arrow binary value."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.binary(), rows.rows, buffers)


def unpack_binary(packed: pa.Array, dtype: type | np.dtype) -> Ragged:
    """Unpack binary values into rows of ``dtype``. Inverse of :func:`pack_binary`."""
    data, offsets = to_ragged_bytes(packed)
    return Ragged(data.view(dtype), offsets // np.dtype(dtype).itemsize)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the tokens."""
    return _tokenize_and_hash(pc.ascii_lower(texts), _WHITESPACE_SPLIT_CLASSES)


def tokenize_with_punctuation(texts: pa.Array) -> Ragged:
    """Like :func:`tokenize_whitespace`, but each run of ASCII punctuation is a separate token."""
    return _tokenize_and_hash(pc.ascii_lower(texts), _KEEP_PUNCTUATION_CLASSES)


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Hash lowercased alphanumeric tokens, ignoring whitespace and punctuation."""
    return _tokenize_and_hash(_normalize_texts(texts), _DROP_PUNCTUATION_CLASSES)


def tokenize_with_stems(texts: pa.Array, stem_bytes: Iterable[int]) -> list[Ragged]:
    """Return :func:`tokenize_alphanumeric` hashes, then stem hashes per size in ``stem_bytes``.

    A stem is a token prefix of up to eight bytes, which groups inflected forms in any language.
    Tokens shorter than the stem size are skipped. Stem hashes are distinct from token hashes.
    """
    data, starts, lengths = _word_spans(
        _normalize_texts(texts), _DROP_PUNCTUATION_CLASSES
    )
    prefixes = starts.holding(sliding_uint64(data)[starts.values])

    def hash_stems(size: int) -> Ragged:
        eligible = prefixes.where(lengths >= size)
        return eligible.holding(mix64(eligible.values & _LOW_BYTE_MASKS[size]))

    return [
        starts.holding(_hash_spans(data, starts.values, lengths)),
        *map(hash_stems, stem_bytes),
    ]


def ngrams(tokens: Ragged, size: int, whole_if_shorter: bool = False) -> Ragged:
    """Hash every n-gram of ``size`` consecutive tokens.

    Rows with fewer tokens produce no n-grams, unless ``whole_if_shorter`` is set, in which case a
    non-empty row produces a single hash of all its tokens.
    """
    counts = np.maximum(tokens.lengths - size + 1, 0)
    short_rows = np.flatnonzero((counts == 0) & (tokens.lengths > 0) & whole_if_shorter)
    counts[short_rows] = 1
    short_starts = tokens.offsets[short_rows]
    short_lengths = tokens.lengths[short_rows]
    hashes = tokens.values.copy()
    for step in range(1, size):
        finished_starts = short_starts[short_lengths <= step]
        finished_hashes = hashes[finished_starts]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += tokens.values[step:]
        hashes[finished_starts] = finished_hashes
    return Ragged(
        mix64(hashes[concat_ranges(tokens.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def distinct_per_row(keys: Ragged) -> Ragged:
    """Deduplicate the keys within each row and return them in ascending order."""
    sorted_keys = keys.holding(keys.values.copy())
    for row_index in range(keys.rows):
        sorted_keys.row(row_index).sort()
    is_first = np.ones(len(sorted_keys.values) + 1, bool)
    is_first[1:-1] = sorted_keys.values[1:] != sorted_keys.values[:-1]
    is_first[keys.offsets] = True
    return sorted_keys.where(is_first[:-1])


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces."""
    raw = to_ragged_bytes(texts).values.tobytes()
    if any(lead_byte in raw for lead_byte in _UNICODE_PUNCTUATION_LEAD_BYTES):
        texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    return pc.utf8_lower(texts)


def _tokenize_and_hash(texts: pa.Array, class_table: bytes) -> Ragged:
    data, starts, lengths = _word_spans(texts, class_table)
    return starts.holding(_hash_spans(data, starts.values, lengths))


def _word_spans(
    texts: pa.Array, class_table: bytes
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the byte buffer, token start offsets (grouped by text) and token lengths.

    A token is a run of bytes in the same non-whitespace character class.
    """
    data, offsets = to_ragged_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_indices]
    return (
        data,
        Ragged(starts, np.searchsorted(starts, offsets)),
        boundaries[token_indices + 1] - starts,
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in eight-byte chunks, vectorized across all spans regardless of length."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += Ragged(
        mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts),
    ).reduce()
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64
