"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram verification.

Questions and answers are split into *spans*, which are the entries of a BM25 index. Documents are
split into overlapping *passages* of twice the span length, so a copied span is fully contained in
one of them. Each passage is a query, for which block-max WAND retrieves all spans above a
threshold. The surrounding text is then checked for n-gram overlap with the question and answer.

An excerpt that crosses a span boundary, or has only common words, can score below any threshold.
The items' n-grams are therefore indexed too, and matching passages are verified regardless of score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loamwatch.llm.arrays import (
    KeyIndex,
    Ragged,
    SparseRows,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    run_starts,
    tally,
)
from loamwatch.llm.block_max import BlockMaxIndex
from loamwatch.llm.frames import explode_range, num_chunks, temp_column_name
from loamwatch.llm.tasks import map_column, map_texts, broadcast_model, sanitize_utf8
from loamwatch.llm.words import tokenize_alphanumeric, ngrams
from loamwatch.workspace import materialize

# Unrelated spans share few terms, so the upper bounds of larger blocks would prune little.
_BLOCK_SIZE = 4
_POSITIONS_PER_BATCH = 2**20
_ITEM_PARTS = ["question", "answer"]
_SPAN_KEY_COLUMNS = ["item", "part", "span"]
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "question_leaked": pa.bool_(),
        "answer_leaked": pa.bool_(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "bm25_share": pa.float64(),
        "first_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. All lengths are in words (lowercased alphanumeric tokens).

    A span is retrieved if a passage reaches ``min_bm25_share`` of the span's score against itself.
    An item's word is matched if it is part of ``ngram`` consecutive words that also occur in the
    text. A question or answer has leaked if a ``min_overlap`` fraction of its words match, or
    ``sure_words`` consecutive words do; if that run extends from the question into the answer, both
    have leaked. Either way, ``min_words`` of the item must match, or all words of a shorter item.
    Items with fewer than ``ngram`` words are indistinguishable from ordinary text and are never
    reported. A leak within a window of the item's length is reported regardless of its BM25 score.

    Each index holds about ``index_words`` words. Larger benchmarks are sharded across several
    indexes, which does not change the result.
    """

    min_bm25_share: float = 0.35
    ngram: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    span_words: int = 32
    k1: float = 1.2
    b: float = 0.75
    index_words: int = 2**20


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per ``documents`` row and benchmark item that has leaked into its text.

    ``items`` has ``item_id`` and either ``question`` and ``answer``, or only ``text``, whose last
    third is then treated as the answer, as in a completion task. Each output row has both ids, leak
    flags and word overlap ratios for the question and answer, and the normalized BM25 score and
    word offset of the best passage.

    Null texts, questions and answers are treated as empty, and items are deduplicated. Documents
    are scanned once per index and never shuffled.
    """
    leak_dfs = [
        documents.select("doc_id", leaks.alias("leaks")).select(
            "doc_id", F.inline("leaks")
        )
        for leaks in _leak_columns(items, settings)
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    temp_col = temp_column_name()
    for leaks in _leak_columns(items, settings):
        documents = (
            documents.withColumn(temp_col, leaks)
            .where(F.size(temp_col) == 0)
            .drop(temp_col)
        )
    return documents


class NgramIndex:
    """Inverted index from each n-gram to its global positions across all items."""

    def __init__(self, item_ngrams: Ragged, settings: LeakSettings):
        keys, self._numbers = np.unique(item_ngrams.values, return_inverse=True)
        self._keys, self._uses = KeyIndex(keys), np.bincount(self._numbers)
        self._places = Ragged(np.argsort(self._numbers), lengths_to_offsets(self._uses))
        self._items = item_ngrams.owners
        self._size = settings.ngram
        self._needed = np.minimum(
            item_ngrams.lengths + settings.ngram - 1, settings.min_words
        )

    def shared(self, text_ngrams: Ragged) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text, item, positions in the text) for pairs sharing enough words for a leak."""
        ngram_ids = self._keys.find(text_ngrams.values)
        matched = text_ngrams.holding(ngram_ids).where(ngram_ids >= 0)
        keys = matched.owners << 32 | matched.values
        order = np.argsort(keys)
        keys = keys[order]
        positions = (
            np.flatnonzero(ngram_ids >= 0) - text_ngrams.offsets[matched.owners]
        )[order]
        for text, item, item_positions in self._covered(
            SparseRows.counting(matched).terms
        ):
            lookup_keys = text << 32 | np.unique(self._numbers[item_positions])
            starts = keys.searchsorted(lookup_keys)
            ends = keys.searchsorted(lookup_keys, "right")
            yield text, item, positions[concat_ranges(starts, ends - starts)]

    def _covered(
        self, distinct_ngrams: Ragged
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text, item, item positions) where a text's n-grams cover enough of the item."""
        costs = distinct_ngrams.holding(self._uses[distinct_ngrams.values]).reduce()
        for batch in split_by_weight(costs, _POSITIONS_PER_BATCH):
            ngram_ids = distinct_ngrams.take(np.arange(batch.start, batch.stop))
            postings = self._places.take(ngram_ids.values)
            text_indices = np.repeat(ngram_ids.owners + batch.start, postings.lengths)
            texts, positions = np.divmod(
                np.sort(text_indices << 32 | postings.values), 2**32
            )
            items = self._items[positions]
            starts = run_starts(texts, items)
            pairs = Ragged(positions, np.append(starts, len(positions)))
            new_words = np.minimum(np.diff(positions, prepend=0), self._size)
            new_words[starts] = self._size
            has_min_words = (
                pairs.holding(new_words).reduce() >= self._needed[items[starts]]
            )
            for pair in np.flatnonzero(has_min_words):
                yield texts[starts[pair]], items[starts[pair]], pairs.row(pair)


class ItemIndex:
    """A shard of benchmark items with inverted indexes over their spans and n-grams."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        items = items.sort_by("item")
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        self._answers = Ragged.from_arrow(items["answer"])
        self._grams = _grams(Ragged.from_arrow(items["whole"]), settings.ngram)
        self._gram_index = NgramIndex(self._grams, settings)

        postings = postings.sort_by([(name, "ascending") for name in _SPAN_KEY_COLUMNS])
        item, part, span, term, weight = (
            column.to_numpy() for column in postings.columns
        )
        starts = run_starts(item, part, span)
        self._item_of_span = np.searchsorted(items["item"], item[starts])
        keys, term_ids = np.unique(term, return_inverse=True)
        spans = Ragged(term_ids, np.append(starts, len(term_ids)))
        normalized_weights = weight / np.repeat(
            spans.holding(weight).reduce(), spans.lengths
        )
        self._vocabulary = KeyIndex(keys)
        self._shares = SparseRows(spans, normalized_weights)
        self._spans = BlockMaxIndex(self._shares, len(keys), _BLOCK_SIZE)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's leaks, keeping the best verified passage per item."""
        words = _word_hashes(texts)
        stride = self._settings.span_words
        counts = np.maximum(-(-words.lengths // stride) - 1, 1)
        text_indices = np.repeat(np.arange(words.rows), counts)
        word_offsets = stride * concat_ranges(0, counts)
        passages = self._passages(words, text_indices, word_offsets)
        text_ngrams = _grams(words, self._settings.ngram)
        verified = set()
        margins = self._grams.lengths + self._settings.ngram
        best: list[dict] = [{} for _ in range(words.rows)]
        for passage, item, score in self._candidates(
            passages, lengths_to_offsets(counts), text_ngrams
        ):
            text = text_indices[passage]
            offset = word_offsets[passage]
            # Passages within one item length share a context window, which is verified only once.
            margin = margins[item]
            if (
                window_key := (text, item, start := offset - offset % margin)
            ) in verified:
                continue
            verified.add(window_key)
            window = slice(max(start - margin, 0), start + 2 * (margin + stride))
            result = self._verify(
                item, words.row(text)[window], text_ngrams.row(text)[window]
            )
            if result and (overlap := sum(result[2:])) > best[text].get(item, (0,))[0]:
                score = score or self._best_share(item, passages.terms.row(passage))
                best[text][item] = overlap, (
                    self._item_ids[item],
                    *result,
                    min(score, 1.0),
                    offset,
                )
        return pa.array(
            [[leak for _, leak in by_item.values()] for by_item in best],
            pa.list_(_LEAK_TYPE),
        )

    def _candidates(
        self, passages: SparseRows, offsets: np.ndarray, text_ngrams: Ragged
    ) -> Iterator[tuple[int, int, float | None]]:
        """Yield (passage, item, score) candidates, best first: BM25 hits, then n-gram matches."""
        hits = self._spans.above(passages, self._settings.min_bm25_share)
        for hit in np.lexsort((hits.queries, -hits.scores.round(9))):
            yield hits.queries[hit], self._item_of_span[hits.entries[hit]], hits.scores[
                hit
            ]
        for text, item, positions in self._gram_index.shared(text_ngrams):
            later_passages = offsets[text] + positions // self._settings.span_words
            passage_ids, match_counts = tally(
                np.concatenate([later_passages - 1, later_passages])
            )
            for passage in passage_ids[np.argsort(-match_counts, kind="stable")]:
                if offsets[text] <= passage < offsets[text + 1]:
                    yield passage, item, None

    def _best_share(self, item: int, terms: np.ndarray) -> float:
        """Return the highest normalized BM25 score of a passage's terms over the item's spans."""
        spans = np.arange(*self._item_of_span.searchsorted([item, item + 1]))
        span_terms, weights = self._shares.take(spans)
        return (
            span_terms.holding(weights * np.isin(span_terms.values, terms))
            .reduce()
            .max()
        )

    def _passages(
        self, words: Ragged, text_indices: np.ndarray, word_offsets: np.ndarray
    ) -> SparseRows:
        """Return the distinct in-vocabulary terms of each passage."""
        term_ids = self._vocabulary.find(words.values)
        known_positions = np.flatnonzero(term_ids >= 0)
        starts = words.offsets[text_indices] + word_offsets
        ends = np.minimum(
            starts + 2 * self._settings.span_words, words.offsets[text_indices + 1]
        )
        starts = np.searchsorted(known_positions, starts)
        ends = np.searchsorted(known_positions, ends)
        occurrences = term_ids[known_positions][concat_ranges(starts, ends - starts)]
        terms = SparseRows.counting(
            Ragged(occurrences, lengths_to_offsets(ends - starts))
        ).terms
        return SparseRows(terms, np.ones(len(terms.values)))

    def _verify(
        self, item: int, words: np.ndarray, text_ngrams: np.ndarray
    ) -> tuple | None:
        """Return question and answer leak flags and overlaps for a window, or None if no leak."""
        settings = self._settings
        answer = self._answers.row(item)
        item_ngrams = self._grams.row(item)
        sorted_ngrams = np.sort(text_ngrams)
        if not len(sorted_ngrams):
            return None
        ngram_mask = (
            sorted_ngrams.take(sorted_ngrams.searchsorted(item_ngrams), mode="clip")
            == item_ngrams
        )
        word_mask = np.convolve(ngram_mask, np.ones(settings.ngram, bool))
        if np.count_nonzero(word_mask) < min(settings.min_words, len(word_mask)):
            return None
        question_words = len(word_mask) - len(answer)
        parts = np.split(word_mask, [question_words])
        question_matches, answer_matches = (int(part.sum()) for part in parts)
        if 0 < len(answer) < settings.ngram:
            if (sliding_window_view(words, len(answer)) == answer).all(axis=1).any():
                answer_matches = len(answer)
        overlaps = question_matches / max(question_words, 1), answer_matches / max(
            len(answer), 1
        )
        run = b"\1" * settings.sure_words
        mask_bytes = word_mask.tobytes()
        first = mask_bytes.find(run)
        last = mask_bytes.rfind(run)
        run_flags = (
            0 <= first < question_words,
            last >= 0 and last + len(run) > question_words,
        )
        leaked = [
            has_run or overlap >= settings.min_overlap
            for has_run, overlap in zip(run_flags, overlaps)
        ]
        return (*leaked, *overlaps) if any(leaked) else None


def _grams(words: Ragged, size: int) -> Ragged:
    return ngrams(words.holding(words.values.view(np.uint64)), size)


def _word_hashes(texts: pa.Array) -> Ragged:
    hashes = tokenize_alphanumeric(texts)
    return hashes.holding(hashes.values.view(np.int64))


def _leak_columns(items: DataFrame, settings: LeakSettings) -> list[Column]:
    """Shard the items into size-bounded indexes and return a column of detected leaks for each."""
    items = materialize(_tokenize_items(items, settings), "items")
    postings = materialize(_bm25_postings(items, settings), "postings")
    total_words = items.agg(F.sum(F.size("whole"))).first()[0] or 1
    num_shards = -(-total_words // settings.index_words)

    def build_leak_column(shard: int) -> Column:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        tables = (df.where(in_shard).toArrow() for df in (items, postings))
        index = broadcast_model(ItemIndex(*tables, settings))
        result_type = from_arrow_type(pa.list_(_LEAK_TYPE)).simpleString()
        return map_texts(lambda texts: index.value.leaks(texts), result_type)

    return [build_leak_column(shard) for shard in range(num_shards)]


def _tokenize_items(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Tokenize questions and answers into word hashes, deduplicate, and add a surrogate key."""

    def hash_words(column: str) -> Column:
        words = map_column(
            sanitize_utf8(column),
            lambda chunk: _word_hashes(chunk).to_arrow(),
            "array<long>",
        )
        return words.alias(column)

    if set(_ITEM_PARTS) <= set(items.columns) and "text" not in items.columns:
        tokenized = items.select("item_id", *map(hash_words, _ITEM_PARTS))
    else:
        length = F.size("text")
        question_length = length - (length / 3).cast("int")
        tokenized = items.select("item_id", hash_words("text")).select(
            "item_id",
            F.slice("text", 1, question_length).alias("question"),
            F.slice("text", question_length + 1, length).alias("answer"),
        )
    eligible = tokenized.withColumn("whole", F.concat(*_ITEM_PARTS)).where(
        F.size("whole") >= settings.ngram
    )
    return eligible.distinct().withColumn("item", F.monotonically_increasing_id())


def _bm25_postings(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each span, using statistics over all items.

    A question or answer that is too short to be a leak by itself is indexed with the other part.
    """
    index_separately = (
        F.least(F.size("question"), F.size("answer")) >= settings.min_words
    )
    parts = F.when(index_separately, F.array(*_ITEM_PARTS)).otherwise(F.array("whole"))
    num_spans = num_chunks(F.size("words"), settings.span_words)
    start, end = (
        ((F.col("span") + offset) * F.size("words") / num_spans).cast("int")
        for offset in (0, 1)
    )
    spans = (
        items.select("item", F.posexplode(parts).alias("part", "words"))
        .withColumn("span", explode_range(num_spans))
        .select(
            *_SPAN_KEY_COLUMNS, F.slice("words", start + 1, end - start).alias("words")
        )
        .withColumn("length", F.size("words"))
    )
    total_spans, avg_length = spans.agg(
        F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))
    ).first()
    term_freqs = (
        spans.withColumn("term", F.explode("words"))
        .groupBy(*_SPAN_KEY_COLUMNS, "length", "term")
        .count()
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("spans"))

    idf = F.log1p((total_spans - F.col("spans") + 0.5) / (F.col("spans") + 0.5))
    length_norm = settings.k1 * (
        1 - settings.b + settings.b * F.col("length") / avg_length
    )
    weight = idf * F.col("count") * (settings.k1 + 1) / (F.col("count") + length_norm)
    return term_freqs.join(doc_freqs, "term").select(
        *_SPAN_KEY_COLUMNS, "term", weight.alias("weight")
    )
