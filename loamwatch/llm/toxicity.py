"""k-NN toxicity scoring that returns the nearest labelled examples as evidence.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. Over the full vocabulary,
language and topic would outweigh the few words that make a text toxic. As is standard for k-NN text
classifiers (Yang and Pedersen, 1997), feature selection therefore runs first, keeping words and
stems that are strongly and significantly overrepresented in toxic examples. An extra length term
holds the total word count, so that a long text with one incidental match is not similar to a short
text with many matches.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.llm.arrays import KeyIndex, Ragged, SparseRows, concat_ranges, sigmoid
from loamwatch.llm.block_max import BlockMaxIndex, Hits
from loamwatch.llm.frames import labelled_sample, temp_column_name
from loamwatch.llm.key_tables import count_keys
from loamwatch.llm.tasks import map_texts, broadcast_model, to_struct_array
from loamwatch.llm.words import (
    distinct_per_row,
    ngrams,
    tokenize_whitespace,
    tokenize_with_stems,
)
from loamwatch.workspace import materialize

_BLOCK_SIZE = 32
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. At most ``max_examples`` vectors are indexed, over all selected terms.

    A term is a word or a stem, meaning a prefix whose byte length is in ``stem_bytes`` (at most 8).
    To be selected, it must be ``min_lift`` times as frequent in toxic examples as in others, with a
    likelihood ratio statistic of at least ``min_significance`` (16 corresponds to p < 0.0001).
    Stems get a Bonferroni correction, since each stem length is a separate test.
    """

    max_examples: int = 30_000
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    min_lift: float = 20.0
    min_significance: float = 16.0
    neighbours: int = 15
    shown: int = 3

    def terms(self, texts: pa.Array) -> list[Ragged]:
        """Return 63-bit keys for each text's words (even keys) and stems of each length (odd)."""
        words, *stems = tokenize_with_stems(texts, self.stem_bytes)
        stem_keys = [hashes.holding(hashes.values >> 1 | 1) for hashes in stems]
        return [words.holding(words.values >> 2 << 1), *stem_keys]


class Vocabulary:
    """Maps selected terms to indices. Index ``size - 1`` is the length term (total word count)."""

    def __init__(self, keys: np.ndarray, settings: ToxicitySettings):
        self._keys = KeyIndex(keys)
        self._settings = settings
        self.size = len(keys) + 1

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return term frequencies per text. A text with no selected terms gets an empty row."""
        keys = self._settings.terms(texts)
        terms, counts = SparseRows.counting(*map(self._numbered, keys))
        nonempty = np.flatnonzero(terms.lengths)
        length_term = Ragged.from_owners(
            np.full(len(nonempty), self.size - 1), nonempty, terms.rows
        )
        all_counts = [
            terms.holding(counts),
            length_term.holding(keys[0].lengths[nonempty]),
        ]
        return SparseRows(
            Ragged.side_by_side([terms, length_term]),
            Ragged.side_by_side(all_counts).values,
        )

    def _numbered(self, keys: Ragged) -> Ragged:
        term_ids = self._keys.find(keys.values)
        return keys.holding(term_ids).where(term_ids >= 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples, with Platt scaling from votes to probabilities."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)

    def vectors(self, texts: pa.Array) -> SparseRows:
        return _tf_idf(self.vocabulary.counts(texts), self.idf)

    def votes(self, hits: Hits, num_rows: int) -> np.ndarray:
        """Return each row's similarity-weighted toxic fraction, smoothed by one non-toxic vote."""
        toxic_weight = np.bincount(
            hits.queries, hits.scores * self.toxic[hits.entries], num_rows
        )
        return toxic_weight / (np.bincount(hits.queries, hits.scores, num_rows) + 1)

    def judge(self, texts: pa.Array) -> pa.Array:
        hits = self.index.top(self.vectors(texts), self.settings.neighbours)
        top_hits = _top_hits_per_query(hits, self.settings.shown)
        evidence = to_struct_array(
            doc_id=self.doc_ids[top_hits.entries],
            similarity=top_hits.scores,
            toxic=self.toxic[top_hits.entries],
        )
        slope, intercept = self.curve
        return to_struct_array(
            score=sigmoid(slope * self.votes(hits, len(texts)) + intercept),
            evidence=Ragged.from_owners(
                evidence, top_hits.queries, len(texts)
            ).to_arrow(),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``toxic``).

    Exact duplicates and most near duplicates are removed so that a heavily duplicated text cannot
    make all its words significant. Document frequencies are computed over all ``documents``. If
    there are no toxic examples, every text scores below 0.5.
    """
    examples = _deduplicate_examples(
        labelled_sample(documents, labels, "toxic", settings.max_examples)
    )
    vocabulary = Vocabulary(_select_discriminative_terms(examples, settings), settings)
    idf = _compute_idf(documents, vocabulary)

    def vectorize(texts: pa.Array) -> pa.Array:
        terms, weights = _tf_idf(vocabulary.counts(texts), idf)
        return to_struct_array(
            terms=terms.to_arrow(), weights=terms.holding(weights).to_arrow()
        )

    # Cluster examples by their highest-weighted selected term to keep block-max bounds tight.
    selected = F.filter(
        F.arrays_zip("weights", "terms"), lambda t: t.terms < vocabulary.size - 1
    )
    top_term = F.array_max(selected)["terms"]
    vector = map_texts(vectorize, "terms array<long>, weights array<double>")
    table = (
        examples.withColumn("vector", vector)
        .select("doc_id", "label", "vector.*")
        .withColumn("heaviest", top_term)
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("doc_id", "ascending")])
    )
    rows = SparseRows(
        Ragged.from_arrow(table["terms"]), Ragged.from_arrow(table["weights"]).values
    )
    # Empty vectors sort last. They are excluded from the index but still used for calibration.
    indexed_rows = rows.take(np.flatnonzero(rows.terms.lengths))
    model = ToxicityModel(
        settings,
        vocabulary,
        idf,
        BlockMaxIndex(indexed_rows, vocabulary.size, _BLOCK_SIZE),
        table["doc_id"].to_numpy().astype(np.int64),
        table["label"].to_numpy().astype(bool),
    )
    return replace(
        model, curve=_fit_platt_scaling(_leave_one_out_votes(model, rows), model.toxic)
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace a struct column of ``score`` (0 to 1) and ``evidence`` (nearest examples).

    The score depends only on the document's full text. Texts with no selected terms, including null
    and empty ones, get no evidence and the score for a zero vote. Ties between equally similar
    examples are broken deterministically. No shuffle is required.
    """
    model_bc = broadcast_model(model)
    return documents.withColumn(
        output_col,
        map_texts(lambda texts: model_bc.value.judge(texts), _PREDICTION_SCHEMA),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all input columns."""
    temp_col = temp_column_name()
    return (
        with_toxicity(documents, model, temp_col)
        .where(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )


def _tf_idf(term_counts: SparseRows, idf: np.ndarray) -> SparseRows:
    terms, counts = term_counts
    return SparseRows(terms, (1 + np.log(counts)) * idf[terms.values]).unit_length()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value (minimum shingle hash)."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = ngrams(tokenize_whitespace(texts), 5, whole_if_shorter=True)
        return pa.array(shingles.reduce(np.minimum).view(np.int64))

    deduped_ids = (
        examples.withColumn("shingle", map_texts(compute_minhash, "long"))
        .groupBy("shingle", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # Safe to broadcast: the row count is bounded by the sample size.
    return examples.join(
        F.broadcast(materialize(deduped_ids, "examples")), "doc_id", "left_semi"
    )


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return the keys of terms associated with toxicity, using Dunning's likelihood ratio test."""

    def loglik(k: Column, trials: Column) -> Column:
        """Return the binomial log-likelihood of ``k`` out of ``trials`` at the observed rate."""
        return sum(
            F.zeroifnull(n * F.log(F.try_divide(n, trials))) for n in (k, trials - k)
        )

    def distinct_terms(texts: pa.Array) -> Ragged:
        return distinct_per_row(Ragged.side_by_side(settings.terms(texts)))

    total, toxic = map(
        F.lit, map(float, examples.agg(F.count("*"), F.count_if("label")).first())
    )
    doc_freq = F.col("uses")
    toxic_freq = F.col("marked")
    llr = 2 * (
        loglik(toxic_freq, doc_freq)
        + loglik(toxic - toxic_freq, total - doc_freq)
        - loglik(toxic, total)
    )
    num_tests = F.when(F.col("key") % 2 == 1, len(settings.stem_bytes)).otherwise(1)
    return (
        count_keys(examples, "label", distinct_terms)
        .where(
            toxic_freq * (total - toxic)
            >= settings.min_lift * (doc_freq - toxic_freq) * toxic
        )
        .where(llr >= settings.min_significance + 2 * F.log(num_tests))
        .orderBy(llr.desc(), "key")
        .toArrow()["key"]
        .to_numpy()
    )


def _compute_idf(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute smoothed IDF per term. The length term is added to every row to count documents."""

    def extract_term_ids(texts: pa.Array) -> pa.Array:
        return vocabulary.counts(texts).terms.to_arrow()

    length_term = F.array(F.lit(vocabulary.size - 1).cast("long"))
    counts = (
        documents.select(map_texts(extract_term_ids, "array<long>").alias("terms"))
        .select(F.explode(F.array_union("terms", length_term)).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary.size)
    doc_freqs[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _top_hits_per_query(hits: Hits, k: int) -> Hits:
    in_top_k = concat_ranges(0, np.bincount(hits.queries)) < k
    return Hits(*(column[in_top_k] for column in hits))


def _leave_one_out_votes(model: ToxicityModel, examples: SparseRows) -> np.ndarray:
    """Compute each example's k-NN vote, excluding the example itself from its neighbours."""
    hits = model.index.top(examples, model.settings.neighbours + 1)
    other_hits = Hits(*(column[hits.queries != hits.entries] for column in hits))
    return model.votes(
        _top_hits_per_query(other_hits, model.settings.neighbours), examples.terms.rows
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, adding a negative example so that one always exists."""
    votes = np.append(votes, 0.0)
    labels = np.append(labels, False)
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        params += step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])
