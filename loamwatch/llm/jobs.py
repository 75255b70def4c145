"""Jobs that run each corpus operator on a full table and return an auditable report.

The data directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text). Jobs expressible in plain SQL are followed by the equivalent query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.llm.credentials import with_secret_findings
from loamwatch.llm.decontamination import find_leaks
from loamwatch.llm.language_model import score_texts
from loamwatch.llm.minhash import SimilaritySettings
from loamwatch.llm.near_duplicates import find_near_duplicate_groups
from loamwatch.llm.neighbours import build_index, nearest_neighbours
from loamwatch.llm.page_archive import archive_pages, read_pages
from loamwatch.llm.quality import fit_quality, with_quality
from loamwatch.llm.sharding import shuffle_into_shards, write_shards
from loamwatch.llm.tokenizer import Tokenizer, with_decoded, with_token_ids
from loamwatch.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from loamwatch.sources.tables import has_low_parallelism, table_path
from loamwatch.workspace import new_folder

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition documents only if the scan has too few row groups to use the whole cluster."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, "doc_id") if has_low_parallelism(df) else df


def fold_index() -> Column:
    """Assign each document to one of five folds. Null ids get -1 and are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(-1))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out fold 0."""
    return fit_toxicity(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their 3-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilaritySettings(shingle_words=3, percent=85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new web archives, then read them back and report each record."""
    path = new_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    size = F.length("payload").cast("long")
    digest = F.sha1("payload")
    return read_pages(spark, path, payload_bytes=size, payload_digest=digest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's log10 probability with a context-tree model trained without fold 1."""
    return score_texts(
        _read_texts(spark, data_dir), learn_from=fold_index() != 1
    ).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and report checksums of the token ids and decoded text."""
    tokenizer = Tokenizer.load(VOCABULARY_FILE)
    encoded = with_token_ids(_read_texts(spark, data_dir), tokenizer, packed=True).drop(
        "text"
    )
    return with_decoded(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 50 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled examples."""
    scored = with_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(F.col("toxicity.score"), 0.5), "toxicity.evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a pass threshold of 0.3."""
    texts = _read_texts(spark, data_dir)
    scored = with_quality(
        texts, fit_quality(texts, _read_training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(F.col("quality"), 0.3))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts by kind and verdict, and their spans."""

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return with_secret_findings(documents).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("secrets", lambda s: s.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 new shards, and report each one's location in the output."""
    documents = read_table(spark, data_dir, "documents")
    sharded = shuffle_into_shards(documents, shards=40, is_file_scan=True)
    write_shards(sharded, path := new_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return (
        spark.read.schema(sharded.schema)
        .parquet(path)
        .select(
            "doc_id",
            (F.octet_length(text).cast("long") + 16).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("rows").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that has leaked into it."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(fold_index() != 0)


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        (fold_index() == 0).alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
