"""Tests for the jobs and the pipeline, using the sample data and small handcrafted tables."""

import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from loamwatch.llm import jobs
from loamwatch.sources.tables import table_path
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text

TABLES = ("documents", "labels", "pages", "embeddings", "benchmark")


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicates, jobs.NEAR_DUPLICATES_SQL),
        (jobs.archived_pages, jobs.ARCHIVED_PAGES_SQL),
    ],
    ids=["near_duplicates", "archived_pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, read(sample_dir, name))
        assert_same_table(
            job(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [(jobs.toxicity_scores, "toxic", 0.95), (jobs.quality_scores, "quality", 0.98)],
)
def test_classifier_is_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path, job, label, accuracy
):
    labels = read(sample_dir, "labels").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = labels.assign(**{label: labels[label] ^ is_held_out})
    flipped_labels.to_parquet(table_path(str(tmp_path), "labels"))
    pq.write_table(
        read(sample_dir, "documents"), table_path(str(tmp_path), "documents")
    )

    scores = job(spark, str(tmp_path)).toPandas()
    assert len(scores) == read(sample_dir, "documents").num_rows
    held_out = scores[scores.held_out].merge(labels)
    assert (
        len(held_out) == is_held_out.sum()
        and (held_out.predicted == held_out[label]).mean() >= accuracy
    )


def test_vector_search_meets_recall_target_on_sample_data(spark, sample_dir):
    embeddings = read(sample_dir, "embeddings")
    ids, vectors = embeddings["vec_id"].to_numpy(), np.array(
        embeddings["embedding"].to_pylist()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (ids[query], ids[neighbor])
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbor in np.argsort(-vectors @ vectors[query])[1:6]
    }
    actual = set(
        jobs.similar_vectors(spark, sample_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_shards_contain_every_document_unchanged(spark, sample_dir):
    manifest = jobs.shard_manifest(spark, sample_dir).collect()
    documents = read(sample_dir, "documents").to_pydict()
    payloads = [text.encode() for text in documents["text"]]
    expected = zip(
        documents["doc_id"],
        (len(payload) + 16 for payload in payloads),
        map(zlib.crc32, payloads),
    )
    assert sorted(row[:3] for row in manifest) == sorted(expected)
    assert np.ptp(np.bincount([row.shard for row in manifest], minlength=40)) <= 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.archived_pages,
        jobs.language_model_scores,
        jobs.token_digests,
        jobs.similar_vectors,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.secret_findings,
        jobs.shard_manifest,
        jobs.benchmark_leaks,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, job):
    for name in TABLES:
        pq.write_table(read(sample_dir, name)[:0], table_path(str(tmp_path), name))
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # The insult and the password are made up for the test.
    benchmark_item = generate_text(1000, 30)
    original = generate_text(1001, 300)
    clean = [
        *(generate_text(seed, 60) for seed in range(100)),
        *EDGE_CASE_TEXTS,
        original,
    ]
    toxic = [f"{generate_text(seed, 60)} mudwit" for seed in range(100, 140)]
    dropped = [
        *toxic,
        original,
        replace_random_words(original, 1, 2),
        f"{generate_text(1002, 99)} {benchmark_item}",
    ]
    texts = [*clean, "my password=k3y9uz71qp is safe", *dropped]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": None,
            "n_chars": len(text or ""),
            "key": "k",
        }
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": [*documents, documents[0]],
        "labels": [
            {"doc_id": n, "toxic": int(text in toxic)} for n, text in enumerate(texts)
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), table_path(str(tmp_path), name))

    actual = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path)
    assert [(row.doc_id, row.n_chars, row.key, row.token_ids) for row in actual] == [
        (doc_id, len(text or ""), "k", reference_tokenizer.encode(text or "").ids)
        for doc_id, text in enumerate([*clean, "my [SECRET] is safe"])
    ]
