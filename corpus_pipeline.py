"""Pipeline stages that turn raw documents into token IDs for training.

Each stage takes the Spark session, the remaining documents and the data directory, which contains
the labels and the benchmark. Every stage except the last preserves its input columns. Null and
empty texts are treated as non-toxic, unique and uncontaminated, and produce no tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.llm.credentials import redact_secrets
from loamwatch.llm.decontamination import drop_contaminated
from loamwatch.llm.frames import temp_column_name
from loamwatch.llm.jobs import (
    VOCABULARY_FILE,
    repartition_if_needed,
    read_table,
    train_toxicity_model,
)
from loamwatch.llm.near_duplicates import drop_near_duplicates
from loamwatch.llm.tokenizer import Tokenizer, with_token_ids
from loamwatch.llm.toxicity import drop_toxic
from loamwatch.session import build_session
from loamwatch.workspace import new_folder, working_files


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely to be non-toxic than toxic."""
    return drop_toxic(
        repartition_if_needed(docs), train_toxicity_model(spark, data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first."""
    return drop_near_duplicates(repartition_if_needed(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark question or answer."""
    return drop_contaminated(
        repartition_if_needed(docs), read_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with placeholders and adjust ``n_chars`` by the change in length."""
    original_length_col = temp_column_name()
    masked_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.zeroifnull(F.length("text") - F.col(original_length_col))
    return masked_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids`` and a token count."""
    return with_token_ids(
        repartition_if_needed(docs), Tokenizer.load(VOCABULARY_FILE)
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes
    at most part of one stage. A stage's temporary files are deleted once its output is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        with working_files(spark):
            result_df = stage(spark, docs, data_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
