"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta ve wi xo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "nul\0byte and\x1cseparators\x85too",
    "ÉCOLE École école ΟΔΟΣ İstanbul ǅ ß",
    "no break em　wide — “quotes” 日本語のテキスト。",
    "🙂🙂 emoji 👩‍🌾 مرحبا بالعالم",
    "y" * 3000,
    "again " * 2000,
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = "key node root count score kept label shard_id part text_key start end kind uses rank"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares almost no word trigrams with other generated texts."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def spaced(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit(name) for name in _CONFLICTING_COLUMNS.split()})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dictionary keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
