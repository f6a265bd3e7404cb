"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key set_key row part name size count root stays score shard slot kept words prediction "
    "n_words rule weight node pool start tokens license category verdict host"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a\x00b a",
    "É é ß 漢字 🙂",
    "x" * 70_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a repartitioned ``doc_id, text`` DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column to ``df`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"other{rng.randrange(3)}"
    return " ".join(words)


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))
