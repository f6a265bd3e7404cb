"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) and perplexity scoring.

Spark counts every n-gram in the training texts, without pruning. The counts are stored as sorted
hash arrays that workers memory-map, so scoring needs no shuffle and little heap.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end-of-sequence (EOS) token is
appended. A null or empty text yields only EOS. Duplicate rows are each counted and scored.

Orders are counted from highest to lowest, with one pass over the texts each. Lower orders need
counts of *distinct* higher-order n-grams. Each occurrence of a higher-order n-gram with count c adds
1/c, so these become sums that combine before the shuffle and avoid skew on frequent contexts.
"""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.files import HadoopFileSystem
from veragauge.llm import hash_arrays
from veragauge.llm.arrays import RaggedArray, mix64, concat_ranges
from veragauge.llm.tasks import MEGABYTE, select_id_and_text, map_texts, text_bytes
from veragauge.llm.words import hash_ngrams, hash_words
from veragauge.scratch import scratch_folder

_BEGIN, _END = mix64(np.array([1, 2], np.uint64))
_CHUNK_BYTES = 3 * MEGABYTE
_MANIFEST = "model.json"
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramTable:
    """Sharded counts for the n-grams of one order.

    Highest-order n-grams store only their raw count. Lower orders store six counters: the raw count;
    the adjusted count (the number of distinct preceding tokens); and, over their one-token
    extensions, the sum of adjusted counts and how many of those counts are 1, 2 and 3+.

    Attributes:
        files: Shard files, ordered by hash range; None for an empty range.
        spectrum: Counts of counts: how many n-grams have an adjusted count of 1, 2, 3, 4 and 5+.
        occurrences: The sum of the raw counts.
        adjusted: The sum of the adjusted counts.
    """

    length: int
    width: int
    files: list[str | None]
    spectrum: list[int]
    occurrences: int
    adjusted: int

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        discounts = [0.0, *_DEFAULT_DISCOUNTS]
        count_of_counts = self.spectrum
        if all(count_of_counts[:4]):
            scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            for count in (1, 2, 3):
                estimate = (
                    count
                    - (count + 1)
                    * scale
                    * count_of_counts[count]
                    / count_of_counts[count - 1]
                )
                discounts[count] = estimate if estimate > 0 else discounts[count]
        return np.array(discounts)

    def counters(self, folder: str, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up the count, adjusted count and extension counters of the n-gram ending at each token."""
        rows = hash_arrays.lookup_counters(
            folder, self.files, _ngram_hashes_by_end(tokens, self.length), self.width
        )
        return rows[0], rows[min(1, self.width - 1)], rows[2:]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's storage location and n-gram tables, from unigrams to the highest order."""

    folder: str
    tables: list[NgramTable]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that :func:`train_language_model` saved to ``folder``."""
        fs = HadoopFileSystem(spark, folder)
        manifest = json.loads(fs.read_text(f"{folder}/{_MANIFEST}"))
        return cls(fs.address(folder), [NgramTable(**table) for table in manifest])

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.tables[0].occurrences

    @property
    def vocabulary(self) -> int:
        """The number of distinct tokens in the training corpus."""
        return sum(self.tables[0].spectrum)


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 4 * MEGABYTE,
) -> LanguageModel:
    """Train and save a model by counting all n-grams up to length ``order``.

    Args:
        folder: A shared folder that does not already contain a model. Defaults to a scratch
            folder that lasts for the lifetime of the application.
        shard_bytes: Bytes of input text per model shard, which bounds each task's memory use.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string"))
    folder = folder or scratch_folder(spark, "language-model")
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a model")
    fs.make_folder(folder)
    folder = fs.address(folder)
    num_shards = max(1, math.ceil(text_bytes(texts) / shard_bytes))

    tables: list[NgramTable] = []
    with _eager_shuffle_cleanup(spark):
        for length in range(order, 0, -1):
            tables.insert(
                0,
                _count_ngrams(
                    texts, length, tables[0] if tables else None, folder, num_shards
                ),
            )
    fs.publish_text(folder, _MANIFEST, json.dumps(list(map(asdict, tables))))
    return LanguageModel(folder, tables)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for each input row.

    ``score`` is the log10 probability of the whole text; ``unigram_score`` is the same under an
    add-one-smoothed unigram baseline. All out-of-vocabulary words map to one extra token, so a model
    trained on an empty corpus assigns probability 1 to everything. Null ids are passed through.
    """
    spark = documents.sparkSession
    for table in model.tables:
        hash_arrays.distribute_shards(spark, model.folder, table.files)
    scores = map_texts(
        select_id_and_text(documents),
        lambda batch: _score_batch(batch, model),
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
        _CHUNK_BYTES,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and wrap them in BOS and EOS tokens. BOS is never predicted."""
    words = hash_words(texts)
    boundaries = np.column_stack((words.offsets[:-1], words.offsets[1:])).ravel()
    tokens = np.insert(words.values, boundaries, np.tile([_BEGIN, _END], len(texts)))
    return RaggedArray.from_lengths(tokens, words.lengths + 2)


def _ngram_hashes_by_end(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram ending at each token. N-grams that cross a text boundary are never stored."""
    return hash_ngrams(np.concatenate((np.full(length - 1, _END), tokens)), length)


def _count_ngrams(
    texts: DataFrame,
    length: int,
    higher_order_table: NgramTable | None,
    folder: str,
    num_shards: int,
) -> NgramTable:
    """Count and store the n-grams of one length, using the next-higher order's table if given."""
    width = 6 if higher_order_table else 1
    if higher_order_table:
        hash_arrays.distribute_shards(
            texts.sparkSession, folder, higher_order_table.files
        )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize(batch["text"])
        position = concat_ranges(0, tokens.lengths)
        increments = [position > 0]
        if higher_order_table:
            count, adjusted, _ = higher_order_table.counters(folder, tokens.values)
            # An n-gram at the start of a text has no preceding token, so each occurrence has weight 1.
            weight = 1 / np.maximum(count, 1)
            extension_stats = [adjusted, adjusted == 1, adjusted == 2, adjusted >= 3]
            increments += [
                weight * increments[0],
                *(np.roll(weight * stat, -1) for stat in extension_stats),
            ]
        is_complete = position >= length - 1
        keys = _ngram_hashes_by_end(tokens.values, length)[is_complete]
        return hash_arrays.pack_partial_sums(
            keys, (increment[is_complete] for increment in increments), num_shards
        )

    def store_shard(blocks: pa.Table) -> pa.Table:
        keys, counters = hash_arrays.merge_partial_sums(blocks, width)
        adjusted = counters[min(1, width - 1)]
        count_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:]
        totals = [*count_of_counts, counters[0].sum(), adjusted.sum()]
        filename = hash_arrays.write_shard(folder, keys, counters, num_shards)
        return pa.table(
            {"shard": blocks["shard"][:1], "file": [filename], "totals": [totals]}
        )

    blocks = map_texts(
        texts, count_batch, hash_arrays.PARTIAL_SUMS_SCHEMA, _CHUNK_BYTES
    ).groupBy("shard")
    shard_metadata = blocks.applyInArrow(
        store_shard, "shard int, file string, totals array<long>"
    )
    files, totals = [None] * num_shards, np.zeros(7, np.int64)
    for shard in shard_metadata.collect():
        files[shard.shard] = shard.file
        totals += shard.totals
    *count_of_counts, occurrences, adjusted = totals.tolist()
    return NgramTable(length, width, files, count_of_counts, occurrences, adjusted)


def _score_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    tokens = _tokenize(batch["text"])
    n1, n2, *n3_plus = model.tables[0].spectrum
    context = np.array([[model.tables[0].adjusted], [n1], [n2], [sum(n3_plus)]])
    # These arrays skip the leading BOS token, so each token's context is the previous element.
    probability = np.full(len(tokens.values) - 1, 1 / (model.vocabulary + 1))
    for table in model.tables:
        count, adjusted, extensions = table.counters(model.folder, tokens.values)
        if table.length == 1:
            token_count = count[1:].copy()
        discounts, (total, *extension_counts) = table.discounts, context
        discounted_count = adjusted[1:] - discounts.take(adjusted[1:], mode="clip")
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts[1:], extension_counts)
        )
        np.divide(
            discounted_count + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        context = extensions[:, :-1]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        predicted = np.delete(values, tokens.offsets[1:-1] - 1)
        return RaggedArray.from_lengths(predicted, tokens.lengths - 1).sums()

    unigram_probability = (token_count + 1) / (
        model.train_tokens + model.vocabulary + 1
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths - 1,
            "n_known": sum_per_text(np.minimum(token_count, 1)),
            "unigram_score": sum_per_text(np.log10(unigram_probability)),
            "score": sum_per_text(np.log10(probability)),
        }
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each pass instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
