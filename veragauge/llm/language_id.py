"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of characters other than letters and marks is collapsed to one
space, so n-grams capture word boundaries but no digits or punctuation. Texts are never truncated.
"""

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.llm.arrays import lengths_to_offsets, find_run_offsets
from veragauge.llm.tasks import (
    MEGABYTE,
    sanitize_utf8,
    map_batches,
    ship_library,
    text_chunks,
    text_slices,
)

UNDETERMINED = "und"

# Maximum number of cells (four bytes each) in the matrix that is broadcast to the executors.
_MAX_MODEL_CELLS = 2**25
_CELLS_PER_BATCH = 2**21
_CHUNK_BYTES = MEGABYTE // 4
_SPACE = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Hashes character n-grams of lengths 1 to ``longest`` into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 17

    def counts(
        self, texts: pa.Array, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield partial n-gram counts in bounded chunks, counting text ``i`` in row ``rows[i]``.

        Each chunk is a sparse matrix of ``(row, feature, count)`` arrays, sorted by row. Sum the
        chunks to get the totals. Texts with no letters are skipped.
        """
        chars, text_idx = _normalize_chars(texts)
        cell_dtype = np.uint32 if int(rows.max()) < 2 ** (32 - self.bits) else np.uint64
        row_offsets = rows.astype(cell_dtype) << self.bits
        for start in range(0, len(chars), _CHUNK_BYTES):
            with_overlap = slice(start, start + _CHUNK_BYTES + self.longest - 1)
            cells = self._cells(
                chars[with_overlap], text_idx[with_overlap], row_offsets
            )
            cells.sort()
            run_offsets = find_run_offsets(cells)
            cells = cells[run_offsets[:-1]].astype(np.int64)
            yield cells >> self.bits, cells & (2**self.bits - 1), np.diff(run_offsets)

    def _cells(
        self, chars: np.ndarray, text_idx: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the flat (row, feature) index of each n-gram starting before the chunk overlap."""
        offsets = row_offsets[text_idx]
        hashes = np.zeros(len(chars) + 1, np.uint32)
        cells = []
        for shift in range(min(self.longest, len(chars))):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + chars[shift:]
            ) * _HASH_MULTIPLIER
            is_valid = text_idx[shift:] == text_idx[: len(hashes)]
            is_valid[_CHUNK_BYTES:] = False
            cells.append((offsets[shift:] | (hashes >> (32 - self.bits)))[is_valid])
        return np.concatenate(cells)


@dataclass(frozen=True, eq=False)
class LanguageClassifier:
    """A trained naive Bayes model, with a log prior and feature log probabilities per language."""

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, posterior probability and familiarity."""
        lang_idx = np.full(len(texts), len(self.languages))
        score, familiarity = np.zeros((2, len(texts)))
        for chunk in text_slices(texts, _CHUNK_BYTES) if self.languages else ():
            n_ngrams, log_likelihoods = self._likelihoods(texts[chunk])
            nonempty = np.flatnonzero(n_ngrams)
            log_joint = log_likelihoods[:, nonempty] + self.log_priors[:, None]
            lang_idx[chunk][nonempty] = best = log_joint.argmax(axis=0)
            score[chunk][nonempty] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
            bits_per_ngram = (
                -log_likelihoods[best, nonempty] / n_ngrams[nonempty] / np.log(2)
            )
            familiarity[chunk][nonempty] = self.hashing.bits - bits_per_ngram
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        predictions = {"lang_pred": labels, "score": score, "familiarity": familiarity}
        return pa.record_batch(predictions).to_struct_array()

    def _likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its log-likelihood under each language."""
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        n_ngrams = np.zeros(len(texts), np.int64)
        step = _CELLS_PER_BATCH // len(self.languages) + 1
        for row, feature, count in self.hashing.counts(texts, np.arange(len(texts))):
            for batch in (
                slice(start, start + step) for start in range(0, len(row), step)
            ):
                starts = find_run_offsets(row[batch])[:-1]
                terms = (
                    self.log_probabilities.take(feature[batch], axis=1) * count[batch]
                )
                log_likelihoods[:, row[batch][starts]] += np.add.reduceat(
                    terms, starts, axis=1
                )
                n_ngrams[row[batch][starts]] += np.add.reduceat(count[batch], starts)
        return n_ngrams, log_likelihoods


def train_language_classifier(
    documents: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.1
) -> LanguageClassifier:
    """Train a classifier on the ``text`` of every row with a non-null ``lang``.

    Texts with no letters are ignored, and rows are not deduplicated. Counts are pre-aggregated per
    task, so a dominant language causes no skew. The model matrix has one row per language; if it
    would exceed 128 MB, a ``ValueError`` is raised asking for fewer hash bits.
    """
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.select(sanitize_utf8("text"), F.col("lang").cast("string"))
    n_features = 2**hashing.bits
    max_langs = _MAX_MODEL_CELLS // n_features
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_langs + 1).collect())
    )
    if len(doc_counts) > max_langs:
        raise ValueError(
            f"More than {max_langs} languages need fewer than {hashing.bits} hash bits."
        )
    languages = list(doc_counts)
    if not languages:
        return LanguageClassifier(
            hashing, [], np.zeros(0), np.zeros((0, n_features), np.float32)
        )
    lang_to_idx = {language: i for i, language in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(lang_to_idx) * n_features, np.int64)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            rows = np.array(
                [lang_to_idx[language] for language in chunk["lang"].to_pylist()]
            )
            for row, feature, count in hashing.counts(chunk["text"], rows):
                totals[row * n_features + feature] += count
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "seen": totals[cells]})

    cell_counts = map_batches(labelled, count_ngrams, "cell long, seen long")
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.full((len(languages), n_features), smoothing, np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["seen"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageClassifier(
        hashing, languages, np.log(priors), np.log(counts, out=counts)
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Predict the language of each input row, returning ``doc_id, lang_pred, score, familiarity``.

    ``score`` is the posterior probability over the trained languages, so it is near 1 for most long
    texts, even those in an unseen language. Use ``familiarity`` to detect these: it is the bits per
    n-gram that the predicted language saves over a uniform distribution, and is negative if the
    uniform distribution fits the text better.

    A text that is null or has no letters gets ``und`` with both metrics at 0, as does every text if
    the classifier has no languages. Ties go to the language that sorts first. Null ids are
    preserved.
    """
    prediction = _predict_language(documents.sparkSession, classifier).alias(
        "prediction"
    )
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    classifier: LanguageClassifier,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
    min_familiarity: float = 0.0,
) -> DataFrame:
    """Keep documents whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all trained languages; ``und`` is always excluded. Texts below
    ``min_familiarity`` are also dropped, which by default removes scripts not seen in training.
    """
    wanted = F.lit(list(classifier.languages if wanted is None else wanted)).cast(
        "array<string>"
    )

    def is_accepted(pred: Column) -> Column:
        language = pred["lang_pred"]
        is_wanted = (language != UNDETERMINED) & F.array_contains(wanted, language)
        return (
            is_wanted
            & (pred["score"] >= min_score)
            & (pred["familiarity"] >= min_familiarity)
        )

    prediction = _predict_language(documents.sparkSession, classifier)
    return documents.filter(F.exists(F.array(prediction), is_accepted))


def _predict_language(spark: SparkSession, classifier: LanguageClassifier) -> Column:
    ship_library(spark)
    bc_classifier = spark.sparkContext.broadcast(classifier)

    @F.arrow_udf("lang_pred string, score double, familiarity double")
    def predict(texts: pa.Array) -> pa.Array:
        return bc_classifier.value.predict(texts)

    return predict(sanitize_utf8("text"))


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the normalisation and is-letter lookup tables, indexed by code point.

    Letters and marks normalise to lowercase, and all other characters to a space.
    """
    char_map = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    # Unicode planes above the first four contain only tags, variation selectors and private use.
    for code_point, char in enumerate(map(chr, range(0x40000))):
        category = unicodedata.category(char)[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(char.lower()[0]),
                category == "L",
            )
    return char_map, is_letter


def _normalize_chars(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points and their text indices, skipping texts with no letters."""
    char_map, is_letter = _build_char_tables()
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    chars = char_map[code_points]
    mask = chars != _SPACE
    mask[1:] |= mask[:-1].copy()
    mask[starts] = True
    mask &= np.repeat(np.logical_or.reduceat(is_letter[code_points], starts), lengths)
    return chars[mask], np.repeat(np.arange(len(padded), dtype=np.int32), lengths)[mask]
