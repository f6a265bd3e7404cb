"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words; an item shorter than the window size
forms one window. A window is a set of positional shingles, and a document span matches if it
contains enough of them:

1. Shingles are ordered by corpus frequency, rarest first.
2. If k of a window's m shingles are required, one of its m - k + 1 rarest must occur. Only this
   prefix is joined with the documents' shingles.
3. The shingle's offset determines the candidate window's position. Candidates are discarded if the
   document is shorter than the window or the window would cross a document boundary.
4. The remaining candidates are verified against every shingle in the window.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and are
compared by 64-bit hash. A null or blank document or item has no words and matches nothing. The
benchmark is broadcast in size-checked blocks, so documents are never shuffled and even a passage
shared by a third of them causes no join skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.llm.arrays import (
    RaggedArray,
    bounded_slices,
    find_sorted,
    mix64,
    concat_ranges,
    find_run_offsets,
    sort_hashes,
)
from veragauge.llm.tasks import (
    MEGABYTE,
    select_id_and_text,
    map_batches,
    map_texts,
    match_documents,
    text_bytes,
    text_chunks,
    text_key,
)
from veragauge.llm.words import SPLIT_ON_PUNCTUATION, hash_ngrams, hash_words
from veragauge.scratch import materialize

_CANDIDATE_BATCH_SIZE = 2**17
_PREFILTER_BITS = 22
_MATCH_SCHEMA = (
    "doc_id long, text_key long, n_words long, item_ids array<string>, starts array<long>, "
    "stops array<long>"
)


@dataclass(frozen=True)
class OverlapSearchConfig:
    """Settings for matching benchmark passages in documents.

    Attributes:
        window_words: Number of words per window.
        shingle_words: Number of words per shingle.
        min_containment: Fraction of a window's shingles that must match by position. 1 requires an
            exact match; lower values also find passages with substituted words.
        block_bytes: Bytes of benchmark text to broadcast at a time. Does not affect results.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    block_bytes: int = 4 * MEGABYTE

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                f"Shingles must fit a window and containment be in (0, 1]: {self}"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Match every document against the ``item_id, text`` rows of ``benchmark``.

    Returns ``doc_id, n_words, n_hit, item_ids, spans``. ``n_hit`` counts the words covered by a
    matched window, and ``spans`` holds their zero-based ``[start, stop)`` ranges. ``item_ids``
    lists the matched items as sorted strings; an item with a null id still matches words but is not
    listed. Rows are deduplicated on id and text, treating nulls as equal.
    """
    return _find_matches(documents, benchmark, config).drop("text_key")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, without deduplicating the rest."""
    contaminated = _find_matches(documents, benchmark, config).filter(
        F.size("spans") > 0
    )
    contaminated = materialize(contaminated.select("doc_id", "text_key"))
    return match_documents(documents, contaminated, "left_anti")


class _WindowIndex:
    """Index of the distinct windows in a block of benchmark items, stored as rows of shingle ids.

    Attributes:
        shingles: Sorted shingle hashes; a shingle's id is its index in this array.
        members: Shingle ids of each window by offset, padded with -1.
        lengths: Word count of each window.
        items: For each window, the indices into ``item_ids`` of the items that contain it.
    """

    def __init__(self, items: pa.Table, config: OverlapSearchConfig):
        self.item_ids = items["item_id"].combine_chunks()
        words = hash_words(items["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
        lengths = np.minimum(words.lengths, config.window_words)
        widths = np.minimum(lengths, config.shingle_words)
        self.widths = sorted(set(widths[widths > 0].tolist()))

        shingle_hashes = np.zeros(len(words.values), np.uint64)
        for width in self.widths:
            mask = widths == width
            positions = concat_ranges(
                words.offsets[:-1][mask], words.lengths[mask] - width + 1
            )
            shingle_hashes[positions] = hash_ngrams(words.values, width)[positions]
        self.shingles, shingle_ids = np.unique(shingle_hashes, return_inverse=True)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self.shingles >> (64 - _PREFILTER_BITS)] = True

        window_counts = np.where(lengths > 0, words.lengths - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        item_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        members = np.full(
            (len(starts), config.window_words - config.shingle_words + 1), -1, "i4"
        )
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(members.shape[1]):
            in_bounds = offset <= (lengths - widths)[item_idx]
            members[in_bounds, offset] = shingle_ids[starts[in_bounds] + offset]
            keys[in_bounds] = (
                mix64(keys[in_bounds]) + shingle_hashes[starts[in_bounds] + offset]
            )
        keys, order = sort_hashes(keys)
        unique_pairs = find_run_offsets(keys, item_idx[order])[:-1]
        self.items = RaggedArray(
            item_idx[order[unique_pairs]], find_run_offsets(keys[unique_pairs])
        )
        unique_windows = order[unique_pairs[self.items.offsets[:-1]]]
        self.members = members[unique_windows]
        self.lengths = lengths[item_idx[unique_windows]]
        sizes = (self.members >= 0).sum(axis=1)
        self.may_miss = sizes - np.ceil(sizes * config.min_containment - 1e-9).astype(
            np.int64
        )

    def occurrences(
        self, words: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of indexed shingles of this width in ``words``."""
        hashes = hash_ngrams(words, width)
        candidates = np.flatnonzero(
            self._sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        found, shingle_ids = find_sorted(self.shingles, hashes[candidates])
        return candidates[found], shingle_ids

    def prefixes(self, frequencies: np.ndarray) -> RaggedArray:
        """Build an inverted index of window prefixes: shingle id to flat indices in ``members``."""
        freq_rank = np.append(
            np.argsort(np.argsort(frequencies, kind="stable")), len(frequencies)
        )
        freq_order = np.argsort(
            freq_rank.astype(np.int32)[self.members], axis=1, kind="stable"
        )
        window_idx, rank = np.nonzero(
            np.arange(freq_order.shape[1]) <= self.may_miss[:, None]
        )
        postings = window_idx * freq_order.shape[1] + freq_order[window_idx, rank]
        shingle_ids = self.members.ravel()[postings]
        counts = np.bincount(shingle_ids, minlength=len(self.shingles))
        return RaggedArray.from_lengths(
            postings[np.argsort(shingle_ids, kind="stable")], counts
        )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapSearchConfig
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.distinct()
    num_blocks = max(1, math.ceil(text_bytes(items) / config.block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    texts = select_id_and_text(documents, text_key())
    block_matches = [
        _match_block(
            texts,
            _WindowIndex(items.filter(block_id == block).toArrow(), config),
            block == 0,
        )
        for block in range(num_blocks)
    ]
    merged = reduce(DataFrame.union, block_matches).groupBy(
        "doc_id", "text_key", "n_words"
    )
    matches = F.collect_set(F.struct("item_ids", "starts", "stops"))
    merged = merged.agg(
        *(
            F.sort_array(F.flatten(matches[c])).alias(c)
            for c in ("item_ids", "starts", "stops")
        )
    )
    merged = merged.withColumn("spans", _merge_spans(F.col("starts"), F.col("stops")))
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    item_ids = F.array_distinct(F.array_compact("item_ids")).alias("item_ids")
    return merged.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"), item_ids, "spans"
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted ``starts`` and ``stops``.

    A gap occurs wherever all earlier spans end before the next one starts.
    """

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(F.get(stops, i) < F.get(starts, i + 1), F.lit(True))

    merged_starts = F.filter(starts, lambda _, i: has_gap_after(i - 1)).alias("start")
    merged_stops = F.filter(stops, lambda _, i: has_gap_after(i)).alias("stop")
    return F.arrays_zip(merged_starts, merged_stops)


def _match_block(
    texts: DataFrame, windows: _WindowIndex, include_unmatched: bool
) -> DataFrame:
    """Count the block's shingles across the corpus, then join on prefixes and verify candidates."""
    sc = texts.sparkSession.sparkContext
    windows_bc = sc.broadcast(windows)
    counts = map_batches(
        texts.select("text"),
        lambda batches: _count_shingles(batches, windows_bc.value),
        "shingle long, seen long",
    )
    counts = counts.groupBy("shingle").agg(F.sum("seen").alias("seen")).toArrow()
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[counts["shingle"].to_numpy()] = counts["seen"].to_numpy()

    prefixes_bc = sc.broadcast(windows.prefixes(frequencies))
    matches = map_texts(
        texts,
        lambda batch: _match_batch(batch, windows_bc.value, prefixes_bc.value),
        _MATCH_SCHEMA,
    )
    matches = materialize(
        matches if include_unmatched else matches.filter(F.size("starts") > 0)
    )
    windows_bc.destroy()
    prefixes_bc.destroy()
    return matches


def _count_shingles(
    batches: Iterator[pa.RecordBatch], windows: _WindowIndex
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(windows.shingles), np.int64)
    for chunk in text_chunks(batches):
        words = hash_words(chunk["text"], SPLIT_ON_PUNCTUATION)
        for width in windows.widths:
            np.add.at(counts, windows.occurrences(words.values, width)[1], 1)
    yield pa.record_batch(
        {"shingle": np.flatnonzero(counts), "seen": counts[counts > 0]}
    )


def _iter_verified_matches(
    words: RaggedArray, windows: _WindowIndex, prefixes: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield verified matches in bounded batches of (document, window, first word) indices."""
    offsets = np.arange(windows.members.shape[1])
    for width in windows.widths:
        positions, shingle_ids = windows.occurrences(words.values, width)
        ids_by_position = np.full(len(words.values) + len(offsets), -1, np.int32)
        ids_by_position[positions] = shingle_ids
        fan_out = prefixes.offsets[shingle_ids + 1] - prefixes.offsets[shingle_ids]
        for chunk in bounded_slices(fan_out, _CANDIDATE_BATCH_SIZE):
            postings = prefixes.values[
                concat_ranges(prefixes.offsets[shingle_ids[chunk]], fan_out[chunk])
            ]
            window_idx, offset = np.divmod(postings, len(offsets))
            position = np.repeat(positions[chunk], fan_out[chunk])
            doc_idx = np.searchsorted(words.offsets, position, "right") - 1
            start = position - offset
            length = windows.lengths[window_idx]
            in_bounds = start >= words.offsets[doc_idx]
            in_bounds &= start + length <= words.offsets[doc_idx + 1]
            doc_idx = doc_idx[in_bounds]
            window_idx = window_idx[in_bounds]
            start = start[in_bounds]

            expected = windows.members[window_idx]
            mismatches = (expected >= 0) & (
                expected != ids_by_position[start[:, None] + offsets]
            )
            is_match = mismatches.sum(axis=1) <= windows.may_miss[window_idx]
            yield doc_idx[is_match], window_idx[is_match], start[is_match]


def _match_batch(
    batch: pa.RecordBatch, windows: _WindowIndex, prefixes: RaggedArray
) -> pa.RecordBatch:
    words = hash_words(batch["text"], SPLIT_ON_PUNCTUATION)
    is_hit = np.zeros(len(words.values), bool)
    match_keys = np.zeros(0, np.int64)
    for doc_idx, window_idx, start in _iter_verified_matches(words, windows, prefixes):
        is_hit[concat_ranges(start, windows.lengths[window_idx])] = True
        doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 2**32)
        for chunk in bounded_slices(
            windows.items.lengths[window_idx], _CANDIDATE_BATCH_SIZE
        ):
            items = windows.items.take(window_idx[chunk])
            match_keys = np.union1d(
                match_keys, doc_idx[chunk][items.owners()] << 32 | items.values
            )

    doc_range = np.arange(len(batch) + 1)
    matched_docs, item_idx = np.divmod(match_keys, 2**32)
    item_ids = RaggedArray(
        windows.item_ids.take(item_idx), np.searchsorted(matched_docs, doc_range)
    )
    hit_positions = np.flatnonzero(is_hit)
    hit_docs = np.searchsorted(words.offsets, hit_positions, "right") - 1
    run_offsets = find_run_offsets(
        hit_positions - np.arange(len(hit_positions)), hit_docs
    )
    start = (hit_positions - words.offsets[hit_docs])[run_offsets[:-1]]
    span_offsets = np.searchsorted(hit_docs[run_offsets[:-1]], doc_range)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_words": words.lengths,
            "item_ids": item_ids.to_list(),
            "starts": RaggedArray(start, span_offsets).to_list(),
            "stops": RaggedArray(start + np.diff(run_offsets), span_offsets).to_list(),
        }
    )
