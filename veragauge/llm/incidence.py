"""Build the document by n-gram incidence matrix, pruned for multiplication with its transpose.

Each row represents one distinct n-gram set, regardless of how many documents share it. The matrix
is transposed once, in blocks, to compute column statistics and apply these reductions:

* Columns with a single entry only contribute to the diagonal of the product and are dropped.
* Identical columns are merged into one, weighted by the number of columns merged.
* Rows that share too few n-grams with all other rows combined to reach the threshold are dropped.

These reductions preserve the overlap of every pair that reaches the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.llm.arrays import (
    RaggedArray,
    find_sorted,
    hash_partition,
    mix64,
    find_run_offsets,
    sort_hashes,
)
from veragauge.llm.tasks import (
    MEGABYTE,
    select_id_and_text,
    map_batches,
    map_groups,
    map_texts,
    text_chunks,
    text_key,
)
from veragauge.llm.words import hash_words, shingle_sets
from veragauge.scratch import materialize

# Sample one in this many documents to detect skewed columns. Sampling only affects
# partitioning; every entry of every document is still processed.
_SCOUTED_ONE_IN = 256
_CROWDED_FROM_SIGHTINGS = 8
_MOST_CROWDED_COLUMNS = 2**18
# Broadcast at most this many duplicated sets so tasks can drop their copies before the shuffle.
# Copies of any other sets are shuffled, then dropped during row assembly.
_MOST_COPIED_SETS = 2**20
# Spark passes a task thousands of rows per batch, so keep each block about the size of a document.
_BLOCK_BYTES = 2048
_PARTS_PER_TASK = 8

_COLUMN_BLOCKS = "part int, row binary, ngram binary"
_ROW_BLOCKS = (
    "part int, row binary, column binary, weight binary, height binary, leader binary"
)
_ROWS = "row long, size long, copies long, columns binary, weights binary, leaders array<long>"


@dataclass(frozen=True)
class IncidenceMatrix:
    """The reduced matrix and the mapping from its rows to the source documents.

    Attributes:
        documents: ``doc_id, text_key, n_shingles, set_key``; ``set_key`` is null for an empty set.
        sets: ``set_key, row, size, copies, first_id`` for each distinct non-empty set.
        rows: ``row, size, copies``, the packed ``columns`` with their ``weights``, and ``leaders``.
            Leaders are blocking keys: two rows that reach the threshold always share one.
    """

    documents: DataFrame
    sets: DataFrame
    rows: DataFrame


class _SkewedColumns(NamedTuple):
    """Columns too large for one task, sorted by n-gram, with estimated row counts and leaders."""

    ngrams: np.ndarray
    heights: np.ndarray
    leaders: np.ndarray


class _DuplicateSets(NamedTuple):
    """Sets shared by multiple documents, sorted by key, with their row IDs."""

    keys: np.ndarray
    rows: np.ndarray


def build_incidence(
    documents: DataFrame, ngram_size: int, threshold: Fraction, part_entries: int
) -> IncidenceMatrix:
    """Build the word n-gram incidence matrix in partitions of about ``part_entries`` entries."""
    profiles = materialize(
        map_texts(
            select_id_and_text(documents, text_key()),
            lambda chunk: _profile_documents(chunk, ngram_size),
            "doc_id long, text_key long, n_shingles long, set_key long, scouted array<long>",
        )
    )
    non_empty = profiles.filter(F.col("set_key").isNotNull())
    # Document IDs compress far better than hashes, so use them as row IDs unless one maps to
    # multiple sets.
    id_checks = non_empty.groupBy("doc_id").agg(
        (F.min("set_key") < F.max("set_key")).alias("several")
    )
    ids_are_keys = id_checks.filter(
        F.col("doc_id").isNotNull() & F.col("several")
    ).isEmpty()
    row_id = F.col("doc_id") if ids_are_keys else F.lit(None).cast("long")
    sets = materialize(
        non_empty.groupBy("set_key").agg(
            F.min(F.coalesce(row_id, F.col("set_key"))).alias("row"),
            F.max("n_shingles").alias("size"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
    )

    sc = documents.sparkSession.sparkContext
    skewed_bc = sc.broadcast(_crowded_columns(profiles))
    duplicates_bc = sc.broadcast(_find_most_duplicated_sets(sets))
    num_partitions = max(
        1, math.ceil((profiles.agg(F.sum("n_shingles")).first()[0] or 0) / part_entries)
    )
    column_blocks = map_batches(
        select_id_and_text(documents).select(row_id.alias("name"), "text"),
        lambda batches: _partition_by_column(
            batches, ngram_size, num_partitions, skewed_bc.value, duplicates_bc.value
        ),
        _COLUMN_BLOCKS,
    )
    num_tasks = num_partitions // _PARTS_PER_TASK
    row_blocks = map_groups(
        column_blocks,
        ["part"],
        lambda blocks: _repartition_by_row(blocks, num_partitions, skewed_bc.value),
        _ROW_BLOCKS,
        num_tasks,
    )
    headers = sets.select(
        _get_row_partition(F.col("row"), num_partitions).cast("int").alias("part"),
        F.struct("row", "size", "copies").alias("head"),
    )
    rows = row_blocks.unionByName(headers, allowMissingColumns=True)
    rows = map_groups(
        rows, ["part"], lambda part: _assemble_rows(part, threshold), _ROWS, num_tasks
    )
    return IncidenceMatrix(profiles.drop("scouted"), sets, materialize(rows))


def _build_shingle_sets(
    chunk: pa.RecordBatch, ngram_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram set and a hash key that is the same for equal sets."""
    sets = shingle_sets(hash_words(chunk["text"]), ngram_size)
    return sets, RaggedArray(mix64(sets.values), sets.offsets).sums().view(np.int64)


def _profile_documents(chunk: pa.RecordBatch, ngram_size: int) -> pa.RecordBatch:
    sets, keys = _build_shingle_sets(chunk, ngram_size)
    is_sampled = keys % _SCOUTED_ONE_IN == 0
    sampled_ngrams = sets.take(is_sampled).values.view(np.int64)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text_key": chunk["text_key"],
            "n_shingles": sets.lengths,
            "set_key": pa.array(keys, mask=sets.lengths == 0),
            "scouted": RaggedArray.from_lengths(
                sampled_ngrams, sets.lengths * is_sampled
            ).to_list(),
        }
    )


def _crowded_columns(profiles: DataFrame) -> _SkewedColumns:
    sampled_entries = profiles.select(
        "set_key", F.explode("scouted").alias("ngram")
    ).distinct()
    column_stats = sampled_entries.groupBy("ngram").agg(
        F.count("*").alias("seen"), F.min("set_key")
    )
    skewed = column_stats.filter(F.col("seen") >= _CROWDED_FROM_SIGHTINGS)
    skewed = (
        skewed.orderBy(F.desc("seen"), "ngram").limit(_MOST_CROWDED_COLUMNS).toArrow()
    )
    ngrams, sample_counts, leaders = (column.to_numpy() for column in skewed.columns)
    ngrams, order = sort_hashes(ngrams.view(np.uint64))
    return _SkewedColumns(
        ngrams, sample_counts[order] * _SCOUTED_ONE_IN, leaders[order]
    )


def _find_most_duplicated_sets(sets: DataFrame) -> _DuplicateSets:
    redundant_entries = (F.col("copies") - 1) * F.col("size")
    top_sets = (
        sets.filter(redundant_entries > 0)
        .orderBy(redundant_entries.desc(), "set_key")
        .limit(_MOST_COPIED_SETS)
    )
    lookup = top_sets.select("set_key", "row").toArrow().sort_by("set_key")
    return _DuplicateSets(*(column.to_numpy() for column in lookup.columns))


def _get_row_partition[Names: (np.ndarray, Column)](
    row: Names, num_partitions: int
) -> Names:
    """Map row IDs to partitions, with identical results in NumPy and Spark.

    One step of a Lehmer generator spreads IDs of any stride across partitions.
    """
    prime, multiplier = 2**31 - 1, 742_938_285
    return (row % prime + prime) * multiplier % prime % num_partitions


def _pack_blocks(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns into size-limited binary blocks, each a row belonging to a single ``part``."""
    order = np.argsort(
        part.astype(np.min_scalar_type(part.max(initial=0))), kind="stable"
    )
    max_entries = _BLOCK_BYTES // sum(values.itemsize for values in columns.values())
    offsets = np.union1d(
        find_run_offsets(part[order]), np.arange(0, len(part), max_entries)
    )
    packed = {
        name: RaggedArray(values[order], offsets).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"part": part[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _partition_by_column(
    batches: Iterator[pa.RecordBatch],
    ngram_size: int,
    num_partitions: int,
    skewed: _SkewedColumns,
    duplicates: _DuplicateSets,
) -> Iterator[pa.RecordBatch]:
    """Partition entries by column, or by row for skewed columns.

    A task re-emits a set only under a smaller row ID, since only the global minimum is kept.
    """
    min_emitted_ids: dict[int, int] = {}
    for chunk in text_chunks(batches, 4 * MEGABYTE):
        sets, keys = _build_shingle_sets(chunk, ngram_size)
        row_ids = pc.coalesce(chunk["name"], pa.array(keys)).to_numpy()
        matched_idx, lookup_idx = find_sorted(duplicates.keys, keys)
        duplicate_idx = matched_idx[row_ids[matched_idx] != duplicates.rows[lookup_idx]]
        candidate_idx = np.delete(np.arange(len(keys)), duplicate_idx)
        emit_idx = []
        for row_id, key, idx in sorted(
            zip(
                row_ids[candidate_idx].tolist(),
                keys[candidate_idx].tolist(),
                candidate_idx,
            )
        ):
            if row_id < min_emitted_ids.get(key, math.inf):
                min_emitted_ids[key] = row_id
                emit_idx.append(idx)
        sets = sets.take(emit_idx)
        rows = np.repeat(row_ids[emit_idx], sets.lengths)
        part = hash_partition(sets.values, num_partitions)
        salted_idx, _ = find_sorted(skewed.ngrams, sets.values)
        part[salted_idx] = _get_row_partition(rows[salted_idx], num_partitions)
        yield _pack_blocks(part, row=rows, ngram=sets.values)


def _repartition_by_row(
    blocks: pa.Table, num_partitions: int, skewed: _SkewedColumns
) -> pa.Table:
    """Compute statistics for a partition's shared columns and repartition their entries by row."""
    rows = RaggedArray.from_binary(blocks["row"], np.int64).values
    ngrams, order = sort_hashes(
        RaggedArray.from_binary(blocks["ngram"], np.uint64).values
    )
    salted_idx, _ = find_sorted(skewed.ngrams, ngrams)
    salted_ngrams, salted_rows = _deduplicate_entries(
        ngrams[salted_idx], rows[order[salted_idx]]
    )
    lookup_idx = np.searchsorted(skewed.ngrams, salted_ngrams)

    same_as_next = ngrams[1:] == ngrams[:-1]
    is_repeated = np.append(same_as_next, False) | np.append(False, same_as_next)
    is_repeated[salted_idx] = False
    postings, columns, weights = _merge_identical_columns(
        ngrams[is_repeated], rows[order[is_repeated]]
    )
    column_idx = postings.owners()

    entries = {
        "row": (postings.values, salted_rows),
        "column": (columns[column_idx], salted_ngrams),
        "weight": (weights[column_idx], np.ones_like(salted_rows)),
        "height": (postings.lengths[column_idx], skewed.heights[lookup_idx]),
        "leader": (
            postings.values[postings.offsets[column_idx]],
            skewed.leaders[lookup_idx],
        ),
    }
    entries = {name: np.concatenate(arrays) for name, arrays in entries.items()}
    return pa.table(
        _pack_blocks(_get_row_partition(entries["row"], num_partitions), **entries)
    )


def _deduplicate_entries(
    ngrams: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by n-gram and row, dropping duplicates emitted by different tasks."""
    row_order = np.argsort(rows, kind="stable")
    ngrams, order = sort_hashes(ngrams[row_order])
    rows = rows[row_order[order]]
    unique_idx = find_run_offsets(ngrams, rows)[:-1]
    return ngrams[unique_idx], rows[unique_idx]


def _merge_identical_columns(
    ngrams: np.ndarray, rows: np.ndarray
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the sorted rows, key and weight of each distinct column with two or more entries."""
    ngrams, rows = _deduplicate_entries(ngrams, rows)
    postings = RaggedArray(rows, find_run_offsets(ngrams))
    postings = postings.take(postings.lengths > 1)
    keys = RaggedArray(
        mix64(~mix64(postings.values.view(np.uint64))), postings.offsets
    ).sums()
    keys, order = sort_hashes(keys)
    run_offsets = find_run_offsets(keys)
    return (
        postings.take(order[run_offsets[:-1]]),
        keys[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _assemble_rows(part: pa.Table, threshold: Fraction) -> pa.Table:
    """Assemble the rows that have a ``head`` record and keep those that can reach the threshold.

    Uses prefix filtering: a row of size n needs an overlap of at least ``ceil(threshold * n)``.
    With columns sorted by ascending frequency, the suffix starting at the first column shared with
    a matching row must have at least that weight. Columns that meet this bound form the prefix,
    and their leaders are the blocking keys used to find candidate matches.
    """
    blocks = part.filter(part["head"].is_null())
    headers = pa.Table.from_struct_array(
        part["head"].combine_chunks().drop_null()
    ).sort_by("row")
    row_ids = headers["row"].to_numpy()
    sizes = headers["size"].to_numpy()
    matched_idx, row_idx = find_sorted(
        row_ids, RaggedArray.from_binary(blocks["row"], np.int64).values
    )
    column, weight, frequency, leader = (
        RaggedArray.from_binary(blocks[name], np.int64).values[matched_idx]
        for name in ("column", "weight", "height", "leader")
    )
    order = np.lexsort((column, frequency, row_idx))
    run_offsets = find_run_offsets(row_idx[order], column[order])
    weight = RaggedArray(weight[order], run_offsets).sums()
    first_idx = order[run_offsets[:-1]]
    row_idx = row_idx[first_idx]
    column = column[first_idx]
    leader = leader[first_idx]

    offsets = np.searchsorted(row_idx, np.arange(len(row_ids) + 1))
    cumulative_weight = np.cumsum(weight)
    suffix_weight = (
        cumulative_weight[offsets[row_idx + 1] - 1] - cumulative_weight + weight
    )
    in_prefix = (
        suffix_weight * threshold.denominator >= sizes[row_idx] * threshold.numerator
    )
    order = np.lexsort((leader[in_prefix], row_idx[in_prefix]))
    prefix_row_idx = row_idx[in_prefix][order]
    leader = leader[in_prefix][order]
    unique_idx = find_run_offsets(prefix_row_idx, leader)[:-1]
    leaders = RaggedArray(
        leader[unique_idx], find_run_offsets(prefix_row_idx[unique_idx])
    )
    candidate_idx = prefix_row_idx[unique_idx][leaders.offsets[:-1]]
    return pa.table(
        {
            **{
                name: headers[name].take(candidate_idx)
                for name in ("row", "size", "copies")
            },
            "columns": RaggedArray(column, offsets).take(candidate_idx).to_binary(),
            "weights": RaggedArray(weight, offsets).take(candidate_idx).to_binary(),
            "leaders": leaders.to_list(),
        }
    )
