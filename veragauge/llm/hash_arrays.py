"""Counter tables keyed by 64-bit hash: aggregated in Spark, stored sorted, and read via mmap.

A table is range-partitioned by hash into shards, and each shard into buckets of a few keys. The
bucket index encodes a key's high bits, so only the low 32 bits of the sorted keys are stored and a
lookup scans one bucket. The false positive rate is about two in a billion. Most n-grams share the
same few small counts, so counters are dictionary-encoded and an entry takes about six bytes.
"""

import uuid
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.fs
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from veragauge.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_partition,
    lengths_to_offsets,
    find_run_offsets,
    sort_hashes,
)

PARTIAL_SUMS_SCHEMA = "shard int, entries int, block binary"

_SHARD_CACHE_SIZE = 2**14
_KEYS_PER_BUCKET = 8


class _Shard(NamedTuple):
    """The arrays stored in one shard file.

    Attributes:
        starts: Start offset of each bucket, followed by the end offset of the last one.
        tails: Low 32 bits of each key, followed by zero padding the size of the largest bucket.
        codes: Dictionary index of each key's counter combination in ``counters``.
        counters: Dictionary of distinct counter combinations, flattened in counter-major order.
    """

    starts: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    counters: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counters: np.ndarray, num_shards: int) -> Self:
        """Build a shard from the sorted ``keys`` in one of ``num_shards`` hash ranges."""
        signature = np.zeros(len(keys), np.uint64)
        for counter in counters:
            signature = signature * GOLDEN_RATIO_64 + counter.view(np.uint64)
        encoded = pa.array(signature).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.empty(len(encoded.dictionary), np.int64)
        row_by_code[codes] = np.arange(len(keys))
        num_buckets = min(len(keys) // _KEYS_PER_BUCKET + 1, 2**32 // num_shards)
        bucket_sizes = np.bincount(
            _get_bucket_index(keys, num_shards, num_buckets), minlength=num_buckets
        )
        return cls(
            lengths_to_offsets(bucket_sizes).astype(np.int32),
            np.pad(keys.astype(np.uint32), (0, bucket_sizes.max())),
            codes.astype(np.min_scalar_type(len(row_by_code))),
            counters[:, row_by_code].ravel(),
        )

    def find(self, keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and codes of the ``keys`` found. All must be in this shard's range."""
        bucket_ids = _get_bucket_index(keys, num_shards, len(self.starts) - 1)
        bucket_starts = self.starts[bucket_ids].astype(np.intp)
        low_bits = keys.astype(np.uint32)
        windows = sliding_window_view(self.tails, len(self.tails) - len(self.codes))
        positions = bucket_starts + (
            windows[bucket_starts] == low_bits[:, None]
        ).argmax(axis=1)
        found = np.flatnonzero(
            (self.tails[positions] == low_bits)
            & (positions < self.starts[bucket_ids + 1])
        )
        return found, self.codes[positions[found]]


def pack_partial_sums(
    keys: np.ndarray, value_columns: Iterable[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Sum each of ``value_columns`` by key and pack the sums into one block per shard.

    Blocks hold delta-encoded keys and float32 sums, split into byte planes and compressed. This
    halves the shuffle size.
    """
    keys, sums = _sum_by_key(keys, value_columns, np.float32)
    shard_ids = hash_partition(keys, num_shards)
    offsets = find_run_offsets(shard_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    planes = np.empty((8 + 4 * len(sums), len(keys)), np.uint8)
    np.concatenate([_to_byte_planes(column) for column in (deltas, *sums)], out=planes)
    blocks = [
        pa.compress(planes[:, start:stop].tobytes(), "zstd", asbytes=True)
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "entries": np.diff(offsets).astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def merge_partial_sums(
    blocks: pa.Table, num_counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one shard's :func:`pack_partial_sums` blocks.

    Returns the sorted keys and ``num_counters`` rows of totals, rounded to integers.
    """
    offsets = lengths_to_offsets(blocks["entries"].to_numpy())
    planes = np.empty((8 + 4 * num_counters, offsets[-1]), np.uint8)
    for block_planes, block in zip(
        np.split(planes, offsets[1:-1], axis=1), blocks["block"]
    ):
        decompressed = pa.decompress(block.as_buffer(), block_planes.size, "zstd")
        block_planes[:] = np.frombuffer(decompressed, np.uint8).reshape(
            block_planes.shape
        )
    deltas = np.split(_from_byte_planes(planes[:8], np.uint64), offsets[1:-1])
    value_columns = (
        _from_byte_planes(col_planes, np.float32)
        for col_planes in np.split(planes[8:], num_counters)
    )
    keys, sums = _sum_by_key(
        np.concatenate(list(map(np.cumsum, deltas))), value_columns, np.float64
    )
    return keys, np.array([np.rint(column) for column in sums], np.int64)


def write_shard(
    folder: str, keys: np.ndarray, counters: np.ndarray, num_shards: int
) -> str:
    """Write a shard and return its file name, which is unique so task attempts never collide."""
    shard = _Shard.build(keys, counters, num_shards)
    columns = [
        pa.LargeListArray.from_arrays([0, len(values)], values) for values in shard
    ]
    batch = pa.record_batch(columns, _Shard._fields)
    name = f"{uuid.uuid4().hex}.arrow"
    fs, path = _get_file_system(folder)
    with fs.open_output_stream(f"{path}/{name}") as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
    return name


def distribute_shards(
    spark: SparkSession, folder: str, shard_files: Sequence[str | None]
) -> None:
    """Have each executor fetch remote shards once. Mounted shards are memory-mapped in place."""
    if not _is_mounted(folder):
        for name in filter(None, shard_files):
            spark.sparkContext.addFile(f"{folder}/{name}")


def lookup_counters(
    folder: str, shard_files: Sequence[str | None], keys: np.ndarray, num_counters: int
) -> np.ndarray:
    """Look up ``keys`` in ``shard_files`` and return ``num_counters`` rows of counter values.

    Missing keys get zeros. Keys are looked up in ascending order, so each file is read in one pass.
    """
    sorted_keys, order = sort_hashes(keys)
    shard_ids = hash_partition(sorted_keys, len(shard_files))
    offsets = find_run_offsets(shard_ids)
    dictionaries = [np.zeros((num_counters, 1), np.int64)]
    dictionary_size = 1
    merged_codes = np.zeros(len(keys), np.intp)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if name := shard_files[shard_ids[start]]:
            shard = _mmap_shard(folder, name)
            found, codes = shard.find(sorted_keys[start:stop], len(shard_files))
            in_use = np.bincount(codes) > 0
            merged_codes[order[start + found]] = (
                dictionary_size - 1 + np.cumsum(in_use)
            )[codes]
            dictionaries.append(
                shard.counters.reshape(num_counters, -1)[:, np.flatnonzero(in_use)]
            )
            dictionary_size += dictionaries[-1].shape[1]
    return np.concatenate(dictionaries, axis=1).take(merged_codes, axis=1)


@lru_cache(_SHARD_CACHE_SIZE)
def _mmap_shard(folder: str, name: str) -> _Shard:
    path = (
        f"{_get_mount_path(folder)}/{name}"
        if _is_mounted(folder)
        else SparkFiles.get(name)
    )
    with pa.memory_map(path) as mapped_file:
        batch = pa.ipc.open_file(mapped_file).get_batch(0)
    return _Shard(*(column.values.to_numpy() for column in batch.columns))


def _get_bucket_index(
    keys: np.ndarray, num_shards: int, num_buckets: int
) -> np.ndarray:
    global_index = hash_partition(keys, num_shards * num_buckets)
    return global_index - global_index[0] // num_buckets * num_buckets


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def _get_mount_path(folder: str) -> str:
    """Strip the scheme. Hadoop paths are not URL-encoded, so the rest is literal, including #."""
    return folder.removeprefix("file:")


def _get_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    if _is_mounted(folder):
        return pyarrow.fs.LocalFileSystem(), _get_mount_path(folder)
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _sum_by_key(
    keys: np.ndarray, value_columns: Iterable[np.ndarray], dtype: type
) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, order = sort_hashes(keys)
    offsets = find_run_offsets(keys)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return keys[offsets[:-1]], [
        np.bincount(group_ids, column).astype(dtype) for column in value_columns
    ]


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, values.itemsize).T


def _from_byte_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    return np.stack(planes, axis=1).view(dtype).ravel()
