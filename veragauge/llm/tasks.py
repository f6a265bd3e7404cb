"""Helpers for running NumPy code in Spark tasks, chunking text to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from tempfile import SpooledTemporaryFile
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.files import HadoopFileSystem
from veragauge.llm.arrays import bounded_slices, find_run_offsets
from veragauge.operators.grouping import broadcast_if_small
from veragauge.scratch import scratch_folder

MEGABYTE = 1024 * 1024

# Per-row overhead, so that empty texts still count towards size limits.
_ROW_OVERHEAD_BYTES = 64
# Task output is buffered in memory up to this size, then spills to a temporary file.
_MAX_BUFFER_BYTES = 8 * MEGABYTE
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already submitted as an archive."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any scratch scope.
    archive_dir = Context().run(scratch_folder, spark, "library")
    path = f"{archive_dir}/{_PACKAGE_DIR.name}-sources.zip"
    HadoopFileSystem(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, so other columns are pruned and can't clash."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the column."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias("text")


def text_key() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64("text").alias("text_key")


def match_documents(documents: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``documents`` to materialized ``doc_id`` and ``text_key`` pairs."""
    doc_keys = broadcast_if_small(doc_keys.select("doc_id", "text_key"))
    same_id = documents["doc_id"].eqNullSafe(doc_keys["doc_id"])
    same_text = F.xxhash64(documents["text"]) == doc_keys["text_key"]
    return documents.join(doc_keys, same_id & same_text, how)


def text_bytes(documents: DataFrame) -> int:
    """Return the total UTF-8 size of all texts in bytes, including per-row overhead."""
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    return documents.agg(F.sum(size)).first()[0] or 0


def text_slices(texts: pa.Array, max_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Group whole texts into slices of at most ``max_bytes``; a larger text gets its own slice."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by applying :func:`text_slices` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors.

    Each task buffers its output until it has read all its input. Both share one socket, which can
    deadlock if large output is written while unread input fills the other direction.
    """
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: _buffer_batches(func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Emulate ``applyInArrow`` using :func:`map_batches`. ``keys`` must be non-null integers."""
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        partitioned = df.repartition(min_partitions, *keys)
    else:
        partitioned = df.repartition(*keys)

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_split_batches_by_key(batches, keys), itemgetter(0)):
            yield from func(
                pa.Table.from_batches([batch for _, batch in group])
            ).to_batches()

    return map_batches(partitioned.sortWithinPartitions(*keys), apply_per_group, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` produced by :func:`text_chunks`."""
    return map_batches(
        df, lambda batches: map(func, text_chunks(batches, max_bytes)), schema
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consume and buffer all batches before yielding any of them."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        buffer.seek(0)
        yield from pa.ipc.open_stream(buffer)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split each batch wherever ``keys`` change, yielding the key values and the batch slice."""
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(find_run_offsets(*key_columns).tolist()):
            yield [column[start] for column in key_columns], batch[start:stop]
