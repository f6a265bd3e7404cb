"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from veragauge.files import HadoopFileSystem

_scope: ContextVar[HadoopFileSystem | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder for this application under the cluster's ``spark.checkpoint.dir``."""
    root = _get_checkpoint_root(spark)
    return (_scope.get() or HadoopFileSystem(spark, root)).temporary_folder(
        root, f"veragauge-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories on block exit instead of at Spark shutdown.

    Only directories that this thread creates inside the block are deleted. DataFrames built in the
    block may read from them, so write out their results before exiting.
    """
    fs = HadoopFileSystem(spark, _get_checkpoint_root(spark))
    token = _scope.set(fs)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.remove_temporary_folders()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a scan of the result.

    Downstream actions see the same rows, and Spark has accurate size statistics when it decides
    whether to use a broadcast join.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by_row_count(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Like :func:`materialize`, but for rows that are much larger in memory than on disk.

    Spark partitions a scan by file size, but also spreads it across all cores. To limit task size,
    each file holds at most ``rows_per_task`` rows and each scan reads at most one file per core.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
    files = sorted(
        f"{path}/{name}"
        for name in HadoopFileSystem(spark, path).names(f"{path}/*.parquet")
    )
    file_batches = batched(files, spark.sparkContext.defaultParallelism)
    return reduce(
        DataFrame.union,
        (spark.read.schema(rows.schema).parquet(*batch) for batch in file_batches),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
