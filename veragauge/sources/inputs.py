"""Read input tables from a data directory of ``NAME.parquet`` files or subdirectories.

The data directory may also be a warehouse. A warehouse table takes precedence over
``NAME.parquet``, so reports reflect the data that the jobs have ingested.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from veragauge.files import HadoopFileSystem
from veragauge.sources.schemas import COLUMN_ALIASES, SCHEMAS, conform_to_schema
from veragauge.sources.tables import StoredTable

# Compressed text below the minimum size does not justify a separate task. Above the maximum size
# per core, the scan already produces enough partitions.
_REPARTITION_MIN_BYTES = 128 * 1024
_REPARTITION_MAX_BYTES = 64 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``name`` exists in ``data_dir`` as plain Parquet or a warehouse table."""
    parquet_exists = HadoopFileSystem(spark, data_dir).exists(
        get_table_path(data_dir, name)
    )
    return parquet_exists or StoredTable(spark, f"{data_dir}/{name}").exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_written: bool = False
) -> DataFrame:
    """Read an input table, applying its declared schema (if any) unless ``as_written`` is set."""
    apply_schema = name in SCHEMAS and not as_written
    stored_table = StoredTable(spark, f"{data_dir}/{name}")
    if stored_table.exists():
        df = stored_table.read()
        return (
            conform_to_schema(df.withColumnsRenamed(COLUMN_ALIASES), SCHEMAS[name])
            if apply_schema
            else df
        )
    reader = spark.read.schema(SCHEMAS[name]) if apply_schema else spark.read
    return reader.parquet(get_table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the generated and actual prices, the two inputs of every accuracy report."""
    generated_df = read_table(spark, data_dir, "generated_prices")
    return generated_df, read_table(spark, data_dir, "actual_prices")


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text parsing, which is far more expensive than the scan itself.

    Small tables with few files are repartitioned to use idle cores. Large ones are never shuffled.
    """
    df = read_table(spark, data_dir, name)
    paths = df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(map(HadoopFileSystem(spark, data_dir).size, map(unquote, paths)))
    num_partitions = min(num_cores, total_bytes // _REPARTITION_MIN_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and total_bytes < num_cores * _REPARTITION_MAX_BYTES
        else df
    )


def require_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str], paths: Sequence[str] = ()
) -> None:
    """Fail fast if required tables or paths are missing, listing them all in one error."""
    missing_tables = (name for name in tables if not has_table(spark, data_dir, name))
    missing_paths = [get_table_path(data_dir, name) for name in missing_tables]
    missing_paths += [
        path for path in paths if not HadoopFileSystem(spark, path).exists(path)
    ]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files arriving in ``source_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)
