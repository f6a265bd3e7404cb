"""Grouping helpers that treat null as a regular key and never collect a group into one task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum stored size, in bytes, of a lookup table that is broadcast.
BROADCAST_BYTES = 8 * 1024 * 1024
# Maximum number of models whose statistics are collected to the driver for a fit or comparison.
MOST_MODELS = 10_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its files are small enough, without triggering a job.

    A shuffle would skew the rows of a hot model, run or film key into a few tasks. A lookup above
    the threshold falls back to a shuffle join, where Spark splits skewed partitions. That only
    works if the lookup is not an aggregate on the join key, so materialize such aggregates first.
    """
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(lookup) if size_bytes <= BROADCAST_BYTES else lookup


def collect_model_rows(per_model: DataFrame, most: int = MOST_MODELS) -> pa.Table:
    """Collect a table with one row per model, raising ``ValueError`` if it exceeds ``most`` rows.

    Model names can be free text from a response, so their cardinality is unbounded.
    """
    table = per_model.limit(most + 1).toArrow()
    if len(table) > most:
        raise ValueError(
            f"There are over {most} model names; keep only the registered ones first"
        )
    return table


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's single ``summary`` row, or the global one if ``by`` is empty."""
    if by:
        return join_null_safe(rows, broadcast_if_small(summary), by)
    global_summary = summary.select(F.struct("*")).scalar()
    return (
        rows.withColumn("_summary", global_summary)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "last"
) -> DataFrame:
    """Keep the ``first`` or ``last`` row for each key in ascending ``order``.

    Rows are partially aggregated before the shuffle, so a key may have any number of duplicates.
    """
    agg_fn = {"first": F.min_by, "last": F.max_by}[keep]
    value_cols = [column for column in rows.columns if column not in keys]
    deduped = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*rows.columns)


def value_counts(
    rows: DataFrame, column: str, by: Sequence[str] = (), normalize: bool = False
) -> DataFrame:
    """Compute each non-null value's ``frequency`` per group, and its ``share`` if ``normalize``."""
    counts = (
        rows.dropna(subset=column)
        .groupBy(*by, column)
        .agg(F.count("*").alias("frequency"))
    )
    if not normalize:
        return counts
    totals = counts.groupBy(*by).agg(F.sum("frequency").alias("_total"))
    share = F.col("frequency") / F.col("_total")
    return (
        join_group_summary(counts, totals, by).withColumn("share", share).drop("_total")
    )
