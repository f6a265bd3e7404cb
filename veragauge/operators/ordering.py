"""Row numbers, running totals and moving averages over groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows
instead, so a large group is spread over many tasks. Each partition is processed independently, and
a small offsets table with one row per partition and group supplies the preceding partitions' totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise
from veragauge.scratch import materialize

_PARTITION_GROUP_KEYS = ["_slice", "_group"]


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    *,
    name: str = "position",
    summary: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should have no ties.

    Args:
        summary: Group-level aggregates to add to every row of the group.
        small_groups: Use a standard window. Set this only if every group fits in one task, such as
            a series with one row per calendar month.
    """
    summary = summary or {}
    if small_groups:
        group_window = Window.partitionBy(*by)
        position = F.row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        summary_cols = {
            alias: aggregate.over(group_window) for alias, aggregate in summary.items()
        }
        return df.withColumns({name: position, **summary_cols})

    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = _materialize_partition_ids(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), by
    )
    offsets = _compute_partition_offsets(
        partitioned, by, {"rows": F.lit(1)}, summary, F.min("_row").alias("_first_row")
    )
    position = F.col("_carried_rows") + F.col("_row") - F.col("_first_row") + 1
    numbered = partitioned.join(offsets, _PARTITION_GROUP_KEYS).withColumn(
        name, position
    )
    return numbered.drop(*_PARTITION_GROUP_KEYS, "_row", "_first_row", "_carried_rows")


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    *,
    summary: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each expression in ``totals``.

    The expressions must be non-null, and ``order_by`` should have no ties. ``summary`` holds
    group-level aggregates to add to every row of the group.
    """
    partitioned = _materialize_partition_ids(df.repartitionByRange(*by, *order_by), by)
    offsets = _compute_partition_offsets(partitioned, by, totals, summary or {})
    running_window = (
        Window.partitionBy(*_PARTITION_GROUP_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(f"_carried_{name}") + F.sum(amount).over(running_window)
        for name, amount in totals.items()
    }
    with_totals = partitioned.join(offsets, _PARTITION_GROUP_KEYS).withColumns(sums)
    return with_totals.drop(
        *_PARTITION_GROUP_KEYS, *(f"_carried_{name}" for name in totals)
    )


def moving_average(
    df: DataFrame,
    column: str,
    order_by: Sequence[str | Column],
    width: int = 5,
    by: Sequence[str] = (),
    *,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add each row's ``position`` and its trailing ``moving_avg`` over ``width`` rows.

    The average is null unless the window has ``width`` non-null values. Rows are split into blocks
    of ``block_rows``, and the last rows of each block are replicated into the next.
    """
    if not 1 <= width <= block_rows:
        raise ValueError(f"width must be from 1 to {block_rows}, not {width}")
    block_id = F.expr(f"position div {block_rows}")
    last_block_id = F.expr(f"(position + {width - 1}) div {block_rows}")
    blocks = with_position(df, order_by, by).withColumn(
        "_block", F.explode(F.sequence(block_id, last_block_id))
    )
    window = (
        Window.partitionBy(*by, "_block").orderBy("position").rowsBetween(1 - width, 0)
    )
    average = F.when(F.count(column).over(window) == width, F.avg(column).over(window))
    averaged = blocks.withColumn("moving_avg", average)
    return averaged.filter(F.col("_block") == block_id).drop("_block")


def rank_by(
    report: DataFrame,
    metric: str,
    name: str,
    by: Sequence[str] = (),
    *,
    descending: bool = False,
) -> DataFrame:
    """Rank a report with one row per model or area by ``metric``. Ties share a rank and leave gaps.

    Each group is sorted in one task; use :func:`with_position` for tables that grow with the data.
    """
    sort_key = F.expr(remove_float_noise(metric))
    window = Window.partitionBy(*by).orderBy(
        sort_key.desc() if descending else sort_key
    )
    return report.withColumn(name, F.rank().over(window))


def _materialize_partition_ids(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize each row's partition ID. Range bounds are sampled, so recomputing changes it."""
    group_key = F.struct(*by) if by else F.lit(0)
    return materialize(
        df.withColumns({"_slice": F.spark_partition_id(), "_group": group_key})
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column],
    summary: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per partition and group with the group's totals over preceding partitions."""
    sums = {f"_carried_{name}": F.sum(amount) for name, amount in totals.items()}
    partition_totals = partitioned.groupBy(*_PARTITION_GROUP_KEYS).agg(
        *_alias_columns(sums), *extra_aggs
    )
    preceding_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = partition_totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        }
    )
    if summary:
        offsets = offsets.join(
            partitioned.groupBy("_group").agg(*_alias_columns(summary)), "_group"
        )
    # Ungrouped offsets have one row per shuffle partition at any data size, so broadcast is safe.
    return offsets if by else F.broadcast(offsets)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
