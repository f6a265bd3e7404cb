"""Exact two-sample statistics, computed from value counts instead of a cross join of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.operators.grouping import collect_model_rows, value_counts
from veragauge.operators.ordering import running_totals
from veragauge.scratch import materialize


def distribution_distance(
    df: DataFrame, column_a: str, column_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``ks_distance`` and ``wasserstein`` between two columns of the same ``n`` rows.

    Both derive from ``lead``, the difference between the samples' cumulative counts at each value.
    Scaled by ``n``, its largest absolute value is the Kolmogorov-Smirnov distance, and the area
    under its absolute value is the Wasserstein distance.
    """
    stacked = df.dropna(subset=[column_a, column_b]).selectExpr(
        *by, f"stack(2, double({column_a}), 1, double({column_b}), -1) AS (value, side)"
    )
    count_diffs = stacked.groupBy(*by, "value").agg(
        F.sum("side").alias("step"), F.count("*").alias("seen")
    )
    cumulative_diffs = running_totals(
        count_diffs, {"lead": F.col("step")}, ["value"], by
    )
    return cumulative_diffs.groupBy(*by).agg(
        F.expr("sum(seen) div 2 AS n"),
        F.expr("2 * max(abs(lead)) / sum(seen) AS ks_distance"),
        # Summation by parts gives the area without looking up adjacent values.
        F.expr(
            "2 * sum(value * (abs(lead - step) - abs(lead))) / sum(seen) AS wasserstein"
        ),
    )


def mann_whitney(df: DataFrame, column: str, group_column: str) -> DataFrame:
    """Run pairwise Mann-Whitney U tests on a low-cardinality grouping column, such as model.

    ``u`` counts the value pairs in which the first group's value is larger, with ties counting
    half, and ``a_larger_share`` is their share. ``z`` is tie-corrected and null if all values tie.

    Counts are pivoted to one row per distinct value and one column per group. Running totals then
    give each group's cumulative count at every value, so group pairs only appear in the result.
    """
    counts = materialize(
        value_counts(df.dropna(subset=group_column), column, [group_column])
    )
    group_stats = counts.groupBy(F.col(group_column).alias("name")).agg(
        F.expr("sum(frequency) AS n"),
        F.expr("sum(pow(frequency, 3)) AS cubes"),
        F.min(column).cast("double").alias("lowest"),
        F.max(column).cast("double").alias("highest"),
    )
    group_names = sorted(
        collect_model_rows(group_stats.select("name"), most=1000)["name"].to_pylist()
    ) or [None]
    group_pairs = (
        _pairwise_rank_sums(counts, column, group_column, group_names)
        .filter("a < b")
        .withColumn(
            "groups",
            group_stats.select(F.sort_array(F.collect_list(F.struct("*")))).scalar(),
        )
        .selectExpr("groups[a] AS a", "groups[b] AS b", "duel.*")
        .selectExpr(
            "*", "double(a.n) * b.n AS combinations", "double(a.n + b.n) AS pooled"
        )
    )
    tie_correction_sql = "pow(pooled, 3) - b.cubes - added_cubes"
    variance_sql = (
        f"combinations * ({tie_correction_sql}) / (12 * pooled * (pooled - 1))"
    )
    has_variation_sql = "least(a.lowest, b.lowest) < greatest(a.highest, b.highest)"
    return group_pairs.selectExpr(
        f"a.name AS {group_column}_a",
        f"b.name AS {group_column}_b",
        "a.n AS n_a",
        "b.n AS n_b",
        "u",
        "u / combinations AS a_larger_share",
        f"if({has_variation_sql}, try_divide(u - combinations / 2, sqrt({variance_sql})), NULL) AS z",
    )


def _pairwise_rank_sums(
    counts: DataFrame, column: str, group_column: str, group_names: Sequence
) -> DataFrame:
    """Compute rank statistics for each pair of indices ``a`` and ``b`` into ``group_names``.

    The ``duel`` struct holds ``u`` and the tie correction term ``added_cubes``: the increase in the
    sum of cubed tie counts when group a's values are pooled with group b's.
    """
    indices = range(len(group_names))
    pivoted = counts.groupBy(column).agg(
        *(
            F.sum(
                F.when(F.col(group_column) == name, F.col("frequency")).otherwise(0)
            ).alias(f"at_{i}")
            for i, name in enumerate(group_names)
        )
    )
    cumulative_counts = running_totals(
        pivoted, {f"through_{i}": F.col(f"at_{i}") for i in indices}, [column]
    )
    exploded_counts = F.posexplode(F.array(*(f"at_{i}" for i in indices))).alias(
        "a", "at_a"
    )
    pair_stats_sql = ", ".join(
        f"struct(sum(at_a * (through_{i} - at_{i} / 2)) AS u,"
        f" sum(pow(at_a + at_{i}, 3) - pow(at_{i}, 3)) AS added_cubes)"
        for i in indices
    )
    return (
        cumulative_counts.select("*", exploded_counts)
        .filter("at_a > 0")
        .groupBy("a")
        .agg(F.expr(f"array({pair_stats_sql}) AS against"))
        .selectExpr("a", "posexplode(against) AS (b, duel)")
    )
