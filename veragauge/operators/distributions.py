"""Exact quantiles and statistics for box plots, histograms and density curves.

Every operator skips nulls and handles all groups in one plan. Values are aggregated into counts
before sorting, so even a heavily skewed value contributes only one row to the sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise
from veragauge.functions.normal import normal_density
from veragauge.operators.grouping import join_group_summary, value_counts
from veragauge.operators.ordering import running_totals
from veragauge.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tolerance, in bin widths, for treating a value just below a bin edge as on the edge.
_BIN_EDGE_TOLERANCE = 1e-9
# Tolerance, relative to the quartiles, for treating a value near an IQR fence as on the fence.
_FENCE_TOLERANCE = 1e-14
_MIN_DENSITY = 1e-300

# The quantile sketch has a relative rank error of 1 / accuracy; the margin is five times that.
_SKETCH_ACCURACY = 5_000
_SKETCH_MARGIN = 0.001


def quantiles_from_counts(
    counts: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's size ``n`` and named quantiles from a table of value counts.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly.
    """
    frequency = F.col("frequency")
    ranked = running_totals(
        counts, {"_through": frequency}, [column], by, summary={"n": F.sum(frequency)}
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(column).cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("n") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantile_cols = (
        interpolate_quantile(prob).alias(name) for name, prob in probabilities.items()
    )
    return ranked.groupBy(*by).agg(F.max("n").alias("n"), *quantile_cols)


def quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the size ``n`` and the exact ``q1``, ``median`` and ``q3`` of each group."""
    return quantiles_from_counts(value_counts(df, column, by), column, _QUARTILES, by)


def exact_median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median`` of large, high-cardinality groups without a full sort.

    A quantile sketch gives lower and upper bounds for each group's median. Clamping values to
    those bounds preserves the median and leaves only about 1 in 500 values to rank.
    """
    values = df.select(*by, column).dropna(subset=column)
    bound_probabilities = [0.5 - _SKETCH_MARGIN, 0.5 + _SKETCH_MARGIN]
    approx_bounds = F.percentile_approx(column, bound_probabilities, _SKETCH_ACCURACY)
    bounds_col = F.when(F.count("*") >= _SKETCH_ACCURACY, approx_bounds).alias(
        "_bracket"
    )
    group_bounds = materialize(_limit_partitions(values).groupBy(*by).agg(bounds_col))
    with_bounds = join_group_summary(values, group_bounds, by)
    clamped = F.least(F.greatest(column, F.col("_bracket")[0]), F.col("_bracket")[1])
    counts = value_counts(with_bounds.withColumn(column, clamped), column, by)
    return quantiles_from_counts(counts, column, {"median": 0.5}, by).drop("n")


def approximate_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one estimate per group and ``percentile``, using a single-pass mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, probabilities, _SKETCH_ACCURACY).alias(
        "_estimates"
    )
    values = _limit_partitions(df.dropna(subset=column))
    sketches = values.groupBy(*by).agg(F.count("*").alias("n"), estimates)
    entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "_estimates"))
    exploded = sketches.select(*by, "n", entries.alias("percentile", column))
    return exploded.select(*by, "percentile", "n", column)


def box_summary(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the count of values over ``k`` IQRs beyond the quartiles."""
    counts = materialize(value_counts(df, column, by))
    joined = join_group_summary(
        counts, quantiles_from_counts(counts, column, _QUARTILES, by), by
    )
    inlier = F.when(_within_fences(column, k), F.col(column).cast("double"))
    return joined.groupBy(*by, "n", *_QUARTILES).agg(
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        F.sum(F.when(inlier.isNull(), F.col("frequency")).otherwise(0)).alias(
            "outliers"
        ),
    )


def iqr_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows strictly outside their group's ``lower_fence`` and ``upper_fence``.

    Pass precomputed value ``counts`` of ``df`` to avoid an extra scan.
    """
    lower, upper = _fences(k)
    counts = value_counts(df, column, by) if counts is None else counts
    fences = quantiles_from_counts(counts, column, _QUARTILES, by).selectExpr(
        *by,
        "q1",
        "q3",
        f"{remove_float_noise(lower, 4)} lower_fence",
        f"{remove_float_noise(upper, 4)} upper_fence",
    )
    with_fences = join_group_summary(df, materialize(fences), by)
    return (
        with_fences.dropna(subset=column)
        .filter(~_within_fences(column, k))
        .drop("q1", "q3")
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    hue: tuple[str, Sequence[str]] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute equal-width bins from each group's minimum to its maximum, including empty bins.

    Each ``bin`` has its edges, ``frequency`` and ``density``. The last bin includes its upper edge,
    and a constant group's range is padded by 0.5 on both sides. ``hue`` names a column and its
    values, which are counted separately using the group's shared bins. ``weight`` names a column
    of row counts.
    """
    values = df.dropna(subset=column)
    padding = F.when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    ranges = values.groupBy(*by).agg(
        (F.min(column) - padding).alias("_low"),
        (F.max(column) + padding).alias("_high"),
    )
    bin_position = (
        f"try_divide({bins} * ({column} - _low), _high - _low) + {_BIN_EDGE_TOLERANCE}"
    )
    binned = join_group_summary(values, ranges, by).selectExpr(
        "*",
        f"int(least(floor({bin_position}), {bins - 1})) AS bin",
        f"{weight or 1} AS _weight",
    )
    axes = dict([hue] if hue else [], bin=range(bins))
    counts = _count_on_grid(binned, [*by, "_low", "_high"], axes)
    return counts.selectExpr(
        *by,
        *axes,
        f"_low + (_high - _low) * bin / {bins} AS bin_start",
        f"_low + (_high - _low) * (bin + 1) / {bins} AS bin_end",
        "frequency",
        f"try_divide(frequency * {bins} / _total, _high - _low) AS density",
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a grid over each group's range.

    Groups with fewer than two distinct values are omitted.
    """
    values = df.dropna(subset=column)
    grid_params = values.groupBy(*by).agg(
        F.min(column).alias("_low"),
        F.max(column).alias("_high"),
        (F.stddev_samp(column) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    with_grid_points = (
        join_group_summary(values, grid_params, by)
        .filter("_low < _high")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", f"_low + (_high - _low) * point / {points - 1} AS _x")
    )
    bandwidth = F.col("bandwidth")
    density = F.avg(
        normal_density((F.col("_x") - F.col(column)) / bandwidth) / bandwidth
    )
    return with_grid_points.groupBy(*by, "point").agg(
        F.max("_x").alias("x"),
        F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        F.max("bandwidth").alias("bandwidth"),
    )


def _count_on_grid(
    df: DataFrame, by: Sequence[str], axes: Mapping[str, Sequence]
) -> DataFrame:
    """Compute each group's ``_total`` weight and ``frequency`` for every ``axes`` combination."""
    point = F.struct(*axes)
    grid = (
        df.groupBy(*by, point.alias("_point"))
        .agg(F.sum("_weight").alias("_weight"))
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_point", "_weight"))).alias(
                "_weights"
            ),
            F.sum("_weight").alias("_total"),
        )
    )
    for axis, axis_values in axes.items():
        grid = grid.withColumn(axis, F.explode(F.lit(list(axis_values))))
    return grid.withColumn(
        "frequency", F.coalesce(F.try_element_at("_weights", point), F.lit(0))
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, since one task merges all of a group's sketches."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


def _fences(k: float) -> tuple[str, str]:
    return f"q1 - {k} * (q3 - q1)", f"q3 + {k} * (q3 - q1)"


def _within_fences(column: str, k: float) -> Column:
    lower, upper = _fences(k)
    tolerance = f"{_FENCE_TOLERANCE} * (abs(q1) + abs(q3))"
    return F.col(column).between(
        F.expr(f"{lower} - {tolerance}"), F.expr(f"{upper} + {tolerance}")
    )
