"""Per-group normality tests and distribution shape statistics.

Once values are ranked within their group, every statistic here is a plain aggregate, so no sample
is ever collected in one place. Nulls are skipped. ``small_groups`` enables the group size
assumption described in :func:`veragauge.operators.ordering.with_position`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.functions.kolmogorov import ks_p_value
from veragauge.functions.normal import (
    normal_cdf,
    evaluate_polynomial,
    with_normal_quantile,
)
from veragauge.operators.grouping import join_group_summary, value_counts
from veragauge.operators.ordering import running_totals, with_position
from veragauge.scratch import materialize

# Polynomial coefficients from Royston (1995), algorithm AS R94, in ascending powers. Corrections to
# the two outermost weights are polynomials in 1 / sqrt(n). The transformed statistic is normal,
# with a mean and log standard deviation that depend on n for n < 12, and on ln(n) otherwise.
_OUTERMOST_CORRECTION = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_CORRECTION = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_LIMIT = (-2.273, 0.459)
_SMALL_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def shape_moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``skewness`` and excess ``kurtosis`` per group.

    Skewness and kurtosis are bias-corrected, require at least three and four values respectively,
    and are 0 for a constant group.
    """
    values = df.dropna(subset=column)
    means = values.groupBy(*by).agg(F.avg(column).alias("_mean"))
    return (
        join_group_summary(values, means, by)
        .groupBy(*by)
        .agg(*_moment_aggregates(column))
    )


def shapiro_wilk(
    df: DataFrame, column: str, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Run the Shapiro-Wilk test per group, returning ``n``, ``shapiro_w`` and ``shapiro_p``.

    The statistic and p-value are null for constant groups or those with fewer than three values.
    The p-value approximation was fitted for up to 5,000 values.
    """
    scored = _with_normal_scores(_rank_and_standardize(df, column, by, small_groups))
    sums = scored.groupBy(*by).agg(F.count("*").alias("n"), *_shapiro_aggregates())
    return _compute_shapiro_result(sums).select(*by, "n", "shapiro_w", "shapiro_p")


def ks_tests(
    df: DataFrame, column: str, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Run two-sided Kolmogorov-Smirnov tests against the standard normal distribution.

    ``raw_d`` and ``raw_p`` test the raw values. ``std_d`` and ``std_p`` test their z-scores
    without correcting for the estimated parameters, which makes ``std_p`` conservative.
    """
    distances = (
        _rank_and_standardize(df, column, by, small_groups)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            _ks_statistic(F.col(column)).alias("raw_d"),
            _ks_statistic(F.col("_z")).alias("std_d"),
        )
    )
    raw_p, std_p = (ks_p_value(F.col("n"), F.col(name)) for name in ("raw_d", "std_d"))
    return distances.select(
        *by, "n", "raw_d", raw_p.alias("raw_p"), "std_d", std_p.alias("std_p")
    )


def normality_report(
    df: DataFrame, column: str, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Compute the moments, Shapiro-Wilk test and standardised K-S test with a single sort."""
    scored = _with_normal_scores(_rank_and_standardize(df, column, by, small_groups))
    ks_d = F.when(F.count("*") >= 3, _ks_statistic(F.col("_z"))).alias("ks_d")
    sums = scored.groupBy(*by).agg(
        *_moment_aggregates(column), ks_d, *_shapiro_aggregates()
    )
    stat_cols = (
        "n",
        "mean",
        "stddev",
        "skewness",
        "kurtosis",
        "shapiro_w",
        "shapiro_p",
        "ks_d",
    )
    ks_p = ks_p_value(F.col("n"), F.col("ks_d")).alias("ks_p")
    return _compute_shapiro_result(sums).select(*by, *stat_cols, ks_p)


def normal_distance(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`shape_moments` and ``ks_d``, the exact K-S distance to the fitted normal.

    Only distinct values are sorted, which suits samples too large for a p-value to be useful.
    """
    frequency = F.col("frequency")
    mean_agg = {"_mean": F.sum(frequency * F.col(column)) / F.sum(frequency)}
    counts = value_counts(df, column, by)
    ranked = running_totals(
        counts, {"position": frequency}, [column], by, summary=mean_agg
    )
    moments = materialize(
        ranked.groupBy(*by).agg(*_moment_aggregates(column, weight="frequency"))
    )
    z_scores = join_group_summary(ranked, moments, by).selectExpr(
        "*", "n AS _n", f"try_divide({column} - mean, stddev) AS _z"
    )
    ks_d = _ks_statistic(F.col("_z"), step=F.col("frequency"))
    return z_scores.groupBy(*moments.columns).agg(ks_d.alias("ks_d"))


def qq_points(
    df: DataFrame, column: str, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Return each value with its ``theoretical`` normal quantile and the least-squares Q-Q line.

    The quantiles are taken at Filliben's (1975) medians of the uniform order statistics.
    """
    prob_sql = """CASE WHEN 2 * position = _n + 1 THEN 0.5D
                    WHEN position = _n THEN pow(0.5D, 1 / _n)
                    WHEN position = 1 THEN 1 - pow(0.5D, 1 / _n)
                    ELSE (position - 0.3175D) / (_n + 0.365D) END"""
    with_probs = _rank_and_standardize(df, column, by, small_groups).withColumn(
        "_level", F.expr(prob_sql)
    )
    points = with_normal_quantile(with_probs, "_level", "theoretical")
    points = materialize(points.select(*by, "position", column, "theoretical"))
    has_variance = (F.min(column) < F.max(column)).cast("int")
    covariance = F.covar_pop(column, "theoretical") * has_variance
    slope = F.try_divide(covariance, F.var_pop("theoretical"))
    fitted_lines = points.groupBy(*by).agg(
        slope.alias("slope"),
        # The quantiles are symmetric around zero, so the intercept is the sample mean.
        F.when(slope.isNotNull(), F.avg(column)).alias("intercept"),
        F.try_divide(
            covariance, F.stddev_pop(column) * F.stddev_pop("theoretical")
        ).alias("r"),
    )
    return join_group_summary(points, fitted_lines, by)


def _rank_and_standardize(
    df: DataFrame, column: str, by: Sequence[str], small_groups: bool
) -> DataFrame:
    """Return the non-null values with their ``position``, group size ``_n`` and z-score ``_z``."""
    # Break ties on the remaining columns so equal values can span multiple range partitions.
    sort_cols = [
        column,
        *(name for name in df.columns if name != column and name not in by),
    ]
    summary = {
        "_n": F.count(column),
        "_mean": F.avg(column),
        "_stddev": F.stddev_samp(column),
        "_lowest": F.min(column),
        "_highest": F.max(column),
    }
    values = df.dropna(subset=column)
    ranked = with_position(
        values, sort_cols, by, summary=summary, small_groups=small_groups
    )
    z_score = (
        f"if(_lowest < _highest, try_divide({column} - _mean, _stddev), NULL) AS _z"
    )
    return ranked.selectExpr(*by, column, "position", "_n", "_mean", z_score)


def _moment_aggregates(column: str, weight: str = "1") -> list[Column]:
    """Build aggregate expressions for a group's moments. Rows must include the group ``_mean``."""
    n = f"double(sum({weight}))"
    m2, m3, m4 = (
        f"(sum({weight} * pow({column} - _mean, {k})) / {n})" for k in (2, 3, 4)
    )
    skewness = f"{m3} / pow({m2}, 1.5) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    kurtosis = f"(({n} + 1) * ({m4} / pow({m2}, 2) - 3) + 6) * ({n} - 1) / ({n} - 2) / ({n} - 3)"

    def guard_statistic(min_n: int, sql: str) -> Column:
        is_constant = f"min({column}) = max({column})"
        return F.expr(
            f"CASE WHEN {n} < {min_n} THEN NULL WHEN {is_constant} THEN 0 ELSE {sql} END"
        )

    return [
        F.expr(f"sum({weight}) AS n"),
        F.max("_mean").alias("mean"),
        guard_statistic(2, f"sqrt({m2} * {n} / ({n} - 1))").alias("stddev"),
        guard_statistic(3, skewness).alias("skewness"),
        guard_statistic(4, kurtosis).alias("kurtosis"),
    ]


def _ks_statistic(z: Column, step: Column | int = 1) -> Column:
    """Build the K-S distance aggregate, where the empirical CDF jumps by ``step`` rows at ``z``."""
    ecdf_midpoint = (F.col("position") - step / 2) / F.col("_n")
    return F.max(F.abs(normal_cdf(z) - ecdf_midpoint) + step / 2 / F.col("_n"))


def _with_normal_scores(ranked: DataFrame) -> DataFrame:
    with_probs = ranked.selectExpr(
        "*",
        "(position - 0.375D) / (_n + 0.25D) AS _level",
        "least(position, _n + 1 - position) AS _depth",
    )
    return with_normal_quantile(with_probs, "_level", "_score")


def _shapiro_aggregates() -> list[Column]:
    """Build Shapiro-Wilk aggregates for the outermost pair, second pair and inner values."""
    is_second_pair = "_depth = 2 AND _n > 5"
    is_inner = "_depth > if(_n > 5, 2, 1)"
    return [
        F.expr("sum(_score * _score) AS _norm"),
        F.expr("max(_score) AS _outermost_score"),
        F.expr("max(_z) - min(_z) AS _outermost_range"),
        F.expr(f"max(if({is_second_pair}, _score, 0)) AS _second_score"),
        F.expr(f"sum(if({is_second_pair}, sign(_score) * _z, 0)) AS _second_range"),
        F.expr(f"sum(if({is_inner}, _score * _score, 0)) AS _inner_norm"),
        F.expr(f"sum(if({is_inner}, _score * _z, 0)) AS _inner_product"),
    ]


def _compute_shapiro_result(sums: DataFrame) -> DataFrame:
    n, w = F.col("n"), F.col("shapiro_w")

    def compute_weight(score: str, correction: Sequence[float]) -> Column:
        return F.try_divide(score, F.sqrt("_norm")) + evaluate_polynomial(
            F.pow(n, -0.5), correction
        )

    outermost_weight = compute_weight("_outermost_score", _OUTERMOST_CORRECTION)
    weights = {
        "_outermost": F.when(n == 3, math.sqrt(0.5)).when(n > 3, outermost_weight),
        "_second": F.when(
            n > 5, compute_weight("_second_score", _SECOND_CORRECTION)
        ).otherwise(0.0),
    }
    # The inner weights are the normal scores, scaled so that all squared weights sum to one.
    inner_scale = "sqrt(try_divide(1 - 2 * pow(_outermost, 2) - 2 * pow(_second, 2), _inner_norm))"
    dot_product = f"""_outermost * _outermost_range + _second * _second_range
                  + if(n > 3, {inner_scale} * _inner_product, 0)"""
    statistic = F.expr(f"pow({dot_product}, 2) / nullif(n - 1, 0)")

    log_1_minus_w = F.ln(1 - w)
    transformed_w = -F.ln(
        F.greatest(evaluate_polynomial(n, _SMALL_LIMIT) - log_1_minus_w, F.lit(1e-300))
    )
    z_small_n = (transformed_w - evaluate_polynomial(n, _SMALL_MEAN)) * F.exp(
        -evaluate_polynomial(n, _SMALL_LOG_SD)
    )
    log_n = F.ln(n)
    z_large_n = (log_1_minus_w - evaluate_polynomial(log_n, _LARGE_MEAN)) * F.exp(
        -evaluate_polynomial(log_n, _LARGE_LOG_SD)
    )
    p_value = (
        F.when(w.isNull(), None)
        .when(w == 1, 1.0)
        .when(n == 3, F.greatest(F.asin(F.sqrt(w)) * 6 / math.pi - 2, F.lit(0.0)))
        .otherwise(normal_cdf(F.col("_deviate")))
    )
    return (
        sums.withColumns(weights)
        .withColumn("shapiro_w", F.when(statistic > 1, 1.0).otherwise(statistic))
        .withColumn("_deviate", -F.when(n < 12, z_small_n).otherwise(z_large_n))
        .withColumn("shapiro_p", p_value)
    )
