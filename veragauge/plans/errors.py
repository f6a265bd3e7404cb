"""Price error distributions and statistical tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.jobs import reporting
from veragauge.operators import distributions, normality, sampling, two_sample
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.pairing import (
    ERROR_CENTS,
    PRICE_TYPES,
    monthly_errors,
    join_actual_prices,
)
from veragauge.plans.prices import (
    compare_monthly,
    evaluation_window_errors,
    monthly_price_series,
)
from veragauge.sources.inputs import read_prices
from veragauge.sources.warehouse import Warehouse


def price_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full price evaluation job and return bias, error moments and normality per model."""
    return reporting.price_error_analysis(
        Warehouse.temporary(spark), *read_prices(spark, data_dir)
    )


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of monthly errors per model."""
    return distributions.histogram(
        _load_monthly_errors(spark, data_dir), "error", bins, ["model"]
    )


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute histograms of actual and predicted monthly prices, with shared bins per model."""
    prices = monthly_price_series(spark, data_dir)
    hue = ("price_type", PRICE_TYPES)
    return distributions.histogram(prices, "price", bins, ["model"], hue).drop(
        "density"
    )


def price_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each model's actual and predicted monthly prices."""
    prices = monthly_price_series(spark, data_dir)
    return distributions.box_summary(prices, "price", ["model", "price_type"])


def mean_error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all models' monthly errors in the evaluation window."""
    return distributions.kernel_density(
        evaluation_window_errors(spark, data_dir), "error"
    )


def error_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each model's monthly errors."""
    return normality.qq_points(
        _load_monthly_errors(spark, data_dir), "error", ["model"]
    )


def error_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, skewness and kurtosis of monthly errors per model and area."""
    moments = normality.shape_moments(
        _load_monthly_errors(spark, data_dir), "error", ["model", "area"]
    )
    return moments.withColumnsRenamed(reporting.ERROR_MOMENTS)


def error_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on monthly errors per model and area."""
    errors = _load_monthly_errors(spark, data_dir)
    return normality.shapiro_wilk(errors, "error", ["model", "area"], small_groups=True)


def error_ks_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov tests on raw and standardized monthly errors per model and area."""
    errors = _load_monthly_errors(spark, data_dir)
    return normality.ks_tests(errors, "error", ["model", "area"], small_groups=True)


def row_error_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and normality statistics of row-level price errors per model."""
    stats = normality.normal_distance(
        _load_scored_pairs(spark, data_dir), "error", ["model"]
    )
    return stats.withColumnsRenamed(reporting.ERROR_MOMENTS)


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of percentage errors per model."""
    pairs = _load_scored_pairs(spark, data_dir)
    return distributions.approximate_quantiles(
        pairs, "pct_error", percentiles, ["model"]
    )


def bootstrap_mape_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's overall MAPE."""
    return sampling.bootstrap_mape_interval(*read_prices(spark, data_dir))


def price_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution distances of valid generated vs. actual prices per model and area."""
    generated, actual = read_prices(spark, data_dir)
    pairs = join_actual_prices(filter_valid_rows(generated), actual)
    # Use integer cents to keep the sums exact.
    pairs_in_cents = pairs.withColumn("price_cents", F.col("price_usd") * 100)
    distances = two_sample.distribution_distance(
        pairs_in_cents, "price_cents", "actual_cents", ["model", "area"]
    )
    return distances.selectExpr(
        "* EXCEPT (wasserstein)", "wasserstein / 100 AS wasserstein_usd"
    )


def model_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test per model pair on percentage errors rounded to two decimals."""
    abs_error_bps = F.expr(
        f"floor(try_divide(10000 * abs({ERROR_CENTS}), actual_cents) + 0.5)"
    )
    errors = _load_scored_pairs(spark, data_dir).select(
        "model", abs_error_bps.alias("hundredths")
    )
    pairwise_tests = two_sample.mann_whitney(errors, "hundredths", "model")
    return pairwise_tests.withColumnRenamed("a_larger_share", "a_worse_share")


def _load_monthly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_errors(compare_monthly(spark, data_dir))


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_actual_prices(*read_prices(spark, data_dir)).filter(
        "price_usd IS NOT NULL"
    )
