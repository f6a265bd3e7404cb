"""Reports on generated prices: time series and errors by row, month, run and day."""

from pyspark.sql import DataFrame, SparkSession

from veragauge.operators import accuracy, cleaning, pairing, scorecard, series
from veragauge.rules import EVALUATION_MONTHS, Bounds
from veragauge.sources.inputs import read_prices, read_table


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed, absolute and percentage error of each generated price."""
    return pairing.row_errors(*read_prices(spark, data_dir))


def compare_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted monthly prices with actual prices."""
    return pairing.compare_monthly(*read_prices(spark, data_dir))


def monthly_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per model, area and month label, even where no actual price exists."""
    generated = read_table(spark, data_dir, "generated_prices")
    return pairing.monthly_mean(generated).drop("price_total")


def monthly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot actual and predicted monthly prices to long format for plotting as two series."""
    return pairing.melt_prices(compare_monthly(spark, data_dir))


def evaluation_window_errors(
    spark: SparkSession, data_dir: str, months: Bounds = EVALUATION_MONTHS
) -> DataFrame:
    """Compute the mean signed error per model, area and month in the evaluation window."""
    return pairing.monthly_errors(compare_monthly(spark, data_dir), months)


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of the (area, month) join key between generated and actual prices."""
    return pairing.join_key_coverage(*read_prices(spark, data_dir))


def normalize_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format month labels of stored prices into calendar months."""
    return cleaning.normalize_months(read_table(spark, data_dir, "generated_prices"))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by percentage error."""
    return accuracy.run_accuracy(*read_prices(spark, data_dir))


def run_to_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose squared error into bias and between-run variance per model and area."""
    return accuracy.run_to_run_spread(*read_prices(spark, data_dir))


def price_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by ingestion date to detect drift."""
    return accuracy.error_drift(*read_prices(spark, data_dir))


def serving_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price accuracy by model quantization and fallback endpoint usage."""
    registry = read_table(spark, data_dir, "model_registry")
    return accuracy.serving_accuracy(*read_prices(spark, data_dir), registry)


def missing_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in each series that need to be backfilled."""
    return series.find_series_gaps(read_table(spark, data_dir, "generated_prices"))


def series_realism_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each price series is irregular, linear or monotonic."""
    return series.classify_series_patterns(
        read_table(spark, data_dir, "generated_prices")
    )


def trend_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each model tracks actual month-over-month price changes."""
    return series.trend_capture(*read_prices(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine price bias and rating metrics into a per-model scorecard."""
    table_names = ("model_registry", "generated_prices", "actual_prices", "reviews")
    return scorecard.model_scorecard(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
