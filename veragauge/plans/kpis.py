"""Price KPIs and derived summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from veragauge.operators import kpis
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.grouping import value_counts
from veragauge.sources.catalog import register_kpi_views
from veragauge.sources.inputs import read_prices, read_table

# Variants of one model compared in the quarterly pivot, keyed by output column name.
COMPARED_MODELS = {
    "base": "quillon2:7b",
    "chat_q4": "quillon2:7b-chat-q4",
    "chat_q8": "quillon2:7b-chat-q8",
    "latest": "quillon2:latest",
}

# The unpartitioned window is safe: one area and year has at most 12 rows per model.
AREA_YEAR_QUESTION = """
    SELECT bigint(row_number() OVER (ORDER BY model NULLS FIRST, month)) AS report_row,
           model, month, actual_price_usd, price_difference
    FROM vw_kpi_monthly_accuracy
    WHERE area = :area AND startswith(month, :year)
"""


def kpi_monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean price with the actual price per area and month."""
    return kpis.monthly_accuracy(*read_prices(spark, data_dir))


def kpi_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by MAPE and report their bias direction."""
    return kpis.model_leaderboard(*read_prices(spark, data_dir))


def kpi_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and generated quarter-over-quarter growth per model and area."""
    return kpis.quarterly_trend(*read_prices(spark, data_dir))


def kpi_variance_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model understates actual price volatility per area."""
    return kpis.variance_suppression(*read_prices(spark, data_dir))


def kpi_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-range prices and evaluate the quality gate for each run."""
    return kpis.run_quality(read_table(spark, data_dir, "generated_prices"))


def kpi_seasonal_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by model, area and calendar month to detect seasonal bias."""
    return kpis.seasonal_bias(*read_prices(spark, data_dir))


def kpi_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices, bias and MAPE per model, area and year."""
    return kpis.annual_summary(*read_prices(spark, data_dir))


def kpi_view_slice(
    spark: SparkSession,
    data_dir: str,
    area: str = "Port Halvane",
    year: str = "2023",
    question: str = AREA_YEAR_QUESTION,
) -> DataFrame:
    """Run an ad hoc SQL query against the monthly accuracy view for one area and year."""
    register_kpi_views(*read_prices(spark, data_dir), only=["vw_kpi_monthly_accuracy"])
    return spark.sql(question, args={"area": area, "year": str(year)})


def valid_only_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models using only valid generated prices."""
    generated, actual = read_prices(spark, data_dir)
    return kpis.model_leaderboard(filter_valid_rows(generated), actual)


def mape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and max monthly absolute percentage error per model and area."""
    return kpis.mape_summary(kpi_monthly_accuracy(spark, data_dir))


def block_bias(spark: SparkSession, data_dir: str, block_size: int = 20) -> DataFrame:
    """Compute mean bias over consecutive blocks of ``block_size`` observed months."""
    return kpis.block_bias(kpi_monthly_accuracy(spark, data_dir), block_size)


def quarterly_pivot(
    spark: SparkSession, data_dir: str, models: Mapping[str, str] = COMPARED_MODELS
) -> DataFrame:
    """Pivot the selected models' prices alongside actual prices for the latest eight quarters."""
    return kpis.quarterly_pivot(kpi_quarterly_trend(spark, data_dir), models)


def seasonal_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean bias to one row per model and area, with a column per calendar month."""
    return kpis.seasonal_pivot(kpi_seasonal_bias(spark, data_dir))


def quality_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's series by quality gate status (pass, warn or fail)."""
    return kpis.gate_summary(kpi_run_quality(spark, data_dir))


def smoothing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's areas by smoothing level (high, moderate or low)."""
    suppression = kpi_variance_suppression(spark, data_dir)
    return value_counts(suppression, "smoothing_label", by=["model"], normalize=True)
