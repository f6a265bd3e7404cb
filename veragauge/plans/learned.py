"""Reports based on statistical and ML models fitted to the generated data."""

from pyspark.sql import DataFrame, SparkSession

from veragauge.jobs import training
from veragauge.learning import (
    calibration,
    failure_modes,
    rating_effects,
    regimes,
    wording,
)
from veragauge.sources.inputs import read_prices, read_table, read_table_for_parsing
from veragauge.sources.warehouse import Warehouse


def robust_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of actual on generated log prices per model."""
    return calibration.robust_calibration(*read_prices(spark, data_dir))


def run_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster price runs into five failure modes."""
    return failure_modes.run_failure_modes(*read_prices(spark, data_dir))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify price regimes in actual and generated prices per model and area."""
    return regimes.price_regimes(*read_prices(spark, data_dir))


def price_bias_correction(
    spark: SparkSession, data_dir: str, since: str = "2025-01"
) -> DataFrame:
    """Correct prices from ``since`` onward using each model's bias in earlier months."""
    return training.correct_prices(
        Warehouse.temporary(spark), *read_prices(spark, data_dir), since
    )


def blended_price_estimate(
    spark: SparkSession, data_dir: str, since: str = "2024-01"
) -> DataFrame:
    """Blend prices per area and month from ``since`` onward, weighting models by past accuracy."""
    return training.blend_prices(
        Warehouse.temporary(spark), *read_prices(spark, data_dir), since
    )


def rating_bias_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose ratings into model leniency and movie quality effects."""
    return rating_effects.rating_bias_effects(read_table(spark, data_dir, "reviews"))


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's rating from its text and return it alongside the stated rating."""
    return wording.rating_from_text(read_table_for_parsing(spark, data_dir, "reviews"))


def human_likeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each generated or human review resembles critic-written text."""
    review_tables = (
        read_table_for_parsing(spark, data_dir, name)
        for name in ("reviews", "critic_reviews")
    )
    return wording.human_likeness(*review_tables)
