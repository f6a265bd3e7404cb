"""Reports on the actual (ground-truth) prices."""

from pyspark.sql import DataFrame, SparkSession

from veragauge.operators import truth
from veragauge.sources.inputs import read_table


def profile_sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each price column in the sheet."""
    return truth.coverage_profile(read_table(spark, data_dir, "wide_prices"))


def build_sheet_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that a sheet load would accept and reject for each area map entry."""
    sheet_df, area_map_df = (
        read_table(spark, data_dir, name) for name in ("wide_prices", "area_map")
    )
    return truth.load_report(
        truth.validate_cells(sheet_df, area_map_df), area_map_df, sheet_df
    )


def sheet_area_series(
    spark: SparkSession,
    data_dir: str,
    sheet_column: str = "port_halvane",
    area: str = "Port Halvane",
) -> DataFrame:
    """Extract ``sheet_column`` as a monthly price series labelled with ``area``."""
    return truth.select_series(
        read_table(spark, data_dir, "wide_prices"), sheet_column, area
    )


def rank_markets_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by the volatility of their actual prices."""
    return truth.volatility_ranking(read_table(spark, data_dir, "actual_prices"))


def impute_sparse_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate interior gaps in each actual price series and flag the imputed rows."""
    return truth.impute_gaps(read_table(spark, data_dir, "actual_prices"))
