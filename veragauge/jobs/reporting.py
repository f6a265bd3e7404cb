"""Evaluation jobs. Each writes a set of report tables, which are overwritten on rerun."""

from pyspark.sql import DataFrame

from veragauge.jobs.audit import log_checks
from veragauge.jobs.loading import load_ground_truth
from veragauge.operators import accuracy, kpis, ratings
from veragauge.operators.grouping import broadcast_if_small
from veragauge.operators.normality import normality_report
from veragauge.operators.pairing import compare_monthly, monthly_errors
from veragauge.rules import EVALUATION_MONTHS, Bounds
from veragauge.sources.inputs import read_table, require_inputs
from veragauge.sources.warehouse import Warehouse

ERROR_MOMENTS = {"mean": "mean_error", "stddev": "std_error"}


def kpi_report(
    warehouse: Warehouse, data_dir: str, sheet_path: str, month_column: str = "mon_yr"
) -> DataFrame:
    """Reload the ground truth from a CSV sheet, write all KPI reports and audit the runs.

    ``data_dir`` must contain ``area_map`` and ``generated_prices``. Returns the model leaderboard.
    """
    spark = warehouse.spark
    input_names = ("area_map", "generated_prices")
    require_inputs(spark, data_dir, input_names, [sheet_path])
    area_map_df, generated_df = (
        read_table(spark, data_dir, name) for name in input_names
    )

    actual_df = load_ground_truth(warehouse, sheet_path, area_map_df, month_column)
    reports = warehouse.replace_tables(kpis.all_kpis(generated_df, actual_df))
    warehouse.table("block_bias").replace(
        kpis.block_bias(reports["kpi_monthly_accuracy"])
    )
    log_checks(warehouse.audit_log(), reports["kpi_run_quality"])
    return reports["kpi_model_leaderboard"]


def price_error_analysis(
    warehouse: Warehouse,
    generated_df: DataFrame,
    actual_df: DataFrame,
    months: Bounds = EVALUATION_MONTHS,
) -> DataFrame:
    """Write the monthly comparison and run accuracy; report each model's errors in ``months``."""
    detail_tables = {
        "monthly_comparison": compare_monthly(generated_df, actual_df),
        "run_accuracy": accuracy.run_accuracy(generated_df, actual_df),
    }
    comparison_df = warehouse.replace_tables(detail_tables)["monthly_comparison"]
    report_df = normality_report(
        monthly_errors(comparison_df, months), "error", ["model"]
    )
    return warehouse.table("price_error_report").replace(
        report_df.withColumnsRenamed(ERROR_MOMENTS)
    )


def rating_analysis(warehouse: Warehouse, reviews_df: DataFrame) -> DataFrame:
    """Write the out-of-range and outlier rating tables, and return the per-model rating report."""
    return warehouse.replace_tables(ratings.rating_reports(reviews_df))["rating_report"]


def quarantine_unreliable_runs(
    warehouse: Warehouse,
    generated_df: DataFrame,
    actual_df: DataFrame,
    error_limit: float = 90,
) -> DataFrame:
    """Split prices into ``trusted_prices`` and ``quarantined_prices``; return the unreliable runs.

    The unreliable runs are persisted first, so both outputs are filtered by the same run IDs.
    """
    flagged_runs_df = accuracy.unreliable_runs(generated_df, actual_df, error_limit)
    unreliable_runs_df = warehouse.table("unreliable_runs").replace(flagged_runs_df)
    run_ids_df = broadcast_if_small(unreliable_runs_df.select("run_id"))
    tables = {
        "quarantined_prices": generated_df.join(run_ids_df, "run_id", "left_semi"),
        "trusted_prices": generated_df.join(run_ids_df, "run_id", "left_anti"),
    }
    warehouse.replace_tables(tables)
    return unreliable_runs_df
