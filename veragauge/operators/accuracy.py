"""Price error metrics by run, day and model serving configuration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise, stable_dispersion
from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.distributions import exact_median
from veragauge.operators.grouping import broadcast_if_small
from veragauge.operators.ordering import with_position
from veragauge.operators.pairing import ERROR_CENTS, join_actual_prices
from veragauge.rules import PRICE_RANGE, QUALITY_GATE, Bounds, QualityGate
from veragauge.scratch import materialize


def run_accuracy(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute percentage error statistics per run and rank the runs, most accurate first.

    A run has one price per area and month, so the input to each median is bounded by the ground
    truth's row count, regardless of the total number of prices.
    """
    pairs = join_actual_prices(generated, actual)
    metrics = {
        "data_points": F.count,
        "mean_pct_error": F.avg,
        "median_pct_error": F.median,
        "max_pct_error": F.max,
        "min_pct_error": F.min,
    }
    runs = pairs.groupBy("run_id").agg(
        *(func("pct_error").alias(name) for name, func in metrics.items())
    )
    run_metrics = runs.select(
        "run_id", *metrics, F.expr(remove_float_noise("mean_pct_error")).alias("_error")
    )
    sort_keys = [F.asc_nulls_last("_error"), "run_id"]
    return with_position(run_metrics, sort_keys, name="accuracy_order").drop("_error")


def run_scorecard(
    generated: DataFrame,
    actual: DataFrame,
    bounds: Bounds = PRICE_RANGE,
    gate: QualityGate = QUALITY_GATE,
) -> DataFrame:
    """Return the quality gate result and mean percentage error per run, model and area."""
    metrics = _aggregate_validity_and_error(
        generated, actual, ["run_id", "model", "area"], bounds
    )
    return metrics.selectExpr(
        "* EXCEPT (mean_pct_error)",
        f"{gate.sql('valid_records', 'total_records')} AS quality_gate",
        "mean_pct_error AS mape_pct",
    )


def unreliable_runs(
    generated: DataFrame,
    actual: DataFrame,
    error_threshold: float = 90,
    bounds: Bounds = PRICE_RANGE,
    gate: QualityGate = QUALITY_GATE,
) -> DataFrame:
    """Return runs that fail the gate overall or whose mean error reaches ``error_threshold`` percent."""
    failed = F.expr(gate.sql("valid_records", "total_records")) == "FAIL"
    inaccurate = F.expr(remove_float_noise("mean_pct_error")) >= error_threshold
    reason = F.when(failed & inaccurate, "both").when(failed, "failed_gate")
    runs = _aggregate_validity_and_error(generated, actual, ["run_id"], bounds)
    return runs.withColumn("reason", reason.when(inaccurate, "inaccurate")).dropna(
        subset="reason"
    )


def run_to_run_spread(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Decompose the squared error of valid prices into bias and between-run variance."""
    group_cols = ["model", "area"]
    # Grouping sets give per-month rows (for errors) and per-run rows (for counting) in one pass.
    partial_aggs = (
        join_actual_prices(filter_valid_rows(generated), actual)
        .groupingSets(
            [[*group_cols, "month"], [*group_cols, "run_id"]],
            *group_cols,
            "month",
            "run_id",
        )
        .agg(
            F.count("*").alias("size"),
            F.expr(f"pow(avg({ERROR_CENTS}) / 100, 2) AS squared_bias"),
            F.expr(stable_dispersion("var_pop", "price_usd")).alias("variance"),
        )
        .selectExpr("*", "nvl2(month, size, 0) AS pairs")
    )
    return partial_aggs.groupBy(*group_cols).agg(
        F.sum("pairs").alias("pairs"),
        F.count("run_id").alias("runs"),
        F.expr("sqrt(sum(pairs * (squared_bias + variance)) / sum(pairs)) AS rmse"),
        F.expr("sqrt(sum(pairs * squared_bias) / sum(pairs)) AS bias_rms"),
        F.expr("sqrt(sum(pairs * variance) / sum(pairs)) AS spread_rms"),
    )


def error_drift(generated: DataFrame, actual: DataFrame, days: int = 7) -> DataFrame:
    """Compute each model's error per ingestion date and over a trailing window of ``days``."""
    daily = (
        join_actual_prices(generated.filter("price_usd IS NOT NULL"), actual)
        .groupBy("model", F.col("inserted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg("pct_error").alias("mape_pct"),
            F.avg("bias_pct").alias("bias_pct"),
        )
    )
    window = (
        Window.partitionBy("model")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    prediction_count = F.sum("predictions").over(window)
    error_total = F.sum(F.col("mape_pct") * F.col("predictions")).over(window)
    return daily.withColumns(
        {
            "trailing_predictions": prediction_count,
            "trailing_mape_pct": error_total / prediction_count,
        }
    )


def area_accuracy(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute error, bias and latest ingestion time per area and model. Supports streaming input."""
    return (
        join_actual_prices(generated.filter("price_usd IS NOT NULL"), actual)
        .groupBy("area", "model")
        .agg(
            F.count("*").alias("predictions"),
            F.avg("pct_error").alias("mape_pct"),
            F.expr(f"avg(-{ERROR_CENTS}) / 100 AS avg_bias_dollars"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
    )


def serving_accuracy(
    generated: DataFrame, actual: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute validity and error metrics by model quantization and serving endpoint."""
    group_cols = ["quantization", "endpoint"]
    endpoint_sql = (
        "CASE source_used WHEN true THEN 'primary' WHEN false THEN 'fallback' END"
    )
    enriched = (
        join_actual_prices(generated, actual, keep_unmatched=True)
        .join(
            broadcast_if_small(registry.select("model", "quantization")),
            "model",
            "left",
        )
        .withColumn("endpoint", F.expr(endpoint_sql))
        .fillna("unknown", group_cols)
    )
    is_valid = PRICE_RANGE.holds("price_usd").alias("valid")
    enriched = materialize(
        enriched.select(*group_cols, "run_id", is_valid, "pct_error")
    )
    totals = enriched.groupBy(*group_cols).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("records"),
        F.count_if("valid").alias("valid_records"),
        F.count("pct_error").alias("scored_records"),
        F.avg("pct_error").alias("mean_pct_error"),
    )
    medians = exact_median(enriched, "pct_error", group_cols).toDF(
        *group_cols, "median_pct_error"
    )
    return totals.join(medians, group_cols, "left")


def _aggregate_validity_and_error(
    generated: DataFrame, actual: DataFrame, group_cols: list[str], bounds: Bounds
) -> DataFrame:
    return (
        join_actual_prices(generated, actual, keep_unmatched=True)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(bounds.holds("price_usd")).alias("valid_records"),
            F.avg("pct_error").alias("mean_pct_error"),
        )
    )
