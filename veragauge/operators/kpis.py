"""DataFrame API for the price KPIs and the summaries and pivots derived from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.months import MONTH_NAMES
from veragauge.operators import kpi_definitions as definitions
from veragauge.operators.grouping import broadcast_if_small
from veragauge.rules import (
    PRICE_RANGE,
    QUALITY_GATE,
    SMOOTHING_THRESHOLDS,
    Bounds,
    QualityGate,
    SmoothingThresholds,
)
from veragauge.scratch import materialize

_PRICE_CELLS = definitions.price_cells("{generated}", "{actual}")
_SCORED_CELLS = definitions.scored_cells("{generated}", "{actual}")


def run_kpi_query(
    sql: str, generated: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Run a KPI query with DataFrames bound to its ``{placeholders}``."""
    tables = {"generated": generated, **extra_tables}
    if "actual" in tables:
        tables["actual"] = broadcast_if_small(tables["actual"])
    # spark.sql uncaches its DataFrame arguments, so pass derived DataFrames instead.
    sql_kwargs = {name: table.filter("true") for name, table in tables.items()}
    return generated.sparkSession.sql(sql, **sql_kwargs)


def monthly_accuracy(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare each model's mean price with the actual price, per area and month."""
    return run_kpi_query(
        definitions.monthly_accuracy(_PRICE_CELLS), generated, actual=actual
    )


def model_leaderboard(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Rank models by mean absolute percentage error and report the direction of their bias."""
    sql = definitions.model_leaderboard("{generated}", "{actual}")
    return run_kpi_query(sql, generated, actual=actual)


def quarterly_trend(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare actual and generated quarter-over-quarter growth, per model and area."""
    return run_kpi_query(
        definitions.quarterly_trend(_PRICE_CELLS), generated, actual=actual
    )


def variance_suppression(
    generated: DataFrame,
    actual: DataFrame,
    thresholds: SmoothingThresholds = SMOOTHING_THRESHOLDS,
) -> DataFrame:
    """Measure how much each model understates actual price volatility in each area."""
    sql = definitions.variance_suppression(_PRICE_CELLS, thresholds)
    return run_kpi_query(sql, generated, actual=actual)


def run_quality(
    generated: DataFrame,
    valid_range: Bounds = PRICE_RANGE,
    gate: QualityGate = QUALITY_GATE,
) -> DataFrame:
    """Count null and out-of-range prices and evaluate the quality gate per run, model and area.

    ``generated`` may be a streaming DataFrame.
    """
    return run_kpi_query(
        definitions.run_quality("{generated}", valid_range, gate), generated
    )


def seasonal_bias(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute bias and percentage error by calendar month, per model and area."""
    return run_kpi_query(
        definitions.seasonal_bias(_SCORED_CELLS), generated, actual=actual
    )


def annual_summary(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute mean prices, bias and percentage error by year, per model and area."""
    return run_kpi_query(
        definitions.annual_summary(_SCORED_CELLS), generated, actual=actual
    )


def all_kpis(generated: DataFrame, actual: DataFrame) -> dict[str, DataFrame]:
    """Return all seven KPIs by name. The five that roll up monthly totals share a single scan."""
    cells = materialize(run_kpi_query(_SCORED_CELLS, generated, actual=actual))
    return {
        name: run_kpi_query(sql, generated, actual=actual, cells=cells)
        for name, sql in definitions.all_kpis(
            "{generated}", "{actual}", "{cells}"
        ).items()
    }


def mape_summary(accuracy: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum :func:`monthly_accuracy` error, rounding half to even.

    There is only one error per model, area and month, so the exact median is cheap.
    """
    errors = accuracy.withColumn("hundredths", F.rint(F.col("abs_pct_error") * 100))
    agg_fns = {"mean_mape": F.avg, "median_mape": F.median, "max_mape": F.max}
    return errors.groupBy("model", "area").agg(
        F.count("hundredths").alias("months"),
        *(
            (F.rint(agg_fn("hundredths")) / 100).alias(name)
            for name, agg_fn in agg_fns.items()
        ),
    )


def block_bias(accuracy: DataFrame, block_size: int = 20) -> DataFrame:
    """Measure drift as the mean :func:`monthly_accuracy` bias per block of observed months."""
    window = Window.partitionBy("model", "area").orderBy("month")
    block = F.floor((F.row_number().over(window) - 1) / block_size).cast("int")
    return (
        accuracy.withColumn("block", block)
        .groupBy("model", "area", "block")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
            F.expr("avg(rint(price_difference * 100)) / 100 AS avg_bias"),
        )
    )


def quarterly_pivot(
    trend: DataFrame, models: Mapping[str, str], quarters: int = 8
) -> DataFrame:
    """Pivot each area's latest ``quarters`` of :func:`quarterly_trend` to one column per model.

    ``models`` maps column names to models. The actual mean depends on which months a model covers,
    so ``actual`` is taken from the model that sorts first.
    """
    model_cols = [
        F.max(F.when(F.col("model") == model, F.col("avg_llm"))).alias(name)
        for name, model in models.items()
    ]
    actual = F.min(F.struct("model", "avg_actual"))["avg_actual"].alias("actual")
    row_num = F.row_number().over(
        Window.partitionBy("area").orderBy(F.desc("yr"), F.desc("qtr"))
    )
    pivoted = trend.groupBy("area", "yr", "qtr").agg(actual, *model_cols)
    return (
        pivoted.withColumn("_age", row_num)
        .filter(F.col("_age") <= quarters)
        .drop("_age")
    )


def seasonal_pivot(seasonal: DataFrame) -> DataFrame:
    """Pivot :func:`seasonal_bias` to one column per month for use in a heat map."""
    month_cols = [
        F.expr(
            f"max(avg_bias_dollars) FILTER (WHERE month_num = {month_num}) AS {name.lower()}"
        )
        for month_num, name in enumerate(MONTH_NAMES, start=1)
    ]
    pivoted = seasonal.groupBy("model", "area").agg(*month_cols)
    return pivoted.dropna(how="all", subset=pivoted.columns[2:])


def gate_summary(quality: DataFrame) -> DataFrame:
    """Count each model's series in :func:`run_quality` by status: pass, warn or fail."""
    counts = quality.groupBy("model", "quality_gate").agg(
        F.count("*").alias("series_count"),
        F.sum("total_records").alias("total_records"),
    )
    model_total = F.sum("series_count").over(Window.partitionBy("model"))
    return counts.withColumn("share", F.col("series_count") / model_total)
