"""Join generated prices to actual prices and compute their errors.

The ground truth has one row per area and month, regardless of the number of runs. It is broadcast
when small enough, so generated prices are scored without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import exact_sum
from veragauge.functions.months import month_start
from veragauge.operators.grouping import broadcast_if_small
from veragauge.rules import Bounds

PRICE_TYPES = ("actual_price", "predicted_price")

# Compute errors in whole cents and divide last, so equal errors produce identical doubles.
ACTUAL_CENTS = "CAST(round(actual_price_usd * 100) AS BIGINT)"
ERROR_CENTS = "(price_usd * 100D - actual_cents)"
PCT_ERROR = f"try_divide(100 * abs({ERROR_CENTS}), actual_cents)"
_BIAS_PCT = "try_divide(100 * (actual_cents - price_usd * 100D), actual_cents)"

# Ground truth months are YYYY-MM, so this drops most malformed months before the shuffle.
MONTH_LENGTH_FILTER = "octet_length(month) = 7"

_JOIN_KEYS = ["area", "month"]


def join_actual_prices(
    generated: DataFrame, actual: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join generated prices to actual prices on exact area and month, and add error columns.

    Adds ``actual_price_usd``, ``actual_cents``, ``error`` (positive if too high), ``abs_error``,
    ``pct_error`` and ``bias_pct`` (positive if too low). Null prices are kept, with null errors.
    Rows without an actual price are dropped unless ``keep_unmatched`` is set.
    """
    joined = generated.join(
        _build_actuals_lookup(actual), _JOIN_KEYS, "left" if keep_unmatched else "inner"
    )
    return joined.selectExpr(
        "*",
        f"{ERROR_CENTS} / 100 AS error",
        f"abs({ERROR_CENTS}) / 100 AS abs_error",
        f"{PCT_ERROR} AS pct_error",
        f"{_BIAS_PCT} AS bias_pct",
    )


def row_errors(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the signed, absolute and percentage error of each row that has an actual price."""
    base_cols = ("run_id", "area", "month", "model", "price_usd", "actual_price_usd")
    return join_actual_prices(generated, actual).select(
        *base_cols, "error", "abs_error", "pct_error"
    )


def monthly_mean(generated: DataFrame) -> DataFrame:
    """Compute ``predicted_price``, the mean across runs, per model, area and month.

    ``priced`` is the count of non-null prices, and ``price_total`` is their exact sum.
    """
    totals = generated.groupBy("model", *_JOIN_KEYS).agg(
        F.count("price_usd").alias("priced"),
        F.expr(exact_sum("price_usd")).alias("price_total"),
    )
    return totals.selectExpr(
        "*", "try_divide(double(price_total), priced) AS predicted_price"
    )


def compare_monthly(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare each model's monthly mean predictions with actual prices and compute the errors.

    Prices are aggregated first, so only one row per model, area and month enters the join.
    """
    error_sql = "try_divide(double(100 * price_total - actual_cents * 1BD * priced), 100 * priced)"
    monthly = monthly_mean(generated.filter(MONTH_LENGTH_FILTER)).join(
        _build_actuals_lookup(actual), _JOIN_KEYS
    )
    monthly = monthly.withColumns(
        {
            "month_start": month_start(F.col("month")),
            "actual_price": F.col("actual_cents") / 100,
            "error": F.expr(error_sql),
        }
    )
    return monthly.selectExpr(
        "model",
        "area",
        "month_start",
        "year(month_start) AS year",
        "month(month_start) AS month_num",
        "predicted_price",
        "actual_price",
        "error",
        "abs(error) AS abs_error",
        "try_divide(100 * abs(error), actual_price) AS pct_error",
    )


def monthly_errors(
    comparison: DataFrame, month_range: Bounds | None = None
) -> DataFrame:
    """Return the non-null errors of a monthly comparison, optionally within ``month_range``."""
    errors = comparison.select("model", "area", "month_start", "error").filter(
        "error IS NOT NULL"
    )
    if month_range is None:
        return errors
    start, end = (
        month_start(F.lit(month)) for month in (month_range.low, month_range.high)
    )
    return errors.filter(F.col("month_start").between(start, end))


def melt_prices(comparison: DataFrame) -> DataFrame:
    """Unpivot a monthly comparison to one ``price`` row per ``price_type``, keeping nulls."""
    id_cols = ["model", "area", "month_start"]
    return comparison.unpivot(id_cols, list(PRICE_TYPES), "price_type", "price")


def join_key_coverage(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Count matched and unmatched generated rows per area. The KPIs silently drop the latter."""
    generated_counts = generated.groupBy(*_JOIN_KEYS).agg(F.count("*").alias("records"))
    actual_keys = actual.select(*_JOIN_KEYS, F.lit(1).alias("known"))
    coverage = (
        generated_counts.join(actual_keys, _JOIN_KEYS, "full")
        .fillna(0, ["records", "known"])
        .groupBy("area")
        .agg(
            F.sum("records").alias("generated_rows"),
            F.sum("known").alias("actual_months"),
            F.expr("sum(records * known) AS matched_rows"),
            F.expr("sum(records * (1 - known)) AS unmatched_rows"),
            F.expr("count_if(records * known > 0) AS matched_months"),
        )
    )
    found_in = (
        F.when(F.col("actual_months") == 0, "generated_only")
        .when(F.col("generated_rows") == 0, "actual_only")
        .otherwise("both")
    )
    return coverage.select("area", found_in.alias("found_in"), *coverage.columns[1:])


def _build_actuals_lookup(actual: DataFrame) -> DataFrame:
    prices = actual.selectExpr(
        *_JOIN_KEYS, "actual_price_usd", f"{ACTUAL_CENTS} AS actual_cents"
    )
    return broadcast_if_small(prices)
