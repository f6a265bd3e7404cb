"""Spark SQL definitions of the seven price KPIs.

The DataFrame functions and the catalog views share this SQL, which keeps metrics consistent between
dashboards and jobs. Relation arguments accept a table name, a parenthesized subquery or a
``{placeholder}`` for ``spark.sql``.

Five KPIs are rolled up from *cells*: pre-aggregated totals per model, area and month. The number of
cells does not grow with the number of runs, so all exact decimal arithmetic and window functions
run after the large table has been aggregated. A difference or bias is the actual price minus the
generated price. Null prices count toward sample sizes and the weights of the actual-price means,
but are excluded from all other means. Multiplying by a ``BD`` literal promotes a product to decimal
to avoid overflow.
"""

from veragauge.functions.arithmetic import (
    exact_sum,
    round_half_up,
    rounded_ratio,
    remove_float_noise,
)
from veragauge.functions.months import MONTH_NAMES
from veragauge.operators.pairing import ACTUAL_CENTS, MONTH_LENGTH_FILTER, PCT_ERROR
from veragauge.rules import (
    PRICE_RANGE,
    QUALITY_GATE,
    SMOOTHING_THRESHOLDS,
    Bounds,
    QualityGate,
    SmoothingThresholds,
)

_PRICE_TOTALS = f"""
    count(*) AS pairs, count(price_usd) AS priced, {exact_sum("price_usd")} AS price_total,
    var_pop(price_usd) AS price_variance
"""
_MONTH_NUM = "CAST(substring(month, 6, 2) AS INT)"
_MEAN_ACTUAL = rounded_ratio("sum(actual_cents_total)", "100 * sum(pairs)", 0)
_MEAN_GENERATED = rounded_ratio("sum(price_total)", "sum(priced)", 0)
_MEAN_BIAS = rounded_ratio("sum(bias_cents_total)", "100 * sum(priced)", 0)
_MEAN_PCT_ERROR = "try_divide(sum(pct_error_total), sum(priced))"


def price_cells(generated: str, actual: str) -> str:
    """Build SQL that aggregates prices by model, area and month, then inner joins the actuals."""
    totals_sql = f"""(
        SELECT model, area, month, {_PRICE_TOTALS}
        FROM {generated}
        WHERE {MONTH_LENGTH_FILTER}
        GROUP BY ALL
    )"""
    return _with_actual_totals(_join_actuals_sql(totals_sql, actual))


def scored_cells(generated: str, actual: str) -> str:
    """Build :func:`price_cells` SQL plus ``pct_error_total``, which requires a row-level join."""
    return _with_actual_totals(f"""(
        SELECT model, area, month, actual_cents, {_PRICE_TOTALS},
               sum({PCT_ERROR}) AS pct_error_total
        FROM {_join_actuals_sql(generated, actual)}
        GROUP BY ALL
    )""")


def monthly_accuracy(cells: str) -> str:
    """Build SQL for the error of each model's mean price per area and month."""
    return f"""
        SELECT area, month, model,
               CAST(actual_cents * 0.01 AS DECIMAL(12, 2)) AS actual_price_usd,
               {rounded_ratio("price_total", "priced", 2)} AS avg_llm_price,
               {rounded_ratio("bias_cents_total", "100 * priced", 2)} AS price_difference,
               {rounded_ratio("100 * bias_cents_total", "actual_cents * 1BD * priced", 2)}
                   AS percent_error,
               abs(percent_error) AS abs_pct_error,
               pairs AS llm_sample_count
        FROM {cells}
    """


def model_leaderboard(generated: str, actual: str) -> str:
    """Build SQL that ranks models by the mean of their row-level absolute percentage errors."""
    per_run_sql = f"""
        SELECT model,
               count(*) AS pairs,
               count(price_usd) AS priced,
               {exact_sum("if(price_usd IS NULL, NULL, actual_cents)")}
                   - 100 * {exact_sum("price_usd")} AS bias_cents_total,
               sum({PCT_ERROR}) AS pct_error_total
        FROM {_join_actuals_sql(generated, actual)}
        GROUP BY model, run_id
    """
    return f"""
        SELECT model,
               count(*) AS total_runs,
               sum(pairs) AS total_predictions,
               {round_half_up(_MEAN_PCT_ERROR, 2)} AS overall_mape_pct,
               {_MEAN_BIAS} AS avg_bias_dollars,
               CASE sign(sum(bias_cents_total))
                   WHEN 1 THEN 'LLM_UNDERSHOOTS' WHEN -1 THEN 'LLM_OVERSHOOTS' ELSE 'NEUTRAL'
               END AS bias_direction,
               rank() OVER (ORDER BY {remove_float_noise(_MEAN_PCT_ERROR)} NULLS FIRST) AS accuracy_rank
        FROM ({per_run_sql})
        GROUP BY model
    """


def quarterly_trend(cells: str) -> str:
    """Build SQL for actual and generated quarterly means and their growth.

    Growth is relative to the previous quarter present in the data.
    """
    quarterly_means_sql = f"""
        SELECT model, area,
               substring(month, 1, 4) AS yr,
               CAST(({_MONTH_NUM} + 2) div 3 AS INT) AS qtr,
               {_MEAN_ACTUAL} AS avg_actual,
               {_MEAN_GENERATED} AS avg_llm
        FROM {cells}
        GROUP BY ALL
    """
    return f"""
        SELECT model, area, yr, qtr, avg_actual, avg_llm,
               try_subtract(avg_actual, avg_llm) AS quarterly_price_diff,
               {period_growth("avg_actual", "before.avg_actual")} AS actual_qoq_growth_pct,
               {period_growth("avg_llm", "before.avg_llm")} AS llm_qoq_growth_pct
        FROM (
            SELECT *, lag(struct(avg_actual, avg_llm)) OVER series AS before
            FROM ({quarterly_means_sql})
            WINDOW series AS (PARTITION BY model, area ORDER BY yr, qtr)
        )
    """


def period_growth(current: str, previous: str) -> str:
    """Build SQL for percentage growth between two integers; null if ``previous`` is null or 0."""
    return rounded_ratio(f"100BD * {current} - 100BD * {previous}", previous, 2)


def variance_suppression(
    cells: str, thresholds: SmoothingThresholds = SMOOTHING_THRESHOLDS
) -> str:
    """Build SQL for the fraction of the actual standard deviation lost per model and area."""
    centred_sql = f"""
        SELECT *,
               (actual_cents - double(sum(actual_cents_total) OVER series / sum(pairs) OVER series))
                   / 100 AS actual_offset,
               try_divide(double(price_total), priced)
                   - try_divide(double(sum(price_total) OVER series), sum(priced) OVER series)
                   AS price_offset
        FROM {cells}
        WINDOW series AS (PARTITION BY model, area)
    """
    # The total variance of a series is its within-cell variance plus its between-cell variance.
    series_stats_sql = f"""
        SELECT model, area,
               sqrt(sum(pairs * actual_offset * actual_offset) / sum(pairs)) AS actual_sd,
               sqrt(try_divide(sum(priced * (price_variance + price_offset * price_offset)),
                               sum(priced))) AS price_sd,
               double(sum(actual_cents_total)) / (100 * sum(pairs)) AS actual_mean,
               try_divide(double(sum(price_total)), sum(priced)) AS price_mean,
               {_MEAN_ACTUAL} AS actual_avg,
               {_MEAN_GENERATED} AS llm_avg
        FROM ({centred_sql})
        GROUP BY model, area
    """
    suppression_ratio = "1 - try_divide(price_sd, actual_sd)"
    return f"""
        SELECT model, area,
               {round_half_up("actual_sd", 0)} AS actual_stddev,
               {round_half_up("price_sd", 0)} AS llm_stddev,
               actual_avg, llm_avg,
               {round_half_up("try_divide(100 * actual_sd, actual_mean)", 2)} AS actual_cv_pct,
               {round_half_up("try_divide(100 * price_sd, price_mean)", 2)} AS llm_cv_pct,
               {round_half_up(suppression_ratio, 4)} AS variance_suppression_ratio,
               {thresholds.sql(remove_float_noise(suppression_ratio, 4))} AS smoothing_label
        FROM ({series_stats_sql})
    """


def run_quality(
    generated: str, valid_range: Bounds = PRICE_RANGE, gate: QualityGate = QUALITY_GATE
) -> str:
    """Build SQL that counts null, out-of-range and valid prices per run, model and area.

    Each row also includes its quality gate status.
    """
    counts_sql = f"""
        SELECT run_id, model, area,
               count(*) AS total_records,
               count_if(price_usd IS NULL) AS null_prices,
               count_if(NOT {valid_range.sql("price_usd")}) AS out_of_range,
               count_if({valid_range.sql("price_usd")}) AS valid_records
        FROM {generated}
        GROUP BY ALL
    """
    # This report grows with the number of runs, so use integer arithmetic to round half up.
    return f"""
        SELECT *,
               (20000 * valid_records + total_records) div (2 * total_records) / 100
                   AS validity_rate_pct,
               {gate.sql("valid_records", "total_records")} AS quality_gate
        FROM ({counts_sql})
    """


def seasonal_bias(cells: str) -> str:
    """Build SQL for bias and percentage error by calendar month, across all years."""
    month_literals = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    return f"""
        SELECT model, area, month_num,
               elt(month_num, {month_literals}) AS month_name,
               {_MEAN_BIAS} AS avg_bias_dollars,
               {round_half_up(_MEAN_PCT_ERROR, 2)} AS avg_abs_pct_error,
               sum(pairs) AS observations
        FROM (SELECT *, {_MONTH_NUM} AS month_num FROM {cells})
        GROUP BY model, area, month_num
    """


def annual_summary(cells: str) -> str:
    """Build SQL for mean prices, bias and percentage error by year."""
    return f"""
        SELECT model, area,
               substring(month, 1, 4) AS year,
               {_MEAN_ACTUAL} AS avg_actual_price,
               {_MEAN_GENERATED} AS avg_llm_price,
               {_MEAN_BIAS} AS avg_bias_dollars,
               {round_half_up(_MEAN_PCT_ERROR, 2)} AS annual_mape_pct,
               count(*) AS months_covered
        FROM {cells}
        GROUP BY ALL
    """


def all_kpis(
    generated: str, actual: str, stored_cells: str | None = None
) -> dict[str, str]:
    """Return each KPI's SQL by name. ``stored_cells`` may hold precomputed :func:`scored_cells`."""
    price_cells_sql = stored_cells or price_cells(generated, actual)
    scored_cells_sql = stored_cells or scored_cells(generated, actual)
    return {
        "kpi_monthly_accuracy": monthly_accuracy(price_cells_sql),
        "kpi_model_leaderboard": model_leaderboard(generated, actual),
        "kpi_quarterly_trend": quarterly_trend(price_cells_sql),
        "kpi_variance_suppression": variance_suppression(price_cells_sql),
        "kpi_run_quality": run_quality(generated),
        "kpi_seasonal_bias": seasonal_bias(scored_cells_sql),
        "kpi_annual_summary": annual_summary(scored_cells_sql),
    }


def _with_actual_totals(totals_sql: str) -> str:
    return f"""(
        SELECT *, actual_cents * 1BD * pairs AS actual_cents_total,
               actual_cents * 1BD * priced - 100 * price_total AS bias_cents_total
        FROM {totals_sql}
    )"""


def _join_actuals_sql(generated: str, actual: str) -> str:
    actuals_sql = f"SELECT area, month, {ACTUAL_CENTS} AS actual_cents FROM {actual}"
    return f"{generated} JOIN ({actuals_sql}) USING (area, month)"
