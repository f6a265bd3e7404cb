"""DuckDB SQL equivalents of the plans in :mod:`veragauge.plans.kpis`."""

from veragauge.plans.shared_sql import (
    PRICE_PAIRS_CTE,
    PRICE_RANGE_PREDICATE,
    round_quotient_sql,
    round_half_up_sql,
)

_MEAN_ACTUAL = round_quotient_sql("sum(cents)", "100 * count(*)", 0)
_MEAN_GENERATED = round_quotient_sql("sum(g)", "count(g)", 0)
_MEAN_BIAS = round_quotient_sql("sum(bias_cents)", "100 * count(g)", 0)
_MEAN_PCT = round_half_up_sql("avg(pct)", 2)


def leaderboard(pairs_relation: str) -> str:
    """Build the model leaderboard query over a table or subquery of price pairs."""
    return f"""
        SELECT model, count(DISTINCT run_id) AS total_runs, count(*) AS total_predictions,
               {_MEAN_PCT} AS overall_mape_pct, {_MEAN_BIAS} AS avg_bias_dollars,
               CASE WHEN sum(bias_cents) > 0 THEN 'LLM_UNDERSHOOTS'
                    WHEN sum(bias_cents) < 0 THEN 'LLM_OVERSHOOTS'
                    ELSE 'NEUTRAL' END AS bias_direction,
               CAST(rank() OVER (ORDER BY round(avg(pct), 10) NULLS FIRST) AS INT) AS accuracy_rank
        FROM {pairs_relation} GROUP BY model"""


KPI_MONTHLY_ACCURACY = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT area, month, model, actual_price_usd,
           {round_quotient_sql("sum(g)", "count(g)", 2)} AS avg_llm_price,
           {round_quotient_sql("sum(bias_cents)", "100 * count(g)", 2)} AS price_difference,
           {round_quotient_sql("100 * sum(bias_cents)", "cents * count(g)", 2)} AS percent_error,
           abs(percent_error) AS abs_pct_error, count(*) AS llm_sample_count
    FROM pairs GROUP BY area, month, model, actual_price_usd, cents"""

KPI_MODEL_LEADERBOARD = f"WITH {PRICE_PAIRS_CTE} {leaderboard('pairs')}"

VALID_ONLY_LEADERBOARD = f"WITH {PRICE_PAIRS_CTE} {leaderboard(f'(FROM pairs WHERE g {PRICE_RANGE_PREDICATE})')}"

KPI_QUARTERLY_TREND = f"""
    WITH {PRICE_PAIRS_CTE},
    quarters AS (
        SELECT model, area, left(month, 4) AS yr,
               CAST(quarter(CAST(month || '-01' AS DATE)) AS INT) AS qtr,
               {_MEAN_ACTUAL} AS avg_actual, {_MEAN_GENERATED} AS avg_llm
        FROM pairs GROUP BY 1, 2, 3, 4),
    lagged AS (
        SELECT *, CAST(lag(avg_actual) OVER w AS HUGEINT) AS a0,
               CAST(lag(avg_llm) OVER w AS HUGEINT) AS g0
        FROM quarters WINDOW w AS (PARTITION BY model, area ORDER BY yr, qtr))
    SELECT model, area, yr, qtr, avg_actual, avg_llm, avg_actual - avg_llm AS quarterly_price_diff,
           {round_quotient_sql("100 * (avg_actual - a0)", "a0", 2)} AS actual_qoq_growth_pct,
           {round_quotient_sql("100 * (avg_llm - g0)", "g0", 2)} AS llm_qoq_growth_pct
    FROM lagged"""

KPI_VARIANCE_SUPPRESSION = f"""
    WITH {PRICE_PAIRS_CTE},
    series AS (
        SELECT model, area, stddev_pop(a) AS sa, stddev_pop(g) AS sg, avg(a) AS ma, avg(g) AS mg,
               {_MEAN_ACTUAL} AS actual_avg, {_MEAN_GENERATED} AS llm_avg,
               1 - sg / nullif(sa, 0) AS ratio
        FROM pairs GROUP BY model, area)
    SELECT model, area, {round_half_up_sql("sa", 0)} AS actual_stddev, {round_half_up_sql("sg", 0)} AS llm_stddev,
           actual_avg, llm_avg, {round_half_up_sql("100 * sa / ma", 2)} AS actual_cv_pct,
           {round_half_up_sql("100 * sg / nullif(mg, 0)", 2)} AS llm_cv_pct,
           {round_half_up_sql("ratio", 4)} AS variance_suppression_ratio,
           CASE WHEN ratio > 0.3 + 1e-13 THEN 'HIGH_SMOOTHING'
                WHEN ratio > 0.1 + 1e-13 THEN 'MODERATE_SMOOTHING'
                ELSE 'LOW_SMOOTHING' END AS smoothing_label
    FROM series"""

KPI_RUN_QUALITY = f"""
    SELECT run_id, model, area, count(*) AS total_records,
           count(*) - count(price_usd) AS null_prices,
           count(*) FILTER (price_usd NOT {PRICE_RANGE_PREDICATE}) AS out_of_range,
           count(*) FILTER (price_usd {PRICE_RANGE_PREDICATE}) AS valid_records,
           {round_quotient_sql("100 * valid_records", "total_records", 2)} AS validity_rate_pct,
           CASE WHEN 100 * valid_records >= 95 * total_records THEN 'PASS'
                WHEN 100 * valid_records >= 80 * total_records THEN 'WARN'
                ELSE 'FAIL' END AS quality_gate
    FROM generated_prices GROUP BY run_id, model, area"""

KPI_SEASONAL_BIAS = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT model, area, CAST(right(month, 2) AS INT) AS month_num,
           monthname(CAST(month || '-01' AS DATE)) AS month_name, {_MEAN_BIAS} AS avg_bias_dollars,
           {_MEAN_PCT} AS avg_abs_pct_error, count(*) AS observations
    FROM pairs GROUP BY 1, 2, 3, 4"""

KPI_ANNUAL_SUMMARY = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT model, area, left(month, 4) AS year, {_MEAN_ACTUAL} AS avg_actual_price,
           {_MEAN_GENERATED} AS avg_llm_price, {_MEAN_BIAS} AS avg_bias_dollars,
           {_MEAN_PCT} AS annual_mape_pct, count(DISTINCT month) AS months_covered
    FROM pairs GROUP BY 1, 2, 3"""

KPI_VIEW_SLICE = f"""
    SELECT row_number() OVER (ORDER BY model NULLS FIRST, month) AS report_row,
           model, month, actual_price_usd, price_difference
    FROM ({KPI_MONTHLY_ACCURACY}) WHERE area = 'Port Halvane' AND month LIKE '2023%'"""

MAPE_SUMMARY = f"""
    SELECT model, area, count(e) AS months,
           round_even(sum(e) / nullif(count(e), 0), 0) / 100 AS mean_mape,
           round_even(median(e), 0) / 100 AS median_mape, max(e) / 100 AS max_mape
    FROM (SELECT *, round(abs_pct_error * 100) AS e FROM ({KPI_MONTHLY_ACCURACY}))
    GROUP BY model, area"""

BLOCK_BIAS = f"""
    SELECT model, area, CAST((place - 1) // 20 AS INT) AS block, min(month) AS first_month,
           max(month) AS last_month, count(*) AS months, avg(price_difference) AS avg_bias
    FROM (SELECT *, row_number() OVER (PARTITION BY model, area ORDER BY month) AS place
          FROM ({KPI_MONTHLY_ACCURACY}))
    GROUP BY 1, 2, 3"""

QUARTERLY_PIVOT = f"""
    SELECT area, yr, qtr, first(avg_actual ORDER BY model NULLS FIRST) AS actual,
           max(avg_llm) FILTER (model = 'quillon2:7b') AS base,
           max(avg_llm) FILTER (model = 'quillon2:7b-chat-q4') AS chat_q4,
           max(avg_llm) FILTER (model = 'quillon2:7b-chat-q8') AS chat_q8,
           max(avg_llm) FILTER (model = 'quillon2:latest') AS latest
    FROM ({KPI_QUARTERLY_TREND}) GROUP BY area, yr, qtr
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY yr DESC, qtr DESC) <= 8"""

SEASONAL_PIVOT = f"""
    SELECT * FROM (
        SELECT model, area, lower(month_name) AS name, avg_bias_dollars
        FROM ({KPI_SEASONAL_BIAS}) WHERE avg_bias_dollars IS NOT NULL)
    PIVOT (max(avg_bias_dollars) FOR name IN (
        'january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
        'october', 'november', 'december'))"""

QUALITY_GATE_SUMMARY = f"""
    SELECT model, quality_gate, count(*) AS series_count,
           CAST(sum(total_records) AS BIGINT) AS total_records,
           count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
    FROM ({KPI_RUN_QUALITY}) GROUP BY model, quality_gate"""

SMOOTHING_SUMMARY = f"""
    SELECT model, smoothing_label, count(*) AS frequency,
           count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
    FROM ({KPI_VARIANCE_SUPPRESSION}) GROUP BY model, smoothing_label"""
