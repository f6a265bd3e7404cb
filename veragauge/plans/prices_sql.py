"""DuckDB SQL equivalents of the reports in :mod:`veragauge.plans.prices`."""

from veragauge.plans.shared_sql import (
    MONTHLY_PRICES_CTES,
    PRICE_PAIRS_CTE,
    PRICE_RANGE_PREDICATE,
    PARSED_RATINGS_CTE,
    VALID_MONTH_PATTERN,
    month_label_sql,
    month_index_sql,
)
from veragauge.plans.truth_sql import parse_month_label_sql

ROW_ERRORS = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT run_id, area, month, model, g AS price_usd, actual_price_usd,
           -bias_cents / 100 AS error, abs(bias_cents) / 100 AS abs_error, pct AS pct_error
    FROM pairs"""

COMPARE_MONTHLY = f"""
    WITH {MONTHLY_PRICES_CTES}
    SELECT model, area, month_start, CAST(year(month_start) AS INT) AS year,
           CAST(month(month_start) AS INT) AS month_num, predicted_price, actual_price, error,
           abs(error) AS abs_error, 100 * abs(error) / actual_price AS pct_error
    FROM months"""

MONTHLY_MEAN_PRICES = """
    SELECT model, area, month, count(price_usd) AS priced, avg(price_usd) AS predicted_price
    FROM generated_prices GROUP BY model, area, month"""

MONTHLY_PRICE_SERIES = f"""
    WITH {MONTHLY_PRICES_CTES}
    SELECT model, area, month_start, 'actual_price' AS price_type, actual_price AS price FROM months
    UNION ALL
    SELECT model, area, month_start, 'predicted_price', predicted_price FROM months"""

EVALUATION_WINDOW_ERRORS = f"""
    WITH {MONTHLY_PRICES_CTES}
    SELECT model, area, month_start, error FROM months
    WHERE error IS NOT NULL AND month BETWEEN '2023-01' AND '2024-12'"""

JOIN_KEY_COVERAGE = """
    SELECT area,
           CASE WHEN count(actual_price_usd) = 0 THEN 'generated_only'
                WHEN count(run_id) = 0 THEN 'actual_only' ELSE 'both' END AS found_in,
           count(run_id) AS generated_rows,
           count(DISTINCT month) FILTER (actual_price_usd IS NOT NULL) AS actual_months,
           count(run_id) FILTER (actual_price_usd IS NOT NULL) AS matched_rows,
           count(run_id) FILTER (actual_price_usd IS NULL) AS unmatched_rows,
           count(DISTINCT month) FILTER (actual_price_usd IS NOT NULL AND run_id IS NOT NULL)
               AS matched_months
    FROM generated_prices FULL JOIN actual_prices USING (area, month) GROUP BY area"""

NORMALIZE_MONTHS = f"""
    SELECT label, records, strftime(d, '%Y-%m') AS month, CAST(year(d) AS INT) AS year,
           CAST(month(d) AS INT) AS month_num, CAST(quarter(d) AS INT) AS qtr,
           monthname(d) AS month_name, CAST(date_trunc('month', d) AS DATE) AS month_start
    FROM (SELECT month AS label, count(*) AS records, {parse_month_label_sql("month")} AS d
          FROM generated_prices GROUP BY month)"""

RUN_ACCURACY = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT run_id, count(pct) AS data_points, avg(pct) AS mean_pct_error,
           median(pct) AS median_pct_error, max(pct) AS max_pct_error, min(pct) AS min_pct_error,
           row_number() OVER (ORDER BY round(avg(pct), 10) NULLS LAST, run_id) AS accuracy_order
    FROM pairs GROUP BY run_id"""

RUN_TO_RUN_SPREAD = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT model, area, count(*) AS pairs, count(DISTINCT run_id) AS runs,
           sqrt(avg((g - a) ^ 2)) AS rmse, sqrt(avg((m - a) ^ 2)) AS bias_rms,
           sqrt(avg((g - m) ^ 2)) AS spread_rms
    FROM (SELECT *, avg(g) OVER (PARTITION BY model, area, month) AS m
          FROM pairs WHERE g {PRICE_RANGE_PREDICATE})
    GROUP BY model, area"""

PRICE_ERROR_DRIFT = f"""
    WITH {PRICE_PAIRS_CTE},
    dated AS (SELECT *, CAST(inserted_at AS DATE) AS day FROM pairs WHERE g IS NOT NULL)
    SELECT d.model, d.day, count(*) FILTER (p.day = d.day) AS predictions,
           avg(pct) FILTER (p.day = d.day) AS mape_pct,
           avg(100 * bias_cents / cents) FILTER (p.day = d.day) AS bias_pct,
           count(*) AS trailing_predictions, avg(pct) AS trailing_mape_pct
    FROM (SELECT DISTINCT model, day FROM dated) d
    JOIN dated p ON p.model IS NOT DISTINCT FROM d.model AND p.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.model, d.day"""

SERVING_ACCURACY = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT coalesce(quantization, 'unknown') AS quantization,
           CASE WHEN source_used THEN 'primary' WHEN NOT source_used THEN 'fallback'
                ELSE 'unknown' END AS endpoint,
           count(DISTINCT run_id) AS runs, count(*) AS records,
           count(*) FILTER (price_usd {PRICE_RANGE_PREDICATE}) AS valid_records, count(pct) AS scored_records,
           avg(pct) AS mean_pct_error, median(pct) AS median_pct_error
    FROM generated_prices LEFT JOIN model_registry USING (model)
    LEFT JOIN pairs USING (run_id, area, month)
    GROUP BY 1, 2"""

MISSING_MONTH_BACKFILL = f"""
    WITH dated AS (
        SELECT run_id, area, month, price_usd, {month_index_sql("month")} AS m
        FROM generated_prices WHERE regexp_full_match(month, {VALID_MONTH_PATTERN})),
    calendar AS (
        SELECT run_id, area, unnest(generate_series(min(m), max(m))) AS m
        FROM dated GROUP BY run_id, area),
    wanting AS (
        SELECT *, m - row_number() OVER (PARTITION BY run_id, area ORDER BY m) AS stretch
        FROM calendar LEFT JOIN dated USING (run_id, area, m)
        WHERE price_usd IS NULL OR price_usd NOT {PRICE_RANGE_PREDICATE})
    SELECT run_id, area, {month_label_sql("min(m)")} AS from_month, {month_label_sql("max(m)")} AS to_month,
           CAST(count(*) AS INT) AS months, CAST(count(*) - count(month) AS INT) AS absent_months
    FROM wanting GROUP BY run_id, area, stretch"""

SERIES_REALISM_CHECK = f"""
    WITH dated AS (
        SELECT run_id, area, CAST(price_usd AS HUGEINT) AS price,
               if(regexp_full_match(month, {VALID_MONTH_PATTERN}), {month_index_sql("month")}, NULL) AS m
        FROM generated_prices),
    steps AS (
        SELECT l.run_id, l.area, l.price - e.price AS step
        FROM dated l LEFT JOIN dated e ON l.run_id = e.run_id AND l.area = e.area AND l.m = e.m + 1)
    SELECT run_id, area, count(step) AS changes, count(*) FILTER (step > 0) AS rises,
           count(*) FILTER (step < 0) AS falls, count(*) FILTER (step = 0) AS flats,
           count(DISTINCT step) AS distinct_changes,
           CASE WHEN changes < 3 THEN 'too_short' WHEN distinct_changes = 1 THEN 'constant_step'
                WHEN rises = 0 OR falls = 0 THEN 'one_direction' ELSE 'irregular' END AS pattern
    FROM steps GROUP BY run_id, area"""

TREND_ACCURACY = f"""
    WITH {PRICE_PAIRS_CTE},
    dated AS (SELECT *, {month_index_sql("month")} AS m FROM pairs WHERE g {PRICE_RANGE_PREDICATE}),
    moves AS (
        SELECT l.model, (l.g - e.g) / e.g AS made, (l.cents - e.cents) / e.cents AS seen
        FROM dated l JOIN dated e ON l.run_id = e.run_id AND l.area = e.area AND l.m = e.m + 1
                                 AND l.model IS NOT DISTINCT FROM e.model)
    SELECT model, count(*) AS moves,
           100 * count(*) FILTER (sign(made) = sign(seen)) / count(*) AS direction_match_pct,
           if(min(made) < max(made) AND min(seen) < max(seen), corr(made, seen), NULL)
               AS growth_correlation,
           stddev_pop(made) / nullif(stddev_pop(seen), 0) AS volatility_ratio
    FROM moves GROUP BY model"""

MODEL_SCORECARD = f"""
    WITH {PRICE_PAIRS_CTE}, {PARSED_RATINGS_CTE},
    names AS (
        SELECT model FROM model_registry UNION SELECT model FROM generated_prices
        UNION SELECT model FROM reviews),
    priced AS (
        SELECT model, count(*) AS prices, avg(100 * bias_cents / cents) AS price_bias_pct,
               avg(pct) AS mape_pct
        FROM pairs WHERE g {PRICE_RANGE_PREDICATE} GROUP BY model),
    reviewed AS (
        SELECT model, count(*) AS texts,
               avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_valid_rating,
               100 * count(*) FILTER (rating < 1 OR rating > 5) / count(*) AS hallucination_rate_pct
        FROM rated GROUP BY model)
    SELECT model, writes_prices IS NOT NULL AS registered, family,
           coalesce(prices, 0) AS scored_prices, price_bias_pct, mape_pct,
           coalesce(texts, 0) AS review_count, mean_valid_rating, hallucination_rate_pct
    FROM names LEFT JOIN model_registry USING (model) LEFT JOIN priced USING (model)
    LEFT JOIN reviewed USING (model)
    WHERE model IS NOT NULL"""
