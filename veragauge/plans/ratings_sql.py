"""DuckDB SQL equivalents of the :mod:`veragauge.plans.ratings` reports that SQL can express."""

from veragauge.plans.shared_sql import (
    PARSED_RATINGS_CTE,
    build_boxplot_stats_sql,
    build_histogram_ctes,
)


def _build_outliers_sql(among: str) -> str:
    return f"""
        WITH {PARSED_RATINGS_CTE}
        SELECT review_id, run_id, model, rating, round(q1 - 1.5 * (q3 - q1), 12) AS lower_fence,
               round(q3 + 1.5 * (q3 - q1), 12) AS upper_fence
        FROM (SELECT *, quantile_cont(rating, 0.25) OVER ({among}) AS q1,
                     quantile_cont(rating, 0.75) OVER ({among}) AS q3 FROM rated)
        WHERE rating < lower_fence OR rating > upper_fence"""


RATING_ANALYSIS = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT model, count(*) AS review_count, count(rating) AS rated_count,
           avg(rating) AS mean_rating, var_samp(rating) AS rating_variance,
           stddev_samp(rating) AS rating_stddev,
           if(rating_stddev = 0, CAST('inf' AS DOUBLE), 1 / rating_stddev) AS stability_score,
           if(rated_count > 0, entropy(rating), NULL) AS rating_entropy
    FROM rated GROUP BY model"""

CLASSIFY_RATINGS = rf"""
    WITH {PARSED_RATINGS_CTE}
    SELECT review_id, model, rating_raw, rating,
           CASE WHEN rating IS NULL THEN 'non_numeric' WHEN rating BETWEEN 1 AND 5 THEN 'valid'
                ELSE 'out_of_range' END AS rating_class,
           rating_class = 'out_of_range' AND regexp_matches(
               rating_raw, '(?i)^[^0-9]*[0-9]+(\.[0-9]+)? *(/|out of) *10([^0-9]|$)'
           ) AS scale_confusion
    FROM rated"""

RATING_HALLUCINATION_RATE = f"""
    SELECT model, count(*) AS total, count(*) FILTER (rating_class = 'valid') AS valid,
           count(*) FILTER (rating_class = 'out_of_range') AS out_of_range,
           count(*) FILTER (rating_class = 'non_numeric') AS non_numeric,
           count(*) FILTER (scale_confusion) AS scale_confusion,
           100 * out_of_range / total AS hallucination_rate_pct,
           100 * non_numeric / total AS non_numeric_rate_pct
    FROM ({CLASSIFY_RATINGS}) GROUP BY model"""

OUT_OF_SCALE_RATINGS = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT review_id, run_id, model, rating_raw, rating FROM rated WHERE rating < 1 OR rating > 5"""

RATING_IQR_OUTLIERS = _build_outliers_sql(among="")

MODEL_RATING_OUTLIERS = _build_outliers_sql(among="PARTITION BY model")

RATING_FREQUENCIES = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT rating, count(*) AS frequency, count(*) / sum(count(*)) OVER () AS share
    FROM rated WHERE rating IS NOT NULL GROUP BY rating"""

RATING_HISTOGRAM = f"""
    WITH {PARSED_RATINGS_CTE},
    ratings AS (SELECT 0 AS grp, rating AS x FROM rated WHERE rating IS NOT NULL),
    {build_histogram_ctes("ratings", 10)}
    SELECT bin, bin_start, bin_end, count(x) AS frequency
    FROM edges LEFT JOIN placed USING (bin) GROUP BY ALL"""

RATING_BOXPLOT_STATS = f"WITH {PARSED_RATINGS_CTE} {build_boxplot_stats_sql('(SELECT *, rating AS x FROM rated)', 'model')}"

DAILY_MEAN_RATING = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT CAST(inserted_at AS DATE) AS day, count(*) AS review_count, count(rating) AS rated_count,
           avg(rating) AS mean_rating
    FROM rated GROUP BY 1"""

RATING_MOVING_AVERAGE = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT review_id, row_number() OVER w AS position, inserted_at, rating,
           if(count(rating) OVER w = 5, avg(rating) OVER w, NULL) AS moving_avg
    FROM rated WINDOW w AS (ORDER BY inserted_at, review_id ROWS 4 PRECEDING)"""

RATING_RUN_DRIFT = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT run_id, row_number() OVER w AS run_order, rated_count, avg_rating,
           if(count(avg_rating) OVER w = 5, avg(avg_rating) OVER w, NULL) AS moving_avg
    FROM (SELECT run_id, count(rating) AS rated_count, avg(rating) AS avg_rating
          FROM rated GROUP BY run_id)
    WINDOW w AS (ORDER BY run_id ROWS 4 PRECEDING)"""

REVIEW_LENGTHS = r"""
    SELECT review_id, model,
           CAST(len(regexp_extract_all(review_text, '[^\t-\r\x{85}\p{Z}]+')) AS INT) AS word_count,
           word_count BETWEEN 50 AND 100 AS meets_target
    FROM reviews WHERE review_text IS NOT NULL"""

REVIEW_BATCH_DIVERSITY = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT run_id, count(*) AS review_count, count(DISTINCT rating) AS distinct_ratings,
           max(rating) - min(rating) AS rating_range,
           first(rating ORDER BY times DESC, rating) AS modal_rating,
           max(times) / nullif(count(rating), 0) AS modal_share,
           count(DISTINCT review_text) AS distinct_texts
    FROM (SELECT *, count(rating) OVER (PARTITION BY run_id, rating) AS times FROM rated)
    GROUP BY run_id"""
