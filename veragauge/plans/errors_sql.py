"""DuckDB SQL equivalents of the plans in :mod:`veragauge.plans.errors`, where expressible."""

from veragauge.plans.prices_sql import EVALUATION_WINDOW_ERRORS, MONTHLY_PRICE_SERIES
from veragauge.plans.shared_sql import (
    MONTHLY_PRICES_CTES,
    PRICE_PAIRS_CTE,
    PRICE_RANGE_PREDICATE,
    build_boxplot_stats_sql,
    round_quotient_sql,
    build_histogram_ctes,
)

ERROR_HISTOGRAM = f"""
    WITH {MONTHLY_PRICES_CTES},
    errors AS (SELECT model AS grp, error AS x FROM months WHERE error IS NOT NULL),
    {build_histogram_ctes("errors", 20)}
    SELECT e.grp AS model, e.bin, bin_start, bin_end, count(x) AS frequency,
           count(x) / n / width AS density
    FROM edges e LEFT JOIN placed p ON e.grp IS NOT DISTINCT FROM p.grp AND e.bin = p.bin
    GROUP BY e.grp, e.bin, bin_start, bin_end, n, width"""

PRICE_HISTOGRAM = f"""
    WITH prices AS (
        SELECT model AS grp, price_type, price AS x FROM ({MONTHLY_PRICE_SERIES})
        WHERE price IS NOT NULL),
    {build_histogram_ctes("prices", 20)}
    SELECT e.grp AS model, e.price_type, e.bin, bin_start, bin_end, count(x) AS frequency
    FROM (SELECT *, unnest(['actual_price', 'predicted_price']) AS price_type FROM edges) e
    LEFT JOIN placed p
        ON e.grp IS NOT DISTINCT FROM p.grp AND e.bin = p.bin AND e.price_type = p.price_type
    GROUP BY ALL"""

PRICE_BOX_SUMMARY = build_boxplot_stats_sql(
    f"(SELECT *, price AS x FROM ({MONTHLY_PRICE_SERIES}))", "model, price_type"
)

MEAN_ERROR_DENSITY = f"""
    WITH errors AS ({EVALUATION_WINDOW_ERRORS}),
    grid AS (
        SELECT CAST(point AS INT) AS point, lo + (hi - lo) * point / 199 AS x, bandwidth
        FROM (SELECT unnest(range(200)) AS point, min(error) AS lo, max(error) AS hi,
                     stddev_samp(error) * pow(count(*), -0.2) AS bandwidth
              FROM errors)
        WHERE lo < hi)
    SELECT point, x, if(height < 1e-300, 0, height) AS density, bandwidth
    FROM (SELECT *, (SELECT avg(exp(-0.5 * pow((x - error) / bandwidth, 2))) FROM errors)
                    / bandwidth / sqrt(2 * pi()) AS height
          FROM grid)"""

ERROR_SHAPE = f"""
    WITH {MONTHLY_PRICES_CTES}
    SELECT model, area, count(*) AS n, avg(error) AS mean_error, stddev_samp(error) AS std_error,
           if(n < 3, NULL, if(std_error = 0, 0, skewness(error - centre))) AS skewness,
           if(n < 4, NULL, if(std_error = 0, 0, kurtosis(error - centre))) AS kurtosis
    FROM (SELECT *, avg(error) OVER (PARTITION BY model, area) AS centre
          FROM months WHERE error IS NOT NULL)
    GROUP BY model, area"""

PRICE_DISTRIBUTION_DISTANCE = f"""
    WITH {PRICE_PAIRS_CTE},
    samples AS (
        SELECT model, area, count(*) AS n, list(CAST(g AS DOUBLE) ORDER BY g) AS made,
               list(a ORDER BY a) AS seen
        FROM pairs WHERE g {PRICE_RANGE_PREDICATE} GROUP BY model, area),
    sorted AS (SELECT model, area, n, unnest(made) AS g, unnest(seen) AS a FROM samples),
    pooled AS (SELECT *, unnest([g, a]) AS x, unnest([1, -1]) AS side FROM sorted)
    SELECT model, area, n, max(abs(ahead)) / n AS ks_distance, avg(abs(g - a)) AS wasserstein_usd
    FROM (SELECT *, sum(side) OVER (PARTITION BY model, area ORDER BY x) AS ahead FROM pooled)
    GROUP BY model, area, n"""

MODEL_RANK_TEST = f"""
    WITH {PRICE_PAIRS_CTE},
    errors AS (
        SELECT model, {round_quotient_sql("100 * abs(bias_cents)", "cents", 2)} AS e
        FROM pairs WHERE g IS NOT NULL AND model IS NOT NULL),
    names AS (SELECT DISTINCT model FROM errors),
    ranked AS (
        SELECT l.model AS model_a, r.model AS model_b, errors.model = l.model AS is_a,
               count(*) OVER (PARTITION BY l.model, r.model, e) AS ties,
               rank() OVER (PARTITION BY l.model, r.model ORDER BY e) AS place
        FROM names l JOIN names r ON l.model < r.model
        JOIN errors ON errors.model IN (l.model, r.model)),
    tests AS (
        SELECT model_a, model_b, count(*) FILTER (is_a) AS n_a, count(*) FILTER (NOT is_a) AS n_b,
               sum(place + (ties - 1) / 2) FILTER (is_a) - n_a * (n_a + 1) / 2 AS u,
               count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)) AS untied
        FROM ranked GROUP BY model_a, model_b)
    SELECT model_a, model_b, n_a, n_b, u, u / (n_a * n_b) AS a_worse_share,
           (u - n_a * n_b / 2) / nullif(sqrt(n_a * n_b * untied / 12), 0) AS z
    FROM tests"""
