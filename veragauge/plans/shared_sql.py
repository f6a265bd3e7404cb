"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

VALID_MONTH_PATTERN = "'[0-9]{4}-(0[1-9]|1[0-2])'"
PRICE_RANGE_PREDICATE = "BETWEEN 100000 AND 5000000"


def round_quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two integers, rounding half away from zero in integer arithmetic."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    magnitude = f"((2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    unscaled_value = f"{magnitude} * sign({dividend}) * sign({divisor})"
    return (
        f"(CAST({unscaled_value} AS DOUBLE) / {10**scale})"
        if scale
        else f"CAST({unscaled_value} AS BIGINT)"
    )


def round_half_up_sql(value: str, scale: int) -> str:
    """Build SQL that rounds a double half away from zero via a decimal cast."""
    rounded = f"round(CAST({value} AS DECIMAL(38, {scale + 9})), {scale})"
    return f"CAST({rounded} AS {'DOUBLE' if scale else 'BIGINT'})"


def extract_number_sql(text: str) -> str:
    """Build SQL that extracts the first unsigned number in ``text`` as a string."""
    return rf"nullif(regexp_extract({text}, '[0-9]+(\.[0-9]+)?'), '')"


def normalize_title_sql(title: str) -> str:
    """Build SQL that trims surrounding whitespace from a title and lowercases it."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({title}, '^{whitespace}|{whitespace}$', '', 'g'))"


def month_index_sql(month: str) -> str:
    """Build SQL that converts a ``YYYY-MM`` label to the number of months since year 0."""
    return f"(TRY_CAST(left({month}, 4) AS INT) * 12 + TRY_CAST(right({month}, 2) AS INT) - 1)"


def month_label_sql(month_index: str) -> str:
    """Build SQL that formats a month index as ``YYYY-MM``, inverting :func:`month_index_sql`."""
    return f"printf('%04d-%02d', ({month_index}) // 12, ({month_index}) % 12 + 1)"


def build_histogram_ctes(relation: str, bins: int) -> str:
    """Build the ``placed`` (bin assignments) and ``edges`` (bin boundaries) CTEs.

    ``relation`` must have a group column ``grp`` and a value column ``x``.
    """
    return f"""
        ranges AS (
            SELECT grp, count(*) AS n,
                   min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                   max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM {relation} GROUP BY grp),
        placed AS (
            SELECT v.*, least(floor({bins} * (x - lo) / (hi - lo) + 1e-9), {bins - 1}) AS bin
            FROM {relation} v JOIN ranges r ON v.grp IS NOT DISTINCT FROM r.grp),
        edges AS (
            SELECT grp, n, CAST(b AS INT) AS bin, (hi - lo) / {bins} AS width,
                   lo + (hi - lo) * b / {bins} AS bin_start,
                   lo + (hi - lo) * (b + 1) / {bins} AS bin_end
            FROM (SELECT *, unnest(range({bins})) AS b FROM ranges))"""


def build_boxplot_stats_sql(relation: str, group_keys: str) -> str:
    """Build a query for the quartiles, whiskers and outlier count of column ``x`` per group."""
    return f"""
        SELECT {group_keys}, count(*) AS n, q1, median, q3,
               min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
               count(*) FILTER (NOT inside) AS outliers
        FROM (
            SELECT *, x BETWEEN 2.5 * q1 - 1.5 * q3 - 1e-9 AND 2.5 * q3 - 1.5 * q1 + 1e-9 AS inside
            FROM (
                SELECT *, quantile_cont(x, 0.25) OVER w AS q1,
                       quantile_cont(x, 0.5) OVER w AS median, quantile_cont(x, 0.75) OVER w AS q3
                FROM {relation} WHERE x IS NOT NULL WINDOW w AS (PARTITION BY {group_keys})))
        GROUP BY {group_keys}, q1, median, q3"""


def build_price_pairs_cte(actual_table: str) -> str:
    """Build the ``pairs`` CTE, which joins generated and actual prices on area and month.

    ``g`` is the generated price, ``a`` the actual price and ``cents`` the actual price in cents.
    """
    return f"""pairs AS (
        SELECT run_id, area, month, model, inserted_at, price_usd AS g, actual_price_usd,
               CAST(actual_price_usd * 100 AS HUGEINT) AS cents, cents / 100 AS a,
               cents - 100 * CAST(g AS HUGEINT) AS bias_cents, 100 * abs(bias_cents) / cents AS pct
        FROM generated_prices JOIN {actual_table} USING (area, month))"""


PRICE_PAIRS_CTE = build_price_pairs_cte("actual_prices")

MONTHLY_PRICES_CTES = f"""{PRICE_PAIRS_CTE}, months AS (
    SELECT model, area, month, CAST(month || '-01' AS DATE) AS month_start, a AS actual_price,
           sum(g) / nullif(count(g), 0) AS predicted_price,
           -sum(bias_cents) / nullif(100 * count(g), 0) AS error
    FROM pairs GROUP BY model, area, month, a)"""

PARSED_RATINGS_CTE = f"rated AS (SELECT *, CAST({extract_number_sql('rating_raw')} AS DOUBLE) AS rating FROM reviews)"
