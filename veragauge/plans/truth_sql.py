"""DuckDB SQL equivalents of the reports in :mod:`veragauge.plans.truth`."""

from veragauge.plans.shared_sql import (
    PRICE_RANGE_PREDICATE,
    month_label_sql,
    month_index_sql,
)


def parse_month_label_sql(label: str) -> str:
    """Build SQL that parses a month label as a date, or returns null if parsing fails."""
    trimmed = f"trim({label}, ' ')"
    formats = (
        ("[A-Za-z]{3}-[0-9]{4}", trimmed, "%b-%Y"),
        ("[A-Za-z]{3}-[0-9]{2}", trimmed, "%b-%y"),
        ("[0-9]{1,2}-[A-Za-z]{3}", f"lpad({trimmed}, 6, '0')", "%y-%b"),
        ("[0-9]{4}-[0-9]{2}", trimmed, "%Y-%m"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed, "%Y-%m-%d"),
    )
    when_clauses = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{regex}') THEN try_strptime({value}, '{date_format}')"
        for regex, value, date_format in formats
    )
    return f"CASE {when_clauses} END"


SHEET_CELLS_CTE = rf"""cells AS (
    SELECT line_no, sheet_column, cell, strftime({parse_month_label_sql("mon_yr")}, '%Y-%m') AS month,
           if(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
              TRY_CAST(cell AS DECIMAL(38, 12)), NULL) AS price
    FROM wide_prices
    UNPIVOT INCLUDE NULLS (cell FOR sheet_column IN (COLUMNS(* EXCLUDE (line_no, mon_yr)))))"""

SHEET_COVERAGE_PROFILE = f"""
    WITH {SHEET_CELLS_CTE}
    SELECT sheet_column, count(*) AS lines, count(*) - count(nullif(cell, '')) AS null_cells,
           count(nullif(cell, '')) - count(price) AS non_numeric_cells,
           null_cells / count(*) AS null_rate,
           CAST(min(price) AS DOUBLE) AS min_price, CAST(max(price) AS DOUBLE) AS max_price
    FROM cells GROUP BY sheet_column"""

SHEET_LOAD_REPORT = f"""
    WITH {SHEET_CELLS_CTE}
    SELECT sheet_column, area, count(line_no) = 0 AS skipped, count(line_no) AS cells_read,
           count(line_no) - count(nullif(cell, '')) AS cells_empty,
           count(*) FILTER (cell <> '' AND month IS NULL) AS cells_unreadable_month,
           count(month) FILTER (cell <> '' AND price IS NULL) AS cells_non_numeric,
           count(month) FILTER (price NOT {PRICE_RANGE_PREDICATE}) AS cells_out_of_range,
           count(month) FILTER (price {PRICE_RANGE_PREDICATE}) AS cells_valid
    FROM area_map LEFT JOIN cells USING (sheet_column) GROUP BY sheet_column, area"""

SHEET_AREA_SERIES = f"""
    WITH {SHEET_CELLS_CTE}
    SELECT line_no, 'Port Halvane' AS area, month, CAST(month[1:4] AS INT) AS year,
           CAST(month[6:7] AS INT) AS month_num, CAST(price AS DOUBLE) AS actual_price
    FROM cells WHERE sheet_column = 'port_halvane' AND month IS NOT NULL"""

VOLATILITY_RANKING = """
    SELECT *, CAST(rank() OVER (ORDER BY round(cv_pct, 10) DESC) AS INT) AS volatility_rank
    FROM (SELECT area, count(*) AS months, avg(actual_price_usd) AS mean_price,
                 stddev_pop(actual_price_usd) AS stddev_price,
                 100 * stddev_price / mean_price AS cv_pct
          FROM actual_prices GROUP BY area)"""

IMPUTE_MISSING_ACTUAL_PRICES = f"""
    WITH known AS (
        SELECT area, {month_index_sql("month")} AS m, CAST(actual_price_usd AS DOUBLE) AS p
        FROM actual_prices),
    calendar AS (SELECT area, unnest(generate_series(min(m), max(m))) AS m FROM known GROUP BY area)
    SELECT c.area, {month_label_sql("c.m")} AS month,
           if(e.m = l.m, e.p, e.p + (l.p - e.p) * (c.m - e.m) / (l.m - e.m)) AS price,
           e.m <> l.m AS imputed, CAST(greatest(l.m - e.m - 1, 0) AS INT) AS gap_months
    FROM calendar c
    ASOF JOIN known e ON c.area = e.area AND c.m >= e.m
    ASOF JOIN known l ON c.area = l.area AND c.m <= l.m"""
