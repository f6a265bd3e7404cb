"""DuckDB SQL equivalents of the plans in :mod:`veragauge.plans.governance`."""

from veragauge.plans.kpis_sql import KPI_RUN_QUALITY
from veragauge.plans.shared_sql import PRICE_PAIRS_CTE, PRICE_RANGE_PREDICATE

_DUE_CHECKS_CTE = f"""due AS (
    SELECT run_id, model, area, total_records AS checked,
           unnest(['null_price_check', 'out_of_range_check']) AS check_name,
           unnest([null_prices, out_of_range]) AS failed, unnest(['warning', 'critical']) AS alarm
    FROM ({KPI_RUN_QUALITY}))"""

_CHECK_JOIN_CONDITION = """d.run_id = q.run_id AND d.check_name = q.check_name
    AND d.model IS NOT DISTINCT FROM q.model AND d.area IS NOT DISTINCT FROM q.area"""

AUDIT_RUNS = f"""
    WITH {_DUE_CHECKS_CTE}
    SELECT (SELECT coalesce(max(log_id), 0) FROM quality_audit)
               + row_number() OVER (ORDER BY run_id, model NULLS FIRST, area, check_name) AS log_id,
           run_id, model, area, check_name, checked AS records_checked, failed AS records_failed,
           CAST(round_even(10000 * failed / checked, 0) / 10000 AS DECIMAL(7, 4)) AS failure_rate,
           if(failed > 0, alarm, 'info') AS severity
    FROM due d WHERE NOT EXISTS (FROM quality_audit q WHERE {_CHECK_JOIN_CONDITION})"""

RECENT_AUDIT = """
    SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, log_id DESC) AS INT) AS recency,
           log_id, run_id, model, area, check_name,
           CAST(records_checked AS BIGINT) AS records_checked,
           CAST(records_failed AS BIGINT) AS records_failed,
           CAST(failure_rate * 100 AS DECIMAL(7, 2)) AS failure_rate_pct, severity, logged_at
    FROM quality_audit QUALIFY recency <= 50"""

AUDIT_RECONCILIATION = f"""
    WITH {_DUE_CHECKS_CTE},
    logged AS (
        SELECT *, count(*) OVER (PARTITION BY run_id, model, area, check_name) AS times
        FROM quality_audit
        QUALIFY row_number() OVER (
            PARTITION BY run_id, model, area, check_name ORDER BY logged_at DESC, log_id DESC) = 1)
    SELECT coalesce(d.run_id, q.run_id) AS run_id, coalesce(d.model, q.model) AS model,
           coalesce(d.area, q.area) AS area, coalesce(d.check_name, q.check_name) AS check_name,
           coalesce(times, 0) AS times_logged, CAST(records_checked AS BIGINT) AS logged_checked,
           CAST(records_failed AS BIGINT) AS logged_failed, checked AS current_checked,
           failed AS current_failed,
           CASE WHEN times IS NULL THEN 'missing' WHEN checked IS NULL THEN 'orphaned'
                WHEN checked = records_checked AND failed = records_failed THEN 'current'
                ELSE 'stale' END AS status
    FROM due d FULL JOIN logged q ON {_CHECK_JOIN_CONDITION}"""

MIGRATE_AUDIT_LOG = """
    SELECT log_id, run_id, model AS version, area, check_name,
           CAST(records_checked AS BIGINT) AS records_checked,
           CAST(records_failed AS BIGINT) AS records_failed, failure_rate, severity, logged_at
    FROM quality_audit"""

QUARANTINE_UNRELIABLE_RUNS = f"""
    WITH {PRICE_PAIRS_CTE},
    runs AS (
        SELECT run_id, count(*) AS total_records,
               count(*) FILTER (price_usd {PRICE_RANGE_PREDICATE}) AS valid_records, avg(pct) AS mean_pct_error,
               5 * valid_records < 4 * total_records AS failed,
               coalesce(mean_pct_error >= 90 - 1e-11, false) AS inaccurate
        FROM generated_prices LEFT JOIN pairs USING (run_id, area, month) GROUP BY run_id)
    SELECT run_id, total_records, valid_records, mean_pct_error,
           if(failed, if(inaccurate, 'both', 'failed_gate'), 'inaccurate') AS reason
    FROM runs WHERE failed OR inaccurate"""

_TABLES = ("generated_prices", "actual_prices", "reviews", "quality_audit")
_VIEW_KEYS = {
    "vw_kpi_monthly_accuracy": "model, area, month FROM pairs",
    "vw_kpi_model_leaderboard": "model FROM pairs",
    "vw_kpi_quarterly_trend": "model, area, left(month, 4), ceil(month[6:]::INT / 3) FROM pairs",
    "vw_kpi_variance_suppression": "model, area FROM pairs",
    "vw_kpi_run_quality": "run_id, model, area FROM generated_prices",
    "vw_kpi_seasonal_bias": "model, area, right(month, 2) FROM pairs",
    "vw_kpi_annual_summary": "model, area, left(month, 4) FROM pairs",
}
_OBJECT_COUNTS = [
    f"SELECT '{name}', 'BASE TABLE', count(*) FROM {name}" for name in _TABLES
] + [
    f"SELECT '{name}', 'VIEW', count(*) FROM (SELECT DISTINCT {keys})"
    for name, keys in _VIEW_KEYS.items()
]

PUBLISH_KPI_VIEWS = f"""
    WITH {PRICE_PAIRS_CTE}
    SELECT * FROM ({" UNION ALL ".join(_OBJECT_COUNTS)}) t(object_name, object_type, row_count)"""
