"""DuckDB SQL equivalents of the plans in :mod:`veragauge.plans.intake`, where expressible.

DuckDB's JSON parser is lenient, so the parsing plans are tested against Python's parser instead.
"""

from veragauge.plans.shared_sql import month_label_sql, month_index_sql

PRICE_REQUESTS = f"""
    WITH requests AS (
        SELECT DISTINCT request_id, model, area, start_month,
               least(end_month, strftime(requested_at, '%Y-%m')) AS last_month
        FROM price_responses)
    SELECT * EXCLUDE (months), coalesce(array_to_string(months, ','), '') AS expected_months,
           CAST(len(months) AS INT) AS month_count,
           'Give monthly median prices for ' || area || ' from ' || start_month || ' to '
               || last_month || ' as a JSON array.' AS prompt
    FROM (SELECT *, [{month_label_sql("m")} FOR m IN generate_series(
                         {month_index_sql("start_month")}, {month_index_sql("last_month")})] AS months
          FROM requests)"""

FALLBACK_OUTAGES = """
    WITH calls AS (
        SELECT *, received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE AS begins
        FROM (SELECT DISTINCT request_id, model, received_at, call_error
              FROM price_responses WHERE NOT source_used)
        WINDOW w AS (PARTITION BY model ORDER BY received_at, request_id))
    SELECT model, min(received_at) AS started_at, max(received_at) AS ended_at,
           count(*) AS requests, count(call_error) AS failed_calls
    FROM (SELECT *,
                 count(*) FILTER (begins) OVER (PARTITION BY model ORDER BY received_at) AS outage
          FROM calls)
    GROUP BY model, outage"""
