"""DuckDB reference queries for the fact table's data quality checks."""

from adloom.plans.shared_sql import (
    INCREMENTS_CTE,
    KEY_COLUMNS,
    LATEST_SNAPSHOTS_CTE,
    parse_amount,
    count,
    safe_divide,
    build_versions_cte,
)

SNAPSHOT_GAPS = f"""
WITH {INCREMENTS_CTE}
SELECT campaign_id, snapshot_day - days_covered + 1 AS gap_first, snapshot_day - 1 AS gap_last,
    days_covered - 1 AS missing_days, account_id
FROM increments WHERE days_covered > 1
"""

RATIO_MISMATCHES = f"""
SELECT {KEY_COLUMNS}, extraction_timestamp, ratio_name, {parse_amount("written")} AS reported, computed
FROM (
    SELECT {KEY_COLUMNS}, extraction_timestamp,
        unnest(['ctr', 'cpm', 'cpc', 'frequency']) AS ratio_name,
        unnest([ctr, cpm, cpc, frequency]) AS written,
        unnest([
            {safe_divide(count("clicks"), count("impressions"), 100)},
            {safe_divide(parse_amount("spend"), count("impressions"), 1000)},
            {safe_divide(parse_amount("spend"), count("clicks"))},
            {safe_divide(count("impressions"), count("reach"))}
        ]) AS computed
    FROM campaign_metrics
)
WHERE computed IS NOT NULL
    AND (reported IS NULL OR abs(reported - computed) > 0.001 + 0.001 * abs(computed))
"""

RECONCILED_SPEND = f"""
WITH {LATEST_SNAPSHOTS_CTE}, {build_versions_cte("account_payloads", "account_id", "amount_spent")},
    loaded AS (
        SELECT account_id, count(*) AS n, sum(spend) AS total FROM latest GROUP BY account_id
    ),
    reported AS (
        SELECT account_id,
            last({parse_amount("amount_spent")} ORDER BY fetched_at, payload_id) AS reported_spend
        FROM versions GROUP BY account_id
    )
SELECT account_id, coalesce(n, 0) AS campaigns, coalesce(total, 0) AS loaded_spend, reported_spend,
    reported_spend - loaded_spend AS difference,
    CASE WHEN reported_spend IS NULL THEN 'unreported'
        WHEN abs(difference) * 100 <= abs(reported_spend) THEN 'match'
        WHEN difference > 0 THEN 'under_loaded' ELSE 'over_loaded' END AS verdict
FROM loaded FULL JOIN reported USING (account_id) WHERE account_id IS NOT NULL
"""
