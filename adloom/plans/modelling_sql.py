"""DuckDB SQL for the exact values and model examples used to validate the modelling jobs."""

from adloom.plans.reporting_sql import action_total
from adloom.plans.shared_sql import (
    INCREMENTS_CTE,
    LATEST_SNAPSHOTS_CTE,
    SNAPSHOTS_CTE,
    parse_json_as,
    safe_divide,
    build_records_cte,
)

EXACT_ACTIVE_COUNTS = f"""
WITH {INCREMENTS_CTE}
SELECT DISTINCT snapshot_day, count(*) OVER (PARTITION BY snapshot_day) AS active_today,
    count(DISTINCT campaign_id) OVER w AS campaigns_28d,
    count(DISTINCT account_id) OVER w AS accounts_28d
FROM increments WHERE spend > 0
WINDOW w AS (ORDER BY snapshot_day RANGE INTERVAL 27 DAY PRECEDING)
"""

SORTED_CPMS = f"""
WITH {INCREMENTS_CTE}
SELECT account_currency, objective, list_sort(list({safe_divide("spend", "impressions", 1000)})) AS cpms
FROM increments WHERE days_covered = 1 AND spend > 0 AND impressions > 0 GROUP BY ALL
"""

RECORDS_PER_ACCOUNT = f"""
WITH {build_records_cte("account_id")}
SELECT account_id, count(*) AS records FROM records WHERE account_id IS NOT NULL GROUP BY ALL
"""

SPEND_TEST_DAYS = f"""
WITH {INCREMENTS_CTE}
SELECT campaign_id, snapshot_day,
    lag(actual_spend) OVER (PARTITION BY campaign_id ORDER BY snapshot_day) AS previous_spend,
    actual_spend
FROM (SELECT *, if(days_covered = 1, spend, NULL) AS actual_spend FROM increments)
QUALIFY actual_spend >= 0 AND previous_spend > 0 AND snapshot_day >= DATE '2024-04-08'
"""

PURCHASE_DAYS = f"""
WITH {SNAPSHOTS_CTE}
SELECT campaign_id, snapshot_day, purchases > lag(purchases) OVER w AS purchased
FROM (
    SELECT *, CASE WHEN {parse_json_as("actions", "ARRAY")} IS NOT NULL
        THEN {action_total("actions", "purchase")} END AS purchases
    FROM snapshots
)
WINDOW w AS (PARTITION BY campaign_id ORDER BY snapshot_day)
QUALIFY purchased IS NOT NULL AND snapshot_day - 1 = lag(snapshot_day) OVER w
"""

PEER_LEVELS = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT campaign_id,
    round(price - avg(price) OVER (PARTITION BY account_currency), 6) AS price_level,
    round(click - avg(click) OVER (), 6) AS click_level
FROM (
    SELECT *, ln(spend / impressions) AS price, ln(clicks / impressions) AS click FROM latest
    WHERE account_currency IS NOT NULL AND spend > 0 AND impressions > 0 AND clicks > 0
)
"""

RESPONSE_CURVES = f"""
WITH {INCREMENTS_CTE},
    centred AS (
        SELECT account_id, campaign_id, ln(spend) - avg(ln(spend)) OVER w AS x,
            ln(impressions) - avg(ln(impressions)) OVER w AS y
        FROM increments
        WHERE account_id IS NOT NULL AND days_covered = 1 AND spend > 0 AND impressions > 0
        WINDOW w AS (PARTITION BY account_id, campaign_id)
    )
SELECT account_id, count(*) AS observations, count(DISTINCT campaign_id) AS campaigns,
    sum(x * y) / sum(x * x) AS elasticity,
    CASE WHEN sum(y * y) > 0.000001 THEN elasticity * sum(x * y) / sum(y * y) END AS r_squared
FROM centred GROUP BY account_id HAVING count(*) >= 10 AND sum(x * x) > 0.000001
"""
