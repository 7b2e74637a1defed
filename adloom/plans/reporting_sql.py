"""DuckDB reference queries for the reporting jobs."""

from adloom.plans.shared_sql import (
    INCREMENTS_CTE,
    LATEST_SNAPSHOTS_CTE,
    SNAPSHOTS_CTE,
    SOURCES_CTE,
    TOTAL_AGGREGATES,
    parse_amount,
    json_array_elements,
    safe_divide,
    to_utc,
    build_versions_cte,
)

_ACCOUNT_KEY = "account_id, account_currency"
_CTR = safe_divide("clicks", "impressions", 100)
_CPM = safe_divide("spend", "impressions", 1000)
_ACTION_VALUE = parse_amount("(entry ->> '$.value')")


def _extract_action_values(column: str, action_type: str, value_expr: str) -> str:
    type_filter = f"(entry ->> '$.action_type') = '{action_type}'"
    return f"[{value_expr} FOR entry IN {json_array_elements(column)} IF {type_filter}]"


def action_total(column: str, action_type: str) -> str:
    """Return SQL that sums the parseable values for `action_type` in a JSON action array."""
    return f"coalesce(list_sum({_extract_action_values(column, action_type, _ACTION_VALUE)}), 0)"


TOTALS_AT_CUT_OFF = f"""
WITH {SNAPSHOTS_CTE}
SELECT account_currency, objective, count(*) AS campaigns, sum(spend) AS spend,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM (
    SELECT * FROM snapshots WHERE snapshot_day <= DATE '2024-03-31'
    QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY campaign_id)
)
GROUP BY ALL
"""

SCORECARD = f"""
WITH {LATEST_SNAPSHOTS_CTE}, {build_versions_cte("campaign_payloads", "status")}
SELECT campaign_id, snapshot_day, {_ACCOUNT_KEY}, campaign_name, objective, status,
    spend, impressions, clicks, {_CTR} AS ctr, {_CPM} AS cpm, {safe_divide("spend", "clicks")} AS cpc
FROM latest LEFT JOIN current_versions ON id = campaign_id
"""

DAILY_METRICS = f"WITH {INCREMENTS_CTE} SELECT * EXCLUDE (objective) FROM increments"

TOP_SPENDERS = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT {_ACCOUNT_KEY},
    (row_number() OVER (account ORDER BY spend DESC, campaign_id))::INTEGER AS spend_rank,
    campaign_id, campaign_name, spend, spend / sum(spend) OVER account AS spend_share
FROM latest WHERE account_id IS NOT NULL AND spend > 0
WINDOW account AS (PARTITION BY {_ACCOUNT_KEY}) QUALIFY spend_rank <= 5
"""

BUDGET_PACING = f"""
WITH {INCREMENTS_CTE}, {build_versions_cte("campaign_payloads", "daily_budget")},
    in_force AS (
        SELECT campaign_id, snapshot_day, spend AS day_spend, payload_id,
            if({parse_amount("daily_budget")} > 0, {parse_amount("daily_budget")}, NULL) AS daily_budget
        FROM increments LEFT JOIN versions
            ON id = campaign_id AND {to_utc("fetched_at")} < snapshot_day + INTERVAL 17 HOUR
        WHERE days_covered = 1 AND spend IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY campaign_id, snapshot_day ORDER BY fetched_at DESC, payload_id DESC
        ) = 1
    )
SELECT *, day_spend / daily_budget AS budget_used, day_spend > daily_budget AS over_budget
FROM in_force
"""

SPEND_ANOMALIES = f"""
WITH {INCREMENTS_CTE},
    centred AS (
        SELECT campaign_id, snapshot_day, spend,
            median(spend::DECIMAL(30, 8)) OVER (PARTITION BY campaign_id) AS middle
        FROM increments WHERE days_covered = 1 AND spend IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY campaign_id) >= 10
    ),
    spread AS (
        SELECT *, median(abs(spend - middle)) OVER (PARTITION BY campaign_id) AS typical
        FROM centred
    )
SELECT campaign_id, snapshot_day, spend AS day_spend, middle::DOUBLE AS median_spend,
    typical::DOUBLE AS typical_deviation, (spend - middle) / typical AS score
FROM spread WHERE typical > 0 AND abs(spend - middle) > 5 * typical
"""

ROLLING_WEEK = f"""
WITH {INCREMENTS_CTE},
    daily AS (
        SELECT {_ACCOUNT_KEY}, snapshot_day, count(*) AS campaigns, {TOTAL_AGGREGATES}
        FROM increments GROUP BY ALL
    )
SELECT {_ACCOUNT_KEY}, snapshot_day, campaigns, spend AS day_spend, sum(spend) OVER w AS week_spend,
    (sum(impressions) OVER w)::BIGINT AS week_impressions,
    (sum(clicks) OVER w)::BIGINT AS week_clicks,
    {safe_divide("week_clicks", "week_impressions", 100)} AS week_ctr
FROM daily
WINDOW w AS (PARTITION BY {_ACCOUNT_KEY} ORDER BY snapshot_day RANGE INTERVAL 6 DAY PRECEDING)
"""

MONTHLY_STATEMENT = f"""
WITH {INCREMENTS_CTE},
    monthly AS (
        SELECT {_ACCOUNT_KEY}, date_trunc('month', snapshot_day)::DATE AS month_first,
            last_day(snapshot_day) AS month_last, count(DISTINCT campaign_id) AS campaigns, {TOTAL_AGGREGATES}
        FROM increments GROUP BY ALL
    )
SELECT m.*, p.spend AS previous_spend, {safe_divide("m.spend - p.spend", "p.spend")} AS spend_growth
FROM monthly m LEFT JOIN monthly p
    ON p.month_last + 1 = m.month_first AND p.account_id IS NOT DISTINCT FROM m.account_id
    AND p.account_currency IS NOT DISTINCT FROM m.account_currency
"""

DRILL_DOWN = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT *, {_CPM} AS cpm, {_CTR} AS ctr
FROM (
    SELECT 'objective' AS grain, account_currency, account_id, objective, count(*) AS campaigns,
        {TOTAL_AGGREGATES}
    FROM latest GROUP BY ALL
    UNION ALL
    SELECT 'account', account_currency, account_id, NULL, count(*), {TOTAL_AGGREGATES}
    FROM latest GROUP BY ALL
    UNION ALL
    SELECT 'currency', account_currency, NULL, NULL, count(*), {TOTAL_AGGREGATES} FROM latest GROUP BY ALL
)
"""

TOTALS_PER_MANAGER = f"""
WITH {LATEST_SNAPSHOTS_CTE}, {SOURCES_CTE}, {build_versions_cte("account_payloads", "account_id")},
    holdings AS (
        SELECT bm_id, account_id, count(*) OVER (PARTITION BY account_id) > 1 AS is_shared
        FROM versions JOIN sources USING (bm_id) GROUP BY bm_id, account_id
    )
SELECT bm_id, account_currency, count(DISTINCT account_id) AS accounts,
    count(DISTINCT campaign_id) AS campaigns, coalesce(sum(spend), 0) AS spend,
    coalesce(sum(spend) FILTER (is_shared), 0) AS shared_spend,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM holdings JOIN latest USING (account_id) GROUP BY bm_id, account_currency
"""

ACTION_TOTALS = f"""
WITH {SNAPSHOTS_CTE},
    entries AS (
        SELECT campaign_id, snapshot_day, account_currency, spend, true AS is_count,
            unnest({json_array_elements("actions")}) AS entry
        FROM snapshots
        UNION ALL
        SELECT campaign_id, snapshot_day, account_currency, spend, false,
            unnest({json_array_elements("action_values")})
        FROM snapshots
    )
SELECT campaign_id, snapshot_day, action_type, account_currency,
    sum(figure) FILTER (is_count) AS action_total,
    sum(figure) FILTER (NOT is_count) AS action_value,
    {safe_divide("spend", "action_total")} AS cost_per_action
FROM (SELECT *, entry ->> '$.action_type' AS action_type, {_ACTION_VALUE} AS figure FROM entries)
WHERE action_type IS NOT NULL AND figure IS NOT NULL
GROUP BY campaign_id, snapshot_day, action_type, account_currency, spend
"""

FUNNEL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT *, {safe_divide("purchases", "link_clicks")} AS purchase_rate,
    {safe_divide("spend", "purchases")} AS cost_per_purchase, {safe_divide("revenue", "spend")} AS roas
FROM (
    SELECT {_ACCOUNT_KEY}, sum(spend) AS spend,
        sum({action_total("actions", "link_click")}) AS link_clicks,
        sum({action_total("actions", "landing_page_view")}) AS page_views,
        sum({action_total("actions", "add_to_cart")}) AS carts,
        sum({action_total("actions", "initiate_checkout")}) AS checkouts,
        sum({action_total("actions", "purchase")}) AS purchases,
        sum({action_total("action_values", "purchase")}) AS revenue
    FROM latest WHERE spend IS NOT NULL GROUP BY {_ACCOUNT_KEY}
)
"""

_CURVES = _extract_action_values(
    "video_play_curve_actions", "video_view", "json_extract(entry, '$.value')"
)
RETENTION_CURVES = f"""
WITH {LATEST_SNAPSHOTS_CTE},
    curves AS (
        SELECT account_id, {action_total("video_play_actions", "video_view")} AS weight,
            {json_array_elements(f"({_CURVES})[1]")} AS curve
        FROM latest
    ),
    points AS (
        SELECT account_id, weight, unnest(curve) ->> '$' AS written,
            generate_subscripts(curve, 1)::INTEGER - 1 AS point_no
        FROM curves WHERE weight > 0
    )
SELECT account_id, point_no, count(*) AS campaigns, sum(weight) AS plays,
    sum(({parse_amount("written")})::DOUBLE * weight) / sum(weight) AS watching_pct
FROM points WHERE {parse_amount("written")} IS NOT NULL GROUP BY account_id, point_no
"""
