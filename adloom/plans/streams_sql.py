"""DuckDB reference queries for the final output of the streaming jobs."""

from adloom.fields import INSIGHT_FIELDS, MEASURES
from adloom.plans.shared_sql import (
    ALL_FIELDS,
    KEY_COLUMNS,
    LATEST_FIRST_ORDER,
    TOTAL_AGGREGATES,
    parse_amount,
    count,
    json_array_elements,
    parse_json_as,
    select_json_fields,
    build_records_cte,
    to_utc,
    build_versions_cte,
)

_OUTPUT_FIELDS = (
    "campaign_id",
    "account_id",
    "date_start",
    "date_stop",
    *MEASURES,
    "actions",
)
LANDED_PAGES = f"""
WITH distinct_pages AS (
        SELECT DISTINCT run_id, request_id, url, body, {parse_json_as("body", "OBJECT")} AS doc
        FROM api_responses JOIN api_requests USING (request_id)
        WHERE status_code = 200 AND ends_with(path_id, '/campaigns')
    ),
    campaigns AS (
        SELECT run_id, request_id, unnest({json_array_elements("doc -> '$.data'")}) AS campaign
        FROM distinct_pages
    )
SELECT run_id, request_id, {select_json_fields("insight", _OUTPUT_FIELDS)}
FROM (SELECT *, unnest({json_array_elements("campaign -> '$.insights.data'")}) AS insight FROM campaigns)
"""

API_HEALTH = f"""
SELECT timezone('UTC', began) AS window_start,
    timezone('UTC', began + INTERVAL 30 MINUTE) AS window_end, count(*) AS responses,
    count(*) FILTER (status_code = 200) AS succeeded,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) FILTER (status_code IS NULL) AS timed_out,
    responses - succeeded - throttled - timed_out AS other_errors,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, {to_utc("fetched_at")}) AS began FROM api_responses)
GROUP BY began
"""

REQUEST_OUTCOMES = """
SELECT q.request_id, token_ref, requested_at, min(fetched_at) AS answered_at,
    (epoch_us(answered_at) - epoch_us(requested_at)) // 1000 AS wait_ms,
    answered_at IS NULL AS timed_out
FROM api_requests q LEFT JOIN api_responses r
    ON r.request_id = q.request_id AND status_code = 200
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 300 SECOND
GROUP BY q.request_id, token_ref, requested_at
"""

ACCOUNT_TOTALS = f"""
WITH {build_records_cte("account_id", "account_currency", *MEASURES)}
SELECT account_id, account_currency, count(*) AS campaigns, {TOTAL_AGGREGATES}, max(date_stop) AS latest_stop
FROM (
    SELECT * REPLACE (
        {parse_amount("spend")} AS spend,
        {count("impressions")} AS impressions,
        {count("clicks")} AS clicks
    )
    FROM records
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY date_stop DESC, {LATEST_FIRST_ORDER}) = 1
)
GROUP BY ALL
"""

BUDGET_ALERTS = f"""
WITH {build_records_cte("spend")}, {build_versions_cte("campaign_payloads", "lifetime_budget")},
    limits AS (
        SELECT id AS campaign_id, unnest([80, 100]) AS threshold_pct,
            {parse_amount("lifetime_budget")} AS lifetime_budget
        FROM current_versions
    )
SELECT campaign_id, threshold_pct, lifetime_budget, spend, updated_at AS reached_at
FROM (SELECT * REPLACE ({parse_amount("spend")} AS spend) FROM records) JOIN limits USING (campaign_id)
WHERE lifetime_budget > 0 AND spend * 100 >= lifetime_budget * threshold_pct
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, threshold_pct ORDER BY updated_at, file_path DESC, line_no
) = 1
"""

LATEST_RECORDS = f"""
WITH {build_records_cte(*INSIGHT_FIELDS)},
    batches AS (
        SELECT file_id, line_no,
            dense_rank() OVER (ORDER BY (xor(file_id, line_no) % 3 + 3) % 3) - 1 AS batch_no
        FROM listed_lines
    )
SELECT {ALL_FIELDS},
    TIMESTAMPTZ '2024-05-02 00:00:00Z' + to_minutes(30 * min(batch_no) OVER (PARTITION BY {KEY_COLUMNS}))
        AS extraction_timestamp
FROM records JOIN batches USING (file_id, line_no)
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {LATEST_FIRST_ORDER}) = 1
"""
