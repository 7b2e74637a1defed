"""DuckDB reference queries for the date and time jobs."""

from adloom.plans.shared_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    ISO_LOCAL_PATTERN,
    KEY_COLUMNS,
    parse_timestamp,
    matches_pattern,
    to_utc,
    build_versions_cte,
)

_ISO_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S.%f'"
_SQL_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"


def _to_local_time(timestamp: str) -> str:
    return f"timezone('Asia/Ho_Chi_Minh', {timestamp})"


def _to_utc_plus_7(timestamp: str) -> str:
    return f"({to_utc(timestamp)} + INTERVAL 7 HOUR)"


def _to_epoch_millis(local_timestamp: str) -> str:
    return f"epoch_ms({local_timestamp} - INTERVAL 7 HOUR)"


def _parse_local_timestamp(expr: str, pattern: str) -> str:
    return f"CASE WHEN {matches_pattern(expr, pattern)} THEN try_cast(trim({expr}) AS TIMESTAMP) END"


LOCAL_CAMPAIGN_TIMES = f"""
WITH {build_versions_cte("campaign_payloads", "created_time", "updated_time", "start_time")}
SELECT payload_id, id AS campaign_id,
    strftime({_to_local_time(parse_timestamp("created_time"))}, {_ISO_TIMESTAMP_FORMAT}) AS created_local,
    strftime({_to_local_time(parse_timestamp("updated_time"))}, {_ISO_TIMESTAMP_FORMAT}) AS updated_local,
    strftime({_to_local_time(parse_timestamp("start_time"))}, {_ISO_TIMESTAMP_FORMAT}) AS start_local,
    strftime({_to_local_time("fetched_at")}, {_SQL_TIMESTAMP_FORMAT}) AS fetched_local
FROM versions
"""

_DAY_FIRST_PATTERN = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?"
STANDARD_EDIT_TIMES = f"""
WITH readings AS (
    SELECT patch_id, edited_at,
        {_parse_local_timestamp("edited_at", ISO_LOCAL_PATTERN)} AS iso_local,
        {_to_local_time(parse_timestamp("edited_at"))} AS iso_offset,
        CASE WHEN {matches_pattern("edited_at", _DAY_FIRST_PATTERN)}
            THEN try_strptime(trim(edited_at), '%d/%m/%Y %H:%M:%S') END AS day_first,
        CASE WHEN {matches_pattern("edited_at", "[0-9]{1,10}")}
            THEN {_to_local_time("to_timestamp(try_cast(edited_at AS BIGINT))")} END AS from_epoch
    FROM metric_patches
)
SELECT patch_id, edited_at,
    CASE WHEN iso_local IS NOT NULL THEN 'iso_local' WHEN iso_offset IS NOT NULL THEN 'iso_offset'
        WHEN day_first IS NOT NULL THEN 'day_first' WHEN from_epoch IS NOT NULL THEN 'epoch'
        ELSE 'unreadable' END AS source_format,
    strftime(coalesce(iso_local, iso_offset, day_first, from_epoch), {_ISO_TIMESTAMP_FORMAT}) AS edited_local
FROM readings
"""

EPOCH_KEYS = f"""
SELECT patch_id,
    {_to_epoch_millis(_parse_local_timestamp("date_start", DATE_PATTERN))} AS start_ms,
    {_to_epoch_millis(_parse_local_timestamp("date_stop", DATE_PATTERN))} AS stop_ms,
    {_to_epoch_millis(_parse_local_timestamp("edited_at", DATE_PATTERN + " " + TIME_PATTERN))} AS edited_ms,
    epoch_us(received_at) // 1000000 AS received_s
FROM metric_patches
"""

FORMATTED_FACT = f"""
SELECT campaign_id, campaign_name, account_currency, spend, actions,
    strftime({to_utc("date_start")}, {_SQL_TIMESTAMP_FORMAT}) AS date_start,
    strftime({to_utc("date_stop")}, {_SQL_TIMESTAMP_FORMAT}) AS date_stop,
    strftime({to_utc("extraction_timestamp")}, {_SQL_TIMESTAMP_FORMAT}) AS loaded_at,
    coalesce(strftime({to_utc("updated_time")}, '%Y-%m-%dT%H:%M:%SZ'), '2024-05-02T00:00:00Z')
        AS updated_time
FROM campaign_metrics
"""

LOADS_PER_DAY = f"""
SELECT local_day, local_day || ' 00:00:00' AS day_start, local_day || ' 23:59:59' AS day_end,
    {_to_epoch_millis("local_day")} AS start_ms, start_ms + 86399999 AS end_ms, count(*) AS loaded_rows,
    count(DISTINCT campaign_id) AS campaigns, count(DISTINCT account_id) AS accounts
FROM (SELECT *, {_to_utc_plus_7("extraction_timestamp")}::DATE AS local_day FROM campaign_metrics)
GROUP BY local_day
"""

RESPONSES_PER_HOUR = f"""
SELECT strftime(began, '%Y/%m/%d/%H') AS hour_key, strftime(began, {_SQL_TIMESTAMP_FORMAT}) AS hour_start,
    strftime(began, '%Y-%m-%d %H:59:59') AS hour_end,
    {_to_epoch_millis("began")} AS start_ms, start_ms + 3599999 AS end_ms,
    count(*) AS responses, count(DISTINCT request_id) AS requests,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, date_trunc('hour', {_to_utc_plus_7("fetched_at")}) AS began FROM api_responses)
GROUP BY began
"""

RECENT_LOADS = f"""
SELECT {KEY_COLUMNS}, extraction_timestamp, account_id, spend,
    '26/04/2024 10:00:00' AS period_start, '27/04/2024 10:59:59' AS period_end
FROM campaign_metrics
WHERE extraction_timestamp >= TIMESTAMPTZ '2024-04-26 10:00:00+07'
    AND extraction_timestamp < TIMESTAMPTZ '2024-04-27 11:00:00+07'
"""

_UTC_METRICS_SUBQUERY = f"""(
    SELECT *, {to_utc("date_stop")}::DATE AS stop_day, {to_utc("extraction_timestamp")} AS loaded
    FROM campaign_metrics
)"""

MONTHLY_PERIODS = f"""
SELECT {KEY_COLUMNS}, extraction_timestamp,
    date_trunc('month', stop_day)::DATE AS report_month_first,
    last_day(stop_day) AS report_month_last,
    timezone('UTC', date_trunc('month', loaded)::DATE + loaded::TIME) AS load_month_first,
    timezone('UTC', last_day(loaded) + loaded::TIME) AS load_month_last
FROM {_UTC_METRICS_SUBQUERY}
"""

SHIFTED_PERIODS = f"""
SELECT {KEY_COLUMNS}, extraction_timestamp,
    timezone('UTC', loaded - INTERVAL 1 MONTH - INTERVAL '26 hours 30 minutes') AS loaded_back,
    timezone('UTC', loaded + INTERVAL 1 MONTH + INTERVAL '26 hours 30 minutes') AS loaded_forward,
    (stop_day - INTERVAL 1 MONTH)::DATE - 1 AS day_back,
    (stop_day + INTERVAL 1 MONTH)::DATE + 1 AS day_forward
FROM {_UTC_METRICS_SUBQUERY}
"""

OFF_HOURS = f"""
SELECT token_ref, wall::DATE AS local_day, count(*) AS responses,
    count(*) FILTER (is_off) AS off_hours,
    count(*) FILTER (is_off AND status_code IS DISTINCT FROM 200) AS off_hours_failures
FROM (
    SELECT *, {_to_local_time("fetched_at")} AS wall, hour(wall) <= 7 OR hour(wall) >= 22 AS is_off
    FROM api_responses JOIN api_requests USING (request_id)
)
GROUP BY ALL
"""
