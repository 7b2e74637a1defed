"""DuckDB SQL for the expected results of the extraction jobs."""

from adloom.fields import INSIGHT_FIELDS
from adloom.plans.shared_sql import (
    SOURCES_CTE,
    parse_amount,
    count,
    json_array_elements,
    parse_timestamp,
    parse_json_as,
    select_json_fields,
)

_ATTEMPTS_CTE = f"""
    attempts AS (
        SELECT *, {parse_json_as("body", "OBJECT")} AS doc,
            coalesce(status_code = 200 AND doc IS NOT NULL, false) AS is_page
        FROM api_responses JOIN api_requests USING (request_id)
    )"""

_CHAINS_CTE = f"""{_ATTEMPTS_CTE},
    links AS (
        SELECT *, count(*) OVER (PARTITION BY request_id, url) AS tries,
            CASE WHEN is_page THEN nullif(
                coalesce(doc -> ('/' || paging_key), doc) ->> '$.paging.next', ''
            ) END AS next_url
        FROM attempts
        QUALIFY row_number() OVER (
            PARTITION BY request_id, url ORDER BY fetched_at DESC, response_id DESC
        ) = 1
    ),
    walk AS (
        SELECT request_id, url, next_url, [url] AS seen FROM links WHERE url = first_url
        UNION ALL
        SELECT links.request_id, links.url, links.next_url, list_append(seen, links.url)
        FROM walk JOIN links ON links.request_id = walk.request_id AND links.url = walk.next_url
        WHERE NOT list_contains(seen, links.url)
    ),
    visits AS (
        SELECT links.*, seen, len(seen) AS step FROM walk JOIN links USING (request_id, url)
    )"""

REACHED_PAGES_CTE = f"""{_CHAINS_CTE}, {SOURCES_CTE},
    runs AS (
        SELECT run_id, started_at
        FROM (SELECT *, {parse_json_as("conf", "OBJECT")} AS doc FROM sync_runs)
        WHERE (doc -> '$.campaign_metrics') IS NULL OR (doc ->> '$.campaign_metrics.run') = 'true'
    ),
    call_pages AS (
        SELECT run_id, started_at, bm_id, path_id, step, doc
        FROM visits JOIN runs USING (run_id) JOIN sources USING (token_ref)
        WHERE request_id IN (
                SELECT max(request_id) FROM api_requests GROUP BY run_id, token_ref, path_id
            )
            AND request_id IN (SELECT request_id FROM visits WHERE is_page AND next_url IS NULL)
    ),
    identities AS (
        SELECT run_id, bm_id, doc ->> '$.id' AS user_id FROM call_pages
        WHERE path_id = 'me' AND step = 1 AND user_id <> ''
    ),
    reached AS (
        SELECT DISTINCT run_id, started_at, bm_id, entry ->> '$.id' AS ad_account_id,
            ad_account_id || '/campaigns' AS path_id
        FROM (
            SELECT run_id, started_at, bm_id,
                unnest({json_array_elements("coalesce(doc -> '$.adaccounts', doc) -> '$.data'")}) AS entry
            FROM call_pages JOIN identities USING (run_id, bm_id)
            WHERE path_id = 'me?fields=adaccounts'
        )
        WHERE ad_account_id IS NOT NULL
    ),
    campaigns AS (
        SELECT run_id, bm_id, ad_account_id, unnest({json_array_elements("doc -> '$.data'")}) AS campaign
        FROM reached JOIN call_pages USING (run_id, bm_id, path_id)
    ),
    insights AS (
        SELECT run_id, bm_id, ad_account_id,
            unnest({json_array_elements("campaign -> '$.insights.data'")}) AS insight
        FROM campaigns
    )"""

CHAIN_OUTCOMES = f"""
WITH RECURSIVE {_CHAINS_CTE}
SELECT request_id,
    count(*) FILTER (is_page) AS page_count,
    arg_max(response_id, step) FILTER (is_page) AS last_response_id,
    coalesce(sum(tries), 0)::BIGINT AS attempts,
    coalesce(arg_max(CASE
        WHEN status_code IS NULL THEN 'timeout'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN NOT is_page THEN 'bad_body'
        WHEN next_url IS NULL THEN 'complete'
        WHEN list_contains(seen, next_url) THEN 'loop'
        ELSE 'missing' END, step), 'missing') AS outcome
FROM api_requests LEFT JOIN visits USING (request_id)
GROUP BY request_id
"""

_BOUNDED_PAGES_CTE = rf"""{_CHAINS_CTE},
    bounded AS (
        SELECT *, {parse_json_as("params_json", "OBJECT")} ->> '$.until' AS until_text,
            nullif({count("until_text")}, 0) AS bound,
            regexp_extract(next_url, 'until=(\d+)', 1) AS digits,
            CASE WHEN len(digits) <= 18 THEN try_cast(digits AS BIGINT) END AS next_until,
            coalesce(next_until >= bound, false) AS hit_bound
        FROM visits
    ),
    pages AS (
        SELECT * FROM bounded
        QUALIFY step <= min(step) FILTER (is_page AND (hit_bound OR next_url IS NULL))
            OVER (PARTITION BY request_id)
    )"""

PAGES_UNTIL_BOUND = f"""
WITH RECURSIVE {_BOUNDED_PAGES_CTE}
SELECT request_id, step::INTEGER AS page_no, response_id, next_until, hit_bound
FROM pages WHERE bound > 0
"""

DAILY_SERIES = f"""
WITH RECURSIVE {_BOUNDED_PAGES_CTE},
    entries AS (
        SELECT request_id, split_part(path_id, '/', 1) AS object_id, step,
            unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no
        FROM (SELECT *, {json_array_elements("doc -> '$.data'")} AS listed FROM pages)
        WHERE regexp_full_match(path_id, '[0-9]+/insights')
    ),
    points AS (
        SELECT *, unnest(listed) AS point, generate_subscripts(listed, 1) AS value_no
        FROM (SELECT *, {json_array_elements("entry -> '$.values'")} AS listed FROM entries)
    )
SELECT object_id, entry ->> '$.name' AS metric, entry ->> '$.period' AS period,
    {parse_timestamp("(point ->> '$.end_time')")} AS end_time, request_id,
    point ->> '$.value' AS value_text, {parse_amount("value_text")} AS metric_value
FROM points WHERE metric IS NOT NULL AND period IS NOT NULL AND end_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY object_id, metric, period, end_time
    ORDER BY request_id DESC, step DESC, entry_no DESC, value_no DESC
) = 1
"""

UNWRAPPED_ITEMS = f"""
WITH {_ATTEMPTS_CTE},
    parameters AS (
        SELECT request_id, '{{' || string_agg(
            to_json(name) || ':' || coalesce(to_json(doc ->> ('/' || name))::VARCHAR, 'null'),
            ',' ORDER BY name
        ) || '}}' AS params
        FROM (
            SELECT request_id, doc, unnest(json_keys(doc)) AS name
            FROM (SELECT *, {parse_json_as("params_json", "OBJECT")} AS doc FROM api_requests)
        )
        WHERE name <> 'access_token' GROUP BY request_id
    ),
    bodies AS (
        SELECT response_id, request_id, doc -> ('/' || data_key) AS member,
            CASE WHEN coalesce(data_key, '') = '' THEN [doc]
                WHEN json_type(member) = 'ARRAY' THEN json_extract(member, '$[*]')
                WHEN json_type(member) <> 'NULL' THEN [member]
                ELSE ['{{}}'::JSON] END AS items
        FROM attempts WHERE is_page
    )
SELECT response_id, item_no::INTEGER AS item_no, request_id, item ->> '$.id' AS item_id,
    item::VARCHAR AS item_json, coalesce(params, '{{}}') AS params
FROM (
    SELECT response_id, request_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM bodies
) LEFT JOIN parameters USING (request_id)
"""

ERROR_SUMMARY = f"""
WITH {_ATTEMPTS_CTE}
SELECT run_id, string_split(path_id, '/')[-1] AS endpoint, status_code,
    doc ->> '$.error.code' AS error_code, count(*) AS failures,
    count(DISTINCT request_id) AS requests, count(DISTINCT token_ref) AS tokens,
    count(*) FILTER (has_page) AS recovered
FROM (
    SELECT *, first_value(is_page) OVER (
        PARTITION BY request_id, url ORDER BY fetched_at DESC, response_id DESC
    ) AS has_page
    FROM attempts
)
WHERE NOT is_page GROUP BY ALL
"""

_ACCESS_TOKEN_PATTERN = "'access_token=[A-Za-z0-9._%-]+'"
REDACTED_RESPONSES = f"""
SELECT response_id, request_id,
    regexp_replace(url, {_ACCESS_TOKEN_PATTERN}, 'access_token=REDACTED', 'g') AS url,
    regexp_replace(body, {_ACCESS_TOKEN_PATTERN}, 'access_token=REDACTED', 'g') AS body,
    len(regexp_extract_all(concat(r.url, ' ', r.body), {_ACCESS_TOKEN_PATTERN}))::INTEGER AS tokens_removed
FROM api_responses r
"""

ACCOUNT_BRIDGE = f"""
WITH RECURSIVE {REACHED_PAGES_CTE}
SELECT bm_id, ad_account_id, count(*) AS run_count, min(started_at) AS first_seen,
    max(started_at) AS last_seen, count(*) OVER (PARTITION BY ad_account_id) AS manager_count
FROM reached GROUP BY bm_id, ad_account_id
"""

SOURCE_STATUSES = f"""
WITH RECURSIVE {REACHED_PAGES_CTE},
    expected AS (
        SELECT bm_id, unnest((SELECT list(DISTINCT run_id) FROM api_requests)) AS run_id
        FROM sources
    )
SELECT run_id, started_at, bm_id, user_id,
    coalesce(a.n, 0) AS accounts, coalesce(c.n, 0) AS campaigns,
    CASE WHEN user_id IS NULL THEN 'no_identity' WHEN a.n IS NULL THEN 'no_accounts'
        WHEN c.n IS NULL THEN 'no_campaigns' ELSE 'delivered' END AS status
FROM expected JOIN runs USING (run_id)
LEFT JOIN identities USING (run_id, bm_id)
LEFT JOIN (SELECT run_id, bm_id, count(*) AS n FROM reached GROUP BY ALL) a USING (run_id, bm_id)
LEFT JOIN (SELECT run_id, bm_id, count(*) AS n FROM campaigns GROUP BY ALL) c USING (run_id, bm_id)
"""

EMPTY_MARKERS = f"""
SELECT run_id, bm_id, NULL::VARCHAR AS campaign_id, NULL::VARCHAR AS ad_account_id,
    started_at AS date_start, started_at AS date_stop, 'EMPTY' AS data_status, status AS reason
FROM ({SOURCE_STATUSES}) WHERE campaigns = 0
"""

_RUN_ACCOUNT_KEY = "run_id, bm_id, ad_account_id"
RECEIVED_COUNTS = f"""
WITH RECURSIVE {REACHED_PAGES_CTE}
SELECT {_RUN_ACCOUNT_KEY}, count(*) FILTER (p.n IS NULL) AS failed_accounts,
    coalesce(sum(p.n), 0)::BIGINT AS page_count, coalesce(sum(c.n), 0)::BIGINT AS campaigns,
    coalesce(sum(i.n), 0)::BIGINT AS insights
FROM reached
LEFT JOIN (SELECT run_id, bm_id, path_id, count(*) AS n FROM call_pages GROUP BY ALL) p
    USING (run_id, bm_id, path_id)
LEFT JOIN (SELECT {_RUN_ACCOUNT_KEY}, count(*) AS n FROM campaigns GROUP BY ALL) c
    USING ({_RUN_ACCOUNT_KEY})
LEFT JOIN (SELECT {_RUN_ACCOUNT_KEY}, count(*) AS n FROM insights GROUP BY ALL) i
    USING ({_RUN_ACCOUNT_KEY})
GROUP BY GROUPING SETS (({_RUN_ACCOUNT_KEY}), (run_id, bm_id))
"""

EXTRACTED_INSIGHTS = f"""
WITH RECURSIVE {REACHED_PAGES_CTE}
SELECT run_id, bm_id, {select_json_fields("insight", INSIGHT_FIELDS)} FROM insights
"""
