"""DuckDB SQL for the expected results of the fact table load and repair jobs."""

from adloom.fields import FACT_KEY, INSIGHT_FIELDS
from adloom.plans.extraction_sql import REACHED_PAGES_CTE
from adloom.plans.shared_sql import (
    ALL_FIELDS,
    KEY_NOT_NULL,
    KEY_COLUMNS,
    LATEST_SNAPSHOTS_CTE,
    LATEST_BATCH_CTE,
    TOTAL_AGGREGATES,
    safe_divide,
    build_records_cte,
    select_typed_json_fields,
    to_utc,
    build_versions_cte,
)

_MERGED_FIELDS = ", ".join(
    (
        name
        if name in FACT_KEY
        else f"if(b.campaign_id IS NULL, t.{name}, b.{name}) AS {name}"
    )
    for name in INSIGHT_FIELDS
)
REFRESHED_FACT = f"""
WITH {LATEST_BATCH_CTE}
SELECT {_MERGED_FIELDS},
    coalesce(extraction_timestamp, (SELECT max(updated_at) FROM landing_files))
        AS extraction_timestamp
FROM campaign_metrics t FULL JOIN batch b USING ({KEY_COLUMNS})
"""


def _build_account_overview_query(stage: str, fact_table: str) -> str:
    return f"""(
    WITH {LATEST_SNAPSHOTS_CTE.replace("campaign_metrics", fact_table)}
    SELECT '{stage}' AS stage, account_id, account_currency,
        (SELECT name FROM accounts WHERE id = 'act_' || account_id) AS account_name,
        count(*) AS campaigns, count(*) FILTER (status = 'ACTIVE') AS active_campaigns,
        max(snapshot_day) AS latest_day, {TOTAL_AGGREGATES}
    FROM latest LEFT JOIN statuses ON id = campaign_id
    GROUP BY account_id, account_currency)"""


ACCOUNTS_BEFORE_AND_AFTER_LOAD = f"""
WITH {LATEST_BATCH_CTE},
    accounts AS (WITH {build_versions_cte("account_payloads", "name")} SELECT id, name FROM current_versions),
    statuses AS (
        WITH {build_versions_cte("campaign_payloads", "status")} SELECT id, status FROM current_versions
    ),
    loaded AS (
        SELECT {_MERGED_FIELDS},
            coalesce(extraction_timestamp, '2024-05-02 00:00:00Z') AS extraction_timestamp
        FROM campaign_metrics t FULL JOIN batch b USING ({KEY_COLUMNS})
    )
SELECT *, {safe_divide("clicks", "impressions", 100)} AS ctr, {safe_divide("spend", "impressions", 1000)} AS cpm
FROM ({_build_account_overview_query("before", "campaign_metrics")}
    UNION ALL {_build_account_overview_query("after", "loaded")})
"""

LAST_DELIVERED_RECORDS = f"""
WITH RECURSIVE {REACHED_PAGES_CTE}
SELECT {ALL_FIELDS}
FROM (SELECT run_id, {select_typed_json_fields("insight", INSIGHT_FIELDS)} FROM insights)
JOIN runs USING (run_id)
WHERE {KEY_NOT_NULL} QUALIFY started_at = max(started_at) OVER (PARTITION BY {KEY_COLUMNS})
"""

LOAD_LEDGER = f"""
WITH {build_records_cte()},
    staged AS (
        SELECT run_id, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY started_at, run_id) = 1
            AND known IS NULL AS is_new
        FROM (SELECT DISTINCT run_id, {KEY_COLUMNS} FROM records) JOIN sync_runs USING (run_id)
        LEFT JOIN (SELECT DISTINCT {KEY_COLUMNS}, true AS known FROM campaign_metrics) USING ({KEY_COLUMNS})
    ),
    loads AS (
        SELECT run_id, started_at,
            (SELECT count(*) FROM landing_files WHERE run_id = r.run_id) AS file_count,
            (
                SELECT count(*) FROM parsed_lines
                WHERE run_id = r.run_id AND trim(line_text, ' ') <> '' AND NOT ({KEY_NOT_NULL})
            ) AS rejected_lines,
            (SELECT count(*) FROM staged WHERE run_id = r.run_id) AS staged_rows,
            (SELECT count(*) FROM staged WHERE run_id = r.run_id AND is_new) AS inserted_rows
        FROM sync_runs r
    )
SELECT * EXCLUDE (started_at), staged_rows - inserted_rows AS matched_rows,
    (SELECT count(*) FROM campaign_metrics)
        + (sum(inserted_rows) OVER (ORDER BY started_at, run_id))::BIGINT AS rows_after
FROM loads WHERE file_count > 0
"""

REPAIR_REPORT = f"""
SELECT date_trunc('month', {to_utc("date_start")})::DATE AS start_month,
    sum(copies)::BIGINT AS rows_before,
    sum(if(keyed, 0, copies))::BIGINT AS null_key_rows,
    sum(if(keyed, copies - 1, 0))::BIGINT AS surplus_rows,
    count(*) FILTER (keyed) AS rows_after,
    max(first_load) FILTER (keyed) AS last_first_load
FROM (
    SELECT date_start, {KEY_NOT_NULL} AS keyed, count(*) AS copies,
        min(extraction_timestamp) AS first_load
    FROM campaign_metrics GROUP BY {KEY_COLUMNS}
)
GROUP BY ALL
"""
