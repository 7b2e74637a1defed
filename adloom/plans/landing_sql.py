"""DuckDB SQL for the expected results of the landing file jobs."""

from adloom.fields import FACT_KEY, INSIGHT_FIELDS, MEASURES, TIME_FIELDS
from adloom.plans.shared_sql import (
    KEY_NOT_NULL,
    KEY_COLUMNS,
    LATEST_BATCH_CTE,
    SOURCES_CTE,
    parse_amount,
    count,
    parse_json_as,
    build_records_cte,
    select_typed_json_fields,
)

_TEXT_FIELDS = [
    name for name in INSIGHT_FIELDS if name not in {*FACT_KEY, *TIME_FIELDS}
]

LATEST_FILES = """
SELECT prefix, bm_id, file_id, file_path, updated_at,
    (SELECT count(*) FROM landing_lines l WHERE l.file_id = f.file_id) AS line_count,
    count(*) OVER (PARTITION BY prefix, bm_id) - 1 AS older_files,
    row_number() OVER (PARTITION BY prefix ORDER BY updated_at DESC, file_path) = 1
        AS newest_in_prefix
FROM landing_files f
QUALIFY row_number() OVER (PARTITION BY prefix, bm_id ORDER BY updated_at DESC, file_path) = 1
"""

CLEAN_BATCH = f"WITH {LATEST_BATCH_CTE} SELECT * FROM batch"

MALFORMED_LINES = f"""
WITH parsed AS (
    SELECT *, {select_typed_json_fields("doc", [*FACT_KEY, "data_status"])}
    FROM (
        SELECT *, {parse_json_as("line_text", "OBJECT")} AS doc
        FROM landing_lines LEFT JOIN landing_files USING (file_id)
    )
)
SELECT file_id, line_no, file_path,
    CASE WHEN file_path IS NULL THEN 'unlisted_file'
        WHEN doc IS NULL THEN 'malformed'
        WHEN data_status = 'EMPTY' THEN 'empty_marker'
        WHEN campaign_id IS NULL THEN 'no_campaign'
        WHEN date_start IS NULL THEN 'bad_date_start'
        ELSE 'bad_date_stop' END AS reason,
    line_text
FROM parsed
WHERE trim(line_text, ' ') <> '' AND NOT (file_path IS NOT NULL AND {KEY_NOT_NULL})
"""

JSON_FIELD_TYPES = f"""
WITH found AS (
    SELECT prefix, file_id, updated_at, unnest(json_keys(doc)) AS member_name,
        unnest(json_type(doc, '$.*')) AS kind
    FROM (
        SELECT *, {parse_json_as("line_text", "OBJECT")} AS doc
        FROM landing_lines JOIN landing_files USING (file_id)
    )
)
SELECT prefix, member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS value_kind,
    member_name IN {INSIGHT_FIELDS} AS is_known,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM found GROUP BY ALL
"""

MERGE_CHANGES = f"""
WITH {LATEST_BATCH_CTE},
    stored AS (
        SELECT * FROM campaign_metrics
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY extraction_timestamp DESC) = 1
    ),
    compared AS (
        SELECT {KEY_COLUMNS}, unnest({_TEXT_FIELDS}) AS field_name, 'update' AS change_kind,
            unnest([{", ".join(f"stored.{name}" for name in _TEXT_FIELDS)}]) AS old_value,
            unnest([{", ".join(f"batch.{name}" for name in _TEXT_FIELDS)}]) AS new_value
        FROM batch JOIN stored USING ({KEY_COLUMNS})
    )
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT {KEY_COLUMNS}, '*', 'insert', NULL, NULL FROM batch ANTI JOIN stored USING ({KEY_COLUMNS})
"""

RESTATEMENTS = f"""
WITH {build_records_cte(*MEASURES)},
    deliveries AS (
        SELECT * REPLACE (
            {parse_amount("spend")} AS spend,
            {count("impressions")} AS impressions,
            {count("clicks")} AS clicks
        )
        FROM records QUALIFY line_no = max(line_no) OVER (PARTITION BY {KEY_COLUMNS}, file_id)
    )
SELECT {KEY_COLUMNS}, (row_number() OVER w)::INTEGER AS delivery_no, file_id, updated_at,
    spend - lag(spend) OVER w AS spend_change,
    impressions - lag(impressions) OVER w AS impressions_change,
    clicks - lag(clicks) OVER w AS clicks_change
FROM deliveries
WINDOW w AS (PARTITION BY {KEY_COLUMNS} ORDER BY updated_at, file_path DESC)
QUALIFY delivery_no > 1 AND (
    spend IS DISTINCT FROM lag(spend) OVER w
    OR impressions IS DISTINCT FROM lag(impressions) OVER w
    OR clicks IS DISTINCT FROM lag(clicks) OVER w
)
"""

_AS_OF = "TIMESTAMPTZ '2024-04-29 12:00:00+00'"
FRESHNESS = f"""
WITH {SOURCES_CTE}, {build_records_cte()}
SELECT bm_id, count(file_id) AS file_count, max(updated_at) AS last_file_at,
    max(updated_at) FILTER (file_id IN (SELECT file_id FROM records)) AS last_data_at,
    (epoch_us({_AS_OF}) - epoch_us(last_data_at)) // 60000000 AS age_minutes,
    CASE WHEN age_minutes IS NULL THEN 'never' WHEN age_minutes > 1440 THEN 'stale'
        ELSE 'fresh' END AS freshness
FROM sources LEFT JOIN (SELECT * FROM landing_files WHERE updated_at <= {_AS_OF}) USING (bm_id)
GROUP BY bm_id
"""
