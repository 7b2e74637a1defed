"""DuckDB SQL for the expected results of the correction load jobs."""

from adloom.fields import FACT_KEY, INSIGHT_FIELDS, MEASURES
from adloom.plans.shared_sql import (
    KEY_NOT_NULL,
    KEY_COLUMNS,
    parse_amount,
    parse_timestamp,
    to_utc,
)

_TYPED_CTE = f"""
    typed AS (
        SELECT * REPLACE (
            nullif(campaign_id, 'nan') AS campaign_id,
            nullif(campaign_name, 'nan') AS campaign_name,
            nullif(account_id, 'nan') AS account_id,
            nullif(spend, 'nan') AS spend,
            nullif(impressions, 'nan') AS impressions,
            nullif(clicks, 'nan') AS clicks,
            {parse_timestamp("date_start")} AS date_start,
            {parse_timestamp("date_stop")} AS date_stop
        )
        FROM metric_patches
    )"""


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN {parse_amount(expr)} = floor({parse_amount(expr)}) THEN ({parse_amount(expr)})::BIGINT END"


PATCH_LOG = f"""
SELECT * REPLACE (
    to_json(actions)::VARCHAR AS actions, date_trunc('second', {to_utc("received_at")}) AS received_at
)
FROM metric_patches
"""

TYPED_PATCHES = f"""
WITH {_TYPED_CTE}
SELECT patch_id, campaign_id, campaign_name, date_start, date_stop,
    ({parse_amount("spend")})::DECIMAL(38, 9) AS spend,
    {_parse_integer("impressions")} AS impressions, {_parse_integer("clicks")} AS clicks, NULL::BIGINT AS reach,
    if(isnan(frequency), NULL, frequency) AS frequency, to_json(actions)::VARCHAR AS actions
FROM typed
"""

PATCHES_BY_MONTH = f"""
WITH {_TYPED_CTE}
SELECT campaign_id, {to_utc("date_start")} AS date_start, {to_utc("date_stop")} AS date_stop,
    first(
        campaign_name
        ORDER BY date_trunc('month', {to_utc("received_at")}), received_at DESC, patch_id DESC
    ) AS campaign_name,
    last(account_id ORDER BY received_at, patch_id) AS account_id,
    last(spend ORDER BY received_at, patch_id) AS spend,
    last(impressions ORDER BY received_at, patch_id) AS impressions,
    last(clicks ORDER BY received_at, patch_id) AS clicks,
    NULL::TIMESTAMP AS created_time,
    date_trunc('month', {to_utc("date_start")})::DATE AS start_month
FROM typed WHERE {KEY_NOT_NULL} GROUP BY {KEY_COLUMNS}
"""


def _corrected_column_sql(name: str) -> str:
    if name in (*MEASURES, "account_id", "campaign_name", "frequency", "actions"):
        return f"if(p.patch_id IS NULL, t.{name}, p.{name}) AS {name}"
    return name if name in FACT_KEY else f"t.{name}"


CORRECTED_METRICS = f"""
WITH {_TYPED_CTE},
    last_patches AS (
        SELECT * REPLACE (
            if(isnan(frequency), NULL, replace(frequency::VARCHAR, 'inf', 'Infinity')) AS frequency,
            to_json(actions)::VARCHAR AS actions
        )
        FROM typed WHERE {KEY_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at DESC, patch_id DESC) = 1
    )
SELECT {", ".join(map(_corrected_column_sql, INSIGHT_FIELDS))},
    coalesce(extraction_timestamp, received_at) AS extraction_timestamp
FROM campaign_metrics t FULL JOIN last_patches p USING ({KEY_COLUMNS})
"""
