"""DuckDB SQL for the expected results of the account and campaign jobs."""

from adloom.fields import ACCOUNT_FIELDS, CAMPAIGN_FIELDS
from adloom.plans.shared_sql import build_versions_cte


def _build_dimension_query(table: str, fields: tuple[str, ...]) -> str:
    return f"""
    WITH {build_versions_cte(table, *fields)}
    SELECT {", ".join(f'"{name}"' for name in fields)}, bm_id, fetched_at,
        coalesce(array_to_string(
            list_sort([found FOR found IN json_keys(doc) IF found NOT IN {fields}]), ','
        ), '') AS extra_keys
    FROM current_versions
    """


CAMPAIGN_DIMENSION = _build_dimension_query("campaign_payloads", CAMPAIGN_FIELDS)
ACCOUNT_DIMENSION = _build_dimension_query("account_payloads", ACCOUNT_FIELDS)

_SETTING_COLUMNS = "name, status, daily_budget, lifetime_budget"
SETTING_HISTORY = f"""
WITH {build_versions_cte("campaign_payloads", *_SETTING_COLUMNS.split(", "))},
    changes AS (
        SELECT *, [{_SETTING_COLUMNS}] IS DISTINCT FROM
            lag([{_SETTING_COLUMNS}]) OVER (PARTITION BY id ORDER BY fetched_at, payload_id) AS changed
        FROM versions
    ),
    numbered AS (
        SELECT *, (
            count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY fetched_at, payload_id)
        )::INTEGER AS period_no
        FROM changes
    )
SELECT id AS campaign_id, period_no, {_SETTING_COLUMNS}, count(*) AS fetches,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to
FROM numbered GROUP BY id, period_no, {_SETTING_COLUMNS}
"""

COPY_LINEAGE = f"""
WITH RECURSIVE {build_versions_cte("campaign_payloads", "source_campaign_id")},
    parents AS (
        SELECT child.id AS campaign_id, parent.id AS parent_id
        FROM current_versions child
        LEFT JOIN current_versions parent ON parent.id = child.source_campaign_id
    ),
    descent AS (
        SELECT campaign_id, campaign_id AS root_id, 0 AS copy_depth
        FROM parents WHERE parent_id IS NULL
        UNION ALL
        SELECT parents.campaign_id, root_id, copy_depth + 1
        FROM descent JOIN parents ON parent_id = descent.campaign_id
    )
SELECT campaign_id, parent_id, root_id, copy_depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM parents LEFT JOIN descent USING (campaign_id)
"""

MANAGER_GROUPS = f"""
WITH RECURSIVE {build_versions_cte("account_payloads")},
    links AS (SELECT DISTINCT bm_id, id FROM versions WHERE bm_id IS NOT NULL),
    reach AS (
        SELECT bm_id, min(bm_id) OVER (PARTITION BY id) AS origin FROM links
        UNION
        SELECT other.bm_id, origin
        FROM reach JOIN links USING (bm_id) JOIN links other USING (id)
        WHERE origin < other.bm_id
    ),
    grouped AS (SELECT bm_id, min(origin) AS group_id FROM reach GROUP BY bm_id)
SELECT DISTINCT bm_id, group_id,
    count(DISTINCT bm_id) OVER (PARTITION BY group_id) AS group_managers,
    count(DISTINCT id) OVER (PARTITION BY group_id) AS group_accounts,
    count(*) OVER (PARTITION BY bm_id) AS own_accounts
FROM links JOIN grouped USING (bm_id)
"""
