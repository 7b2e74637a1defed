"""DuckDB SQL expressions and CTEs shared by the `_sql` modules."""

from collections.abc import Iterable

from adloom.fields import FACT_KEY, INSIGHT_FIELDS, TIME_FIELDS

KEY_COLUMNS = ", ".join(FACT_KEY)
KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FACT_KEY)
ALL_FIELDS = ", ".join(INSIGHT_FIELDS)
LATEST_FIRST_ORDER = "updated_at DESC, file_path, line_no DESC"

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
ISO_LOCAL_PATTERN = rf"{DATE_PATTERN}([T ]{TIME_PATTERN}(\.\d{{1,6}})?)?"
ISO_OFFSET_PATTERN = (
    rf"{DATE_PATTERN}[T ]{TIME_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:?\d\d)"
)


def matches_pattern(expr: str, pattern: str) -> str:
    """Return SQL that checks if `expr` fully matches `pattern`, ignoring surrounding spaces."""
    return f"regexp_full_match({expr}, ' *{pattern} *')"


def parse_amount(expr: str) -> str:
    """Return SQL that parses `expr` as a decimal amount, or null if invalid."""
    pattern = r"-?\d{1,12}(\.\d{1,6})?"
    return f"CASE WHEN {matches_pattern(expr, pattern)} THEN try_cast({expr} AS DECIMAL(28, 6)) END"


def count(expr: str) -> str:
    """Return SQL that parses `expr` as a non-negative integer, or null if invalid."""
    return f"CASE WHEN {matches_pattern(expr, '[0-9]{1,12}')} THEN try_cast({expr} AS BIGINT) END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return f"""CASE
        WHEN {matches_pattern(expr, ISO_LOCAL_PATTERN)} THEN timezone('UTC', try_cast(trim({expr}) AS TIMESTAMP))
        WHEN {matches_pattern(expr, ISO_OFFSET_PATTERN)} THEN try_cast(trim({expr}) AS TIMESTAMPTZ) END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a `TIMESTAMPTZ` to a naive UTC timestamp."""
    return f"timezone('UTC', {timestamp})"


def safe_divide(dividend: str, divisor: str, scale: int = 1) -> str:
    """Return SQL for `scale * dividend / divisor`, or null unless the divisor is positive."""
    return f"CASE WHEN {divisor} > 0 THEN {scale} * ({dividend})::DOUBLE / ({divisor})::DOUBLE END"


def parse_json_as(expr: str, json_type: str) -> str:
    """Return SQL that parses `expr` as JSON if it is of `json_type` (`OBJECT` or `ARRAY`)."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = '{json_type}' THEN ({expr})::JSON END"


def json_array_elements(json_expr: str) -> str:
    """Return SQL that converts a JSON array to a list; other values yield an empty list."""
    return f"coalesce(json_extract({parse_json_as(json_expr, 'ARRAY')}, '$[*]'), [])"


def select_json_fields(json_expr: str, field_names: Iterable[str]) -> str:
    """Build a select list that extracts a JSON object's fields as strings."""
    return ", ".join(
        f"""({json_expr} ->> '$.{name}') AS "{name}" """ for name in field_names
    )


def select_typed_json_fields(json_expr: str, field_names: Iterable[str]) -> str:
    """Build a select list like `select_json_fields`, parsing the time fields as timestamps."""
    return ", ".join(
        (
            parse_timestamp(f"({json_expr} ->> '$.{name}')") + f" AS {name}"
            if name in TIME_FIELDS
            else select_json_fields(json_expr, [name])
        )
        for name in field_names
    )


def build_records_cte(*fields: str) -> str:
    """Build the `records` CTE from listed landing files, with file metadata, key and `fields`."""
    field_names = dict.fromkeys([*FACT_KEY, *fields])
    return f"""
    listed_lines AS (
        SELECT *, {parse_json_as("line_text", "OBJECT")} AS doc
        FROM landing_lines JOIN landing_files USING (file_id)
    ),
    parsed_lines AS (
        SELECT * EXCLUDE (doc), {select_typed_json_fields("doc", field_names)} FROM listed_lines
    ),
    records AS (SELECT * EXCLUDE (line_text) FROM parsed_lines WHERE {KEY_NOT_NULL})"""


def build_versions_cte(table: str, *fields: str) -> str:
    """Build a payload table's `versions` and `current_versions` CTEs, with `id` and `fields`."""
    return f"""
    versions AS (
        SELECT *, {select_json_fields("doc", dict.fromkeys(["id", *fields]))}
        FROM (SELECT *, {parse_json_as("payload", "OBJECT")} AS doc FROM {table})
        WHERE (doc ->> '$.id') IS NOT NULL
    ),
    current_versions AS (
        SELECT * FROM versions
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC) = 1
    )"""


SOURCES_CTE = """
    sources AS (
        SELECT bm_id, arg_max(token_ref, row_no) AS token_ref
        FROM roster_rows WHERE row_no <> 1 AND bm_id <> '' GROUP BY bm_id
    )"""

LATEST_BATCH_CTE = f"""{build_records_cte(*INSIGHT_FIELDS)},
    batch AS (
        SELECT {ALL_FIELDS} FROM records
        WHERE file_id IN (
            SELECT first(file_id ORDER BY updated_at DESC, file_path)
            FROM landing_files GROUP BY prefix, bm_id
        )
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {LATEST_FIRST_ORDER}) = 1
    )"""

SNAPSHOTS_CTE = f"""
    snapshots AS (
        SELECT * REPLACE (
                {parse_amount("spend")} AS spend,
                {count("impressions")} AS impressions,
                {count("clicks")} AS clicks
            ),
            {to_utc("date_stop")}::DATE AS snapshot_day
        FROM campaign_metrics WHERE {KEY_NOT_NULL}
        QUALIFY row_number() OVER (
            PARTITION BY campaign_id, snapshot_day
            ORDER BY extraction_timestamp DESC, date_stop DESC, date_start DESC
        ) = 1
    )"""

LATEST_SNAPSHOTS_CTE = f"""{SNAPSHOTS_CTE},
    latest AS (
        SELECT * FROM snapshots
        QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY campaign_id)
    )"""

INCREMENTS_CTE = f"""{SNAPSHOTS_CTE},
    increments AS (
        SELECT campaign_id, snapshot_day, account_id, account_currency, objective,
            (snapshot_day - lag(snapshot_day) OVER days)::INTEGER AS days_covered,
            spend - lag(spend, 1, 0) OVER days AS spend,
            impressions - lag(impressions, 1, 0) OVER days AS impressions,
            clicks - lag(clicks, 1, 0) OVER days AS clicks
        FROM snapshots WINDOW days AS (PARTITION BY campaign_id ORDER BY snapshot_day)
    )"""

TOTAL_AGGREGATES = """
    coalesce(sum(spend), 0) AS spend,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks"""
