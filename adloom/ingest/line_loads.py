"""Load landed lines into the fact table, merging valid records and quarantining invalid lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.fields import FACT_KEY, INSIGHT_FIELDS
from adloom.functions.times import day_of
from adloom.ingest.fact_table import (
    LoadAudit,
    LoadPlan,
    count_rows,
    merge_batch,
    open_fact_table,
)
from adloom.ingest.records import (
    SOURCE_AGE,
    has_key,
    parse_lines,
    reject_reason,
    recency_sort_key,
    to_fact_rows,
)
from adloom.operators.picking import first_per_key
from adloom.scratch import staged
from adloom.sources.loads import append_new
from adloom.sources.warehouse import Partitioning, Warehouse

REJECTED_LINES = "rejected_lines"
_BY_LANDING_DAY = Partitioning("landed_on", "updated_at", day_of)


def merge_lines(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime | Column
) -> LoadPlan:
    """Upsert the latest record per key, unless the table has a newer one. Lines are parsed once.

    `lines` must include the source file's `file_path` and `updated_at`. New rows use `loaded_at` as
    their load time. Non-blank lines that are not valid records are deduplicated per file and
    appended to the `rejected_lines` table.
    """
    reject_details = F.struct(
        "file_path", "updated_at", reject_reason().alias("reason"), "line_text"
    )
    parsed = parse_lines(lines, [*INSIGHT_FIELDS, "data_status"]).withColumns(
        {"reject": F.when(~has_key(), reject_details), SOURCE_AGE: recency_sort_key()}
    )
    deduplicated = first_per_key(
        parsed, [*FACT_KEY, "reject"], [SOURCE_AGE], [*INSIGHT_FIELDS, SOURCE_AGE]
    )
    with staged(deduplicated) as staging:
        rejects = staging.rows.filter(~has_key()).select("reject.*")
        append_new(warehouse.table(REJECTED_LINES, _BY_LANDING_DAY), rejects)
        batch = to_fact_rows(staging.rows.filter(has_key()), loaded_at)
        return merge_batch(open_fact_table(warehouse), batch)


def load_lines(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime | Column
) -> LoadAudit:
    """Run `merge_lines` and return an audit with the table's row counts before and after."""
    rows_before = count_rows(open_fact_table(warehouse))
    return merge_lines(warehouse, lines, loaded_at).audit(rows_before)
