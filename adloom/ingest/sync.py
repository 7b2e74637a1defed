"""Run a scheduled refresh end to end: extract, land, and load the latest deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.ingest.deliveries import load_latest_deliveries
from adloom.ingest.extraction import (
    Extraction,
    filter_enabled_runs,
    create_single_run_df,
)
from adloom.ingest.fact_table import LoadAudit
from adloom.ingest.line_loads import load_lines
from adloom.ingest.live import extract_live
from adloom.operators.joins import lookup_join
from adloom.scratch import scratch_scope
from adloom.sources import landing
from adloom.sources.api import ApiClient
from adloom.sources.warehouse import Warehouse, identity_partitioning

_BY_RUN = identity_partitioning("run_id")


def sync(
    warehouse: Warehouse,
    client: ApiClient,
    sources: DataFrame,
    prefixes: Sequence[str],
    run_id: int,
    started_at: datetime,
    conf: str | None = None,
) -> LoadAudit:
    """Extract into the first of `prefixes`, then load the latest deliveries from all of them.

    The traffic log and empty-source markers are partitioned by run in `warehouse`, so a rerun
    overwrites its partitions instead of appending to them. The run's JSON config, `conf`, can
    disable extraction; see `filter_enabled_runs`.
    """
    if not filter_enabled_runs(
        create_single_run_df(warehouse.spark, run_id, started_at, conf)
    ).isEmpty():
        with scratch_scope():
            traffic, extraction, insights = extract_live(
                client, sources, run_id, started_at
            )
            responses = traffic.responses.withColumn(
                "run_id", F.lit(run_id).cast("bigint")
            )
            warehouse.table("api_requests", _BY_RUN).overwrite_partitions(
                traffic.requests
            )
            warehouse.table("api_responses", _BY_RUN).overwrite_partitions(responses)
            _land_insights(warehouse, extraction, insights, prefixes[0])
    return load_latest_deliveries(warehouse, prefixes, started_at)


def rebuild(
    warehouse: Warehouse, extraction: Extraction, prefix: str, loaded_at: datetime
) -> LoadAudit:
    """Replay all runs in a traffic log, landing and loading them without calling the API."""
    _land_insights(warehouse, extraction, extraction.insights(), prefix)
    lines = landing.read_lines(warehouse.spark, [prefix])
    lines = lines.withColumn("run_id", landing.extract_run_id_from_path())
    # All files were just written, so use the run start time for recency. Within a run, break ties
    # on a hash of the line text, which is deterministic, unlike the line's position in the files.
    recency_overrides = {
        "updated_at": F.col("started_at"),
        "file_path": F.substring_index("file_path", "/part-", 1),
        "line_no": F.xxhash64("line_text"),
    }
    backdated_lines = lookup_join(lines, extraction.runs, ["run_id"]).withColumns(
        recency_overrides
    )
    return load_lines(warehouse, backdated_lines, loaded_at)


def _land_insights(
    warehouse: Warehouse, extraction: Extraction, insights: DataFrame, prefix: str
) -> None:
    """Land `insights` under `prefix`, and record which sources in `extraction` were empty."""
    landing.land_insights(insights, prefix)
    warehouse.table("source_status", _BY_RUN).overwrite_partitions(
        extraction.empty_markers()
    )
