"""Jobs that load, repair and profile the fact table."""

import logging
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.analytics.accounts import build_account_overview
from adloom.fields import INSIGHT_FIELDS
from adloom.ingest import records, sync
from adloom.ingest.entities import ENTITY_FIELDS, load_entities
from adloom.ingest.extraction import Extraction
from adloom.ingest.fact_table import FACT_TABLE, open_fact_table, read_facts
from adloom.ingest.ledger import get_finished_loads, load_pending_runs
from adloom.ingest.line_loads import load_lines
from adloom.ingest.repair import BY_START_MONTH, repair_fact_table
from adloom.operators.profile import profile_columns
from adloom.scratch import scratch_path
from adloom.sources.inputs import get_input_path, read_for_parsing, read_input
from adloom.sources.warehouse import Warehouse, identity_partitioning

_LOG = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Failure injected to test load recovery."""


def refresh_fact_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert the latest landing files into the fact table, preserving each row's first load time.

    Inserted rows get the timestamp of the latest landing file. Invalid lines are quarantined.
    """
    warehouse = Warehouse.open(spark, database)
    open_fact_table(warehouse, read_input(spark, data_dir, FACT_TABLE))
    landed_at = (
        read_input(spark, data_dir, "landing_files").agg(F.max("updated_at")).scalar()
    )
    _load_latest_files(warehouse, data_dir, landed_at)
    return read_facts(warehouse)


def report_on_loaded_warehouse(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    loaded_at: datetime = datetime(2024, 5, 2, tzinfo=UTC),
) -> DataFrame:
    """Populate a warehouse and report account totals before and after loading the latest files."""
    warehouse = Warehouse.open(spark, database)
    open_fact_table(warehouse, read_input(spark, data_dir, FACT_TABLE))
    for entity in ENTITY_FIELDS:
        load_entities(
            warehouse, entity, read_input(spark, data_dir, f"{entity}_payloads")
        )
    reports_table = warehouse.table("account_reports", identity_partitioning("stage"))

    def write_report(stage: str) -> None:
        reports_table.overwrite_partitions(
            build_account_overview(warehouse).withColumn("stage", F.lit(stage))
        )

    write_report("before")
    _load_latest_files(warehouse, data_dir, loaded_at)
    write_report("after")
    return reports_table.read().selectExpr("stage", "* EXCEPT (stage)")


def _load_latest_files(
    warehouse: Warehouse, data_dir: str, loaded_at: datetime | Column
) -> None:
    files = records.get_latest_files(
        read_input(warehouse.spark, data_dir, "landing_files")
    )
    lines = records.join_file_metadata(
        read_for_parsing(warehouse.spark, data_dir, "landing_lines"), files
    )
    _LOG.info(
        "Loaded %s: %s", warehouse.database, load_lines(warehouse, lines, loaded_at)
    )


def rebuild_from_traffic(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Rebuild the fact table from the traffic log alone: write, scan and load each run's files."""
    warehouse = Warehouse.open(spark, database)
    path = path or scratch_path(spark, "landing")
    audit = sync.rebuild(
        warehouse, Extraction.from_log(spark, data_dir), path, datetime.now(UTC)
    )
    _LOG.info("Loaded %s: %s", path, audit)
    return read_facts(warehouse).select(*INSIGHT_FIELDS)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    stop_in_load: int = 3,
) -> DataFrame:
    """Test recovery: load runs in order, inject a failure, resume, and return the ledger.

    The failure occurs at the worst point: after the merge but before the ledger records it.
    It is injected in load number `stop_in_load`, or the last if there are fewer; 0 disables it.
    """
    warehouse = Warehouse.open(spark, database)
    fact_table = open_fact_table(warehouse, read_input(spark, data_dir, FACT_TABLE))
    ledger = warehouse.table("load_ledger")
    runs = read_input(spark, data_dir, "sync_runs")
    files = read_input(spark, data_dir, "landing_files")
    lines = read_input(spark, data_dir, "landing_lines")
    runs_with_files = runs.join(files.select("run_id").distinct(), "run_id").orderBy(
        "started_at", "run_id"
    )
    run_ids_to_fail = [run.run_id for run in runs_with_files.head(stop_in_load)[-1:]]

    def inject_failure(run_id: int) -> None:
        if run_id in run_ids_to_fail:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        load_pending_runs(
            fact_table, ledger, runs, files, lines, after_merge=inject_failure
        )
    load_pending_runs(fact_table, ledger, runs, files, lines)
    return get_finished_loads(ledger).drop("rows_before")


def repair_and_repartition_fact(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Repartition the fact table by month, drop null and duplicate keys, and reconcile counts."""
    warehouse = Warehouse.open(spark, database)
    return repair_fact_table(
        read_input(spark, data_dir, FACT_TABLE),
        warehouse.table("repaired_metrics", BY_START_MONTH),
        warehouse.table("repair_rejects"),
    )


def fact_table_profile(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Profile the fact table's column types, nulls and cardinalities, and log its description."""
    warehouse = Warehouse.open(spark, database)
    table = warehouse.table(FACT_TABLE)
    if database is None:
        table.attach(get_input_path(data_dir, FACT_TABLE))
    _LOG.info("%s: %s", table.name, table.description() or "no description")
    return profile_columns(read_facts(warehouse))
