"""Load runs sequentially, tracking progress so that a job can resume after any interruption.

Each load writes two ledger rows. The `started` row records the counts before the fact table
changes, because they cannot be recomputed afterwards. The `finished` row is written once the merge
is complete and validated. A restart skips finished loads and retries a started load using its
recorded counts.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adloom.fields import FACT_KEY, INSIGHT_FIELDS
from adloom.ingest.fact_table import (
    FACT_FILE_OPTIONS,
    LoadAudit,
    LoadPlan,
    apply_load,
    count_rows,
    plan_load,
    archive_aged_rows,
)
from adloom.ingest.records import (
    has_key,
    parse_lines,
    record_recency_order,
    to_fact_rows,
)
from adloom.operators.joins import lookup_join, split_by_bloom_filter
from adloom.operators.picking import first_per_key
from adloom.scratch import staged
from adloom.sources.inputs import repartition_if_skewed
from adloom.sources.warehouse import Table

_NUMERIC_COLUMNS = ("run_id", "file_count", "rejected_lines", *LoadAudit._fields)
_LEDGER_SCHEMA = StructType(
    [StructField(name, LongType()) for name in _NUMERIC_COLUMNS]
).add("state", "string")


def get_finished_loads(ledger: Table) -> DataFrame:
    """Return one row per finished load."""
    return ledger.read().filter("state = 'finished'").drop("state")


def load_pending_runs(
    fact: Table,
    ledger: Table,
    runs: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    after_merge: Callable[[int], None] = lambda run_id: None,
) -> None:
    """Load each run that has landed files and is not marked finished in `ledger`, oldest first.

    `after_merge` is called with the run id between the merge and the `finished` ledger entry, for
    work that must complete before the load counts as finished. If it raises, the job aborts.
    """
    ledger.create(_LEDGER_SCHEMA)
    pending = _get_pending_loads(ledger, runs, files)
    if not pending:
        return
    row_count = None
    for loads in _iter_exponential_batches(pending):
        pending_files = files.filter(
            F.col("run_id").isin([load.run_id for load in loads])
        )
        observation = Observation()
        rejects = F.collect_list(F.when(~has_key(), F.struct("run_id", "line_count")))
        deduplicated = _deduplicate_per_run(pending_files, lines).observe(
            observation, rejects.alias("rejects")
        )
        with staged(deduplicated, "run_id", options=FACT_FILE_OPTIONS) as staging:
            rejected_counts = dict(observation.get["rejects"])
            for load in loads:
                records = staging.rows.filter(
                    (F.col("run_id") == load.run_id) & has_key()
                )
                batch = to_fact_rows(
                    records, F.timestamp_micros(F.lit(load.started_micros))
                )
                plan = plan_load(fact, batch)
                run_stats = (
                    load.run_id,
                    load.file_count,
                    rejected_counts.get(load.run_id, 0),
                )
                audit = plan.audit(
                    _get_initial_row_count(fact, load, plan)
                    if row_count is None
                    else row_count
                )
                if load.audit:
                    audit = _build_resumed_audit(LoadAudit(*load.audit), audit)
                else:
                    _append_ledger_entry(ledger, *run_stats, *audit, "started")
                apply_load(fact, batch, plan)
                after_merge(load.run_id)
                _append_ledger_entry(ledger, *run_stats, *audit, "finished")
                row_count = audit.rows_after
    archive_aged_rows(fact, plan.matched_rows)


def _iter_exponential_batches(loads: list[Row]) -> Iterator[list[Row]]:
    """Yield loads in batches of 1, 2, 4 and so on, each to be staged in a single pass.

    A large backlog then needs few scans of the lines, and an interruption discards no more parsed
    runs than were already loaded, plus the run in progress.
    """
    for batch_index in range(len(loads).bit_length()):
        yield loads[2**batch_index - 1 : 2 ** (batch_index + 1) - 1]


def _get_initial_row_count(fact: Table, load: Row, plan: LoadPlan) -> int:
    """Return the table's row count before the first pending load.

    A resumed load with an unchanged staged row count reuses the value recorded in the ledger.
    """
    if load.audit and load.audit.staged_rows == plan.staged_rows:
        return load.audit.rows_before
    return count_rows(fact)


def _build_resumed_audit(original: LoadAudit, current: LoadAudit) -> LoadAudit:
    """Return the counts for a resumed load, including any keys added by late-arriving files."""
    if current.staged_rows == original.staged_rows:
        return original
    inserted = current.rows_after - original.rows_before
    matched = current.staged_rows - inserted
    return LoadAudit(
        original.rows_before, current.staged_rows, inserted, matched, current.rows_after
    )


def _get_pending_loads(ledger: Table, runs: DataFrame, files: DataFrame) -> list[Row]:
    """Collect one small row per unfinished load, oldest first, with its `audit` if it has started."""
    started = (
        ledger.read()
        .filter("state = 'started'")
        .select("run_id", F.struct(*LoadAudit._fields).alias("audit"))
    )
    loads = (
        runs.select("run_id", F.unix_micros("started_at").alias("started_micros"))
        .join(files.groupBy("run_id").agg(F.count("*").alias("file_count")), "run_id")
        .join(get_finished_loads(ledger), "run_id", "left_anti")
        .join(started, "run_id", "left")
    )
    return sorted(loads.collect(), key=lambda load: (load.started_micros, load.run_id))


def _deduplicate_per_run(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest record and the line count per run and key, in one pass over all runs.

    Each run's invalid lines are grouped into a single row with a null key.
    """
    file_metadata = files.select("file_id", "run_id", "file_path", "updated_at")
    candidates, _ = split_by_bloom_filter(lines, file_metadata, ["file_id"])
    parsed = parse_lines(
        lookup_join(repartition_if_skewed(candidates), file_metadata, ["file_id"]),
        INSIGHT_FIELDS,
    )
    keyed = parsed.withColumns(
        {name: F.when(has_key(), F.col(name)) for name in FACT_KEY}
    )
    return first_per_key(
        keyed,
        ["run_id", *FACT_KEY],
        record_recency_order(),
        INSIGHT_FIELDS,
        line_count=F.count("*"),
    )


def _append_ledger_entry(ledger: Table, *values: int | str) -> None:
    entry = ledger.spark.range(1, numPartitions=1).select(*map(F.lit, values))
    ledger.append(entry.toDF(*_LEDGER_SCHEMA.names))
