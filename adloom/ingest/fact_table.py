"""Partitioning and audited upserts for the fact table.

Every run redelivers the latest rows of every campaign, including campaigns that ended long ago.
If the table were partitioned by date, each run would touch all partitions and rewrite the full
history. It is partitioned by the `shelf` column instead. The `open` partition holds each campaign's
last `OPEN_DAYS` days plus recently loaded rows. Other rows are archived to *closed* partitions by
the week of their `date_stop`.

The open partition alone therefore determines which weekly partitions a batch could match, usually
none. The cost of reading, writing and auditing a merge scales with the number of campaigns, not
with the length of their history.

A row loaded from a landed line also stores that line's `recency_sort_key`, and an older line never
overwrites it. File loads are therefore idempotent and order-independent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.fields import FACT_KEY, FACT_SCHEMA, FIRST_LOADED
from adloom.functions.times import day_of
from adloom.ingest.records import SOURCE_AGE, has_key
from adloom.operators.joins import lookup_join, split_by_bloom_filter
from adloom.operators.merge import merge_rows
from adloom.scratch import staged
from adloom.sources.warehouse import Table, Warehouse, identity_partitioning

FACT_TABLE = "campaign_metrics"
PARTITION_COLUMN = "shelf"
OPEN_PARTITION = "open"
OPEN_DAYS = 3
# Duplicates of one key compress so well that a single file split can hold millions.
_HOT_KEY_ROWS = 10_000
# Metrics and action lists have high cardinality, so dictionary encoding doubles the write time for
# little gain. Zstandard compresses the values that do repeat.
FACT_FILE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}


class AuditError(RuntimeError):
    """Raised when row counts show that a job lost or duplicated rows."""


class LoadAudit(NamedTuple):
    """Row counts for a single load."""

    rows_before: int
    staged_rows: int
    inserted_rows: int
    matched_rows: int
    rows_after: int


class LoadPlan(NamedTuple):
    """The partitions a load will rewrite, their row count, and the batch's match statistics."""

    shelves: list[str]
    shelved_rows: int
    staged_rows: int
    matched_rows: int
    has_hot_key: bool

    def audit(self, rows_before: int) -> LoadAudit:
        """Return the expected counts for a table, or a subset of it, that held `rows_before` rows."""
        inserted = self.staged_rows - self.matched_rows
        return LoadAudit(
            rows_before,
            self.staged_rows,
            inserted,
            self.matched_rows,
            rows_before + inserted,
        )


def open_fact_table(warehouse: Warehouse, history: DataFrame | None = None) -> Table:
    """Return the fact table. If it does not exist, create it empty or seeded from `history`."""
    options = FACT_FILE_OPTIONS if warehouse.format == "parquet" else {}
    fact = warehouse.table(
        FACT_TABLE, identity_partitioning(PARTITION_COLUMN), **options
    )
    if fact.exists():
        fact.add_missing_columns(StructType().add(SOURCE_AGE, "string"))
    elif history is None:
        fact.create(
            FACT_SCHEMA.toNullable()
            .add(SOURCE_AGE, "string")
            .add(PARTITION_COLUMN, "string")
        )
    else:
        fact.replace(
            _assign_history_partitions(
                history.withColumn(SOURCE_AGE, F.lit(None).cast("string"))
            )
        )
    return fact


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table without the internal columns used only for loading."""
    return warehouse.table(FACT_TABLE).read().drop(PARTITION_COLUMN, SOURCE_AGE)


def plan_load(fact: Table, batch: DataFrame) -> LoadPlan:
    """Plan the merge of the staged `batch` using only the key columns."""
    open_stats = _match_open_partition(_read_open_partition(fact), batch)
    candidates = open_stats.reached_shelves
    closed_stats = (
        _match_closed_partitions(fact.read_partitions(candidates), batch)
        if candidates
        else []
    )
    partition_stats = [open_stats, *closed_stats]
    return LoadPlan(
        sorted([OPEN_PARTITION, *(stats.shelf for stats in closed_stats)]),
        sum(stats.rows for stats in partition_stats),
        open_stats.staged,
        sum(stats.matched for stats in partition_stats),
        any(stats.hottest > _HOT_KEY_ROWS for stats in partition_stats),
    )


def _match_open_partition(open_rows: DataFrame, batch: DataFrame) -> Row:
    """Count matches in the open partition and find candidate closed partitions in a single pass."""
    stored_count = F.col("stored")
    staged_count = F.col("staged")
    date_stop = F.col("date_stop")
    matched_count = F.when(has_key() & (stored_count > 0), staged_count).otherwise(0)
    weekly_stats = (
        open_rows.selectExpr(*FACT_KEY, "1 AS stored", "0 AS staged")
        .union(batch.selectExpr(*FACT_KEY, "0 AS stored", "1 AS staged"))
        .groupBy(*FACT_KEY)
        .agg(F.sum(stored_count).alias("stored"), F.sum(staged_count).alias("staged"))
        .groupBy("campaign_id", _partition_value(F.lit(True)).alias(PARTITION_COLUMN))
        .agg(
            # Count a stored row once per matching batch row, as the merge's join does.
            F.sum(stored_count * F.greatest(matched_count, F.lit(1))).alias("rows"),
            F.sum(staged_count).alias("staged"),
            F.sum(matched_count).alias("matched"),
            F.max(stored_count).alias("hottest"),
            day_of(F.max(F.when(has_key() & (stored_count > 0), date_stop))).alias(
                "last_stored"
            ),
            day_of(F.min(F.when(has_key() & (staged_count > 0), date_stop))).alias(
                "first_staged"
            ),
        )
    )
    # Each campaign now has one row per week, so the window partitions stay small.
    last_day = F.max("last_stored").over(Window.partitionBy("campaign_id"))
    flagged_stats = weekly_stats.withColumn(
        "aged", F.datediff(last_day, "first_staged") >= OPEN_DAYS
    )
    totals = flagged_stats.agg(
        *(F.sum(name).alias(name) for name in ("rows", "staged", "matched")),
        F.max("hottest").alias("hottest"),
        F.collect_set(F.when(F.col("aged"), F.col(PARTITION_COLUMN))).alias(
            "reached_shelves"
        ),
    )
    return totals.fillna(0).first()


def _match_closed_partitions(closed_rows: DataFrame, batch: DataFrame) -> list[Row]:
    """Return the counts for each closed partition that contains a key from `batch`."""
    return (
        closed_rows.groupBy(PARTITION_COLUMN, *FACT_KEY)
        .count()
        .join(batch.select(*FACT_KEY, F.lit(True).alias("hit")), list(FACT_KEY), "left")
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.sum("count").alias("rows"),
            F.max("count").alias("hottest"),
            F.count("hit").alias("matched"),
        )
        .filter(F.col("matched") > 0)
        .collect()
    )


def apply_load(fact: Table, batch: DataFrame, plan: LoadPlan) -> None:
    """Merge the staged `batch` and validate the row count of the rewritten partitions.

    Updated rows move to the open partition because the next run will update them again.
    """
    if not plan.staged_rows:
        return
    updates = batch.withColumn(PARTITION_COLUMN, F.lit(OPEN_PARTITION)).to(
        fact.schema()
    )

    def is_older(source_row: Column) -> Column:
        return source_row[SOURCE_AGE] > F.col(SOURCE_AGE)

    def merge(target: DataFrame) -> DataFrame:
        if plan.has_hot_key:
            target = target.repartition(
                int(fact.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        candidates, unmatched = split_by_bloom_filter(target, updates, FACT_KEY)
        # A batch is far smaller on disk than in memory, so Spark would underestimate a broadcast.
        # Allow one only for a hot key, whose rows a shuffle would send back to a single partition.
        source = updates if plan.has_hot_key else updates.hint("merge")
        merged = merge_rows(
            candidates, source, FACT_KEY, [FIRST_LOADED], is_older, plan.has_hot_key
        )
        return merged.union(unmatched)

    fact.rewrite(plan.shelves, merge, occupied=plan.shelved_rows > 0)
    actual_count = fact.read_partitions(plan.shelves).count()
    if actual_count != plan.audit(plan.shelved_rows).rows_after:
        raise AuditError(
            f"{fact.name} holds {actual_count} rows on the shelves of {plan}."
        )


def merge_batch(fact: Table, batch: DataFrame) -> LoadPlan:
    """Upsert staged fact rows with unique keys. Matched rows keep their first load time."""
    plan = plan_load(fact, batch)
    apply_load(fact, batch, plan)
    archive_aged_rows(fact, plan.matched_rows)
    return plan


def load_batch(fact: Table, batch: DataFrame) -> LoadAudit:
    """Stage and merge `batch`. The table's row count is read once, from the file footers."""
    rows_before = count_rows(fact)
    with staged(batch) as staging:
        return merge_batch(fact, staging.rows).audit(rows_before)


def count_rows(fact: Table) -> int:
    """Complete any interrupted rewrite, then return the table's row count."""
    fact.recover()
    return fact.read().count()


def archive_aged_rows(fact: Table, updated_count: int = 0) -> None:
    """Move aged rows to closed partitions once they make up most of the open partition.

    Rows updated by the last load would just move back, so `updated_count` is subtracted from the
    number of aged rows.
    """
    is_open = F.col(PARTITION_COLUMN) == OPEN_PARTITION
    open_rows = _read_open_partition(fact)
    reassigned = _assign_partitions(open_rows, open_rows)
    row_counts = dict(reassigned.groupBy(PARTITION_COLUMN).count().collect())
    if (
        0
        < 2 * row_counts.get(OPEN_PARTITION, 0)
        < sum(row_counts.values()) - updated_count
    ):
        fact.rewrite(
            list(row_counts),
            lambda target: target.filter(~is_open).unionByName(reassigned),
        )


def _read_open_partition(fact: Table) -> DataFrame:
    fact.recover()
    return fact.read_partitions([OPEN_PARTITION])


def _assign_partitions(rows: DataFrame, reference_rows: DataFrame) -> DataFrame:
    """Assign each row a partition based on its campaign's last day in `reference_rows`."""
    is_aged = F.datediff("last", day_of(F.col("date_stop"))) >= OPEN_DAYS
    with_last_day = lookup_join(
        rows, _get_last_day_per_campaign(reference_rows), ["campaign_id"], "left"
    )
    return with_last_day.withColumn(PARTITION_COLUMN, _partition_value(is_aged)).drop(
        "last"
    )


def _assign_history_partitions(history: DataFrame) -> DataFrame:
    """Compute `_assign_partitions(history, history)`, joining only the rows that may be open."""
    days = F.explode(F.sequence(F.date_sub("last", OPEN_DAYS - 1), "last"))
    open_days = _get_last_day_per_campaign(history).select(
        "campaign_id", days.alias("_day")
    )
    with_day = history.withColumn("_day", day_of(F.col("date_stop")))
    candidates, aged_rows = split_by_bloom_filter(
        with_day, open_days, open_days.columns
    )
    closed_rows = aged_rows.withColumn(PARTITION_COLUMN, _partition_value(F.lit(True)))
    return _assign_partitions(candidates, history).unionByName(closed_rows).drop("_day")


def _get_last_day_per_campaign(rows: DataFrame) -> DataFrame:
    last_day = day_of(F.max("date_stop")).alias("last")
    return rows.filter(has_key()).groupBy("campaign_id").agg(last_day)


def _partition_value(is_aged: Column) -> Column:
    week_start = F.trunc(day_of(F.col("date_stop")), "week").cast("string")
    return (
        F.when(~has_key(), "keyless")
        .when(is_aged, week_start)
        .otherwise(OPEN_PARTITION)
    )
