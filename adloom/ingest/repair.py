"""Remove the null and duplicate keys that unvalidated loads leave in a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.fields import FACT_KEY, FIRST_LOADED
from adloom.functions.times import month_of
from adloom.ingest.fact_table import AuditError
from adloom.ingest.records import has_key
from adloom.operators.joins import lookup_join
from adloom.operators.merge import require_unique_keys
from adloom.scratch import materialise, staged
from adloom.sources.warehouse import Partitioning, Table

BY_START_MONTH = Partitioning("start_month", "date_start", month_of)


def repair_fact_table(
    metrics: DataFrame, target_table: Table, rejects_table: Table
) -> DataFrame:
    """Write `metrics` without null or duplicate keys, and reconcile row counts by start month.

    For a duplicate key, keep the most recently loaded row with the key's earliest load time.
    Removed rows are written to `rejects_table` with a `reason`.
    """
    loaded_at = F.col(FIRST_LOADED)
    # Join against duplicate keys only, so the wide rows rarely need a shuffle.
    duplicate_keys = (
        metrics.filter(has_key())
        .groupBy(*FACT_KEY)
        .agg(F.min(loaded_at).alias("first_load"), F.max(loaded_at).alias("last_load"))
        .filter("first_load < last_load")
    )
    with staged(duplicate_keys) as staging:
        flagged_df = lookup_join(metrics, staging.rows, FACT_KEY, "left").withColumn(
            "reason",
            F.when(~has_key(), "null_key").when(
                loaded_at < F.col("last_load"), "surplus"
            ),
        )
        valid_df = flagged_df.filter("reason IS NULL").withColumn(
            FIRST_LOADED, F.coalesce("first_load", loaded_at)
        )
        repaired_df = target_table.replace(
            valid_df.drop("first_load", "last_load", "reason")
        )
        rejected_df = flagged_df.filter("reason IS NOT NULL").drop(
            "first_load", "last_load"
        )
        rejected_df = rejects_table.replace(rejected_df)
    require_unique_keys(repaired_df, FACT_KEY)
    report = materialise(_build_repair_report(metrics, rejected_df, repaired_df))
    mismatch = report.filter(
        "rows_before <> null_key_rows + surplus_rows + rows_after"
    ).first()
    if mismatch:
        raise AuditError(f"The repair lost or doubled rows: {mismatch.asDict()}.")
    return report


def _build_repair_report(
    source_df: DataFrame, rejected_df: DataFrame, repaired_df: DataFrame
) -> DataFrame:
    def tag_rows(df: DataFrame, status_expr: str) -> DataFrame:
        return df.selectExpr("date_start", FIRST_LOADED, f"{status_expr} AS fate")

    tagged_df = (
        tag_rows(source_df, "'before'")
        .union(tag_rows(rejected_df, "reason"))
        .union(tag_rows(repaired_df, "'after'"))
    )
    status = F.col("fate")
    return (
        BY_START_MONTH.add_to(tagged_df)
        .groupBy(BY_START_MONTH.column)
        .agg(
            F.count_if(status == "before").alias("rows_before"),
            F.count_if(status == "null_key").alias("null_key_rows"),
            F.count_if(status == "surplus").alias("surplus_rows"),
            F.count_if(status == "after").alias("rows_after"),
            F.max(F.when(status == "after", F.col(FIRST_LOADED))).alias(
                "last_first_load"
            ),
        )
    )
