"""Data quality jobs that detect missing and inconsistent data in the fact table."""

from pyspark.sql import DataFrame, SparkSession

from adloom.analytics import fact_checks
from adloom.plans.facts import read_metrics
from adloom.sources.inputs import read_input


def snapshot_gaps(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Find missing date ranges in each campaign's snapshot history, to plan backfills."""
    return fact_checks.find_snapshot_gaps(read_metrics(spark, data_dir, source))


def reported_ratio_check(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Find fact rows whose reported ratios differ from those recomputed from their totals."""
    return fact_checks.find_ratio_mismatches(read_metrics(spark, data_dir, source))


def account_spend_reconciliation(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Reconcile loaded campaign spend against each account's reported spend."""
    return fact_checks.reconcile_spend(
        read_metrics(spark, data_dir, source),
        read_input(spark, data_dir, "account_payloads"),
    )
