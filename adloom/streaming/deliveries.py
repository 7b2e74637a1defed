"""Streaming jobs over landed lines. All state is stored in the tables they maintain."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adloom.analytics.accounts import ACCOUNT
from adloom.fields import MEASURES
from adloom.functions.numbers import (
    positive_or_null,
    sum_measures,
    read_amount,
    parse_measure,
)
from adloom.ingest.entities import get_current_versions
from adloom.ingest.fact_table import open_fact_table
from adloom.ingest.line_loads import merge_lines
from adloom.ingest.records import parse_records, recency_sort_key, join_file_metadata
from adloom.operators.joins import lookup_join
from adloom.scratch import staged
from adloom.sources.landing import number_lines
from adloom.sources.versioned import VERSION_COLUMN, VersionedTable
from adloom.sources.warehouse import Warehouse


def refresh_fact(
    lines: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[int], datetime] = lambda batch_id: datetime.now(UTC),
) -> DataStreamWriter:
    """Merge each micro-batch into the fact table and write invalid lines to `rejected_lines`.

    Files may arrive out of order; the latest record per key is kept. A key's first load time is
    the value of `clock` for the first batch that contained it. `lines` may come directly from
    `landing.stream_lines`.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        merge_lines(warehouse, numbered_df, clock(batch_id))

    open_fact_table(warehouse)
    return lines.writeStream.foreachBatch(merge_batch)


def get_account_totals_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table written by `maintain_account_totals`.

    An account whose campaigns have all moved to other accounts has a campaign count of 0.
    """
    return VersionedTable(warehouse, "account_totals", ACCOUNT)


def maintain_account_totals(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain lifetime totals per account, counting each campaign's current record once.

    Current records are stored in the narrow `campaign_totals` table. Each batch re-aggregates only
    the current and previous accounts of the campaigns that changed.
    """
    totals = get_account_totals_table(warehouse)
    campaigns = VersionedTable(
        warehouse, "campaign_totals", ["campaign_id"], least_wins=True
    )

    def parse_campaign_totals(batch_df: DataFrame) -> DataFrame:
        version_key = F.struct(
            (-F.unix_micros("date_stop")).alias("stop"), recency_sort_key()
        )
        return join_file_metadata(
            parse_records(batch_df, [*ACCOUNT, *MEASURES]), files
        ).select(
            "campaign_id",
            *ACCOUNT,
            *(parse_measure(name).alias(name) for name in MEASURES),
            "date_stop",
            version_key.alias(VERSION_COLUMN),
        )

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy(*ACCOUNT).agg(
            F.count("campaign_id").alias("campaigns"),
            *sum_measures(),
            F.max("date_stop").alias("latest_stop"),
            F.current_timestamp().alias(VERSION_COLUMN),
        )

    def update_totals(batch_df: DataFrame, _: int) -> None:
        with staged(
            campaigns.changes(parse_campaign_totals(batch_df), *ACCOUNT)
        ) as staging:
            changed_df = staging.rows.drop("stored")
            previous_accounts = (
                staging.rows.filter("stored IS NOT NULL")
                .select("stored.*")
                .select(*ACCOUNT)
            )
            affected_accounts = (
                changed_df.select(*ACCOUNT).union(previous_accounts).distinct()
            )
            unchanged_df = lookup_join(
                campaigns.read(), affected_accounts, ACCOUNT, "left_semi"
            ).join(changed_df, "campaign_id", "left_anti")
            # Write totals first: until campaigns are written, a retry detects the same changes.
            totals.append(
                aggregate_by_account(
                    changed_df.unionByName(unchanged_df).unionByName(
                        previous_accounts, True
                    )
                )
            )
            campaigns.append(changed_df)

    template_df = parse_campaign_totals(lines)
    campaigns.create(template_df.schema)
    totals.create(aggregate_by_account(template_df).schema)
    return lines.writeStream.foreachBatch(update_totals)


def get_lifetime_budgets(campaign_payloads: DataFrame) -> DataFrame:
    """Return `(campaign_id, lifetime_budget)` for campaigns whose current budget is positive."""
    budget = positive_or_null(read_amount(F.col("lifetime_budget")))
    return (
        get_current_versions(campaign_payloads, ["lifetime_budget"])
        .select(F.col("id").alias("campaign_id"), budget.alias("lifetime_budget"))
        .filter("lifetime_budget IS NOT NULL")
    )


def get_budget_alerts_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table written by `maintain_budget_alerts`."""
    return VersionedTable(warehouse, "budget_alerts", ["campaign_id", "threshold_pct"])


def maintain_budget_alerts(
    lines: DataFrame,
    files: DataFrame,
    budgets: DataFrame,
    warehouse: Warehouse,
    thresholds_pct: Sequence[int] = (80, 100),
) -> DataStreamWriter:
    """Maintain one alert per campaign and threshold, from the earliest record that reached it."""
    alerts = get_budget_alerts_table(warehouse)

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        records = (
            lookup_join(parse_records(batch_df, ["spend"]), budgets, ["campaign_id"])
            .withColumn("spend", parse_measure("spend"))
            .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
            .filter("spend * 100 >= lifetime_budget * threshold_pct")
        )
        return join_file_metadata(records, files).select(
            *alerts.keys,
            "lifetime_budget",
            "spend",
            F.col("updated_at").alias("reached_at"),
            recency_sort_key().alias(VERSION_COLUMN),
        )

    alerts.create(build_alerts(lines).schema)
    return lines.writeStream.foreachBatch(
        lambda batch_df, _: alerts.put(build_alerts(batch_df))
    )
