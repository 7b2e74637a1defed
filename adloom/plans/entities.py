"""Jobs that process ad account and campaign payloads."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.ingest import entities
from adloom.sources.inputs import read_input
from adloom.sources.warehouse import Warehouse


def _load_dimension(
    warehouse: Warehouse, entity: str, batches: Sequence[DataFrame]
) -> DataFrame:
    for batch in batches:
        entities.load_entities(warehouse, entity, batch)
    return entities.with_extra_keys(
        entities.get_dimension_table(warehouse, entity).read()
    ).select(*entities.ENTITY_FIELDS[entity], *entities.FETCH_COLUMNS, "extra_keys")


def campaign_dimension_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    split_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the current-state campaign dimension with a backfill, then an incremental batch."""
    payloads = read_input(spark, data_dir, "campaign_payloads")
    is_backfill = F.col("fetched_at") < split_at
    batches = [payloads.filter(is_backfill), payloads.filter(~is_backfill)]
    return _load_dimension(Warehouse.open(spark, database), "campaign", batches)


def account_dimension_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the current-state ad account dimension."""
    payloads = read_input(spark, data_dir, "account_payloads")
    return _load_dimension(Warehouse.open(spark, database), "account", [payloads])


def campaign_setting_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each campaign's name, status and budgets."""
    history = entities.build_settings_history(
        read_input(spark, data_dir, "campaign_payloads")
    )
    return Warehouse.open(spark, database).table("campaign_settings").replace(history)


def campaign_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each copied campaign to its root so related campaigns can be reported together."""
    return entities.build_copy_lineage(read_input(spark, data_dir, "campaign_payloads"))


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group managers connected by shared accounts. Summing their totals would double-count."""
    return entities.find_connected_managers(
        read_input(spark, data_dir, "account_payloads")
    )
