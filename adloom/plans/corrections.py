"""Jobs that load caller-supplied corrections, one per load strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adloom.fields import FACT_KEY, FIRST_LOADED, MEASURES
from adloom.ingest import patches
from adloom.ingest.repair import BY_START_MONTH
from adloom.operators.conform import normalise
from adloom.operators.picking import last_per_key
from adloom.sources.inputs import read_input
from adloom.sources.loads import append_batch, truncate_and_load, upsert
from adloom.sources.warehouse import Warehouse

_TYPED_SCHEMA = (
    "patch_id bigint, campaign_id string, campaign_name string, date_start timestamp,"
    " date_stop timestamp, spend decimal(38,9), impressions bigint, clicks bigint, reach bigint,"
    " frequency double, actions string"
)


def append_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append each month's corrections to a log table, normalised but otherwise unchanged."""
    table = Warehouse.open(spark, database).table("patch_log")
    raw_patches = read_input(spark, data_dir, "metric_patches")
    with patches.monthly_batches(raw_patches) as batches:
        for batch in batches:
            append_batch(table, batch)
    return table.read() if table.exists() else normalise(raw_patches)


def coerce_to_typed_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Truncate a typed table and load the corrections. Values that cannot be cast become null."""
    table = Warehouse.open(spark, database).table("typed_patches")
    table.create(StructType.fromDDL(_TYPED_SCHEMA))
    truncate_and_load(table, read_input(spark, data_dir, "metric_patches"))
    return table.read()


def upsert_into_new_monthly_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert corrections by month into a partitioned table. `campaign_name` is insert-only."""
    warehouse = Warehouse.open(spark, database)
    table = warehouse.table("patched_metrics", patches.BY_WALL_MONTH)
    patches.upsert_by_month(
        table,
        warehouse.table("rejected_patches"),
        read_input(spark, data_dir, "metric_patches"),
        protected=["campaign_name"],
    )
    return table.read().select(
        *FACT_KEY,
        "campaign_name",
        "account_id",
        *MEASURES,
        "created_time",
        "start_month"
    )


def corrected_metrics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert each key's latest correction in full into a month-partitioned copy of the fact table.

    Columns missing from the corrections are preserved, as is each row's first load time; new keys
    use the correction's `received_at`. Corrections with a missing key are quarantined.
    """
    warehouse = Warehouse.open(spark, database)
    table = warehouse.table("corrected_metrics", BY_START_MONTH)
    if not table.exists():
        table.replace(read_input(spark, data_dir, "campaign_metrics"))
    raw_patches = read_input(spark, data_dir, "metric_patches")
    valid_patches = patches.validate_patches(
        raw_patches, table.schema(), warehouse.table("rejected_corrections")
    )
    latest_patches = last_per_key(valid_patches, FACT_KEY, patches.PATCH_ORDER)
    upsert(
        table,
        latest_patches.withColumnRenamed("received_at", FIRST_LOADED),
        FACT_KEY,
        [FIRST_LOADED],
    )
    return BY_START_MONTH.drop_from(table.read())
