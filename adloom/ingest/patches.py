"""Validate and upsert metric patches, which callers supply as loosely typed rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.fields import FACT_KEY, MONTHLY_SCHEMA
from adloom.functions.times import month_of
from adloom.ingest.records import has_key
from adloom.operators.conform import coerce
from adloom.operators.picking import last_per_key
from adloom.scratch import staged
from adloom.sources.loads import merge_into
from adloom.sources.warehouse import Partitioning, Table

PATCH_ORDER = ("received_at", "patch_id")
# Monthly partitions for a table whose `date_start` is timezone-naive.
BY_WALL_MONTH = Partitioning(
    "start_month", "date_start", lambda column: F.trunc(column.cast("date"), "month")
)
_BY_RECEIPT = Partitioning("batch_month", "received_at", month_of)


@contextmanager
def monthly_batches(patches: DataFrame) -> Iterator[list[DataFrame]]:
    """Stage `patches` in one pass and yield a batch per UTC month of receipt, oldest first."""
    month_column = _BY_RECEIPT.column
    with staged(_BY_RECEIPT.add_to(patches), month_column) as staging:
        months = sorted(
            row[0] for row in staging.rows.select(month_column).distinct().collect()
        )
        yield [
            staging.rows.filter(F.col(month_column) == month).drop(month_column)
            for month in months
        ]


def validate_patches(
    patches: DataFrame, schema: StructType, rejects_table: Table
) -> DataFrame:
    """Coerce `patches` to `schema`, routing rows with a null key to `rejects_table` unmodified."""
    coerced_df = coerce(patches.withColumn("original", F.struct("*")), schema)
    rejects_table.append(coerced_df.filter(~has_key()).select("original.*"))
    return coerced_df.filter(has_key()).drop("original")


def upsert_by_month(
    table: Table,
    rejects_table: Table,
    patches: DataFrame,
    protected: Sequence[str] = (),
) -> None:
    """Upsert each month's latest patch per key, creating a missing table with `MONTHLY_SCHEMA`."""
    table.create(MONTHLY_SCHEMA)
    schema = table.schema()
    valid_patches = _BY_RECEIPT.add_to(validate_patches(patches, schema, rejects_table))
    latest_patches = last_per_key(
        valid_patches, [_BY_RECEIPT.column, *FACT_KEY], PATCH_ORDER
    )
    patch_columns = [name for name in patches.columns if name in schema.names]
    with monthly_batches(latest_patches) as batches:
        for batch in batches:
            merge_into(table, batch.select(*patch_columns), FACT_KEY, protected)
