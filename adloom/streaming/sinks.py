"""A streaming sink for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adloom.scratch import staged
from adloom.sources.loads import merge_into
from adloom.sources.warehouse import Table


def build_upsert_sink(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a sink that upserts the updated groups of a streaming aggregation into `table`.

    Rows are full aggregates rather than deltas, so retrying a micro-batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df) as staging:
            merge_into(table, staging.rows, keys)

    table.create(aggregated_df.schema)
    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
