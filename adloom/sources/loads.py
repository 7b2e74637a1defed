"""Strategies for loading a loosely typed batch into a warehouse table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adloom.operators.conform import coerce, conform, normalise
from adloom.operators.joins import lookup_join, split_by_bloom_filter
from adloom.operators.merge import merge_rows, require_unique_keys
from adloom.scratch import staged
from adloom.sources.warehouse import Table

LOAD_MODES = ("append", "replace", "fail")


class TableExistsError(RuntimeError):
    """Raised when a load in `fail` mode targets an existing table."""


def append_batch(table: Table, batch_df: DataFrame, if_exists: str = "append") -> bool:
    """Normalise `batch_df` and write it, creating the table if it does not exist.

    `if_exists` controls whether to append, replace or fail when the table exists. An empty batch
    is a no-op in every mode. Returns whether any rows were written.
    """
    if if_exists not in LOAD_MODES:
        raise ValueError(f"if_exists must be one of {LOAD_MODES}, not {if_exists!r}.")
    if batch_df.isEmpty():
        return False
    normalised_df = normalise(batch_df)
    if not table.exists():
        table.append(normalised_df)
    elif if_exists == "fail":
        raise TableExistsError(f"{table.name} exists already.")
    elif if_exists == "replace":
        table.replace(normalised_df)
    elif unknown_columns := sorted(
        set(normalised_df.columns) - set(table.schema().names)
    ):
        raise ValueError(f"{table.name} has no columns {unknown_columns}.")
    else:
        table.append(normalised_df)
    return True


def append_new(table: Table, staged_df: DataFrame) -> None:
    """Append only the staged rows that are not already in the table, making the load idempotent."""
    if table.exists():
        existing_df = table.read_partitions(table.partitions_of(staged_df))
        staged_df = lookup_join(staged_df, existing_df, staged_df.columns, "left_anti")
    table.append(staged_df)


def truncate_and_load(table: Table, batch_df: DataFrame) -> None:
    """Overwrite an existing table with `batch_df`, conformed to the table's schema."""
    table.overwrite(conform(batch_df, table.schema()))


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    protected_columns: Sequence[str] = (),
    schema: StructType | None = None,
) -> None:
    """Coerce `batch_df` to the table's types and merge on `keys`, which must be unique in the batch.

    A missing table is created with `schema`, which defaults to the batch's. Columns not in the table
    are ignored. `protected_columns` and columns missing from the batch keep their existing values.
    """
    table.create(schema or batch_df.schema)
    target_schema = table.schema()
    source_df = coerce(batch_df, target_schema).drop(
        *set(batch_df.columns) - set(target_schema.names)
    )
    with staged(source_df) as staging:
        require_unique_keys(staging.rows, keys)
        merge_into(table, staging.rows, keys, protected_columns)


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    protected_columns: Sequence[str] = (),
) -> None:
    """Merge the staged `source_df`, which must already have the table's types and unique keys.

    A batch typically matches few rows in its partitions, so a Bloom filter prunes the join input.
    """
    if table.partitioning and table.partitioning.source not in keys:
        raise ValueError(
            f"{table.partitioning.source} partitions {table.name}, so it must be one of the keys."
        )

    def merge(target_df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_by_bloom_filter(target_df, source_df, keys)
        return merge_rows(candidates_df, source_df, keys, protected_columns).union(
            unmatched_df
        )

    table.rewrite(table.partitions_of(source_df), merge, spread_by=keys)
