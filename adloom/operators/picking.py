"""Deduplicate to the first or last row per key in a given sort order.

Both operators use map-side partial aggregation, so even a heavily skewed key shuffles only one row
per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, with the keys and `keep` columns (all by default).

    `aggregates` are computed over all rows of the key in the same pass. Null keys form a group.
    """
    return _select_row_per_key(F.max_by, rows, keys, order, keep, aggregates)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order`. See `last_per_key` for details."""
    return _select_row_per_key(F.min_by, rows, keys, order, keep, aggregates)


def _select_row_per_key(
    agg_func: Callable[[str, str], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str] | None,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        f"`{name}`"
        for name in (rows.columns if keep is None else keep)
        if name not in keys
    ]
    # Build the struct first so the aggregation can copy a wide row as one block of bytes.
    row_struct = F.expr(f"struct({', '.join(value_cols)})")
    packed = rows.withColumns({"_row": row_struct, "_order": F.struct(*order)})
    deduplicated = packed.groupBy(*keys).agg(
        agg_func("_row", "_order").alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)
