"""SQL `MERGE` (upsert) semantics implemented with joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a batch has duplicate keys, which makes the merge result undefined."""


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if two rows of `batch` have the same non-null key."""
    duplicates = (
        batch.dropna(subset=keys).groupBy(*keys).count().filter(F.col("count") > 1)
    )
    example = duplicates.select(*keys).first()
    if example:
        raise DuplicateKeyError(
            f"The batch has several rows for the key {example.asDict()}."
        )


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only_cols: Sequence[str] = (),
    unless: Callable[[Column], Column] | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Upsert `batch` into `target`, updating matched rows and inserting the rest.

    Updates set every column in the batch, even to null, except `insert_only_cols`. Inserts set those
    too, and fill columns missing from the batch with null. Keys containing a null never match. If
    the target has duplicate keys, every matching row is updated. `unless` receives the batch row as
    a struct, can reference target columns, and returns true to skip the update.

    A full outer join supports neither broadcasting nor skew splitting. A left join supports both,
    and the anti join for inserts needs only the target's keys, so its other columns are read once.
    Both joins use the same projection of the batch so that they can reuse its shuffle. If the target
    is known to have no skew, `hot_keys=False` uses one full outer join that reads each side once.
    """
    if not keys:
        raise ValueError("A merge needs at least one key column.")
    keys = list(keys)
    value_cols = [name for name in batch.columns if name not in keys]
    update_struct = F.expr(
        f"struct({', '.join(f'`{name}`' for name in value_cols or keys)}) AS _update"
    )
    updates = batch.select(*keys, update_struct)
    flagged_target = target.withColumn("_stored", F.lit(True))
    joined = flagged_target.join(updates, keys, "left" if hot_keys else "full")
    is_insert = F.isnull("_stored")
    should_update = F.isnotnull("_update")
    if unless:
        should_update &= ~unless(F.col("_update")).eqNullSafe(True)

    def build_merge_expr(name: str) -> str:
        condition = "_is_new" if name in insert_only_cols else "_applies"
        return f"if({condition}, _update.`{name}`, `{name}`) AS `{name}`"

    merged = joined.withColumns(
        {"_is_new": is_insert, "_applies": is_insert | should_update}
    ).selectExpr(
        *(
            build_merge_expr(name) if name in value_cols else f"`{name}`"
            for name in target.columns
        )
    )
    if hot_keys:
        inserts = updates.join(
            target.select(*keys).distinct(), keys, "left_anti"
        ).selectExpr(
            *(f"`{name}`" for name in keys),
            *(f"_update.`{name}`" for name in value_cols),
        )
        merged = merged.unionByName(inserts, allowMissingColumns=True)
    return merged.to(target.schema.toNullable())
