"""Keyed merge-on-read tables, where each batch writes only its changed rows.

Keys such as campaign IDs have no locality: a few dozen touch every partition under any partitioning
scheme. Changed rows are therefore appended to a `recent` layer, and a view gives them precedence
over the `base` layer. The layers are compacted once the recent layer is larger than the base.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.operators.joins import lookup_join
from adloom.operators.picking import first_per_key, last_per_key
from adloom.sources.warehouse import Table, Warehouse, identity_partitioning

VERSION_COLUMN = "version"
_LAYER, _BASE, _RECENT = "layer", "base", "recent"

_CURRENT_VIEW_DDL = """
CREATE VIEW IF NOT EXISTS {view} AS
SELECT {columns} FROM {log} base
    ANTI JOIN {log} recent ON recent.layer = 'recent' AND {same_key}
    WHERE base.layer = 'base'
UNION ALL
SELECT it.* FROM (
    SELECT {pick}(struct({columns}), version) AS it
    FROM {log} WHERE layer = 'recent' GROUP BY {keys}
)"""


@dataclass(frozen=True)
class VersionedTable:
    """A view, `name`, of the row with the highest `version` per key (lowest if `least_wins`).

    Key comparison is null-safe. Batches may arrive out of order or be replayed.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    least_wins: bool = False
    max_recent_files: int = 2000

    @property
    def log(self) -> Table:
        """The version log table that backs the view."""
        return self.warehouse.table(
            f"{self.name}_versions", identity_partitioning(_LAYER)
        )

    def create(self, schema: StructType) -> None:
        """Create the table and its view if they do not exist."""
        self.log.create(schema.toNullable().add(_LAYER, "string"))
        self.warehouse.spark.sql(
            _CURRENT_VIEW_DDL.format(
                view=self.warehouse.table(self.name).name,
                log=self.log.name,
                columns=", ".join(f"`{name}`" for name in schema.names),
                keys=", ".join(f"`{key}`" for key in self.keys),
                same_key=" AND ".join(
                    f"base.`{key}` <=> recent.`{key}`" for key in self.keys
                ),
                pick="min_by" if self.least_wins else "max_by",
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        self.log.recover()
        self.warehouse.spark.catalog.refreshTable(self.log.name)
        return self.warehouse.table(self.name).read()

    def changes(self, batch_df: DataFrame, *previous_columns: str) -> DataFrame:
        """Deduplicate `batch_df` by key and return the rows that are new or supersede a stored row.

        The `stored` struct holds the stored version and `previous_columns`, or is null for new keys.
        """
        deduplicate = first_per_key if self.least_wins else last_per_key
        existing_df = self.read().select(
            *self.keys, F.struct(VERSION_COLUMN, *previous_columns).alias("stored")
        )
        supersedes_existing = F.expr(
            f"{VERSION_COLUMN} {'<' if self.least_wins else '>'} stored.{VERSION_COLUMN}"
        )
        joined_df = lookup_join(
            deduplicate(batch_df, self.keys, [VERSION_COLUMN]),
            existing_df,
            self.keys,
            "left",
        )
        return joined_df.filter(F.isnull("stored") | supersedes_existing)

    def put(self, batch_df: DataFrame) -> None:
        """Upsert `batch_df`, writing only the rows returned by `changes`."""
        self.append(self.changes(batch_df))

    def append(self, changes_df: DataFrame) -> None:
        """Append `changes_df`, which must have one row per key, each superseding any stored row."""
        if not self.log.read().inputFiles():
            self.log.append(changes_df.withColumn(_LAYER, F.lit(_BASE)))
            return
        self.log.append(changes_df.withColumn(_LAYER, F.lit(_RECENT)))
        log_df = self.log.read()
        row_counts = dict(log_df.groupBy(_LAYER).count().collect())
        num_recent_files = sum(
            f"/{_LAYER}={_RECENT}/" in path for path in log_df.inputFiles()
        )
        if (
            row_counts.get(_RECENT, 0) > row_counts.get(_BASE, 0)
            or num_recent_files > self.max_recent_files
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the recent layer into the base layer."""
        self.log.overwrite(self.read().withColumn(_LAYER, F.lit(_BASE)))
