"""File-based warehouse tables in the session catalog. Assumes a single writer at a time."""

import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.scratch import (
    can_move_into,
    move_files,
    move_to_partition,
    scratch_path,
    staged,
    staged_files,
)

# Table property that points to a rewrite's staged data until the swap completes.
_PENDING_REWRITE_PROPERTY = "adloom.unfinished_rewrite"
# A replacement table is written as <table><marker><timestamp> and then renamed.
_REPLACEMENT_TABLE_MARKER = "__next_"
_PENDING_MOVE_PROPERTY = "adloom.unfinished_move"
# Up to this many partitions, one file per task and partition is large enough to skip the shuffle.
_SMALL_PARTITION_COUNT = 4
# Number of salt values. A rebalance cannot split one task's output for a single key, which may
# be an entire file split.
_WRITE_PARALLELISM = 4
_TIME_ZONE_CONF = "spark.sql.session.timeZone"

# Use SQL because `DataFrameWriter.insertInto` only reads the overwrite mode from the session.
_APPEND = "append"
_REPLACE_ALL = "all"
_REPLACE_PARTITIONS = "partitions"
_OVERWRITE_TEMPLATE = (
    "INSERT OVERWRITE IDENTIFIER(:name) WITH ('partitionOverwriteMode' = '{}')"
)
_INSERT_STATEMENTS = {
    _APPEND: "INSERT INTO IDENTIFIER(:name)",
    _REPLACE_ALL: _OVERWRITE_TEMPLATE.format("static"),
    _REPLACE_PARTITIONS: _OVERWRITE_TEMPLATE.format("dynamic"),
}
# Swap mode that skips the insert because the staged files already match the table layout.
_ADOPT_FILES = "files"
# Matches partition directory names that Spark does not need to escape.
_SIMPLE_PARTITION_PATTERN = re.compile(r"\w+=[\w-]+", re.ASCII)


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: `derive` computes the partition `column` from the `source` column."""

    column: str
    source: str
    derive: Callable[[Column], Column]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to `df`."""
        return df.withColumn(self.column, self.derive(F.col(self.source)))

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Drop the partition column from `df`, unless it is also the source column."""
        return df if self.column == self.source else df.drop(self.column)


def identity_partitioning(column: str) -> Partitioning:
    """Return a spec that partitions by the values of an existing column."""
    return Partitioning(column, column, lambda value: value)


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table that may not exist yet. Writes derive the partition column.

    The format `options` are stored with the table on creation and apply to all writes.
    """

    spark: SparkSession
    name: str
    partitioning: Partitioning | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    def exists(self) -> bool:
        """Check if the table exists, completing any interrupted `replace`. Errors propagate."""
        return self.spark.catalog.tableExists(self.name) or self._promote_successor()

    def description(self) -> str | None:
        """Return the table comment."""
        return self._details().get("comment")

    def schema(self) -> StructType:
        """Return the table schema, excluding any derived partition column."""
        table_df = self.spark.table(self.name)
        return (
            self.partitioning.drop_from(table_df) if self.partitioning else table_df
        ).schema

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values of `df`, or `[None]` for an unpartitioned table."""
        if not self.partitioning:
            return [None]
        values_df = self._partitioned(df).select(self.partitioning.column).distinct()
        return [row[0] for row in values_df.collect()]

    def read_partitions(self, partitions: Sequence[Any]) -> DataFrame:
        """Read only the given partitions, excluding any derived partition column."""
        if not self.partitioning:
            return self.read()
        column = F.col(self.partitioning.column)
        predicate = column.isin([value for value in partitions if value is not None])
        if None in partitions:
            predicate |= column.isNull()
        return self.partitioning.drop_from(self.read().filter(predicate))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.exists():
            return
        empty_df = self._partitioned(
            self.spark.range(0).select().to(schema.toNullable())
        )
        clauses = (
            f"PARTITIONED BY (`{self.partitioning.column}`)"
            if self.partitioning
            else ""
        )
        if self.options:
            options = ", ".join(
                f"{name!r} = {value!r}" for name, value in self.options.items()
            )
            clauses += f" OPTIONS ({options})"
        columns = empty_df.schema.toNullable().toDDL()
        self._run(
            f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING {self.format} {clauses}"
        )

    def add_missing_columns(self, schema: StructType) -> None:
        """Add any columns of `schema` missing from the table. Existing rows get nulls."""
        existing = self.schema().names
        if missing := StructType(
            [field for field in schema if field.name not in existing]
        ):
            self._run(f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({missing.toDDL()})")

    def attach(self, path: str, description: str | None = None) -> None:
        """Register an external table over existing files without copying them."""
        self.spark.catalog.createTable(
            self.name, path, self.format, description=description
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's data and schema with `df`, and return the new table contents.

        An existing table is kept until its replacement is fully written, so `df` may be derived
        from it, and a failure at any point leaves either the old or the new data intact.
        """
        replacing = self.exists()
        name = (
            f"{self.name}{_REPLACEMENT_TABLE_MARKER}{time.time_ns()}"
            if replacing
            else self.name
        )
        self._clustered(self._partitioned(df)).write.saveAsTable(
            name,
            self.format,
            "overwrite",
            self._partition_columns or None,
            **self.options,
        )
        if replacing:
            self._run("DROP TABLE IDENTIFIER(:name)")
            self._promote_successor()
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. Missing columns are filled with nulls."""
        self.create(df.schema)
        self.recover()
        self._insert(df, _APPEND)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, creating the table if needed."""
        self.create(df.schema)
        self.recover()
        self._insert(df, _REPLACE_PARTITIONS)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows, keeping the schema. Old rows are preserved if computing `df` fails."""
        self.recover()
        self._stage_and_swap(df, _REPLACE_ALL)

    def rewrite(
        self,
        partitions: Sequence[Any],
        transform: Callable[[DataFrame], DataFrame],
        spread_by: Sequence[str] = (),
        occupied: bool = False,
    ) -> None:
        """Rewrite `partitions` by applying `transform`. No other partition is read or written.

        `transform` must only return rows in those partitions. Partitions left empty are dropped.
        If it passes rows through as read, `spread_by` names the columns used to salt the write.
        Set `occupied` to skip the emptiness check if the partitions are non-empty before and after.
        """
        self.recover()
        if not partitions:
            return
        existing_df = self.read_partitions(partitions)
        rebalance = len(partitions) > _SMALL_PARTITION_COUNT
        if not occupied and existing_df.isEmpty():
            self._insert(transform(existing_df.limit(0)), _APPEND, rebalance)
        elif self._can_adopt_files(partitions):
            df = self._laid_out(transform(existing_df), rebalance, spread_by)
            self._stage_and_adopt(df, partitions, occupied)
        else:
            self._stage_and_swap(
                transform(existing_df), _REPLACE_PARTITIONS, partitions, rebalance
            )

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while replacing files."""
        details = self._details()
        if details.get("partition_columns", []) != self._partition_columns:
            raise ValueError(
                f"{self.name} is not partitioned by {self._partition_columns}."
            )
        properties = details.get("table_properties", {})
        if _PENDING_MOVE_PROPERTY in properties:
            self._finish_move(details)
        if pending_rewrite := properties.get(_PENDING_REWRITE_PROPERTY):
            self._swap(json.loads(pending_rewrite))

    def _promote_successor(self) -> bool:
        """Rename the latest complete replacement to this table. Return whether one was found."""
        database, _, name = self.name.rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        tables_df = self._run(
            "SHOW TABLES IN IDENTIFIER(:database) LIKE :pattern",
            database=database,
            pattern=f"{name}{_REPLACEMENT_TABLE_MARKER}*",
        )
        latest = max((row.tableName for row in tables_df.collect()), default=None)
        if latest:
            mark_pending = f"SET TBLPROPERTIES ('{_PENDING_MOVE_PROPERTY}' = 'true')"
            for clause in (mark_pending, "RENAME TO IDENTIFIER(:name)"):
                self._run(
                    f"ALTER TABLE IDENTIFIER(:next) {clause}",
                    next=f"{database}.{latest}",
                )
            self._finish_move(self._details())
        return latest is not None

    def _finish_move(self, details: dict[str, Any]) -> None:
        # A rename moves the table directory, but not every catalog updates partition locations.
        if details.get("partition_columns"):
            self._run("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
        self._run(
            f"ALTER TABLE IDENTIFIER(:name) UNSET TBLPROPERTIES ('{_PENDING_MOVE_PROPERTY}')"
        )

    def _stage_and_swap(
        self,
        df: DataFrame,
        mode: str,
        partitions: Sequence[Any] = (),
        rebalance: bool = True,
    ) -> None:
        # Replacing files is not atomic. Stage the new rows and record them in the catalog first,
        # so that a crash at any point is recoverable without data loss.
        observation = Observation() if self.partitioning and partitions else None
        if observation:
            value = self.partitioning.derive(F.col(self.partitioning.source))
            df = df.observe(
                observation, F.collect_set(F.array(value)).alias("partitions")
            )
        with staged(df, keep_on_error=True) as staging:
            non_empty = (
                [value for (value,) in observation.get["partitions"]]
                if observation
                else partitions
            )
            to_drop = [
                p if p is None else str(p) for p in partitions if p not in non_empty
            ]
            self._swap(
                self._note(mode=mode, path=staging.path, emptied=to_drop), rebalance
            )

    def _can_adopt_files(self, partitions: Sequence[Any]) -> bool:
        """Check if the partitions can be dropped by name and replaced by renaming staged files."""
        supported_types = all(
            p is None or type(p) in (str, int, date) for p in partitions
        )
        if not (self.partitioning and supported_types) or "" in partitions:
            return False
        details = self._details()
        return (
            (details["type"], details.get("provider")) == ("MANAGED", "parquet")
            and not details.get("bucket_columns")
            and can_move_into(self.spark, details["location"])
        )

    def _stage_and_adopt(
        self, df: DataFrame, partitions: Sequence[Any], occupied: bool
    ) -> None:
        """Like `_stage_and_swap`, but move staged files into the table to avoid a second write."""
        storage_properties = self._details().get("storage_properties", {})
        options = {
            name: value for name, value in storage_properties.items() if name != "path"
        }
        column = self.partitioning.column
        to_drop = [p if p is None else str(p) for p in partitions]
        # A partitioned write sorts each task's rows, even if they all go to the same directory.
        partition_dir = f"{column}={to_drop[0] or ''}"
        single_partition = (
            occupied
            and len(to_drop) == 1
            and _SIMPLE_PARTITION_PATTERN.fullmatch(partition_dir)
        )
        df, partition_by = (df.drop(column), []) if single_partition else (df, [column])
        with staged(df, *partition_by, keep_on_error=True, options=options) as (
            path,
            _,
        ):
            if single_partition:
                move_to_partition(self.spark, path, partition_dir)
            file_count = len(staged_files(self.spark, path))
            self._swap(
                self._note(
                    mode=_ADOPT_FILES, path=path, emptied=to_drop, files=file_count
                )
            )

    def _note(self, **pending_swap: Any) -> dict[str, Any]:
        """Record the pending swap in a table property for recovery, and return it."""
        self._run(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}' = :note)",
            note=json.dumps(pending_swap),
        )
        return pending_swap

    def _swap(self, pending_swap: Mapping[str, Any], rebalance: bool = True) -> None:
        if pending_swap["mode"] == _ADOPT_FILES:
            self._adopt(
                pending_swap["path"], pending_swap["emptied"], pending_swap["files"]
            )
        else:
            self._insert(
                self.spark.read.parquet(pending_swap["path"]),
                pending_swap["mode"],
                rebalance,
            )
            self._drop_partitions(pending_swap["emptied"])
        self._run(
            f"ALTER TABLE IDENTIFIER(:name) UNSET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}')"
        )

    def _adopt(self, path: str, to_drop: Sequence[str | None], min_files: int) -> None:
        files = staged_files(self.spark, path)
        if len(files) < min_files:
            raise OSError(
                f"Files that were staged for {self.name} are missing from {path}."
            )
        self._drop_partitions(to_drop)
        # Once the first file moves, these partitions contain new rows that recovery must not drop.
        self._note(mode=_ADOPT_FILES, path=path, emptied=[], files=0)
        move_files(self.spark, path, files, self._details()["location"])
        self._run("REPAIR TABLE IDENTIFIER(:name) ADD PARTITIONS")

    def _drop_partitions(self, partitions: Sequence[str | None]) -> None:
        for value in partitions:
            spec = f"`{self.partitioning.column}` = {'NULL' if value is None else ':value'}"
            statement = (
                f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({spec})"
            )
            self._run(statement, value=value)

    def _insert(self, df: DataFrame, mode: str, rebalance: bool = True) -> None:
        # Use the DataFrame's session, which differs from the table's in a streaming query.
        df.sparkSession.sql(
            _INSERT_STATEMENTS[mode] + " TABLE {rows}",
            {"name": self.name},
            rows=self._laid_out(df, rebalance),
        )

    def _laid_out(
        self, df: DataFrame, rebalance: bool, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        aligned_df = self._partitioned(df.to(self.schema()))
        return self._clustered(aligned_df, spread_by) if rebalance else aligned_df

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return self.partitioning.add_to(df) if self.partitioning else df

    def _clustered(self, df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        if self.partitioning and spread_by:
            salted_df = df.withColumn(
                "_lane", F.pmod(F.xxhash64(*spread_by), F.lit(_WRITE_PARALLELISM))
            )
            return salted_df.hint("rebalance", self.partitioning.column, "_lane").drop(
                "_lane"
            )
        return (
            df.hint("rebalance", self.partitioning.column) if self.partitioning else df
        )

    def _details(self) -> dict[str, Any]:
        return json.loads(
            self._run("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON").first()[0]
        )

    def _run(self, statement: str, **parameters: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name, **parameters})


@dataclass(frozen=True)
class Warehouse:
    """A database in the session catalog whose tables are created in the given `format`."""

    spark: SparkSession
    database: str
    format: str = "parquet"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
        format: str = "parquet",
    ) -> "Warehouse":
        """Open a database, creating it if needed. Defaults to a new database in scratch space."""
        if database is None:
            database = f"adloom_{uuid.uuid4().hex}"
            location = location or scratch_path(spark, "warehouse")
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if location:
            statement += " LOCATION :location"
        spark.sql(statement, {"name": database, "location": location})
        return cls(spark, database, format)

    def table(
        self, name: str, partitioning: Partitioning | None = None, **options: str
    ) -> Table:
        """Return a handle to a table in this database."""
        return Table(
            self.spark, f"{self.database}.{name}", partitioning, self.format, options
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Like `run_sql`, but resolve unqualified table names against this database."""
        # A new session isolates the query from the caller's current database and temporary views.
        session = self.spark.newSession()
        session.conf.set(_TIME_ZONE_CONF, self.spark.conf.get(_TIME_ZONE_CONF))
        session.catalog.setCurrentDatabase(self.database)
        return run_sql(session, statement, parameters)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL statement, binding its `:name` parameters. Errors propagate.

    The statement can query catalog tables and `views`, which are registered as temporary views.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, dict(parameters or {}))
