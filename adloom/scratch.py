"""Intermediate results stored in the cluster's shared checkpoint directory.

Results are written as Parquet, so they survive executor loss and give the planner accurate size
statistics. Each directory gets a unique random name and is deleted only by the code that created it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="adloom-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/adloom-{label}-{uuid.uuid4().hex}"


def _write_and_reopen(
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the files written by `materialise` inside the `with` block when it exits.

    Yields a function that materialises a DataFrame in the parent scope, so it outlives the block.
    """
    parent_scope = _SCOPE.get()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield partial(_materialise_in_scope, parent_scope)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate its lineage. Files are retained outside a `scratch_scope`."""
    return _materialise_in_scope(_SCOPE.get(), rows)


def _materialise_in_scope(removals: ExitStack | None, rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "rows")
    if removals:
        removals.callback(_delete_scratch_folder, rows.sparkSession, path)
    return _write_and_reopen(rows, path)


def materialise_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialise `rows` and count the rows matching `condition` in a single pass."""
    return _store_and_count(materialise, rows, condition)


def _store_and_count(
    materialise_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialised_df = materialise_fn(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialised_df, observation.get["rows"]


class IterationState:
    """State of an iterative algorithm. Storing an iteration deletes the previous one's files."""

    def __init__(self) -> None:
        self._last = ExitStack()
        if cleanup_stack := _SCOPE.get():
            cleanup_stack.callback(lambda: self._last.close())

    def store(self, rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Like `materialise_and_count`. `rows` may be derived from the previous iteration."""
        with ExitStack() as cleanup_stack:
            result = _store_and_count(
                partial(_materialise_in_scope, cleanup_stack), rows, condition
            )
            self._last.close()
            self._last = cleanup_stack.pop_all()
        return result


class StagingTable(NamedTuple):
    """The path of a staging table and the DataFrame that reads it."""

    path: str
    rows: DataFrame


@contextmanager
def staged(
    rows: DataFrame,
    *partition_by: str,
    keep_on_error: bool = False,
    options: Mapping[str, str] | None = None,
) -> Iterator[StagingTable]:
    """Write `rows` to a staging table that is dropped when the `with` block exits."""
    spark = rows.sparkSession
    path = scratch_path(spark, "staging")
    skip_cleanup = False
    try:
        staging = StagingTable(
            path, _write_and_reopen(rows, path, partition_by, options)
        )
        skip_cleanup = keep_on_error
        yield staging
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            _delete_scratch_folder(spark, path)


def can_move_into(spark: SparkSession, folder: str) -> bool:
    """Check whether scratch paths can be renamed into `folder`, using an empty probe directory."""
    source = scratch_path(spark, "probe")
    target = f"{folder}/_probe-{uuid.uuid4().hex}"
    file_system, probe = resolve_hadoop_path(spark, source)
    try:
        return file_system.mkdirs(probe) and file_system.rename(
            probe, resolve_hadoop_path(spark, target)[1]
        )
    except (Py4JJavaError, PySparkException):
        return False
    finally:
        _delete_scratch_folder(spark, source)
        _delete_scratch_folder(spark, target)


def staged_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files of a staging table with one partition column, as `partition/file`."""
    file_system, root = resolve_hadoop_path(spark, path)
    folders = [
        status.getPath()
        for status in file_system.listStatus(root)
        if status.isDirectory()
    ]
    return [
        f"{name}/{file.getPath().getName()}"
        for folder in folders
        if "=" in (name := folder.getName())
        for file in file_system.listStatus(folder)
    ]


def move_to_partition(spark: SparkSession, path: str, partition: str) -> None:
    """Move the data files of an unpartitioned staging table into its `partition` subdirectory."""
    file_system, root = resolve_hadoop_path(spark, path)
    names = [status.getPath().getName() for status in file_system.listStatus(root)]
    file_system.mkdirs(root.suffix(f"/{partition}"))
    for name in (entry for entry in names if not entry.startswith(("_", "."))):
        if not file_system.rename(
            root.suffix(f"/{name}"), root.suffix(f"/{partition}/{name}")
        ):
            raise OSError(f"Could not move {name} into {partition} of {path}.")


def move_files(
    spark: SparkSession, path: str, files: Sequence[str], folder: str
) -> None:
    """Move `files` (see `staged_files`) from `path` to `folder`, preserving relative paths."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, folder)
    for partition in {name.partition("/")[0] for name in files}:
        file_system.mkdirs(target.suffix(f"/{partition}"))
    for name in files:
        if not file_system.rename(source.suffix(f"/{name}"), target.suffix(f"/{name}")):
            raise OSError(f"Could not move {name} from {path} to {folder}.")


class StreamInputFolder:
    """A scratch input directory that receives pre-written slices of a table, one at a time."""

    def __init__(self, rows: DataFrame, slice_no: Column):
        self._spark = rows.sparkSession
        root = scratch_path(self._spark, "inbox")
        self.path = f"{root}/delivered"
        self._waiting = f"{root}/waiting"
        rows.withColumn("_slice", slice_no).write.parquet(
            self._waiting, partitionBy="_slice"
        )
        file_system, folder = resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(folder)

    def deliver(self, slice_no: int) -> None:
        """Move one slice into `path`. An empty slice is a no-op."""
        file_system, source = resolve_hadoop_path(
            self._spark, f"{self._waiting}/_slice={slice_no}"
        )
        _, target = resolve_hadoop_path(self._spark, f"{self.path}/{slice_no}")
        if file_system.exists(source) and not file_system.rename(source, target):
            raise OSError(f"Could not deliver slice {slice_no} to {self.path}.")


def _delete_scratch_folder(spark: SparkSession, own_path: str) -> None:
    file_system, folder = resolve_hadoop_path(spark, own_path)
    file_system.delete(folder, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path`, to handle HDFS, object stores and local paths alike."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
