"""Runtime utilities for corpus operators: scratch storage, parallelism and vocabulary loading."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import batched, groupby
from pathlib import Path
from typing import Any
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.scratch import resolve_hadoop_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TABLE_BYTES_PER_CORE = 8 << 20
_ROWS_PER_CHUNK = 4096


@contextmanager
def stored_steps(
    spark: SparkSession, arrow_batch_bytes: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes each step's shuffle files once it is materialised.

    Peak disk usage is then that of the largest step rather than the sum of all steps.
    `arrow_batch_bytes` limits the size of the Arrow batches sent to Python within the context.
    """
    conf_overrides = {_SHUFFLE_CLEANUP_CONF: "true"}
    if arrow_batch_bytes:
        conf_overrides[_ARROW_BATCH_BYTES_CONF] = str(arrow_batch_bytes)
    with ExitStack() as stack, scratch_scope() as persist_result:
        for name, value in conf_overrides.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield persist_result


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it reads a few small files, else return it unchanged."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    resolved_paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        df.repartition(parallelism)
        if total_bytes < parallelism * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Iterable[Any]]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must yield groups of columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in filter(None, map(list, func(batch))):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to a matrix of each group's non-key columns and prepend the keys to its output.

    Intended for a very large number of groups of bounded size. All columns must be non-null
    integers. Groups are sorted and streamed, which is much cheaper than building an array or an
    Arrow batch per group.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    n_keys = len(keys)

    def split_by_key(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        key_changed = (matrix[1:, :n_keys] != matrix[:-1, :n_keys]).any(axis=1)
        return filter(len, np.split(matrix, np.flatnonzero(key_changed) + 1))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = (fragment for batch in batches for fragment in split_by_key(batch))
        results = (
            (*key, *result)
            for key, group in groupby(
                fragments, lambda fragment: fragment[0, :n_keys].tolist()
            )
            for result in func(np.concatenate(list(group))[:, n_keys:])
        )
        for chunk in batched(results, _ROWS_PER_CHUNK):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    keys_first = df.select(*keys, *df.drop(*keys).columns)
    sorted_df = keys_first.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(process_partition, schema)


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WorkerResource:
    """An object built from a vocabulary file once per Python worker and reused across its tasks.

    The driver validates the file size, then reads and broadcasts the contents.
    """

    def __init__(
        self, path: str, factory: Callable[[bytes], Any], max_bytes: int = 256 << 20
    ):
        if Path(path).stat().st_size > max_bytes:
            raise ValueError(
                f"{path} is too large for a vocabulary: over {max_bytes} bytes."
            )
        self._build = factory
        self._shared = SparkSession.active().sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )

    def get(self) -> Any:
        """Return this worker's cached instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]
