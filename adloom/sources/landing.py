"""The landing zone: JSON Lines files under one or more prefixes.

A *delivery* is the data landed by one run. This library writes it to `<prefix>/run_id=<run>/`,
optionally partitioned further into a `bm_id=<manager>/` directory per business manager. Feeds that
deliver a single `<prefix>/<run>/<manager>.jsonl` file per manager can also be read.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.fields import INSIGHT_SCHEMA
from adloom.scratch import resolve_hadoop_path

JSON_LINES_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}

_DELIVERY_FOLDER_PATTERN = r"^(.*/(?:run_id=[^/]*|bm_id=([^/]*)))/[^/]*\z"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LISTING_SCHEMA = "bm_id string, delivery string, path string, updated_at timestamp"


def land_insights(insights: DataFrame, prefix: str, per_manager: bool = False) -> None:
    """Write rows with `run_id` and `bm_id` columns, overwriting only the affected partitions.

    `per_manager` allows a single manager to be rewritten, at the cost of many small files.
    """
    partition_columns = ["run_id", "bm_id"] if per_manager else ["run_id"]
    output_df = (
        insights.hint("rebalance", *partition_columns) if per_manager else insights
    )
    writer = output_df.write.options(
        partitionOverwriteMode="dynamic", **JSON_LINES_OPTIONS
    )
    writer.partitionBy(*partition_columns).json(prefix, mode="overwrite")


def read_insights(spark: SparkSession, prefix: str, other_columns: str) -> DataFrame:
    """Read data landed by this library as `other_columns` (DDL) followed by the insight fields."""
    schema = StructType([*StructType.fromDDL(other_columns), *INSIGHT_SCHEMA])
    return spark.read.json(prefix, schema, mode="FAILFAST").to(schema)


def list_runs(spark: SparkSession, prefixes: Sequence[str]) -> DataFrame:
    """Return `(prefix, folder, modified_ms)` for each entry directly under `prefixes`, one per run.

    The listing is not recursive, and missing prefixes are skipped.
    """
    entries = []
    for prefix in prefixes:
        file_system, root = resolve_hadoop_path(spark, prefix)
        for status in file_system.listStatus(root) if file_system.exists(root) else []:
            folder = status.getPath().toString()
            if not folder.rpartition("/")[2].startswith(("_", ".")):
                entries.append((prefix, folder, status.getModificationTime()))
    table = pa.table(
        list(zip(*entries)) or [[], [], []], ["prefix", "folder", "modified_ms"]
    )
    return spark.createDataFrame(
        table, "prefix string, folder string, modified_ms bigint"
    )


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the non-empty files under `folders` without reading their contents.

    `bm_id` is null for files in a delivery that is not partitioned by manager.
    """
    if not folders:
        return spark.range(0).to(StructType.fromDDL(_LISTING_SCHEMA))
    is_partitioned = F.col("path").rlike(_DELIVERY_FOLDER_PATTERN)
    encoded_bm_id = F.regexp_extract("path", _DELIVERY_FOLDER_PATTERN, 2)
    bm_id = F.url_decode(
        F.replace(F.nullif(encoded_bm_id, F.lit("")), F.lit("+"), F.lit("%2B"))
    )
    delivery_path = F.when(
        is_partitioned, F.regexp_extract("path", _DELIVERY_FOLDER_PATTERN, 1)
    )
    file_stem = F.regexp_extract("path", r"([^/]*?)(?:\.jsonl?)?(?:\.gz)?\z", 1)
    return spark.read.load(
        _escape_globs(folders), "binaryFile", recursiveFileLookup=True
    ).select(
        F.when(is_partitioned, bm_id).otherwise(file_stem).alias("bm_id"),
        delivery_path.otherwise(F.col("path")).alias("delivery"),
        "path",
        F.col("modificationTime").alias("updated_at"),
    )


def read_lines(spark: SparkSession, places: Sequence[str]) -> DataFrame:
    """Read numbered lines from the given files and, recursively, from the given directories."""
    text_df = spark.read.text(_escape_globs(places), recursiveFileLookup=True)
    return number_lines(_with_file_metadata(text_df))


def _escape_globs(paths: Sequence[str]) -> list[str]:
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]


def stream_lines(
    spark: SparkSession, prefix: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files arriving under `prefix`, oldest files first, without line numbers."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_file_metadata(reader.text(prefix, recursiveFileLookup=True))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `line_no` that increases monotonically, with gaps, across all splits of each file."""
    max_rows_per_partition = 2**33
    row_index = F.monotonically_increasing_id().bitwiseAND(max_rows_per_partition - 1)
    line_no = (
        F.col("split_start").cast("decimal(20,0)") * max_rows_per_partition + row_index
    )
    return lines_df.withColumn("line_no", line_no).drop("split_start")


def extract_run_id_from_path() -> Column:
    """Extract the `run_id` partition value from `file_path`, or null for files from other feeds."""
    return F.regexp_extract("file_path", r".*/run_id=(-?\d+)/", 1).try_cast("bigint")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_modification_time AS updated_at",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
