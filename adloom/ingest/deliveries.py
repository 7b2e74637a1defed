"""Scheduled incremental load of the latest delivery for each prefix and manager.

Two small state tables limit each load to the data that landed since the previous one.
`landed_folders` has one row per run folder, so inactive folders are not listed again.
`loaded_deliveries` is the manifest: it records the latest loaded delivery and its timestamp for
each prefix and manager. Both are updated only after the merge, so an interrupted load can be rerun.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.ingest.fact_table import LoadAudit
from adloom.ingest.line_loads import load_lines
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise, scratch_scope
from adloom.sources import landing
from adloom.sources.versioned import VERSION_COLUMN, VersionedTable
from adloom.sources.warehouse import Warehouse

_FOLDER_KEY = ["prefix", "folder"]
_FOLDER_SCHEMA = "prefix string, folder string, modified_ms bigint, content bigint, changed_at timestamp"


def load_latest_deliveries(
    warehouse: Warehouse,
    prefixes: Sequence[str],
    loaded_at: datetime,
    group_keys: Sequence[str] = ("prefix", "bm_id"),
    inactive_after: timedelta = timedelta(days=2),
) -> LoadAudit:
    """Merge the latest delivery per `group_keys` into the fact table, unless already loaded.

    A manager missing from the latest run is loaded from the most recent run that includes them. A
    run folder is checked for late-arriving files until it has been unchanged for `inactive_after`.
    After that it is listed only if its own modification time changes, which some object stores do
    not report.
    """
    spark = warehouse.spark
    state_table = warehouse.table("landed_folders")
    state_table.create(StructType.fromDDL(_FOLDER_SCHEMA))
    manifest = VersionedTable(
        warehouse, "loaded_deliveries", group_keys, least_wins=True
    )
    with scratch_scope():
        previous_state = state_table.read().select(
            *_FOLDER_KEY, F.struct("*").alias("before")
        )
        folders = landing.list_runs(spark, prefixes).join(
            previous_state, _FOLDER_KEY, "left"
        )
        is_inactive = (F.col("modified_ms") == F.col("before.modified_ms")) & (
            F.col("before.changed_at") < loaded_at - inactive_after
        )
        files = materialise(
            _list_folder_files(folders.filter(~is_inactive.eqNullSafe(True)))
        )
        folders = materialise(_detect_folder_changes(folders, files, loaded_at))
        candidate_files = lookup_join(
            files, folders.filter("is_changed"), _FOLDER_KEY, "left_semi"
        )
        candidates = _list_deliveries(candidate_files)
        manifest.create(candidates.schema)
        selected = materialise(manifest.changes(candidates))
        audit = load_lines(
            warehouse,
            _read_selected_lines(selected, files, "bm_id" in group_keys),
            loaded_at,
        )
        manifest.append(selected)
        state_table.replace(folders.drop("is_changed"))
    return audit


def _list_folder_files(folders: DataFrame) -> DataFrame:
    """List the files in `folders`.

    Folder names are collected to the driver; they cover only a few days of scheduled runs.
    """
    spark = folders.sparkSession

    def list_prefix_files(prefix: str | None, names: list[str]) -> DataFrame:
        folder = F.substring_index("path", "/", names[0].count("/") + 1 if names else 1)
        return landing.list_files(spark, names).withColumns(
            {"prefix": F.lit(prefix).cast("string"), "folder": folder}
        )

    by_prefix = folders.groupBy("prefix").agg(F.collect_list("folder")).collect()
    return reduce(
        DataFrame.union, (list_prefix_files(*row) for row in by_prefix or [(None, [])])
    )


def _detect_folder_changes(
    folders: DataFrame, files: DataFrame, now: datetime
) -> DataFrame:
    """Return each folder's updated state and whether its files changed since the last load."""
    listing_hashes = files.groupBy(*_FOLDER_KEY).agg(
        F.bit_xor(F.xxhash64("path", "updated_at")).alias("now")
    )
    listing_hash = F.coalesce("now", "before.content", F.lit(0))
    is_changed = ~listing_hash.eqNullSafe(F.col("before.content"))
    return folders.join(listing_hashes, _FOLDER_KEY, "left").select(
        *_FOLDER_KEY,
        "modified_ms",
        listing_hash.alias("content"),
        F.when(is_changed, now)
        .otherwise(F.col("before.changed_at"))
        .alias("changed_at"),
        is_changed.alias("is_changed"),
    )


def _list_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per delivery and manager, parsing whole-run files for their manager ids."""
    whole_run_files = files.filter("bm_id IS NULL")
    managers = (
        _read_delivery_lines(whole_run_files, whole_run_files)
        .select("delivery", _extract_manager_id().alias("bm_id"))
        .unionByName(files.select("delivery", "bm_id").dropna())
        .distinct()
    )
    # Include the file count so that an added file makes a delivery newer regardless of its timestamp.
    latest = F.max("updated_at")
    version = F.struct(
        (-F.unix_micros(latest)).alias("age"), "delivery", (-F.count("*")).alias("size")
    )
    versions = files.groupBy("prefix", "delivery").agg(
        latest.alias("updated_at"), version.alias(VERSION_COLUMN)
    )
    return lookup_join(managers, versions, ["delivery"])


def _read_selected_lines(
    selected: DataFrame, files: DataFrame, by_manager: bool
) -> DataFrame:
    """Read the lines for the selected deliveries and managers, with each delivery's timestamp."""
    join_keys = ["delivery", "bm_id"] if by_manager else ["delivery"]
    lines = _read_delivery_lines(selected, files).withColumn(
        "bm_id", F.coalesce("bm_id", _extract_manager_id())
    )
    return lookup_join(
        lines.drop("updated_at"), selected.select(*join_keys, "updated_at"), join_keys
    )


def _read_delivery_lines(deliveries: DataFrame, files: DataFrame) -> DataFrame:
    # Safe to collect: this list is no larger than the file index Spark builds to plan the scan.
    paths = [row.delivery for row in deliveries.select("delivery").distinct().collect()]
    file_metadata = files.select(F.col("path").alias("file_path"), "delivery", "bm_id")
    return lookup_join(
        landing.read_lines(files.sparkSession, paths), file_metadata, ["file_path"]
    )


def _extract_manager_id() -> Column:
    """Extract a line's `bm_id`, or an empty string if it has none (typically a malformed line)."""
    return F.coalesce(F.get_json_object("line_text", "$.bm_id"), F.lit(""))
