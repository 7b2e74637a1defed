"""Jobs that process landing files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.analytics import landing_checks
from adloom.ingest import records
from adloom.operators.joins import bloom_semi_join
from adloom.sources.inputs import read_for_parsing, read_input
from adloom.sources.roster import get_roster_sources
from adloom.sources.warehouse import Warehouse


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "landing_files"),
        read_for_parsing(spark, data_dir, "landing_lines"),
    )


def newest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to load: the latest for each manager and prefix."""
    return landing_checks.get_files_to_load(
        read_input(spark, data_dir, "landing_files"),
        read_input(spark, data_dir, "landing_lines"),
    )


def clean_newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch to merge: typed records from the latest files, deduplicated by key."""
    files, lines = _read_landing_tables(spark, data_dir)
    latest_files = records.get_latest_files(files)
    return records.get_latest_records(
        records.join_file_metadata(
            bloom_semi_join(lines, latest_files, ["file_id"]), latest_files
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write invalid landing lines to the quarantine table with their rejection reason."""
    files, lines = _read_landing_tables(spark, data_dir)
    table = Warehouse.open(spark, database).table("quarantined_lines")
    return table.replace(records.get_quarantined_lines(lines, files))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in landing files, including those dropped by the fixed schema."""
    return landing_checks.profile_field_types(*_read_landing_tables(spark, data_dir))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load, returning the keys it would insert and the fields it would update."""
    return landing_checks.preview_merge(
        read_input(spark, data_dir, "campaign_metrics"),
        clean_newest_batch(spark, data_dir),
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metric changes between consecutive deliveries of each fact key."""
    return landing_checks.find_restatements(*_read_landing_tables(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 29, 12, tzinfo=UTC),
) -> DataFrame:
    """Classify each manager's data as fresh, stale or never delivered."""
    sources = get_roster_sources(read_input(spark, data_dir, "roster_rows"))
    return landing_checks.compute_source_freshness(
        sources, *_read_landing_tables(spark, data_dir), as_of
    )
