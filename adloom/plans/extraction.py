"""Jobs that process the roster and the API traffic log."""

from pyspark.sql import DataFrame, SparkSession

from adloom.ingest import series, traffic
from adloom.ingest.extraction import Extraction
from adloom.scratch import scratch_path
from adloom.sources import landing
from adloom.sources.csv_files import write_csv
from adloom.sources.inputs import read_for_parsing, read_input
from adloom.sources.roster import read_roster_export
from adloom.sources.warehouse import Warehouse


def _read_api_traffic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "api_requests"),
        read_for_parsing(spark, data_dir, "api_responses"),
    )


def follow_page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count and termination reason for each paginated request."""
    return traffic.summarise_pagination(*_read_api_traffic(spark, data_dir))


def time_bounded_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of each time-series request up to its requested end time."""
    return traffic.get_pages_until_bound(*_read_api_traffic(spark, data_dir))


def daily_series_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the paginated daily series, deduplicated by object, metric, period and end time."""
    table = Warehouse.open(spark, database).table("daily_series", series.BY_END_MONTH)
    series.load_series(
        table, series.extract_series_points(*_read_api_traffic(spark, data_dir))
    )
    return series.BY_END_MONTH.drop_from(table.read())


def unwrap_pages_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses from any endpoint into records, with request parameters for lineage."""
    return traffic.explode_response_items(
        read_for_parsing(spark, data_dir, "api_requests"),
        read_for_parsing(spark, data_dir, "api_responses"),
    )


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise API errors by run and endpoint, including how many were recovered by a retry."""
    return traffic.summarise_errors(*_read_api_traffic(spark, data_dir))


def redact_stored_tokens(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write a copy of the responses with access tokens redacted so it is safe to retain."""
    redacted = traffic.redact_responses(
        read_for_parsing(spark, data_dir, "api_responses")
    )
    archive = (
        Warehouse.open(spark, database).table("redacted_responses").replace(redacted)
    )
    return archive.select("response_id", "request_id", "url", "body", "tokens_removed")


def discover_ad_accounts(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    roster_csv: str | None = None,
) -> DataFrame:
    """Write the manager-to-ad-account bridge table, reading the roster from a CSV export."""
    if roster_csv is None:
        roster_csv = scratch_path(spark, "roster")
        write_csv(read_input(spark, data_dir, "roster_rows"), roster_csv)
    extraction = Extraction.from_log(
        spark, data_dir, read_roster_export(spark, roster_csv)
    )
    bridge = extraction.without_campaigns().account_bridge()
    return Warehouse.open(spark, database).table("manager_accounts").replace(bridge)


def source_validity(
    spark: SparkSession,
    data_dir: str,
    first_run: int = -(2**63),
    last_run: int = 2**63 - 1,
) -> DataFrame:
    """Return each manager's token status and account and campaign counts per run in the range."""
    extraction = Extraction.from_log(spark, data_dir)
    return extraction.of_runs(first_run, last_run).source_statuses()


def empty_source_markers(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write a marker row with a reason for each run and manager that returned no campaigns."""
    markers = Extraction.from_log(spark, data_dir).empty_markers()
    return Warehouse.open(spark, database).table("empty_sources").replace(markers)


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, campaigns and insights extracted in each run, by account and by manager."""
    return Extraction.from_log(spark, data_dir).counts()


def land_extracted_insights(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Flatten campaign pages into JSON Lines landing files, partitioned by run."""
    path = path or scratch_path(spark, "landing")
    landing.land_insights(Extraction.from_log(spark, data_dir).insights(), path)
    return landing.read_insights(spark, path, "run_id bigint, bm_id string")
