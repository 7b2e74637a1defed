"""Job input tables: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.fields import FACT_SCHEMA

ROSTER_SCHEMA = "row_no bigint, bm_id string, token_ref string"
REQUEST_SCHEMA = (
    "request_id bigint, run_id bigint, token_ref string, path_id string, first_url string,"
    " data_key string, paging_key string, params_json string, requested_at timestamp"
)
RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, url string, fetched_at timestamp, status_code int,"
    " latency_ms int, body string"
)
_PAYLOAD_SCHEMA = (
    "payload_id bigint, bm_id string, fetched_at timestamp, payload string"
)

SCHEMAS: dict[str, StructType | str] = {
    "sync_runs": "run_id bigint, started_at timestamp, conf string",
    "roster_rows": ROSTER_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "landing_files": (
        "file_id bigint, prefix string, run_id bigint, bm_id string, file_path string,"
        " updated_at timestamp"
    ),
    "landing_lines": "file_id bigint, line_no bigint, line_text string",
    "campaign_metrics": FACT_SCHEMA,
    "metric_patches": (
        "patch_id bigint, campaign_id string, date_start string, date_stop string,"
        " account_id string, campaign_name string, spend string, impressions string,"
        " clicks string, frequency double, actions array<struct<action_type:string,value:string>>,"
        " edited_at string, received_at timestamp"
    ),
    "account_payloads": _PAYLOAD_SCHEMA,
    "campaign_payloads": _PAYLOAD_SCHEMA,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON strings and apply `repartition_for_parsing`."""
    return repartition_for_parsing(read_input(spark, data_dir, table_name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a table of JSON strings so that parsing uses all cores.

    JSON compresses well, so even a few file splits can be expensive to parse. The shuffle is
    skipped if there is already at least one partition per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Like `repartition_for_parsing`, for filtered data that may be skewed towards a few partitions.

    Rebalances only if a partition has more than twice the average number of rows per core.
    The skew check does not read the JSON strings.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    (is_skewed,) = partition_counts_df.agg(
        F.max("count") * num_cores > 2 * F.sum("count")
    ).first()
    return df.hint("rebalance") if is_skewed else df
