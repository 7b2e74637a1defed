"""Data-quality checks on landed files: freshness, schema drift and restatements."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.fields import FACT_KEY, FIRST_LOADED, INSIGHT_FIELDS, MEASURES, TIME_FIELDS
from adloom.functions.binding import evaluate_once
from adloom.functions.json_text import (
    json_type_of,
    parse_json_map,
    tag_strings,
    untag_string,
)
from adloom.functions.numbers import TOTAL_TYPE, parse_measure
from adloom.ingest import records
from adloom.operators.joins import lookup_join, bloom_semi_join
from adloom.operators.picking import first_per_key, last_per_key
from adloom.operators.sequences import assign_range_blocks, with_neighbours
from adloom.scratch import materialise

_TEXT_FIELDS = [
    name for name in INSIGHT_FIELDS if name not in {*FACT_KEY, *TIME_FIELDS}
]


def get_files_to_load(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest file per prefix and manager.

    Each row includes the file's line count and whether it is the latest file in its prefix.
    """
    latest_files = records.get_latest_files(files)
    latest_per_prefix = first_per_key(
        files, ["prefix"], records.file_recency_order(), ["file_id"]
    )
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    return (
        lookup_join(
            latest_files.join(line_counts, "file_id", "left"),
            latest_per_prefix.toDF("prefix", "leader"),
            ["prefix"],
        )
        .fillna(0, "line_count")
        .selectExpr(
            "prefix",
            "bm_id",
            "file_id",
            "file_path",
            "updated_at",
            "line_count",
            "older_files",
            "file_id = leader AS newest_in_prefix",
        )
    )


def profile_field_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and value types of the landed JSON objects, per prefix."""
    tagged_fields = parse_json_map(F.col("tagged"), as_written=False)
    counts_per_file = (
        lines.select("file_id", tag_strings(F.col("line_text")).alias("tagged"))
        .withColumn("members", evaluate_once(tagged_fields))
        .select("file_id", F.explode("members").alias("name", "value"))
        .groupBy("file_id", "name", json_type_of(F.col("value")).alias("value_kind"))
        .count()
    )
    field_name = untag_string(F.col("name"))
    return (
        lookup_join(counts_per_file, files, ["file_id"])
        .groupBy("prefix", "name", "value_kind")
        .agg(
            field_name.isin(*INSIGHT_FIELDS).alias("is_known"),
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
        .withColumn("name", field_name)
        .withColumnRenamed("name", "member_name")
    )


def compute_source_freshness(
    sources: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    as_of: datetime,
    stale_after_minutes: int = 1440,
) -> DataFrame:
    """Return each source's freshness at `as_of`.

    Includes the arrival times of its latest file and its latest file containing records.
    """
    files_with_records = records.parse_records(lines).select(
        "file_id", F.lit(True).alias("has_data")
    )
    arrival_stats = (
        files.filter(F.col("updated_at") <= as_of)
        .join(files_with_records.distinct(), "file_id", "left")
        .groupBy("bm_id")
        .agg(
            F.count("*").alias("file_count"),
            F.max("updated_at").alias("last_file_at"),
            F.max(F.when(F.col("has_data"), F.col("updated_at"))).alias("last_data_at"),
        )
    )
    age_micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("last_data_at")
    is_stale = F.col("age_minutes") > stale_after_minutes
    freshness_status = (
        F.when(is_stale, "stale").when(~is_stale, "fresh").otherwise("never")
    )
    return (
        sources.select("bm_id")
        .join(arrival_stats, "bm_id", "left")
        .fillna(0, "file_count")
        .withColumn(
            "age_minutes", F.call_function("div", age_micros, F.lit(60_000_000))
        )
        .withColumn("freshness", freshness_status)
    )


def find_restatements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return deliveries whose spend, impressions or clicks differ from the key's previous one."""
    deduplicated = last_per_key(
        records.parse_records(lines, MEASURES),
        [*FACT_KEY, "file_id"],
        ["line_no"],
        MEASURES,
    )
    deliveries = records.join_file_metadata(deduplicated, files).select(
        *FACT_KEY,
        "file_id",
        "updated_at",
        F.struct(*records.file_recency_order()).alias("age"),
        F.struct(*(parse_measure(name).alias(name) for name in MEASURES)).alias(
            "figures"
        ),
    )
    # Rows are sorted newest first, so the previous delivery is in the following row.
    return (
        with_neighbours(
            assign_range_blocks(deliveries, FACT_KEY, "age"), FACT_KEY, "age", "figures"
        )
        .filter("figures <> following")
        .selectExpr(
            *FACT_KEY,
            "int(key_rows - position + 1) AS delivery_no",
            "file_id",
            "updated_at",
            *(
                f"figures.{name} - following.{name} AS {name}_change"
                for name in MEASURES
            ),
        )
        .withColumn("spend_change", F.col("spend_change").cast(TOTAL_TYPE))
    )


def preview_merge(metrics: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run the upsert of `batch`, returning a row per inserted key and per updated text field."""
    text_array_expr = f"array({', '.join(_TEXT_FIELDS)})"
    incoming = materialise(batch.selectExpr(*FACT_KEY, f"{text_array_expr} AS new"))
    # Collect the batch's date bounds as literals to enable predicate pushdown into the table scan.
    date_stop_micros = F.unix_micros("date_stop")
    date_bounds = incoming.agg(F.min(date_stop_micros), F.max(date_stop_micros)).first()
    in_range = F.col("date_stop").between(
        *(F.timestamp_micros(F.lit(bound)) for bound in date_bounds)
    )
    # A batch's dates span nearly all history, so also prefilter by key to avoid shuffling wide rows.
    candidates = bloom_semi_join(metrics.filter(in_range), incoming, FACT_KEY)
    matched = lookup_join(candidates, incoming, FACT_KEY, "left_semi").selectExpr(
        *FACT_KEY, FIRST_LOADED, f"{text_array_expr} AS old"
    )
    existing = last_per_key(matched, FACT_KEY, [FIRST_LOADED], ["old"])
    fields = F.arrays_zip(
        F.split(F.lit(" ".join(_TEXT_FIELDS)), " ").alias("name"), "old", "new"
    )
    changed_fields = F.filter(
        fields, lambda field: ~field["old"].eqNullSafe(field["new"])
    )
    return (
        incoming.join(existing, list(FACT_KEY), "left")
        .select(
            *FACT_KEY,
            F.col("old").isNull().alias("is_new"),
            F.inline_outer(changed_fields),
        )
        .filter("is_new OR name IS NOT NULL")
        .selectExpr(
            *FACT_KEY,
            "coalesce(name, '*') AS field_name",
            "IF(is_new, 'insert', 'update') AS change_kind",
            "old AS old_value",
            "new AS new_value",
        )
    )
