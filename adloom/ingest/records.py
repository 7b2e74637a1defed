"""Parse landed lines into records, deduplicate them and quarantine invalid lines.

A *record* is a line that is a JSON object with a campaign id and two parseable dates, which form
its composite key. A file is *newer* than another if it was updated later or, on a tie, its path
sorts first. Within a file, later lines are newer.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.fields import (
    FACT_KEY,
    FACT_SCHEMA,
    FIRST_LOADED,
    INSIGHT_FIELDS,
    TIME_FIELDS,
)
from adloom.functions.binding import evaluate_once
from adloom.functions.json_text import parse_json_fields
from adloom.functions.times import read_instant
from adloom.operators.joins import lookup_join
from adloom.operators.picking import first_per_key
from adloom.scratch import materialise

SOURCE_AGE = "source_age"


def file_recency_order() -> list[Column]:
    """Return sort expressions that order files newest first."""
    return [-F.unix_micros("updated_at"), F.col("file_path"), F.col("file_id")]


def record_recency_order() -> list[Column]:
    """Return sort expressions that order records newest first."""
    return [*file_recency_order(), -F.col("line_no")]


def recency_sort_key() -> Column:
    """Encode `record_recency_order` as a single string sort key that can be stored with a row."""
    inverted_timestamp = F.lit(2**62) - F.unix_micros("updated_at")
    inverted_line_no = F.expr(f"1{'0' * 34}BD - line_no")
    return F.concat_ws(
        "\0",
        F.lpad(inverted_timestamp, 20, "0"),
        "file_path",
        F.lpad(inverted_line_no, 36, "0"),
    ).alias(SOURCE_AGE)


def has_key() -> Column:
    """Return whether all fact key columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FACT_KEY))


def get_latest_files(
    files: DataFrame, group_by: Sequence[str] = ("prefix", "bm_id")
) -> DataFrame:
    """Return the latest file in each group, with the number of `older_files` it supersedes."""
    return first_per_key(
        files, group_by, file_recency_order(), older_files=F.count("*") - 1
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse non-blank lines, adding the key, `fields` and `is_object`. Times become timestamps."""
    field_names = list(dict.fromkeys([*FACT_KEY, *fields]))
    time_fields = [name for name in TIME_FIELDS if name in field_names]
    timestamps = F.struct(
        *(read_instant(F.col("_text")[name]).alias(name) for name in time_fields)
    )
    return (
        lines.filter(F.trim("line_text") != "")
        .withColumn(
            "_text", evaluate_once(parse_json_fields(F.col("line_text"), field_names))
        )
        .withColumn("_times", evaluate_once(timestamps))
        .selectExpr(
            *lines.columns,
            "_text IS NOT NULL AS is_object",
            *(
                f"_times.{name}" if name in time_fields else f"_text.{name}"
                for name in field_names
            ),
        )
    )


def parse_records(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the valid records in `lines`, replacing the raw text with the key and `fields`."""
    return parse_lines(lines, fields).filter(has_key()).drop("line_text", "is_object")


def join_file_metadata(df: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join lines or records to `files`, adding the columns `record_recency_order` needs."""
    return lookup_join(
        df, files.select("file_id", "file_path", "updated_at"), ["file_id"]
    )


def get_latest_records(lines: DataFrame) -> DataFrame:
    """Return the insight fields of the latest record for each key."""
    records = parse_records(lines, INSIGHT_FIELDS)
    latest_records = first_per_key(
        records, FACT_KEY, record_recency_order(), INSIGHT_FIELDS
    )
    return latest_records.selectExpr(*INSIGHT_FIELDS)


def to_fact_rows(records: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Conform records to the fact table schema, preserving `source_age` if present."""
    schema = FACT_SCHEMA.toNullable().add(SOURCE_AGE, "string")
    return records.withColumn(FIRST_LOADED, F.lit(loaded_at)).to(schema)


def reject_reason() -> Column:
    """Return the first matching rejection reason for an invalid line parsed with `data_status`."""
    return (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("data_status") == "EMPTY", "empty_marker")
        .when(F.col("campaign_id").isNull(), "no_campaign")
        .when(F.col("date_start").isNull(), "bad_date_start")
        .otherwise("bad_date_stop")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid records, each with a rejection `reason`."""
    rejected_lines = parse_lines(lines, ["data_status"]).filter(~has_key())
    return rejected_lines.select(*lines.columns, reject_reason().alias("reason"))


def get_quarantined_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rejected lines of listed files and all non-blank lines of unlisted files."""
    paths = files.select("file_id", "file_path")
    # Find the unlisted file ids first to avoid shuffling the text of valid lines.
    unlisted_file_ids = materialise(
        lines.select("file_id").distinct().join(paths, "file_id", "left_anti")
    )
    unlisted_lines = lookup_join(
        lines.filter(F.trim("line_text") != ""), unlisted_file_ids, ["file_id"]
    )
    unlisted_lines = unlisted_lines.withColumn("reason", F.lit("unlisted_file"))
    return (
        lookup_join(rejected_lines(lines), paths, ["file_id"])
        .unionByName(unlisted_lines, allowMissingColumns=True)
        .select("file_id", "line_no", "file_path", "reason", "line_text")
    )
