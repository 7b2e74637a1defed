"""The roster: a manually maintained spreadsheet of business managers and their token references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.picking import last_per_key
from adloom.sources.csv_files import read_csv
from adloom.sources.inputs import ROSTER_SCHEMA


def read_roster_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with columns `row_no, bm_id, token_ref`, each with a header row."""
    return read_csv(spark, path, ROSTER_SCHEMA).fillna("")


def read_roster_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file saved from a spreadsheet, numbering its rows from 1.

    The first column is the business manager ID and the second is the token reference.
    """
    sheet_df = read_csv(
        spark, path, "bm_id string, token_ref string", header=False
    ).fillna("")
    if len(sheet_df.inputFiles()) != 1:
        raise ValueError(f"{path} must be a single CSV file.")
    return sheet_df.select((F.monotonically_increasing_id() + 1).alias("row_no"), "*")


def get_roster_sources(roster_df: DataFrame, header_rows: int = 1) -> DataFrame:
    """Return `(bm_id, token_ref)` deduplicated by manager, keeping the highest `row_no`."""
    valid_df = roster_df.filter(
        ~F.col("row_no").between(1, header_rows) & (F.col("bm_id") != "")
    )
    return last_per_key(valid_df, ["bm_id"], ["row_no"], ["token_ref"])
