"""Fact table reader for reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from adloom.ingest.fact_table import FACT_TABLE, read_facts
from adloom.sources.inputs import read_input
from adloom.sources.warehouse import Warehouse


def read_metrics(spark: SparkSession, data_dir: str, source: str | None) -> DataFrame:
    """Read the fact table from the `source` database, or from `data_dir` if `source` is None."""
    if source is None:
        return read_input(spark, data_dir, FACT_TABLE)
    return read_facts(Warehouse(spark, source))
