"""Test helpers for building small inputs and comparing results regardless of row order."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.sources.inputs import SCHEMAS
from adloom.sources.warehouse import Table

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows trigger skew handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def parse_timestamp(text):
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_fact_row(campaign_id, day_offset, **columns):
    """Build a fact table row whose `date_stop` is `day_offset` days after 2024-01-01."""
    start = parse_timestamp("2024-01-01")
    stop = start + timedelta(day_offset)
    key = {"campaign_id": campaign_id, "date_start": start, "date_stop": stop}
    return {**key, "extraction_timestamp": stop, **columns}


def make_landed_line(campaign_id, day_offset, **fields):
    """Build a landing-file JSON line with the same key as the corresponding `make_fact_row`."""
    stop = (parse_timestamp("2024-01-01") + timedelta(day_offset)).isoformat()
    key = {"campaign_id": campaign_id, "date_start": "2024-01-01", "date_stop": stop}
    return compact({**key, **fields})


def parse_schema(schema):
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _make_arrow_table(schema, values):
    schema = parse_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in values
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema)), schema


def make_df(spark, schema, values):
    """Create a DataFrame from tuples, or from dicts that may omit columns.

    `schema` is a DDL string or the name of an input table.
    """
    return spark.createDataFrame(
        *_make_arrow_table(SCHEMAS.get(str(schema), schema), values)
    )


def write_inputs(folder, tables):
    """Write all input tables to `folder`; those not in `tables` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, []))[0],
            folder / f"{name}.parquet",
        )
    return str(folder)


def _sort_key(row):
    def get_value_key(value):
        if isinstance(value, datetime) and value.tzinfo:
            value = value.astimezone(UTC)
        return value is not None, str(
            value.normalize() if isinstance(value, Decimal) else value
        )

    exact_keys = [get_value_key(value) for value in row if not isinstance(value, float)]
    return exact_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def sort_rows(tuples):
    """Sort tuples in the same order as `rows`."""
    return sorted(tuples, key=_sort_key)


def _to_sorted_tuples(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect a DataFrame as tuples, sorted by string representation with nulls first."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def evaluate_column_function(spark, function, texts):
    """Apply a column function to `texts` and return the results in input order."""
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    return (
        input_df.select(function(F.col("text")).alias("result"))
        .toArrow()[0]
        .to_pylist()
    )


def get_input_files(df):
    """Return the paths of the files containing the rows of `df`."""
    return {path for (path,) in rows(df.select(F.input_file_name()))}


def get_executed_plan(df):
    """Execute `df` and return the final physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


class ReadCounter:
    """Counts rows read from instrumented DataFrames, including repeated scans."""

    def __init__(self, spark):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self):
        return self._total.value

    def watch(self, source):
        accumulator = self._total
        return source.where(F.udf(lambda: accumulator.add(1) or True, "boolean")())

    def watch_tables(self, monkeypatch):
        original_read = Table.read_partitions
        monkeypatch.setattr(
            Table, "read_partitions", lambda *args: self.watch(original_read(*args))
        )


def run_duckdb(sql, data_dir):
    """Run SQL over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_matches_sql(df, sql, data_dir, tolerance=1e-12):
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    table = run_duckdb(sql, data_dir)
    assert df.columns == table.column_names
    actual = rows(df)
    expected = _to_sorted_tuples(table)
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            name: (actual_value, expected_value)
            for name, actual_value, expected_value in zip(
                table.column_names, actual_row, expected_row
            )
            if not _values_match(actual_value, expected_value, tolerance)
        }
        assert not differences, f"{differences} in the row that begins {actual_row[:4]}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, values):
    """Override the Spark session configuration for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
