from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter

from adloom.operators.merge import DuplicateKeyError, merge_rows
from adloom.scratch import move_files
from adloom.sources.loads import (
    TableExistsError,
    append_batch,
    truncate_and_load,
    upsert,
)
from adloom.sources.warehouse import Table, Warehouse, identity_partitioning, run_sql
from tests.support import (
    parse_timestamp,
    get_input_files,
    make_df,
    rows,
    parse_schema,
    settings,
)

KEY_VALUE_SCHEMA = "k bigint, v string"


def test_append_keeps_duplicates_and_flattens_columns(spark, warehouse):
    table = warehouse.table("log")
    batch = make_df(
        spark,
        "t timestamp, l array<int>",
        [(parse_timestamp("2024-03-10T02:30:00.9"), [1, None])],
    )
    assert append_batch(table, batch) and append_batch(table, batch)
    assert rows(table.read()) == [(datetime(2024, 3, 10, 2, 30), "[1,null]")] * 2


@pytest.mark.parametrize("mode", ["append", "replace", "fail"])
def test_empty_batch_is_noop(spark, warehouse, mode):
    table = warehouse.table("log")
    empty_df = make_df(spark, KEY_VALUE_SCHEMA, [])
    assert not append_batch(table, empty_df, mode) and not table.exists()
    append_batch(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), mode)
    assert not append_batch(table, empty_df, mode)
    assert rows(table.read()) == [(1, "a")]


def test_replace_mode_overwrites_and_fail_mode_preserves_table(spark, warehouse):
    table = warehouse.table("log")
    append_batch(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    append_batch(table, table.read().selectExpr("k + 1 AS other"), "replace")
    with pytest.raises(TableExistsError):
        append_batch(table, make_df(spark, "other bigint", [(3,)]), "fail")
    with pytest.raises(ValueError, match="no columns"):
        append_batch(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    assert rows(table.read()) == [(2,)]


@pytest.mark.parametrize(
    ("owner", "step", "survivor"),
    [(DataFrameWriter, "saveAsTable", "old"), (Table, "_promote_successor", "new")],
)
def test_failed_replace_leaves_either_old_or_new_rows(
    spark, warehouse, monkeypatch, owner, step, survivor
):
    table = warehouse.table("pairs", identity_partitioning("k"))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, Mock(side_effect=OSError("lost the file system")))
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(2, "later")]))
    assert rows(table.read(), "k", "v") == [(1, survivor), (2, "later")]


def test_rewrite_drops_emptied_partitions_in_orc_table(spark):
    table = Warehouse.open(spark, format="orc").table(
        "pairs", identity_partitioning("k")
    )
    table.append(
        make_df(spark, KEY_VALUE_SCHEMA, [(None, "a"), (1, "a"), (2, "b"), (3, "a")])
    )
    table.rewrite([None, 1, 2], lambda df: df.filter("v = 'b'"))
    table.rewrite([2], lambda df: df.limit(0))
    assert rows(table.read(), "k") == [(3,)]
    assert all(path.endswith(".orc") for path in get_input_files(table.read()))


def test_truncate_preserves_schema_and_clears_all_partitions(spark, warehouse):
    table = warehouse.table("typed", identity_partitioning("k"))
    table.append(make_df(spark, "v string, k bigint", [("a", 1), ("b", 2)]))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        truncate_and_load(table, make_df(spark, "k string, extra int", [("3.0", 9)]))
    assert rows(table.read()) == [(None, 3)]
    truncate_and_load(table, make_df(spark, KEY_VALUE_SCHEMA, []))
    assert rows(table.read()) == []


def test_truncate_requires_table_and_preserves_rows_on_batch_failure(spark, warehouse):
    table = warehouse.table("typed")
    batch = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    with pytest.raises(AnalysisException):
        truncate_and_load(table, batch)
    table.append(batch)
    with pytest.raises(PySparkException):
        truncate_and_load(table, spark.range(1).selectExpr("1 DIV id AS k"))
    assert rows(table.read()) == [(1, "a")]


def test_upsert_coerces_keys_and_values(spark, warehouse):
    table = warehouse.table("typed")
    schema = parse_schema(
        "k bigint, x double, d decimal(38,9), t timestamp_ntz, day date, s string"
    )
    source_schema = "k string, x string, d double, t timestamp, day string, s double"
    nan = float("nan")
    upsert(
        table,
        make_df(spark, source_schema, [("1", "abc", nan, None, "junk", nan)]),
        ["k"],
        schema=schema,
    )
    assert rows(table.read()) == [(1, None, None, None, None, None)]
    update_row = (
        " 1.0",
        "2.5",
        0.25,
        parse_timestamp("2024-03-10T02:30:00"),
        "2024-06-02T01:00:00+0700",
        1.5,
    )
    upsert(table, make_df(spark, source_schema, [update_row]), ["k"])
    assert rows(table.read()) == [
        (1, 2.5, Decimal("0.25"), datetime(2024, 3, 10, 2, 30), date(2024, 6, 1), "1.5")
    ]


def test_upsert_rejects_duplicate_keys_but_inserts_all_null_keys(
    spark, warehouse, leftovers
):
    table = warehouse.table("pairs")
    for _ in range(2):
        upsert(
            table,
            make_df(spark, KEY_VALUE_SCHEMA, [(None, "a"), (None, "a"), (1, "b")]),
            ["k"],
        )
    with pytest.raises(DuplicateKeyError):
        upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "c"), (1, "d")]), ["k"])
    assert rows(table.read()) == [(None, "a")] * 4 + [(1, "b")]
    assert not leftovers()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("pairs", identity_partitioning("k"))
    upsert(
        table,
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]),
        ["k"],
    )
    original_files = get_input_files(table.read().filter("k = 1"))
    upsert(
        table,
        make_df(spark, KEY_VALUE_SCHEMA, [(2, None), (3, "d"), (None, "e")]),
        ["k"],
    )
    assert get_input_files(table.read().filter("k = 1")) == original_files
    assert rows(table.read(), "k", "v") == [
        (None, "c"),
        (None, "e"),
        (1, "a"),
        (2, None),
        (3, "d"),
    ]


def test_upsert_joins_only_candidate_rows(spark, warehouse, monkeypatch):
    def merge_rows_spy(target, *args):
        target_row_counts.append(target.count())
        return merge_rows(target, *args)

    table = warehouse.table("pairs")
    target_row_counts = []
    table.append(spark.range(1000).selectExpr("id AS k", "'old' AS v"))
    monkeypatch.setattr("adloom.sources.loads.merge_rows", merge_rows_spy)
    upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(7, "new"), (1000, "new")]), ["k"])
    assert target_row_counts == [1]
    assert rows(table.read().groupBy("v").count()) == [("new", 2), ("old", 999)]


def test_upsert_rejects_non_key_or_mismatched_partitioning(spark, warehouse):
    batch = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    with pytest.raises(ValueError, match="one of the keys"):
        upsert(warehouse.table("pairs", identity_partitioning("v")), batch, ["k"])
    with pytest.raises(ValueError, match="partitioned by"):
        upsert(warehouse.table("pairs"), batch, ["k"])


def test_rewrite_recovers_from_failure_during_overwrite(spark, warehouse, monkeypatch):
    def truncate_then_fail(table, *_):
        spark.sql(f"TRUNCATE TABLE {table.name}")
        raise OSError("lost the file system")

    table = warehouse.table("pairs")
    upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), ["k"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_insert", truncate_then_fail)
        upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]), ["k"])
    upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(3, "c")]), ["k"])
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_partition_rewrite_writes_rows_once(spark, warehouse, monkeypatch, leftovers):
    table = warehouse.table("pairs", identity_partitioning("v"))
    table.append(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, None), (2, "007"), (3, "a/b c%"), (4, "x"), (5, "y")],
        )
    )
    monkeypatch.setattr(
        Table, "_insert", Mock(side_effect=AssertionError("a second write"))
    )
    table.rewrite(
        [None, "007", "a/b c%", "x"],
        lambda df: df.filter("k < 4").selectExpr("k + 5 AS k", "v"),
    )
    assert rows(table.read()) == [(5, "y"), (6, None), (7, "007"), (8, "a/b c%")]
    assert not leftovers()


def test_rewrite_recovers_from_failure_between_file_moves(
    spark, warehouse, monkeypatch
):
    def move_one_then_fail(session, path, files, folder):
        move_files(session, path, files[:1], folder)
        raise OSError("lost the file system")

    table = warehouse.table("pairs", identity_partitioning("k"))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("adloom.sources.warehouse.move_files", move_one_then_fail)
        upsert(
            table,
            make_df(spark, KEY_VALUE_SCHEMA, [(1, "c"), (2, "d"), (3, "e")]),
            ["k"],
        )
    table.recover()
    assert rows(table.read(), "k", "v") == [(1, "c"), (2, "d"), (3, "e")]


@pytest.mark.parametrize("value", ["open", "a/b=c", None])
def test_rewrite_of_single_nonempty_partition_preserves_partition_value(
    spark, warehouse, value
):
    table = warehouse.table("t", identity_partitioning("k"))
    table.append(make_df(spark, "v int, k string", [(1, value), (5, "other")]))
    table.rewrite([value], lambda df: df.selectExpr("v + 1 AS v", "k"), occupied=True)
    assert rows(table.read()) == [(2, value), (5, "other")]


def test_rewrite_preserves_existing_rows_when_staged_files_are_missing(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("pairs", identity_partitioning("k"))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    monkeypatch.setattr(
        "adloom.sources.warehouse.staged_files", Mock(side_effect=[["k=1/f"], []])
    )
    with pytest.raises(OSError, match="missing"):
        upsert(table, make_df(spark, KEY_VALUE_SCHEMA, [(1, "b")]), ["k"])
    assert rows(table.read(), "k", "v") == [(1, "a")]


def test_sql_binds_parameters_and_raises_on_failure(spark, warehouse):
    table = warehouse.table("pairs")
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "' OR '' = '")]))
    statement = f"SELECT k FROM {table.name} WHERE v = :wanted"
    assert rows(run_sql(spark, statement, {"wanted": "' OR '' = '"})) == [(2,)]
    with pytest.raises(AnalysisException):
        run_sql(spark, f"SELECT missing FROM {table.name}")


def test_attach_registers_table_with_description(spark, warehouse, tmp_path):
    make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]).write.parquet(str(tmp_path / "pairs"))
    table = warehouse.table("pairs")
    table.attach(str(tmp_path / "pairs"), "Some pairs")
    assert (table.description(), rows(table.read())) == ("Some pairs", [(1, "a")])
