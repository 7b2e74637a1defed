import random
from datetime import timedelta

import pytest

from adloom.ingest import fact_table, ledger
from adloom.ingest.fact_table import AuditError, LoadAudit, load_batch, open_fact_table
from adloom.ingest.records import parse_lines
from adloom.ingest.repair import BY_START_MONTH, repair_fact_table
from adloom.scratch import materialise
from adloom.sources.warehouse import Table, Warehouse, identity_partitioning
from tests.support import (
    ReadCounter,
    parse_timestamp,
    make_fact_row,
    get_input_files,
    make_df,
    sort_rows,
    make_landed_line,
    rows,
)

LATER_TIMESTAMP = parse_timestamp("2024-06-01")


def make_history_df(spark):
    return make_df(
        spark,
        "campaign_metrics",
        [make_fact_row("c", day, spend="1") for day in range(40)],
    )


def test_first_load_creates_table_and_upsert_preserves_extraction_timestamp(
    spark, warehouse
):
    fact = open_fact_table(warehouse)
    first_row = make_fact_row("a", 0, spend="1")
    assert load_batch(
        fact, make_df(spark, "campaign_metrics", [first_row])
    ) == LoadAudit(0, 1, 1, 0, 1)
    second_batch = [
        make_fact_row(campaign_id, 0, spend=None, extraction_timestamp=LATER_TIMESTAMP)
        for campaign_id in "ab"
    ]
    assert load_batch(
        fact, make_df(spark, "campaign_metrics", second_batch)
    ) == LoadAudit(1, 2, 1, 1, 2)
    assert rows(fact.read(), "campaign_id", "spend", "extraction_timestamp") == [
        ("a", None, first_row["extraction_timestamp"]),
        ("b", None, LATER_TIMESTAMP),
    ]


def load(fact, *batch):
    return load_batch(fact, make_df(fact.spark, "campaign_metrics", batch))


def test_closed_partition_is_rewritten_only_on_first_restatement(spark, warehouse):
    def get_closed_partition_files():
        return get_input_files(fact.read().filter("shelf <> 'open'"))

    fact = open_fact_table(warehouse, make_history_df(spark))
    initial_files = get_closed_partition_files()
    old_day_with_new_key = make_fact_row(
        "c", 9, date_start=parse_timestamp("2024-01-02")
    )
    load(fact, make_fact_row("c", 39), make_fact_row("c", 40), old_day_with_new_key)
    assert get_closed_partition_files() == initial_files
    load(fact, make_fact_row("c", 2, spend="8"))
    files_after_restatement = get_closed_partition_files()
    assert len(initial_files - files_after_restatement) == 1
    assert load(fact, make_fact_row("c", 2, spend="9")) == LoadAudit(42, 1, 0, 1, 42)
    assert get_closed_partition_files() == files_after_restatement


def test_restating_entire_partition_creates_no_duplicates(spark, warehouse):
    existing_df = make_df(
        spark, "campaign_metrics", [make_fact_row("c", 0), make_fact_row("c", 20)]
    )
    fact = open_fact_table(warehouse, existing_df)
    load(fact, make_fact_row("c", 0, spend="9"))
    assert rows(fact.read(), "spend") == [(None,), ("9",)]


def test_replaying_batch_that_emptied_a_partition_rewrites_only_open_partition(
    spark, warehouse
):
    existing_rows = [make_fact_row("c", day) for day in (0, 8, 9, 30)]
    fact = open_fact_table(warehouse, make_df(spark, "campaign_metrics", existing_rows))
    batch_df = make_df(spark, "campaign_metrics", existing_rows[:2])
    assert fact_table.merge_batch(fact, batch_df).shelves == [
        "2024-01-01",
        "2024-01-08",
        "open",
    ]
    assert fact_table.merge_batch(fact, batch_df).shelves == ["open"]
    assert rows(fact.read().groupBy("shelf").count()) == [
        ("2024-01-08", 1),
        ("open", 3),
    ]


def test_skewed_key_is_rewritten_by_multiple_tasks(spark, warehouse):
    single_row_df = make_df(spark, "campaign_metrics", [make_fact_row("c", 0)])
    duplicates_df = single_row_df.selectExpr(
        "*", "explode(sequence(1, 20000)) AS n"
    ).drop("n")
    fact = open_fact_table(warehouse, duplicates_df)
    assert load(fact, make_fact_row("c", 0, spend="1")) == LoadAudit(
        20_000, 1, 0, 1, 20_000
    )
    assert len(get_input_files(fact.read().filter("spend = '1'"))) >= 2


def test_loads_into_legacy_table_without_source_age(spark, warehouse):
    legacy_df = make_history_df(spark).selectExpr("*", "'open' AS shelf")
    warehouse.table("campaign_metrics", identity_partitioning("shelf")).replace(
        legacy_df
    )
    assert load(open_fact_table(warehouse), make_fact_row("c", 39)) == LoadAudit(
        40, 1, 0, 1, 40
    )


def test_old_rows_move_from_open_to_weekly_partitions(spark, warehouse):
    fact = open_fact_table(warehouse)
    load_batch(fact, make_history_df(spark))
    full_weeks = [(f"2024-01-{monday:02}", 7) for monday in range(1, 30, 7)]
    partition_counts = rows(fact.read().groupBy("shelf").count())
    assert partition_counts == [*full_weeks, ("2024-02-05", 2), ("open", 3)]


def test_random_upserts_match_dict_reference_model(spark, warehouse):
    rng = random.Random(3)
    fact = open_fact_table(warehouse)
    expected = {}
    for load_no, batch_size in enumerate([60, 5, 30, 1, 60]):
        keys = {
            (rng.choice("ab"), rng.randrange(20 + 4 * load_no))
            for _ in range(batch_size)
        }
        audit = load(fact, *(make_fact_row(*key, spend=str(load_no)) for key in keys))
        assert audit.inserted_rows == len(keys - expected.keys())
        expected.update(dict.fromkeys(keys, str(load_no)))
    assert rows(fact.read(), "campaign_id", "date_stop", "spend") == sort_rows(
        (key[0], make_fact_row(*key)["date_stop"], spend)
        for key, spend in expected.items()
    )


def test_load_scans_open_partition_once_to_plan_twice_to_merge_and_once_to_audit(
    spark, warehouse, monkeypatch
):
    existing_rows = [make_fact_row(f"c{n}", 0) for n in range(100)]
    fact = open_fact_table(warehouse, make_df(spark, "campaign_metrics", existing_rows))
    batch_df = materialise(
        make_df(
            spark, "campaign_metrics", [make_fact_row("c0", 0), make_fact_row("c0", 1)]
        )
    )
    counter = ReadCounter(spark)
    counter.watch_tables(monkeypatch)
    plan = fact_table.plan_load(fact, batch_df)
    assert counter.rows == 100
    fact_table.apply_load(fact, batch_df, plan)
    assert counter.rows == 100 + 2 * 100 + 101


def test_plan_counts_null_and_duplicate_keys_with_join_semantics(spark, warehouse):
    def plan_batch(*batch):
        return fact_table.plan_load(fact, make_df(spark, "campaign_metrics", batch))

    null_key_rows = [make_fact_row(None, 30), make_fact_row("c", 90, date_start=None)]
    existing_rows = [make_fact_row("c", day) for day in (0, 0, 1, 8, 27, 30, 30)]
    fact = open_fact_table(
        warehouse, make_df(spark, "campaign_metrics", existing_rows + null_key_rows)
    )
    assert plan_batch() == (["open"], 2, 0, 0, False)
    assert plan_batch(*null_key_rows, *null_key_rows, make_fact_row("new", 0)) == (
        ["open"],
        2,
        5,
        0,
        False,
    )
    assert plan_batch(make_fact_row("c", 30), make_fact_row("c", 30)) == (
        ["open"],
        4,
        2,
        2,
        False,
    )
    assert plan_batch(make_fact_row("c", 0), make_fact_row("c", 9)) == (
        ["2024-01-01", "open"],
        5,
        2,
        1,
        False,
    )
    assert plan_batch(make_fact_row("c", 27), make_fact_row("c", 30)) == (
        ["2024-01-22", "open"],
        3,
        2,
        2,
        False,
    )


def test_load_that_loses_rows_raises_audit_error(spark, warehouse, monkeypatch):
    monkeypatch.setattr(fact_table, "merge_rows", lambda existing_df, *_: existing_df)
    with pytest.raises(AuditError):
        load_batch(open_fact_table(warehouse), make_history_df(spark))


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def crash_among_the_files(table, *_):
    table.spark.sql(f"TRUNCATE TABLE {table.name} PARTITION (shelf = 'open')")
    raise SimulatedCrash


@pytest.mark.parametrize(
    "moment", ["before the merge", "inside the merge", "after the merge"]
)
def test_interrupted_load_resumes_with_same_table_and_ledger(
    spark, warehouse, monkeypatch, leftovers, moment
):
    second_run_at = LATER_TIMESTAMP + timedelta(hours=1)
    runs = [(8, LATER_TIMESTAMP, None), (7, second_run_at, None)]
    files = [
        (1, "p/", 8, "m", "p/1", LATER_TIMESTAMP),
        (2, "p/", 7, "m", "p/2", second_run_at),
    ]
    # The truncated line is synthetic test data.
    lines = [
        (1, 1, make_landed_line("a", 0, spend="2")),
        (1, 2, make_landed_line("b", 0, spend="3")),
        (1, 3, "{"),
    ]
    lines += [(2, 1, make_landed_line("b", 0, spend="4"))]

    def run_load(session, **options):
        reopened_warehouse = Warehouse(session, warehouse.database)
        tables = open_fact_table(reopened_warehouse), reopened_warehouse.table("ledger")
        inputs = {"sync_runs": runs, "landing_files": files, "landing_lines": lines}
        ledger.load_pending_runs(
            *tables, *(make_df(session, *item) for item in inputs.items()), **options
        )
        return tables

    existing_row = make_fact_row("a", 0, spend="1")
    open_fact_table(warehouse, make_df(spark, "campaign_metrics", [existing_row]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if moment == "before the merge":
            patch.setattr(ledger, "apply_load", crash)
        if moment == "inside the merge":
            patch.setattr(Table, "_swap", crash_among_the_files)
        run_load(spark, after_merge=crash)
    fact, ledger_table = run_load(spark.newSession())

    assert rows(ledger.get_finished_loads(ledger_table)) == [
        (7, 1, 0, 2, 1, 0, 1, 2),
        (8, 1, 1, 1, 2, 1, 1, 2),
    ]
    assert rows(fact.read(), "campaign_id", "spend", "extraction_timestamp") == [
        ("a", "2", existing_row["extraction_timestamp"]),
        ("b", "4", LATER_TIMESTAMP),
    ]
    # The directory used to recover an interrupted swap belongs to the earlier attempt, so it is kept.
    assert len(leftovers()) == (moment == "inside the merge")


def test_crash_in_first_load_leaves_later_runs_unparsed(spark, warehouse, monkeypatch):
    def parse_lines_spy(df, fields):
        parsed_run_ids.extend(rows(df, "run_id"))
        return parse_lines(df, fields)

    parsed_run_ids, run_ids = [], range(4)
    monkeypatch.setattr(ledger, "parse_lines", parse_lines_spy)
    fact = open_fact_table(warehouse)
    ledger_table = warehouse.table("ledger")
    runs_df = make_df(spark, "sync_runs", [(n, LATER_TIMESTAMP, None) for n in run_ids])
    files_df = make_df(
        spark,
        "landing_files",
        [(n, "p/", n, "m", f"p/{n}", LATER_TIMESTAMP) for n in run_ids],
    )
    lines_df = make_df(
        spark, "landing_lines", [(n, 1, make_landed_line("a", n)) for n in run_ids]
    )
    with pytest.raises(SimulatedCrash):
        ledger.load_pending_runs(fact, ledger_table, runs_df, files_df, lines_df, crash)
    assert parsed_run_ids == [(0,)]


def test_resumed_load_includes_late_arriving_file(spark, warehouse):
    fact = open_fact_table(warehouse)
    ledger_table = warehouse.table("ledger")
    runs_df = make_df(spark, "sync_runs", [(1, LATER_TIMESTAMP, None)])
    files_df = make_df(
        spark,
        "landing_files",
        [(n, "p/", 1, "m", f"p/{n}", LATER_TIMESTAMP) for n in (1, 2)],
    )
    lines_df = make_df(
        spark,
        "landing_lines",
        [(1, 1, make_landed_line("a", 0)), (2, 1, make_landed_line("b", 0))],
    )
    with pytest.raises(SimulatedCrash):
        ledger.load_pending_runs(
            fact, ledger_table, runs_df, files_df.filter("file_id = 1"), lines_df, crash
        )
    ledger.load_pending_runs(fact, ledger_table, runs_df, files_df, lines_df)
    assert rows(ledger.get_finished_loads(ledger_table)) == [(1, 2, 0, 0, 2, 2, 0, 2)]


def test_restart_reads_row_count_from_ledger_and_counts_all_rejected_lines(
    spark, warehouse, monkeypatch
):
    fact = open_fact_table(warehouse, make_history_df(spark))
    ledger_table = warehouse.table("ledger")
    runs_df = make_df(spark, "sync_runs", [(n, LATER_TIMESTAMP, None) for n in (1, 2)])
    files_df = make_df(
        spark,
        "landing_files",
        [(n, "p/", n, "m", f"p/{n}", LATER_TIMESTAMP) for n in (1, 2)],
    )
    # The invalid lines are synthetic test data. The second run's file is empty.
    texts = [
        make_landed_line("a", 0),
        make_landed_line(None, 0),
        make_landed_line("a", 1, date_start="soon"),
        "{",
        " ",
        None,
    ]
    lines_df = make_df(
        spark,
        "landing_lines",
        [(1, *numbered_line) for numbered_line in enumerate(texts)] * 2,
    )
    with pytest.raises(SimulatedCrash):
        ledger.load_pending_runs(fact, ledger_table, runs_df, files_df, lines_df, crash)
    monkeypatch.setattr(ledger, "count_rows", crash)
    ledger.load_pending_runs(fact, ledger_table, runs_df, files_df, lines_df)
    assert rows(ledger.get_finished_loads(ledger_table)) == [
        (1, 1, 6, 40, 1, 1, 0, 41),
        (2, 1, 0, 41, 0, 0, 0, 41),
    ]


def test_repair_keeps_latest_row_with_earliest_timestamp_and_is_idempotent(
    spark, warehouse
):
    first_row = make_fact_row("a", 0, spend="1")
    dirty_rows = [
        first_row,
        make_fact_row("a", 0, spend="2", extraction_timestamp=LATER_TIMESTAMP),
        make_fact_row(None, 0),
    ]
    repaired = warehouse.table("repaired", BY_START_MONTH)
    rejects = warehouse.table("rejects")
    repair_fact_table(make_df(spark, "campaign_metrics", dirty_rows), repaired, rejects)
    assert rows(repaired.read(), "spend", "extraction_timestamp") == [
        ("2", first_row["extraction_timestamp"])
    ]
    assert rows(rejects.read(), "spend", "reason") == [
        (None, "null_key"),
        ("1", "surplus"),
    ]
    rerun_report_df = repair_fact_table(
        repaired.read(), warehouse.table("again", BY_START_MONTH), rejects
    )
    assert rows(rerun_report_df, "rows_before", "rows_after") == [(1, 1)]
