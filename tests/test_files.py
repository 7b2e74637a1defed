"""Tests for landing files, CSV files and scratch storage."""

import json
import os
from datetime import timedelta
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from adloom.ingest import records
from adloom.ingest.deliveries import load_latest_deliveries
from adloom.ingest.fact_table import read_facts
from adloom.scratch import CHECKPOINT_DIR_CONF, scratch_path
from adloom.sources import landing
from adloom.sources.csv_files import read_csv, write_csv
from adloom.sources.roster import read_roster_sheet, get_roster_sources
from tests.support import (
    parse_timestamp,
    make_df,
    sort_rows,
    make_landed_line,
    rows,
    settings,
)

MAY_FIRST = parse_timestamp("2024-05-01")


def deliver(path, updated_at, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    os.utime(path, (updated_at, updated_at))


@pytest.mark.parametrize(
    ("per", "expected"),
    [
        (("prefix", "bm_id"), ["late", "other", "part 1", "part 2"]),
        (("prefix",), ["late", "part 1", "part 2"]),
    ],
)
def test_loads_only_latest_deliveries(warehouse, tmp_path, per, expected):
    deliver(
        tmp_path / "old/2024-01-02 07:00:00+07:00/m1.jsonl",
        200,
        make_landed_line("superseded", 0),
    )
    deliver(
        tmp_path / "old/2024-01-01 07:00:00+07:00/m1.jsonl",
        300,
        make_landed_line("late", 0),
    )
    deliver(tmp_path / "old/[1] 50%/m2.jsonl", 100, make_landed_line("other", 0))
    deliver(
        tmp_path / "new/run_id=1/part-0.json", 100, make_landed_line("superseded", 0)
    )
    deliver(tmp_path / "new/run_id=2/part-0.json", 90, make_landed_line("part 1", 0))
    deliver(tmp_path / "new/run_id=2/part-1.json", 110, make_landed_line("part 2", 0))
    load_latest_deliveries(
        warehouse,
        [str(tmp_path / prefix) for prefix in ("old", "new", "absent")],
        MAY_FIRST,
        per,
    )
    assert [
        campaign_id for (campaign_id,) in rows(read_facts(warehouse), "campaign_id")
    ] == expected


def test_manager_missing_from_latest_run_is_still_loaded(spark, warehouse, tmp_path):
    schema = "run_id bigint, bm_id string, campaign_id string, date_start string, date_stop string"
    for run_rows in (
        [(1, "m1", "superseded"), (1, "m2", "only")],
        [(2, "m1", "newest")],
    ):
        insights_df = make_df(
            spark, schema, [(*row, "2024-01-01", "2024-01-02") for row in run_rows]
        )
        landing.land_insights(insights_df, str(tmp_path))
    assert (
        load_latest_deliveries(warehouse, [str(tmp_path)], MAY_FIRST).inserted_rows == 2
    )
    assert rows(read_facts(warehouse), "campaign_id") == [("newest",), ("only",)]


def test_partially_written_delivery_is_reloaded(warehouse, tmp_path):
    for part, updated_at in enumerate([200, 100]):
        deliver(
            tmp_path / f"run_id=1/part-{part}.json",
            updated_at,
            make_landed_line(f"c{part}", 0, bm_id="m"),
        )
        assert (
            load_latest_deliveries(warehouse, [str(tmp_path)], MAY_FIRST).inserted_rows
            == 1
        )


def test_incremental_load_skips_loaded_files_and_stops_listing_old_runs(
    warehouse, tmp_path, monkeypatch
):
    listed_dirs = []
    original_list_files = landing.list_files

    def list_files_spy(spark, folders):
        listed_dirs[:] = sorted(folder.rpartition("/")[2] for folder in folders)
        return original_list_files(spark, folders)

    def run_load(day):
        return load_latest_deliveries(
            warehouse, [str(tmp_path)], MAY_FIRST + timedelta(day)
        ).staged_rows

    monkeypatch.setattr(landing, "list_files", list_files_spy)
    # The truncated lines are synthetic test data.
    deliver(tmp_path / "1/m1.jsonl", 100, make_landed_line("a", 0, spend="1"), "{first")
    assert run_load(0) == 1
    deliver(
        tmp_path / "2/m1.jsonl", 300, make_landed_line("a", 0, spend="2"), "{second"
    )
    assert (run_load(5), listed_dirs) == (1, ["2"])
    deliver(
        tmp_path / "1/m2.jsonl",
        200,
        make_landed_line("a", 0, spend="stale"),
        make_landed_line("b", 0),
    )
    assert (run_load(6), listed_dirs) == (2, ["1", "2"])
    assert (run_load(20), listed_dirs) == (0, [])
    assert rows(read_facts(warehouse), "campaign_id", "spend") == [
        ("a", "2"),
        ("b", None),
    ]
    rejected_df = warehouse.table("rejected_lines").read()
    assert rows(rejected_df, "line_text") == [("{first",), ("{second",)]


def test_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    deliver(
        tmp_path / "1/m.jsonl",
        100,
        *(make_landed_line("c", 0, spend=str(n)) for n in range(300)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = landing.read_lines(spark, [str(tmp_path)])
        assert lines_df.rdd.getNumPartitions() > 3
        assert rows(records.get_latest_records(lines_df), "spend") == [("299",)]


def test_landing_rerun_overwrites_only_matching_partition(spark, tmp_path):
    schema = "run_id bigint, bm_id string, campaign_name string, spend string"
    initial_rows = [(1, "007", "Tết 🔥", None), (1, "a+b/c ", "old", "1")]
    landing.land_insights(
        make_df(spark, schema, initial_rows), str(tmp_path), per_manager=True
    )
    rerun_rows = [(1, "a+b/c ", "new", "2")]
    landing.land_insights(
        make_df(spark, schema, rerun_rows), str(tmp_path), per_manager=True
    )
    landed_df = landing.read_insights(
        spark, str(tmp_path), "run_id bigint, bm_id string"
    )
    assert rows(landed_df, "bm_id", "campaign_name") == [
        ("007", "Tết 🔥"),
        ("a+b/c ", "new"),
    ]
    assert rows(landing.list_files(spark, [str(tmp_path)]), "bm_id") == [
        ("007",),
        ("a+b/c ",),
    ]
    (file,) = tmp_path.glob("*/bm_id=007/*.json")
    assert json.loads(file.read_text()) == {"campaign_name": "Tết 🔥", "spend": None}


CELL_VALUES = st.none() | st.text(
    st.sampled_from("a ,\"\\\n\r\t#'é🔥\0\ufeff"), max_size=5
)


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELL_VALUES, CELL_VALUES), min_size=60, max_size=100))
def test_csv_round_trip_preserves_strings(spark, values):
    path = scratch_path(spark, "csv")
    schema = "a string, b string"
    write_csv(make_df(spark, schema, values), path)
    assert rows(read_csv(spark, path, schema)) == sort_rows(values)


def test_roster_returns_last_token_per_manager(spark, tmp_path):
    (tmp_path / "roster.csv").write_bytes(
        b"Managers\r\nID,Token\r\nm1,old\r\n,x\r\nm1,new,note\r\nm2\r\n"
    )
    roster_df = read_roster_sheet(spark, str(tmp_path / "roster.csv"))
    assert rows(get_roster_sources(roster_df, header_rows=2)) == [
        ("m1", "new"),
        ("m2", ""),
    ]


def test_scratch_path_uses_session_checkpoint_dir():
    mock_spark = Mock(conf={CHECKPOINT_DIR_CONF: "hdfs://shared/folder/"})
    assert scratch_path(mock_spark, "x").startswith("hdfs://shared/folder/adloom-x-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        scratch_path(mock_spark, "x")
