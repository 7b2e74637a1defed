from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from adloom.ingest import entities
from adloom.plans import entities_sql, landing_sql
from adloom.plans.entities import campaign_setting_history
from adloom.plans.landing import restatement_history
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    compact,
    get_input_files,
    make_df,
    rows,
    settings,
)

NOON = parse_timestamp("2024-05-01T12:00:00")


def make_payloads_df(spark, *values):
    return make_df(spark, "campaign_payloads", values)


def test_dimension_keeps_latest_version_regardless_of_batch_order(spark, warehouse):
    dimension = entities.get_dimension_table(warehouse, "campaign")
    rejects = warehouse.table("rejects")
    # The truncated payload is synthetic test data.
    newer = [
        (1, None, NOON, '{"id":7,"owner":"x","note":[1]}'),
        (2, "m", NOON, '{"name":"n"}'),
    ]
    older = [
        (3, "m", NOON - timedelta(1), '{"id":"7","name":"old"}'),
        (4, "m", NOON, '{"id":'),
    ]
    for batch in (newer, older):
        entities.load_dimension(
            dimension,
            rejects,
            make_payloads_df(spark, *batch),
            ["id", "name", "owner"],
            overrides={"owner": F.col("bm_id")},
        )
    assert rows(dimension.read().drop("version")) == [
        ("7", None, None, [("note", "[1]")])
    ]
    assert rows(rejects.read(), "payload", "reason") == [
        ('{"id":', "malformed"),
        ('{"name":"n"}', "no_id"),
    ]


def test_small_batch_preserves_dimension_files_until_compaction(spark, warehouse):
    def load_accounts(ids, day):
        payloads = [
            (n, "m", NOON + timedelta(day), compact({"id": n, "name": day}))
            for n in ids
        ]
        entities.load_entities(warehouse, "account", make_payloads_df(spark, *payloads))
        return rows(dimension.log.read().groupBy("layer").count())

    dimension = entities.get_dimension_table(warehouse, "account")
    assert (
        load_accounts(range(100), 1) == load_accounts(range(100), 0) == [("base", 100)]
    )
    initial_files = get_input_files(dimension.log.read())
    assert load_accounts(range(70, 110), 2) == [("base", 100), ("recent", 40)]
    assert initial_files < get_input_files(dimension.log.read())
    count_by_name_sql = "SELECT name, count(*) FROM account_dimension GROUP BY name"
    assert rows(warehouse.sql(count_by_name_sql)) == [("1", 70), ("2", 40)]
    assert load_accounts(range(80), 3) == [("base", 110)]
    assert rows(warehouse.sql(count_by_name_sql)) == [("2", 30), ("3", 80)]


def test_account_and_manager_id_collision_does_not_connect_managers(spark):
    edges = [("a", "b"), ("b", "x"), ("c", "x"), ("c", "y"), ("d", "y"), ("d", "y")]
    payloads = [
        (n, manager, NOON, compact({"id": account}))
        for n, (manager, account) in enumerate(edges)
    ]
    assert rows(
        entities.find_connected_managers(make_payloads_df(spark, *payloads))
    ) == [
        ("a", "a", 1, 1, 1),
        ("b", "b", 3, 2, 1),
        ("c", "b", 3, 2, 2),
        ("d", "b", 3, 2, 1),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            campaign_setting_history, entities_sql.SETTING_HISTORY, id="settings"
        ),
        pytest.param(restatement_history, landing_sql.RESTATEMENTS, id="restatements"),
    ],
)
def test_history_jobs_match_sql_with_many_shuffle_partitions(
    spark, awkward_dir, job, sql
):
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with settings(spark, many_partitions_conf):
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
