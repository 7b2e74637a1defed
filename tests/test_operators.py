"""Test the generic DataFrame operators against brute-force reference results."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adloom.operators.chains import walk_chains
from adloom.operators.graphs import connected_components, trace_roots
from adloom.operators.joins import lookup_join, split_by_bloom_filter
from adloom.operators.merge import merge_rows
from adloom.operators.picking import first_per_key, last_per_key
from adloom.operators.sequences import assign_range_blocks, with_neighbours
from adloom.scratch import materialise
from tests.support import (
    SKEW_JOIN_CONF,
    get_executed_plan,
    make_df,
    sort_rows,
    rows,
    settings,
)


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark, "k int, n int, v string", [(1, 1, "a"), (1, 2, None), (None, 1, "b")]
    )
    assert rows(last_per_key(df, ["k"], ["n"])) == [(None, 1, "b"), (1, 2, None)]
    assert rows(first_per_key(df, ["k"], ["n"], ["v"], size=F.count("*"))) == [
        (None, "b", 1),
        (1, "a", 2),
    ]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS v"
    )
    with settings(spark, SKEW_JOIN_CONF):
        joined = lookup_join(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_executed_plan(
            joined.groupBy("k", "count").agg(F.max("v"))
        )


def test_merge_scans_target_values_once_and_uses_skew_join(spark):
    target = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS kept", "id AS v"
    )
    batch = spark.range(0, 70_000, 2).selectExpr("id AS k", "-id AS v")
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(merge_rows(materialise(target), batch, ["k"]))
    assert "skew=true" in plan
    assert plan.count("kept:string") == 1


def test_merge_shuffles_batch_once(spark):
    df = spark.range(100).selectExpr("id AS k", "id AS v", "id AS first")
    target = materialise(df.filter("k < 60"))
    batch = materialise(df).filter("k > 40")
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(merge_rows(target, batch, ["k"], ["first"]))
    assert any(
        "ReusedExchange" in line and "_update" in line for line in plan.splitlines()
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = make_df(spark, "k bigint", [(None,), (3,), *((n,) for n in range(500))])
    candidates, unmatched = split_by_bloom_filter(
        df, make_df(spark, "k int", [(None,), (3,), (-1,)]), ["k"]
    )
    assert rows(candidates) == [(None,), (3,), (3,)]
    assert rows(candidates.union(unmatched)) == rows(df)
    lower, upper = (
        spark.sql(f"SELECT '{letter}' COLLATE UTF8_LCASE AS k") for letter in "aA"
    )
    assert rows(split_by_bloom_filter(lower, upper, ["k"])[0]) == [("a",)]


CELL_VALUES = st.none() | st.integers(0, 3)


@pytest.mark.parametrize("hot_keys", [True, False])
@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(CELL_VALUES, CELL_VALUES, CELL_VALUES, CELL_VALUES)),
    st.lists(
        st.tuples(st.none() | st.integers(2, 5), CELL_VALUES, CELL_VALUES),
        unique_by=lambda row: row[0],
    ),
)
def test_merge_follows_sql_semantics(spark, hot_keys, target, batch):
    updates = {key: value for key, value, _ in batch if key is not None}
    target_keys = {row[0] for row in target} - {None}
    expected = [(key, updates.get(key, value), *rest) for key, value, *rest in target]
    expected += [(*row, None) for row in batch if row[0] not in target_keys]
    merged = merge_rows(
        make_df(spark, "k int, value int, protected int, unsupplied int", target),
        make_df(spark, "k int, value int, protected int", batch),
        ["k"],
        ["protected"],
        hot_keys=hot_keys,
    )
    assert rows(merged) == sort_rows(expected)


def test_with_neighbours_computes_lag_and_lead_across_blocks(spark):
    row_counts = {None: 3, "hot": 300, "lone": 1, "warm": 90}
    data = [
        (key, n, {"n": n}) for key, count in row_counts.items() for n in range(count)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with_blocks = assign_range_blocks(
            make_df(spark, "k string, n int, v struct<n:int>", data), ["k"], "n"
        )
    assert with_blocks.filter("k = 'hot'").select("block").distinct().count() > 3
    result = with_neighbours(with_blocks, ["k"], "n", "v")
    assert rows(
        result, "k", "position", "key_rows", "previous.n", "following.n"
    ) == sort_rows(
        (
            key,
            n + 1,
            row_counts[key],
            n - 1 if n else None,
            n + 1 if n + 1 < row_counts[key] else None,
        )
        for key, n, _ in data
    )


@pytest.mark.parametrize("max_links_in_row", [0, 6, 500])
def test_in_row_and_pointer_doubling_chain_traversals_match(spark, max_links_in_row):
    rng = random.Random(1)
    chains = [{n: n + 1 for n in range(20)} | {20: end} for end in (None, 7, 99)]
    for size in [1, 2, 3, 5, 9] * 8:
        nodes = rng.sample(range(size + 1), size)
        chains.append({node: rng.choice([None, *range(size + 1)]) for node in nodes})
    expected = []
    for chain_id, chain in enumerate(chains):
        path, node = [], 0
        while node in chain and node not in path:
            path.append(node)
            node = chain[node]
        outcome = (
            "loop" if node in path else f"end {path[-1]}" if node is None else "missing"
        )
        expected += [
            (chain_id, step, path_node, outcome)
            for step, path_node in enumerate(path, 1)
        ]
    links = make_df(
        spark,
        "chain int, node int, next_node int, is_first boolean, outcome string",
        [
            (chain_id, node, next_node, node == 0, f"end {node}")
            for chain_id, chain in enumerate(chains)
            for node, next_node in chain.items()
        ],
    )
    result = walk_chains(links, "chain", max_links_in_row)
    assert rows(result, "chain", "step", "node", "outcome") == sort_rows(expected)


def test_trace_roots_resolves_deep_chains_and_returns_null_for_cycles(spark, leftovers):
    chain_edges = [(0, None)] + [(n, n - 1) for n in range(1, 130)]
    rootless_edges = [
        (200, 200),
        (201, 202),
        (202, 203),
        (203, 201),
        (204, 201),
        (205, 204),
    ]
    result = trace_roots(
        make_df(spark, "node int, parent int", chain_edges + rootless_edges)
    )
    expected = [(n, 0, n) for n, _ in chain_edges] + [
        (n, None, None) for n, _ in rootless_edges
    ]
    assert rows(result) == sort_rows(expected)
    assert len(leftovers()) == 1


def test_connected_components_match_label_propagation(spark, leftovers):
    rng = random.Random(2)
    path = rng.sample(range(100), 60)
    edges = [*zip(path, path[1:]), (500, 500), *((n, 450) for n in range(400, 440))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result = connected_components(make_df(spark, "a int, b int", edges))
    assert rows(result) == sort_rows(labels.items())
    assert len(leftovers()) == 2
