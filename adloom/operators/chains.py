"""Traverse linked lists of any length, such as the pages of a paginated request.

Nearly all chains are short, so each is collected into a single row and traversed after one shuffle.
Chains that are too long for this are never collected: they are ranked by pointer doubling, using
O(log n) joins for a chain of length n.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.binding import let, evaluate_once
from adloom.operators.joins import lookup_join
from adloom.operators.picking import last_per_key
from adloom.scratch import IterationState, materialise

LOOP = "loop"
MISSING = "missing"
MAX_LINKS_IN_ROW = 500


def walk_chains(
    links: DataFrame, key: str, max_links_in_row: int = MAX_LINKS_IN_ROW
) -> DataFrame:
    """Return the links reachable from each chain's head, numbered by a 1-based `step`.

    `links` has one row per `key` and `node`, with `is_first`, `next_node` (null at the end of the
    chain), `outcome` (the status if the chain ends here) and any other columns. In the result,
    `outcome` applies to the whole chain: the last link's outcome, `LOOP` if the chain has a cycle,
    or `MISSING` if it points to a node that has no row.
    """
    links = materialise(links)
    long_chains = (
        links.groupBy(key).count().filter(F.col("count") > max_links_in_row).select(key)
    )
    if long_chains.isEmpty():
        return _walk_in_arrays(links, key)
    short_chain_links = _walk_in_arrays(
        lookup_join(links, long_chains, [key], "left_anti"), key
    )
    return short_chain_links.unionByName(
        _walk_by_doubling(lookup_join(links, long_chains, [key], "left_semi"), key)
    )


def _classify_chain_outcome(last_link: Column, next_has_link: Column) -> Column:
    return (
        F.when(last_link["next_node"].isNull(), last_link["outcome"])
        .when(next_has_link, LOOP)
        .otherwise(MISSING)
    )


def _walk_in_arrays(links: DataFrame, key: str) -> DataFrame:
    """Collect each chain's links into an array and traverse it by building a path of positions."""
    chain_links = F.col("gathered")
    successors = let(
        chain_links["node"],
        lambda nodes: F.transform(
            chain_links, lambda link: F.array_position(nodes, link["next_node"])
        ),
    )

    def build_path(next_positions: Column) -> Column:
        def extend_path(path: Column, _: Column) -> Column:
            next_pos = F.get(next_positions, F.element_at(path, -1).cast("int") - 1)
            is_unvisited = (next_pos > 0) & ~F.array_contains(path, next_pos)
            return F.when(is_unvisited, F.array_append(path, next_pos)).otherwise(path)

        return F.aggregate(
            chain_links,
            F.array(F.array_position(chain_links["is_first"], True)),
            extend_path,
        )

    visited = F.transform(
        let(successors, build_path), lambda pos: F.get(chain_links, pos.cast("int") - 1)
    )
    last_link = F.element_at("visited", -1)
    outcome = _classify_chain_outcome(
        last_link, F.array_contains("visited.node", last_link["next_node"])
    )
    columns = [name for name in links.columns if name != key]
    return (
        links.groupBy(key)
        .agg(F.collect_list(F.struct(*columns)).alias("gathered"))
        .filter(F.array_contains(chain_links["is_first"], True))
        .select(key, evaluate_once(visited).alias("visited"))
        .select(key, outcome.alias("chain_outcome"), "visited")
        .select(key, "chain_outcome", F.posexplode("visited").alias("index", "link"))
        .select(
            key,
            "link.*",
            "chain_outcome",
            (F.col("index") + 1).cast("bigint").alias("step"),
        )
        .withColumn("outcome", F.col("chain_outcome"))
        .drop("chain_outcome")
    )


def _walk_by_doubling(links: DataFrame, key: str) -> DataFrame:
    visited = links.join(_rank_by_doubling(links, key), [key, "node"])
    last_links = last_per_key(visited, [key], ["step"], ["next_node", "outcome"])
    existing_nodes = links.select(
        key, F.col("node").alias("next_node"), F.lit(True).alias("has_link")
    )
    outcomes = last_links.join(existing_nodes, [key, "next_node"], "left").select(
        key,
        _classify_chain_outcome(
            F.struct("next_node", "outcome"), F.col("has_link")
        ).alias("outcome"),
    )
    return lookup_join(visited.drop("outcome"), outcomes, [key])


def _rank_by_doubling(links: DataFrame, key: str) -> DataFrame:
    """Rank reachable nodes by pointer doubling and return `(key, node, step)`.

    At the start of each iteration, the first `stride` nodes of a chain are ranked and `jump` points
    `stride` links ahead. Ranks are propagated to the jump targets, then all jump distances double.
    """
    is_visited = F.col("step").isNotNull()
    nodes = links.select(
        key,
        "node",
        F.col("next_node").alias("jump"),
        F.when(F.col("is_first"), F.lit(1).cast("bigint")).alias("step"),
    )
    stride = 1
    made_progress = True
    state = IterationState()
    while made_progress:
        target_ranks = (
            nodes.filter(is_visited)
            .groupBy(key, F.col("jump").alias("node"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        next_jumps = nodes.select(
            key, F.col("node").alias("jump"), F.col("jump").alias("far")
        )
        joined = lookup_join(
            nodes.join(target_ranks, [key, "node"], "left"),
            next_jumps,
            [key, "jump"],
            "left",
        )
        nodes, made_progress = state.store(
            joined.select(
                key,
                "node",
                F.col("far").alias("jump"),
                F.coalesce("step", "arrival").alias("step"),
                (~is_visited & F.col("arrival").isNotNull()).alias("is_new"),
            ),
            F.col("is_new"),
        )
        stride *= 2
    return nodes.filter(is_visited).select(key, "node", "step")
