"""Find roots and connected components in O(log n) iterations for a graph of size n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import lookup_join
from adloom.scratch import IterationState, scratch_scope


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Follow `(node, parent)` pointers to each node's root and return `(node, root, depth)`.

    Each node must have one row, and its parent must be null or an existing node. Nodes that are on
    a cycle or lead into one get a null root and depth. Uses pointer doubling: each iteration
    replaces a node's current ancestor with that ancestor's ancestor.
    """
    is_unresolved = ~F.col("rooted")
    state = IterationState()
    pointers, unresolved_count = state.store(
        nodes.select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            F.col("parent").isNotNull().cast("bigint").alias("depth"),
            F.col("parent").isNull().alias("rooted"),
        ),
        is_unresolved,
    )
    while unresolved_count:
        ancestors = pointers.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "rooted").alias("above"),
        )
        next_pointers = lookup_join(
            pointers.filter(is_unresolved), ancestors, ["ancestor"]
        ).selectExpr(
            "node", "above.ancestor", "depth + above.depth AS depth", "above.rooted"
        )
        pointers, remaining_count = state.store(
            pointers.filter("rooted").unionByName(next_pointers), is_unresolved
        )
        # Depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    return pointers.select(
        "node",
        F.when(F.col("rooted"), F.col("ancestor")).alias("root"),
        F.when(F.col("rooted"), F.col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected edges `(a, b)`, labelled by the minimum node ID.

    Each iteration makes a node's smallest neighbour its parent, if smaller than the node itself, and
    contracts the resulting trees. The number of nodes with edges at least halves every two iterations.
    """
    is_not_self_loop = F.col("a") != F.col("b")
    edge_state = IterationState()
    label_state = IterationState()
    edges, edge_count = edge_state.store(edges.distinct(), is_not_self_loop)
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    while edge_count:
        edges = edges.filter(is_not_self_loop)
        parents = (
            edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.least("a", "b").alias("low"),
            )
            .groupBy("node")
            .agg(
                F.min(F.when(F.col("low") < F.col("node"), F.col("low"))).alias(
                    "parent"
                )
            )
        )
        with scratch_scope():
            roots = trace_roots(parents)
            labels, _ = label_state.store(
                _contract(labels, "component", roots), F.lit(True)
            )
            contracted = _contract(_contract(edges, "a", roots), "b", roots)
            edges, edge_count = edge_state.store(
                contracted.distinct(), is_not_self_loop
            )
    return labels


def _contract(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots."""
    joined = lookup_join(
        df, roots.select(F.col("node").alias(column), "root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
