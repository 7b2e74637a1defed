"""Build ad account and campaign tables from fetched JSON payloads.

A *version* is a payload that is a JSON object with an `id`. The versions of an id are ordered by
fetch time, and the latest is its *current version*.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.fields import ACCOUNT_FIELDS, CAMPAIGN_FIELDS
from adloom.functions.binding import evaluate_once
from adloom.functions.json_text import parse_json_map, parse_json_fields
from adloom.operators.graphs import connected_components, trace_roots
from adloom.operators.joins import lookup_join
from adloom.operators.picking import last_per_key
from adloom.operators.sequences import assign_range_blocks, with_neighbours
from adloom.scratch import materialise, staged
from adloom.sources.versioned import VERSION_COLUMN, VersionedTable
from adloom.sources.warehouse import Table, Warehouse

VERSION_ORDER = ("fetched_at", "payload_id")
ENTITY_FIELDS = {"account": ACCOUNT_FIELDS, "campaign": CAMPAIGN_FIELDS}
FETCH_COLUMNS = ("bm_id", "fetched_at")
SETTINGS = ("name", "status", "daily_budget", "lifetime_budget")


def parse_versions(payloads: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace `payload` with string columns for `id` and `fields`, dropping rows without an id."""
    return (
        payloads.withColumn(
            "members",
            evaluate_once(parse_json_fields(F.col("payload"), ["id", *fields])),
        )
        .select("*", "members.*")
        .drop("payload", "members")
        .filter(F.col("id").isNotNull())
    )


def get_current_versions(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `id` and `fields` from each entity's current version."""
    return last_per_key(parse_versions(payloads, fields), ["id"], VERSION_ORDER, fields)


def load_dimension(
    dimension: VersionedTable,
    rejects_table: Table,
    payloads: DataFrame,
    fields: Sequence[str],
    overrides: Mapping[str, Column] | None = None,
) -> None:
    """Upsert a batch of payloads into a dimension table with one row per id.

    Each of `fields` becomes a string column, and unknown JSON fields go into the `extras` map.
    `overrides` are evaluated on the payload row and add or replace columns, even when null.
    An older version never overwrites a newer one, so loads are idempotent and order-independent.
    Payloads that are malformed or have no id are appended to `rejects_table`.
    """
    overrides = overrides or {}
    field_map = F.col("members")
    parsed = payloads.withColumn(
        "members", evaluate_once(parse_json_map(F.col("payload")))
    ).withColumns(
        {
            "entity_id": field_map["id"],
            "payload": F.when(field_map["id"].isNull(), F.col("payload")),
        }
    )
    with staged(parsed) as staging:
        reason = (
            F.when(field_map.isNull(), "malformed").otherwise("no_id").alias("reason")
        )
        rejects_table.append(
            staging.rows.filter("entity_id IS NULL").select(*payloads.columns, reason)
        )
        batch = staging.rows.filter("entity_id IS NOT NULL").select(
            *(
                F.expr(f"members['{name}'] AS {name}")
                for name in fields
                if name not in overrides
            ),
            *(value.alias(name) for name, value in overrides.items()),
            F.map_filter(field_map, lambda name, _: ~name.isin(*fields)).alias(
                "extras"
            ),
            F.struct(*VERSION_ORDER).alias(VERSION_COLUMN),
        )
        dimension.create(batch.schema)
        dimension.put(batch)


def get_dimension_table(warehouse: Warehouse, entity: str) -> VersionedTable:
    """Return the dimension table for `entity`, either `account` or `campaign`."""
    return VersionedTable(warehouse, f"{entity}_dimension", ["id"])


def load_entities(warehouse: Warehouse, entity: str, payloads: DataFrame) -> None:
    """Upsert payloads into the entity's dimension table, with their manager id and fetch time."""
    load_dimension(
        get_dimension_table(warehouse, entity),
        warehouse.table(f"rejected_{entity}_payloads"),
        payloads,
        ENTITY_FIELDS[entity],
        {name: F.col(name) for name in FETCH_COLUMNS},
    )


def with_extra_keys(dimension: DataFrame) -> DataFrame:
    """Add `extra_keys`, a sorted, comma-separated list of the unknown JSON field names."""
    return dimension.withColumn(
        "extra_keys", F.array_join(F.sort_array(F.map_keys("extras")), ",")
    )


def build_settings_history(campaign_payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive campaign versions with equal settings."""
    versions = parse_versions(campaign_payloads, SETTINGS).select(
        F.col("id").alias("campaign_id"),
        F.struct(*VERSION_ORDER).alias("version"),
        F.struct(*SETTINGS).alias("settings"),
    )
    keys = ["campaign_id"]
    period_starts = (
        with_neighbours(
            assign_range_blocks(materialise(versions), keys, "version"),
            keys,
            "version",
            "settings",
        )
        .filter(~F.col("settings").eqNullSafe(F.col("previous")))
        .select(
            *versions.columns,
            "block",
            F.col("key_rows").alias("all_fetches"),
            F.struct("position", "version.fetched_at").alias("start"),
        )
    )
    return with_neighbours(period_starts, keys, "version", "start").selectExpr(
        "campaign_id",
        "int(position) AS period_no",
        "settings.*",
        "coalesce(following.position, all_fetches + 1) - start.position AS fetches",
        "start.fetched_at AS valid_from",
        "following.fetched_at AS valid_to",
    )


def build_copy_lineage(campaign_payloads: DataFrame) -> DataFrame:
    """Return each campaign's parent, root and depth in its copy tree, and the size of that tree."""
    current = materialise(
        get_current_versions(campaign_payloads, ["source_campaign_id"])
    )
    parent_lookup = current.selectExpr("id AS source_campaign_id", "id AS parent")
    with_parents = lookup_join(current, parent_lookup, ["source_campaign_id"], "left")
    nodes = with_parents.selectExpr("id AS node", "parent")
    roots = trace_roots(nodes)
    tree_sizes = roots.filter("root IS NOT NULL").groupBy("root").count()
    return lookup_join(
        nodes.join(roots, "node"), tree_sizes, ["root"], "left"
    ).selectExpr(
        "node AS campaign_id",
        "parent AS parent_id",
        "root AS root_id",
        "int(depth) AS copy_depth",
        "count AS family_size",
    )


def find_connected_managers(account_payloads: DataFrame) -> DataFrame:
    """Group managers into connected components based on shared ad accounts."""
    manager_accounts = materialise(
        parse_versions(account_payloads)
        .filter("bm_id IS NOT NULL")
        .select("bm_id", "id")
        .distinct()
    )
    # Link each account's managers to its minimum `bm_id` to connect them without a pairwise join.
    anchors = manager_accounts.groupBy("id").agg(F.min("bm_id").alias("anchor"))
    edges = lookup_join(manager_accounts, anchors, ["id"])
    components = connected_components(edges.selectExpr("bm_id AS a", "anchor AS b"))
    managers = materialise(
        edges.groupBy("bm_id")
        .agg(
            F.count("*").alias("own_accounts"),
            F.count_if(F.col("bm_id") == F.col("anchor")).alias("anchored_accounts"),
        )
        .join(components.selectExpr("node AS bm_id", "component AS group_id"), "bm_id")
    )
    group_sizes = managers.groupBy("group_id").agg(
        F.count("*").alias("group_managers"),
        F.sum("anchored_accounts").alias("group_accounts"),
    )
    return lookup_join(managers, group_sizes, ["group_id"]).select(
        "bm_id", "group_id", "group_managers", "group_accounts", "own_accounts"
    )
