"""Derive the extraction results for each run and manager from the API traffic log.

A run makes three kinds of *call* with a manager's token: it checks the token's identity, lists the
accessible ad accounts, and paginates through each account's campaigns. If a call was repeated,
only the last request is used, and only if its pagination completed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.fields import INSIGHT_FIELDS
from adloom.functions.binding import let, evaluate_once
from adloom.functions.json_text import (
    has_fractions,
    parse_json_map,
    parse_json_fields,
    parse_json,
    escape_strings,
    unescape_object,
)
from adloom.ingest.fact_table import FACT_TABLE
from adloom.ingest.traffic import (
    COMPLETE,
    extract_page_links,
    filter_responses_by_requests,
)
from adloom.operators.chains import walk_chains
from adloom.operators.joins import lookup_join
from adloom.operators.picking import last_per_key
from adloom.scratch import materialise
from adloom.sources.inputs import read_for_parsing, read_input
from adloom.sources.roster import get_roster_sources

IDENTITY_PATH = "me"
ACCOUNTS_PATH = "me?fields=adaccounts"
CAMPAIGNS_SUFFIX = "/campaigns"
LIST_SHAPE = "struct<data:array<string>>"

_RUN_AND_TOKEN = ["run_id", "token_ref"]
_ENTRY_SHAPE = f"struct<id:string,insights:{LIST_SHAPE}>"
_COUNTS = ("failed_accounts", "page_count", "campaigns", "insights")


def create_single_run_df(
    spark: SparkSession, run_id: int, started_at: datetime, conf: str | None = None
) -> DataFrame:
    """Create a runs DataFrame containing a single run."""
    run = spark.range(run_id, run_id + 1, numPartitions=1).toDF("run_id")
    return run.withColumns(
        {"started_at": F.lit(started_at), "conf": F.lit(conf).cast("string")}
    )


def filter_enabled_runs(runs: DataFrame, table: str = FACT_TABLE) -> DataFrame:
    """Return the runs whose config either omits `table` or sets `"run": true` for it."""
    conf = F.col("conf")
    is_configured = F.map_contains_key(
        parse_json_map(conf, as_written=False), table
    ).eqNullSafe(True)
    run_flag = parse_json(
        conf, f"struct<`{table}`:struct<run:string>>", as_written=False
    )[table]["run"]
    return runs.filter(~is_configured | (run_flag == "true")).select(
        "run_id", "started_at"
    )


def flatten_insights(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode `body` into one row per campaign insight, with `keep_columns` and string fields."""
    body = F.col("body")
    fractions = F.col("fractions")
    insights = _parse_page(
        body, lambda _, entries: _extract_insights(entries), fractions=fractions
    )
    return (
        pages.withColumns(
            {"fractions": has_fractions(body), "body": escape_strings(body)}
        )
        .select(*keep_columns, fractions, F.explode(insights).alias("insight"))
        .withColumn("insight", unescape_object(F.col("insight")))
        .select(
            *keep_columns,
            evaluate_once(
                parse_json_fields(F.col("insight"), INSIGHT_FIELDS, fractions)
            ).alias("fields"),
        )
        .select(*keep_columns, "fields.*")
    )


def _summarise_page(body: Column) -> Column:
    """Return a struct of the page's id, its entry ids and its insight count."""

    def summarise(page_id: Column, entries: Column) -> Column:
        insight_count = F.array_size(_extract_insights(entries)).alias("insights")
        return F.struct(
            page_id.alias("id"), entries["id"].alias("listed"), insight_count
        )

    return _parse_page(body, summarise, as_written=False)


def _parse_page(
    body: Column, func: Callable[[Column, Column], Column], **options: Any
) -> Column:
    """Apply `func` to a page's id and its `data` entries, which may be nested in `adaccounts`."""

    def parse_body(text: Column, entry_schema: str) -> Column:
        data_field = f"data:array<{entry_schema}>"
        return parse_json(
            text,
            f"struct<id:string,{data_field},adaccounts:struct<{data_field}>>",
            **options,
        )

    def get_entries(page: Column) -> Column:
        wrapper = page["adaccounts"]
        return F.when(wrapper.isNotNull(), wrapper["data"]).otherwise(page["data"])

    # One invalid element fails the typed parse of an array. Only then parse each element separately.
    fallback_entries = F.transform(
        let(parse_body(escape_strings(body), "string"), get_entries),
        lambda entry: parse_json(entry, _ENTRY_SHAPE, **options),
    )
    return let(
        parse_body(body, _ENTRY_SHAPE),
        lambda page: let(
            F.coalesce(get_entries(page), fallback_entries),
            lambda entries: func(page["id"], entries),
        ),
    )


def _extract_insights(entries: Column) -> Column:
    return F.flatten(F.array_compact(entries["insights"]["data"]))


@dataclass
class Extraction:
    """Extraction results of `runs` (`run_id, started_at`) for `sources` (`bm_id, token_ref`)."""

    runs: DataFrame
    sources: DataFrame
    requests: DataFrame
    responses: DataFrame

    @classmethod
    def from_log(
        cls, spark: SparkSession, data_dir: str, roster: DataFrame | None = None
    ) -> "Extraction":
        """Read the enabled runs logged in `data_dir`, using its roster unless `roster` is given."""
        if roster is None:
            roster = read_input(spark, data_dir, "roster_rows")
        return cls(
            filter_enabled_runs(read_input(spark, data_dir, "sync_runs")),
            get_roster_sources(roster),
            read_input(spark, data_dir, "api_requests"),
            read_for_parsing(spark, data_dir, "api_responses"),
        )

    def without_campaigns(self) -> "Extraction":
        """Return a copy limited to identity and account calls, a small share of the response data."""
        requests = self.requests.filter(
            F.col("path_id").isin(IDENTITY_PATH, ACCOUNTS_PATH)
        )
        return Extraction(
            self.runs,
            self.sources,
            requests,
            filter_responses_by_requests(requests, self.responses),
        )

    def of_runs(self, first_run_id: int, last_run_id: int) -> "Extraction":
        """Return a copy limited to the given inclusive range of run ids."""
        return replace(
            self,
            runs=self.runs.filter(F.col("run_id").between(first_run_id, last_run_id)),
        )

    def with_pages(self, pages: DataFrame) -> "Extraction":
        """Return a copy that uses precomputed `pages`."""
        extraction = replace(self)
        extraction.pages = pages
        return extraction

    @cached_property
    def pages(self) -> DataFrame:
        """Page summaries for completed calls, materialised on first access."""
        calls = last_per_key(
            lookup_join(
                self.requests, self.runs.select("run_id"), ["run_id"], "left_semi"
            ),
            [*_RUN_AND_TOKEN, "path_id"],
            ["request_id"],
            ["request_id", "first_url", "paging_key"],
        )
        links = extract_page_links(
            calls, self.responses, content=_summarise_page(F.col("body"))
        )
        complete_pages = walk_chains(links, "request_id").filter(
            F.col("outcome") == COMPLETE
        )
        return materialise(
            complete_pages.select(
                *_RUN_AND_TOKEN, "path_id", "step", "response_id", "content.*"
            )
        )

    def identities(self) -> DataFrame:
        """Return `(run_id, token_ref, user_id)` for the tokens that the API recognised."""
        first_pages = self.pages.filter(
            (F.col("path_id") == IDENTITY_PATH) & (F.col("step") == 1)
        )
        return first_pages.filter(F.col("id") != "").selectExpr(
            *_RUN_AND_TOKEN, "id AS user_id"
        )

    def token_accounts(self) -> DataFrame:
        """Return the distinct `(run_id, token_ref, ad_account_id)` rows for recognised tokens."""
        accounts = (
            self.pages.filter(F.col("path_id") == ACCOUNTS_PATH)
            .select(
                *_RUN_AND_TOKEN,
                F.explode(F.array_compact("listed")).alias("ad_account_id"),
            )
            .distinct()
        )
        return lookup_join(accounts, self.identities(), _RUN_AND_TOKEN, "left_semi")

    def account_bridge(self) -> DataFrame:
        """Build the manager-to-account bridge table, with run counts and first/last seen times."""
        manager_accounts = self._per_manager(
            lookup_join(self.token_accounts(), self.runs, ["run_id"])
        )
        bridge = materialise(
            manager_accounts.groupBy("bm_id", "ad_account_id").agg(
                F.count("*").alias("run_count"),
                F.min("started_at").alias("first_seen"),
                F.max("started_at").alias("last_seen"),
            )
        )
        manager_counts = bridge.groupBy("ad_account_id").agg(
            F.count("*").alias("manager_count")
        )
        return lookup_join(bridge, manager_counts, ["ad_account_id"])

    def counts(self) -> DataFrame:
        """Return counts per run, manager and account. A null account marks a manager subtotal."""
        manager_keys = ["run_id", "bm_id"]
        account_keys = [*manager_keys, "ad_account_id"]
        return (
            self._per_manager(self._account_counts())
            .groupingSets([account_keys, manager_keys], *account_keys)
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        )

    def source_statuses(self) -> DataFrame:
        """Return the extraction status of each source in each run that made requests.

        `status` is `no_identity`, `no_accounts`, `no_campaigns` or `delivered`.
        """
        active_runs = self.runs.join(
            self.requests.select("run_id").distinct(), "run_id", "left_semi"
        )
        # This array grows with the schedule, not the data volume: 16 bytes per half-hourly run.
        schedule = active_runs.agg(
            F.collect_list(F.struct("run_id", "started_at"))
        ).scalar()
        expected = self.sources.withColumn("schedule", schedule).select(
            "bm_id", "token_ref", F.inline("schedule")
        )
        totals = (
            self._account_counts()
            .groupBy(*_RUN_AND_TOKEN)
            .agg(F.count("*").alias("accounts"), F.sum("campaigns").alias("campaigns"))
        )
        progress = self.identities().join(totals, _RUN_AND_TOKEN, "left")
        status = (
            F.when(F.col("user_id").isNull(), "no_identity")
            .when(F.col("accounts") == 0, "no_accounts")
            .when(F.col("campaigns") == 0, "no_campaigns")
            .otherwise("delivered")
        )
        return (
            lookup_join(expected, progress, _RUN_AND_TOKEN, "left")
            .fillna(0, ["accounts", "campaigns"])
            .select("run_id", "started_at", "bm_id", "user_id", "accounts", "campaigns")
            .withColumn("status", status)
        )

    def empty_markers(self) -> DataFrame:
        """Return a marker row recording the empty result of each run and source with no campaigns."""
        return (
            self.source_statuses()
            .filter(F.col("campaigns") == 0)
            .selectExpr(
                "run_id",
                "bm_id",
                "string(NULL) AS campaign_id",
                "string(NULL) AS ad_account_id",
                "started_at AS date_start",
                "started_at AS date_stop",
                "'EMPTY' AS data_status",
                "status AS reason",
            )
        )

    def campaign_pages(self) -> DataFrame:
        """Return `(run_id, token_ref, path_id, bm_id, body)` for pages of completed campaign calls."""
        pages = lookup_join(
            self.pages, self._campaign_calls(), [*_RUN_AND_TOKEN, "path_id"]
        )
        # Force a sort-merge join: bodies compress so well that Spark would otherwise broadcast them.
        bodies = self.responses.select("response_id", "body").hint("merge")
        manager_pages = self._per_manager(pages).select(
            *_RUN_AND_TOKEN, "path_id", "bm_id", "response_id"
        )
        return manager_pages.join(bodies, "response_id").drop("response_id")

    def insights(self) -> DataFrame:
        """Return `run_id`, `bm_id` and the insight fields. Shared accounts repeat for each manager."""
        return flatten_insights(self.campaign_pages(), ["run_id", "bm_id"])

    def _campaign_calls(self) -> DataFrame:
        path = F.concat("ad_account_id", F.lit(CAMPAIGNS_SUFFIX))
        return self.token_accounts().withColumn("path_id", path)

    def _account_counts(self) -> DataFrame:
        call_counts = self.pages.groupBy(*_RUN_AND_TOKEN, "path_id").agg(
            F.count("*").alias("page_count"),
            F.sum(F.array_size("listed")).alias("campaigns"),
            F.sum("insights").alias("insights"),
        )
        return (
            self._campaign_calls()
            .join(call_counts, [*_RUN_AND_TOKEN, "path_id"], "left")
            .withColumn("failed_accounts", F.col("page_count").isNull().cast("bigint"))
            .fillna(0, _COUNTS)
        )

    def _per_manager(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.sources, ["token_ref"])
