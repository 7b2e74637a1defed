"""Mix sources to target weights by weighted sampling without replacement. Built-in functions only.

Each source first contributes as many full epochs as fit its target. To sample the remainder, each
document gets an exponential key divided by its quality weight (Efraimidis and Spirakis, 2006), and
documents are selected in key order until their cumulative size reaches the remaining budget.

Documents are never split, so a long one at the cutoff could leave much of the budget unused. A
second pass selects documents that still fit, and the one closest in size fills the final gap.
"""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.prefix_sums import with_exclusive_prefix_sums
from adloom.llm.runtime import stored_steps
from adloom.llm.texts import (
    WORD_PATTERN,
    row_key,
    join_documents_by_row_key,
    sanitise_text,
)
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a `weight` column to a DataFrame of `source` and `source_size`."""

_QUEUE_ORDER = ("key", "row_key", "row_no")
_MIN_QUALITY = 0.01
_NOT_PROSE = r"[^a-zA-Z\s.,\p{L}\p{M}\p{N};:'\"()?-]"


def cyclic_weights(*weights: float) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sums(
            sources, [], [F.isnull("source"), "source"], rank=F.lit(1)
        )
        weight = F.get(
            F.lit(list(map(float, weights))), (F.col("rank") % len(weights)).cast("int")
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using `default` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*map(F.lit, chain(*weights.items()))).cast(
            "map<string,double>"
        )
        weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source")), F.lit(float(default))
        )
        return sources.withColumn("weight", weight)

    return add_weights


def word_count() -> Column:
    """Return a document's word count, the default size measure."""
    return F.regexp_count(sanitise_text(), F.lit(WORD_PATTERN))


def prose_quality() -> Column:
    """Return the default quality weight: 1 for prose, halved per 5% of non-prose characters."""
    non_prose_ratio = F.regexp_count(sanitise_text(), F.lit(_NOT_PROSE)) / (
        F.length(sanitise_text()) + 1
    )
    return F.pow(0.5, non_prose_ratio / 0.05)


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source` and `row_key`.
    The budget, `budget_share` of the total size, is split across sources by weight. Each target is
    capped at `max_epochs` times the source size, and the excess is redistributed to other sources.
    Documents are never split, so a source misses its target by at most half a document. Sampling
    keys are hash-based, so the result is deterministic.

    Null is treated as a separate source. Null and empty texts have size 0 and appear only in full
    epochs. A null quality gets the minimum weight. Duplicate rows share a key and are selected
    consecutively. Other columns are ignored unless `size` or `quality` references them, and empty
    input returns no rows.
    """
    size = word_count() if size is None else size
    quality = prose_quality() if quality is None else quality
    with stored_steps(documents.sparkSession) as persist_result:
        doc_stats = materialise(
            documents.select(
                "doc_id",
                "source",
                row_key("doc_id", "source"),
                F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
                F.greatest(F.nanvl(quality, F.lit(0)), F.lit(_MIN_QUALITY)).alias(
                    "quality"
                ),
            ).withColumn("row_no", F.monotonically_increasing_id())
        )
        sources = materialise(
            doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = materialise(
            _compute_source_targets(
                materialise(weighting(sources)), budget_share, max_epochs
            )
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
        ) / 2.0**52
        full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        candidates = lookup_join(doc_stats, targets, ["source"]).withColumns(
            {
                "key": -F.log(uniform) / F.col("quality"),
                "room": F.col("target") - full_epochs * F.col("source_size"),
                "chosen": F.lit(False),
            }
        )
        sampled = _select_within_budget(_select_within_budget(candidates))
        copies = full_epochs + F.col("chosen").cast("int")
        return persist_result(
            _fill_remaining_budget(sampled).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                copies.alias("copies"),
                "source",
                "row_key",
            )
        )


def mix_documents(
    documents: DataFrame, weighting: Weighting, **plan_kwargs
) -> DataFrame:
    """Return the documents with all columns, replicated by the copy counts from `plan_mix`.

    Rows with the same `doc_id`, `source` and `text` are duplicates, and one is used for all copies.
    """
    selected = plan_mix(documents, weighting, **plan_kwargs).filter("copies > 0")
    joined = join_documents_by_row_key(
        documents,
        row_key("doc_id", "source"),
        selected.groupBy("row_key").agg(F.sum("copies").alias("copies")),
    )
    # Explode in two stages to avoid building a huge array for rows with a high copy count.
    batch_start = F.explode(F.sequence(F.lit(1), "copies", F.lit(1 << 16))).alias(
        "first"
    )
    batch_end = F.least(F.col("first") + (1 << 16) - 1, "copies")
    replicated = joined.select("row", "copies", batch_start).select(
        "row", F.explode(F.sequence("first", batch_end))
    )
    return replicated.select("row.*")


def _select_within_budget(candidates: DataFrame) -> DataFrame:
    """Select candidates in key order while they fit the source budget `room`, then update it."""
    size, budget = F.col("size"), F.col("room")
    is_eligible = ~F.col("chosen") & size.between(1, budget)
    cumulative = with_exclusive_prefix_sums(
        candidates, ["source"], _QUEUE_ORDER, before=F.when(is_eligible, size)
    )
    flagged = materialise(
        cumulative.withColumn("fits", is_eligible & (F.col("before") + size <= budget))
    )
    used_budget = materialise(
        flagged.filter("fits").groupBy("source").agg(F.sum(size).alias("used"))
    )
    return (
        lookup_join(flagged, used_budget, ["source"], "left")
        .withColumns(
            {"chosen": F.expr("chosen OR fits"), "room": budget - F.zeroifnull("used")}
        )
        .drop("before", "fits", "used")
    )


def _fill_remaining_budget(candidates: DataFrame) -> DataFrame:
    """Select the document closest in size to each source's `room` if it narrows the target gap."""
    gap = F.abs(F.col("size") - F.col("room"))
    best_fits = (
        candidates.filter(~F.col("chosen") & (gap < F.col("room")))
        .groupBy("source")
        .agg(F.min_by("row_no", F.struct(gap, *_QUEUE_ORDER)).alias("closer"))
    )
    return lookup_join(candidates, best_fits, ["source"], "left").withColumn(
        "chosen", F.expr("chosen OR row_no <=> closer")
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: weight times a shared level, up to its cap.

    Sources saturate in order of cap / weight. With the first k capped, the level for the rest rises
    with k while the caps are binding and falls afterwards, so the maximum is the correct level.
    """
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = max_epochs * F.col("source_size").cast("double")
    level = 0.0
    if total_weight:
        cumulative = with_exclusive_prefix_sums(
            sources.filter("weight > 0"),
            [],
            [cap / F.col("weight"), "source"],
            caps_before=cap,
            weight_before=F.col("weight"),
        )
        remaining_budget = budget_share * total_size - F.col("caps_before")
        remaining_weight = F.greatest(total_weight - F.col("weight_before"), "weight")
        level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0]
    return sources.select(
        "source", "source_size", F.least(cap, level * F.col("weight")).alias("target")
    )
