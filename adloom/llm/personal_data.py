"""Personal data, and the terms that would give it away once it is removed. Built-in functions only.

Patterns find the protected entities. The corpus then tells how much a term t discloses about an
entity c: PMI(c; t) = log p(c, t) / (p(c) p(t)), out of the entity's information IC(c) = -log p(c).
In a document that holds c, t is sanitised if PMI(c; t) >= IC(c) / strictness (Sánchez and Batet,
2016). It is generalised if its general form carries less information than that, else removed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.runtime import stored_steps
from adloom.llm.spans import replace_spans
from adloom.llm.texts import digest, sanitise_text, replace_document_text
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise

# What each kind of entity looks like. The look-behinds and possessive quantifiers change no match;
# they keep the search linear, and off the stack, on very long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"
REMOVED = "[REMOVED]"

_PREFILTER_PATTERN = "[0-9@]"
_IPV4_PATTERN = r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Terms meet the entities that overlap them by blocks of text. The size changes no result.
_BLOCK_CHARS = 120


def first_letters(term: Column) -> Column:
    """Generalise a term to all terms that begin like it, as in a masked postal code."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


def find_personal_data(
    documents: DataFrame,
    also_protected: Mapping[str, str] | None = None,
    strictness: float = 1.25,
    min_texts: int = 2,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Add `spans` (kind, start, end, replacement), in place of any column of that name.

    Spans are ordered by kind (`PATTERNS`, then `also_protected`, which maps further kinds to Java
    patterns, then terms) and by start. Probabilities are shares of all documents. A term co-occurs
    with an entity anywhere in the same text, and must do so in `min_texts` different texts, or
    every rare word would seem to identify its neighbour. A term just at the threshold is sanitised.

    Null and empty texts, and all that hold no entity, have no spans. Repeated rows count as
    documents and each gets its spans. Only `text` is read, and no rows give none.
    """
    if strictness < 1:
        raise ValueError(
            "strictness must be at least 1: no term discloses more than everything."
        )
    patterns = {**PATTERNS, **(also_protected or {})}
    hint = "|".join(
        f"(?:{p})" for p in (_PREFILTER_PATTERN, *(also_protected or {}).values())
    )
    corpus = documents.select(sanitise_text().alias("text"))
    with stored_steps(documents.sparkSession) as keep:
        texts = materialise(
            corpus.filter(F.col("text").rlike(hint))
            .groupBy(digest(F.col("text")).alias("text_id"))
            .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        )
        mentions = materialise(_find_matches(texts, patterns).filter(_is_valid()))
        found = mentions.withColumn(
            "replacement", F.format_string("[%s]", F.upper("kind"))
        )
        recurring = materialise(_filter_recurring_entities(mentions, min_texts))
        if not recurring.isEmpty():
            holders = lookup_join(
                texts, recurring.select("text_id").distinct(), ["text_id"]
            )
            terms = materialise(
                _extract_non_entity_terms(holders, mentions, _BLOCK_CHARS)
            )
            risky = _find_disclosing_terms(
                terms, recurring, corpus, strictness, min_texts, generalise
            )
            found = found.unionByName(
                _find_disclosing_term_spans(terms, recurring, risky), True
            )
        rank = F.array_position(F.lit([*patterns, TERM_KIND]), F.col("kind"))
        span = F.struct("kind", "start", "end", "replacement").alias("span")
        by_text = keep(
            found.groupBy("text_id").agg(
                F.sort_array(F.collect_list(F.struct(rank, span)))["span"].alias(
                    "spans"
                )
            )
        )
    # The digest is a column before the join, or every text would be shuffled to compute it there.
    key = "_" * max(map(len, documents.columns)) + "id"
    keyed = documents.drop("spans").withColumn(key, digest(sanitise_text()))
    marked = lookup_join(
        keyed, by_text.withColumnRenamed("text_id", key), [key], "left"
    )
    return marked.drop(key).withColumn("spans", F.coalesce("spans", F.array()))


def sanitise(documents: DataFrame, **settings) -> DataFrame:
    """The documents with every span of `find_personal_data` replaced. A null text stays null."""
    found = find_personal_data(
        documents.select("text", F.struct("*").alias("row")), **settings
    )
    text = replace_spans(
        F.col("row.text"), F.col("spans"), lambda span: span["replacement"]
    )
    return replace_document_text(found, text)


def _find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Each kind's matches. Their positions are the running lengths of matches and gaps."""

    def with_gaps(kind: str, pattern: str) -> Column:
        return F.zip_with(
            F.regexp_extract_all("text", F.lit(pattern), 0),
            F.split("text", pattern),
            lambda value, gap: F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                F.length(gap).alias("gap"),
            ),
        )

    listed = F.concat(*(with_gaps(kind, pattern) for kind, pattern in patterns.items()))
    so_far = Window.partitionBy("text_id", "kind").orderBy("match_no")
    return (
        texts.select(
            "text_id", "copies", F.posexplode(listed).alias("match_no", "match")
        )
        .select("text_id", "copies", "match_no", "match.*")
        .filter("value IS NOT NULL")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("match_no", "gap")
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_valid() -> Column:
    def luhn_value(digit: Column, from_right: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(_extract_digits()), ""), luhn_value)
    passes_luhn = (
        F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0
    )
    kind = F.col("kind")
    digits = F.length(_extract_digits())
    return (
        F.when(kind == "ip", F.col("value").rlike(_IPV4_PATTERN))
        .when(kind == "card", F.when(digits.between(16, 19), passes_luhn))
        .when(kind == "phone", digits.between(8, 15))
        .otherwise(True)
    )


def _filter_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Each text's entities that `min_texts` texts hold, with each entity's `entity_docs`."""
    spelling = F.when(F.col("kind").isin("card", "phone"), _extract_digits()).otherwise(
        F.lower("value")
    )
    named = mentions.withColumn("entity", digest(F.concat_ws(":", "kind", spelling)))
    counts = (
        named.select("entity", "text_id", "copies")
        .distinct()
        .groupBy("entity")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("entity_docs"))
        .filter(F.col("texts") >= min_texts)
    )
    return (
        lookup_join(named, counts, ["entity"])
        .select("text_id", "entity", "entity_docs")
        .distinct()
    )


def _build_context_windows(
    mentions: DataFrame, margin: int, block_chars: int
) -> DataFrame:
    """Each mention widened by `margin`, as `(low, high)`, once per block of text that it meets."""
    widened = mentions.withColumns(
        {"low": F.col("start") - margin, "high": F.col("end") + margin}
    )
    return _explode_to_blocks(widened, "low", "high", block_chars).drop("start", "end")


def _explode_to_blocks(
    spans: DataFrame, start: str, end: str, block_chars: int
) -> DataFrame:
    first, last = (F.floor(F.col(edge) / block_chars) for edge in (start, end))
    return spans.withColumn("block", F.explode(F.sequence(first, last)))


def _overlaps_context_window() -> Column:
    return (F.col("start") < F.col("high")) & (F.col("end") > F.col("low"))


def _extract_non_entity_terms(
    texts: DataFrame, mentions: DataFrame, block_chars: int
) -> DataFrame:
    """The texts' terms with their positions, but for those that are part of an entity."""
    terms = (
        _find_matches(texts, {TERM_KIND: _TERM_PATTERN})
        .withColumn("term", F.lower("value"))
        .drop("value")
    )
    taken = _build_context_windows(
        mentions.select("text_id", "start", "end"), 0, block_chars
    )
    inside = _explode_to_blocks(terms, "start", "end", block_chars).join(
        taken, ["text_id", "block"]
    )
    return terms.join(
        inside.filter(_overlaps_context_window()), ["text_id", "start"], "left_anti"
    )


def _count_co_occurrences(
    terms: DataFrame,
    recurring: DataFrame,
    frequencies: DataFrame,
    may_disclose: Column,
    min_texts: int,
) -> DataFrame:
    """For each entity and term, `shared_docs`: the documents that hold both.

    Only pairs whose `entity_docs` and `term_docs` meet `may_disclose` leave the join.
    """
    held = lookup_join(
        terms.select("text_id", "copies", "term").distinct(),
        frequencies.filter(F.col("term_docs") >= min_texts),
        ["term"],
    )
    return (
        lookup_join(held, recurring, ["text_id"])
        .filter(may_disclose)
        .groupBy("entity", "entity_docs", "term", "term_docs")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("shared_docs"))
        .filter(F.col("texts") >= min_texts)
    )


def _find_disclosing_terms(
    terms: DataFrame,
    recurring: DataFrame,
    corpus: DataFrame,
    strictness: float,
    min_texts: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """The `(entity, term)` that reach the threshold, with the term's `general` form if safe."""
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
    frequencies = materialise(
        corpus.select(F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    general = generalise(F.col("term")).alias("general")
    # A general form is in at least as many documents as its most frequent term, so this errs
    # towards removal.
    generals = frequencies.groupBy(general).agg(
        F.max("term_docs").alias("general_docs")
    )
    n_docs = corpus.count()

    def information(docs: str) -> Column:
        return F.log2(n_docs / F.col(docs))

    threshold = information("entity_docs") / strictness

    def discloses(shared_docs: Column) -> Column:
        disclosure = information("entity_docs") + F.log2(
            shared_docs / F.col("term_docs")
        )
        return (disclosure >= threshold) & (disclosure > 0)

    # A pair shares at most the documents of its rarer member, so this bound loses no term.
    at_best = discloses(F.least("entity_docs", "term_docs"))
    together = materialise(
        _count_co_occurrences(terms, recurring, frequencies, at_best, min_texts)
    )
    risky = together.filter(discloses(F.col("shared_docs"))).select("*", general)
    safe_form = F.when(information("general_docs") < threshold, F.col("general"))
    return lookup_join(risky, generals, ["general"]).select(
        "entity", "term", safe_form.alias("general")
    )


def _find_disclosing_term_spans(
    terms: DataFrame, recurring: DataFrame, risky: DataFrame
) -> DataFrame:
    """Every occurrence of a term in a text that holds an entity which the term discloses."""
    # A term discloses few entities, while a frequent entity may have any number of such terms.
    suspects = lookup_join(terms, risky, ["term"])
    safe_for_all = F.bool_and(F.col("general").isNotNull())
    return (
        suspects.join(recurring, ["text_id", "entity"], "left_semi")
        .groupBy("text_id", "kind", "start", "end")
        .agg(
            F.when(safe_for_all, F.min("general"))
            .otherwise(REMOVED)
            .alias("replacement")
        )
    )
