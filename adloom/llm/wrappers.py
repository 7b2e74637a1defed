"""Extract the main text of web pages using per-host wrapper induction.

Each recurring layout of a host has templates (`models`): representative pages that together cover
all texts common to most of its pages. Every page is aligned with them by simple tree matching
(Yang, 1991) and votes on their nodes, called slots. Slots with constant text are boilerplate, and
slots with varying text are content. Extraction aligns each page again and returns the text blocks
of all content slots.

Menus, adverts and comments also vary between pages. They are detected by markup and link density,
which are also the only signals available on a host with too few pages. Unmarked ones are detected
by voting: they appear at the end of the page as a list of similar containers, or as a line with a
fixed prefix.

Pages are never grouped by host: templates and wrappers are joined to them, and votes are
pre-aggregated within each task, so any amount of host skew is tolerated.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.html_tree import (
    ARTICLE_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    parse_page,
)
from adloom.llm.runtime import map_batches, stored_steps
from adloom.llm.texts import slice_by_bytes, sanitise_text
from adloom.llm.tree_shapes import TreeShapeIndex
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise

TemplateNode = list
"""A template node as stored in JSON: ID, label, checksum, children, length and text prefix."""

# Menus have a high link density. A paragraph or cell also needs a minimum link count to qualify.
_MENU_LINK_DENSITY = 0.7
_MIN_MENU_LINKS = 3
# Fraction of its parent's prose a node must exceed to be the article, with and without a title.
_TITLED_NODE_FRACTION = 0.25
_DOMINANT_NODE_FRACTION = 0.6
# Siblings with the same label are parts of one article, unless the label is one of these bare tags.
_LAYOUT_TAGS = ("article", "div", "table", "td", "tr")
_CONTAINER_TAGS = ("article", "div", "form", "main")
_HOST_CACHE_SIZE = 256
# A layout is identified by the set of label paths to these elements.
_STRUCTURAL_TAGS = (*_CONTAINER_TAGS, "section", "table")
# Extra layout ID assigned to every page of a host, to capture boilerplate shared across layouts.
_HOST_WIDE_LAYOUT = 0
_TEXT_PREFIX_WORDS = 2
_LAYOUT_KEY = ["host", "layout"]


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page, with blocks separated by blank lines.

    `wrappers` is the output of `induce_wrappers`, run on `pages` by default. A null or empty `html`
    yields empty text, and a page with a null or unparseable `url` is processed without a wrapper.
    Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers

    def extract_batch(batch: pa.RecordBatch) -> Iterator[list]:
        load_rules = lru_cache(_HOST_CACHE_SIZE)(_parse_wrapper_rules)
        for row_slice in slice_by_bytes(batch["html"]):
            chunk = batch[row_slice]
            inputs = zip(chunk["html"].to_pylist(), chunk["wrapper"].to_pylist())
            texts = [
                _extract_page_text(parse_page(html), load_rules(wrapper or "[]"))
                for html, wrapper in inputs
            ]
            yield [chunk["page_id"], chunk["url"], texts]

    pages_with_wrappers = lookup_join(_with_hosts(pages), wrappers, ["host"], "left")
    return map_batches(
        pages_with_wrappers, extract_batch, "page_id bigint, url string, text string"
    )


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, constant_threshold: float = 0.8
) -> DataFrame:
    """Learn a JSON wrapper for each host with multiple articles and return `(host, wrapper)`.

    A wrapper has rules for each layout shared by at least two pages, plus host-wide rules if the
    host has multiple layouts. A node is constant if the fraction of other pages containing it that
    agree on its text reaches `constant_threshold`. Articles can share paragraphs by chance, so a
    plain paragraph or heading requires `min_pages` pages in total, as does treating the varying
    slots as content. Pages that differ only in boilerplate are deduplicated, and a page that
    duplicates the template's article does not vote.
    """
    host_pages = (
        _with_hosts(pages)
        .select("host", "html")
        .filter("host IS NOT NULL AND html != ''")
    )
    with stored_steps(pages.sparkSession) as persist_result:
        outlines = materialise(
            map_batches(
                host_pages,
                _summarise_pages,
                "host string, page bigint, own_layout bigint, outline string,"
                " texts array<struct<path: bigint, checksum: bigint>>",
            ).dropDuplicates(["host", "page"])
        )
        layout_pages = outlines.withColumn(
            "layout", F.explode(F.array("own_layout", F.lit(_HOST_WIDE_LAYOUT)))
        )
        templates = materialise(_select_templates(layout_pages, constant_threshold))
        votes = map_batches(
            lookup_join(
                layout_pages.select(*_LAYOUT_KEY, "outline"), templates, _LAYOUT_KEY
            ),
            _count_slot_votes,
            "host string, layout bigint, model_no int, node int, is_plain boolean,"
            " aligned bigint, same bigint, trails bigint, surplus bigint",
        )
        vote_totals = votes.groupBy(*_LAYOUT_KEY, "model_no", "node", "is_plain").agg(
            *(
                F.sum(name).alias(name)
                for name in ("aligned", "same", "trails", "surplus")
            )
        )
        is_constant = (~F.col("is_plain") | (F.col("same") + 1 >= min_pages)) & (
            F.col("same") >= constant_threshold * F.col("aligned")
        )
        is_trailing = (2 * F.col("trails") > F.col("aligned")) & (F.col("surplus") < 0)
        template_slots = vote_totals.groupBy(*_LAYOUT_KEY, "model_no").agg(
            F.sort_array(F.collect_list(F.when(is_constant, F.col("node")))).alias(
                "template"
            ),
            F.sort_array(F.collect_list(F.when(is_trailing, F.col("node")))).alias(
                "trailers"
            ),
            (F.max("aligned") + 1 >= min_pages).alias("knows_content"),
        )
        model = F.get("models", "model_no").alias("model")
        rule = F.struct("layout", model, "template", "trailers", "knows_content")
        return persist_result(
            template_slots.join(templates, _LAYOUT_KEY)
            .groupBy("host")
            .agg(F.to_json(F.sort_array(F.collect_list(rule))).alias("wrapper"))
        )


def match_trees(
    model: TemplateNode, node: Node, anchored: bool = False
) -> tuple[int, list[tuple[TemplateNode, Node]]]:
    """Align two trees by simple tree matching and return the score and matched pairs.

    Finds the best top-down mapping between equal labels that preserves sibling order. A pair scores
    2, or 3 if its texts also match. Boilerplate children are skipped. If `anchored`, siblings with
    the same label and text are paired first, so identical notices match regardless of how many
    paragraphs precede or follow them.
    """
    if model[1] != node.label:
        return 0, []
    slots, nodes, children = [model], [node], {}
    for slot in slots:
        slots += slot[3]
    for page_node in nodes:
        children[page_node] = _get_content_children(page_node, set())
        nodes += children[page_node]
    shapes = TreeShapeIndex(
        {slot[2] for slot in slots} & {n.checksum for n in nodes}, anchored
    )
    shape_ids = {}
    for slot in reversed(slots):
        shape_ids[slot[0]] = shapes.number(
            slot[1], slot[2], [shape_ids[s[0]] for s in slot[3]]
        )
    for page_node in reversed(nodes):
        shape_ids[page_node] = shapes.number(
            page_node.label, page_node.checksum, map(shape_ids.get, children[page_node])
        )
    pairs = [(model, node)]
    for slot, page_node in pairs:
        index_pairs = shapes.pair_children(shape_ids[slot[0]], shape_ids[page_node])
        pairs += [
            (slot[3][row], children[page_node][column]) for row, column in index_pairs
        ]
    return sum(2 + (slot[2] == page_node.checksum) for slot, page_node in pairs), pairs


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.nullif(F.lower(host), F.lit("")).alias("host"),
        sanitise_text("html").alias("html"),
    )


def _build_template(node: Node, numbers: Iterator[int]) -> TemplateNode:
    children = map(
        partial(_build_template, numbers=numbers), _get_content_children(node, set())
    )
    prefix = " ".join(node.text.split(" ", _TEXT_PREFIX_WORDS)[:_TEXT_PREFIX_WORDS])
    return [
        next(numbers),
        node.label,
        node.checksum,
        list(children),
        node.chars,
        prefix,
    ]


def _template_to_tree(model: TemplateNode) -> Node:
    """Rebuild a page tree from a template, which omits boilerplate and keeps only text prefixes."""
    node = Node(model[1].partition(" ")[0], model[1])
    _, _, node.checksum, children, node.chars, node.text = model
    node.children = list(map(_template_to_tree, children))
    node.has_title |= any(child.has_title for child in node.children)
    return node


def _hash(value: object) -> int:
    return xxhash.xxh64_intdigest(repr(value).encode()) >> 1


def _list_nodes_with_paths(tree: Node) -> list[tuple[int, Node]]:
    """Return all non-boilerplate nodes, each with the hash of its label path."""
    nodes = [(0, tree)]
    for path, node in nodes:
        nodes += [
            (_hash((path, n.label)), n) for n in _get_content_children(node, set())
        ]
    return nodes


def _hash_layout(nodes: list[tuple[int, Node]]) -> int:
    return _hash(sorted({path for path, node in nodes if node.tag in _STRUCTURAL_TAGS}))


def _summarise_pages(batch: pa.RecordBatch) -> Iterator[zip]:
    def summarise_page(host: str, html: str) -> tuple:
        tree = parse_page(html)
        nodes = _list_nodes_with_paths(tree)
        # All pages share a sentinel entry, so a layout without constant text still gets a template.
        texts = [(-1, 0), *((path, node.checksum) for path, node in nodes if node.text)]
        outline = json.dumps(_build_template(tree, count()), separators=(",", ":"))
        return host, _hash(texts), _hash_layout(nodes), outline, sorted(set(texts))

    for row_slice in slice_by_bytes(batch["html"]):
        yield zip(*(summarise_page(**page) for page in batch[row_slice].to_pylist()))


def _select_templates(layout_pages: DataFrame, constant_threshold: float) -> DataFrame:
    """Select each layout's `models`: the lowest-hash page containing each candidate constant text."""
    path_key = [*_LAYOUT_KEY, "path"]
    recurring_texts = (
        layout_pages.select(*_LAYOUT_KEY, "own_layout", "page", F.inline("texts"))
        .groupBy(*path_key, "checksum")
        .agg(
            F.count("*").alias("holders"),
            F.min("page").alias("page"),
            (F.min("own_layout") != F.max("own_layout")).alias("in_several"),
        )
        .filter(
            (F.col("holders") > 1)
            & ((F.col("layout") != _HOST_WIDE_LAYOUT) | F.col("in_several"))
        )
    )
    paths = layout_pages.select(
        *_LAYOUT_KEY, F.explode(F.array_distinct("texts.path")).alias("path")
    )
    template_keys = (
        lookup_join(recurring_texts, paths.groupBy(*path_key).count(), path_key)
        .filter(F.col("holders") >= constant_threshold * F.col("count"))
        .select(*_LAYOUT_KEY, "page")
        .distinct()
    )
    return (
        lookup_join(layout_pages, template_keys, template_keys.columns)
        .groupBy(*_LAYOUT_KEY)
        .agg(F.sort_array(F.collect_list("outline")).alias("models"))
    )


def _count_slot_votes(batch: pa.RecordBatch) -> Iterator[zip]:
    load_template = lru_cache(_HOST_CACHE_SIZE)(json.loads)
    counters = aligned, same_text, trailing, excess_chars = (
        Counter(),
        Counter(),
        Counter(),
        Counter(),
    )
    for row_slice in slice_by_bytes(batch["outline"]):
        for page in batch[row_slice].to_pylist():
            tree = _template_to_tree(json.loads(page["outline"]))
            for model_no, model in enumerate(map(load_template, page["models"])):
                _, pairs = match_trees(model, tree, anchored=True)
                exact_matches = {
                    node for slot, node in pairs if slot[2] == node.checksum
                }
                trailing_nodes = _find_trailing_boilerplate(tree, pairs, exact_matches)
                if _is_template_duplicate(
                    _get_content_blocks(tree, trailing_nodes), pairs
                ) and _is_template_duplicate(
                    _get_content_blocks(_find_article(tree, set()), set()), pairs
                ):
                    continue
                content_chars = _count_content_chars(
                    tree, exact_matches | trailing_nodes
                )
                for slot, node in _iter_candidate_slots(pairs):
                    key = (
                        page["host"],
                        page["layout"],
                        model_no,
                        slot[0],
                        slot[1] in PROSE_TAGS,
                    )
                    aligned[key] += 1
                    same_text[key] += node in exact_matches
                    if node in trailing_nodes:
                        trailing[key] += 1
                        excess_chars[key] += (
                            _count_content_chars(node, exact_matches) - content_chars
                        )
    yield zip(*((*key, *(counter[key] for counter in counters)) for key in aligned))


def _find_trailing_boilerplate(
    node: Node, pairs: list[tuple[TemplateNode, Node]], exact_matches: set[Node]
) -> set[Node]:
    """Find likely unmarked comment sections and footer lines after a page's last prose block."""
    prefixes = {page_node: slot[5] for slot, page_node in pairs}

    def is_comments_or_footer(candidate: Node) -> bool:
        if candidate.text:
            return candidate.text == prefixes.get(candidate)
        first, *others = candidate.children
        is_list = (
            others
            and first.tag == "div"
            and all(n.label == first.label for n in others)
        )
        return bool(is_list) and not _is_article_part(candidate)

    trailing_nodes = set()
    while node.tag != "article":
        varying = [
            n
            for n in node.children
            if n not in exact_matches and (n.text or n.children)
        ]
        if not varying or any(n.tag in PROSE_TAGS for n in varying):
            break
        while len(varying) > 1 and is_comments_or_footer(varying[-1]):
            trailing_nodes.add(varying.pop())
        node = varying[-1]
    return trailing_nodes


def _is_article_part(node: Node) -> bool:
    return (
        node.has_title
        or _has_body(node)
        or not ARTICLE_WORDS.isdisjoint(node.label.split())
    )


def _iter_candidate_slots(
    pairs: list[tuple[TemplateNode, Node]],
) -> Iterator[tuple[TemplateNode, Node | None]]:
    """Yield each slot that a page votes on, with its matched node or `None`.

    A page votes on every slot whose label it has under the same parent. Otherwise the extra
    paragraphs of a long template would only get votes from pages that happen to share them.
    """
    nodes_by_slot = {slot[0]: node for slot, node in pairs}
    yield pairs[0]
    for parent, node in pairs:
        labels = {child.label for child in node.children}
        yield from (
            (slot, nodes_by_slot.get(slot[0]))
            for slot in parent[3]
            if slot[1] in labels
        )


def _is_template_duplicate(
    blocks: list[Node], pairs: list[tuple[TemplateNode, Node]]
) -> bool:
    """Check whether at least 50% of the aligned text matches the template (90% if titles differ)."""
    is_equal = {node: slot[2] == node.checksum for slot, node in pairs}
    matching_chars = sum(block.chars for block in blocks if is_equal.get(block))
    aligned_chars = sum(block.chars for block in blocks if block in is_equal)
    same_title = all(is_equal.get(block) for block in blocks if block.tag == "h1")
    return matching_chars >= (0.5 if same_title else 0.9) * aligned_chars > 0


def _parse_wrapper_rules(wrapper: str) -> dict[int, list[dict]]:
    rules = {}
    for rule in json.loads(wrapper):
        rules.setdefault(rule["layout"], []).append(
            rule | {"model": json.loads(rule["model"])}
        )
    return rules


def _select_page_rules(tree: Node, wrapper: dict[int, list[dict]]) -> list[dict]:
    """Return the page's layout rules plus host-wide rules, or all rules for an unknown layout."""
    if len(wrapper) > 1 and (
        layout_rules := wrapper.get(_hash_layout(_list_nodes_with_paths(tree)))
    ):
        return layout_rules + wrapper.get(_HOST_WIDE_LAYOUT, [])
    return [rule for rules in wrapper.values() for rule in rules]


def _extract_page_text(tree: Node, wrapper: dict[int, list[dict]]) -> str:
    rules = _select_page_rules(tree, wrapper)
    excluded = set()
    for rule in rules:
        _, pairs = match_trees(rule["model"], tree, anchored=True)
        excluded.update(_find_constant_nodes(pairs, set(rule["template"])))
        trailing_nodes = (node for slot, node in pairs if slot[0] in rule["trailers"])
        excluded.update(node for node in trailing_nodes if not _is_article_part(node))
    if not any(rule["knows_content"] for rule in rules):
        tree = _find_article(tree, excluded)
    return "\n\n".join(block.text for block in _get_content_blocks(tree, excluded))


def _find_constant_nodes(
    pairs: list[tuple[TemplateNode, Node]], constant_ids: set[int]
) -> Iterator[Node]:
    """Yield every node that matches a constant slot under its parent, including repeats."""
    for parent, node in pairs:
        if signatures := {
            (slot[1], slot[2]) for slot in parent[3] if slot[0] in constant_ids
        }:
            yield from (n for n in node.children if (n.label, n.checksum) in signatures)


def _is_boilerplate(node: Node) -> bool:
    """Check whether a node's markup or link density identifies it as boilerplate.

    A node with boilerplate markers and an article body is treated as a layout container only if it
    also contains the title or the page's columns, or is a page-wide form.
    """
    if node.marks:
        if node.tag not in _CONTAINER_TAGS or not _has_body(node):
            return True
        return not (
            node.is_page_form
            or node.has_title
            or _contains_page_columns(node, node.marks)
        )
    if node.link_chars <= _MENU_LINK_DENSITY * node.chars or node.tag == "body":
        return False
    return (
        node.links >= _MIN_MENU_LINKS if node.tag in PROSE_TAGS else not _has_body(node)
    )


def _contains_page_columns(node: Node, markers: frozenset[str]) -> bool:
    """Check for a `main` descendant, or an article next to the sidebar that `markers` refers to."""
    if any(
        n.tag == "main" or _contains_page_columns(n, markers) for n in node.children
    ):
        return True
    has_sidebar = any(n.marks & {"aside", "sidebar"} for n in node.children)
    unmarked_labels = (n.label.split() for n in node.children if not n.marks)
    return (
        markers == {"sidebar"}
        and has_sidebar
        and any(map(ARTICLE_WORDS.intersection, unmarked_labels))
    )


def _has_body(node: Node) -> bool:
    paragraph_count = sum(
        n.tag == "p" and n.chars > 2 * n.link_chars for n in node.children
    )
    is_article = node.tag in ("article", "main") and node.chars > 2 * node.link_chars
    return is_article or paragraph_count > 1 or any(map(_has_body, node.children))


def _get_content_children(node: Node, excluded: set[Node]) -> list[Node]:
    return [n for n in node.children if n not in excluded and not _is_boilerplate(n)]


def _get_content_blocks(node: Node, excluded: set[Node]) -> list[Node]:
    """Return a node's text leaves in document order, skipping excluded nodes and boilerplate."""
    if node.text:
        return [node]
    return [
        leaf
        for n in _get_content_children(node, excluded)
        for leaf in _get_content_blocks(n, excluded)
    ]


def _count_content_chars(node: Node, excluded: set[Node]) -> int:
    return sum(block.chars for block in _get_content_blocks(node, excluded))


def _find_article(node: Node, excluded: set[Node]) -> Node:
    """Return the smallest subtree that contains the page's article."""
    while node.tag != "article":
        child_blocks = {
            child: _get_content_blocks(child, excluded)
            for child in _get_content_children(node, excluded)
        }
        prose_chars = {
            child: sum(leaf.chars for leaf in leaves if leaf.tag not in HEADING_TAGS)
            for child, leaves in child_blocks.items()
        }
        titled_nodes = [
            n
            for n, leaves in child_blocks.items()
            if any(leaf.tag == "h1" for leaf in leaves)
        ]
        semantic_nodes = [n for n in child_blocks if n.tag in ("article", "main")]
        if (
            not (
                best := max(
                    titled_nodes or semantic_nodes or child_blocks,
                    key=prose_chars.get,
                    default=None,
                )
            )
            or best.text
        ):
            break
        prose_fraction = prose_chars[best] / max(sum(prose_chars.values()), 1)
        if titled_nodes or semantic_nodes:
            contains_article = prose_fraction > _TITLED_NODE_FRACTION or (
                prose_fraction > 0 and _has_body(best)
            )
        else:
            contains_article = prose_fraction > _DOMINANT_NODE_FRACTION and not any(
                n.tag in PROSE_TAGS for n in child_blocks
            )
        is_partial_article = best.label not in _LAYOUT_TAGS and any(
            n.label == best.label and n is not best and prose_chars[n]
            for n in child_blocks
        )
        is_intro = best not in semantic_nodes and any(
            prose_chars[n] > prose_chars[best] and _has_body(n) for n in child_blocks
        )
        if is_partial_article or is_intro or not contains_article:
            break
        node = best
    return node
