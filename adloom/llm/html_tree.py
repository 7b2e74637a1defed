"""Parse HTML into a tree of block elements, flattening inline markup into each block's text."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)

# Block-level elements, void elements (no end tag), and elements not rendered as prose.
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section summary table tbody tfoot thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense adslot advert advertisement advertising adverts alert banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo recommended related replies reply share sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Keywords that indicate article content. A header with one is treated as part of the article.
ARTICLE_WORDS = frozenset("article content entry post story".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes (e.g. "has-sidebar") describe an element's features or topic, not its role.
_MODIFIER = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
_OVERSIZED_CHAR_REF = re.compile("&#0*([0-9]{8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# As in browsers, elements beyond this depth are flattened into siblings. No text is lost.
_MAX_DEPTH = 100


class Node:
    """A block: a leaf with `text` or a parent with `children`. `marks` are boilerplate markers."""

    def __init__(self, tag: str, label: str, marks: frozenset[str] = frozenset()):
        self.tag = tag
        self.label = label
        self.marks = marks
        self.children: list[Node] = []
        self.text = ""
        self.chars = self.links = self.link_chars = self.checksum = 0
        self.has_title = tag == "h1"
        self.is_page_form = False

    def finish(self) -> None:
        """Prune empty blocks and aggregate text length, links and checksum over the subtree."""
        for child in self.children:
            child.finish()
        self.children = [child for child in self.children if child.chars]
        if self.text:
            self.chars, self.checksum = len(self.text), zlib.crc32(self.text.encode())
        for child in self.children:
            self.chars += child.chars
            self.links += child.links
            self.link_chars += child.link_chars
            self.checksum = zlib.crc32(child.checksum.to_bytes(4), self.checksum)
            self.has_title |= child.has_title
        if len(self.children) == 1 and self.children[0].tag == "#text":
            self.text = self.children.pop().text


def parse_page(html: str) -> Node:
    """Parse any string into a block tree, closing unclosed tags and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    # Unlike browsers, HTMLParser raises on unknown marked sections and huge character references.
    builder.feed(_OVERSIZED_CHAR_REF.sub(r"&#\1", html.replace("<![", "<!-[")))
    builder.close()
    builder.end_block()
    builder.root.finish()
    node = builder.root
    while len(node.children) == 1:
        (node,) = node.children
        node.is_page_form = node.tag == "form"
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        # Stack of open elements: (tag, block that receives its text, or None to discard the text).
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._open_tags = Counter()
        self._words: list[str] = []
        self._links: list[int] = []
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        keywords, hidden = _parse_attributes(dict(attrs)) if attrs else ([], False)
        marks = (
            self._marks(tag, keywords)
            if keywords or tag in _BOILERPLATE_TAGS
            else frozenset()
        )
        if tag in _BLOCK_TAGS:
            self._open_block(Node(tag, " ".join([tag, *keywords[:2]]), marks), hidden)
        elif tag in _IGNORED_TAGS or (
            (hidden or marks) and tag not in ("html", "body")
        ):
            self._push(tag, None)
        elif self._open_tags[tag]:
            self._push(tag, self._open[-1][1])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if self._open[-1][1]:
            self._words.append(data)
            if self._in_link:
                self._links.append(len(data.strip()))

    def end_block(self) -> None:
        """Flush buffered text into a new leaf under the innermost visible block."""
        if self._words and (text := " ".join("".join(self._words).split())):
            leaf = Node("#text", "#text")
            leaf.text, leaf.links, leaf.link_chars = (
                text,
                len(self._links),
                sum(self._links),
            )
            next(node for _, node in reversed(self._open) if node).children.append(leaf)
        self._words, self._links = [], []

    def _marks(self, tag: str, keywords: list[str]) -> frozenset[str]:
        # Heading ids mirror the heading text, and classes inside <pre> are syntax highlighting.
        if tag in HEADING_TAGS or self._open_tags["pre"]:
            return frozenset()
        marks = _BOILERPLATE_WORDS.intersection(
            keywords
        ) | _BOILERPLATE_TAGS.intersection([tag])
        in_article = self._open_tags["article"] or self._open_tags["main"]
        return (
            marks - {"header"} if in_article or ARTICLE_WORDS & {*keywords} else marks
        )

    def _open_block(self, node: Node, hidden: bool) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(node.tag, ())
        while (
            (tag := self._open[-1][0]) == "p"
            or tag in HEADING_TAGS
            or tag in tags_to_close
        ):
            self._pop()
        if hidden or not self._open[-1][1]:
            self._push(node.tag, None)
            return
        self.end_block()
        if len(self._open) > _MAX_DEPTH:
            self._push(node.tag, None if node.marks else self._open[-1][1])
        else:
            self._open[-1][1].children.append(node)
            self._push(node.tag, node)

    def _push(self, tag: str, node: Node | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node = self._open[-1]
        if node:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", attr_text))
    ], hidden
