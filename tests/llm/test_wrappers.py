"""All pages, hosts and reader comments in these tests are synthetic."""

import html
import random
import re
from itertools import combinations, count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import jobs, tree_shapes
from adloom.llm.html_tree import parse_page
from adloom.llm.wrappers import (
    _build_template,
    extract_main_text,
    induce_wrappers,
    match_trees,
)
from tests.llm.corpus import collect_by_id, table, text

SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><p>{0}</p></header><nav>{menu}</nav><div class='cookie-bar'>{1}</div>"
        "<main><article>{article}<div class=ad>{2}</div></article><section id=comments><article>"
        "<p>{3}<p>{4}</article></section></main><aside>{5}</aside><form>Search</form><footer>End"
    ),
    "named": (
        "<div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=post>{article}"
        "</div><div class=comments><p>{0}</p><p>{1}</p></div><div class=sidebar>{2}</div></div>"
    ),
    "opaque": (
        "<div class=q>{menu}</div><div class=w>We use biscuits</div><div class=e><div class=r>"
        "{article}<div class=t>Tell your friends</div></div><div class=y><div class=u><p>{0}</p>"
        "</div><div class=u><p>{1}</p></div></div></div><div class=i>All ours. {2}</div>"
    ),
    "tables": (
        "<form><table><tr><td>{menu}<td>{article}<td><p>Opening hours<p>Always</table>"
        "<p>Made by hand</p></form>"
    ),
}


def make_article_blocks(seed):
    return [text(f"{seed}.{n}", 5 if n == 0 else 20) for n in range(2 + seed % 7)]


def make_page(layout, seed, titled=True):
    title, *paragraphs = make_article_blocks(seed)
    heading = f"<h1>{title}</h1>" if titled else f"<p>{title}</p>"
    menu = "".join(
        f"<a href=/{n}>{text(f'{seed}m{n}', 1)}</a> " for n in range(3 + seed % 3)
    )
    return LAYOUTS[layout].format(
        *(text(f"{seed}x{n}", 25) for n in range(6)),
        menu=menu,
        article=heading + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
    )


def extract_texts(spark, urls_and_pages, wrappers=None):
    pages_df = table(spark, [(n, *row) for n, row in enumerate(urls_and_pages)], SCHEMA)
    return [row.text for row in sorted(extract_main_text(pages_df, wrappers).collect())]


@pytest.mark.parametrize("titled", [True, False])
def test_extracts_articles_from_each_layout(spark, titled):
    cases = [(layout, seed) for layout in LAYOUTS for seed in range(14)]
    pages = [
        (f"https://{name}.example/{n}", make_page(name, n, titled)) for name, n in cases
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join(make_article_blocks(seed)) for _, seed in cases
    ]


def test_removes_unmarked_boilerplate_from_unseen_pages_only_with_wrapper(spark):
    training_df = table(
        spark,
        [(n, "http://A.example:80/", make_page("opaque", n)) for n in range(2)],
        SCHEMA,
    )
    unseen_pages = [
        (f"http://{host}.example/", make_page("opaque", 9)) for host in "ab"
    ]
    article = "\n\n".join(make_article_blocks(9))
    actual = extract_texts(spark, unseen_pages, induce_wrappers(training_df))
    assert actual == [article, f"{article}\n\nTell your friends"]


def test_heavily_duplicated_article_is_not_treated_as_boilerplate(spark):
    seeds = [3] * 30 + [4, 5]
    pages = [
        ("http://a.example/", make_page("named", s) + f"<!--{n}-->")
        for n, s in enumerate(seeds)
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join(make_article_blocks(seed)) for seed in seeds
    ]


def make_long_article(seed, length):
    return [text(f"{seed}.{n}", 20 if n else 5) for n in range(length + 1)]


def render_elements(blocks, tag="p"):
    return "".join(f"<{tag}>{block}</{tag}>" for block in blocks)


@pytest.mark.parametrize("tag", ["p", "div"])
def test_removes_boilerplate_anywhere_in_long_article(spark, tag):
    articles = [make_long_article(seed, 40 + seed % 3) for seed in range(8)]
    pages = []
    for seed, (title, *body) in enumerate(articles):
        body.insert(10 + 2 * seed, "Read on below")
        blocks = ["One", "Two", "Three", *body, "No advice", "Join us", "All ours"]
        pages.append(
            (
                "http://a.example/",
                f"<article><h1>{title}</h1>{render_elements(blocks, tag)}",
            )
        )
    assert extract_texts(spark, pages) == ["\n\n".join(article) for article in articles]


def test_removes_boilerplate_per_layout_on_same_host(spark):
    layouts = ["news"] * 30 + ["blog"] * 6 + ["forum"] * 3 + ["shop"] * 3
    articles = [make_long_article(seed, 3) for seed in range(len(layouts))]
    pages = [
        f"<div class={layout}><h1>{title}</h1>{render_elements([*body, f'From our {layout}'])}</div>"
        for layout, (title, *body) in zip(layouts, articles)
    ]
    error_pages = [f"No page {n}" for n in range(60)]
    actual = extract_texts(
        spark, [("http://a.example/", page) for page in pages + error_pages]
    )
    assert actual == ["\n\n".join(article) for article in articles] + error_pages


def test_detects_boilerplate_when_each_page_has_only_a_subset(spark):
    articles = [make_long_article(seed, 6) for seed in range(10)]
    pages = []
    for seed, (title, *body) in enumerate(articles):
        notices = [f"Notice {n}" for n in range(10) if n != seed]
        pages.append(
            ("http://a.example/", f"<h1>{title}</h1>{render_elements(body + notices)}")
        )
    assert extract_texts(spark, pages) == ["\n\n".join(article) for article in articles]


def test_extracts_full_article_split_across_containers(spark):
    hosts = [
        ("titled", "h1", 6),
        ("untitled", "p", 6),
        ("pair", "h1", 2),
        ("single", "h1", 1),
    ]
    articles, pages = [], []
    for host, heading, page_count in hosts:
        for seed in range(page_count):
            articles.append(make_long_article(seed, 23))
            title, lead, byline, *body, last = articles[-1]
            markup = (
                f"<div class=intro>{render_elements([title], heading)}{render_elements([lead, byline])}</div>"
                f"<div class=text>{render_elements(body)}</div><div class=end>{last}</div>"
            )
            pages.append((f"http://{host}.example/", markup))
    assert extract_texts(spark, pages) == ["\n\n".join(article) for article in articles]


def test_similar_body_containers_are_not_treated_as_comments(spark):
    articles = [make_long_article(seed, 12) for seed in range(5)]
    pages = [
        f"<div class=q><h1>{article[0]}</h1>{render_elements(article[1:3])}</div><div>{render_elements(article[3:], 'div')}"
        for article in articles
    ]
    actual = extract_texts(spark, [("http://a.example/", page) for page in pages])
    assert actual == ["\n\n".join(article) for article in articles]


def test_parses_markup_like_a_browser(spark):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>only a menu</nav>": "",
        "<p>a&amp;b &lt;p&gt; &#x1F600;\n\t c": "a&b <p> 😀 c",
        "<p>c<b>d</b>e<br>f<p><b>g<br><p>h": "cde f\n\ng\n\nh",
        "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c --><p>x</i></div>": "x",
        "<p>a<span hidden><span>b</span>c</span> <button>d</button>e": "a e",
        "<article><header><h1>T</h1></header><ul><li>a<li>b</ul>c": "T\n\na\n\nb\n\nc",
        "<div class=post-header><h1 id=menu>T</h1></div><pre><i class=comment>a</i>": "T\n\na",
        "<section><h1>T</h1><p>a<p>b</section><section><p>c</section>": "T\n\na\n\nb\n\nc",
        "<p>some text<p><a href=x>a link</a>": "some text\n\na link",
        "<p>a<![odd]]>b < c &#" + "9" * 5000 + ";": "ab < c �",
        "<div>" * 5000 + "<p>deep<p>down": "deep\n\ndown",
        "<p>w</p>" * 50_000: "\n\n".join("w" * 50_000),
    }
    urls = [None, "", "not a url"]
    assert extract_texts(
        spark, [(urls[n % 3], page) for n, page in enumerate(cases)]
    ) == [*cases.values()]


def test_preserves_article_in_container_with_sidebar_class(spark):
    article = "<h2>T</h2><p>a</p><p>b</p>"
    boilerplate = "<p>x</p><p>y</p>"
    pages = [
        f"<div class=content-sidebar-wrap><main>{article}</main><aside>{boilerplate}</aside></div>",
        f"<div class='layout sidebar-left'><div class=post>{article}</div><div id=sidebar>{boilerplate}",
        f"<div class=menu-open><div><main>{article}</main></div><nav>{boilerplate}</nav></div>",
        f"<div>{article}</div><div class=sidebar><div class=sidebar-title>x</div><div>{boilerplate}",
        f"<div>{article}</div><div class=comment><aside>x</aside><div class=content>{boilerplate}",
        f"<article>{article}<ins class=adsbygoogle>x</ins><div id=disqus_thread>{boilerplate}</div>",
    ]
    assert extract_texts(spark, [(None, page) for page in pages]) == [
        "T\n\na\n\nb"
    ] * len(pages)


def test_aligns_very_long_pages_from_same_host(spark):
    articles = [[f"{seed} {n}" for n in range(8000)] for seed in range(3)]
    pages = [
        "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(article[::2], article[1::2]))
        for article in articles
    ]
    actual = extract_texts(spark, [("http://a.example/", page) for page in pages])
    assert actual == ["\n\n".join(article) for article in articles]


def small_page_strategy():
    def element_strategy(children):
        parts = st.tuples(
            st.sampled_from(["div", "section"]), st.lists(children, max_size=3)
        )
        return parts.map(lambda node: f"<{node[0]}>{''.join(node[1])}</{node[0]}>")

    return st.recursive(
        st.sampled_from(["<p>a</p>", "<p>b</p>", "<h2>a</h2>"]), element_strategy
    )


@settings(deadline=None)
@given(small_page_strategy(), small_page_strategy())
def test_tree_matching_finds_optimal_mapping(first_page, second_page):
    def compute_best_score(a, b):
        if a.label != b.label:
            return 0
        return (
            2
            + (a.checksum == b.checksum)
            + max(
                sum(map(compute_best_score, left, right))
                for size in range(min(len(a.children), len(b.children)) + 1)
                for left in combinations(a.children, size)
                for right in combinations(b.children, size)
            )
        )

    a = parse_page(first_page)
    b = parse_page(second_page)
    score, pairs = match_trees(_build_template(a, count()), b)
    assert (
        score
        == compute_best_score(a, b)
        == sum(2 + (slot[2] == node.checksum) for slot, node in pairs)
    )


def test_divide_and_conquer_score_matches_full_dp_table(monkeypatch):
    rng = random.Random(0)
    parts = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<div><p>{}</p><p>a</p></div>",
        "<div><p>{}</p></div>",
    ]
    for _ in range(10):
        a, b = (
            parse_page(
                "".join(
                    rng.choice(parts).format(rng.randrange(30)) for _ in range(size)
                )
            )
            for size in (90, 70)
        )
        scores = set()
        for max_cells in (1, 90 * 70):
            monkeypatch.setattr(tree_shapes, "_SMALL_TABLE", max_cells)
            scores.add(match_trees(_build_template(a, count()), b)[0])
        assert len(scores) == 1


def test_duplicate_rows_and_empty_table(spark):
    input_row = (None, "http://a.example/", "<p>same</p>")
    actual = extract_main_text(table(spark, [input_row] * 4, SCHEMA)).collect()
    assert [row.text for row in actual] == ["same"] * 4
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(jobs.extract_page_texts(spark, sample_dir), "page_id")
    for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        blocks = filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        article = "\n\n".join(blocks)
        assert actual[row.page_id] == (row.page_id, row.url, article, len(article))
