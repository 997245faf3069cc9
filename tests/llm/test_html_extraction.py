import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import count_rows, create_df
from tests.llm.build import generate_text, with_conflicting_columns
from tripmill.llm import queries, wrappers
from tripmill.llm.corpus import Corpus
from tripmill.llm.dom import Node, parse_page
from tripmill.llm.html_extraction import extract_main_text
from tripmill.llm.wrappers import Slot, extract_articles, match_trees

# Synthetic site layouts. The {other} placeholder gets different text on each page.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav><a href=/>{other}</a></nav></header>
        <div class=cookie-notice>Cookies!</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{other}</div>
        <section id=comments><article><p>{other} {other} {other}</article></section></article></main>
        <aside><p>{other}</aside><form><p>{other}<button>Go</button></form><footer>{other}</footer>""",
    "nameless": """<div><div><a href=/a>{other}</a> <a href=/b>Home</a></div><div>Welcome to the site. {fixed}</div>
        <div><h1>{title}</h1><div>{body}</div><div>Tell your friends</div></div><div><p>{other}</div></div>""",
    "meaningless classes": """<div class=x1>{other}</div><div class=qz><div class=ab><h2>{title}</h2>{body}
        <p>Thank you for reading.</div><div class=cd><p>{other}<p>{fixed}</div></div>""",
    "table": """<table><tr><td colspan=2>The Site<tr><td><a href=/a>{other}</a><br><a href=/b>Home</a>
        <td><h1>{title}</h1>{body}<td>{other}<tr><td>{fixed}</table>""",
    "framed": """<form><div class="page with-sidebar"><div id=story><h1>{title}</h1>{body}
        <ul><li><a href=/a>{other}</a><li><a href=/b>More</a></ul></div><div class=sideBar id=sidebar>{other}</div>""",
}
FRAGMENTS = [*"<>/!&#;[ a='", "<p>", "</p>", "<div>", "</div>", "<li>", "<h1>", "<svg>"]


def build_page(layout, seed):
    """Return the HTML of a synthetic page and the text blocks of its article."""
    title = generate_text(seed, 6)
    paragraphs = [generate_text(100 * seed + n, 40) for n in range(1, 3 + seed % 4)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = LAYOUTS[layout].format(
        title=title,
        body=body,
        other=generate_text(9000 + seed, 8),
        fixed=generate_text(5000, 300),
    )
    return page, [title, *paragraphs]


def parse_and_extract(*pages):
    return extract_articles([parse_page(page) for page in pages])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->text",
            ["text"],
        ),
        ("<p><b>bo</b>ld<br>on\n  one&nbsp;line<p>next", ["bold on one line", "next"]),
        ("&lt;b&gt; &amp;amp; &#233; &am", ["<b> &amp; é &am"]),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></p>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i>d<svg><text>e</text></svg>",
            ["bd"],
        ),
        ("<p>a <span class=inlineAd><span>b</span>c</span> <span>d</span>", ["a d"]),
        ("<div hidden><div>a</div>b</div>c<![odd[ d ]]>", ["c"]),
    ],
)
def test_splits_visible_text_into_blocks(page, blocks):
    assert parse_page(page).all_blocks() == blocks


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS))))
@settings(deadline=None)
def test_handles_arbitrary_markup(pages):
    assert len(parse_and_extract(*map("".join, pages))) == len(pages)


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<?", "</"])
def test_drops_unterminated_markup_in_linear_time(opening):
    assert parse_page("<p>1 < 2 &amp" + opening * 100_000).all_blocks() == ["1 < 2 &"]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    def build_tree(node_cls, tag, *children):
        return node_cls(
            tag, frozenset(), [build_tree(node_cls, *child) for child in children]
        )

    template = build_tree(Slot, "r", "a", "b", ("c", "x", "y"))
    size, pairs = match_trees(
        template, build_tree(Node, "r", ("c", "y", "x", "y"), "a", "b")
    )
    assert (size, [slot.tag for slot, _, _ in pairs]) == (4, ["c"])
    assert match_trees(template, build_tree(Node, "s", "a"))[0] == 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_infers_and_removes_site_template(layout):
    pages, articles = zip(*(build_page(layout, seed) for seed in range(1, 7)))
    assert parse_and_extract(*pages) == list(articles)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    page, article = build_page("nameless", 1)
    assert "Tell your friends" in parse_and_extract(page)[0]
    assert parse_and_extract(build_page("semantic", 1)[0]) == [article]


def test_duplicate_pages_and_shared_lines_are_not_treated_as_boilerplate():
    page, article = build_page("semantic", 1)
    edited_pages = [page.replace(article[1], f"Edit {n}") for n in range(3)]
    assert parse_and_extract(*[page] * 20, *edited_pages)[0] == article


def test_handles_multiple_layouts_per_site():
    pages, articles = zip(
        *(
            build_page(layout, 5 * n + m + 1)
            for n in range(6)
            for m, layout in enumerate(LAYOUTS)
        )
    )
    assert parse_and_extract(*pages) == list(articles)


@pytest.mark.parametrize("pairs", [10, 50, 1000])
def test_constant_block_among_many_siblings_is_treated_as_boilerplate(pairs):
    pages, articles = [], []
    for page_index in range(3):
        sections = [
            (f"Heading {page_index} {n}", f"Paragraph {page_index} {n}")
            for n in range(pairs + 2 * page_index)
        ]
        parts = [
            f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
        ]
        parts.insert(len(parts) // 2, "<div>Story continues below</div>")
        pages.append(f"<article>{''.join(parts)}</article>")
        articles.append([text for section in sections for text in section])
    assert parse_and_extract(*pages) == articles


def test_removes_boilerplate_from_article_with_many_siblings():
    links = "".join(f"<div><a href=/{n}>Link {n}</a></div>" for n in range(50))
    articles = [
        [generate_text(seed, 6), generate_text(100 + seed, 40)] for seed in range(3)
    ]
    layout = (
        links
        + "<article><h1>{}</h1><p>{}</p><div>Tell your friends</div></article>"
        + links
    )
    assert (
        parse_and_extract(*(layout.format(*article) for article in articles))
        == articles
    )


def test_vectorized_and_loop_tree_matching_agree(monkeypatch):
    rng = random.Random(1)

    def build_random_tree(node_cls, max_widths):
        root = node_cls(
            rng.choice("ab"), frozenset(rng.sample("xyz", rng.randrange(3)))
        )
        if max_widths and rng.random() < 0.7:
            root.children = [
                build_random_tree(node_cls, max_widths[1:])
                for _ in range(rng.randint(1, max_widths[0]))
            ]
        if node_cls is Slot:
            root.texts.update(rng.sample("stuvw", 2))
        elif not root.children:
            root.blocks = rng.sample("stuvw", 2)
        return root

    tree_pairs = [
        (build_random_tree(Slot, (60, 6, 4)), build_random_tree(Node, (60, 6, 4)))
        for _ in range(500)
    ]
    results = []
    for pair_threshold in (math.inf, 0):
        monkeypatch.setattr(wrappers, "FEW_PAIRS", pair_threshold)
        results.append([match_trees(slot, node) for slot, node in tree_pairs])
    assert results[0] == results[1] and any(
        len(matching) > 15 for _, matching in results[0]
    )


def test_preserves_all_text_in_wide_and_deeply_nested_pages():
    blocks = [
        [f"Block {page_index} {n}" for n in range(6000)] for page_index in range(3)
    ]
    wide_pages = [
        "<article>" + "".join(f"<h{2 + n % 2}>{text}" for n, text in enumerate(texts))
        for texts in blocks[:2]
    ]
    deep_page = "<article>" + "".join(f"<div>{text}" for text in blocks[2])
    assert parse_and_extract(*wide_pages, deep_page) == blocks


def test_extracts_every_row_when_skewed_host_is_split(spark):
    skewed_rows = [
        (n, f"http://Hot.example/{n}", *build_page("nameless", n))
        for n in range(1, 120)
    ]
    edge_cases = [(None, None, "<p>No address", ["No address"])] * 4 + [
        (200, "x://a", None, []),
        (201, "x://a", "", []),
    ]
    edge_cases += [
        (202, "x://b", generate_text(1, 200_000), [generate_text(1, 200_000)]),
        skewed_rows[0],
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            "page_id long, url string, html string",
            [r[:3] for r in skewed_rows + edge_cases],
        )
    )
    expected_df = create_df(
        spark,
        "id long, url string, text string",
        [(*row[:2], "\n\n".join(row[3])) for row in skewed_rows + edge_cases],
    )
    assert count_rows(extract_main_text(pages_df, cohort_pages=30)) == count_rows(
        expected_df
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_corpus_articles_exactly(spark, tables):
    expected = set()
    for page in Corpus(spark, tables).pages().collect():
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("</?p>|</h1>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.add((page.page_id, page.url, text, len(text)))
    assert set(count_rows(queries.page_texts(spark, tables))) == expected
