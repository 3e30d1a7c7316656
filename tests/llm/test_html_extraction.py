"""All pages in this file are synthetic test data."""

import html
import re
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm.html_blocks import Page
from marketgauge.llm.html_examples import generate_example_pages
from marketgauge.llm.html_extraction import (
    default_weights,
    extract_main_text,
    main_text,
)
from marketgauge.llm.min_cut import min_cut_source_side
from marketgauge.llm.queries import page_texts, read_table
from tests.llm.prose import sorted_tuples

FIRST_PARAGRAPH = "The river rose by two metres overnight, and the old bridge had to be closed to traffic."
SECOND_PARAGRAPH = "Engineers expect to reopen it on Friday, once divers have inspected each of its pillars."
UNRELATED_TEXT = (
    "This long remark reads just like prose, although it is no part of the story. " * 4
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>What now</h2><ul><li>Wait<li>Swim</ul><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nWhat now\nWait\nSwim\n{SECOND_PARAGRAPH}"
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>Flood</h1>"
    f"</header>{BODY_HTML}<footer>Filed under water.</footer></article><section id=comments><article>"
    f"<p>{UNRELATED_TEXT}</p></article></section></main><aside><p>{UNRELATED_TEXT}</aside><footer>&copy; Daily",
    f'<div class="cookie-banner"><p>{UNRELATED_TEXT}</p></div><div class="page has-sidebar">'
    f'<div id="mainContent"><h1>Flood</h1><div class="ad">{UNRELATED_TEXT}</div>{BODY_HTML}<form><p>Subscribe '
    f'today.<button>Go</button></form></div><div class="sidebar"><p>{UNRELATED_TEXT}</div></div>',
    f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{BODY_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div><div>Imprint",
    f"<form><table><tr><td>{NAV_LINKS_HTML}<td><article><h1>Flood</h1>{BODY_HTML}</article></table></form>",
    f'<main><div class="post"><h1>Flood</h1><div class="content">{BODY_HTML}</div></div><aside><article>'
    f'<h2>Also</h2><p>{FIRST_PARAGRAPH}</article></aside><div class="comment"><div class="content">{UNRELATED_TEXT}',
    f'<div class="layout sidebar-left">{NAV_LINKS_HTML}<div><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>What now<br>Wait'
    f"<br>Swim<br>{SECOND_PARAGRAPH}{NAV_LINKS_HTML}</div><div><h3>Said</h3><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div></div>",
    f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><h3>What now</h3><p>Wait<p>Swim"
    f"</section><section><p>{SECOND_PARAGRAPH}</section></div><div><p>{UNRELATED_TEXT}</div>",
]
HTML_FRAGMENTS = [*"<>/=\"' &x", *"<p> </p> <b> </b> <svg> <li> <!-- </div>".split()]
HTML_FRAGMENTS += ["<a href=x>", "<div hidden>", "<span class=ad>"]


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=7), st.randoms())
def test_min_cut_returns_minimum_cost_labelling(node_scores, rng):
    pairs = combinations(range(len(node_scores)), 2)
    edges = [(*pair, rng.randrange(6)) for pair in pairs if rng.random() < 0.5]

    def compute_cost(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(
            score for score, label in zip(node_scores, labels, strict=True) if label
        )

    labellings = product([False, True], repeat=len(node_scores))
    expected = min(labellings, key=lambda labels: (compute_cost(labels), sum(labels)))
    assert tuple(min_cut_source_side(node_scores, edges)) == expected


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a &amp;lt; <B>b</B>c&nbsp;\n d<br>e<p>< &#xE9;",
            ["a &lt; bc d", "e", "< é"],
        ),
        ('<script>s = "</p><p>x"</script><style>p {}</style><!-- <p>y -->z', ["z"]),
        (
            '<p title="a > b">c<span hidden>d</span><svg><text>e</text></svg><svg/>f',
            ["cf"],
        ),
        ("<div>a<p><b>b</div>c</b></i>d", ["a", "b", "cd"]),
        ('<head><title>t</title><body><div style="display: none"><p>a</div>b', ["b"]),
        ("<div>" * 50_000 + "deep&#" + "9" * 5000, ["deep�"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_extracted_lines_are_non_empty_and_trimmed(markup):
    lines = extract_main_text(markup, default_weights()).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(f"<title>Flood | Daily</title>{layout}", default_weights())
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("title", ["", "<title>Daily</title>"], ids=["none", "site"])
@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_without_matching_title(title, layout):
    assert extract_main_text(title + layout, default_weights()) == EXPECTED_TEXT


@pytest.mark.parametrize("title", ["", "<title>Flood</title>"], ids=["none", "story"])
@pytest.mark.parametrize(
    "part",
    [
        "<p>{}<br>{}</p>",
        "<div><p>{}<p>{}</div>",
        "<h1>{}</h1><p>{}",
        "<div><h4>{}</h4>{}</div>",
    ],
)
def test_keeps_article_sections_resembling_comments_or_sidebars(title, part):
    body = part.format("The river", FIRST_PARAGRAPH) + part.format(
        "The bridge", SECOND_PARAGRAPH
    )
    page = f"{title}<nav>{NAV_LINKS_HTML}</nav><article><h1>Flood</h1>{body}</article><footer>{UNRELATED_TEXT}"
    assert (
        extract_main_text(page, default_weights())
        == f"Flood\nThe river\n{FIRST_PARAGRAPH}\nThe bridge\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(("titled", "share"), [(True, 0.95), (False, 0.88)])
def test_exact_match_rate_on_held_out_pages(titled, share):
    exact_matches = [
        extract_main_text(page, default_weights()) == text
        for page, text in generate_example_pages(600, seed=1)
        if titled != ("<title>Site<" in page)
    ]
    assert sum(exact_matches) >= share * len(exact_matches)


def test_main_text_handles_edge_case_pages(documents):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "<article><p>Hi": "Hi",
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    rows = [*enumerate(expected), (None, "<article><p>Hi"), (0, None)]
    actual = documents(rows).select("doc_id", main_text("text")).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, expected[markup]) for doc_id, markup in rows
    )
    assert documents([]).select(main_text("text")).isEmpty()


def test_page_texts_extracts_corpus_articles(spark, small_dir):
    expected = []
    for page_id, url, markup in read_table(spark, small_dir, "pages").collect():
        parts = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(page_texts(spark, small_dir).collect()) == sorted_tuples(
        expected
    )
