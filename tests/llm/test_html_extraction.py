"""Test main text extraction on synthetic page layouts, and min-cut against exhaustive search."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_data_dir,
    make_df,
    read_records,
    collect_tuples,
)
from veragauge.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from veragauge.llm.min_cut import find_source_side
from veragauge.sources.inputs import read_table

LINES = [
    f"{make_random_text(1, 60)}.",
    "Yes.",
    f"{make_random_text(2, 45)}.",
    "All rights reserved.",
    f"{make_random_text(3, 30)}.",
]
ARTICLE = "\n".join(["The headline", *LINES])
HEADLINE = "<h1>The headline</h1>"
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES)
STORY = HEADLINE + PARAGRAPHS
MENU = "<ul>" + "<li><a href='/x'>Section of the site</a>" * 6 + "</ul>"
COMMENTS = "".join(
    f"<div><b>Reader</b><p>{make_random_text(seed, 70)}.</p></div>"
    for seed in range(10, 14)
)
COOKIE_NOTICE = "<p>We use cookies to improve this site.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{HEADLINE}
        <p>By a writer</p></header>{PARAGRAPHS}<footer>Filed under news</footer></article>
        <section id="comments"><article>{COMMENTS}</article></section></main>
        <aside>{COMMENTS}</aside>""",
    "class names": f"""<body class="has-sidebar"><div class="topNav">{MENU}</div>
        <div class="cookie-notice">{COOKIE_NOTICE}</div><div class="content sidebar-right">
        <div class="post"><div class="post-header">{HEADLINE}</div>{PARAGRAPHS}</div>
        <div class="sidebar">{COMMENTS}</div></div><div id="footer">{make_random_text(5, 30)}</div>""",
    "no hints": f"""<div class="a">{MENU}</div><div class="b">{COOKIE_NOTICE}</div><div class="c">
        <div class="d">{STORY}</div><div class="e"><h3>4 answers</h3>{COMMENTS}</div></div>
        <div class="f">© {make_random_text(6, 12)}</div>""",
    "split body": f"""<div>{MENU}</div><div>{HEADLINE}<div><p>{LINES[0]}<p>{LINES[1]}</div>
        <div class="ad">Buy now.</div><div>{"".join(f"<p>{line}" for line in LINES[2:])}</div></div>
        <div>{make_random_text(6, 12)}</div>""",
    "table": f"""<form><table><tr><td>{MENU}<td>{HEADLINE}{"<br><br>".join(LINES)}
        <tr><td>© {make_random_text(6, 12)}</table></form>""",
    "divs": f"<div>{MENU}</div><div>{STORY.replace('p>', 'div>')}</div><div>{make_random_text(6, 9)}</div>",
    "flat": f"<div>{MENU}</div>{STORY}<div>© A publisher, <a href='/'>imprint</a></div>",
    "title alone": f"""<title>The headline | Site</title><div><h1>Site</h1></div>
        <div>{STORY.replace("h1>", "h2>")}</div><div>{COMMENTS * 2}</div>""",
    "captioned": f"""<div>{HEADLINE}<span class="ad">Buy now.</span>{PARAGRAPHS}
        <div><h3>4 comments</h3>{COMMENTS}</div></div>""",
    "uncaptioned": f"<div>{HEADLINE}<div>{PARAGRAPHS}</div><div>{COMMENTS}</div></div>",
    "interrupted": f"""<article>{HEADLINE}
        {"<div class=ad>Buy.</div>".join(f"<p>{x}" for x in LINES)}
        {MENU}<form><label>Your mail</label><button>Go</button></form><p hidden>Secret</article>""",
    "teaser article": f"""<div>{STORY}</div>
        <div><article><h3><a href='/y'>Elsewhere</a></h3><p>{make_random_text(7, 15)}.</p></article></div>""",
    "own header": f"<nav>{MENU}</nav><div><header>{HEADLINE}</header>{PARAGRAPHS}</div>",
    "wrapped in a form": f"""<title>The headline | Site</title><form><div class="menu">{MENU}</div>
        <div>{STORY.replace("h1>", "h2>")}</div><div class="footer">{make_random_text(6, 9)}</div></form>""",
    "misleading class": f"""<title>The headline | Site</title><div class="layout sidebar-right">
        <div class="post">{STORY.replace("h1>", "h2>")}</div><div class="side">{COMMENTS}</div>""",
    "hidden by style": f"""<article>{STORY}<p style="DISPLAY : none">{make_random_text(8, 20)}.</p>
        <p style="color:red;visibility:hidden">{make_random_text(9, 20)}.</p></article>""",
    "bare copyright": f"{STORY}<div>© {make_random_text(6, 8)}.</div>",
}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_block_classifier(read_table(spark, get_data_dir("sf0.01"), "pages"))


def make_pages_df(spark, rows):
    pages_df = make_df(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(pages_df).selectExpr("*", "'extra' AS text")


@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
@settings(deadline=None)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, data):
    node_strategy = st.integers(0, len(unary_scores) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 6)), max_size=12
        )
    )

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(find_source_side(unary_scores, edges)) == min(
        map(compute_cost, product((0, 1), repeat=len(unary_scores)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, fitted):
        assert extract_page_text(LAYOUTS[layout], weights) == ARTICLE


def test_link_block_is_kept_between_content_blocks_but_dropped_when_isolated():
    link = "<p><a href='/x'>Here</a></p>"
    assert (
        extract_page_text(
            f"<article>{link}<div><div><p>Text.</p></div></div></article>"
        )
        == "Text."
    )
    assert (
        extract_page_text(f"<article><p>One.</p>{link}<p>Two.</p></article>")
        == "One.\nHere\nTwo."
    )


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><div class='ad'>Buy.</div><article></article><footer>Bye.": "",
        "Just text, 1 < 2.": "Just text, 1 < 2.",
        "<p> A\t&amp;\n<b>b</b>c&#233; <script>'</p>'</script><!-- x --></i></div>d": "A & bcé d",
        "<![weird]><p>Kept.</p>": "Kept.",
        "<div>" * 5000 + "Deep.": "Deep.",
        f"<article>{'<p>Line.' * 5000}": "\n".join(["Line."] * 5000),
    }
    rows = [
        (index % 3 or None, None, page_html)
        for index, page_html in enumerate([*cases, "", ""])
    ]
    expected = [(*row[:2], cases[row[2]], len(cases[row[2]])) for row in rows]
    assert_rows(extract_main_text(make_pages_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert fit_block_classifier(make_pages_df(spark, [])) == PRIOR_WEIGHTS
    assert collect_tuples(extract_main_text(make_pages_df(spark, []))) == []


def test_extracts_article_from_sample_pages(fitted):
    for page in read_records(get_data_dir("sf0.01"), "pages"):
        fragments = re.split(
            "<.*?>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert extract_page_text(page["html"], fitted) == "\n".join(filter(None, lines))
