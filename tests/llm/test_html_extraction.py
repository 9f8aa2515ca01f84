"""Tests for extracting article text from a range of HTML layouts. All pages are synthetic."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.html_extraction import (
    Slot,
    extract_cohort,
    extract_main_text,
    match_children,
)
from cartlens.llm.page_trees import parse_page
from tests.llm.corpora import to_multiset, generate_text, with_clashing_columns

MENU = '<ul><li><a href="/">Home</a><li><a href="/a?x=>">About us</a></ul>'
COOKIE_NOTICE = "This site stores small files on your device, and by reading on you agree to all of our terms."
FRAGMENTS = "<p> </p> <div> </div> <h1> <a> </a> <td> <tr> <nav> <header> <article> <svg> <br> <!-- < > ' x &".split()

# Layouts whose tags or attributes identify the role of each section.
LABELLED_LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>a="</p><p>x"</script>
        </head><body><header><h1>The Site</h1>{menu}</header><div class="cookie-bar">{notice}</div><main><article>
        <header><h1>{title}</h1><div>{stamp}</div></header>{first}<div class="ad">{advert}</div><!-- <p>old</p> -->
        {rest}<footer>{stamp}</footer></article><section id="comments">{comments}</section></main>
        <aside>{teaser}</aside><form><label>Mail</label><input><button>Go</button></form><footer>&copy; {stamp}""",
    "classes": """<body><form><div class="page has-sidebar"><div id="top-nav">{menu}</div><div class="post post-{key}">
        <h1>{title}</h1><div class="entry">{first}<div hidden><p>{teaser}</p></div>{rest}</div></div>
        <div class="comments">{comments}</div><div class="sidebar"><p>{teaser}</p></div></div></form></body>""",
    "layout": """<div class="content-sidebar-wrap"><article><h2>{title}</h2>{first}{rest}</article>
        <aside>{teaser}</aside></div><footer><p>{notice}</p></footer>""",
    "states": """<article class="post comments-open"><h2 id="related-work">{title}</h2>{first}{rest}</article>
        <div class="main-sidebar"><h2>{teaser}</h2>{comments}</div>""",
    "form": """<nav>{menu}</nav><form id="all"><div id="content"><h2>{title}</h2>{first}{rest}</div></form>""",
    "camel": """<article><h1>{title}</h1>{first}<div CLASS="adSlot">{teaser}</div><iframe src="/clip"/>{rest}
        <div class="commentList">{remarks}</div><form><h2>{stamp}</h2>{comments}</form></article>""",
}
# Layouts without semantic hints, where boilerplate can only be detected by comparing pages.
UNLABELLED_LAYOUTS = {
    "bare": """<div><div>{menu}</div><div><p>{notice}</p></div><div>{advert}</div><div><h1>{title}</h1>{first}
        <div>{advert}</div>{rest}<p>Thanks for reading.</p></div>
        <div>{comments}</div><div>{notice} {stamp}</div></div>""",
    "table": """<table><tr><td colspan=2><h1>The Site</h1><tr><td>{menu}<p>{notice}<td><h1>{title}</h1>{first}{rest}
        <td>{advert}</table><center>{notice}</center>""",
    "flat": """{menu}<h1>{title}</h1>{first}{rest}<h3>Readers say</h3>{comments}<p>{notice}</p>""",
    "boxes": """<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div><h3>Readers say</h3>{remarks}</div>""",
    "breaks": """<div>{notice}</div><h1>{title}</h1><div class="t">{lines}</div><div class="u">{teaser}</div>""",
    "opaque": """<div class="x1">{menu}</div>{sometimes}<div class="x2"><div class="x3"><h1>{title}</h1></div>
        <div class="x4"><section>{first}</section><div class="x5">{notice}</div><section>{rest}</section>
        <ul><li><a href="/1">{teaser}</a></li></ul></div><div class="x6">{comments}</div></div>""",
}


def generate_site_pages(
    layout: str, count: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (HTML, expected text) pairs for the given layout."""
    rng, pages = random.Random(seed), []
    adverts = [generate_text(rng, 12) for _ in range(3)]
    for page_id in range(count):
        title, paragraphs = generate_text(rng, 6), [
            generate_text(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 6))
        ]
        html = layout.format(
            key=page_id,
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(
                f"<p>\n  {text.replace(' ', ' <b>', 1)}</b></p>"
                for text in paragraphs[1:]
            ),
            boxes="".join(f"<div>{text}</div>" for text in paragraphs),
            lines="<br><br>".join(paragraphs),
            remarks="".join(
                f"<p>{generate_text(rng, 20)}</p>" for _ in range(rng.randint(0, 4))
            ),
            menu=MENU,
            notice=COOKIE_NOTICE,
            sometimes=f'<div class="x0">{COOKIE_NOTICE}</div>' * (page_id % 2),
            advert=adverts[page_id % 3],
            teaser=generate_text(rng, 10),
            stamp=f"day {page_id}",
            comments="".join(
                f"<div class='c'><p>{generate_text(rng, 50)}</p></div>"
                for _ in range(rng.randint(0, 8))
            ),
        )
        pages.append((html, "\n".join([title, *paragraphs])))
    return pages


@pytest.mark.parametrize(
    ("name", "count"),
    [
        *((name, count) for name in LABELLED_LAYOUTS for count in (1, 2, 30)),
        *((name, 30) for name in UNLABELLED_LAYOUTS),
    ],
)
def test_extracts_articles_from_each_layout(name, count):
    htmls, texts = zip(
        *generate_site_pages((LABELLED_LAYOUTS | UNLABELLED_LAYOUTS)[name], count)
    )
    assert extract_cohort(htmls) == list(texts)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    ((html, text),) = generate_site_pages(LABELLED_LAYOUTS["semantic"], 1)
    duplicate_htmls = [html.replace("day 0", f"day {day}") for day in range(5)]
    other_htmls, other_texts = zip(
        *generate_site_pages(LABELLED_LAYOUTS["semantic"], 2, seed=1)
    )
    assert extract_cohort(duplicate_htmls) == [text] * 5
    assert extract_cohort([*duplicate_htmls, *other_htmls]) == [
        *[text] * 5,
        *other_texts,
    ]


def test_boilerplate_only_page_returns_empty_text():
    htmls = [
        f"<div><p>{COOKIE_NOTICE}</p></div><div>{text}</div>"
        for text in ("", "one " * 30, "two " * 30)
    ]
    assert extract_cohort(htmls)[0] == ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;b &lt;p&gt;\t&#233;&#x41;&nbsp; c</p>", "a&b <p> éA c"),
        ("<P>one<b>word</b><br>two<p>three</div></span>", "oneword\ntwo\nthree"),
        ("just 1 < 2 text", "just 1 < 2 text"),
        (
            "<article><h2>A</h2><ul><li>b<li>c</ul>d<blockquote><p>e</blockquote></article>",
            "A\nb\nc\nd\ne",
        ),
        (
            "<p>a<span style='display: none'>b<span>c</span></span><svg/>d<script>never closed",
            "ad",
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<form><p>Sign in to go on</p></form>", ""),
        pytest.param(
            f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;</p>",
            "\ufffd A",
            id="endless references",
        ),
    ],
)
def test_text_extraction_rules(html, text):
    assert extract_cohort([html]) == [text]


@pytest.mark.parametrize("place", ["<main>", '<div class="ad">'])
def test_select_with_unclosed_options_does_not_hide_following_content(place):
    ((html, text),) = generate_site_pages(LABELLED_LAYOUTS["semantic"], 1)
    select_html = (
        "<select>"
        + "".join(f"<option>{year}" for year in range(1_800, 2_000))
        + "</select>"
    )
    assert extract_cohort([html.replace(place, select_html + place)]) == [text]


def test_end_tag_closes_element_at_any_depth():
    assert extract_cohort([f"<nav>{'<div>menu' * 200}</nav><p>the article</p>"]) == [
        "the article"
    ]


@pytest.mark.parametrize("count", [1, 30])
@pytest.mark.parametrize("name", LABELLED_LAYOUTS)
def test_semantic_markup_applies_at_any_depth(name, count):
    htmls, texts = zip(
        *generate_site_pages("<div>" * 200 + LABELLED_LAYOUTS[name], count)
    )
    assert extract_cohort(htmls) == list(texts)


def test_excludes_deeply_nested_replies_from_article_in_mislabelled_container():
    replies = (
        "".join(f'<div class="r{i}x reply">' for i in range(5_000)) + "<p>me too</p>"
    )
    html = f'{"<div>" * 200}<div class="modal"><h1>Title</h1><p>the whole article</p>{replies}'
    assert extract_cohort([html]) == ["Title\nthe whole article"]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    wrapper = Slot(())
    wrapper.absorb(
        parse_page("<div><p></div><div><h1></h1><p></p><ul></ul></div><nav></nav>")
    )
    page = parse_page("<nav></nav><div><h1></h1><ul></ul></div>")
    assert match_children(page, wrapper) == (3, {page.children[1]: wrapper.children[1]})


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_markup_produces_trimmed_nonempty_lines(htmls):
    assert all(
        line == line.strip() != ""
        for text in extract_cohort(htmls)
        if text
        for line in text.split("\n")
    )


def test_extracts_deep_wide_and_malformed_pages_within_time_limit():
    paragraphs = [f"paragraph {i}" for i in range(5_000)]
    deep_html = "<article>" + "".join(f"<div>{text}" for text in paragraphs)
    wide_html = "<article>" + "".join(
        f'<div class="c{i}x"><p>{text}</p></div>' for i, text in enumerate(paragraphs)
    )
    start_time = time.process_time()
    for html in (deep_html, wide_html):
        assert extract_cohort([html, html.upper()]) == [
            "\n".join(paragraphs),
            "\n".join(paragraphs).upper(),
        ]
    extract_cohort(
        ["<a b='" * 50_000, '<a b="c>' * 50_000, "<script " * 50_000, "</p>" * 50_000]
    )
    assert time.process_time() - start_time < 20


def test_extracts_pages_with_large_unlabelled_menus_within_time_limit():
    menu = '<div><a href="/">link</a></div>'
    for _level in range(3):
        menu = f"<div>{menu * 12}</div>"
    htmls, texts = zip(*generate_site_pages(menu + LABELLED_LAYOUTS["semantic"], 12))
    start_time = time.process_time()
    assert extract_cohort(htmls) == list(texts)
    assert time.process_time() - start_time < 5


def _create_pages_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    pages_by_host = {
        "big.example": generate_site_pages(UNLABELLED_LAYOUTS["bare"], 400),
        "small.example": generate_site_pages(UNLABELLED_LAYOUTS["table"], 20),
    }
    rows = [
        (page_id, f"https://{host}/{page_id}", *page)
        for host, pages in pages_by_host.items()
        for page_id, page in enumerate(pages)
    ]
    standalone_pages = generate_site_pages(LABELLED_LAYOUTS["semantic"], 3)
    long_text = generate_text(random.Random(1), 200_000)
    rows += [
        *[rows[-1]] * 3,
        (None, None, *standalone_pages[0]),
        (None, "no address", *standalone_pages[1]),
        (1, "HTTP://user@Lone.example:80", *standalone_pages[2]),
        (2, "https://big.example/", None, ""),
        (3, None, "", ""),
        (4, "https://long.example/", f"<p>{long_text}", long_text),
    ]
    extracted_df = extract_main_text(_create_pages_df(spark, [row[:3] for row in rows]))
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _html, text in rows
    )
    assert extract_main_text(_create_pages_df(spark, [])).collect() == []
