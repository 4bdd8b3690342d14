"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from lendlake.llm.html_text import extract_main_text, main_text
from lendlake.llm.queries import page_texts
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import bag, create_df, get_executed_plan

LONG = generate_prose(1, 60)
OTHER = generate_prose(2, 60)
MEDIUM = generate_prose(3, 20)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))


def wrap_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "expected"),
    [
        (
            [NAV_LINKS_HTML, LONG, "Short.", OTHER, NAV_LINKS_HTML],
            [LONG, "Short.", OTHER],
        ),
        ([NAV_LINKS_HTML, "Log in", NAV_LINKS_HTML, LONG, "© Example"], [LONG]),
        (
            [NAV_LINKS_HTML, "<h1>Title</h1>", LONG, "<h2>More</h2>", NAV_LINKS_HTML],
            ["Title", LONG],
        ),
        ([MEDIUM, NAV_LINKS_HTML, LONG, MEDIUM, NAV_LINKS_HTML], [LONG, MEDIUM]),
        (
            [NAV_LINKS_HTML, LONG, "Short.", MEDIUM, NAV_LINKS_HTML],
            [LONG, "Short.", MEDIUM],
        ),
        ([LONG, KEYWORDS, f'<p><a href="/">{OTHER}</a></p>'], [LONG]),
        ([NAV_LINKS_HTML, MEDIUM, NAV_LINKS_HTML], [MEDIUM]),
        ([NAV_LINKS_HTML, "Not found"], []),
    ],
    ids=[
        "short between good",
        "short beside bad",
        "headings follow what comes next",
        "near good needs a good neighbour",
        "short inherits from near good",
        "few stop words or many links",
        "brief page",
        "no content",
    ],
)
def test_heuristics_classify_blocks_without_semantic_markup(blocks, expected):
    assert main_text(wrap_paragraphs(*blocks)) == "\n".join(expected)


def test_short_block_inherits_label_from_adjacent_sibling():
    page = f"<div>{NAV_LINKS_HTML}Welcome</div><div>{wrap_paragraphs('First.', LONG, 'Last.')}</div><p>© Example"
    assert main_text(page) == f"First.\n{LONG}\nLast."


def test_detects_main_content_by_class_or_id():
    page = f"""<form><div id="content"><p>Yes.<p>{KEYWORDS}<form>{OTHER}</form></div><p>{OTHER}
        <div class="comment"><div class="content">{OTHER}</div></div>"""
    assert main_text(page) == f"Yes.\n{KEYWORDS}"


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<html><head><title>{OTHER}</title><script>var p = "</p><p>{OTHER}";</script>
        <body class="sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div>
        <form><main><article class="post tag-cookies"><header><h1><a href="/">Title</a></h1>
        <p>By somebody</header><p>{LONG}<div class="ad-slot"><p>{OTHER}</div><p>Yes.
        <aside>{OTHER}</aside><p hidden>{OTHER}<p>{KEYWORDS}<span class="share">Share</span>
        {NAV_LINKS_HTML}<p>See also{NAV_LINKS_HTML}<!-- {OTHER} --></article>
        <section class="comments"><article><p>{OTHER}</article></section><p>{OTHER}</main></form>
        <footer>{OTHER}</footer>"""
    assert main_text(page) == "\n".join(["Title", LONG, "Yes.", KEYWORDS])


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{title}{story}</article>{furniture}</div>',
        '<div class="page sidebar-right"><b><div>{title}{story}</div></b>{furniture}</div>',
        '<article class="post comments-open">{title}{story}{furniture}</article>',
        "<main>{title}<article>{story}</article><p>Posted today{furniture}</main>",
        "<main>{title}{story}</main><article><h2>Next</h2><p>{teaser}</article>{furniture}",
    ],
    ids=[
        "wrapped article",
        "wrapped text",
        "state as a class",
        "title outside",
        "teaser",
    ],
)
def test_keeps_title_and_body_in_misleading_layouts(layout):
    boilerplate = (
        f'<div class="sidebar"><p>{OTHER}</div><div id="comments"><p>{OTHER}</div>'
    )
    parts = {
        "title": "<h1>Title</h1>",
        "story": wrap_paragraphs(LONG),
        "teaser": MEDIUM,
    }
    page = "<header><h1>Site</h1></header>" + layout.format(
        furniture=boilerplate, **parts
    )
    assert main_text(page) == f"Title\n{LONG}"


def test_boilerplate_only_page_returns_empty_text():
    page = f'<header><h1>Site</h1><p>{LONG}</header><div id="comments"><article><p>{OTHER}</div>'
    assert main_text(page) == ""


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "<p> a&amp;b &lt;i&gt; &#x1F600;&eacute;\n\t c&nbsp;d &amp;lt;",
            "a&b <i> 😀é c d &lt;",
        ),
        ("<p><b>un</b>bro<i>ken<br>line<p>next", "unbroken line\nnext"),
        ("a</div></span><p>b</p></p>c < d &am", "a\nb\nc < d &am"),
        ('<ul><li class="ad">x<li>y</ul><table><tr><td>1<td>2</table>', "y\n1\n2"),
        ('<p title="a > b">x<![if odd]><![?]>y<img src="z"/>', "xy"),
        ("<p>x&#" + "9" * 5_000 + ";", "x�"),
        ("<div>" * 20_000 + "deep", "deep"),
        ('<pre>x = 1  <span class="comment"># one</span></pre>', "x = 1 # one"),
    ],
    ids=[
        "references",
        "inline",
        "stray",
        "unclosed",
        "declarations",
        "huge",
        "deep",
        "code",
    ],
)
def test_handles_malformed_and_unusual_markup(body, expected):
    assert main_text(f"<article>{body}") == expected


RUSSIAN_TEXT = " ".join(["Это выдуманный текст о старой библиотеке у реки."] * 6)


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (f'<section id="market-share"><p>{OTHER}</section>', [OTHER]),
        (
            f'<section id="cookie-history"><h2 id="related-work">A</h2><p>{OTHER}',
            ["A", OTHER],
        ),
        ('<p>Buy one <span class="share-price">42</span> now', ["Buy one 42 now"]),
        (f"<pre>{KEYWORDS}</pre>", [KEYWORDS]),
        (f'<ol class="commentlist"><li><p>{OTHER}</ol>', []),
        (f'<div class="acme_comments_v2"><p>{OTHER}</div>', []),
        ("<p>&#" + "0" * 200 + "65;", ["A"]),
    ],
    ids=[
        "everyday id",
        "slugs",
        "inline",
        "no prose",
        "run together",
        "comments",
        "padded",
    ],
)
def test_removes_only_boilerplate_from_article_body(wrapper, part, expected):
    page = f"{NAV_LINKS_HTML}<{wrapper}><p>{LONG}{part}</{wrapper}><p>© Example"
    assert main_text(page).split("\n") == [LONG, *expected]


def test_extracts_single_article_with_lead_and_without_comments():
    page = f"""<article><header><h1>Title</h1><p>By somebody<p>{MEDIUM}</header><p>{LONG}
        <article><p>{OTHER}</article></article><article><h2>Next</h2><p>{OTHER}</article>"""
    assert main_text(page).split("\n") == ["Title", MEDIUM, LONG]


def test_unsupported_language_falls_back_to_length_and_link_density():
    page = f"{NAV_LINKS_HTML}<div><p>{RUSSIAN_TEXT}<p>Да.<p>{RUSSIAN_TEXT}</div><p>© Example"
    assert main_text(page).split("\n") == [RUSSIAN_TEXT, "Да.", RUSSIAN_TEXT]


def test_flat_pages_match_two_pass_reference():
    blocks = {"G": LONG, "B": '<p><a href="/">Home</a></p>', "n": MEDIUM, "s": "Short."}
    for page in map("".join, product(blocks, repeat=5)):
        labels = page if "G" in page else page.replace("n", "G")
        for pending, min_good in (("n", 1), ("s", 2)):
            resolved = ""
            for i, label in enumerate(labels):
                neighbors = labels[:i].rstrip("ns")[-1:] + labels[i:].lstrip("ns")[:1]
                resolved += (
                    "BG"[neighbors.count("G") >= min_good]
                    if label == pending
                    else label
                )
            labels = resolved
        expected = [blocks[kind] for kind, label in zip(page, labels) if label == "G"]
        assert main_text(wrap_paragraphs(*map(blocks.get, page))) == "\n".join(
            expected
        ), page


def test_precision_and_recall_on_generated_pages_without_semantic_markup(medium):
    n_actual = n_expected = n_matched = 0
    for page in pq.read_table(f"{medium}/pages.parquet")["html"].to_pylist():
        article = main_text(page)
        assert main_text(page.replace("article>", "div>")) == article
        stripped = re.sub(
            r"(</?)(article|aside|div|footer|header|nav)\b[^>]*>", r"\1div>", page
        )
        actual, expected = (
            Counter(text.split()) for text in (main_text(stripped), article)
        )
        n_actual = n_actual + actual.total()
        n_expected = n_expected + expected.total()
        n_matched += (actual & expected).total()
    assert n_matched / n_expected > 0.99 and n_matched / n_actual > 0.97


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "u", None), (2, None, ""), *[(None, "u", "<main>😀</main>")] * 2]
    rows.append((3, "u", wrap_paragraphs(*[LONG] * 3_000)))
    texts = ["", "", "😀", "😀", "\n".join([LONG] * 3_000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert bag(extract_main_text(pages(spark, rows))) == bag(expected)


def test_handles_empty_input(spark):
    assert bag(extract_main_text(pages(spark, []))) == []


def test_extracts_articles_from_generated_pages(spark, medium):
    expected = []
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        ]
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    result_df = page_texts(spark, medium)
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert bag(result_df.select("page_id", "text")) == bag(expected)
