"""Tests for main-text extraction on sample and synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.llm import jobs
from latewatch.llm.html_extraction import extract_main_text, html_to_main_text
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    get_executed_plan,
    read_input_table,
    table,
    with_clashing_columns,
)

ENGLISH_PARAGRAPH = " ".join(
    ["The parcel was late because the road to the north had been closed for a week."]
    * 3
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Ware kam mit der Bahn, und der Kunde war mit dem Ergebnis nicht zufrieden."]
    * 3
)
RUSSIAN_PARAGRAPH = " ".join(["Дороги на север были закрыты целую неделю."] * 6)
BOILERPLATE_TEXT = " ".join(
    ["We and our partners use cookies so that you can have the best of this site."] * 3
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
ARTICLE = f"<h1>Late again</h1><p>{ENGLISH_PARAGRAPH}</p><h2>Why?</h2><p>Snow.</p><p>{GERMAN_PARAGRAPH}</p><p>The end.</p>"
BLOCKS = [
    "Late again",
    ENGLISH_PARAGRAPH,
    "Why?",
    "Snow.",
    GERMAN_PARAGRAPH,
    "The end.",
]
BODY = ARTICLE.partition("</h1>")[2]
COMMENT = f"<div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><div>{BOILERPLATE_TEXT}</div><main><article>{ARTICLE}"
    f"<footer>Filed under roads</footer></article><section id=comments><article><p>{BOILERPLATE_TEXT}</article></section></main>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><form><label>Mail</label><p>{BOILERPLATE_TEXT}</form><footer>{BOILERPLATE_TEXT}</footer>",
    "class names": f'<body class="has-sidebar"><div class="cookie-banner">{BOILERPLATE_TEXT}</div><div id="siteHeader">Site</div>'
    f'<div class="post-body with-ads">{ARTICLE}<div class="share">Share this</div></div>'
    f'<div class="comments"><div class="comment-content">{BOILERPLATE_TEXT}</div></div><div id="footer">{BOILERPLATE_TEXT}</div>',
    "no hints": f"<div>Site</div><div>{MENU}</div><div>Buy now</div><div>{ARTICLE}</div><div>{MENU}</div>"
    "<div>Follow us</div><div>&copy; 2024 by the owners of this site, who are not to be held to account for it.</div>",
    "meaningless names": f'<div class="k1">{BOILERPLATE_TEXT}</div><div class="k2"><div>{MENU}</div><div class="k3">{ARTICLE}'
    f'</div><div class="k4"><h3>Readers say</h3><div><b>Ann</b><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div></div></div>',
    "title apart": f"<main><div><div><h1>Late again</h1></div><div>{BODY}</div></div><div><p>{BOILERPLATE_TEXT}</p></div></main>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Offers<br><br>{MENU}</table>",
    "wrapped in a form": f"<form>{MENU}<article>{ARTICLE}</article><button>Send</button></form>",
    "unmarked in a form": f"<form>{MENU}<div>{ARTICLE}</div><button>Send</button></form>",
    "wrapper named like a sidebar": f'<div>{BOILERPLATE_TEXT}</div><div class="page sidebar-left"><article>{ARTICLE}</article>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}</div></div>',
    "article named like comments": f'<div class="widget"><article class="comments-open">{ARTICLE}</article>'
    f'<div class="comments">{COMMENT}</div></div>',
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article>",
    "self-closed script": f'<script src="a.js"/><article>{ARTICLE}</article>',
    "teasers as articles": f"<article><h3>Before</h3><p>{BOILERPLATE_TEXT}</article><article>{ARTICLE}</article>",
    "comments as articles": f"<article>{ARTICLE}<section><article>{COMMENT}</article></section></article>",
    "header of the main part": f"<header>Site</header><main><header><h1>Late again</h1></header>{BODY}</main>",
    "title before the article": f'<h1>Site</h1><main><h1>Late again</h1><div class="article-body">{BODY}</div></main>',
    "site name as the title": f'<div id="topbar"><h1>Site</h1></div><div><h2>Late again</h2>{BODY}</div>{MENU}',
    "comments under a heading": f"{MENU}<div><h2>Late again</h2>{BODY}</div><div><h3>2 Comments</h3>{COMMENT * 2}",
    "mostly comments": f"{MENU}<div>{ARTICLE}</div><div>{COMMENT * 12}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert html_to_main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "text", [ENGLISH_PARAGRAPH, RUSSIAN_PARAGRAPH], ids=["en", "ru"]
)
def test_keeps_all_article_sections(wrapper, tag, heading, text):
    sections = [f"<h1>Title</h1><p>{text}</p><p>{text}</p>", f"<p>{text}</p>"]
    sections += [
        f"<{heading}>Why?</{heading}><p>{text}</p><p>{text}</p>",
        "<h2>Outlook</h2><p>Snow.</p>",
    ]
    first, *rest = (f"<{tag}>{section}</{tag}>" for section in sections)
    page = (
        MENU
        + wrapper.format(f'{first}<div class="ad">Buy now</div>{"".join(rest)}')
        + MENU
    )
    assert html_to_main_text(page).split("\n\n") == [
        "Title",
        text,
        text,
        text,
        "Why?",
        text,
        text,
        "Outlook",
        "Snow.",
    ]


@pytest.mark.parametrize(
    "body", ['<div class="content">{}</div>', "<div>{}</div>", "<article>{}</article>"]
)
@pytest.mark.parametrize("lead", ["By Ann", ENGLISH_PARAGRAPH], ids=["byline", "lead"])
@pytest.mark.parametrize(
    "blocks", [BLOCKS[1:], ["The road was closed."] * 20], ids=["prose", "short lines"]
)
def test_keeps_body_after_separate_header(body, lead, blocks):
    header = f'<div class="post-header"><h1>Title</h1><p>{lead}</p></div>'
    page = (
        MENU
        + header
        + body.format("".join(f"<p>{block}</p>" for block in blocks))
        + MENU
    )
    assert html_to_main_text(page).split("\n\n") == ["Title", lead, *blocks]


def test_keeps_article_element_with_longer_siblings_in_main():
    page = f"<main><h1>Title</h1><article><p>{GERMAN_PARAGRAPH}</p></article><div><p>{ENGLISH_PARAGRAPH}</p><p>{ENGLISH_PARAGRAPH}</p></div></main>"
    assert html_to_main_text(page).split("\n\n") == [
        "Title",
        GERMAN_PARAGRAPH,
        ENGLISH_PARAGRAPH,
        ENGLISH_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "wrapper", ["<main>{}</main>", '<div class="content">{}</div>']
)
def test_heuristics_classify_siblings_of_article_element(wrapper):
    siblings = f"<section><p>{ENGLISH_PARAGRAPH}</p></section><div>{'parcel freight courier depot ' * 7}</div><div>Follow us</div>"
    assert html_to_main_text(
        wrapper.format(f"<article>{ARTICLE}</article>{siblings}")
    ).split("\n\n") == [*BLOCKS, ENGLISH_PARAGRAPH]


def test_keeps_later_sections_and_drops_unmarked_comments_and_banners():
    # Synthetic user comments.
    comments = f"<div><b>Ann</b><p>{ENGLISH_PARAGRAPH}</p></div><div>bo7 says:<p>{GERMAN_PARAGRAPH}</p></div>"
    page = f"<div>{GERMAN_PARAGRAPH}</div>{MENU}<div>{ARTICLE}</div><div><h2>More</h2><p>{ENGLISH_PARAGRAPH}</p></div><div>{comments}</div>"
    assert html_to_main_text(page).split("\n\n") == [*BLOCKS, "More", ENGLISH_PARAGRAPH]


def test_short_blocks_inherit_label_from_nearest_classified_neighbors():
    page = f"{MENU}<div>Between menus</div>{MENU}<div><p>{ENGLISH_PARAGRAPH}</div><div>Between texts</div><div><p>{GERMAN_PARAGRAPH}</div>"
    assert html_to_main_text(f"{page}<div>After the text</div>{MENU}").split(
        "\n\n"
    ) == [ENGLISH_PARAGRAPH, "Between texts", GERMAN_PARAGRAPH]


def test_stop_word_and_link_density_distinguish_prose_from_lists():
    keywords = "parcel freight courier depot " * 12
    link = f'<a href="/more">{ENGLISH_PARAGRAPH}</a>'
    assert (
        html_to_main_text(
            f"<div>{keywords}</div><div><p>{ENGLISH_PARAGRAPH}</p></div><div>{link}</div>"
        )
        == ENGLISH_PARAGRAPH
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp; b &lt;i&gt; &#233;&#x1F600; &amp;amp;",
            "a & b <i> é\U0001f600 &amp;",
        ),
        (
            "<article> a\n\t b<br>c<b>d</b> <p>&nbsp;</p>e<br> <br/>f</article>",
            "a b cd\n\ne\n\nf",
        ),
        (
            '<script>var a="</p><p>x";</script><STYLE>p{}</STYLE><!-- <p>y --><title>z</title>text',
            "text",
        ),
        (
            '<article><p title="a > b">1 < 2<div class=ad>Buy</div><p hidden>no<p>3</article>',
            "1 < 2\n\n3",
        ),
        (
            '<article><p>See <a href="/x">the full report</a>, page 3.</article>',
            "See the full report, page 3.",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Дороги закрыты.</article>",
            "Title\n\nДороги закрыты.",
        ),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        (f'<div class="masthead"><h1>Site</h1><p>{BOILERPLATE_TEXT}</div>', ""),
        (
            "<article><h1>SQL</h1><section><h2>Comments</h2><p>Use --.</article>",
            "SQL\n\nComments\n\nUse --.",
        ),
        (
            "<article><h1>Live</h1><p>By Ann<article>Goal</article></article>",
            "Live\n\nBy Ann\n\nGoal",
        ),
        (
            f"{MENU}<div><h1>Title</h1><div><h4>3 comments</h4></div><p>{ENGLISH_PARAGRAPH}</div>",
            f"Title\n\n{ENGLISH_PARAGRAPH}",
        ),
        ("</div></p>stray<![x]><p", "stray"),
    ],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert html_to_main_text(page) == text


@pytest.mark.parametrize(
    "broken",
    ["<a ", '<a b="', "<!--", "<div>", "</b>", "<script ", "<p><b>x", "&", "<nav><h1>"],
)
def test_parses_long_malformed_pages_in_linear_time(broken):
    assert (
        html_to_main_text(
            f"<article><p>{ENGLISH_PARAGRAPH}</p></article>" + broken * 50_000
        ).count(ENGLISH_PARAGRAPH)
        <= 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", LAYOUTS["semantic"]),
                "<br>",
                "word",
                " ",
                "<",
                "&nbsp;",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, large_data):
    expected = []
    for page in read_input_table(large_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?p>|</?h1>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    extracted_df = jobs.page_texts(spark, large_data)
    assert (
        "Exchange" not in get_executed_plan(extracted_df)
        and get_executed_plan(extracted_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(extracted_df.collect(), expected)


def test_heuristics_extract_sample_articles_without_semantic_markup(large_data):
    pages = [page["html"] for page in read_input_table(large_data, "pages")]
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert (
        sum(
            html_to_main_text(stripped) != html_to_main_text(page)
            for stripped, page in zip(stripped_pages, pages)
        )
        <= len(pages) // 100
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>x", "old"),
        *[(3, f"<p>{ENGLISH_PARAGRAPH}" * 2000, "old")] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, "page_id long, html string, text string")
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        *[(3, "\n\n".join([ENGLISH_PARAGRAPH] * 2000))] * 2,
    ]
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text").collect(), expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
