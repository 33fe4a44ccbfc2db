"""Tests for main text extraction across HTML page layouts. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteospark.llm import queries
from meteospark.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.helpers import read_sample_rows, table

FIRST_PARAGRAPH = "Rain fell all night, and by morning the river, usually calm, had left its bed. Nobody was hurt."
SECOND_PARAGRAPH = "The council, which met at noon, closed two bridges. They will open again, it hopes, on Friday."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All of the latest news, sorted by day.</a></ul>"
COMMENT_HTML = (
    "<p>First! Well, I must say, this is, frankly, not news. It rains, it floods, so what? Yawn, yawn.</p>"
    * 5
)
POSTS_HTML = "".join(
    f"<div class=k><b>reader{i}</b><p>{SECOND_PARAGRAPH}</p></div>" for i in range(30)
)
POST_LIST_HTML = "".join(
    f"<li><p>{SECOND_PARAGRAPH}</p><div class=m>reader{i}, 3 May</div>"
    for i in range(8)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU_HTML}</header><main><article><h1>Flood</h1>{ARTICLE_HTML}<footer>Filed.</footer></article>"
        f"<section id=comments>{COMMENT_HTML}</section></main><aside>{COMMENT_HTML}</aside><footer>All ours.</footer>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "named boxes": (
        f"<div class=cookie-notice>{COMMENT_HTML}</div><div class='page has-sidebar'><div class=post><h1>Flood</h1>"
        f"<div class=text>{ARTICLE_HTML}</div></div><div id=leftSidebar>{COMMENT_HTML}</div></div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "nameless boxes": (
        f"<div class=a>{MENU_HTML}</div><div class=b><p>Buy boots now!</p></div><div class=c><h2>Flood</h2>{ARTICLE_HTML}"
        "<ul><li>one<li>two</ul></div><div class=d><div class=e><p>Nice, thanks.</p></div></div><div>Imprint.</div>",
        f"Flood {ARTICLE_TEXT} one two",
    ),
    "no names at all": (
        f"<div><div>We use cookies.</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><ul><li>end</ul></div>"
        f"<div>{COMMENT_HTML}</div><div>Imprint.</div></div>",
        f"Flood {ARTICLE_TEXT} end",
    ),
    "numbered boxes": (
        f"<div class=c1><p>Cookies?</div><div class=c2>{ARTICLE_HTML}</div><div class=c3>Bye.</div>",
        ARTICLE_TEXT,
    ),
    "nested comments": (
        f"<article>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>",
        ARTICLE_TEXT,
    ),
    "unnamed thread": (
        f"<div class=a><h2>Flood</h2>{ARTICLE_HTML}</div><div class=b><h3>Said</h3>{POSTS_HTML}</div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "unnamed listed thread": (
        f"<div class=a>{ARTICLE_HTML}</div><div class=b><ol>{POST_LIST_HTML}</ol></div>",
        ARTICLE_TEXT,
    ),
    "titled thread in the article": (
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<div class=b><h3>30 Comments</h3>{POSTS_HTML}</div></article>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "titled list in the article": (
        f"<article>{ARTICLE_HTML}<h2>Kommentare (8)</h2><ol>{POST_LIST_HTML}</ol></article>",
        ARTICLE_TEXT,
    ),
    "titled thread in a last section": (
        f"<article><section>{ARTICLE_HTML}</section><section><h2>Reader comments</h2>{POSTS_HTML}</section></article>",
        ARTICLE_TEXT,
    ),
    "titled nameless posts": (
        f"<article>{ARTICLE_HTML}<div><h3>Comments</h3>{f'<div><p>reader</p>{COMMENT_HTML}</div>' * 3}</div></article>",
        ARTICLE_TEXT,
    ),
    "titled thread of articles": (
        f"<div class=a><h1>Flood</h1>{ARTICLE_HTML}</div><section><h2>Comments</h2>{f'<article>{COMMENT_HTML}</article>' * 9}",
        f"Flood {ARTICLE_TEXT}",
    ),
    "labels and item properties": (
        f"<article>{ARTICLE_HTML}<div aria-label=Advertisement>Buy.</div><div itemprop=comment>{COMMENT_HTML}</div>"
        f"<section aria-label='Social costs'>{ARTICLE_HTML}</section></article>",
        f"{ARTICLE_TEXT} {ARTICLE_TEXT}",
    ),
    "state in a class": (
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><footer>Bye.</footer>",
        ARTICLE_TEXT,
    ),
    "wrapper named for its sidebar": (
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{COMMENT_HTML}</div></div><p>Imprint",
        ARTICLE_TEXT,
    ),
    "wrapper outweighed by comments": (
        f"<div class=layout-sidebar><h1>Flood</h1>{ARTICLE_HTML}</div><div class=comments><article>{COMMENT_HTML}</article></div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "teaser in a sidebar": (
        f"<div class=sidebar><article>{COMMENT_HTML}</article></div><article><p>Of</article>",
        "Of",
    ),
    "teaser in a wrapped sidebar": (
        f"<div class=page-sidebar><div class=sidebar-content><article>{COMMENT_HTML}</article></div><article>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "teaser beside a plain box": (
        f"<div class=sidebar><article>{COMMENT_HTML}</article></div><div class=c>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "teaser beside a titled box": (
        f"<div class=sidebar-content><article>{COMMENT_HTML}</article></div><div class=c><h2>Flood</h2>{ARTICLE_HTML}",
        f"Flood {ARTICLE_TEXT}",
    ),
    "article in a form": (
        f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}</article></form>",
        ARTICLE_TEXT,
    ),
    "comments as a subject": (
        f"<article><section><h2>Comments</h2>{ARTICLE_HTML}</section><section><h2>Loops</h2>{ARTICLE_HTML}</section></article>",
        f"Comments {ARTICLE_TEXT} Loops {ARTICLE_TEXT}",
    ),
    "header of a named article": (
        f"<header><h1>Site</h1></header><div class=post><header><h1>Flood</h1></header>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "labelled steps": (
        f"<div class=a><h1>Flood</h1>{f'<div class=k><b>Step</b>{ARTICLE_HTML}</div>' * 3}</div><div class=b>{FIRST_PARAGRAPH}</div>",
        "Flood" + f" Step {ARTICLE_TEXT}" * 3,
    ),
    "short last section": (
        f"<main><h1>Flood</h1><section class=a>{ARTICLE_HTML * 4}</section><section class=b><h2>End</h2><p>Dry.</section>"
        "<div class=c>Buy boots!</div></main>",
        f"Flood {' '.join([ARTICLE_TEXT] * 4)} End Dry.",
    ),
    "boxed headline": (
        f"<div class=a><div class=b><h1>Flood</h1></div><div class=c>{ARTICLE_HTML}",
        f"Flood {ARTICLE_TEXT}",
    ),
    "boxed site name": (
        f"<div class=a><div class=b><h1><a href=/>Site</a></h1></div><div class=c>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"<table><tr><td class=l>{MENU_HTML}<td class=m>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td class=f>Since 1999</table>",
        ARTICLE_TEXT,
    ),
    "all in a form": (
        f"<form><div>{MENU_HTML}</div><div class=c><h1>Flood</h1>{ARTICLE_HTML}</div></form>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "furniture inside": (
        f"<article><p>{FIRST_PARAGRAPH}</p><div class=ad-slot>Buy, buy, buy.</div><form><label>Mail:</label></form>"
        f"<p hidden>Gone.</p><p>{SECOND_PARAGRAPH}<button>Like</button></p>{MENU_HTML}<div class=comment>{COMMENT_HTML}</div></article>",
        ARTICLE_TEXT,
    ),
    "rich article": (
        f"<div class=c><p>{FIRST_PARAGRAPH}</p><div class=code><pre>x  =\n1</pre></div><blockquote>Wet</blockquote>"
        f"<p><a href=/map>See the map</a></p><p>{SECOND_PARAGRAPH}</p><table><tr><th>Day<td>3 m</table></div><div>Imprint</div>",
        f"{FIRST_PARAGRAPH} x = 1 Wet See the map {SECOND_PARAGRAPH} Day 3 m",
    ),
    "tiny article": (
        f"<div class=ad>{FIRST_PARAGRAPH}</div><article><p>Of</article><footer>{SECOND_PARAGRAPH}</footer>",
        "Of",
    ),
    "furniture only": (
        f"<nav>{MENU_HTML}</nav><article> </article><footer>{FIRST_PARAGRAPH}</footer>",
        "",
    ),
    "markup and references": (
        "<title>T</title><script>a='</p><p>no'</script><style>p{}</style><!-- <p>no -->"
        "<p>un<b>bro</b>ken &amp;lt; &#x1F600;&eacute; 1 < 2<![odd]>\n\t end",
        "unbroken &lt; 😀é 1 < 2 end",
    ),
    "cut off": (f"<title>Open<body>{ARTICLE_HTML}" + "<a " * 20_000, ARTICLE_TEXT),
    "plain text": ("  just\nwords ", "just words"),
    "absurd reference": (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    "very deep": ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
    "very long": (
        f"<article>{ARTICLE_HTML * 5000}</article>",
        " ".join([ARTICLE_TEXT] * 5000),
    ),
}
TAGS = sorted(
    {tag for page, _ in LAYOUTS.values() for tag in re.findall("<[^>]*>", page)}
)


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_layout(name):
    page, expected = LAYOUTS[name]
    assert extract_page_text(page) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*TAGS, *"<&x. "])))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.extract_articles(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.string(),
    }
    rows = [
        (1, None, None, "clash"),
        (None, "u", "", None),
        (2, "u", ARTICLE_HTML, None),
        (2, "u", ARTICLE_HTML, None),
    ]
    expected = [
        (1, None, ""),
        (None, "u", ""),
        (2, "u", ARTICLE_TEXT),
        (2, "u", ARTICLE_TEXT),
    ]
    assert extract_main_text(table(spark, rows, **column_types)).collect() == expected
    assert extract_main_text(table(spark, [], **column_types)).collect() == []
