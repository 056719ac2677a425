"""Test main-text extraction against known article text. Inline pages are synthetic."""

import html
import random
import re

import pytest

from millrace.frames import create_local_df
from millrace.llm import queries
from millrace.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.made_up_pages import MARKUP_STYLES, generate_page
from tests.support.tables import collect_tuples

FIRST_PARAGRAPH = (
    "The river rose overnight, flooding two streets. Nobody was hurt, the mayor said. "
    * 3
)
SECOND = (
    "Crews worked until dawn; by noon, the water had begun to fall. Schools stay shut. "
    * 2
)
BODY_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><h2>Repairs</h2><p>{SECOND}<ul><li>Pumps<li>Sand</ul>"
)
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH}Repairs {SECOND}Pumps Sand"
LINKS_HTML = (
    "<ul>" + "<li><a href='/x?a>b'>Another story, worth a read.</a></li>" * 8 + "</ul>"
)
COMMENTS_HTML = (
    "<p>I was there, and it was much worse than this. Honestly, who writes these?</p>"
    * 9
)


def test_extracts_article_text_from_sample_pages(spark, small_dir, given):
    expected = []
    for page in given("pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_texts(spark, small_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Flood</h1>"
        f"By a reporter</header>{BODY_HTML}<div class='ad-slot'>Buy now, pay later.</div>"
        f"<section id=comments><article>{COMMENTS_HTML}</article></section></article></main>"
        f"<aside>{COMMENTS_HTML}</aside><footer>All rights reserved.</footer>",
        f"<body class='has-sidebar'><div class=cookie-notice>{COMMENTS_HTML}</div><div class=story>"
        f"<h1>Flood</h1>{BODY_HTML}<form>Sign up, today.</form></div><div class=sidebar>{COMMENTS_HTML}</div>",
        f"<div class=k1>{LINKS_HTML}</div><div class=k2><h1>Flood</h1>{BODY_HTML}{LINKS_HTML}</div>"
        "<div class=k3><p>We use cookies. Accept?</p></div><div>Imprint, terms.</div>",
        f"<div>{LINKS_HTML}</div><div><h1>Flood</h1><div>{BODY_HTML}</div></div><div><p>Imprint.</p></div>",
        f"<TABLE><TR><TD class=left>{LINKS_HTML}<TD class=middle><H1>Flood</H1>{BODY_HTML}"
        "<TR><TD>Imprint, terms.</TABLE>",
        f"<form id=page><div class='layout sidebar-left'><div class=story><h1>Flood</h1>"
        f"{BODY_HTML}</div><div class=sidebar>{LINKS_HTML}</div></div></form>",
        f"<article><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section><section><h2>Repairs</h2><p>{SECOND}"
        f"<div><table><tr><td>Pumps<td>Sand</table></div></section><h2>3 comments</h2>{COMMENTS_HTML}",
        f"<div>{LINKS_HTML}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><h2>Repairs</h2>"
        f"<div>{SECOND}</div><div>Pumps</div><div>Sand</div></div><div>Imprint, terms.</div>",
        f"<div id=x>{LINKS_HTML}</div><div id=y><h2>Flood</h2>{FIRST_PARAGRAPH}<br><b>Repairs</b><br>{SECOND}"
        "<br>Pumps<br>Sand</div><div id=z>Imprint, terms.</div>",
    ],
    ids=[
        "semantic",
        "named",
        "unnamed",
        "bare",
        "table",
        "wrapped",
        "sections",
        "divs",
        "breaks",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("naming", MARKUP_STYLES)
def test_extraction_accuracy_on_random_layouts(given, naming):
    articles = [row["text"].split("\n") for row in given("documents")]
    rng = random.Random(1)
    filler = [
        paragraph
        for article in articles
        for paragraph in article
        if len(paragraph) > 300
    ]
    pages = [generate_page(rng, naming, article, filler) for article in articles]
    accuracy = sum(extract_page_text(page) == article for page, article in pages) / len(
        pages
    )
    assert accuracy >= (1 if naming in ("elements", "classes") else 0.93)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;lt;b &#x41;&nbsp;\n\t&eacute; 1 < 2", "a&lt;b A é 1 < 2"),
        ("<p>un<b>bro</b>ken<br>next <a href=x>link</a>.</p>", "unbroken next link."),
        (
            "<script>x='</p><p>no'</script><!-- <p>no --><style>p{}</style><p>yes<!-- cut",
            "yes",
        ),
        (
            "<p>shown<span hidden> not</span></p><p style='display: none'>nor this</p>",
            "shown",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href='never", "cut"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_strips_markup_and_decodes_entities(page, text):
    assert extract_page_text(page) == text


def test_malformed_html_does_not_raise():
    rng = random.Random(1)
    tags = "p a b div li ul td tr h1 article main header nav script span form".split()
    parts = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        *"<>\"'=&x. ",
        "<i hidden>",
    ]
    for _ in range(5000):
        text = extract_page_text("".join(rng.choices(parts, k=25)))
        assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark, cluttered):
    cases = [(None, ""), ("", ""), ("<p>same", "same"), ("<p>same", "same")]
    cases += [
        ("<div><b>" * 20_000 + "deep", "deep"),
        ("<p>Long. " * 20_000, " ".join(["Long."] * 20_000)),
    ]
    pages = cluttered(create_local_df(spark, cases, "html string, text string"))
    assert collect_tuples(extract_main_text(pages).select("text")) == [
        (text,) for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "opening",
    [
        "<a name=top>",
        "<a id='top' />",
        "<script src='a.js'/>",
        "<title/>",
        "<iframe src=a />",
    ],
)
def test_extracts_article_after_unclosed_tag(opening):
    assert (
        extract_page_text(
            f"{opening}<article><h1>Flood</h1>{BODY_HTML}</article>{LINKS_HTML}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "heading",
    ["<h2 id='side-effects'>Repairs</h2>", "<h2><a href='#repairs'>Repairs</a></h2>"],
)
def test_preserves_heading_with_anchor(heading):
    body = BODY_HTML.replace("<h2>Repairs</h2>", heading)
    assert extract_page_text(f"<article><h1>Flood</h1>{body}</article>") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='page sidebar-right'><article><h2>Flood</h2>{BODY_HTML}</article>{LINKS_HTML}</div>",
        f"<form><nav>{LINKS_HTML}</nav><article><h2>Flood</h2>{BODY_HTML}</article></form>",
        f"<article class='post comments-open'><h2>Flood</h2>{BODY_HTML}</article>",
        f"<header><h1>Site</h1></header><article><header><h2>Flood</h2></header>{BODY_HTML}</article>",
    ],
    ids=["named wrapper", "form around the page", "state class", "title in a header"],
)
def test_extracts_article_without_h1(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_ignores_article_elements_in_asides_and_comments():
    assert extract_page_text(f"<aside><article>{COMMENTS_HTML}</article></aside>") == ""
    assert (
        extract_page_text(
            f"<section id=comments><article>{COMMENTS_HTML}</article></section>"
        )
        == ""
    )
    assert extract_page_text(f"<article class=comment>{COMMENTS_HTML}</article>") == ""


def test_nested_articles_are_comments_if_short_and_body_if_long():
    comments = "<article><p>I was there, and it was worse.</p></article>" * 30
    assert (
        extract_page_text(
            f"<article><h1>Flood</h1>{BODY_HTML}<section>{comments}</section>"
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f"<article><h1>Flood</h1><article>{BODY_HTML}</article></article>"
        )
        == ARTICLE_TEXT
    )
