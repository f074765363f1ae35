"""Main-text extraction from made-up pages with known articles."""

import pytest

from roadlens.llm.html_text import extract_text, main_text
from tests.llm.conftest import words

PARAGRAPHS = [words(60, 1), words(4, 2), words(90, 3), "Yes.", words(45, 4)]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
WANTED = "\n".join(["A title", *PARAGRAPHS])
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul>"
LONG_NOTE = f"<p>{words(80, 5)}</p>"

PAGES = {
    "article": f"<body><nav>{MENU}</nav><article><h1>A title</h1>{ARTICLE}</article><footer>{LONG_NOTE}</footer></body>",
    "article_header": f"<header>Site</header><article><header><h1>A title</h1></header>{ARTICLE}<footer>By me</footer></article>",
    "main": f"<header><h2>Site</h2>{MENU}</header><main><h1>A title</h1>{ARTICLE}<aside>{LONG_NOTE}</aside></main>",
    "divs": f"<div id=wrap><div class=top>{MENU}</div><div class=story><h1>A title</h1>{ARTICLE}</div><div>Imprint</div></div>",
    "comments": f"<article><h1>A title</h1>{ARTICLE}<section class='comments'>{LONG_NOTE * 4}</section></article>"
    f"<article class='comment'>{LONG_NOTE * 9}</article>",
    "notices": f"<div class='cookie-notice'>{LONG_NOTE * 3}</div><article class='with-sidebar'><h1>A title</h1><div class=ad>{LONG_NOTE}</div>"
    f"{ARTICLE}<form>{LONG_NOTE}<input name=q><button>Go</button></form></article><div id='sidebar'>{LONG_NOTE}</div>",
    "unclosed": f"<nav>{MENU}</nav><article><h1>A title<p>" + "<p><b>".join(PARAGRAPHS) + "</article><footer>&copy; me",
    "table": f"<table><tr><td>{MENU}<td><h1>A title</h1>{ARTICLE}</table>",
    "scripts": f"<head><title>A title</title><style>p {{}}</style></head><article><h1>A title</h1><script>var a = '</p><p>';</script>"
    f"<!-- {words(50, 6)} --><![if IE]>{ARTICLE}<![endif]></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found_whole(name):
    assert main_text(PAGES[name]) == WANTED


def test_references_and_white_space():
    page = "<article><p> A&amp;B &lt;b&gt;\n\t c<br>d &eacute;&#233;&bogus; w<b>or</b>d </p><p>&nbsp;</p><div>x &am</div></article>"
    assert main_text(page) == "A&B <b> c d éé&bogus; word\nx &am"


@pytest.mark.parametrize("page", ["", "   ", "<nav><a>x</a></nav>", "<article></article>", "<!-- x -->", "<![foo[x]]>", "</p></p>", "<script>x"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_plain_and_deep_pages():
    assert main_text("just text < 3") == "just text < 3"
    assert main_text("<div>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    long = words(200_000, 7)
    assert main_text(f"<article><p>{long}</article>") == long


def test_rows_and_columns_stay(spark, no_docs):
    rows = [(1, None, "u", "n"), (1, PAGES["divs"], None, None), (1, PAGES["divs"], None, None), (None, "", None, None)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string, line string")
    got = extract_text(df)
    assert got.columns == df.columns
    assert sorted(r.text for r in got.collect()) == ["", "", WANTED, WANTED]
    assert extract_text(no_docs, html_col="row").collect() == []
