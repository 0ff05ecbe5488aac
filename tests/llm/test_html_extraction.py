"""Test main text extraction on handwritten HTML. All text, including comments, is synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from countinghouse.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 30)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS_HTML = "<ul>" + '<li><a href="/a?b>c">Some page</a>' * 4 + "</ul>"
HEAD_HTML = '<head><title>x</title><style>p{}</style><script>t="</p><p>no"</script></head><!-- <p>no -->'

LAYOUTS = {
    "marked by tags": f"{HEAD_HTML}<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}"
    f"<footer>{OTHER}</footer></article><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    "marked by names": f'<div class="cookieBanner">{OTHER}</div><div id=x>{ARTICLE_HTML}</div>'
    f'<div id="comments"><article><p>{OTHER * 9}</p></article></div>',
    "unmarked containers": f"<body><div>{LINKS_HTML}</div><div>{OTHER}</div><div>{ARTICLE_HTML}</div>"
    f"<div><div><b>A reader</b><p>{OTHER}</p></div></div><div>(c) 2020</div></body>",
    "flat": f"<body>Site{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}Imprint</body>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><p>{OTHER}</table>",
    "wrapped in a form": f'<form><div class="with-sidebar">{ARTICLE_HTML}</div></form>',
    "interrupted": f"<main><article><header><h1>Title</h1>By someone</header><p>{FIRST}{LINKS_HTML}"
    f'<div class="ad">{OTHER}</div><div><p>Short.</div><form>{OTHER}</form><p>{SECOND}</article>'
    f"<section><p>{OTHER}</section></main>",
    "in parts": f'<div class="part"><h1>Title</h1><p>{FIRST}<p>Short.</div><div><p>{OTHER}</div>'
    f'<div class="part"><p>{SECOND}</div>',
    "replies as articles": f"<article>{ARTICLE_HTML}<article><p>{OTHER * 9}</article></article>",
    "article in a wrapper": f"<article><h1>Title</h1><article><p>{FIRST}<p>Short.<p>{SECOND}",
    "replies under a heading": f"<div>{ARTICLE_HTML}<h2><b>2 Comments</b></h2><h3>A reader</h3>"
    f"<p>{OTHER * 9}<h3>Another</h3><div><p>{OTHER}</div></div>",
    "replies first": f"<div><h3>Kommentare (1)</h3><p>{OTHER * 30}</div><div>{ARTICLE_HTML}</div>",
    "invisible parts": f'<article>{ARTICLE_HTML}<p style="Visibility: Hidden">{OTHER}</p>'
    f"<video>{OTHER}</video></article>",
    "headline apart": f"<div><h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_extraction_resumes_after_comment_section():
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{OTHER}<h2>Part two</h2><p>{FIRST}</article>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nPart two\n{FIRST}"


def test_keeps_sentence_with_high_link_density():
    page = f"<article>{ARTICLE_HTML}<p>See <a href=x>{OTHER}</a>.<p>Tags: <a href=y>{OTHER}</a></article>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nSee {OTHER}."


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t<B>c<i>d</i> <a href=x>e</a>&#233; 1 < 2<br>f"
    assert extract_page_text(page) == "a&b <p> cd eé 1 < 2\nf"


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a", "<p", "<div>", "</div>", "<!--", "<h1>", "<a>"])
    )
)
def test_malformed_html_produces_trimmed_nonempty_lines(fragments):
    lines = extract_page_text("".join(fragments)).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_returns_text_for_every_input_row(spark):
    long_text = generate_text(4, 50_000)
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav>{LINKS_HTML}": "",
        "Tiny.": "Tiny.",
        "<div>" * 5000 + f"<p>{long_text}": long_text,
    }
    rows = [
        (n or None, None, page, "clash") for n, page in enumerate(expected_by_html)
    ] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    expected = [
        (n or None, None, text) for n, text in enumerate(expected_by_html.values())
    ] * 2
    assert list(map(tuple, extract_main_text(pages_df).collect())) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0
