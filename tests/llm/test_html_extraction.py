"""Test that extraction keeps the full article, removes boilerplate and corrects outliers by voting per host."""

import re
from html import unescape

import pytest

from gevel.llm.corpus import PAGES
from gevel.llm.html_extraction import extract_main_text, page_articles
from gevel.llm.outline import OutlineReader
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import make_pages_df, prose

FIRST = prose(1, 40)
SECOND = prose(2, 30)
OTHER = prose(3, 25)
BODY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}"
MENU = "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About</a></ul>"


def main_text(html: str) -> str:
    return OutlineReader().read(html).text_at([])


def test_query_extracts_text_blocks_from_sample_articles(spark, samples):
    expected = []
    for page in read_table_rows(samples / "sf0.01", PAGES):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(page_articles(spark, str(samples / "sf0.01")), expected)


@pytest.mark.parametrize(
    "html",
    [
        BODY,
        f"<title>Site</title><style>p {{}}</style><header><h1>Site</h1>{OTHER}</header><main>{BODY}</main>",
        f"<nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER * 9}</aside><footer>{OTHER}</footer>",
        f"<article>{BODY}<div class='ad-slot'>{OTHER}</div><section id=comments><p>{OTHER * 9}</section></article>",
        f"<div class='page has-sidebar'><div class=post>{BODY}</div><div class=rightSidebar>{OTHER * 9}</div></div>",
        f"<form><div class=cookie-notice>{OTHER}</div><div id=story>{BODY}</div><button>Send</button></form>",
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td>© Site</table>",
        f"<article><header><h1>Title</h1></header><div><p>{FIRST}</div><section><p>{SECOND}</section>{MENU}</article>",
        f"<article>{BODY}<form><p>{OTHER}<textarea><p>x</textarea></form></article>",
        f"<article>{BODY}<p hidden>x<p style='display: none'>x</article>",
        f"<article>{BODY}<script>var end = '</article>'</script><!-- <p>x --><noscript><p>x</noscript><p class=",
        f"<div><div>{MENU}</div><div>{BODY}</div><div><p>Short note.</div></div>",
    ],
)
def test_extracts_article_across_layouts(html):
    assert main_text(html) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_decodes_entities_normalizes_whitespace_and_keeps_all_blocks():
    html = "<article>lead<p> a\n&amp;amp;\t<b>b</b>c<br>d&#233;&nbsp;1 < 2</p>"
    html += "<ul><li>x<li>x</ul><p><a href=y>link</a></p>end"
    assert main_text(html).split("\n\n") == [
        "lead",
        "a &amp; bc dé 1 < 2",
        "x",
        "x",
        "link",
        "end",
    ]


def test_per_host_voting_corrects_outlier_pages(spark, any_size):
    def make_html(page_id: int, article: str, class_prefix: str = "left") -> str:
        return f"<div class='{class_prefix}-{page_id} x{page_id}'><p>{article}</div><div class=right><p>{OTHER}</div>"

    articles = [FIRST] * 6 + ["Short.", ""]
    rows = [
        (page_id, f"https://One.example/{page_id}", make_html(page_id, text))
        for page_id, text in enumerate(articles)
    ]
    rows += [
        (8, "http://two.example/", make_html(8, "Short.")),
        (9, "//one.example/", f"<main><p>{SECOND}</main>"),
    ]
    texts = [
        row["text"]
        for row in collect_rows(
            extract_main_text(make_pages_df(spark, rows)).orderBy("page_id")
        )
    ]
    assert texts == [*articles, OTHER, SECOND]


def test_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>x</footer>": "",
        "plain 🙂": "plain 🙂",
        "<": "<",
    }
    text_by_html |= {
        "<div>" * 20_000 + "deep": "deep",
        "<p><b>x" * 20_000: "\n\n".join("x" * 20_000),
    }
    text_by_html |= {f"<div class={'a' * 200_000}>wide": "wide"}
    id_url_pairs = [
        (None, None),
        (1, "no url"),
        (1, "http://a.example"),
        (1, "http://a.example"),
    ]
    rows = [
        (page_id, url, html)
        for page_id, url in id_url_pairs[:2]
        for html in text_by_html
    ] + [(*pair, "x") for pair in id_url_pairs[2:]]
    texts = [text_by_html.get(html, html) for _, _, html in rows]
    expected = [
        dict(page_id=row[0], url=row[1], text=text, n_chars=len(text))
        for row, text in zip(rows, texts)
    ]
    assert_same_rows(extract_main_text(make_pages_df(spark, rows)), expected)
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
