"""Tests for selector-based HTML extraction. The pages are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gevel.operators.markup import Each, _PageReader, extract
from gevel.plans.pages import extract_records
from gevel.sources.tables import DETAIL_PAGES
from tests.brute_force import parse_html
from tests.made_up import START_TIME, make_df


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<div><b> a &amp; b&nbsp;</b></div>", " a & b\xa0"),
        ("<DIV><B>loud</B></DIV>", "loud"),
        ("<b>outside</b><div><b></b><b>second</b></div>", "second"),
        ("<div><b><i>nested</i>own</b></div>", "own"),
        ("<div><b>first<!-- -->second</b></div>", "first"),
        ("<div><!-- <b>no</b> --><b>yes</b></div>", "yes"),
        ("<div><script>'</div><b>no</b>'</SCRIPT ><b>yes</b></div>", "yes"),
        ("<div title='a > b'><b>1 < 2</b></div>", "1 < 2"),
        ("<div><b><br>after<br/></b></div>", "after"),
        ('<div/><b>beside</b><div><b><i class="icon"/>own</b></div>', "own"),
        ("<div></p><i></div><b>closed</b>", None),
        ("<div><b>cut of", "cut of"),
        ('<div><b class="cut>of', None),
        ("<div><!-- <b>cut of", None),
        ("<div><script><b>cut of", None),
        ("", None),
    ],
)
def test_selector_returns_first_text_node(html, expected):
    assert _PageReader({"text": "div b"}).read(html)["text"] == expected


def test_classes_match_as_whole_words_and_attributes_are_decoded():
    html = """<div class="a bc"><a href="near"></a></div><ul class="a b"><a href="list"></a></ul>
              <div class="c\tb  a"><p><a data-href="x" HREF='/1?a&amp;b&copy=2' href="y"><a href=/2/><a></div>"""
    anchors = _PageReader({"anchors": Each("div.a.b a", href="@href")}).read(html)[
        "anchors"
    ]
    assert [anchor["href"] for anchor in anchors] == ["/1?a&b&copy=2", "/2/", None]


def test_parses_deeply_nested_unclosed_elements():
    html = "<div>" * 50_000 + "</p>" * 50_000 + "<b>end"
    assert _PageReader({"text": "div b"}).read(html)["text"] == "end"


def element(tag: str, classes: str, content: list[str]) -> str:
    return f'<{tag} class="{classes}">{"".join(content)}</{tag}>'


FRAGMENTS = st.recursive(
    st.sampled_from(["x", "y", " ", "&euro;", "<br>", "<!--<b>-->"]),
    lambda inner: st.builds(
        element,
        st.sampled_from(["div", "b", "i"]),
        st.sampled_from(["", "k"]),
        st.lists(inner),
    ),
    max_leaves=30,
)


@given(st.lists(FRAGMENTS))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_nested_selectors_match_element_tree_reference(content):
    html = element("div", "k", [element("div", "", content)])
    selectors = {
        "first": "div.k b",
        "each": Each("div.k div", own=".", bold="b", deep="div i"),
    }
    tree = parse_html(html)
    divs = tree.select("div.k div")
    expected = [
        {"own": div.own_text(), "bold": div.text("b"), "deep": div.text("div i")}
        for div in divs
    ]
    assert _PageReader(selectors).read(html) == {
        "first": tree.text("div.k b"),
        "each": expected,
    }


def test_later_extracted_fields_overwrite_duplicate_labels(spark):
    html = """
        <section id="features"><div>
          <dl><dt>Looptijd</dt><dd>no span</dd></dl>
          <dl><dt>Tuin</dt><dd>no span</dd><dt>Dak</dt><dd><span>Plat</span></dd></dl>
          <dl><dt></dt><dd><span>no label</span></dd></dl>
        </div></section>
        <section class="mt-6 border-b border-neutral-20"><dl>
          <div><dt>Looptijd</dt><dd>3 weken</dd></div><div><dt>Buurt</dt><dd>Oost</dd></div>
        </dl></section>"""
    pages_df = make_df(
        spark,
        DETAIL_PAGES,
        [{"url": "https://h.example/x/7/", "fetched_at": START_TIME, "html": html}],
    )
    assert extract_records(pages_df).first().record == {
        "listing_id": "7",
        "url": "https://h.example/x/7/",
        "scraped_at": "2025-03-30 01:30:00",
        "Titel": None,
        "Postcode": None,
        "Buurt": "Oost",
        "Looptijd": None,
        "Tuin": "Plat",
    }


def test_title_and_textarea_content_is_parsed_as_text(spark):
    html = '<title>prijs <ton Storing</title><textarea><a href="/a"></textarea><a href="&#47b&copy=1">.</a>'
    pages_df = spark.createDataFrame([(html,)], "html string")
    page = extract(pages_df, title="title", links=Each("a", href="@href")).first()
    assert (page.title, [link.href for link in page.links]) == (
        "prijs <ton Storing",
        ["/b&copy=1"],
    )
