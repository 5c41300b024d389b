"""Pure-Python reference implementation of the page jobs, using an element tree built with ``html.parser``."""

import re
from html.parser import HTMLParser

from gevel import site


class Element:
    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children, self.texts = [], []

    def descendants(self):
        for child in self.children:
            yield child
            yield from child.descendants()

    def matches(self, compound_selector: str) -> bool:
        classes = (self.attributes.get("class") or "").split()
        simple_selectors = {
            self.tag,
            f"#{self.attributes.get('id')}",
            *(f".{name}" for name in classes),
        }
        return simple_selectors.issuperset(re.split(r"(?=[.#])", compound_selector))

    def select(self, selector: str) -> list["Element"]:
        matched = {self}
        for part in selector.split():
            matched = {
                node
                for ancestor in matched
                for node in ancestor.descendants()
                if node.matches(part)
            }
        return [element for element in self.descendants() if element in matched]

    def own_text(self) -> str | None:
        return self.texts[0][1] if self.texts else None

    def text(self, selector: str) -> str | None:
        return min(
            (text for element in self.select(selector) for text in element.texts),
            default=(0, None),
        )[1]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(reversed(attrs)), self.current))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        self.current = element.parent if element else self.current

    def handle_data(self, data):
        self.current.texts.append((self.getpos(), data))


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def extract_listing_links(
    page: dict, selector: str = site.RESULT_LINKS_SELECTOR
) -> list[str]:
    hrefs = {
        anchor.attributes.get("href") or ""
        for anchor in parse_html(page["html"]).select(selector)
    }
    return sorted(href for href in hrefs if href.startswith("/detail/"))


def record_of(page: dict) -> dict:
    tree = parse_html(page["html"])
    *_, listing_id, _ = None, *page["url"].split("/")
    fields = [
        ("listing_id", listing_id),
        ("url", page["url"]),
        ("scraped_at", page["fetched_at"].isoformat(" ", "seconds")),
        *(
            (label, tree.text(selector))
            for label, selector in site.HEADER_FIELD_SELECTORS.items()
        ),
        *(
            (entry.text("dt"), entry.text("dd"))
            for entry in tree.select(site.HISTORY_ENTRIES_SELECTOR)
        ),
        *(
            (entry.text("dt"), entry.text("dd span"))
            for entry in tree.select(site.FEATURE_LISTS_SELECTOR)
        ),
    ]
    return {label: value for label, value in fields if label}


def new_links(
    search_pages: list[dict], seen_links: list[dict], listings: list[dict]
) -> dict[str, dict]:
    """Map each new link to the first search page that contains it, in queue order."""
    known_urls = {site.HOST + row["url"] for row in seen_links} | {
        row["url"] for row in listings
    }
    page_by_link = {}
    for page in sorted(search_pages, key=lambda page: page["fetch_id"]):
        for link in extract_listing_links(page):
            if site.HOST + link not in known_urls:
                page_by_link.setdefault(link, page)
    return page_by_link


def find_page_for_url(url: str, queued_at, detail_pages: list[dict]) -> dict | None:
    candidates = (
        page
        for page in detail_pages
        if page["url"] == url and page["fetched_at"] >= queued_at
    )
    return min(
        candidates,
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
        default=None,
    )
