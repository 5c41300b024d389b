"""Parse an HTML page into text blocks and containers, giving each container a normalised path and an article score."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from gevel.operators.markup import Tag, parse_tag, split_markup

# HTML tag groups: containers that can hold an article, all block-level tags, tags whose text is never content, and
# tags that hold boilerplate.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Start tags that implicitly close an open sibling, and tags that are assumed to enclose every page.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}
_IMPLIED_TAGS = ("html", "head", "body")

# Words in classes, ids and roles that indicate boilerplate, and classes that describe a state or topic, not a purpose.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Text counts in full towards its own container and decays by this factor for each ancestor container.
_DECAY = 0.6
# Score multiplier for a container that is an <article> or <main>, or that holds the main heading.
_ARTICLE_WEIGHT = 2
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


class _ElementKind(NamedTuple):
    """A parsed tag with its path segment, whether its text is suppressed, and its boilerplate markers."""

    tag: Tag
    step: str
    is_silent: bool
    furniture: frozenset[str]


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Once the page is scored, its counts include all of its descendants."""

    name: str
    path: int
    parent: "Element | None" = None
    in_article: bool = False
    is_furniture: bool = False
    bare_children: int = 0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    has_main: bool = False
    has_heading: bool = False
    owns_heading: bool = False
    prose: float = 0.0

    @property
    def score(self) -> float:
        is_boosted = self.name in ("article", "main") or (
            self.owns_heading and self.parent
        )
        return self.prose * (_ARTICLE_WEIGHT if is_boosted else 1)


class Outline(NamedTuple):
    """A page's elements and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    def best_path(self) -> int | None:
        """Return the path of the highest-scoring container, or None if no container has content text."""
        best = max(self._containers(), key=lambda container: container.score)
        return best.path if best.prose else None

    def text_at(self, paths: list[int]) -> str:
        """Return the non-boilerplate text under the first of ``paths`` on the page, falling back to ``best_path``."""
        container_paths = {container.path for container in self._containers()}
        path = (
            next((path for path in paths if path in container_paths), None)
            or self.best_path()
        )
        selected = set()
        for element in self.elements:
            if not element.is_furniture and (
                element.path == path or element.parent in selected
            ):
                selected.add(element)
        return "\n\n".join(text for element, text in self.blocks if element in selected)

    def _containers(self) -> list[Element]:
        root, *descendants = self.elements
        return [
            root,
            *(
                element
                for element in descendants
                if element.name in _CONTAINER_TAGS and not element.is_furniture
            ),
        ]


class OutlineReader:
    """A lenient HTML parser that, like a browser, tolerates unclosed elements and truncated pages."""

    def __init__(self):
        self._kind_of = lru_cache(8192)(_kind_of)

    def read(self, html: str) -> Outline:
        self._block = Element("", 1)
        self._outline = Outline([self._block], [])
        self._open, self._open_names, self._silenced = [], Counter(), 0
        self._texts, self._link_characters = [], 0
        for markup, text in split_markup(f"<body>{html}"):
            kind = self._kind_of(markup)
            if kind and kind.tag.is_end:
                self._end(kind.tag.name)
            elif kind:
                self._start(kind)
            if text and not self._silenced:
                self._texts.append(unescape(text))
                self._link_characters += (
                    len(self._texts[-1].strip()) if self._open_names["a"] else 0
                )
        self._end_block()
        _score_elements(self._outline.elements)
        return self._outline

    def _start(self, kind: _ElementKind) -> None:
        name = kind.tag.name
        if name in _BLOCK_TAGS:
            in_ignored_tag = self._silenced and any(
                self._open_names[ignored_tag] for ignored_tag in _IGNORED_TAGS
            )
            while not in_ignored_tag and (
                self._block.name == "p"
                or self._block.name in _IMPLICITLY_CLOSED_TAGS.get(name, ())
            ):
                self._end(self._block.name)
            self._end_block()
        elif name == "br":
            self._texts.append(" ")
        elif name == "a":
            self._end("a")
            self._block.links += 1
        if kind.tag.is_empty:
            return
        self._open.append(kind)
        self._open_names[name] += 1
        self._silenced += kind.is_silent
        if name in _BLOCK_TAGS:
            self._block = _create_child(self._block, kind)
            self._outline.elements.append(self._block)

    def _end(self, name: str) -> None:
        remaining = self._open_names[name] - 1
        while 0 <= remaining < self._open_names[name]:
            kind = self._open.pop()
            self._open_names[kind.tag.name] -= 1
            self._silenced -= kind.is_silent
            if kind.tag.name in _BLOCK_TAGS:
                self._end_block()
                self._block = self._block.parent

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self._outline.blocks.append((self._block, text))
            self._block.characters += len(text)
            self._block.link_characters += self._link_characters
            self._block.prose += max(len(text) - self._link_characters, 0)
        self._texts, self._link_characters = [], 0


def _kind_of(markup: str) -> _ElementKind | None:
    tag = parse_tag(markup)
    if (
        not tag
        or tag.name in _IMPLIED_TAGS
        or (tag.name == "a" and not tag.is_end and "@href" not in tag.attributes)
    ):
        return None
    classes, element_id, role, style = (
        tag.attributes.get(name, "") for name in ("@class", "@id", "@role", "@style")
    )
    classes = " ".join(
        name for name in classes.split() if not _STATE_CLASS_PATTERN.search(name)
    )
    # Ignore the ids of headings and inline elements: they repeat the text and say nothing about the element's purpose.
    semantic_id = (
        element_id
        if tag.name in _BLOCK_TAGS and not re.fullmatch(r"h\d", tag.name)
        else ""
    )
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(f"{classes} {semantic_id} {role}")
    }
    boilerplate_markers = _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {tag.name}
    is_hidden = (
        tag.name in _IGNORED_TAGS
        or "@hidden" in tag.attributes
        or _HIDDEN_STYLE_PATTERN.search(style)
    )
    # Normalise digits and keep only the first class, since numbers and extra classes vary between a site's pages.
    segment = ".".join(
        [tag.name, *re.sub(r"\d+", "0", classes or element_id).split()[:1]]
    )
    return _ElementKind(
        tag,
        segment,
        bool(is_hidden or (boilerplate_markers and tag.name in ("a", "ins", "span"))),
        boilerplate_markers,
    )


def _create_child(parent: Element, kind: _ElementKind) -> Element:
    name, segment = kind.tag.name, kind.step
    if segment in ("div", "td"):
        parent.bare_children += 1
        segment = f"{segment}[{parent.bare_children}]"
    path = xxh3_64_intdigest(segment.encode(), parent.path) >> 1
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate = bool(
        kind.furniture - {"header"} if parent.in_article else kind.furniture
    )
    element = Element(
        name,
        path,
        parent,
        parent.in_article or name in ("article", "main"),
        is_boilerplate,
    )
    element.has_main, element.has_heading, element.owns_heading = (
        name == "main",
        name == "h1",
        name == "h1",
    )
    return element


def _score_elements(elements: list[Element]) -> None:
    """Flag boilerplate elements and propagate content scores up to their ancestor containers."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.links += element.links
        parent.has_main |= element.has_main
        parent.has_heading |= element.has_heading
    for element in descendants:
        # An element that wraps the page's main content is not boilerplate, regardless of its name.
        has_most_text = (
            element.has_heading
            and element.name != "header"
            and 2 * element.characters > root.characters
        )
        is_link_dense = (
            element.links >= _MENU_LINKS
            and element.link_characters > _MENU_LINK_SHARE * element.characters
        )
        is_menu = is_link_dense and not element.has_heading and element.name != "p"
        is_boilerplate = (element.is_furniture or is_menu) and not (
            element.has_main or has_most_text
        )
        element.is_furniture = is_boilerplate or element.parent.is_furniture
    for element in reversed(descendants):
        if not element.is_furniture:
            is_container = element.name in _CONTAINER_TAGS
            element.parent.prose += element.prose * (_DECAY if is_container else 1)
            element.parent.owns_heading |= element.owns_heading and not is_container
