"""Extract text and attributes from an ``html`` column by CSS selector.

Spark's built-in functions can't parse nested markup, so this step runs in Python on Arrow batches. Each page is parsed
once, in the task that scans it, and only the extracted values are passed downstream. Selectors support only the
descendant combinator, and each step is a tag name with optional classes and id.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from gevel.session import use_small_arrow_batches

_TAG_REST_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+"""
_RAW_TEXT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in ("script", "style", "textarea")
)
# Matches one markup token and the text that follows it. A comment, script, style or textarea is a single token, which
# runs to the end of the page if unterminated. A title contains only text.
_MARKUP_AND_TEXT_PATTERN = re.compile(
    rf"""(<(?:/[^>]*+>?
           |(?i:{_RAW_TEXT_PATTERN})
           |[a-zA-Z]{_TAG_REST_PATTERN}>?
           |!--(?:-?>|.*?(?:-->|\Z))
           |[!?][^>]*+>?))
        ((?i:(?<=<title>)[^<]*+(?:<(?!/?title)[^<]*+)*+(?=</title))
        |[^<]*+(?:<(?![a-zA-Z/!?])[^<]*+)*+)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_PATTERN = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_REST_PATTERN})>", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|\w+;)")
_CLASS_NAME_PATTERN = re.compile(r"\S+", re.ASCII)

# HTML void elements, and start tags that implicitly close an open sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "li": ("li",),
    "p": ("p",),
}
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")

# Longer tokens bypass the cache: caching whole scripts and inline images would retain most of every page.
_CACHED_CHARS = 1024
# Cached parser states retain tag names, classes and ids of any length. Clear the caches after this many characters.
_CACHED_MARK_CHARS = 512 * 1024


class Tag(NamedTuple):
    """A start or end tag. Attribute values are keyed by '@name'."""

    name: str
    is_end: bool
    is_empty: bool
    attributes: dict[str, str]


def split_markup(html: str) -> Iterator[tuple[str, str]]:
    """Tokenize HTML into pairs of a markup token and the undecoded text that follows it."""
    return map(re.Match.groups, _MARKUP_AND_TEXT_PATTERN.finditer(html))


def parse_tag(markup: str) -> Tag | None:
    """Parse a markup token into a tag. Return None for comments, scripts, styles and truncated tags."""
    if not (tag_match := _TAG_PATTERN.fullmatch(markup)):
        return None
    name = tag_match[2].lower()
    return Tag(
        name,
        bool(tag_match[1]),
        name in _VOID_TAGS or tag_match[3][-2:] in _SELF_CLOSING_SUFFIXES,
        _parse_attributes(tag_match[3]),
    )


class Each:
    """An extraction rule that produces one struct per element matching ``selector``, in document order.

    A field is a selector within that element, ``"."`` for the element's own text, or ``"@name"`` for its attribute.
    """

    def __init__(self, selector: str, **fields: str):
        self.selector = selector
        self.fields = fields


def extract(pages: DataFrame, **rules: str | Each) -> DataFrame:
    """Replace the ``html`` column with one column per extraction rule.

    A selector returns the first text node directly inside any match, with entities decoded, or null. Markup inside
    comments and scripts is ignored, a truncated page is parsed as far as possible, and null is treated as an empty page.
    """
    passthrough_schema = pages.drop("html").schema
    extracted_schema = StructType(
        [StructField(name, _rule_data_type(rule)) for name, rule in rules.items()]
    )
    arrow_type = to_arrow_type(extracted_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _PageReader(rules)
        for batch in batches:
            values = pa.array(
                [reader.read(html.as_py() or "") for html in batch["html"]], arrow_type
            )
            yield pa.record_batch(
                batch.select(passthrough_schema.names).columns + values.flatten(),
                passthrough_schema.names + extracted_schema.names,
            )

    use_small_arrow_batches(pages.sparkSession)
    return pages.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + extracted_schema.fields)
    )


def _rule_data_type(rule: str | Each) -> DataType:
    if isinstance(rule, Each):
        return ArrayType(
            StructType([StructField(name, StringType()) for name in rule.fields])
        )
    return StringType()


@dataclass(frozen=True, eq=False)
class _Place:
    """Parser state for a stack of open elements.

    Each search is a tuple of (remaining selector steps, target struct index, field, rule).
    """

    searches: frozenset
    name: str | None = None
    parent: "_Place | None" = None
    open_names: frozenset = frozenset()
    open_structs: int = 1
    started: tuple = ()
    wants_text: tuple = ()


class _PageReader:
    """A state machine over a page's tags that tracks the selector steps still unmatched in each state.

    Pages from one site share the same structure, so nearly every state transition is a cache hit.
    """

    def __init__(self, rules: dict[str, str | Each]):
        self._rules = rules
        self._top = _Place(
            frozenset(_compile_search(0, name, rule) for name, rule in rules.items())
        )
        self._only_first_texts = not any(
            isinstance(rule, Each) for rule in rules.values()
        )
        self._enter = lru_cache(8192)(self._count_and_enter)
        self._cached_move = lru_cache(8192)(self._move)
        self._mark_chars = 0

    def read(self, html: str) -> dict:
        if self._mark_chars > _CACHED_MARK_CHARS:
            self._enter.cache_clear()
            self._cached_move.cache_clear()
            self._mark_chars = 0
        record = {
            name: [] if isinstance(rule, Each) else None
            for name, rule in self._rules.items()
        }
        state = self._top
        structs = {0: record}
        stop_early = self._only_first_texts
        tokens = (
            split_markup(html) if stop_early else _MARKUP_AND_TEXT_PATTERN.findall(html)
        )
        for markup, text in tokens:
            transition = (
                self._cached_move if len(markup) <= _CACHED_CHARS else self._move
            )
            state, new_structs, text_targets = transition(state, markup)
            if new_structs:
                for struct_index, column, template in new_structs:
                    structs[struct_index] = template.copy()
                    record[column].append(structs[struct_index])
            if text_targets and text:
                for struct_index, field in text_targets:
                    if structs[struct_index][field] is None:
                        structs[struct_index][field] = unescape(text)
                if stop_early and None not in record.values():
                    break
        return record

    def _move(self, state: _Place, markup: str) -> tuple:
        """Return the state after a markup token, the structs it starts, and the fields that capture the next text."""
        tag = parse_tag(markup)
        name = tag and tag.name
        if not tag or tag.is_end:
            if name in state.open_names:
                while state.name != name:
                    state = state.parent
                state = state.parent
            return state, (), state.wants_text

        if state.name in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
            state = state.parent
        attributes = tag.attributes
        child_state = self._enter(
            state, name, attributes.get("@class", ""), attributes.get("@id", "")
        )
        new_structs = [
            (
                struct_index,
                column,
                {
                    field: attributes.get(source)
                    for field, source in rule.fields.items()
                },
            )
            for struct_index, (column, rule) in child_state.started
        ]
        state = state if tag.is_empty else child_state
        return state, new_structs, state.wants_text

    def _count_and_enter(
        self, parent: _Place, name: str, classes: str, element_id: str
    ) -> _Place:
        self._mark_chars += len(name) + len(classes) + len(element_id)
        return _enter(parent, name, classes, element_id)


def _compile_search(struct_index: int, field: str, rule: str | Each) -> tuple:
    selector = rule.selector if isinstance(rule, Each) else rule
    return (
        tuple(frozenset(re.findall(r"[.#]?[^.#]+", step)) for step in selector.split()),
        struct_index,
        field,
        rule,
    )


def _parse_attributes(text: str) -> dict[str, str]:
    """Return attribute values keyed by '@name'.

    The first occurrence of a duplicate attribute takes precedence, and named entities require a trailing semicolon.
    """
    reversed_matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    values = {
        f"@{name.lower()}": double or single or unquoted
        for name, double, single, unquoted in reversed_matches
    }
    if "&" in text:
        return {
            name: _ENTITY_PATTERN.sub(lambda entity: unescape(entity[0]), value)
            for name, value in values.items()
        }
    return values


def _enter(parent: _Place, name: str, classes: str, element_id: str) -> _Place:
    simple_selectors = {
        name,
        f"#{element_id}",
        *(f".{class_name}" for class_name in _CLASS_NAME_PATTERN.findall(classes)),
    }
    searches = set()
    text_targets = []
    matched_rules = []
    for steps, struct_index, field, rule in parent.searches:
        is_match = steps[0] <= simple_selectors
        searches.add(
            (steps[1:] if is_match and steps[1:] else steps, struct_index, field, rule)
        )
        if is_match and not steps[1:]:
            if isinstance(rule, Each):
                matched_rules.append((field, rule))
            else:
                text_targets.append((struct_index, field))
    new_structs = tuple(enumerate(matched_rules, parent.open_structs))
    for struct_index, (_, rule) in new_structs:
        for field, source in rule.fields.items():
            if source == ".":
                text_targets.append((struct_index, field))
            elif not source.startswith("@"):
                searches.add(_compile_search(struct_index, field, source))
    open_names = parent.open_names | {name}
    open_structs = parent.open_structs + len(new_structs)
    return _Place(
        frozenset(searches),
        name,
        parent,
        open_names,
        open_structs,
        new_structs,
        tuple(text_targets),
    )
