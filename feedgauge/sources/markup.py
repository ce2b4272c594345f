"""Finding the elements of one stored page, inside a task.

No tree is built. A page is split into tags and the texts between them, and an element is the
position of its start tag. Pages repeat the same few tags, so those read lately are remembered.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from typing import NamedTuple

# Whatever the page's end cuts off still counts as markup, and never as text.
_ATTRIBUTE_VALUE = r""" "[^"]*+"? | '[^']*+'? | [^\s>]*+ """
_REST_OF_TAG = rf"[^>=]*+ (?: =++ \s*+ (?:{_ATTRIBUTE_VALUE}) [^>=]*+ )*+ >?+"
_MARKUP = re.compile(
    rf"""< (?: (?i: script (?=[\s/>]) {_REST_OF_TAG} (?<!/>) .*? (?:</\s*script\s*>|\Z)
                  | style  (?=[\s/>]) {_REST_OF_TAG} (?<!/>) .*? (?:</\s*style\s*>|\Z) )
             | ( /[^>]*+>? | [a-zA-Z]{_REST_OF_TAG} )
             | !-- .*? (?:--\s*>|\Z)
             | [!?] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_TAG = re.compile(r"(/?)\s*([^\s/>]+)(.*)>", re.DOTALL)
_ATTRIBUTE = re.compile(
    rf"([^\s/][^\s/=]*+) (?: \s*+ =++ \s*+ ({_ATTRIBUTE_VALUE}) )?", re.VERBOSE
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MAX_CACHED_CHARS = 1 << 18


class Tag(NamedTuple):
    """A tag, with the wanted ``selectors`` that it matches. ``<p/>`` both opens and closes."""

    name: str = ""
    opens: bool = False
    closes: bool = False
    selectors: Collection[str] = ()
    href: str | None = None


class Page:
    """The elements of a page. One that is not closed ends with its parent or with the page."""

    def __init__(self, tags: list[Tag], texts_after: list[str]) -> None:
        self.tags, self._texts_after = tags, texts_after
        self._ends = ends = [len(tags)] * len(tags)
        self._matches = matches = defaultdict(list)

        unclosed, depths = [], defaultdict(int)
        for position, (name, opens, closes, selectors, _) in enumerate(tags):
            if opens:
                unclosed.append((name, position))
                depths[name] += 1
                for selector in selectors:
                    matches[selector].append(position)
            while closes and depths[name]:
                innermost, element = unclosed.pop()
                depths[innermost] -= 1
                ends[element], closes = position, innermost != name

    def select(self, selector: str, inside: int | None = None) -> list[int]:
        """List the matching descendants of an element, or of the page, in document order."""
        found = self._matches[selector]
        if inside is None:
            return found
        return found[bisect(found, inside) : bisect(found, self._ends[inside])]

    def children(self, element: int, name: str) -> Iterator[int]:
        """Yield the direct children of an element that have a tag name."""
        position = element + 1
        while position < self._ends[element]:
            tag = self.tags[position]
            if tag.opens and tag.name == name:
                yield position
            position = (self._ends[position] if tag.opens else position) + 1

    def text(self, element: int) -> str:
        """Give an element's text without markup and outer white space, entities decoded."""
        texts = self._texts_after[element : self._ends[element]]
        return "".join(
            [_decode_entities(text) if "&" in text else text for text in texts]
        ).strip()


class PageReader:
    """Prepares pages for ``selectors`` of the forms ``tag.class`` and ``tag[attribute=value]``."""

    def __init__(self, selectors: Collection[str]) -> None:
        self._selectors = selectors
        self._known = {}
        self._known_characters = 0

    def read(self, document: str) -> Page:
        """Find the elements of one page."""
        pieces = _MARKUP.split(document)
        known = self._known.get
        return Page(
            [known(markup) or self._learn(markup) for markup in pieces[1::2]],
            pieces[2::2],
        )

    def _learn(self, markup: str | None) -> Tag:
        # Tags with a link or an id hardly ever come again, and would pile up.
        if self._known_characters > _MAX_CACHED_CHARS:
            self._known.clear()
            self._known_characters = 0
        self._known_characters += len(markup or "")
        tag = self._known[markup] = _parse_tag(self._selectors, markup)
        return tag


def read_pages(documents: Iterable[str], selectors: Collection[str]) -> Iterator[Page]:
    """Read pages one after the other with the same ``PageReader``."""
    return map(PageReader(selectors).read, documents)


def _parse_tag(wanted: Collection[str], markup: str | None) -> Tag:
    """Comments, scripts, void tags and unfinished tags neither open nor close anything."""
    parts = _TAG.fullmatch(markup or "")
    if not parts or (name := parts[2].lower()) in _VOID_TAGS:
        return Tag()
    if parts[1]:
        return Tag(name, closes=True)

    attributes = {}
    for attribute, value in _ATTRIBUTE.findall(parts[3]):
        if value.startswith(("'", '"')):
            if not value.endswith(value[0], 1):
                return Tag()
            value = value[1:-1]
        attributes[attribute.lower()] = _decode_entities(value)
    matched = {f"{name}.{token}" for token in attributes.get("class", "").split()}
    matched |= {
        f"{name}[{attribute}={value}]" for attribute, value in attributes.items()
    }
    closes = parts[3].endswith("/") and _ATTRIBUTE.split(parts[3])[-1].endswith("/")
    return Tag(name, True, closes, matched.intersection(wanted), attributes.get("href"))


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python refuses to read a character number with thousands of digits.
        return text
