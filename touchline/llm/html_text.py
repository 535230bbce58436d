"""A small HTML reader: elements, their text blocks, and hashes of their subtrees."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opening tag of the key ends an open element of the value.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("li dt dd tr td th option ul ol dl table select".split())


@dataclass(slots=True)
class Element:
    """``block`` and ``scope`` are the nearest element, itself included, that is not inline and that bounds list items or cells."""

    name: str
    attributes: str
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)
    digest: int = 0
    block: Element = field(init=False, repr=False)
    scope: Element = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.block = self.parent.block if self.parent and self.name in INLINE else self
        self.scope = self.parent.scope if self.parent and self.name not in _SCOPES else self

    def attribute(self, name: str) -> str | None:
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape(next((v for v in values if v), ""))
        return None


def parse(source: str) -> Element:
    """The element tree of a page, in time proportional to its length.

    Stray and missing end tags are tolerated; comments are left out. From a quote that never ends on,
    tags end at the next ``>`` whatever their quotes say.
    """
    root = here = Element("", "", None)
    open_names: dict[str, int] = {}
    at, quotes = 0, True

    def close(element: Element) -> Element:
        """End an open element and all that is open inside it; returns where the page goes on."""
        inner = here
        while inner is not element.parent:
            open_names[inner.name] -= 1
            inner = inner.parent
        return inner

    while match := _MARKUP.search(source, at):
        comment, slash, name = match.groups()
        if comment:
            end = source.find("-->", match.end())
            end = end + 2 if end >= 0 else len(source)
        else:
            end = _ATTRIBUTES.match(source, match.end()).end() if name and quotes else len(source)
            if source[end : end + 1] != ">":
                quotes = quotes and not name
                end = source.find(">", match.end())
                if end < 0:
                    break
        if match.start() > at:
            here.children.append(source[at : match.start()])
        at = end + 1
        if not name:
            continue
        attributes, name = source[match.end() : end], name.lower()
        if slash:
            if open_names.get(name):
                element = here
                while element.name != name:
                    element = element.parent
                here = close(element)
            continue
        if name not in INLINE and name != "br" and here.block.name == "p":
            here = close(here.block)
        ends = CLOSED_BY.get(name)
        if ends:
            scope = here.scope
            while scope.parent and scope.name not in ends and scope.name not in ("ul", "ol", "dl", "table", "select"):
                scope = scope.parent.scope
            if scope.name in ends:
                here = close(scope)
        element = Element(name, attributes, here)
        here.children.append(element)
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(source, at)
            element.children.append(source[at : end.start() if end else len(source)])
            at = end.end() if end else len(source)
        elif name not in VOID and not attributes.endswith("/"):
            here = element
            open_names[name] = open_names.get(name, 0) + 1
    if at < len(source):
        here.children.append(source[at:])
    return root


def elements(root: Element) -> Iterator[Element]:
    """All elements below ``root``, each after those inside it."""
    stack: list[tuple[Element, bool]] = [(root, False)]
    while stack:
        element, seen = stack.pop()
        if seen:
            yield element
        else:
            stack.append((element, True))
            stack.extend((c, False) for c in reversed(element.children) if not isinstance(c, str))


def hash_subtrees(root: Element) -> None:
    """Set every element's digest: a 64-bit hash of its name, text and children, without attributes and white space."""
    for element in elements(root):
        own = blake2b(element.name.encode(), digest_size=8)
        for child in element.children:
            own.update(b"\0" + " ".join(child.split()).encode("utf-8", "replace") if isinstance(child, str) else b"\1" + child.digest.to_bytes(8, "big", signed=True))
        element.digest = int.from_bytes(own.digest(), "big", signed=True)


def blocks(root: Element, skip) -> list[str]:
    """Text blocks in page order, without elements for which ``skip`` is true.

    Character references are decoded and white space inside a block becomes one space; inline elements and
    line breaks stay within their block.
    """
    found: list[str] = []
    parts: list[str] = []

    def end() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            found.append(text)

    stack: list[Element | str | None] = [root]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            parts.append(item)
        elif item.name == "br":
            parts.append(" ")
        elif not skip(item):
            if item.name not in INLINE:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return found
