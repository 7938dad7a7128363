"""A tolerant element tree over the standard library's HTML tokenizer.

Landed pages are rendered DOMs with the usual damage: unclosed tags, stray end
tags, entities, and markup inside scripts and comments.  Spark's XPath
functions need well-formed XML, so page extraction builds this small tree in
Python (inside Arrow-batched UDFs) and reads elements with plain helpers.

Rules: script and style content and comments are ignored; entities are decoded
in text and attribute values; an end tag closes the nearest open element of
that name (and everything opened inside it); an end tag with no open element of
that name is ignored; void elements never hold children.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

from pyspark import cloudpickle

# Tasks run these helpers without the package on their path: ship the code itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "param", "source", "track", "wbr"})
# Elements whose content is not page text.
SKIPPED = frozenset({"script", "style", "template"})


class Element:
    # No link to the parent: a tree without cycles is freed as soon as its page is read.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def elements(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if c.__class__ is Element]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack.extend([c for c in reversed(node.children) if c.__class__ is Element])

    def find_all(self, pred: Callable[[Element], bool]) -> list[Element]:
        return [e for e in self.elements() if pred(e)]

    def find(self, pred: Callable[[Element], bool]) -> Element | None:
        for e in self.elements():
            if pred(e):
                return e
        return None

    def child_elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def text(self) -> str:
        """All descendant text nodes joined, in document order."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open: list[Element] = [self.root]
        self.skip_depth = 0

    def handle_starttag(self, tag, attrs):
        if self.skip_depth:
            return
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag in SKIPPED:
            self.skip_depth = 1
            self.open.append(node)
        elif tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        if self.skip_depth:
            return
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        if self.skip_depth:
            if tag in SKIPPED and self.open[-1].tag == tag:
                self.skip_depth = 0
                self.open.pop()
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if not self.skip_depth:
            self.open[-1].children.append(data)


# Markup as browsers write it, one piece at a time: text, a start tag with quoted values, an end tag,
# a title, a script or style sheet, or a comment or document type.
_VALUE = r"""[^{0}&]*+(?:&(?:amp|quot|lt|gt|nbsp|\#[0-9]+);[^{0}&]*+)*+"""
_ATTRIBUTES = r"""(?:\s+[a-z][a-z0-9_-]*+=(?:"{0}"|'{1}'))*+""".format(_VALUE.format('"'), _VALUE.format("'"))
_UNLIKE = r"(?!(?:script|style|template|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)[\s>])"
_PIECE = re.compile(
    rf"""([^<]++)|<{_UNLIKE}([a-z][a-z0-9-]*+)({_ATTRIBUTES})>|</([a-z][a-z0-9-]*+)>|<title>([^<]*+)</title>"""
    rf"""|<(script|style)({_ATTRIBUTES})>(?:[^<]|<(?![/!]))*+</\6>"""
    r"""|<!(?:--(?!-?>)(?:[^-]|-(?!-))*+--|(?:DOCTYPE|doctype)\s[^<>]*+)>""")
_ATTRIBUTE = re.compile(r"""([a-z][a-z0-9_-]*+)=(?:"([^"]*+)"|'([^']*+)')""")


def _attributes(text: str) -> dict[str, str]:
    found = {name: double or single for name, double, single in _ATTRIBUTE.findall(text)}
    return {k: unescape(v) for k, v in found.items()} if "&" in text else found


def _read_plain(html: str, b: _Builder) -> int:
    """Build the tree of ``html`` up to the first piece that is not plain markup; returns its place.

    Gives what the tokenizer gives, several times as fast.
    """
    at, last = 0, b.root
    while piece := _PIECE.match(html, at):
        at = piece.end()
        text, tag, attributes, closed, title, raw, raw_attributes = piece.groups()
        if text:
            last.children.append(unescape(text) if "&" in text else text)
        elif tag:
            node = Element(tag, _attributes(attributes) if attributes else {})
            last.children.append(node)
            if tag not in VOID:
                b.open.append(node)
                last = node
        elif closed:
            b.handle_endtag(closed)
            last = b.open[-1]
        elif title is not None:
            last.children.append(node := Element("title", {}))
            if title:
                node.children.append(unescape(title))
        elif raw:
            last.children.append(Element(raw, _attributes(raw_attributes)))
    return at


def parse(html: str | None) -> Element:
    """The document tree of ``html`` (an empty document for null)."""
    b = _Builder()
    if html:
        try:
            rest = html[_read_plain(html, b):]
            if rest:
                b.feed(rest)
            b.close()
        except (AssertionError, ValueError):
            pass
    return b.root


def tag_is(name: str, cls: str | None = None) -> Callable[[Element], bool]:
    """Predicate: element with this tag (and class, when given)."""
    def pred(e: Element) -> bool:
        return e.tag == name and (cls is None or e.has_class(cls))
    return pred


def strip(s: str | None) -> str | None:
    """Python-style strip that keeps null."""
    return None if s is None else s.strip()

