"""Small element tree over the standard library's HTML tokenizer.

Stored pages are real-world HTML: unclosed ``<br>``, cells closed only by
the next cell, entities.  Spark's ``xpath`` needs well-formed XML, so pages
are parsed on the executors, one page per call, by this helper inside
``mapInPandas``; everything after the cell texts is done with Spark
expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag closes implicitly, innermost first.
IMPLIED_END = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody", "tfoot"),
    "thead": ("td", "th", "tr", "thead", "tbody", "tfoot"),
    "tfoot": ("td", "th", "tr", "thead", "tbody", "tfoot"),
    "p": ("p",),
    "li": ("li",),
}
RAW_TEXT = frozenset(["script", "style"])
# A text and the plain tag, or the document type, that ends it.
PLAIN_TAG = re.compile(r"""([^<]*)<(?:(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\s+[a-zA-Z][a-zA-Z0-9-]*="[^"<>]*")*)\s*(/?)>|!(?i:doctype)[^<>]*>)""")
ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9-]*)="([^"]*)\"""")
# Elements whose content the tokenizer of the standard library reads in its own way.
SPECIAL_TAGS = frozenset("iframe noembed noframes noscript plaintext svg math textarea xmp".split())


class Node:
    """An element with its attributes, children and source span."""

    __slots__ = ("tag", "attrs", "children", "parent", "start", "end")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.start = start
        self.end = start

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        own = self.classes
        return all(n in own for n in names)

    def elements(self):
        """Child elements, in order."""
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self, tag: str | None = None):
        """Descendant elements in document order."""
        for child in self.children:
            if isinstance(child, Node):
                if tag is None or child.tag == tag:
                    yield child
                yield from child.iter(tag)

    def find(self, tag: str, *classes: str) -> "Node | None":
        for node in self.iter(tag):
            if node.has_classes(*classes):
                return node
        return None

    def fragments(self):
        """Text pieces of the subtree in order, script and style excluded."""
        for child in self.children:
            if isinstance(child, Node):
                if child.tag not in RAW_TEXT:
                    yield from child.fragments()
            else:
                yield child

    def text(self, strip: bool = False) -> str:
        """All text of the subtree; with ``strip`` each piece is stripped and
        empty pieces are skipped before joining with no separator."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0].strip() if strip else self.children[0]
        if strip:
            return "".join(p.strip() for p in self.fragments() if p.strip())
        return "".join(self.fragments())

    def next_siblings(self):
        if self.parent is None:
            return []
        siblings = self.parent.elements()
        return siblings[siblings.index(self) + 1:]


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_offsets = [0]
        for i, ch in enumerate(source):
            if ch == "\n":
                self.line_offsets.append(i + 1)
        self.root = Node("#document", {}, None, 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_offsets[line - 1] + col

    def _close_to(self, index: int, end: int):
        for node in self.stack[index:]:
            if node.end <= node.start:
                node.end = end
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        closes = IMPLIED_END.get(tag, ())
        while len(self.stack) > 1 and self.stack[-1].tag in closes:
            self._close_to(len(self.stack) - 1, start)
        parent = self.stack[-1]
        node = Node(tag, {k: (v or "") for k, v in attrs}, parent, start)
        parent.children.append(node)
        if tag in VOID_TAGS:
            node.end = start + len(self.get_starttag_text() or "")
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        start = self._offset()
        parent = self.stack[-1]
        node = Node(tag, {k: (v or "") for k, v in attrs}, parent, start)
        node.end = start + len(self.get_starttag_text() or "")
        parent.children.append(node)

    def handle_endtag(self, tag):
        pos = self._offset()
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                end = self.source.find(">", pos)
                end = len(self.source) if end < 0 else end + 1
                for inner in self.stack[i + 1:]:
                    if inner.end <= inner.start:
                        inner.end = pos
                node.end = end
                del self.stack[i:]
                return
            if node.tag == "table" and tag != "table":
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


@lru_cache(4096)
def _attributes(text: str) -> dict:
    return {name.lower(): unescape(value) for name, value in ATTRIBUTE.findall(text)}


def parse_plain(html: str) -> Node | None:
    """Tree of a page that has only plain tags and texts; None for any other page.

    It is the tree that the standard library's tokenizer leads to, several
    times as fast.
    """
    root = Node("#document", {}, None, 0)
    stack, at = [root], 0
    for found in PLAIN_TAG.finditer(html):
        if found.start() != at:
            return None
        text, slash, tag, attributes, closed = found.groups()
        start, at = found.end(1), found.end()
        top = stack[-1]
        if text:
            top.children.append(unescape(text) if "&" in text and top.tag not in RAW_TEXT else text)
        if tag is None:
            if top.tag in RAW_TEXT:
                return None
            continue
        tag = tag.lower()
        if top.tag in RAW_TEXT and not (slash and tag == top.tag) or tag in SPECIAL_TAGS:
            return None
        if slash:
            if attributes or closed:
                return None
            for i in range(len(stack) - 1, 0, -1):
                node = stack[i]
                if node.tag == tag:
                    for inner in stack[i + 1:]:
                        inner.end = start
                    node.end = at
                    del stack[i:]
                    break
                if node.tag == "table":
                    break
            continue
        if not closed:
            closes = IMPLIED_END.get(tag, ())
            while top.tag in closes:
                top.end = start
                stack.pop()
                top = stack[-1]
        node = Node(tag, _attributes(attributes) if attributes else {}, top, start)
        top.children.append(node)
        if closed or tag in VOID_TAGS:
            node.end = at
        else:
            stack.append(node)
    if "<" in html[at:] or stack[-1].tag in RAW_TEXT:
        return None
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    for node in stack[1:]:
        node.end = len(html)
    return root


def parse(html: str) -> Node:
    """Parse a page into a tree; malformed markup never raises."""
    return parse_plain(html) or parse_any(html)


def parse_any(html: str) -> Node:
    """Parse a page by the standard library's tokenizer."""
    builder = _TreeBuilder(html)
    builder.feed(html)
    builder.close()
    builder._close_to(1, len(html))
    return builder.root


def markup(source: str, node: Node) -> str:
    """The source text of an element, start tag to end tag."""
    return source[node.start:node.end]


def table_rows(table: Node):
    """Split a table's rows into header rows and body rows.

    Header rows are those of ``thead``; without a ``thead``, the leading rows
    made only of ``th`` cells.  Body rows are the remaining rows that hold
    at least one ``td``.  Rows of nested tables are not included.
    """
    head, rest = [], []
    for section in table.elements():
        if section.tag == "thead":
            head.extend(r for r in section.elements() if r.tag == "tr")
        elif section.tag in ("tbody", "tfoot"):
            rest.extend(r for r in section.elements() if r.tag == "tr")
        elif section.tag == "tr":
            rest.append(section)
    if not head:
        while rest and rest[0].elements() and all(c.tag == "th" for c in _cells(rest[0])):
            head.append(rest.pop(0))
    body = [r for r in rest if any(c.tag == "td" for c in _cells(r))]
    return head, body


def _cells(row: Node):
    return [c for c in row.elements() if c.tag in ("td", "th")]


def _span(node: Node, name: str) -> int:
    try:
        return max(1, int((node.attrs.get(name) or "1").strip()))
    except ValueError:
        return 1


def grid(rows: list[Node], text_of) -> list[list[str]]:
    """Lay cells out on a grid, repeating a cell under its colspan and rowspan."""
    out: list[list[str]] = []
    pending: dict[tuple[int, int], str] = {}
    for r, row in enumerate(rows):
        line: list[str] = []
        col = 0
        for cell in _cells(row):
            while (r, col) in pending:
                line.append(pending.pop((r, col)))
                col += 1
            value = text_of(cell)
            width, height = _span(cell, "colspan"), _span(cell, "rowspan")
            for dc in range(width):
                line.append(value)
                for dr in range(1, height):
                    pending[(r + dr, col + dc)] = value
            col += width
        while (r, col) in pending:
            line.append(pending.pop((r, col)))
            col += 1
        out.append(line)
    return out
