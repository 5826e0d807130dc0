"""Decoding fetched HTML pages into the parts the page rules need.

One executor-side pass per page (an Arrow-batched pandas UDF) parses the HTML with
the standard library's tolerant parser and returns plain arrays: the text of the
elements matching the watched selectors, the heading of the first of them, the
whole-page text, every anchor href,
the candidates for a "next release" line and the tables that follow a
"future release dates" line. Every rule over those arrays (hashing, link
resolution, label choice, calendar columns) is a Spark expression elsewhere.

Selectors support tag names, classes and the descendant combinator
(``div.field--type-text-long strong``), which is what watched pages use; any
other syntax is reported in ``error`` and matches nothing.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content, so never stay open.
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
# Elements whose text is not page text.
HIDDEN_TAGS = {"script", "style", "template"}
# An open element of the key type is closed implicitly by a new element of a value type.
IMPLIED_END = {
    "p": {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "main", "footer", "nav"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

NEXT_RELEASE = re.compile(r"next\s+release", re.IGNORECASE)
FUTURE_RELEASES = re.compile(r"future\s+release\s+date", re.IGNORECASE)
_SIMPLE_SELECTOR = re.compile(r"^[A-Za-z0-9_-]*(\.[A-Za-z0-9_-]+)*$")

PAGE_PARTS = T.StructType(
    [
        T.StructField("blocks", T.ArrayType(T.StringType())),
        T.StructField("heading", T.StringType()),
        T.StructField("page_text", T.StringType()),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
        T.StructField("date_texts", T.ArrayType(T.StringType())),
        T.StructField("next_texts", T.ArrayType(T.StringType())),
        T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
        T.StructField("error", T.StringType()),
    ]
)


class _Node:
    __slots__ = ("tag", "classes", "attrs", "parent", "children", "order")

    def __init__(self, tag, attrs, parent, order):
        self.tag = tag
        self.attrs = dict(attrs)
        self.classes = set((self.attrs.get("class") or "").split())
        self.parent = parent
        self.children = []
        self.order = order


class _Tree(HTMLParser):
    """A small DOM: elements in document order, text nodes attached to their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [], None, -1)
        self.stack = [self.root]
        self.elements = []
        self.hidden = 0
        self.in_text = False  # no tag or comment since the last piece of text

    def _close_to(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                if any(n.tag in HIDDEN_TAGS for n in self.stack[i:]):
                    self.hidden = 0
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1]
        if top.tag in IMPLIED_END and tag in IMPLIED_END[top.tag]:
            self.stack.pop()
        node = _Node(tag, attrs, self.stack[-1], len(self.elements))
        self.stack[-1].children.append(node)
        self.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            if tag in HIDDEN_TAGS:
                self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, attrs, self.stack[-1], len(self.elements))
        self.stack[-1].children.append(node)
        self.elements.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        if tag in VOID_TAGS:
            return
        self._close_to(tag)

    def handle_data(self, data):
        if self.hidden or self.stack[-1].tag in HIDDEN_TAGS:
            return
        children = self.stack[-1].children
        if self.in_text and children and isinstance(children[-1], str):
            # The parser hands text with a bare "<" over in pieces.
            children[-1] += data
        else:
            children.append(data)
        self.in_text = True


def _texts(node):
    """Text nodes under ``node`` in document order."""
    out = []
    todo = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
        elif item.tag not in HIDDEN_TAGS:
            todo.extend(reversed(item.children))
    return out


def _text_nodes(root):
    """(text, parent element) pairs in document order, hidden elements skipped."""
    todo = [(c, root) for c in reversed(root.children)]
    while todo:
        item, parent = todo.pop()
        if isinstance(item, str):
            yield item, parent
        elif item.tag not in HIDDEN_TAGS:
            todo.extend((c, item) for c in reversed(item.children))


def stripped_text(node) -> str:
    """Stripped text nodes of an element joined with no separator."""
    return "".join(t.strip() for t in _texts(node) if t.strip())


def block_heading(node) -> str | None:
    """Text of the first ``h2`` inside an element; without one, the element's first line that is not blank."""
    todo = [node]
    while todo:
        item = todo.pop()
        if item.tag == "h2" and item is not node:
            return "".join(_texts(item)).strip()
        todo.extend(c for c in reversed(item.children) if not isinstance(c, str))
    return next((line.strip() for line in "".join(_texts(node)).splitlines() if line.strip()), None)


def parse_selector(selector: str):
    """'div.a b' -> [('div', {'a'}), ('b', set())]; ValueError for other syntax."""
    parts = []
    for token in selector.split():
        if not _SIMPLE_SELECTOR.match(token) or token == "":
            raise ValueError(f"unsupported selector {selector!r}")
        tag, *classes = token.split(".")
        parts.append((tag.lower(), set(classes)))
    if not parts:
        raise ValueError("empty selector")
    return parts


def _matches(node, part) -> bool:
    tag, classes = part
    return (not tag or node.tag == tag) and classes <= node.classes


def select(tree: _Tree, parts) -> list:
    """Elements matching a descendant selector, in document order."""
    found = []
    for node in tree.elements:
        if not _matches(node, parts[-1]):
            continue
        want = len(parts) - 2
        anc = node.parent
        while want >= 0 and anc is not None:
            if anc.tag != "#root" and _matches(anc, parts[want]):
                want -= 1
            anc = anc.parent
        if want < 0:
            found.append(node)
    return found


def _table_rows(table) -> list[list[str]]:
    rows = []
    todo = [table]
    trs = []
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            continue
        if item.tag == "tr":
            trs.append(item)
        todo.extend(reversed([c for c in item.children if not isinstance(c, str)]))
    for tr in trs:
        cells = []
        todo = list(reversed([c for c in tr.children if not isinstance(c, str)]))
        while todo:
            item = todo.pop()
            if item.tag in ("td", "th"):
                cells.append(stripped_text(item))
            else:
                todo.extend(reversed([c for c in item.children if not isinstance(c, str)]))
        rows.append(cells)
    return rows


def decode_page(html: str | None, content_selector: str | None, date_selector: str | None) -> dict:
    """All parts of one page; see PAGE_PARTS."""
    empty = {"blocks": [], "heading": None, "page_text": None, "hrefs": [], "date_texts": [], "next_texts": [], "tables": [],
             "error": None}
    if html is None:
        return empty
    tree = _Tree()
    tree.feed(html)
    tree.close()
    out = dict(empty)
    errors = []
    out["page_text"] = stripped_text(tree.root)
    if content_selector:
        try:
            blocks = select(tree, parse_selector(content_selector))
            out["blocks"] = [stripped_text(n) for n in blocks]
            out["heading"] = block_heading(blocks[0]) if blocks else None
        except ValueError as exc:
            errors.append(str(exc))
    if date_selector:
        try:
            out["date_texts"] = [stripped_text(n) for n in select(tree, parse_selector(date_selector))]
        except ValueError as exc:
            errors.append(str(exc))
    out["hrefs"] = [n.attrs["href"] for n in tree.elements if n.tag == "a" and n.attrs.get("href") is not None]

    next_texts, tables = [], []
    for text, node in _text_nodes(tree.root):
        if node.tag == "#root":
            continue
        if NEXT_RELEASE.search(text):
            next_texts.append(stripped_text(node))
        if FUTURE_RELEASES.search(text):
            for later in tree.elements[node.order + 1:]:
                if later.tag == "table":
                    tables.append(_table_rows(later))
                    break
                if later.tag in HEADINGS:
                    break
    out["next_texts"] = next_texts
    out["tables"] = tables
    out["error"] = "; ".join(errors) or None
    return out


@F.pandas_udf(PAGE_PARTS)
def _decode_pages(html: pd.Series, content: pd.Series, date: pd.Series) -> pd.DataFrame:
    records = [decode_page(h, c, d) for h, c, d in zip(html, content, date)]
    return pd.DataFrame.from_records(records, columns=[f.name for f in PAGE_PARTS.fields])


def page_parts(html: Column, content_selector: Column, date_selector: Column) -> Column:
    """Struct column of decoded page parts (runs once per page, on executors)."""
    return _decode_pages(html, content_selector, date_selector)
