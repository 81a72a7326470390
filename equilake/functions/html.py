"""HTML extraction for landed pages, run inside ``mapInArrow``.

Spark has no HTML reader (its XPath functions reject ordinary HTML), so page
bodies are parsed in Python workers with the standard library's tolerant
``html.parser``: Arrow batches in, Arrow batches of plain rows out. Callers
filter and project pages JVM-side first, so only the pages that need parsing
(and only ``page_id`` and ``html``) cross into Python, and each page is parsed
once per job.

The tree builder closes unclosed cells and rows the way browsers do, skips
void elements, and recovers from stray end tags; entities are decoded.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_CELL = {"td", "th"}
_SECTION = {"thead", "tbody", "tfoot"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def strings(self):
        """Descendant text pieces in document order."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self):
        return "".join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _close_until(self, tags, stop=("table",)):
        """Close the innermost open element in ``tags`` unless a ``stop`` element comes first."""
        node = self.cur
        while node is not None and node.tag != "#root":
            if node.tag in tags:
                self.cur = node.parent
                return True
            if node.tag in stop:
                return False
            node = node.parent
        return False

    def handle_starttag(self, tag, attrs):
        if tag in _CELL:
            self._close_until(_CELL, stop=("table", "tr"))
        elif tag == "tr":
            self._close_until({"tr"}, stop=("table",))
        elif tag in _SECTION:
            self._close_until(_SECTION, stop=("table",))
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        node = self.cur
        while node is not None and node.tag != "#root":
            if node.tag == tag:
                self.cur = node.parent
                return
            if tag in _CELL | {"tr"} | _SECTION and node.tag == "table":
                return
            node = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    """The page's tree, up to the first declaration that the parser can't read."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except AssertionError:  # raised for declarations such as ``<![foo[x]]>``
        pass
    return builder.root


def page_items(kind: str, root: Node, min_rows: int = 0) -> list[tuple]:
    """What a page holds, as (row, cell, name, text): the data cells of a screener page under
    their headers, or the labels and values of a summary page (row 0)."""
    if kind == "summary":
        return [(0, pos, label, raw) for pos, label, raw in summary_pairs(root)]
    headers, data = screener_table(root, min_rows) or ([], [])
    return [(r, c, headers[c - 1] if c <= len(headers) else None, raw)
            for r, cells in enumerate(data, start=1) for c, raw in enumerate(cells, start=1)]


def table_rows(table: Node):
    """Rows of ``table`` itself (inside thead/tbody/tfoot too), not of nested tables."""
    rows = []
    stack = list(reversed(table.elements()))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            rows.append(node)
        elif node.tag != "table":
            stack.extend(reversed(node.elements()))
    return rows


def row_cells(row: Node):
    return [c for c in row.elements() if c.tag in _CELL]


def screener_table(root: Node, min_rows: int = 0):
    """(headers, data rows as lists of cell texts) of the first table inside
    the element with id 'screener-table' whose first row has a 'Ticker' cell
    and at least ``min_rows`` data rows."""
    holder = next((n for n in root.iter() if n.attrs.get("id") == "screener-table"), None)
    if holder is None:
        return None
    for node in holder.iter():
        if node.tag != "table":
            continue
        rows = table_rows(node)
        if not rows:
            continue
        first = [c.text().strip() for c in row_cells(rows[0])]
        if "Ticker" in first and len(rows) - 1 >= min_rows:
            return first, [[c.text().strip() for c in row_cells(r)] for r in rows[1:]]
    return None


def _pieces(node: Node) -> str:
    return " ".join(p.strip() for p in node.strings() if p.strip())


def summary_pairs(root: Node):
    """(cell_pos, label, raw) for each td whose classes include 'semi-bold'."""
    out = []
    pos = 0
    for node in root.iter():
        if node.tag != "td" or "semi-bold" not in node.classes():
            continue
        pos += 1
        label = _pieces(node)
        if not label:
            continue
        sibs = node.parent.children
        idx = next(i for i, c in enumerate(sibs) if c is node)
        value = next((c for c in sibs[idx + 1:] if isinstance(c, Node) and c.tag == "td"), None)
        if value is None:
            continue
        out.append((pos, label, _pieces(value)))
    return out


_DIGITS = re.compile(r"^[0-9]+$")


def pager_count(root: Node) -> int:
    """Page count from the 'screener-pages' links: the second-to-last link's
    number when there are at least two links and it is all digits, else 1."""
    links = [n.text().strip() for n in root.iter()
             if n.tag == "a" and "screener-pages" in n.classes()]
    if len(links) >= 2 and _DIGITS.match(links[-2]):
        return int(links[-2])
    return 1


CELL_SCHEMA = pa.schema([("page_id", pa.int64()), ("row_pos", pa.int32()), ("cell_pos", pa.int32()),
                         ("header", pa.string()), ("raw", pa.string())])
CELL_DDL = "page_id bigint, row_pos int, cell_pos int, header string, raw string"

PAIR_SCHEMA = pa.schema([("page_id", pa.int64()), ("cell_pos", pa.int32()), ("label", pa.string()),
                         ("raw", pa.string())])
PAIR_DDL = "page_id bigint, cell_pos int, label string, raw string"


# Pages parsed at a time. Spark hands over thousands in one batch, and a parsed page takes many
# times the memory of its text.
PAGES_AT_ONCE = 64


def _parts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def _pages(batches):
    for batch in _parts(batches):
        cols = batch.to_pydict()
        yield list(zip(cols["page_id"], cols["html"]))


def screener_cells_extractor(min_rows: int = 0):
    """mapInArrow body: (page_id, html) batches to screener cell rows."""

    def extract(batches):
        for rows in _pages(batches):
            out = {k: [] for k in CELL_SCHEMA.names}
            for page_id, html in rows:
                if html is None:
                    continue
                found = screener_table(parse(html), min_rows)
                if found is None:
                    continue
                headers, data = found
                for r, cells in enumerate(data, start=1):
                    for c, raw in enumerate(cells, start=1):
                        out["page_id"].append(page_id)
                        out["row_pos"].append(r)
                        out["cell_pos"].append(c)
                        out["header"].append(headers[c - 1] if c <= len(headers) else None)
                        out["raw"].append(raw)
            yield pa.RecordBatch.from_pydict(out, schema=CELL_SCHEMA)

    return extract


def extract_summary_pairs(batches):
    """mapInArrow body: (page_id, html) batches to label/value rows."""
    for rows in _pages(batches):
        out = {k: [] for k in PAIR_SCHEMA.names}
        for page_id, html in rows:
            if html is None:
                continue
            for pos, label, raw in summary_pairs(parse(html)):
                out["page_id"].append(page_id)
                out["cell_pos"].append(pos)
                out["label"].append(label)
                out["raw"].append(raw)
        yield pa.RecordBatch.from_pydict(out, schema=PAIR_SCHEMA)


# The last page whose offset, 20 rows a page, is still a 32-bit number.
LAST_PAGE = (2**31 - 2) // 20 + 1

ITEM_TYPE = pa.list_(pa.struct([("row_pos", pa.int32()), ("cell_pos", pa.int32()), ("header", pa.string()),
                                ("raw", pa.string())]))
ITEMS_DDL = "items array<struct<row_pos: int, cell_pos: int, header: string, raw: string>>, n_pages int"


def page_parser(min_rows: int = 0):
    """mapInArrow body: replaces ``html`` by the page's items and the count of its pager.

    Every other column passes through. A NULL ``html`` isn't parsed; the pager is read on
    screener pages at offset 0 only, and is -1 where offsets can't number its pages.
    """
    names = ("row_pos", "cell_pos", "header", "raw")

    def run(batches):
        for batch in _parts(batches):
            items, counts = [], []
            for kind, offset, html in zip(*(batch.column(c).to_pylist() for c in ("kind", "page_offset", "html"))):
                root = None if html is None else parse(html)
                items.append(None if root is None else [dict(zip(names, i)) for i in page_items(kind, root, min_rows)])
                pager = root is not None and kind == "screener" and offset == 0
                count = pager_count(root) if pager else None
                counts.append(-1 if pager and count > LAST_PAGE else count)
            rest = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(items, ITEM_TYPE), pa.array(counts, pa.int32())],
                [*rest, "items", "n_pages"])

    return run
