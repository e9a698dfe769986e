"""Render the visible text of HTML pages, laid out as a browser would show it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never shown.
HIDDEN = frozenset("head script style template noscript title meta link iframe object svg math canvas audio video select datalist".split())

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that can stand in the head.  Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

#: Elements that begin on a new line.
BLOCK = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table ul".split())

#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())

#: An opening tag ends these open elements, unless one of the second group lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}

_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Node:
    tag: str
    hidden: bool = False
    children: list[Node | str] = field(default_factory=list)
    #: Columns and rows that a cell takes up.
    spans: tuple[int, int] = (1, 1)
    #: The text of a table.
    lines: list[str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds a tree in which missing end tags are filled in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.n_open = Counter()
        #: All tables; one inside another comes later.
        self.tables: list[Node] = []

    def _cut(self, depth: int) -> None:
        self.n_open.subtract(node.tag for node in self.open[depth:])
        del self.open[depth:]

    def _close(self, ends: set[str], limits: set[str]) -> None:
        if not any(self.n_open[tag] for tag in ends):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in limits:
                return
            if self.open[depth].tag in ends:
                # Go on, as a cell and its row may both be open.
                self._cut(depth)

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._cut(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCK:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        values = {name: value or "" for name, value in attrs}
        hidden = tag in HIDDEN or "hidden" in values or bool(_NOT_SHOWN.search(values.get("style", ""))) or (tag == "input")
        node = Node(tag, hidden)
        if tag in ("td", "th"):
            node.spans = _span(values.get("colspan"), 1000), _span(values.get("rowspan"), 65534)
        if tag == "table":
            self.tables.append(node)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._cut(depth)
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)


def _span(given: str | None, most: int) -> int:
    found = re.match(r"\s*([0-9]{1,9})", given or "")
    return min(max(int(found[1]), 1), most) if found else 1


class _Page:
    """Lines of text; white space collapses, and gaps between blocks don't add up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0
        #: A list item's mark, while nothing follows it on its line.
        self.mark = ""

    def text(self, text: str, keep_space: bool) -> None:
        if keep_space:
            for at, part in enumerate(text.expandtabs(8).split("\n")):
                if at:
                    self.end_line(force=True)
                if part:
                    self._begin()
                    self.line += part
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._begin()
            self.line += text

    def _begin(self) -> None:
        if not self.line and self.gap:
            if self.lines:
                self.lines += [""] * (self.gap - 1)
            self.gap = 0

    def end_line(self, force: bool = False) -> None:
        if self.line.strip() or force:
            self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, lines_apart: int) -> None:
        if self.mark and self.line == self.mark:
            return
        self.end_line()
        self.gap = max(self.gap, lines_apart)

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def _walk(start: Node, page: _Page) -> None:
    """Write a subtree to the page.  Works through a stack, as pages may nest very deeply."""
    todo: list[tuple] = [("open", start, False, None)]
    while todo:
        step, node, pre, items = todo.pop()
        if step == "text":
            page.text(node, pre)
        elif step == "close":
            if node.tag == "li":
                page.mark = ""
            page.block(2 if node.tag in SPACED and items is None else 1)
        elif not node.hidden:
            tag = node.tag
            if tag == "br":
                page.end_line(force=True)
                continue
            if tag == "table":
                page.block(2)
                for line in node.lines:
                    page.text(line, True)
                    page.end_line()
                page.block(2)
                continue
            inside_list = items is not None
            if tag == "li":
                page.mark = ""
            if tag in BLOCK:
                page.block(2 if tag in SPACED and not inside_list else 1)
                todo.append(("close", node, pre, items))
            if tag == "li" and inside_list:
                depth, counter = items
                counter[0] += 1
                page.text("  " * (depth - 1) + (f"{counter[0]}. " if counter[1] else "- "), True)
                page.mark = page.line
            if tag in ("ul", "ol", "menu"):
                items = ((items[0] if inside_list else 0) + 1, [0, tag == "ol"])
            pre = pre or tag in ("pre", "textarea")
            todo += [("text" if isinstance(c, str) else "open", c, pre, items) for c in reversed(node.children)]


def _table(table: Node) -> list[str]:
    """Rows as lines, with each column as wide as its widest cell.  Tables inside it have their lines already."""
    rows: list[list[tuple[str, int, int]]] = []
    lines: list[str] = []
    todo: list = table.children[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            if node.strip():
                lines.append(_SPACE.sub(" ", node.strip()))
        elif node.hidden:
            continue
        elif node.tag == "tr":
            rows.append([_cell(c) for c in node.children if (c.strip() if isinstance(c, str) else not c.hidden)])
        elif node.tag in ("td", "th"):
            rows.append([_cell(node)])
        elif node.tag == "table":
            lines += node.lines
        elif node.tag in ("thead", "tbody", "tfoot", "colgroup"):
            todo += node.children[::-1]
        else:
            lines.append(_inline(node))
    return [x for x in lines if x] + _lined_up(rows)


def _cell(node: Node | str) -> tuple[str, int, int]:
    return _inline(node), *((1, 1) if isinstance(node, str) else node.spans)


def _lined_up(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """Rows of cells (text, columns, rows) with the cells of each column below each other."""
    placed: list[list[tuple[int, str, int]]] = []
    taken: dict[int, int] = {}
    for row in rows:
        column, cells, below = 0, [], {}
        for text, across, down in row:
            while taken.get(column):
                column += 1
            cells.append((column, text, across))
            if down > 1:
                below |= dict.fromkeys(range(column, column + across), down - 1)
            column += across
        taken = {c: left - 1 for c, left in taken.items() if left > 1} | below
        placed.append(cells)
    widths: Counter[int] = Counter()
    for cells in placed:
        for column, text, across in cells:
            if across == 1:
                widths[column] = max(widths[column], len(text))
    for cells in placed:
        for column, text, across in cells:
            under = [widths[c] + 2 for c in range(column, column + across) if widths[c]]
            if len(text) > sum(under) - 2:
                # The last column makes room for a text that is wider than all columns it spans.
                widths[column + across - 1] += len(text) - max(sum(under) - 2, 0)
    # Columns without text take no room.
    last = max(widths, default=0) + 1
    begins = [0]
    for column in range(last):
        begins.append(begins[-1] + (widths[column] + 2 if widths[column] else 0))
    lines = []
    for cells in placed:
        line = ""
        for column, text, _ in cells:
            if text:
                line = line.ljust(begins[min(column, last)])
                line += "  " * bool(line and not line.endswith("  ")) + text
        lines.append(line)
    return lines


def _inline(node: Node | str) -> str:
    """A cell's text on one line."""
    if isinstance(node, str):
        return _SPACE.sub(" ", node.strip())
    page = _Page()
    _walk(Node("div", children=node.children), page)
    return _SPACE.sub(" ", " ".join(line for line in page.result() if line)).strip()


def render(html: str | None) -> str | None:
    """The visible text of a page; null stays null."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in reversed(builder.tables):
        table.lines = _table(table)
    page = _Page()
    _walk(builder.root, page)
    return "\n".join(page.result()).strip("\n")


def render_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``, in place of any column of that name.

    Scripts, styles, the head and hidden elements are left out.  Blocks begin on
    new lines, paragraphs, headings and lists stand apart by an empty line, list
    items have a mark or number, and the cells of a table line up.  A null page
    gives null, a page without visible text an empty text.
    """

    @F.pandas_udf("string")
    def rendered(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in html:
            yield part.map(render)

    rest = pages.drop("text")
    return rest.withColumn("text", rendered("html"))
