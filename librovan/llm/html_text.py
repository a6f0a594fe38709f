"""Render the visible text of HTML pages as a reader sees it laid out.

The tree builder keeps the elements that are open, supplies the end tags that
HTML lets authors leave out, and lays each element out as it closes: blocks on
their own lines, list items marked and indented, table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.llm.common import map_pieces

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>""", re.S
)
OPEN_COMMENT = re.compile("(?P<tag>(?!))?<!--.*", re.S)
MAY_HIDE = re.compile("hidden|style", re.I)
#: An attribute's name, and its value in one of the three groups after it.
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/][^ \t\n\r\f/=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*(?:"([^"]*)"|'([^']*)'|([^ \t\n\r\f]*)))?""")
#: A style's declarations that can hide an element: property, value, and whether it is important.
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
INVISIBLE = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "audio", "video", "canvas", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements on lines of their own, and how many line ends are around them.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main nav option section summary".split(), 1)
BLOCKS |= dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
#: An opening tag closes these elements, if no element of the second set is in between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: Where the parts of a table belong: other elements that are open in between end before them.
PLACES = {"tr": {"table", "thead", "tbody", "tfoot"}} | dict.fromkeys(("thead", "tbody", "tfoot", "caption"), {"table"})
PLACES |= dict.fromkeys(("td", "th"), {"table", "thead", "tbody", "tfoot", "tr"})
#: Cells of more characters than this do not widen their column.
LONG_CELL = 80
#: Columns of a table that are aligned.
COLUMNS = 100
#: Formatting does not cross the cells of a table, nor does an end tag.
SCOPE = {"table", "td", "th", "caption"}


def values(attributes: str) -> dict[str, str]:
    """Attribute values by lower-case name; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(value))
    return found


def shown(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element with these attributes is left out with all it holds, and the visibility it sets, if any."""
    if not MAY_HIDE.search(attributes):
        return False, None
    given = values(attributes)
    declared = sorted(DECLARATION.findall(html.unescape(given.get("style", ""))), key=lambda d: bool(d[2]))
    style = {name.lower(): value.lower() for name, value, _ in declared}
    visible = {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""))
    return "hidden" in given or style.get("display") == "none", visible


def spans(attributes: str) -> tuple[int, int]:
    """The numbers of columns and rows that a cell with these attributes takes; no rows means all that follow."""
    if "span" not in attributes.lower():
        return 1, 1
    given = values(attributes)
    across, down = (re.match(r"\s*(\d{1,9})", given.get(name, "")) for name in ("colspan", "rowspan"))
    return max(int(across[1]), 1) if across else 1, (int(down[1]) or 10**9) if down else 1


class Element:
    """An open element: its parts are texts, (text,) that is laid out already, and numbers of line ends."""

    __slots__ = ("tag", "left_out", "visible", "pre", "span", "parts", "rows", "items")

    def __init__(self, tag: str, left_out: bool = False, visible: bool = True, pre: bool = False, span: tuple[int, int] = (1, 1)):
        self.tag, self.left_out, self.visible, self.pre, self.span = tag, left_out, visible, pre, span
        self.parts: deque = deque()
        self.rows: list[list[tuple[str, int, int]]] = []
        self.items = 0

    def take(self, parts: deque) -> None:
        """Add another element's parts; the shorter of both moves, so that deep nesting costs little."""
        if len(parts) > len(self.parts):
            parts.extendleft(reversed(self.parts))
            self.parts = parts
        else:
            self.parts.extend(parts)


def lay_out(parts: list) -> str:
    """Join parts: spaces at line ends go, and neighbouring line ends count once, as the larger number."""
    out: list[str] = []
    lines, space = 0, False
    for part in parts:
        if isinstance(part, int):
            lines, space = max(lines, part), False
            continue
        fixed = isinstance(part, tuple)
        text = part[0] if fixed else part.strip(" ")
        if not text:
            space = space or bool(part[0] if fixed else part)
            continue
        if lines:
            out += ["\n" * lines] if out else []
        elif out and (space or not fixed and part[0] == " "):
            out.append(" ")
        out.append(text)
        lines, space = 0, not fixed and part[-1] == " "
    return "".join(out)


def align(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns, rows taken) with each cell on one line, under the column that it starts in.

    Columns are as wide as their widest cell of up to LONG_CELL characters; a
    longer one pushes the rest of its own row to the right where it must.
    Cells past the first COLUMNS columns follow each other without padding.
    """
    taken = [0] * COLUMNS  # rows for which a cell further up still takes each column
    lines = []
    for row in rows:
        at, line = 0, []
        for text, across, down in row:
            while at < COLUMNS and taken[at]:
                at += 1
            end = min(at + across, COLUMNS)
            line.append((at, end, SPACES.sub(" ", text)))
            taken[at:end] = [down] * (end - at)
            at = end
        taken = [max(n - 1, 0) for n in taken]
        if any(text for _, _, text in line):
            lines.append(line)
    starts = sorted({start for line in lines for start, _, _ in line if start < COLUMNS})
    widths = dict.fromkeys(starts, 0)
    wide = []
    for cell in {(start, end, len(text)) for line in lines for start, end, text in line if start < COLUMNS and len(text) <= LONG_CELL}:
        own = [s for s in starts if cell[0] <= s < cell[1]]
        if len(own) == 1:
            widths[own[0]] = max(widths[own[0]], cell[2])
        else:
            wide.append((own, cell[2]))
    for own, length in sorted(wide):
        widths[own[-1]] += max(length - sum(widths[s] + 2 for s in own) + 2, 0)
    left = dict(zip(starts, accumulate((widths[s] + 2 for s in starts), initial=0)))
    out = []
    for line in lines:
        pieces, length = [], 0
        for start, _, text in line:
            if text:
                gap = max(left.get(start, 0) - length, 2 if length else 0)
                pieces += [" " * gap, text]
                length += gap + len(text)
        out.append("".join(pieces).rstrip())
    return "\n".join(out)


class Page:
    """Builds and lays out one page."""

    def __init__(self):
        self.open = [Element("")]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where elements of each tag stand in ``open``

    def close(self) -> None:
        self.settle()
        element, parent = self.open.pop(), self.open[-1]
        tag = element.tag
        self.depths[tag].pop()
        if element.left_out:
            return
        if tag in ("td", "th"):
            if not parent.rows:
                parent.rows.append([])
            parent.rows[-1].append((lay_out(element.parts), *element.span))
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            parent.rows += element.rows
            parent.take(element.parts)
        elif tag == "table":
            parent.parts += [2, *element.parts, 1, (align(element.rows),), 2]
        elif tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            text = lay_out(element.parts)
            text = re.sub(r"\n(?!\n)", "\n" + " " * len(mark), text) if "\n" in text else text
            parent.parts += [1, (mark + text,), 1] if text else []
        else:
            if tag in BLOCKS:
                around = 1 if tag in ("ul", "ol") and self.depths["li"] else BLOCKS[tag]
                element.parts.appendleft(around)
                element.parts.append(around)
            parent.take(element.parts)

    def settle(self) -> None:
        """Lay out the rows that the innermost element has without being part of a table."""
        element = self.open[-1]
        if element.rows and element.tag not in PLACES["td"]:
            element.parts += [1, (align(element.rows),), 1]
            element.rows = []

    def innermost(self, tags: set[str]) -> int:
        """Where the innermost open element of these stands, 0 if there is none."""
        found = 0
        for tag in tags:
            at = self.depths.get(tag)
            if at and at[-1] > found:
                found = at[-1]
        return found

    def close_to(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of these, and all in it, unless a limit comes first."""
        depth = self.innermost(tags)
        if depth and depth >= self.innermost(limits):
            while len(self.open) > depth:
                self.close()

    def close_inside(self, tags: set[str]) -> None:
        """Close all in the innermost open element of these; what a template holds stays in it."""
        depth = self.innermost(tags)
        if depth > self.innermost({"template", "noscript"}):
            while len(self.open) > depth + 1:
                self.close()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and tag not in ("li", "option", "body", "html"):
            self.close_to({"p"}, SCOPE)
        if tag in IMPLIED:
            self.close_to(*IMPLIED[tag])
        if tag in PLACES:
            self.close_inside(PLACES[tag])
        else:
            self.settle()
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.start("tr", "")
        parent = self.open[-1]
        if tag == "br":
            parent.parts.append(("\n",) if parent.pre else 1)
        elif tag == "hr":
            parent.parts.append(2)
        if tag not in VOID:
            left_out, visible = shown(attributes)
            left_out = left_out or parent.left_out or tag in INVISIBLE or tag == "dialog" and "open" not in values(attributes)
            self.depths[tag].append(len(self.open))
            self.open.append(
                Element(
                    tag, left_out, parent.visible if visible is None else visible, parent.pre or tag in ("pre", "textarea"),
                    spans(attributes) if tag in ("td", "th") else (1, 1),
                )
            )

    def text(self, text: str) -> None:
        element = self.open[-1]
        if element.left_out or not element.visible or not text:
            return
        if element.rows and not text.isspace():
            self.settle()
        text = html.unescape(text) if "&" in text else text
        if element.pre:
            element.parts.append((text,))
        elif element.tag not in TABLE - {"td", "th", "caption"} or not text.isspace():
            element.parts.append(SPACES.sub(" ", text))

    def read(self, source: str) -> str:
        at, last = 0, source.rfind(">")
        # Past the last ">" only an open comment can follow, which runs to the end.
        while token := (TOKEN if at <= last else OPEN_COMMENT).search(source, at):
            self.text(source[at : token.start()])
            at = token.end()
            if not (tag := token["tag"]):
                continue
            tag = tag.lower()
            if token["end"]:
                self.close_to({tag}, SCOPE if tag not in TABLE else {"table"})
                continue
            self.start(tag, token["attributes"])
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
                stop = end.start() if end else len(source)
                self.text(source[at:stop])
                at = stop
        self.text(source[at:])
        while len(self.open) > 1:
            self.close()
        self.settle()
        return lay_out(self.open[0].parts).strip("\n")


def visible_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, text.

    Reads page_id and html, one row per row of ``pages``.  A null page has null
    text, an empty or wholly hidden one an empty text.  Broken markup is read
    as browsers do: missing end tags are supplied and stray ones passed over.
    """

    def render(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [None if source is None else Page().read(source) for source in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html"))
    return map_pieces(rows, render, "page_id long, text string")
