"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder closes elements whose end tags HTML lets authors omit and skips
what browsers do not show. The renderer puts blocks on lines of their own, blank
lines around paragraphs, marks and indents list items, and aligns table cells.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from critiq.llm.arrow import with_text_columns

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|[^<]+|<""",
    re.S,
)
_SPACE = re.compile(r"[ \t\n\f\r]+")
_ATTRIBUTE = re.compile(r"""([^ \t\n\f\r/=>]+)(?:[ \t\n\f\r]*=[ \t\n\f\r]*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^ \t\n\f\r>]*)))?""")
_REMOVED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(\w+)", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that browsers never show.
UNSEEN = frozenset("head script style template title noscript iframe noembed noframes datalist object audio video canvas".split())
#: Formulas and graphics show their text, except in these elements.
_UNSEEN_IN = {
    "math": frozenset("annotation annotation-xml mphantom".split()),
    "svg": frozenset("clippath defs desc filter lineargradient marker mask metadata pattern radialgradient symbol".split()),
}
#: Parts of formulas and graphics that have a line of their own.
_DRAWN_LINES = frozenset("foreignobject mtr text".split())
#: Start tags that end a formula or graphic left open, unless they are inside one of the second set.
_ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_HOLDS_HTML = frozenset("annotation-xml desc foreignobject mi mn mo ms mtext".split())
#: Blocks with a blank line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr menu".split())
#: Blocks that start and end a line.
BLOCK = SPACED | frozenset(
    "address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header "
    "hgroup html legend li main nav option search section summary tr".split()
)
LISTS = frozenset("ul ol menu dir".split())
#: Open elements that a start tag ends, and the elements beyond which it does not look.
_ENDED_BY = {
    "li": ("li", LISTS),
    "dt": ("dt dd", frozenset(["dl"])),
    "dd": ("dt dd", frozenset(["dl"])),
    "option": ("option", frozenset(["select", "datalist"])),
    "td": ("td th", frozenset(["table"])),
    "th": ("td th", frozenset(["table"])),
    "tr": ("tr caption", frozenset(["table"])),
    "tbody": ("tbody thead tfoot caption colgroup", frozenset(["table"])),
    "thead": ("tbody thead tfoot caption colgroup", frozenset(["table"])),
    "tfoot": ("tbody thead tfoot caption colgroup", frozenset(["table"])),
    "body": ("head", frozenset()),
}
_ENDED_BY = {name: (frozenset(ended.split()), limit) for name, (ended, limit) in _ENDED_BY.items()}
#: An end tag does not close elements outside these.
_SCOPE = frozenset("table td th caption html foreignobject".split())
#: What may stand in a head; anything else starts the body.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())


def _attributes(source: str) -> dict[str, str]:
    """Names in lower case with their values as written; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _hiding(source: str) -> tuple[bool, bool | None]:
    """Whether attributes take an element away, and whether they make it visible, if they say so."""
    low = source.lower()
    if "hidden" not in low and "style" not in low:
        return False, None
    known = _attributes(source)
    style = html.unescape(known.get("style", ""))
    visibility = _VISIBILITY.findall(style)
    return "hidden" in known or _REMOVED.search(style) is not None, visibility[-1].lower() == "visible" if visibility else None


def _span(attributes: dict[str, str], name: str) -> int:
    found = _NUMBER.match(attributes.get(name, ""))
    return min(max(int(found[1]), 1), 1000) if found else 1


class _Box:
    """Lines being laid out: a page's, or one table cell's."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.indent: list[str] = []
        self.mark = ""

    def text(self, text: str) -> None:
        if not self.line or self.line[-1].endswith((" ", "\n")):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, forced: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or forced:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            depth = len(self.indent) - bool(self.mark)
            self.lines.append(("  " * depth + self.mark + text).rstrip(" "))
            self.mark = ""

    def space(self) -> None:
        self.end_line()
        self.gap = True

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


#: Columns are padded to this width at most; rows with a wider cell are printed cell by cell.
WIDEST = 60


class _Cell:
    def __init__(self, lines: list[str], across: int, down: int):
        self.lines, self.across, self.down = lines, across, down
        self.width = max(map(len, lines), default=0)


class _Table:
    def __init__(self):
        self.rows: list[list[_Cell]] = []
        #: Columns and rows that the cells now open span.
        self.spans: list[tuple[int, int]] = []

    def _placed(self) -> list[list[tuple[int, _Cell]]]:
        """Each row's cells with their first columns, beside cells that reach down from above."""
        taken: dict[int, int] = {}
        out = []
        for row in self.rows:
            column, placed = 0, []
            for cell in row:
                while taken.get(column, 0) > 0:
                    column += 1
                placed.append((column, cell))
                taken.update({column + i: cell.down for i in range(cell.across) if cell.down > 1})
                column += cell.across
            taken = {at: rest - 1 for at, rest in taken.items() if rest > 1}
            out.append(placed)
        return out

    def lines(self) -> list[str]:
        """Cells side by side, each column as wide as its widest cell."""
        rows, widths = self._placed(), defaultdict(int)
        aligned = [all(cell.width <= WIDEST for _, cell in row) for row in rows]
        for row, fits in zip(rows, aligned):
            for column, cell in row:
                widths[column] = max(widths[column], cell.width if fits and cell.across == 1 else 0)
        starts, at = {}, 0
        for column in sorted(widths):
            starts[column], at = at, at + widths[column] + 2 * (widths[column] > 0)
        out = []
        for row, fits in zip(rows, aligned):
            if not fits:
                out += [line for _, cell in row for line in cell.lines]
                continue
            for k in range(max((len(cell.lines) for _, cell in row), default=0)):
                line = ""
                for column, cell in row:
                    if k < len(cell.lines) and cell.lines[k]:
                        line = (line + "  " * bool(line)).ljust(starts[column]) + cell.lines[k]
                out.append(line)
        return out


class _Page:
    """The stack of open elements and what they have laid out so far."""

    def __init__(self):
        self.open: list[str] = []
        #: Where each name is open, so that none is searched for.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.visible = [True]
        self.folded = [False]
        self.hidden = 0
        self.drawings = 0
        self.unseen: list[bool] = []
        self.boxes = [_Box()]
        self.tables: list[_Table] = []
        self.counters: list[int | None] = []
        self.pre = 0

    def start(self, name: str, attributes: str) -> None:
        if "head" in self.open[:3] and name not in _IN_HEAD and name != "head":
            self.end("head")
        if self.drawings and name in _ENDS_DRAWING:
            self._end_implied(frozenset(_UNSEEN_IN), _HOLDS_HTML)
        if name in _ENDED_BY:
            self._end_implied(*_ENDED_BY[name])
        if name in BLOCK and self.places["p"]:
            self._end_implied(frozenset(["p"]), _SCOPE)
        removed, visible = _hiding(attributes)
        folded = self.folded[-1] and name != "summary"
        seen = not (name in UNSEEN or removed or folded or self.drawings and self._undrawn(name))
        if name in VOID:
            if seen and not self.hidden:
                self._void(name, attributes)
            return
        self.places[name].append(len(self.open))
        self.visible.append(self.visible[-1] if visible is None else visible)
        self.folded.append(name == "details" and "open" not in _attributes(attributes))
        self.open.append(name)
        self.unseen.append(not seen)
        self.hidden += not seen
        self.drawings += name in _UNSEEN_IN
        if not self.hidden:
            self._enter(name, attributes)
        if self.drawings and attributes.endswith("/"):
            self._close(len(self.open) - 1)

    def _undrawn(self, name: str) -> bool:
        return any(name in unseen and self.places[drawing] for drawing, unseen in _UNSEEN_IN.items())

    def _void(self, name: str, attributes: str) -> None:
        box = self.boxes[-1]
        if name == "br":
            box.end_line(forced=True)
        elif name == "hr":
            box.space()
        elif name == "img":
            self.text(_attributes(attributes).get("alt", ""))

    def _end_implied(self, ended: frozenset, limit: frozenset) -> None:
        at = self._last(ended)
        if at >= 0 and at >= self._last(limit):
            self._close(at)

    def _last(self, names: frozenset) -> int:
        """Depth of the innermost open element of these names, or -1."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def end(self, name: str) -> None:
        if name == "br":
            return self.start("br", "")
        limit = frozenset(["table"]) if name in ("td", "th", "tr", "tbody", "thead", "tfoot", "caption") else _SCOPE - {name}
        if name in ("table", "html", "body"):
            limit = frozenset()
        self._end_implied(frozenset([name]), limit)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            name, was_hidden = self.open.pop(), self.hidden
            self.places[name].pop()
            self.visible.pop()
            self.folded.pop()
            self.hidden -= self.unseen.pop()
            self.drawings -= name in _UNSEEN_IN
            if not was_hidden:
                self._leave(name)

    def _enter(self, name: str, attributes: str) -> None:
        box = self.boxes[-1]
        if name in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            known = _attributes(attributes)
            self.tables[-1].spans.append((_span(known, "colspan"), _span(known, "rowspan")))
            self.boxes.append(_Box())
            return
        if name in SPACED and not (name in LISTS and box.indent):
            box.space()
        elif name in BLOCK or self.drawings and name in _DRAWN_LINES:
            box.end_line()
        if name in LISTS:
            start = _NUMBER.match(_attributes(attributes).get("start", "")) if name == "ol" else None
            self.counters.append(None if name != "ol" else int(start[1]) if start else 1)
            box.indent.append("")
        elif name == "li":
            count = self.counters[-1] if self.counters else None
            box.mark = "- " if count is None else f"{count}. "
            if count is not None:
                self.counters[-1] = count + 1
        elif name in ("dd", "blockquote"):
            box.indent.append("")
        elif name == "table":
            self.tables.append(_Table())
        elif name == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif name == "pre":
            self.pre += 1

    def _leave(self, name: str) -> None:
        if name in ("td", "th") and self.tables:
            cell = self.boxes.pop().done()
            self.tables[-1].rows[-1].append(_Cell(cell, *self.tables[-1].spans.pop()))
            return
        box = self.boxes[-1]
        if name in SPACED and not (name in LISTS and len(box.indent) > 1):
            box.space()
        elif name in BLOCK or self.drawings and name in _DRAWN_LINES:
            box.end_line()
        if name in LISTS:
            self.counters.pop()
            box.indent.pop()
        elif name == "li":
            box.mark = ""
        elif name in ("dd", "blockquote"):
            box.indent.pop()
        elif name == "pre":
            self.pre -= 1
        elif name == "mtd":
            box.text(" ")
        elif name == "table":
            for line in self.tables.pop().lines():
                box.line = [line]
                box.end_line(forced=True)
            box.gap = True

    def text(self, text: str) -> None:
        if self.hidden or not self.visible[-1] or self.folded[-1]:
            return
        if "&" in text:
            text = html.unescape(text)
        box = self.boxes[-1]
        if self.pre:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            box.line.append(first)
            for line in rest:
                box.end_line(forced=True)
                box.line.append(line)
        else:
            box.text(_SPACE.sub(" ", text))

    def result(self) -> str:
        self._close(0)
        return "\n".join(self.boxes[0].done()).strip("\n")


def visible_text(page: str) -> str:
    """The text that a browser shows for ``page``, without scripts or styles."""
    out, at, size = _Page(), 0, len(page)
    while at < size:
        token = _TOKEN.match(page, at)
        at = token.end()
        name = token[2] or token[5]
        if name is None:
            text = token[0]
            if text[0] != "<" or len(text) == 1:
                if "head" in out.open[:3] and out.open[-1] == "head" and not text.isspace():
                    out.end("head")
                out.text(text)
            continue
        name = name.lower()
        if token[1] or token[4]:
            out.end(name)
            continue
        out.start(name, token[3] or token[6] or "")
        if name in RAW and out.open[-1:] == [name]:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            stop = close.start() if close else size
            if name in ("textarea", "xmp"):
                out.text(page[at:stop])
            at = stop
    return out.result()


def extract_text(pages: DataFrame, markup: str = "html", columns: list[str] | None = None) -> DataFrame:
    """``columns`` of the input and the visible ``text`` of each page.

    Null pages give null, pages without visible text an empty string. Broken
    markup is read as browsers do: unclosed elements end with their parent, and
    a lone ``<`` is text. Every input row gives a row; an input column named
    ``text`` is replaced.
    """

    def start():
        def compute(column: pa.Array) -> list:
            return [[None if page is None else visible_text(page) for page in column.to_pylist()]]

        return compute

    return with_text_columns(pages, markup, columns or ["page_id"], "text string", start)
