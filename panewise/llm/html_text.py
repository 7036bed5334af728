"""The visible text of web pages, laid out as a browser would stack it.

A tree builder closes elements that the markup leaves open, a renderer walks
the tree: paragraphs are set apart by blank lines, list items get markers,
and table cells are padded to common columns.  No step of it calls itself, so
pages may be nested to any depth.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
STYLE = re.compile(r"""(?<![\w-])style\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.I)
NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
HIDDEN_FLAG = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'])*?\shidden(?=[\s=/]|\Z)""", re.I)
SPANS = re.compile(r"""(?<![\w-])(col|row)span\s*=\s*["']?(\d{1,5})""", re.I)
START = re.compile(r"""(?<![\w-])start\s*=\s*["']?(-?\d{1,9})""", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")

#: Elements without content, and those whose content is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: What may stand in a head; anything else ends it.
HEAD_CONTENT = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: In svg and math: what is not shown, what holds HTML again, and HTML tags that end the drawing or formula.
UNSEEN_FOREIGN = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
HOLDS_HTML = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta"
    " nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
UNQUOTED_END = re.compile(r"""=\s*[^\s"'>]+\Z""")  # a slash here belongs to the value
RAW = frozenset("script style textarea title iframe xmp".split())
#: Elements that stand on lines of their own; PARAGRAPHS also get blank lines.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr caption"
    " details summary figcaption legend center option".split())
#: A start tag of the key ends the open elements on the left, up to those on the right.
IMPLIED_ENDS = {
    "li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"),
    "tbody": ("thead tbody tfoot caption", "table"), "thead": ("thead tbody tfoot caption", "table"),
    "tfoot": ("thead tbody tfoot caption", "table"), "body": ("head", "html"),
} | {tag: ("p", "td th li div table button") for tag in BLOCKS - {"li", "dt", "dd", "option", "tr", "body", "html", "caption"}}
IMPLIED_ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in IMPLIED_ENDS.items()}
#: Tables and list items within this many others are set as plain lines, not padded or indented further.
LAYOUT_LEVELS = 50


@dataclass
class Element:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)
    foreign: bool = False  # part of svg or math

    def displayed(self) -> bool:
        """Whether the element and what it holds take part in the layout."""
        a = self.attributes
        return self.tag not in UNSEEN and not (self.foreign and self.tag in UNSEEN_FOREIGN) and not (
            a and ("hidden" in a.lower() and HIDDEN_FLAG.match(" " + a) or NOT_DISPLAYED.search(self.style())))

    def style(self) -> str:
        return next(filter(None, m.groups()), "") if (m := STYLE.search(self.attributes)) else ""

    def shows(self, around: bool) -> bool:
        """Whether its own text is seen, given that of the element around it."""
        if not self.attributes or not (found := VISIBILITY.findall(self.style())):
            return around
        return found[-1].lower() == "visible"

    def spans(self) -> tuple[int, int]:
        """Columns and rows that a cell takes; 0 rows: all that follow."""
        found = {kind.lower(): int(n) for kind, n in SPANS.findall(self.attributes)}
        return max(1, min(found.get("col", 1), 1000)), found.get("row", 1)


def parse(html: str) -> Element:
    """The element tree.  Text stands in it as strings, not yet unescaped."""
    root = Element("#root")
    open_, at = [root], 0
    tags = Counter()  # of the open elements

    def close(depth: int) -> None:
        tags.subtract(e.tag for e in open_[depth:])
        del open_[depth:]

    def add_text(text: str) -> None:
        if open_[-1].tag == "head" and not text.isspace():
            close(-1)
        open_[-1].children.append(text)

    while m := MARKUP.search(html, at):
        if m.start() > at:
            add_text(html[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        foreign = open_[-1].foreign and open_[-1].tag not in HOLDS_HTML
        if not tag:
            if foreign and html.startswith("<![CDATA[", m.start()):
                end = html.find("]]>", m.start())
                add_text(escape(html[m.start() + 9:end if end >= 0 else len(html)]))
                at = end + 3 if end >= 0 else len(html)
            continue
        if m[1] or m[4]:
            for depth in range(len(open_) - 1, 0, -1) if tags[tag] else ():
                if open_[depth].tag == tag:
                    close(depth)
                    break
                if open_[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if open_[-1].tag == "head" and tag not in HEAD_CONTENT:
            close(-1)
        if foreign and tag in ENDS_FOREIGN:
            while open_[-1].foreign and open_[-1].tag not in HOLDS_HTML:
                close(-1)
            foreign = False
        if tag in IMPLIED_ENDS:
            ends, within = IMPLIED_ENDS[tag]
            for depth in range(len(open_) - 1, 0, -1) if any(tags[t] for t in ends) else ():
                if open_[depth].tag in ends:
                    close(depth)
                    break
                if open_[depth].tag in within:
                    break
        element = Element(tag, m[3] or m[6] or "", foreign=foreign or tag in ("svg", "math"))
        open_[-1].children.append(element)
        if element.foreign and element.attributes.endswith("/") and not UNQUOTED_END.search(element.attributes):
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            element.children.append(html[at:end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID:
            open_.append(element)
            tags[tag] += 1
    if at < len(html):
        add_text(html[at:])
    return root


class Lines:
    """Lines of text; inline pieces gather until a line ends."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.inline: list[str] = []
        self.blank = False

    def end(self, blank: bool = False) -> None:
        if text := SPACE.sub(" ", "".join(self.inline)).strip(" "):
            self.add([text])
        self.inline = []
        self.blank |= blank

    def add(self, lines: list[str]) -> None:
        if lines and self.blank and self.done:
            self.done.append("")
        self.blank = self.blank and not lines
        self.done += lines


def finish(steps: Generator) -> list[str] | None:
    """Run steps that yield further steps and wait for what those return."""
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def render(element: Element, out: Lines, shown: bool, level: int) -> Generator:
    """Add what an element holds; ``shown`` tells if its own text is seen,
    ``level`` how many tables and list items are around it."""
    number = None
    if element.tag == "ol":
        number = int(m[1]) if (m := START.search(element.attributes)) else 1
    for child in element.children:
        if isinstance(child, str):
            if shown:
                out.inline.append(unescape(child).replace("\xa0", " ") if "&" in child or "\xa0" in child else child)
            continue
        tag = child.tag
        if not child.displayed():
            continue
        if tag == "br":
            out.end()
            continue
        seen = child.shows(shown)
        if tag not in BLOCKS:
            yield render(child, out, seen, level)
            if tag in ("td", "th") or child.foreign and tag == "text":  # a cell outside a table, a label in a drawing
                out.inline.append(" ")
            continue
        apart = tag in PARAGRAPHS and not (tag in ("ul", "ol") and element.tag == "li")
        out.end(apart)
        if tag == "pre":
            pieces: list[str] = []
            yield preformatted(child, pieces, seen)
            if text := "".join(pieces).strip("\n"):
                out.add(text.split("\n"))
        elif tag == "table" and level < LAYOUT_LEVELS:
            out.add((yield table_lines(child, seen, level + 1)))
        elif tag == "li" and level < LAYOUT_LEVELS:
            inner = yield lines_of(child, seen, level + 1)
            mark = "- " if number is None else f"{number}. "
            number = number and number + 1
            out.add([(mark if k == 0 else " " * len(mark) if line else "") + line for k, line in enumerate(inner)])
        else:
            yield render(child, out, seen, level)
        out.end(apart)


def lines_of(element: Element, shown: bool = True, level: int = 0) -> Generator:
    out = Lines()
    yield render(element, out, shown, level)
    out.end()
    return out.done


def preformatted(element: Element, pieces: list[str], shown: bool) -> Generator:
    """Text as it stands in the source; blocks begin and end lines."""
    for child in element.children:
        if isinstance(child, str):
            if shown and child:
                pieces.append(unescape(child))
        elif child.tag == "br":
            pieces.append("\n")
        elif child.displayed():
            ends = ["\n"] if child.tag in BLOCKS else []
            pieces += ends if pieces and not pieces[-1].endswith("\n") else []
            before = len(pieces)
            yield preformatted(child, pieces, child.shows(shown))
            pieces += ends if len(pieces) > before and not pieces[-1].endswith("\n") else []
            if child.tag in ("td", "th"):
                pieces.append(" ")


def table_lines(table: Element, shown: bool, level: int) -> Generator:
    """Rows of cells padded to common columns; captions and stray text first."""
    before, rows, work = Element("div"), [], [(c, shown) for c in reversed(table.children)]
    while work:
        child, seen = work.pop()
        if isinstance(child, str) or child.tag not in ("thead", "tbody", "tfoot", "tr", "td", "th", "colgroup"):
            before.children.append(child)
        elif not child.displayed():
            continue
        elif child.tag in ("td", "th"):  # a cell without a row
            rows.append([(child, child.shows(seen))])
        elif child.tag != "tr":
            work += [(c, child.shows(seen)) for c in reversed(child.children)]
        else:
            cells = [c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th")]
            before.children += [c for c in child.children if isinstance(c, str) or c.tag not in ("td", "th")]
            rows.append([(c, c.shows(child.shows(seen))) for c in cells if c.displayed()])
    placed, taken = [], {}  # cells as (row, column, columns, text); the row from which each column is free again
    for r, row in enumerate(rows):
        column = 0
        for cell, seen in row:
            while taken.get(column, 0) > r:
                column += 1
            wide, high = cell.spans()
            placed.append((r, column, wide, " ".join(filter(None, (yield lines_of(cell, seen, level))))))
            if high != 1:
                taken |= dict.fromkeys(range(column, column + wide), r + high if high else len(rows))
            column += wide
    # Only columns in which a cell begins need room; wide cells widen the last one they cover.
    begins = sorted({column for _, column, _, _ in placed})
    widths = [0] * len(begins)
    reach = [(bisect_left(begins, column), bisect_left(begins, column + wide)) for _, column, wide, _ in placed]
    for (first, past), text in sorted(zip(reach, (p[3] for p in placed)), key=lambda x: x[0][1] - x[0][0]):
        widths[past - 1] += max(0, len(text) - sum(widths[first:past]) - 2 * (past - first - 1))
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    lines = [""] * len(rows)
    for (r, _, _, text), (first, _) in zip(placed, reach):
        if text:
            lines[r] = lines[r].ljust(starts[first]) + text
    return (yield lines_of(before, shown, level)) + [line for line in lines if line.strip()]


def page_text(html: str) -> str:
    return "\n".join(finish(lines_of(parse(html))))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text): all visible text of each page (page_id, html).

    Null html gives null, an empty page an empty text.  Markup that is not
    closed, closed twice or cut off loses no text.  Rows are independent, so
    ids may repeat or be null; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else page_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(
        extract, "page_id long, text string")
