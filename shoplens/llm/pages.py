"""Text of web pages as a browser would lay it out.

Tags are read into a stack of open elements, with the end tags that HTML lets
authors leave out. Whatever a reader would see is written down: blocks on lines
of their own with the usual blank lines between them, list items behind bullets
or numbers, table cells in aligned columns. Text areas show their text and
selection fields the chosen option, or all of them where a list is open. Scripts,
styles, templates, page heads, hidden elements and the values of input elements
are not written. Style rules that hide or show a tag, a class or an id count as on
an ordinary screen; those with longer selectors are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.tables import read_table

# Blocks with a blank line around them, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr menu fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend "
    "li main nav option search section summary tbody td tfoot th thead tr".split())
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
# What may stand in a head; any other element, and text, ends a head that is still open.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that a start tag ends, if they are open within the nearest element of the second set.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"), "body": ("head", "html"),
    "tbody": ("thead tbody tfoot caption", "table"), "tfoot": ("thead tbody tfoot caption", "table"),
    "thead": ("caption", "table"),
}
ENDS = {tag: tuple(frozenset(part.split()) for part in parts) for tag, parts in ENDS.items()}
# What stands in a table cell isn't ended from outside of it, and the parts of a table not from outside the table.
SCOPES = frozenset("table td th caption".split())
TABLE = frozenset("table thead tbody tfoot tr td th caption body html".split())

SPACE = re.compile(r"[ \t\n\r\f]+")
# Style rules are read for a screen so many pixels wide. Longer cells don't widen the columns of a table.
SCREEN = 1280
WIDEST_CELL = 60
COMMENT = re.compile(r"/\*.*?\*/", re.S)
STYLE_PART = re.compile(r"([^{};]*)([{};])")
DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?\s*", re.I)
SELECTOR = re.compile(r"[.#]?[\w-]+")
WIDTH = re.compile(r"(min|max)-width\s*:\s*([0-9.]+)(px|r?em)")
# Conditions other than a width that an ordinary screen meets.
USUAL = frozenset("color hover orientation:landscape prefers-color-scheme:light hover:hover pointer:fine".split())


def applies(media: str) -> bool:
    """Whether a media condition holds for an ordinary screen; one that isn't understood doesn't."""
    def meets(feature: str) -> bool:
        if width := WIDTH.fullmatch(feature.strip()):
            pixels = float(width[2].strip(".") or 0) * (1 if width[3] == "px" else 16)
            return SCREEN >= pixels if width[1] == "min" else SCREEN <= pixels
        return re.sub(r"\s", "", feature) in USUAL

    for query in media.lower().split(","):
        negated, kind = re.match(r"\s*(not\b)?\s*(?:only\b)?\s*([a-z]*)", query).groups()
        if (kind in ("", "all", "screen") and all(map(meets, re.findall(r"\(([^()]*)\)", query)))) != bool(negated):
            return True
    return False


def style_rules(sheet: str) -> Iterator[tuple[str, str, str, bool]]:
    """(selector, property, value, important) of what a style sheet says about showing elements by tag, class or id."""
    # Whether each open block counts, and the selectors that it is about.
    open_: list[tuple[bool, list[str]]] = [(True, [])]
    for text, mark in STYLE_PART.findall(COMMENT.sub("", sheet) + "}"):
        counts, selectors = open_[-1]
        if mark == "{":
            name, _, condition = text.strip().partition(" ") if text.strip().startswith("@") else ("", "", "")
            if name:
                counts &= name.lower() in ("@supports", "@layer") or name.lower() == "@media" and applies(condition)
            open_.append((counts, [] if name else [s.strip() for s in text.split(",")]))
            continue
        if counts and (said := DECLARATION.fullmatch(text)):
            for selector in selectors:
                if SELECTOR.fullmatch(selector):
                    yield selector, said[1].lower(), said[2].lower(), bool(said[3])
        if mark == "}" and len(open_) > 1:
            open_.pop()


@dataclass
class Box:
    """Lines of text being written: a page, a list item or a table cell."""

    lines: list[str] = field(default_factory=list)
    open: list[str] = field(default_factory=list)
    blank: bool = False

    def end_line(self, blank: bool = False) -> None:
        """Close the line being written; blank asks for an empty line before the next one."""
        text = SPACE.sub(" ", "".join(self.open)).strip(" ").replace("\xa0", " ")
        self.open.clear()
        if text:
            self.add([text])
        self.blank |= blank

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines and lines:
            self.lines.append("")
        self.blank = self.blank and not lines
        self.lines += lines


@dataclass
class Element:
    """An open element; box is set where it writes lines of its own."""

    tag: str
    # Whether it takes part in the page at all, and whether its own text shows.
    there: bool
    seen: bool
    box: Box | None = None
    number: int | None = None
    rows: list[list[tuple[list[str], int]]] = field(default_factory=list)
    span: int = 1
    # Of a selection field: whether all options show, and (rank, text) of each; the chosen one ranks highest.
    listed: bool = False
    options: list[tuple[int, str]] = field(default_factory=list)
    rank: int = 0
    label: str | None = None


def aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lines of a table whose rows hold (lines, number of columns) for each cell."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *(len(line) for line in lines if len(line) <= WIDEST_CELL)])
            at += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            line, at = "", 0
            for lines, span in row:
                under = [widths[k] for k in range(at, at + span) if k in widths]
                width = sum(under) + 2 * max(0, len(under) - 1)
                line += (lines[i] if i < len(lines) else "").ljust(width) + "  "
                at += span
            out.append(line.rstrip())
    return out


class Page(HTMLParser):
    """Writes the text of one page."""

    def __init__(self) -> None:
        super().__init__()
        self.stack = [Element("", True, True, Box())]
        self.boxes = [self.stack[0].box]
        # By selector and property: the value that counts, behind what makes it count more than others.
        self.rules: dict[tuple[str, str], tuple[bool, int, int, str]] = {}
        self.media, self.told = "", 0
        self.opened: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as <![if ...]> are comments to a browser."""
        return self.parse_bogus_comment(i)

    def closes(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element among tags, unless one of within is nearer."""
        if not any(self.opened[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self.end_element()
                return
            if self.stack[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1].tag == "head" and tag not in HEAD:
            self.end_element()
        if tag in ENDS:
            self.closes(*ENDS[tag])
        elif tag in BLOCKS:
            self.closes(frozenset(["p"]), SCOPES)
        given = dict(attrs)
        around = self.stack[-1]
        there, seen = around.there and tag not in UNSEEN, False
        if there:
            display, visibility = self.said_of(tag, given)
            there = display != "none" and not (display is None and "hidden" in given)
            seen = there and (around.seen if visibility in (None, "inherit") else visibility == "visible")
        if tag in VOID:
            if there and tag in ("br", "hr"):
                self.boxes[-1].end_line(tag == "hr")
            return
        element = Element(tag, there, seen)
        self.stack.append(element)
        self.opened[tag] += 1
        if tag == "style":
            self.media = given.get("media") or ""
        if tag == "textarea":
            # Tags in it are text.
            self.set_cdata_mode(tag)
        if not there:
            return
        if tag in BLOCKS:
            self.boxes[-1].end_line(tag in SPACED)
        if tag == "tr":
            table = next((e for e in reversed(self.stack) if e.tag == "table" and e.there), element)
            table.rows.append([])
        if tag == "ol":
            start = given.get("start") or "1"
            element.number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
        if tag == "select":
            element.listed = "multiple" in given or bool(re.fullmatch(r"0*([2-9]|[1-9]\d+)", given.get("size") or ""))
        if tag == "option":
            element.rank, element.label = 2 if "selected" in given else int("disabled" not in given), given.get("label")
        if tag == "select" or tag == "option" and self.opened["select"]:
            element.box = Box()
            self.boxes.append(element.box)
        if tag in ("li", "td", "th", "table"):
            span = given.get("colspan") or "1"
            element.span = min(1000, max(1, int(span))) if re.fullmatch(r"\d{1,9}", span) else 1
            element.box = Box()
            self.boxes.append(element.box)

    def said_of(self, tag: str, given: dict[str, str | None]) -> list[str | None]:
        """The display and visibility that style rules give an element, None where they say nothing."""
        own = {}
        for i, part in enumerate((given.get("style") or "").split(";")):
            if said := DECLARATION.fullmatch(part):
                own[said[1].lower()] = max(own.get(said[1].lower(), (False,)), (bool(said[3]), 3, i, said[2].lower()))
        names = [tag, f"#{given.get('id')}", *(f".{c}" for c in (given.get("class") or "").split())] if self.rules else []
        found = []
        for name in ("display", "visibility"):
            said = [self.rules[n, name] for n in names if (n, name) in self.rules] + [said for key, said in own.items() if key == name]
            found.append(max(said)[3] if said else None)
        return found

    def end_element(self) -> None:
        """End the innermost element and hand its lines on."""
        element = self.stack.pop()
        self.opened[element.tag] -= 1
        if element.box is not None and element.tag in ("select", "option"):
            self.end_choice(element)
            return
        if not element.there or element.tag not in BLOCKS:
            return
        self.boxes[-1].end_line(element.tag in SPACED and element.box is None)
        if element.box is None:
            return
        lines = self.boxes.pop().lines
        out = self.boxes[-1]
        if element.tag == "table":
            # Text between the cells comes before the table.
            out.add(lines + aligned([row for row in element.rows if row]))
            out.blank = True
        elif element.tag == "li":
            around = next((e for e in reversed(self.stack) if e.tag in ("ol", "ul", "menu")), None)
            mark = "- "
            if around and around.number is not None:
                mark, around.number = f"{around.number}. ", around.number + 1
            if lines:
                out.add([mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])])
        else:
            table = next((e for e in reversed(self.stack) if e.tag == "table" and e.there), None)
            if table is None:
                out.add(lines)
            else:
                table.rows = table.rows or [[]]
                table.rows[-1].append((lines, element.span))

    def end_choice(self, element: Element) -> None:
        """Hand an option to its selection field, or write what the field shows."""
        self.boxes[-1].end_line()
        lines = self.boxes.pop().lines
        if element.tag == "option":
            around = next(e for e in reversed(self.stack) if e.tag == "select")
            around.options.append((element.rank, element.seen and element.label or " ".join(lines)))
        elif element.listed:
            self.boxes[-1].end_line()
            self.boxes[-1].add([text for _, text in element.options if text])
        elif element.options:
            best = max(rank for rank, _ in element.options)
            # Of several options marked as selected the last one counts.
            shown = [text for rank, text in element.options if rank == best]
            self.boxes[-1].open.append(shown[-1 if best == 2 else 0] if best else "")

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.closes(frozenset([tag]), frozenset(["table"]) - {tag} if tag in TABLE else SCOPES)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and SPACE.sub("", data):
            self.end_element()
        top = self.stack[-1]
        if top.tag == "style":
            if applies(self.media):
                for selector, name, value, important in style_rules(data):
                    # Ids count more than classes, these more than tags, and later rules more than earlier ones.
                    weight = (important, ".#".find(selector[0]) + 1, self.told, value)
                    self.told += 1
                    self.rules[selector, name] = max(self.rules.get((selector, name), weight), weight)
        elif top.seen and (self.opened["pre"] or top.tag == "textarea"):
            if top.tag == "textarea":
                # Newer parsers have resolved character references here already.
                data = (data if hasattr(self, "RCDATA_CONTENT_ELEMENTS") else unescape(data)).removeprefix("\n")
            for i, line in enumerate(data.split("\n")):
                if i:
                    self.boxes[-1].end_line()
                self.boxes[-1].open.append(line.replace("\t", "    ").replace(" ", "\xa0"))
        elif top.seen:
            self.boxes[-1].open.append(data)


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for one without any."""
    page = Page()
    page.feed(html or "")
    page.close()
    if page.stack[-1].tag == "textarea":
        # A text area that is never ended reaches to the end of the page.
        page.handle_data(page.rawdata)
    while len(page.stack) > 1:
        page.end_element()
    page.boxes[0].end_line()
    return "\n".join(page.boxes[0].lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) of every page.

    Null, empty and invisible pages have an empty text. Broken markup is read as
    far as it goes. Repeated rows and rows without page_id are kept; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html) for html in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(run, "page_id long, text string")


def visible_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of each page of the pages table."""
    return extract_text(read_table(spark, sf_dir, "pages"))
