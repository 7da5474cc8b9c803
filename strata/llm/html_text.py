"""Rendering web pages to plain text, as a reader sees them.

A small tree builder supplies the end tags that pages leave out. The renderer then
walks the tree: it skips what isn't shown, puts blocks on lines of their own,
marks list items, and lines up the cells of tables.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown.
HIDDEN = frozenset("head script style template noscript iframe object canvas audio video datalist title".split())
#: Blocks with an empty line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr form fieldset".split())
BLOCKS = SPACED | frozenset("html body div section article header footer nav main aside address li dt dd tr caption figcaption details summary legend center option optgroup textarea text foreignobject mtr".split())
#: Elements that are never shown inside a drawing or a formula.
UNDRAWN = {"desc": "svg", "defs": "svg", "symbol": "svg", "metadata": "svg", "annotation": "math", "annotation-xml": "math", "mphantom": "math"}
#: Parts of formulas whose children stand apart, as the two halves of a fraction do.
APART = frozenset("mfrac mroot munder mover munderover mtr".split())
#: Elements that keep their line breaks and spaces.
VERBATIM = ("pre", "textarea")
#: Start tags that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag ends these open elements, unless one of the second group stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody", "caption"}, {"table"}), "tfoot": ({"tr", "td", "th", "thead", "tbody"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
}
#: Elements of formulas and drawings whose content is HTML again.
HTML_INSIDE = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
_ENDS_P = SPACED | frozenset("div section article header footer nav main aside address details li dt dd".split())
_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*([a-z]+)", re.I)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    """A node of the tree; its children are elements and strings."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    unseen: bool = False  # takes its place, but its text isn't visible; elements inside can be
    lines: list[str] = field(default_factory=list)  # of a table that has been laid out

    def hidden(self) -> bool:
        a = self.attributes
        if self.tag in HIDDEN or "hidden" in a or self.tag == "dialog" and "open" not in a:
            return True
        display = _DISPLAY.findall(a.get("style") or "") if a else ()
        return bool(display) and display[-1].lower() == "none"


def hiding_rules(css: str) -> dict[str, bool]:
    """Whether a style sheet hides the elements of each simple selector: a tag, ``.class`` or ``#id``.

    Rules inside ``@media`` and the like depend on the device and are left out, as are selectors of several parts.
    """
    found: dict[str, bool] = {}
    parts = re.split(r"([{}])", re.sub(r"/\*.*?(\*/|\Z)", "", css, flags=re.S))
    depth, selectors = 0, ""
    for i, part in enumerate(parts):
        if part == "{":
            depth += 1
            selectors = parts[i - 1].rpartition(";")[2].strip() if depth == 1 else selectors
        elif part == "}":
            depth = max(0, depth - 1)
        elif depth == 1 and parts[i + 1:i + 2] == ["}"] and parts[i - 1] == "{" and (display := _DISPLAY.findall(part)):
            for selector in map(str.strip, selectors.split(",")):
                if _SIMPLE_SELECTOR.fullmatch(selector):
                    found[selector if selector[0] in ".#" else selector.lower()] = display[-1].lower() == "none"
    return found


class TreeBuilder(HTMLParser):
    """Builds the tree; an end tag closes all that is open inside its element."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")  # tags in them are text

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements with each tag
        self.tables: list[Element] = []
        self.rules: dict[str, bool] = {}  # of the page's own style sheets
        self.language: str | None = None  # declared by the page's html tag

    def _last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of ``tags``; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _cut(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: set[str], until: set[str]) -> None:
        """Close the outermost open element of ``tags`` that stands inside the nearest of ``until``."""
        place = self._last(tags)
        if place and place > self._last(until):
            while place > 1 and self.open[place - 1].tag in tags:
                place -= 1
            self._cut(place)

    def _drawing(self) -> str | None:
        """``svg`` or ``math`` if the next tag stands in one, not in HTML."""
        nearest = self.open[self._last((*HTML_INSIDE, "svg", "math"))].tag
        return nearest if nearest in ("svg", "math") else None

    def _style(self, element: Element) -> None:
        """Apply the page's own rules and what the elements around it pass on."""
        a, style = element.attributes, element.attributes.get("style") or ""
        if self.rules and element.tag not in ("html", "body") and not _DISPLAY.search(style):  # scripts show a body that starts out hidden
            names = (element.tag, *(f".{c}" for c in (a.get("class") or "").split()), f"#{a.get('id')}")
            if ([False] + [self.rules[n] for n in names if n in self.rules])[-1]:
                a["hidden"] = None
        own = _VISIBILITY.findall(style) if style else ()
        element.unseen = own[-1].lower() in ("hidden", "collapse") if own else self.open[-1].unseen

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" and self.language is None:
            self.language = dict(attrs).get("lang")
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._cut(len(self.open) - 1)
        if tag in _ENDS_P:
            self._end({"p"}, {"table", "td", "th", "li", "div", "body"})
        if tag in IMPLIED:
            self._end(*IMPLIED[tag])
        element = Element(tag, dict(attrs))
        self._style(element)
        if tag == "table":
            self.tables.append(element)
        if tag in UNDRAWN and self._drawing() == UNDRAWN[tag]:
            element.attributes["hidden"] = None
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only formulas, drawings and what stands in them can end so; for other tags the slash says nothing."""
        ends = tag not in VOID and (tag in ("svg", "math") or self._drawing() is not None)
        self.handle_starttag(tag, attrs)
        if ends:
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        place = self._last((tag,))
        if place and place >= self._last(("table",)):  # a stray end tag in a cell doesn't end the table
            if tag == "style":
                self.rules |= hiding_rules("".join(c for c in self.open[place].children if isinstance(c, str)))
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._cut(len(self.open) - 1)
        if self.cdata_elem == "textarea":
            data = unescape(data.replace("\r\n", "\n").removeprefix("\n"))
        if not self.open[-1].unseen:
            self.open[-1].children.append(data)

    def close(self) -> None:
        super().close()
        if self.cdata_elem == "textarea":  # without an end tag it holds the rest of the page
            self.handle_data(self.rawdata)


class Page:
    """Lines of text under way."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.indent = ""
        self.marker = ""  # of the list item that the next line starts

    def text(self, data: str) -> None:
        data = _SPACES.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self.line.append(data)

    def end_line(self) -> None:
        if line := "".join(self.line).rstrip(" "):
            self.put(line)
        self.line = []

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = 0
        self.lines.append(self.indent + self.marker + line)
        self.marker = ""

    def space(self) -> None:
        self.end_line()
        self.gap = 1


def width(text: str) -> int:
    """Columns that a text takes on a screen of fixed width."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def number(value: str | None, most: int) -> int:
    """A whole number from an attribute, at most ``most``; 1 if it is missing or isn't one."""
    return min(int(value[:20]), most) if value and value.isdecimal() else 1


def table_lines(table: Element) -> list[str]:
    """A table's rows with cells lined up; a cell is one line, and a spanning cell takes the places of its columns and rows.

    Columns in which no cell starts take no room. Tables inside have been laid out before.
    """
    rows: list[dict[int, str]] = []  # the cells with text, by column
    captions: list[str] = []
    above: list[tuple[int, int, int]] = []  # columns that cells from above cover, and the first row that they don't reach
    stack: list[Element | str | None] = [table]
    while stack:
        e = stack.pop()
        if e is None:  # cells end with their group of rows
            above = []
        elif isinstance(e, str) or e.hidden():
            if isinstance(e, str) and e.strip():
                captions.append(_SPACES.sub(" ", e).strip())
        elif e.tag == "tr":
            above = sorted(s for s in above if s[2] > len(rows))
            row, column, passed, new = {}, 0, 0, []
            for c in e.children:
                if isinstance(c, Element) and not c.hidden():
                    while passed < len(above) and above[passed][0] <= column:
                        column = max(column, above[passed][1])
                        passed += 1
                    if text := " ".join(render(c).split()):
                        row[column] = text
                    end = column + (number(c.attributes.get("colspan"), 1000) or 1)
                    if (down := number(c.attributes.get("rowspan"), 65534) or 65534) > 1:  # 0 stands for all rows of the group
                        new.append((column, end, len(rows) + down))
                    column = end
                elif isinstance(c, str) and c.strip():
                    captions.append(" ".join(c.split()))
            above += new
            rows.append(row)
        elif e.tag in ("table", "thead", "tbody", "tfoot") and (e is table or e.tag != "table"):
            stack += [None, *reversed(e.children), None]
        else:
            captions += e.lines if e.tag == "table" else filter(None, render(e).split("\n"))
    widths: dict[int, int] = {}
    for row in rows:
        for column, text in row.items():
            widths[column] = max(widths.get(column, 0), width(text))
    ends = dict(zip(sorted(widths), accumulate(widths[c] + 2 for c in sorted(widths))))
    lines = []
    for row in filter(None, rows):
        line, at = [], 0
        for column, text in row.items():
            start = ends[column] - widths[column] - 2
            line += [" " * (start - at), text]
            at = start + width(text)
        lines.append("".join(line))
    return captions + lines


def render(root: Element) -> str:
    """All visible text below ``root``."""
    page = Page()
    # Each entry is an element or string to enter, or a function to call on leaving one. No recursion: pages can nest deeply.
    stack: list = list(reversed(root.children))
    lists: list[list] = []
    verbatim = 1 if root.tag in VERBATIM else 0
    while stack:
        e = stack.pop()
        if isinstance(e, str):
            if not verbatim:
                page.text(e)
            else:
                first, *more = e.expandtabs(8).replace("\r\n", "\n").split("\n")
                page.line.append(first)
                for line in more:
                    page.put("".join(page.line).rstrip())
                    page.line = [line]
            continue
        if callable(e):
            e()
            continue
        if e.hidden():
            continue
        if e.tag == "br":
            page.put("".join(page.line).rstrip(" "))
            page.line = []
            continue
        if e.tag == "img":
            page.text("" if e.unseen else e.attributes.get("alt") or "")
            continue
        spaced = e.tag in SPACED and not (e.tag in ("ul", "ol") and lists)
        if e.tag in BLOCKS:
            page.space() if spaced else page.end_line()
        if e.tag == "table":
            for line in e.lines:
                page.put(line)
            e.lines = []
            page.gap = 1
            continue

        def leave(e=e, spaced=spaced, indent=page.indent) -> None:
            nonlocal verbatim
            if e.tag in BLOCKS:
                page.space() if spaced else page.end_line()
            if e.tag in ("ul", "ol"):
                lists.pop()
            elif e.tag == "li":
                page.marker = ""
            verbatim -= e.tag in VERBATIM
            page.indent = indent

        stack.append(leave)
        if e.tag in ("ul", "ol"):
            lists.append([e.tag, number(e.attributes.get("start"), 10**9)])
            page.indent += "  " * (len(lists) > 1)
        elif e.tag == "li":
            kind = lists[-1] if lists else ["ul", 1]
            page.marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
            kind[1] += 1
        elif e.tag in ("dd", "blockquote"):
            page.indent += "  "
        verbatim += e.tag in VERBATIM
        children = e.children
        if e.tag in ("option", "optgroup") and (label := e.attributes.get("label")):
            children = [label] if e.tag == "option" else [label, *children]
        elif e.tag == "details" and "open" not in e.attributes:
            children = [c for c in children if isinstance(c, Element) and c.tag == "summary"][:1]
        elif e.tag in APART:
            children = [x for c in children for x in (" ", c, " ")]
        stack += reversed(children)
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def read_page(html: str | None) -> tuple[str, str | None]:
    """The visible text of a page and the language it declares; null and empty pages have no text."""
    if not html:
        return "", None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in reversed(builder.tables):  # inner tables first
        table.lines = table_lines(table)
    return render(builder.root), builder.language


def visible_text(html: str | None) -> str:
    """The text of a page; null and empty pages have none."""
    return read_page(html)[0]


def text_and_language(html: Column) -> Column:
    """A struct of a page's visible ``text`` and the ``language`` that its html tag declares, null if it doesn't."""
    @F.pandas_udf("text string, language string")
    def run(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_page(s) for s in sources], columns=["text", "language"], dtype=object)

    return run(html)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, all visible text (an existing ``text`` is replaced)."""
    @F.pandas_udf("string")
    def run(sources: pd.Series) -> pd.Series:
        return sources.map(visible_text)

    rows = pages.select(F.struct(*[pages[c] for c in pages.columns if c not in (html, "text")]).alias("row"), run(pages[html]).alias("text"))
    return rows.select("row.*", "text")
