"""Visible text of web pages, laid out as a browser would show it.

The page is read into a tree, closing elements that HTML lets authors leave open. Hidden
elements are left out; everything else that a reader would see stays, menus and footers
too. Paragraphs keep their spacing, list items their markers and indent, preformatted text
its white space, and the cells of a table stand in aligned columns.

Time and text grow in proportion to the page, whatever it holds. So a tag is never looked at
twice, a very wide cell runs over instead of widening its column, and lists, quotes and tables
are indented only down to a given depth.

A null page has null text; an empty page, or one that shows nothing, has an empty text.
Broken markup never fails: what can't be a tag is text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, chain
from typing import Any

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "audio", "video", "canvas", "svg"}
#: Blank lines that a block asks for around itself; other elements flow within a line.
BLOCKS = dict.fromkeys("address article aside div fieldset footer form header legend li main nav section dt dd option body html tr caption details summary figcaption".split(), 0)
BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split(), 1)
#: For a start tag: the open elements that it closes, and those that stop the search.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: For a part of a table: the open elements that can hold it. All others in the table end before it.
HOLDERS = {
    **dict.fromkeys(("td", "th"), {"tr", "thead", "tbody", "tfoot", "table"}),
    "tr": {"thead", "tbody", "tfoot", "table"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"table"}),
}
#: What may stand in a head. Anything else ends it, as its end tag may be left out.
HEAD = {"base", "link", "meta", "title", "noscript", "noframes", "style", "script", "template"}
SPACE = " \t\n\r\f"
SCOPE = {"td", "th", "table", "button", "object", "html"}
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
#: How deep lists, quotes and tables are indented unless the caller says otherwise; all of a page's text may lie that deep.
INDENTS = 150
#: The widest cell that makes its column wider, the most spaces before a cell, and the most columns or rows of a merged cell.
WIDEST, SPACES, MERGED = 40, 126, 50

OPENING = re.compile(r"<(/?)([a-zA-Z][^ \t\n\r\f/>]*)")
#: The rest of a tag: a quoted value may hold a ">", a quote that is never closed is a character like others.
WITHIN = re.compile(r"""(?:[^>=]+|=[ \t\n\r\f]*(?:"[^"]*"|'[^']*')?)*+""")
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/=][^ \t\n\r\f/=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*("[^"]*"|'[^']*'|[^ \t\n\r\f]*))?""")
#: Elements that hold text only, up to their end tag, and those of them in which "&amp;" is an ampersand.
RAW, ESCAPED = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}, {"textarea", "title"}
NUMBER = re.compile(r"\s*([-+]?[0-9]{1,9})")


def _number(text: str | None, otherwise: int) -> int:
    found = NUMBER.match(text or "")
    return int(found.group(1)) if found else otherwise


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in HIDDEN or "hidden" in a or (self.tag == "input" and a.get("type") == "hidden") or bool(UNSEEN.search(a.get("style") or ""))


class _Builder:
    """Builds the tree; ``open`` holds the elements from the root to where text goes now."""

    def __init__(self) -> None:
        self.open = [Element("html")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements below the root, by tag

    def _innermost(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of ``tags``; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _cut(self, start: int) -> None:
        for element in self.open[start:]:
            self.places[element.tag].pop()
        del self.open[start:]

    def _close(self, tags: set[str], stops: set[str]) -> None:
        at = self._innermost(tags)
        if at and at >= self._innermost(stops):
            self._cut(at)

    def _clear(self, holders: set[str]) -> None:
        """Closes what is open within the innermost of ``holders``."""
        if at := self._innermost(holders):
            self._cut(at + 1)

    def read(self, page: str) -> None:
        """Reads a page from its beginning to its end, once."""
        last, last_comment, quotes = page.rfind(">"), page.rfind("-->"), True
        done = at = 0  # what is read, and where the next tag may begin
        while 0 <= (start := page.find("<", at)) < last:
            opening = OPENING.match(page, start)
            if opening and quotes:
                end = WITHIN.match(page, opening.end()).end()
                quotes = end < len(page)  # or quotes are so broken that they can't be told from text
            if opening and not quotes:
                end = page.find(">", start)
            elif not opening:
                if page[start + 1] not in "!?/":
                    at = start + 1
                    continue
                comment = page.startswith("<!--", start) and start + 4 <= last_comment
                end = page.find("-->", start + 4) + 2 if comment else page.find(">", start)
            if start > done:
                self.handle_data(unescape(page[done:start]))
            done = at = end + 1
            if opening:
                done = at = self._tag(page, *opening.groups(), page[opening.end() : end], at)
        if done < len(page):
            self.handle_data(unescape(page[done:]))

    def _tag(self, page: str, slash: str, tag: str, rest: str, at: int) -> int:
        """Takes a tag that ends before ``at``, and what can only be its text. Returns where that ends."""
        tag = tag.lower()
        if slash:
            self.handle_endtag(tag)
            return at
        attributes = {}
        for name, value in ATTRIBUTE.findall(rest):
            value = value[1:-1] if len(value) > 1 and value[0] in "\"'" and value[0] == value[-1] else value
            attributes.setdefault(name.lower(), unescape(value))
        self.handle_starttag(tag, attributes)
        if rest.endswith("/"):
            if tag not in VOID:
                self.handle_endtag(tag)
        elif tag in RAW:
            end = re.compile(rf"</{tag}(?=[ \t\n\r\f/>])", re.I).search(page, at)
            text = page[at : end.start() if end else len(page)]
            if text:
                self.handle_data(unescape(text) if tag in ESCAPED else text)
            return at + len(text)
        return at

    def handle_starttag(self, tag: str, attributes: dict[str, str]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD:
            self._cut(len(self.open) - 1)
        if tag in BLOCKS:
            self._close({"p"}, SCOPE)
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        if tag in HOLDERS:
            self._clear(HOLDERS[tag])
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in {"table", "html", "body"} else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(SPACE):
            self._cut(len(self.open) - 1)
        self.open[-1].children.append(data)


class _Layout:
    """Lines of text with the blank lines that blocks ask for between them. ``indents`` is how much deeper it may be indented."""

    def __init__(self, preformatted: bool, indents: int) -> None:
        self.preformatted, self.indents = preformatted, indents
        self.lines: list[str] = []
        self.line, self.gap = "", 0

    def text(self, words: str) -> None:
        if self.preformatted:
            first, *others = words.split("\n")
            self.line += first
            for other in others:
                self.feed()
                self.line = other
            return
        words = re.sub(r"[ \t\n\r\f]+", " ", words)
        self.line += words.lstrip(" ") if not self.line or self.line.endswith(" ") else words

    def end(self, gap: int = 0) -> None:
        """Ends the line, if it has text, and asks for blank lines before the next."""
        if self.line if self.preformatted else self.line.strip(" "):
            self.feed()
        self.line, self.gap = "", max(self.gap, gap)

    def feed(self) -> None:
        """Ends the line, even an empty one."""
        self.put([self.line if self.preformatted else self.line.rstrip(" ")])
        self.line = ""

    def put(self, lines: list[str]) -> None:
        self.lines += [""] * (self.gap if self.lines else 0) + lines
        self.gap = 0


#: A step of the layout. It yields the steps that it needs done first and gets their results.
Step = Generator["Step", Any, Any]


def _run(step: Step) -> Any:
    """The result of a step. Steps wait in a list, so that elements can be nested to any depth."""
    waiting, result = [step], None
    while waiting:
        try:
            step = waiting[-1].send(result)
        except StopIteration as done:
            waiting.pop()
            result = done.value
        else:
            waiting.append(step)
            result = None
    return result


def _lay(element: Element, out: _Layout) -> Step:
    number = _number(element.attributes.get("start"), 1)
    for child in element.children:
        if isinstance(child, str):
            out.text(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.feed()
        elif child.tag == "img":
            out.text(child.attributes.get("alt") or "")
        elif child.tag == "li":
            number = _number(child.attributes.get("value"), number)
            yield _indented(child, out, f"{number}. " if element.tag == "ol" else "- ")
            number += 1
        elif child.tag in ("dd", "blockquote"):
            yield _indented(child, out, "  ", BLOCKS[child.tag])
        elif child.tag == "pre" and not out.preformatted:
            out.end(1)
            lines = yield _lines(child, True, out.indents)
            if text := "\n".join(lines).strip("\n"):
                out.put(text.split("\n"))
            out.end(1)
        elif child.tag == "table":
            out.end(1)
            yield _table(child, out)
            out.end(1)
        elif child.tag in BLOCKS:
            out.end(BLOCKS[child.tag])
            yield _lay(child, out)
            out.end(BLOCKS[child.tag])
        else:
            yield _lay(child, out)


def _lines(element: Element, preformatted: bool, indents: int) -> Step:
    own = _Layout(preformatted, indents)
    yield _lay(element, own)
    own.end()
    return own.lines


def _indented(element: Element, out: _Layout, mark: str, gap: int = 0) -> Step:
    out.end(gap)
    if not out.indents:
        yield _lay(element, out)
    elif lines := (yield _lines(element, out.preformatted, out.indents - 1)):
        out.put([mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])])
    out.end(gap)


def _placed(rows: list[list[Element]]) -> list[list[tuple[int, Element, bool]]]:
    """The cells of each row with their first column and whether they have just one. Merged cells keep their columns in the rows below."""
    placed, taken = [], {}
    for row in rows:
        cells, column = [], 0
        for cell in row:
            while taken.get(column):
                column += 1
            wide, high = (min(max(1, _number(cell.attributes.get(name), 1)), MERGED) for name in ("colspan", "rowspan"))
            cells.append((column, cell, wide == 1))
            taken |= dict.fromkeys(range(column, column + wide), high)
            column += wide
        taken = {column: high - 1 for column, high in taken.items() if high > 1}
        placed.append(cells)
    return placed


def _table(table: Element, out: _Layout) -> Step:
    """The rows of a table, with columns as wide as their widest cell up to ``WIDEST``. What stands outside the cells comes first."""
    rows, groups, loose = [], [table], Element("div")
    while groups:
        for child in groups.pop(0).children:
            if isinstance(child, str):
                loose.children.append(child)
            elif child.hidden:
                continue
            elif child.tag in ("thead", "tbody", "tfoot"):
                groups.append(child)
            elif child.tag == "tr":
                cells = [part for part in child.children if isinstance(part, Element) and part.tag in ("td", "th")]
                loose.children += [part for part in child.children if isinstance(part, str) or part.tag not in ("td", "th")]
                rows.append([cell for cell in cells if not cell.hidden])
            elif child.tag in ("td", "th"):
                loose.children.append(Element("div", children=[child]))
            elif child.tag not in ("col", "colgroup"):
                loose.children.append(child)
    if out.preformatted:  # the space between the parts of a table is never shown
        loose.children = [part for part in loose.children if isinstance(part, Element) or part.strip(SPACE)]
    yield _lay(loose, out)
    out.end()
    if not out.indents:
        for cell in chain(*rows):
            yield _lay(cell, out)
            out.end()
        return
    widths: defaultdict[int, int] = defaultdict(int)
    laid = []
    for row in _placed(rows):
        laid.append([])
        for column, cell, single in row:
            lines = yield _lines(cell, out.preformatted, out.indents - 1)
            laid[-1].append((column, lines))
            widths[column] = max(widths[column], *(len(line) for line in lines if single and len(line) <= WIDEST), 0)
    starts = list(accumulate((widths[column] + 2 for column in range(max(widths, default=0))), initial=0))
    for cells in laid:
        at = 0
        while cells := [(column, lines) for column, lines in cells if at < len(lines)]:
            line, length = [], 0
            for column, lines in cells:
                space = min(max(starts[column] - length, 2 if length else 0), SPACES)
                line += [" " * space, lines[at]]
                length += space + len(lines[at])
            out.put(["".join(line).rstrip()])
            at += 1


def render(html: str | None, indents: int = INDENTS) -> str | None:
    """The visible text of one page. Lists, quotes and tables nested deeper than ``indents`` are indented no further."""
    if html is None:
        return None
    builder = _Builder()
    builder.read(html)
    return "\n".join(_run(_lines(builder.open[0], False, indents))).strip("\n")


@F.pandas_udf(StringType())
def visible_text(pages: pd.Series) -> pd.Series:
    """The visible text of a column of pages."""
    return pd.Series([render(page) for page in pages], dtype=object)
