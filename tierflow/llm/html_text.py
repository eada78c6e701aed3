"""The visible text of web pages, laid out as a browser would show it.

Tags are read once from left to right. A stack of open elements supplies the
end tags that authors leave out; text of hidden elements is skipped. Blocks
start new lines, lists get their marks, and the cells of a table are lined up
in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import small_batches

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# After so many tags with unbalanced quotes, a page's tags end at the next ">" whatever the quotes say.
UNBALANCED = 100
SPACE = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
MAY_HIDE = re.compile("hidden|style", re.I)
START_NUMBER = re.compile(r"\s*([+-]?\d{1,9})")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style xmp iframe noembed noframes textarea title".split())
HIDDEN = frozenset("head script style title template noscript noembed noframes iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that are not shown.
UNSEEN_PARTS = frozenset("defs desc metadata symbol clippath mask annotation annotation-xml".split())
# Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset hr menu".split())
BLOCKS = SPACED | frozenset("address article aside body center dd details dialog div dt footer form header hgroup html legend li main "
                            "nav search section summary figcaption caption option optgroup".split())
# A start tag ends these open elements, looked for up to the nearest of the elements that bound them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "thead": ({"tbody", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}), "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
SCOPES = frozenset("table td th caption html object select".split())


def attributes_of(tag: str) -> dict[str, str]:
    """Attributes of a start tag by lower-cased name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def hides(tag: str) -> bool:
    """Whether the attributes of a start tag hide its element."""
    if not MAY_HIDE.search(tag):
        return False
    found = attributes_of(tag)
    style = {name.strip().lower(): value.lower().replace("!important", "").strip()
             for name, _, value in (part.partition(":") for part in found.get("style", "").split(";"))}
    return "hidden" in found or style.get("display") == "none" or style.get("visibility") in ("hidden", "collapse")


class Flow:
    """Lines of text in one column: the page, or one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.blank = True
        self.indent = ""
        self.mark = ""

    def text(self, value: str, keep: bool = False) -> None:
        if keep:
            first, *rest = value.expandtabs(8).split("\n")
            self._put(first)
            for more in rest:
                self.end_line(force=True)
                self._put(more)
            self.blank = value[-1] in " \n"
            return
        value = SPACE.sub(" ", value)
        if self.blank:
            value = value.lstrip(" ")
        if value:
            self._put(value)
            self.blank = value[-1] == " "

    def _put(self, value: str) -> None:
        if value and not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = 0
            self.line.append((self.indent[:-len(self.mark)] if self.mark else self.indent) + self.mark)
            self.mark = ""
        if value:
            self.line.append(value)

    def end_line(self, force: bool = False) -> None:
        if self.line or force:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.blank = True

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def result(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def line_up(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines with every column as wide as its widest cell."""
    rows = [row for row in rows if any(row)]
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in enumerate(row):
            widths[column] = max([widths.get(column, 0), *map(len, cell)])
    return ["  ".join((cell[line] if line < len(cell) else "").ljust(widths[column]) for column, cell in enumerate(row)).rstrip()
            for row in rows for line in range(max(map(len, row)))]


class Page:
    """Open elements and the column of text that each writes to."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open: list[tuple[str, object]] = []
        self.names: Counter[str] = Counter()
        self.hidden = self.kept = 0
        self.lists: list[list] = []
        self.tables: list[tuple[Flow, list]] = []

    def in_drawing(self) -> bool:
        """Whether a drawing or formula is open, where a tag can end its own element."""
        return self.names["svg"] + self.names["math"] > 0

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.close_until({"p"}, SCOPES)
        if name in IMPLIED_END:
            ends, bounds = IMPLIED_END[name]
            while self.close_until(ends, bounds | {"table"}):
                pass
        hide = name in HIDDEN or name in UNSEEN_PARTS and self.in_drawing() or bool(attributes) and hides(attributes)
        if name in VOID:
            if not self.hidden and not hide and name in ("br", "hr"):
                self.flow.end_line(force=name == "br") if name == "br" else self.flow.block(True)
            return
        state: object = None
        self.hidden += hide
        if not self.hidden:
            if name in BLOCKS:
                self.flow.block(name in SPACED and not (name in ("ul", "ol") and self.lists))
            if name in ("ul", "ol", "menu"):
                number = START_NUMBER.match(attributes_of(attributes).get("start", "")) if name == "ol" else None
                self.lists.append([name, int(number[1]) if number else 1])
                state = self.flow.indent
            elif name in ("li", "dd", "blockquote"):
                state = self.flow.indent
                mark = "  "
                if name == "li":
                    kind = self.lists[-1] if self.lists else ["ul", 1]
                    mark = f"{kind[1]}. " if kind[0] == "ol" else "- "
                    kind[1] += 1
                    self.flow.mark = mark
                self.flow.indent += " " * len(mark)
            elif name in ("pre", "textarea"):
                self.kept += 1
            elif name == "table":
                self.tables.append((self.flow, []))
            elif name == "tr" and self.tables:
                self.tables[-1][1].append([])
            elif name in ("td", "th") and self.tables:
                if not self.tables[-1][1]:
                    self.tables[-1][1].append([])
                state, self.flow = self.flow, Flow()
        self.open.append((name, (hide, self.hidden > 0, state)))
        self.names[name] += 1

    def close_until(self, names: set[str] | frozenset[str], bounds: set[str] | frozenset[str]) -> bool:
        """End the nearest open element of ``names`` and all inside it, if no element of ``bounds`` is nearer."""
        if not any(self.names[name] for name in names):
            return False
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in names:
                while len(self.open) > depth:
                    self.close()
                return True
            if name in bounds:
                return False
        return False

    def close(self) -> None:
        name, (hide, unseen, state) = self.open.pop()
        self.names[name] -= 1
        self.hidden -= hide
        if unseen:
            return
        if name in BLOCKS and name != "table":
            self.flow.block(name in SPACED and not (name in ("ul", "ol") and len(self.lists) > 1))
        if name in ("ul", "ol", "menu"):
            self.lists.pop()
        elif name in ("li", "dd", "blockquote"):
            self.flow.indent, self.flow.mark = state, ""
        elif name in ("pre", "textarea"):
            self.kept -= 1
        elif name in ("td", "th") and state is not None:
            self.tables[-1][1][-1].append(self.flow.result())
            self.flow = state
        elif name == "table":
            self.flow, rows = self.tables.pop()
            self.flow.block(True)
            for line in line_up(rows):
                self.flow.text(line, keep=True)
                self.flow.end_line()
            self.flow.block(True)

    def text(self, value: str) -> None:
        if not self.hidden and value:
            self.flow.text(html.unescape(value) if "&" in value else value, self.kept > 0)


def visible_text(source: str) -> str:
    """The text that a reader of the page sees, without scripts, comments and hidden elements."""
    page, at, unbalanced, last = Page(), 0, 0, source.rfind(">")
    while at < len(source):
        bracket = source.find("<", at)
        if bracket < 0:
            page.text(source[at:])
            break
        if bracket > at:
            page.text(source[at:bracket])
        if source.startswith("<!--", bracket):
            end = source.find("-->", bracket + 4)
            at = end + 3 if end >= 0 else len(source)
            continue
        if source[bracket + 1:bracket + 2] in ("!", "?"):
            end = source.find(">", bracket)
            at = end + 1 if end >= 0 else len(source)
            continue
        tag = TAG.match(source, bracket) if unbalanced < UNBALANCED and bracket < last else None
        if tag:
            closing, name, attributes, at = tag[1], tag[2], tag[3], tag.end()
        else:
            tag, end = TAG_NAME.match(source, bracket), source.find(">", bracket) if bracket < last else -1
            if not tag or end < 0:
                page.text("<")
                at = bracket + 1
                continue
            unbalanced += 1
            closing, name, attributes, at = tag[1], tag[2], source[tag.end():end], end + 1
        name = name.lower()
        if not closing:
            page.start(name, attributes)
            if attributes.endswith("/") and name not in VOID and page.in_drawing():
                page.close()
            elif name in RAW:
                end = re.compile(f"</{name}[\\s/>]", re.I).search(source, at)
                inside = source[at:end.start() if end else len(source)]
                page.text(inside.removeprefix("\n") if name == "textarea" else inside)
                at = end.start() if end else len(source)
        elif name == "br":
            page.start("br", "")
        else:
            page.close_until({name}, SCOPES - {name} if name not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else {"table"} - {name})
    while page.open:
        page.close()
    return "\n".join(page.flow.result())


def render_pages(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the visible text of the page in column ``source``.

    Every row stays. A missing page has empty text; a column named ``text`` is
    replaced. Unclosed comments and scripts hide the rest of a page, and a
    "<" that begins no tag is text.
    """
    small_batches()

    @F.arrow_udf("string")
    def rendered(sources: pa.Array) -> pa.Array:
        return pa.array([visible_text(x.as_py() or "") for x in sources], pa.string())
    return pages.withColumn("text", rendered(F.col(source)))


def page_texts(spark, folder: str) -> DataFrame:
    """All pages with their visible text."""
    return render_pages(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text")
