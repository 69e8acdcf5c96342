"""The visible text of HTML pages, laid out roughly as a browser shows it."""

from __future__ import annotations

import html
import re
import textwrap
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)> | <[!?/][^>]*(?:>|\Z) | ([^<]+|<)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
SIMPLE_SELECTOR = re.compile(r"([a-z][a-z0-9]*|\*)?((?:[.#][\w-]+)*)", re.I)
DISPLAY = re.compile(r"(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?\s*", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
NEVER_SHOWN = frozenset("head script style title noscript iframe template noembed noframes audio video canvas object datalist".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr legend li listing main menu nav ol optgroup option p plaintext pre search section summary table ul xmp".split()
)
#: Blocks that an empty line sets apart from what stands around them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split())
LISTS = frozenset(("ul", "ol", "menu", "dir"))
#: Opening a tag ends these open elements, unless one of the second set lies between.
IMPLIED_END = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})),
    "a": ({"a"}, {"td", "th", "table"}),
}
#: What may stand in a head; any other tag and any text end it.
IN_HEAD = frozenset("head base link meta title noscript noframes style script template".split())
#: An end tag never closes elements outside the cell or table it stands in.
WALLS = frozenset(("td", "th", "caption", "table"))
#: Deeper elements stay at this depth, as browsers do it, so rendering needs no deep recursion.
MAX_DEPTH = 200
#: Text is wrapped at this width in the cells of tables with several columns.
MAX_COLUMN = 60
#: Nested tables and preformatted text aren't wrapped; past this width the cells after them go to the next line.
MAX_LINE = 1000


def _declared(style: str) -> dict[str, tuple[bool, str]]:
    """The display and visibility that a style sets: whether as important, and the value.  The last one counts."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in STYLE_COMMENT.sub("", style).split(";"):
        if m := DISPLAY.fullmatch(declaration.strip()):
            name, value = m[1].lower(), (m[3] is not None, m[2].lower())
            if value[0] or not found.get(name, (False,))[0]:
                found[name] = value
    return found


def _style_rules(text: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules that stand outside blocks such as ``@media``."""
    selectors, declarations, depth = "", "", 0
    for part in re.split("([{}])", STYLE_COMMENT.sub("", text)):
        if part == "{":
            depth += 1
        elif part == "}":
            depth -= depth > 0
            if not depth and not selectors.startswith("@"):
                yield selectors, declarations
        elif depth == 0:
            selectors = part.rpartition(";")[2].strip()
        elif depth == 1:
            declarations = part


class StyleSheet:
    """The rules of a page that show or hide elements by tag, class or id.

    Selectors that depend on other elements, and rules for some media only, don't count.
    """

    def __init__(self) -> None:
        self.rules: dict[str, list[tuple]] = {}
        self.count = 0

    def add(self, text: str) -> None:
        for selectors, declarations in _style_rules(text):
            declared = _declared(declarations)
            for selector in selectors.split(",") if declared else ():
                if (simple := SIMPLE_SELECTOR.fullmatch(selector.strip())) and simple[0]:
                    names = re.findall(r"[.#][\w-]+", simple[2])
                    tag = (simple[1] or "*").lower()
                    weight = (sum(n[0] == "#" for n in names), len(names), tag != "*")
                    self.count += 1
                    self.rules.setdefault(names[0] if names else tag, []).append((weight, self.count, tag, frozenset(names), declared))

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """The display and visibility of an element, as far as they are set."""
        if not self.rules and "style" not in attributes:
            return {}
        names = {f".{c}" for c in attributes.get("class", "").split()} | {f"#{attributes.get('id', '')}"}
        fits = [r for key in (*names, tag, "*") for r in self.rules.get(key, ()) if r[2] in ("*", tag) and r[3] <= names]
        found: dict[str, tuple[bool, str]] = {}
        for declared in [*(r[4] for r in sorted(fits, key=lambda r: r[:2])), _declared(attributes.get("style", ""))]:
            found |= {name: value for name, value in declared.items() if value[0] or not found.get(name, (False,))[0]}
        return {name: value for name, (_, value) in found.items()}


@dataclass
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)

    @property
    def hidden(self) -> bool:
        """Whether neither the element nor anything in it shows."""
        return (
            self.tag in NEVER_SHOWN
            or (self.tag == "dialog" and "open" not in self.attributes)
            or self.style.get("display", "none" if "hidden" in self.attributes else "") == "none"
        )

    def shown(self, around: bool) -> bool:
        """Whether its own text shows, given that of the element around it."""
        value = self.style.get("visibility", "inherit")
        return value == "visible" if value in ("visible", "hidden", "collapse") else around

    @property
    def closed(self) -> bool:
        """Whether only the summary shows."""
        return self.tag == "details" and "open" not in self.attributes


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
    return found


class OpenElements:
    """The elements that are still open, outermost first, with the places of each tag."""

    def __init__(self, root: Node) -> None:
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def innermost(self, tags) -> int:
        last = 0
        for tag in tags:
            if (places := self.places.get(tag)) and places[-1] > last:
                last = places[-1]
        return last

    def open(self, node: Node) -> None:
        """Open ``node``; past the depth limit its content joins what stands around it, unless it is hidden."""
        parent = self.nodes[-1]
        if len(self.nodes) >= MAX_DEPTH and not node.hidden and not node.closed:
            around = self.nodes[-2] if node.tag == "summary" and parent.closed else parent
            node = Node(node.tag, node.attributes, around.children, node.style)
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def close(self, tags, walls=frozenset()) -> bool:
        """Close the innermost open element among ``tags`` that no wall shields, and all within it."""
        at = self.innermost(tags)
        if not at or at < self.innermost(walls):
            return False
        if at >= MAX_DEPTH and (self.nodes[at].tag in BLOCK or self.nodes[at].tag in ("td", "th")):
            self.nodes[at].children.append(Node("div"))  # sets what follows apart
        for node in self.nodes[at:]:
            self.places[node.tag].pop()
        del self.nodes[at:]
        return True


def build_tree(source: str, sheet: StyleSheet | None = None) -> Node:
    """A tree of the page's elements, with the end tags that HTML lets authors leave out.

    Style sheets can stand anywhere, so a page that has some is read again once all are known.
    """
    known, found = sheet or StyleSheet(), StyleSheet()
    root = Node("#page")
    stack, at = OpenElements(root), 0
    while at < len(source):
        m = TOKEN.match(source, at)
        at = m.end()
        while stack.nodes[-1].tag == "head" and (m[4].strip(" \t\n\r\f") if m[4] else m[2] and not m[1] and m[2].lower() not in IN_HEAD):
            stack.close({"head"})
        if m[4]:
            stack.nodes[-1].children.append(html.unescape(m[4]))
            continue
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag != "br":
                stack.close({tag}, WALLS - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
                continue
        elif tag in IMPLIED_END:
            ends, walls = IMPLIED_END[tag]
            while stack.close(ends, walls):
                pass
        if tag in BLOCK and tag not in ("body", "option", "optgroup"):
            stack.close({"p"}, WALLS)
        if tag in ("td", "th") and stack.nodes[-1].tag in ("table", "thead", "tbody", "tfoot"):
            row = Node("tr")
            stack.nodes[-1].children.append(row)
            stack.open(row)
        attributes = _attributes(m[3]) if m[3] else {}
        node = Node(tag, attributes, style=known.of(tag, attributes))
        stack.nodes[-1].children.append(node)
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
            raw = source[at : end.start() if end else len(source)]
            node.children.append(html.unescape(raw) if tag == "textarea" else raw)
            if tag == "style":
                found.add(raw)
            at = end.end() if end else len(source)
        else:
            stack.open(node)
    return root if sheet or not found.rules else build_tree(source, found)


class Page:
    """Lines of text; keeps white space collapsed and blocks apart."""

    def __init__(self, width: int = 0) -> None:
        self.width = width  # where text is wrapped, 0 for nowhere
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False  # white space is due before the next word
        self.blank = False  # an empty line is due before the next line
        self.indent = ""
        self.marker = ""

    def text(self, value: str, kept: bool = False) -> None:
        if kept:
            first, *rest = value.expandtabs(8).split("\n")
            self.parts.append(first)
            for line in rest:
                self.end_line(force=True)
                self.parts.append(line)
            return
        words = re.split(r"[ \t\n\r\f]+", value)
        self.gap |= not words[0] and len(words) > 1
        for word in filter(None, words):
            if self.gap and self.parts:
                self.parts.append(" ")
            self.parts.append(word)
            self.gap = True
        if words[-1]:
            self.gap = False

    def end_line(self, force: bool = False) -> None:
        line = "".join(self.parts).rstrip()
        self.parts, self.gap = [], False
        if line or force:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            first = self.indent[: len(self.indent) - len(self.marker)] + self.marker
            if self.width and not force and len(line) > self.width:
                self.lines += textwrap.wrap(line, self.width, initial_indent=first, subsequent_indent=self.indent, break_long_words=False)
            else:
                self.lines.append((first + line).rstrip())
            self.marker = ""

    def space(self) -> None:
        self.end_line()
        self.blank = True


def _item_number(node: Node, name: str, default: int) -> int:
    value = node.attributes.get(name, "")
    return int(value) if re.fullmatch(r"-?\d{1,9}", value) else default


def _render(node: Node, page: Page, kept: bool = False, shown: bool = True) -> None:
    """Write the visible text below ``node``; ``kept`` keeps its white space, ``shown`` tells if its own text shows."""
    number = _item_number(node, "start", 1)
    for child in node.children:
        if isinstance(child, str):
            if shown and not node.closed:
                page.text(child, kept)
            continue
        tag = child.tag
        if child.hidden or (node.closed and tag != "summary"):
            continue
        visible = child.shown(shown)
        if tag == "br":
            page.end_line(force=True)
            continue
        if tag == "wbr":
            continue
        nested = tag in LISTS and node.tag == "li"
        apart = tag in SPACED and not nested
        if apart:
            page.space()
        elif tag in BLOCK:
            page.end_line()
        if tag == "table":
            for line in _table_lines(child, visible):
                page.parts = [line]
                page.end_line(force=True)
        elif tag == "li" or tag == "dd" or tag == "blockquote":
            outer = page.indent, page.marker
            if tag == "li":
                number = _item_number(child, "value", number)
            marker = (f"{number}. " if node.tag == "ol" else "- ") if tag == "li" and visible else ""
            number += 1
            page.indent, page.marker = page.indent + " " * (len(marker) or 2), marker
            _render(child, page, kept, visible)
            page.end_line()
            page.indent, page.marker = outer
        elif tag == "hr":
            page.text("---" if visible else "")
        elif tag != "img":
            _render(child, page, kept or tag in ("pre", "textarea", "listing", "xmp"), visible)
        if apart:
            page.space()
        elif tag in BLOCK:
            page.end_line()


def _rows(table: Node) -> Iterator[Node]:
    for child in table.children:
        if isinstance(child, str):
            if child.strip():
                yield Node("#text", children=[child])
        elif not child.hidden:
            if child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _number(node: Node, name: str) -> int:
    value = node.attributes.get(name, "")
    return min(1000, max(1, int(value))) if re.fullmatch(r"\d{1,9}", value) else 1


def _table_lines(table: Node, shown: bool) -> list[str]:
    """The table's rows with their cells under each other; other content stays on lines of its own."""
    several = any(sum(isinstance(c, Node) and not c.hidden for c in row.children) > 1 for row in _rows(table) if row.tag == "tr")
    width = MAX_COLUMN if several else 0
    rows: list[list[tuple[int, list[str]]]] = []  # each cell's first column and lines
    widths: dict[int, int] = {}
    taken: dict[int, int] = {}  # rows that a cell further up still covers, by column
    for row in _rows(table):
        if row.tag != "tr":
            rows.append([(0, render_tree(Node("#cell", children=[row]), shown))])
            continue
        cells, column = [], 0
        covered, taken = taken, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row.children:
            if isinstance(cell, str) and not cell.strip() or isinstance(cell, Node) and cell.hidden:
                continue
            while column in covered:
                column += 1
            inner, visible = (cell, cell.shown(row.shown(shown))) if isinstance(cell, Node) else (Node("#cell", children=[cell]), shown)
            lines = render_tree(inner, visible, width)
            cells.append((column, lines))
            across, down = (_number(cell, "colspan"), _number(cell, "rowspan")) if isinstance(cell, Node) else (1, 1)
            taken |= {c: down - 1 for c in range(column, column + across) if down > 1}
            if across == 1:
                widths[column] = max([widths.get(column, 0), *(min(len(x), MAX_LINE) for x in lines)])
            column += across
        rows.append(cells)
    starts, at = {}, 0
    for column in range(max((c for cells in rows for c, _ in cells), default=-1) + 1):
        starts[column] = at
        at += widths[column] + 2 if widths.get(column) else 0
    out: list[str] = []
    for cells in rows:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if i < len(lines) and lines[i]:
                    if line and len(line) + 2 > starts[column]:
                        out.append(line)
                        line = ""
                    line = line.ljust(starts[column]) + lines[i]
            out.append(line)
    return out


def render_tree(node: Node, shown: bool = True, width: int = 0) -> list[str]:
    page = Page(width)
    _render(node, page, shown=shown)
    page.end_line()
    while page.lines and not page.lines[-1]:
        page.lines.pop()
    return page.lines


def visible_text(source: str | None) -> str:
    """All text that a reader of the page sees, without scripts; empty for a missing page.

    Inline styles and simple rules of the page's own style sheets can hide text and show it again.  Paragraphs, headings, lists and tables are set apart by empty lines.  List
    items have markers and are indented by depth.  Table cells are aligned in columns.
    """
    return "\n".join(render_tree(build_tree(source or ""))).strip("\n")


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(page.as_py()) for page in batch["html"]]
        yield pa.record_batch({"id": batch["id"], "text": pa.array(texts, pa.string())})


def render_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and the visible ``text`` of each page.

    A missing or empty page has an empty text; repeated rows stay; an empty
    table gives an empty result; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_text_batches, "id long, text string").withColumnRenamed("id", "page_id")
