"""Small browser-like HTML tree for the page extraction tasks.

Spark has no HTML parser, so extraction runs this helper inside Arrow-batched
Python tasks.  It follows the tree-construction rules of browsers that decide
where content ends up on a page:

* ``html``, ``head``, ``body``, ``tbody`` and ``tr`` exist even if the page
  leaves their tags out, and the end tags that HTML makes optional are implied;
* an end tag closes only what is open around it within the same cell, table or
  template, and a stray one is ignored;
* misplaced content of a table stands before the table;
* formatting such as ``b`` or ``a`` that is still open, or closed in the wrong
  order, goes on in the elements after it;
* scripts, styles, frames and titles hold text, whatever tags it seems to
  hold, and what a ``template`` holds is not part of the page;
* inside ``svg`` and ``math`` a self-closing tag closes itself;
* a page that breaks off keeps everything before the tag it breaks off in.

Only tree building and the few selector forms the extractors need live here;
the offer rules themselves are Spark expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import escape, unescape
from html.entities import html5


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


VOID = _names("area base br col embed hr img input link meta param source track wbr")
#: Elements whose content is text; in the second group character references count.
RAW_TEXT = _names("script style xmp iframe noembed noframes noscript")
ESCAPABLE_TEXT = _names("title textarea")
IN_HEAD = _names("base link meta title noscript noframes style script template")
HEADINGS = _names("h1 h2 h3 h4 h5 h6")
#: Start tags that close an open ``p``.
CLOSES_P = HEADINGS | _names(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form header hgroup hr li"
    " listing main menu nav ol p plaintext pre search section summary table ul xmp"
)
TABLE_ROWS = _names("tbody tfoot thead")
TABLE_FRAME = TABLE_ROWS | _names("table tr")
CELLS = _names("td th")
TABLE_PARTS = TABLE_ROWS | CELLS | _names("caption col colgroup tr")
#: An end tag never closes an element outside these.
SCOPE = CELLS | _names("applet caption html marquee object table template")
#: Elements that the end tag of an inline element never closes.
SPECIAL = (
    CLOSES_P | TABLE_PARTS | SCOPE | VOID | RAW_TEXT | ESCAPABLE_TEXT | _names("body button frame frameset head select")
)
#: Formatting that goes on in later elements until its end tag.
FORMATTING = _names("a b big code em font i nobr s small strike strong tt u")
FOREIGN = _names("svg math")
#: HTML that can't stand in ``svg`` or ``math`` and so ends them.
ENDS_FOREIGN = HEADINGS | _names(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre ruby s small span strong"
    " strike sub sup table tt u ul var"
)
#: Elements inside ``svg`` or ``math`` that hold HTML again.
HTML_AGAIN = _names("foreignobject desc annotation-xml mi mo mn ms mtext")

#: A tag ends at the first ``>`` outside a quoted value; quotes count only after ``=``.
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])))*+)>""")
TAG_START = re.compile("</?[A-Za-z]")
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s]*)))?""")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![A-Za-z]))[^>]*(?:>|\Z)", re.S)
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;?(?!=))")
SPACE = " \t\n\r\f"


def _attribute_text(value: str) -> str:
    """Decode character references as in attributes, where ``&copy=1`` stays as it is."""
    def decoded(m: re.Match) -> str:
        return unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0]

    return REFERENCE.sub(decoded, value) if "&" in value else value


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "content", "classes", "foreign")

    def __init__(self, tag: str, attrs: dict[str, str] | None = None, foreign: bool = False):
        self.tag = tag
        self.attrs = attrs or {}
        self.parent: Node | None = None
        self.children: list[Node | str] = []
        #: Where parsed content goes; that of a template is not among the children.
        self.content: list[Node | str] = [] if tag == "template" and not foreign else self.children
        self.foreign = foreign
        self.classes = frozenset(self.attrs.get("class", "").split())

    # -- navigation --------------------------------------------------------

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def texts(self) -> list[str]:
        """Direct text children, as a selector's ``::text`` returns them."""
        return [c for c in self.children if isinstance(c, str)]

    def ancestors(self) -> Iterator[Node]:
        node = self.parent
        while node is not None:
            yield node
            node = node.parent

    # -- serialisation -----------------------------------------------------

    def outer_html(self) -> str:
        out: list[str] = []
        stack: list[Node | str | tuple[str]] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, tuple):  # already in HTML
                out.append(item[0])
            elif isinstance(item, str):
                out.append(escape(item, quote=False))
            else:
                attrs = "".join(f' {name}="{escape(value)}"' for name, value in item.attrs.items())
                out.append(f"<{item.tag}{attrs}>")
                if item.tag not in VOID:
                    stack.append((f"</{item.tag}>",))
                    raw = item.tag in RAW_TEXT and not item.foreign
                    stack.extend((c,) if raw and isinstance(c, str) else c for c in reversed(item.content))
        return "".join(out)


class _Builder:
    """The elements that are open while a page is read, outermost first, and the formatting to go on with."""

    def __init__(self) -> None:
        self.html, self.head, self.body = Node("html"), Node("head"), Node("body")
        self.root = Node("#document")
        self._append(self.root, self.html)
        self._append(self.html, self.head)
        self.open = [self.html]
        self.counts = Counter(["html"])
        self.formatting: list[Node | None] = []  # None stands for the start of a cell or template
        self.new_text = False

    # -- inserting ---------------------------------------------------------

    @staticmethod
    def _append(parent: Node, node: Node, before: Node | None = None) -> None:
        node.parent = parent
        parent.content.insert(parent.content.index(before) if before else len(parent.content), node)

    def _place(self, parent: Node, tag: str) -> tuple[Node, Node | None]:
        """Where content with this tag goes if ``parent`` is open: before the table if a table can't hold it."""
        if parent.tag not in TABLE_FRAME or tag in TABLE_PARTS or tag in ("script", "style", "template"):
            return parent, None
        table = next((n for n in reversed(self.open) if n.tag in ("table", "template")), None)
        if table is None or table.tag == "template" or table.parent is None:
            return parent, None
        return table.parent, table

    def insert(self, tag: str, attrs: dict[str, str] | None = None, foreign: bool = False) -> Node:
        node = Node(tag, attrs, foreign)
        parent, before = self._place(self.open[-1], tag)
        self._append(parent, node, before)
        return node

    def push(self, node: Node) -> None:
        self.open.append(node)
        self.counts[node.tag] += 1

    def pop_to(self, size: int) -> None:
        for node in self.open[size:]:
            self.counts[node.tag] -= 1
            if node.tag in CELLS or node.tag in ("caption", "template"):
                while self.formatting and self.formatting.pop() is not None:
                    pass
        del self.open[size:]

    def find(self, tags: Collection[str], walls: Collection[str] = SCOPE) -> int:
        """The place of the innermost open element among ``tags`` that no wall shields, else 0."""
        if any(self.counts[tag] for tag in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in tags:
                    return i
                if self.open[i].tag in walls:
                    break
        return 0

    def close(self, tags: Collection[str], walls: Collection[str] = SCOPE) -> bool:
        at = self.find(tags, walls)
        if at:
            self.pop_to(at)
        return at > 0

    def start_body(self) -> None:
        if self.body.parent is None:
            self._append(self.html, self.body)
            self.push(self.body)

    # -- text --------------------------------------------------------------

    def text(self, data: str) -> None:
        if len(self.open) == 1:
            if self.body.parent is None and not data.strip(SPACE):
                return
            self.start_body()
        if self.open[-1].tag in TABLE_FRAME and not data.strip(SPACE):
            parent, before = self.open[-1], None
        else:
            if not self.open[-1].foreign:
                self.resume_formatting()
            parent, before = self._place(self.open[-1], "#text")
        at = parent.content.index(before) if before else len(parent.content)
        if at and isinstance(parent.content[at - 1], str) and not self.new_text:
            parent.content[at - 1] += data
        else:
            parent.content.insert(at, data)
        self.new_text = False

    # -- formatting --------------------------------------------------------

    def resume_formatting(self) -> None:
        """Open again the formatting that an earlier element closed before its own end tag."""
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and self.formatting[at - 1] not in self.open:
            at -= 1
        for i in range(at, len(self.formatting)):
            self.formatting[i] = self.insert(self.formatting[i].tag, self.formatting[i].attrs)
            self.push(self.formatting[i])

    def start_formatting(self, node: Node) -> None:
        """Remember ``node``; of equal formatting only the last three count."""
        equal = []
        for i in range(len(self.formatting) - 1, -1, -1):
            if self.formatting[i] is None:
                break
            if (self.formatting[i].tag, self.formatting[i].attrs) == (node.tag, node.attrs):
                equal.append(i)
        if len(equal) > 2:
            del self.formatting[equal[-1]]
        self.formatting.append(node)

    def _open_formatting(self, tag: str) -> Node | None:
        for node in reversed(self.formatting):
            if node is None or node.tag == tag:
                return node
        return None

    def end_formatting(self, tag: str) -> None:
        """Close formatting, also where it began outside a block that is still open.

        The block then leaves the formatting, and what it held so far is wrapped in a copy.
        """
        for _ in range(8):
            node = self._open_formatting(tag)
            if node is None:
                self.end_other(tag)
                return
            if node not in self.open:
                self.formatting.remove(node)
                return
            at = self.open.index(node)
            if any(n.tag in SCOPE for n in self.open[at + 1 :]):
                return
            block = next((i for i in range(at + 1, len(self.open)) if self.open[i].tag in SPECIAL), None)
            if block is None:
                self.pop_to(at)
                self.formatting.remove(node)
                return
            self._split(node, at, block)

    def _split(self, node: Node, at: int, block_at: int) -> None:
        block, outer = self.open[block_at], self.open[at - 1]
        mark, inner = self.formatting.index(node), block
        for i in range(block_at - 1, at, -1):
            between = self.open[i]
            if between not in self.formatting or block_at - i > 3:
                if between in self.formatting:
                    mark -= self.formatting.index(between) < mark
                    self.formatting.remove(between)
                self.counts[between.tag] -= 1
                del self.open[i]
                continue
            copy = Node(between.tag, between.attrs)
            place = self.formatting.index(between)
            self.formatting[place] = self.open[i] = copy
            if inner is block:
                mark = place + 1
            self._move(inner, copy)
            inner = copy
        self._move(inner, *self._place(outer, inner.tag))
        copy = Node(node.tag, node.attrs)
        copy.content.extend(block.content)
        for child in copy.content:
            if isinstance(child, Node):
                child.parent = copy
        block.content.clear()
        self._append(block, copy)
        mark -= self.formatting.index(node) < mark
        self.formatting.remove(node)
        self.formatting.insert(mark, copy)
        self.open.remove(node)
        self.open.insert(self.open.index(block) + 1, copy)

    def _move(self, node: Node, parent: Node, before: Node | None = None) -> None:
        if node.parent is not None:
            node.parent.content.remove(node)
        self._append(parent, node, before)

    # -- tags --------------------------------------------------------------

    def start(self, tag: str, attrs: dict[str, str], self_closing: bool) -> bool:
        """Take a start tag; True if the text after it belongs to the element as it stands."""
        here = self.open[-1]
        if here.foreign and here.tag not in HTML_AGAIN:
            if tag not in ENDS_FOREIGN:
                node = self.insert(tag, attrs, foreign=True)
                if not self_closing:
                    self.push(node)
                return False
            while self.open[-1].foreign and self.open[-1].tag not in HTML_AGAIN:
                self.pop_to(len(self.open) - 1)
        if tag in ("html", "head", "body"):
            if tag == "body":
                self.start_body()
            node = {"html": self.html, "head": self.head, "body": self.body}[tag]
            node.attrs = attrs | node.attrs
            node.classes = frozenset(node.attrs.get("class", "").split())
            return False
        if len(self.open) == 1:
            if tag in IN_HEAD:
                node = Node(tag, attrs)
                self._append(self.head, node)
                return self._opened(node)
            self.start_body()
        if tag in TABLE_PARTS:
            if not self._start_table_part(tag):
                return False
        elif tag == "table" and self.open[-1].tag in TABLE_FRAME:
            self.close({"table"}, {"template"})
        elif tag in CLOSES_P:
            self.close({"p"}, SCOPE | {"button"})
            self._close_siblings(tag)
        elif tag == "form" and self.counts["form"] and not self.counts["template"]:
            return False
        elif tag == "button":
            self.close({"button"})
        elif tag in ("option", "optgroup"):
            self.close({"option"} if tag == "option" else {"option", "optgroup"}, SPECIAL)
        elif tag == "a" and (link := self._open_formatting("a")) is not None:
            self.end_formatting("a")
            if link in self.formatting:
                self.formatting.remove(link)
        if tag not in CLOSES_P and tag not in TABLE_PARTS and tag not in IN_HEAD:
            self.resume_formatting()
        node = self.insert(tag, attrs, foreign=tag in FOREIGN)
        if tag in FORMATTING:
            self.start_formatting(node)
        if node.foreign and self_closing:
            return False
        return self._opened(node)

    def _opened(self, node: Node) -> bool:
        if node.tag in VOID:
            return False
        if node.tag in RAW_TEXT or node.tag in ESCAPABLE_TEXT:
            self.push(node)
            return True
        self.push(node)
        if node.tag in CELLS or node.tag in ("caption", "template"):
            self.formatting.append(None)
        return False

    def _close_siblings(self, tag: str) -> None:
        """Close the heading, list item or term that a new one ends."""
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.pop_to(len(self.open) - 1)
        elif tag == "li":
            self.close({"li"}, SPECIAL - {"address", "div", "p", "li"})
        elif tag in ("dd", "dt"):
            self.close({"dd", "dt"}, SPECIAL - {"address", "div", "p", "dd", "dt"})

    def _start_table_part(self, tag: str) -> bool:
        """Close what the part ends and open the parts it needs around it; False outside tables."""
        walls = {"table", "template", "html"}
        at = max((i for i, n in enumerate(self.open) if n.tag in walls), default=0) if self.counts["table"] or self.counts["template"] else 0
        if self.open[at].tag == "html":
            return False
        free = self.open[at].tag == "template"
        inside = CELLS if tag in CELLS else {"tr"} if tag == "tr" else {"colgroup"} if tag == "col" else set()
        keep = {"table", "template"} | ({"tr"} | TABLE_ROWS if tag in CELLS else TABLE_ROWS if tag == "tr" else inside)
        while self.open[-1].tag not in keep:
            self.pop_to(len(self.open) - 1)
        needed = {"tr": ["tbody"], "td": ["tbody", "tr"], "th": ["tbody", "tr"], "col": ["colgroup"]}.get(tag, [])
        if not free:
            here = self.open[-1].tag
            for part in needed[{"table": 0}.get(here, 1 if here in TABLE_ROWS else len(needed)) :]:
                self.push(self.insert(part))
        return True

    def end(self, tag: str) -> None:
        if self.open[-1].foreign and tag not in ("br", "p"):
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag or not self.open[i].foreign), 0)
            if self.open[at].tag == tag and at:
                self.pop_to(at)
                return
        if tag in ("html", "body", "head"):
            return
        if tag == "br":
            self.start("br", {}, False)
        elif tag == "p":
            if not self.close({"p"}, SCOPE | {"button"}):
                self.start("p", {}, False)
                self.close({"p"})
        elif tag in FORMATTING:
            self.end_formatting(tag)
        elif tag in HEADINGS:
            self.close(HEADINGS)
        elif tag == "table" or tag in TABLE_PARTS:
            self.close({tag}, {"table", "template"} - {tag})
        elif tag == "template":
            self.close({tag}, ())
        elif tag in SPECIAL:
            self.close({tag}, SCOPE | {"ul", "ol"} if tag == "li" else SCOPE - {tag})
        else:
            self.end_other(tag)

    def end_other(self, tag: str) -> None:
        self.close({tag}, SPECIAL)


def _tag_attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), _attribute_text(m[2] or m[3] or m[4] or ""))  # the first of repeated ones counts
    return found


def parse(html: str) -> Node:
    """The document node of ``html``."""
    builder, at = _Builder(), 0
    while at < len(html):
        less = html.find("<", at)
        if less != at:
            builder.text(unescape(html[at : less if less > 0 else None]))
            if less < 0:
                break
            at = less
        if m := TAG.match(html, at):
            at = m.end()
            tag = m[2].lower()
            if m[1]:
                builder.end(tag)
            elif builder.start(tag, _tag_attributes(m[3]) if m[3] else {}, m[3].endswith("/")):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                data = html[at : end.start() if end else len(html)]
                if data:
                    builder.open[-1].content.append(unescape(data) if tag in ESCAPABLE_TEXT else data)
                builder.pop_to(len(builder.open) - 1)
                at = end.end() if end else len(html)
        elif m := COMMENT.match(html, at):
            at = m.end()
            builder.new_text = True  # a comment ends the text before it
        elif TAG_START.match(html, at):
            break  # the page breaks off within this tag
        else:
            builder.text("<")
            at += 1
    builder.start_body()
    return builder.root


# ---------------------------------------------------------------------------
# Selectors: tag + classes, joined by descendant combinators
# ---------------------------------------------------------------------------


def simple(selector: str) -> tuple[str | None, frozenset[str]]:
    """``div.flex.items-center`` -> ("div", {"flex", "items-center"})."""
    head, *classes = selector.split(".")
    return (head or None), frozenset(classes)


def _matches(node: Node, sel: tuple[str | None, frozenset[str]]) -> bool:
    tag, classes = sel
    return (tag is None or node.tag == tag) and classes <= node.classes


def select(scope: Node, selector: str) -> list[Node]:
    """Elements under ``scope`` matching a descendant-combinator selector, in document order."""
    chain = [simple(s) for s in selector.split()]
    last, before = chain[-1], chain[:-1]
    out = []
    for node in scope.elements():
        if not _matches(node, last):
            continue
        need = len(before) - 1
        for anc in node.ancestors():
            if need < 0:
                break
            if _matches(anc, before[need]):
                need -= 1
        if need < 0:
            out.append(node)
    return out


def first(scope: Node, selector: str) -> Node | None:
    found = select(scope, selector)
    return found[0] if found else None


def xpath_texts(root: Node, steps: list[tuple[str, int | None]]) -> list[str]:
    """Direct texts at an absolute path of ``(tag, 1-based index or None)`` steps."""
    current = [root]
    for tag, index in steps:
        nxt = []
        for node in current:
            kids = [c for c in node.children if isinstance(c, Node) and c.tag == tag]
            if index is not None:
                kids = kids[index - 1 : index]
            nxt.extend(kids)
        current = nxt
    return [t for node in current for t in node.texts()]
