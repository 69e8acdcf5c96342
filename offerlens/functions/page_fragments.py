"""Per-page extraction of raw fragments from stored search-result and offer pages.

These functions run inside Arrow batches on the executors (see
``offerlens.operators.pages``).  They only locate page parts and return their
raw text; stripping, labelling, pivoting and typing are Spark expressions.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import urljoin

from offerlens.functions.html import Node, first, parse, select, xpath_texts

# Absolute position of the publication line in an offer page's header.
# /html/body/div/div/div/div/div[1]/div/div/div/div[1]/div[2]/div[1]/div[1]/span
PUBLICATION_PATH = [
    ("html", None), ("body", None), ("div", None), ("div", None), ("div", None), ("div", None),
    ("div", 1), ("div", None), ("div", None), ("div", None), ("div", 1),
    ("div", 2), ("div", 1), ("div", 1), ("span", None),
]

# Selectors of an offer page.
CARD = "div.mb-4.relative"
TITLE = "h1"
COMPANY = "p.font-semibold.text-sm"
CONTRACTS = "div.tags span.tag div.truncate"
DESCRIPTION = "div.html-renderer.prose-content"
COMPANY_PROFILE = "div.flex.items-center.mr-6.mb-4 span"
SKILLS = "a.tag div.truncate"
SIDEBAR_ROW = "aside div.flex.flex-col.gap-4 div.grid div.flex.items-center.py-1"
SIDEBAR_VALUE = "span.w-full.text-sm.line-clamp-2"

_URL_SPACE = " \t\n\r\f"
_XPATH_SPACE = " \t\n\r"


def _first_attr_element(root: Node, attr: str) -> Node | None:
    for node in root.elements():
        if attr in node.attrs:
            return node
    return None


def _resolved(page_url: str, href: str) -> str | None:
    """The absolute URL of a link, or None if it can't be read as one."""
    try:
        return urljoin(page_url, href.strip(_URL_SPACE))
    except ValueError:
        return None


def listing_fragments(html: str, page_url: str) -> dict:
    """Cards and the declared result count of a search-result page.

    ``links`` has one entry per card in document order: the card's first
    ``a`` with an ``href``, resolved against the page URL, or None.
    A link that is no valid URL counts as none.
    """
    root = parse(html)
    links = []
    for card in select(root, CARD):
        href = None
        for a in card.elements():
            if a.tag == "a" and "href" in a.attrs:
                href = _resolved(page_url, a.attrs["href"])
                break
        links.append(href)
    counter = _first_attr_element(root, "total-items")
    return {
        "has_count": counter is not None,
        "total_items_text": counter.attrs.get("total-items") if counter is not None else None,
        "page_size_text": counter.attrs.get("items-per-page") if counter is not None else None,
        "links": links,
    }


def _texts(root: Node, selector: str) -> list[str]:
    return [t for node in select(root, selector) for t in node.texts()]


def _first_text(root: Node, selector: str) -> str | None:
    texts = _texts(root, selector)
    return texts[0] if texts else None


def detail_fragments(html: str) -> dict:
    """Raw parts of an offer page, before any cleaning."""
    root = parse(html)
    title = None
    for h1 in select(root, TITLE):
        for t in h1.texts():
            if t.strip(_XPATH_SPACE):
                title = t
                break
        if title is not None:
            break
    rows = []
    for pos, row in enumerate(select(root, SIDEBAR_ROW)):
        icon = first(row, "svg path")
        path = icon.attrs.get("d") if icon is not None else None
        span = first(row, SIDEBAR_VALUE)
        texts = span.texts() if span is not None else []
        rows.append({"pos": pos, "path": path, "value": texts[0] if texts else None})
    publication = xpath_texts(root, PUBLICATION_PATH)
    return {
        "title": title,
        "company": _first_text(root, COMPANY),
        "contracts": _texts(root, CONTRACTS),
        "description": [n.outer_html() for n in select(root, DESCRIPTION)],
        "company_description": _texts(root, COMPANY_PROFILE),
        "publication": publication[0] if publication else None,
        "skills": _texts(root, SKILLS),
        "sidebar": rows,
    }


def layout(html: str) -> tuple[str, int]:
    """A digest of the page's layout, and how many different paths of elements it has.

    A path leads from ``html`` down to an element and names each element by its tag and its set of classes.
    What stands inside a description is left out.
    """
    paths: set[bytes] = set()
    stack = [(node, b"") for node in parse(html).children]
    while stack:
        node, above = stack.pop()
        if not isinstance(node, Node):
            continue
        name = "\0".join([node.tag, *sorted(node.classes)])
        path = hashlib.blake2b(above + name.encode(errors="surrogatepass"), digest_size=16).digest()
        paths.add(path)
        if not (node.tag == "div" and {"html-renderer", "prose-content"} <= node.classes):
            stack.extend((child, path) for child in node.children)
    return hashlib.sha256(b"".join(sorted(paths))).hexdigest(), len(paths)


# ---------------------------------------------------------------------------
# Arrow batch drivers, run by ``mapInArrow`` on the executors
# ---------------------------------------------------------------------------

NO_HTML = "page has no html"


def title_of_broken_page(html: str) -> str | None:
    """The text right after the first ``h1`` tag, for a page that can't be read as a whole."""
    found = re.search(r"<h1\b[^>]*>\s*([^<]*)", html, re.I)
    return found[1] if found and found[1].strip() else None


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


#: Pages that are parsed before their fragments are handed on.
PAGES_AT_ONCE = 64


def small_batches(batches):
    """The same rows, at most ``PAGES_AT_ONCE`` at a time, so that memory doesn't grow with Spark's batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def listing_batches(batches, keep):
    """Append listing fragments to each page, passing ``keep`` columns through."""
    import pyarrow as pa

    for batch in small_batches(batches):
        htmls = batch.column("html").to_pylist()
        urls = batch.column("url").to_pylist()
        has_count, totals, sizes, links, errors = [], [], [], [], []
        for html, url in zip(htmls, urls):
            frag, err = None, None
            if not html:
                err = NO_HTML
            else:
                try:
                    frag = listing_fragments(html, url or "")
                except Exception as exc:  # a broken page must not stop the batch
                    err = _error_text(exc)
            has_count.append(frag["has_count"] if frag else None)
            totals.append(frag["total_items_text"] if frag else None)
            sizes.append(frag["page_size_text"] if frag else None)
            links.append(frag["links"] if frag else None)
            errors.append(err)
        arrays = [batch.column(c) for c in keep] + [
            pa.array(has_count, pa.bool_()),
            pa.array(totals, pa.string()),
            pa.array(sizes, pa.string()),
            pa.array(links, pa.list_(pa.string())),
            pa.array(errors, pa.string()),
        ]
        names = list(keep) + ["has_count", "total_items_text", "page_size_text", "links", "error"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def detail_batches(batches, keep):
    """Append offer-page fragments to each page, passing ``keep`` columns through."""
    import pyarrow as pa

    row_type = pa.struct([("pos", pa.int32()), ("path", pa.string()), ("value", pa.string())])
    cols = {k: [] for k in ("title", "company", "contracts", "description", "company_description",
                            "publication", "skills", "sidebar", "error")}
    for batch in small_batches(batches):
        for v in cols.values():
            v.clear()
        for html in batch.column("html").to_pylist():
            frag, err = None, None
            if not html:
                err = NO_HTML
            else:
                try:
                    frag = detail_fragments(html)
                except Exception as exc:  # a broken page must not stop the batch
                    err = _error_text(exc)
                    frag = dict.fromkeys(cols) | {"title": title_of_broken_page(html)}
            for k in cols:
                if k == "error":
                    cols[k].append(err)
                else:
                    cols[k].append(frag[k] if frag else None)
        lists = ("contracts", "description", "company_description", "skills")
        arrays = [batch.column(c) for c in keep]
        for k in cols:
            if k in lists:
                arrays.append(pa.array(cols[k], pa.list_(pa.string())))
            elif k == "sidebar":
                arrays.append(pa.array(cols[k], pa.list_(row_type)))
            else:
                arrays.append(pa.array(cols[k], pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + list(cols))


def layout_batches(batches):
    """The layout of each page, next to its id and fetch time."""
    import pyarrow as pa

    for batch in small_batches(batches):
        found = [layout(html) for html in batch.column("html").to_pylist()]
        layouts, paths = [digest for digest, _ in found], [count for _, count in found]
        arrays = [batch.column("page_id"), batch.column("fetched_at"), pa.array(layouts, pa.string()), pa.array(paths, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "fetched_at", "layout", "paths"])
