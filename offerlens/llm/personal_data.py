"""Personal data in texts: exact patterns, and a trained tagger for other ways to write them."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm import tagger
from offerlens.llm.sampling import hashed_sample_of_each

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # kind, start, end (exclusive)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are tried from their start only, which finds the same matches in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Tag 0 is outside; each kind has a first and an inner tag.
TAGS = 1 + 2 * len(KINDS)
#: Windows overlap by half, so any span of up to STEP characters lies whole in one.
WINDOW, STEP = 80, 40


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def plausible(kind: int, text: str) -> bool:
    """The checks beyond the pattern: number range, count of digits and check digit."""
    if kind == 0:
        return True
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: each starts with all local characters before its @."""
    free = 0
    for m in DOMAIN.finditer(text):
        before = text[max(free, m.start() - 64) : m.start()]
        start = m.start() - len(before) + len(before.rstrip(LOCAL_PART))
        while start > free and start == m.start() - len(before):  # a long local part
            before = text[max(free, m.start() - 4 * len(before)) : m.start()]
            start = m.start() - len(before) + len(before.rstrip(LOCAL_PART))
        if start < m.start():
            yield 0, start, m.end()
            free = m.end()


def pattern_spans(text: str) -> tuple[list[Span], bool]:
    """Matches of the patterns that pass their checks, by kind and start; and whether others failed."""
    spans = list(_emails(text))
    tried = [(kind, *m.span()) for kind, p in ((1, IP), (2, CARD), (3, PHONE)) for m in p.finditer(text)]
    right = [s for s in tried if plausible(s[0], text[s[1] : s[2]])]
    return spans + right, len(right) < len(tried)


def character_codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), tagger.OTHER).astype(np.int16)


def _window_tags(length: int, spans: list[Span], start: int) -> np.ndarray:
    tags = np.zeros(length, np.int8)
    for kind, a, b in spans:
        tags[max(0, a - start) : max(0, b - start)] = 2 + 2 * kind
        if 0 <= a - start < length:
            tags[a - start] = 1 + 2 * kind
    return tags


#: Other ways to write each kind: a pattern in the found text and what replaces it.
VARIANTS = {
    0: [(r"@", " @ "), (r"@", "(@)"), (r"@", " @ ")],
    1: [(r"\.", "[.]"), (r"\.", " . "), (r"\.", "(.)")],
    2: [(r"[ -]?([0-9]{4})(?=[ -]?[0-9])", r"\1."), (r"[ -]?([0-9]{4})(?=[ -]?[0-9])", r"\1/"), (r"[ -]?([0-9]{4})(?=[ -]?[0-9])", r"\1 - ")],
    3: [(r"^\+", "00"), (r"^\+", "(+)"), (r"^\+", "+ ")],
}
#: Numbers that are no personal data, 0 standing for any digit: dates, times, amounts, versions and references.
PLAIN_NUMBERS = (
    "0000-00-00", "00/00/0000", "00.00.0000", "0000-00-00 00:00", "00:00:00", "0000", "000000", "00 000", "0,000,000", "00.00", "0.0.0",
    "0000/0000", "000-000", "0000-0000", "No. 00000", "00 000 000", "0000 - 0000", "00.000.000", "#000000", "00%",
)


def _reshuffled(text: str, rng: np.random.Generator, kind: int | None = None) -> str:
    """The text with other letters, digits and separators, so that the tagger learns forms and not names."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    if kind == 0:  # names of other lengths, with and without dots
        name = ["a" * rng.integers(2, 9) for _ in range(rng.integers(1, 3))]
        text = ".".join(name) + text[text.index("@") :]
    if kind == 3 and rng.random() < 0.6:
        text = re.sub("[ ().-]+", [" ", "-", "."][rng.integers(3)], text)
    return "".join(str(rng.integers(10)) if c.isdigit() else letters[rng.integers(26)] if c.isalpha() else c for c in text)


def _labelled_batches(batches: Iterator[pa.RecordBatch], most: int = 4) -> Iterator[pa.RecordBatch]:
    """Tagged windows of each text: around up to ``most`` found spans of each kind, and around plain numbers.

    A span stands there as written and in every other way of writing.
    """
    for batch in batches:
        codes, tags = [], []
        for row, value in enumerate(batch["text"]):
            text = value.as_py() or ""
            rng = np.random.default_rng(len(text) + row)
            spans, _ = pattern_spans(text)
            cuts = [(text, spans, int(rng.integers(0, max(1, len(text) - WINDOW))))]

            def put(kind: int | None, start: int, end: int, written: str) -> None:
                left = text[max(0, start - int(rng.integers(0, STEP))) : start]
                around = left + written + text[end : end + WINDOW]
                others = [s for s in pattern_spans(around)[0] if s[2] <= len(left) or s[1] >= len(left) + len(written)]
                cuts.append((around, others + ([] if kind is None else [(kind, len(left), len(left) + len(written))]), 0))

            for kind in range(len(KINDS)):
                for _, a, b in [s for s in spans if s[0] == kind][:most]:
                    put(kind, a, b, text[a:b])
                    for pattern, new in VARIANTS[kind]:
                        put(kind, a, b, re.sub(pattern, new, _reshuffled(text[a:b], rng, kind)))
            for _ in range(6):
                gap = text.find(" ", int(rng.integers(0, len(text) + 1))) + 1
                put(None, gap, gap, _reshuffled(PLAIN_NUMBERS[rng.integers(len(PLAIN_NUMBERS))], rng) + " ")
            for source, found, start in cuts:
                part = source[start : start + WINDOW]
                fill = np.full(WINDOW - len(part), tagger.FILL, np.int16)
                codes.append(np.concatenate([character_codes(part), fill]))
                tags.append(_window_tags(WINDOW, found, start))
        yield pa.record_batch({"codes": pa.array(codes, pa.list_(pa.int16())), "tags": pa.array(tags, pa.list_(pa.int8()))})


#: Rough native forms of the patterns, which tell the texts that may hold each kind.
ROUGH = {
    "email": "[A-Za-z0-9._%+-]@[A-Za-z0-9-]+[.][A-Za-z0-9-]",
    "ip": "(?<![0-9])[0-9]{1,3}([.][0-9]{1,3}){3}",
    "card": "[0-9]([ -]?[0-9]){12}",
    "phone": "[+][0-9][ ().0-9-]{7}",
    "none": "",
}


def fit_tagger(
    docs: DataFrame, sample_rows: int = 600, steps: int = 500, id_col: str = "doc_id", text_col: str = "text"
) -> dict[str, np.ndarray]:
    """A tagger trained on pattern matches and on other ways to write them.

    All texts are searched for each kind first, and about ``sample_rows`` of those that may hold it are
    taken, so a rare kind has its examples too.
    """
    kinds = F.array_compact(F.array(*[F.when(F.col(text_col).rlike(form), kind) for kind, form in ROUGH.items()]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.explode(kinds).alias("kind"))
    sample = hashed_sample_of_each(rows, "kind", "id", sample_rows).select("text")
    rows = sample.mapInArrow(_labelled_batches, "codes array<short>, tags array<byte>").toArrow()
    if not rows.num_rows:
        return tagger.new_model(TAGS)
    codes, tags = (rows[c].combine_chunks().flatten().to_numpy().reshape(-1, WINDOW) for c in ("codes", "tags"))
    return tagger.train(codes, tags, TAGS, steps)


def _decoded(tags: np.ndarray) -> list[Span]:
    """Spans of one window's tags; an inner tag must go on from its own kind."""
    spans, open_ = [], None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if open_ and tag != 2 + 2 * open_[0]:
            spans.append((*open_, i))
            open_ = None
        if tag % 2:
            open_ = (tag // 2, i)
    return spans


def reconcile(found: list[tuple[int, Span]], length: int) -> list[Span]:
    """One set of spans without overlaps from those of all windows of a text.

    ``found`` pairs the start of a window with a span's place in the text.
    A span that touches the cut side of a window may go on outside and is left to the
    next window.  Of overlapping spans the one nearest its window's middle stays.
    """
    whole = [
        (abs(a + b - 2 * start - WINDOW), (kind, a, b))
        for start, (kind, a, b) in found
        if (a > start or not start) and (b < start + WINDOW or b == length)
    ]
    kept: list[Span] = []
    taken: set[int] = set()
    for _, (kind, a, b) in sorted(whole):
        if taken.isdisjoint(range(a, b)):
            taken.update(range(a, b))
            kept.append((kind, a, b))
    return kept


def _span_batches(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    listed = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
    for batch in batches:
        texts = [v or "" for v in batch["text"].to_pylist()]
        base = [pattern_spans(t)[0] for t in texts]
        found: list[list[tuple[int, Span]]] = [[] for _ in texts]
        places, windows = [], []

        def decode() -> None:
            for (row, start), tags in zip(places, tagger.best_tags(model, np.stack(windows))):
                found[row] += [(start, (kind, start + a, start + b)) for kind, a, b in _decoded(tags)]
            places.clear()
            windows.clear()

        for row, text in enumerate(texts):
            codes = character_codes(text)
            # Every kind holds a digit or an @, so windows without one have nothing to add.
            signs = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // STEP
            for n in np.unique(np.concatenate([signs, np.maximum(signs - 1, 0)])):
                part = codes[n * STEP : n * STEP + WINDOW]
                places.append((row, int(n) * STEP))
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=tagger.FILL))
                if len(windows) == 2048:
                    decode()
        if windows:
            decode()
        spans = []
        for text, exact, more in zip(texts, base, found):
            more = [s for s in reconcile(more, len(text)) if _adds(s, text, exact)]
            spans.append(listed([*exact, *more]))
        columns = [batch["id"], pa.array([listed(b) for b in base], span_type), pa.array(spans, span_type)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "base", "spans"])


def _adds(span: Span, text: str, exact: list[Span]) -> bool:
    """Whether a tagged span is new and passes the checks of its kind, brackets and spaces aside."""
    kind, a, b = span
    if any(a < end and start < b for _, start, end in exact):
        return False
    if kind == 0:
        return re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", re.sub(r"[\s()\[\]]", "", text[a:b])) is not None
    edges = (text[a - 1 : a] + text[b : b + 1]).strip()
    return not any(c.isalnum() for c in edges) and plausible(kind, text[a:b])


def find_personal_data(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` for each row: spans of ``kind``, ``start`` and ``end`` in characters.

    ``base`` holds the matches of the exact patterns that pass their checks.
    ``spans`` adds what the tagger finds beside them.  Both go by kind (email,
    ip, card, phone), then start.  A missing or empty text has none; repeated
    rows stay; an empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    span = "array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(functools.partial(_span_batches, model=model), f"id long, base {span}, spans {span}").withColumnRenamed("id", "doc_id")


def span_list(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
