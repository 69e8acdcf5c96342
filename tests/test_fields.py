"""The typing rules of the offer texts, each stated in plain Python and compared on generated texts.

The texts are made up by joining random pieces, so most of them are odd.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from offerlens.functions import fields as FX
from offerlens.functions.text import clean_list, normalize_text, strip_ws, tokens

SPACES = ["", "", " ", "  ", " ", " ", "\t", "\n", "\x1c", "　", "\x85"]


def generated(pieces: list[list[str]], count: int = 1500, seed: int = 0) -> list[str | None]:
    """Texts of one random piece from each list, now and then with two neighbours swapped, and some missing ones."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, ""]
    for _ in range(count):
        text = [rng.choice(options) for options in pieces]
        if rng.random() < 0.1:
            i = rng.randrange(len(text) - 1)
            text[i : i + 2] = text[i : i + 2][::-1]
        texts.append("".join(text))
    return texts


def check(spark, texts, columns, rule, kind="string"):
    """The Spark expressions give what the plain rule gives, for every text, and not only missing values."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"i int, t {kind}").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in df.select("i", *[c.alias(f"c{n}") for n, c in enumerate(columns)]).collect()}
    want = {i: rule(t) for i, t in enumerate(texts)}
    wrong = [(texts[i], got[i], want[i]) for i in want if got[i] != want[i]]
    assert not wrong, wrong[:5]
    assert len(set(want.values())) > 3


def number(part: str, thousands: bool) -> float | None:
    if re.fullmatch("[0-9]+", part):
        return float(part) * (1000 if thousands else 1)
    return float(part) if re.fullmatch(r"[0-9]+\.[0-9]+", part) else None


def plain_bounds(text):
    """Without signs, units and spaces, two parts around a hyphen are the bounds; a whole number is both."""
    text = re.sub(r"(?i)([0-9]+)\s+[0-9]+(-[0-9]+k)", r"\1\2", text or "")
    bare, thousands = "".join(c for c in text if c not in "€⁄ankj" and not c.isspace()), "k" in text.lower()
    parts = bare.split("-") if bare.count("-") == 1 else [bare, bare] if bare.isdigit() else ["", ""]
    return tuple(number(p, thousands) for p in parts)


def test_pay_bounds(spark):
    amounts = ["", "7", "48", "48k", "630", "9 400", "9 400", "48.5", "48.5k", "48K", "x"]
    texts = generated([SPACES, amounts, SPACES, ["", "-", "-", "-", " - ", "--", "/"], amounts, SPACES, ["€⁄an", "€⁄j", "k€", "€", "", "€/j"], SPACES])
    check(spark, texts, FX.pay_bounds("t"), plain_bounds)


def plain_split(text):
    """Yearly and daily pay by position if the text holds both, else by the marker it holds."""
    if text is None:
        return None, ""
    yearly, daily, parts = "€⁄an" in text, "€⁄j" in text, text.split(", ")
    if yearly and daily and len(parts) == 2:
        return tuple(parts)
    return ("", text) if daily and not yearly else (text, "")


def test_split_pay(spark):
    pay = ["", "48k €⁄an", "630 €⁄j", "48k €⁄an", "630 €⁄j ", "à voir"]
    check(spark, generated([pay, ["", ", ", ", ", ",", " / "], pay, ["", "", ", primes"]]), FX.split_pay("t"), plain_split)


def date_of(text: str) -> dt.date | None:
    found = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not found:
        return None
    day, month, year = map(int, found.groups())
    real = 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
    return dt.date(year, month, day) if real else None


DATES = ["05/11/2026", "5/11/2026", "29/02/2028", "29/02/2027", "00/01/2026", "12/13/2026", "05/11/26", "05-11-2026", ""]


def plain_publication(text):
    first, *later = (text or "").strip().split(" - Mise à jour le ")
    published = re.search("Publiée le ([0-9]{2}/[0-9]{2}/[0-9]{4})", first)
    return date_of(published[1]) if published else None, date_of(later[0]) if later else None


def test_publication_dates(spark):
    texts = generated([SPACES, ["Publiée le ", "Publiée le ", "publiée le ", ""], DATES, ["", " - Mise à jour le ", " - Mise à jour le ", " - "], DATES, SPACES])
    check(spark, texts, FX.publication_dates("t"), plain_publication)


def plain_start(text):
    text = (text or "").strip()
    if any(phrase in text.lower() for phrase in FX.ASAP_PHRASES):
        return None, True
    return date_of(text), False if date_of(text) else None


def test_start_date(spark):
    phrases = [p for phrase in FX.ASAP_PHRASES for p in (phrase, phrase.upper(), phrase[:-1])]
    texts = generated([SPACES, ["", "", "vers ", "in"], phrases + DATES * 5, ["", "", " !"], SPACES])
    check(spark, texts, FX.start_date("t"), plain_start)


def plain_duration(text):
    found = re.match(r"([0-9]+(?:\.[0-9]+)?)\s*(\w+)", (text or "").strip().lower())
    unit = FX.DURATION_UNIT_DAYS.get(found[2]) if found else None
    return (float(found[1]) * unit if unit else None,)


def test_duration_days(spark):
    units = [u for unit in FX.DURATION_UNIT_DAYS for u in (unit, unit.upper(), unit + "x")]
    texts = generated([SPACES, ["", "7", "14", "2.5", "2,5", "3-4", "env. 2"], SPACES, units, ["", " renouvelable", ", puis CDI", "."]])
    check(spark, texts, [FX.duration_days("t")], plain_duration)


def parts_of(items):
    return [p.strip() for p in ",".join(i for i in items or [] if i is not None).split(",") if p.strip()]


def plain_profile(items):
    """The last part is the type, the one before it the size, and one or two before that the location."""
    parts = parts_of(items)
    if not 1 <= len(parts) <= 4:
        return None, None, None
    *location, size, kind = [None] * (3 - len(parts)) + parts
    return ", ".join(location) if location[0] else None, size, kind


def lists(seed: int) -> list[list[str | None] | None]:
    rng = random.Random(seed)
    items = ["Metz", " Metz, Moselle\n", "Portugal", " ", "", None, "Régie ", "régie", "5 salariés", "Éditeur,", "a,b"]
    return [None, []] + [rng.choices(items, k=rng.randrange(6)) for _ in range(800)]


def test_company_profile(spark):
    columns = FX.company_profile(F.col("t"), spark.createDataFrame([], "t array<string>").schema["t"].dataType)
    check(spark, lists(1), columns, plain_profile, "array<string>")


def test_lists_keep_order_case_and_repeats(spark):
    rule = lambda items: (tuple(s.strip() for s in items or [] if s and s.strip()),)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lists(2))], "i int, t array<string>")
    kind = df.schema["t"].dataType
    for r in df.select("t", clean_list("t").alias("cleaned"), tokens("t", kind).alias("tokens")).collect():
        assert (tuple(r.cleaned),) == rule(r.t) and r.tokens == parts_of(r.t)


def test_white_space_is_that_of_unicode(spark):
    texts = generated([SPACES, SPACES, ["", "Lead", "é"], SPACES, ["dev", "", "h/f"], SPACES, SPACES])
    check(spark, texts, [strip_ws("t"), normalize_text("t")], lambda t: (t and t.strip() if t else t, (t or "").replace(" ", " ").strip()))


@pytest.mark.parametrize("first, later", [("aws", "azure"), ("azure", "gcp"), ("aws", "google cloud"), ("azure", "google cloud")])
def test_cloud_provider_is_that_of_the_first_rule(spark, first, later):
    names = {"aws": "AWS", "azure": "Azure", "gcp": "GCP", "google cloud": "GCP"}
    texts = [first, later, f"{later} + {first.upper()}", f"x{first}x", "cloud", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(FX.cloud_provider("t")).collect()
    assert [r[0] for r in rows] == [names[first], names[later], names[first], names[first], None, None]
