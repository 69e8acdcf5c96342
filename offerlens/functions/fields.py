"""Column expressions that type the free-text fields of a job offer.

Each function maps input ``Column`` objects to output ``Column`` objects and
uses only built-in Spark functions, so a cleaning step is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import WS, col_of, is_blank, strip_ws, tokens

# Pay markers: yearly pay ends in "€⁄an", daily pay in "€⁄j".  The slash is
# U+2044 FRACTION SLASH, not "/".
YEARLY_MARK = "€⁄an"
DAILY_MARK = "€⁄j"

# Phrases (lower case) that mark a start "as soon as possible".  Matched as
# substrings, so "indisponible" also counts.
ASAP_PHRASES = (
    "dès que possible",
    "asap",
    "immédiatement",
    "immediately",
    "tout de suite",
    "maintenant",
    "disponible",
)

# Days per duration unit, French and English.  Twelve "mois" give 360 days.
DURATION_UNIT_DAYS = {
    "jour": 1, "jours": 1, "day": 1, "days": 1, "j": 1,
    "semaine": 7, "semaines": 7, "week": 7, "weeks": 7, "s": 7,
    "mois": 30, "month": 30, "months": 30, "m": 30,
    "an": 365, "ans": 365, "année": 365, "années": 365, "year": 365, "years": 365, "y": 365,
}

# Cloud providers: the first rule whose substring occurs in the lower-cased
# skill token names the provider.
CLOUD_RULES = (
    ("AWS", ("aws",)),
    ("Azure", ("azure",)),
    ("GCP", ("gcp", "google cloud")),
)

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[0-9]+\.[0-9]+$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _pay_part(part: Column, scaled: Column) -> Column:
    """One bound: all digits (x1000 when the text had a k), d.d unscaled, else NULL."""
    number = part.try_cast("double")
    return (
        F.when(part.rlike(_DIGITS), F.when(scaled, number * F.lit(1000.0)).otherwise(number))
        .when(part.rlike(_DECIMAL), number)
    )


def pay_bounds(c: Column | str) -> tuple[Column, Column]:
    """(minimum, maximum) of a pay text such as ``45k-55k €⁄an`` or ``550 €⁄j``.

    1. Blank text gives no bounds.
    2. ``(\\d+)\\s+(\\d+)(-\\d+k)`` becomes groups 1 and 3, any case, so a stray
       thousands group before a range is dropped (``45 003-55k`` -> ``45-55k``).
    3. Every ``€``, U+2044, ``a``, ``n``, ``j``, ``k`` and white space is deleted.
    4. A rest that ``-`` splits in exactly two parts gives (min, max); an
       all-digit rest gives both; anything else gives none.
    5. All-digit parts are multiplied by 1000 when the text holds ``k`` or ``K``.
    """
    t = col_of(c)
    joined = F.regexp_replace(t, rf"(?i)([0-9]+){WS}+([0-9]+)(-[0-9]+k)", "$1$3")
    rest = F.regexp_replace(joined, rf"[€⁄anjk]|{WS}", "")
    parts = F.split(rest, "-", -1)
    scaled = t.rlike("[kK]")
    two = F.size(parts) == 2
    low = F.when(two, _pay_part(F.get(parts, 0), scaled)).when(
        rest.rlike(_DIGITS), _pay_part(rest, scaled)
    )
    high = F.when(two, _pay_part(F.get(parts, 1), scaled)).when(
        rest.rlike(_DIGITS), _pay_part(rest, scaled)
    )
    blank = is_blank(t)
    return (
        F.when(~blank, low).cast("double"),
        F.when(~blank, high).cast("double"),
    )


def split_pay(c: Column | str) -> tuple[Column, Column]:
    """Route a combined pay text into (salary, daily_rate) texts.

    With both markers, a text that ``", "`` splits in exactly two parts gives
    those parts by position; otherwise the whole text is the salary.  A text
    with only the daily marker is a daily rate.  Anything else is a salary.
    Nothing is trimmed.
    """
    t = col_of(c)
    has_year = t.contains(YEARLY_MARK)
    has_day = t.contains(DAILY_MARK)
    parts = F.split(t, ", ", -1)
    two = F.size(parts) == 2
    salary = (
        F.when(has_year & has_day & two, F.get(parts, 0))
        .when(has_day & ~has_year, F.lit(""))
        .otherwise(t)
    )
    daily = (
        F.when(has_year & has_day & two, F.get(parts, 1))
        .when(has_day & ~has_year, t)
        .otherwise(F.lit(""))
    )
    return salary, daily


def day_month_year(c: Column | str) -> Column:
    """A whole-string d/m/yyyy date (one- or two-digit day and month), else NULL."""
    s = col_of(c)
    return F.when(s.rlike(_DAY_MONTH_YEAR), F.try_to_date(s, "d/M/yyyy"))


def publication_dates(c: Column | str) -> tuple[Column, Column]:
    """(publication_date, update_date) from ``Publiée le dd/mm/yyyy - Mise à jour le d/m/yyyy``."""
    s = strip_ws(c)
    parts = F.split(s, " - Mise à jour le ", -1)
    published = F.regexp_extract(F.get(parts, 0), r"Publiée le ([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    pub = F.when(published != "", F.try_to_date(published, "dd/MM/yyyy"))
    upd = F.when(F.size(parts) >= 2, day_month_year(F.get(parts, 1)))
    blank = is_blank(c)
    return F.when(~blank, pub), F.when(~blank, upd)


def start_date(c: Column | str, asap_phrases=ASAP_PHRASES) -> tuple[Column, Column]:
    """(start_date, start_date_asap): (NULL, true) for an ASAP phrase, (date, false) for a date."""
    s = strip_ws(c)
    low = F.lower(s)
    asap = None
    for phrase in asap_phrases:
        asap = low.contains(phrase) if asap is None else asap | low.contains(phrase)
    date = day_month_year(s)
    blank = is_blank(c)
    start = F.when(~blank & ~asap, date)
    flag = (
        F.when(blank, F.lit(None).cast("boolean"))
        .when(asap, F.lit(True))
        .when(date.isNotNull(), F.lit(False))
    )
    return start, flag


def duration_days(c: Column | str, unit_days=None) -> Column:
    """Days in a duration such as ``6 mois renouvelable``, ``1.5an`` or ``8 weeks``.

    The text must start with a number and a unit word; later text is ignored.
    Unknown units or no match give NULL.
    """
    units = unit_days or DURATION_UNIT_DAYS
    s = F.lower(strip_ws(c))
    pattern = rf"^([0-9]+(?:\.[0-9]+)?){WS}*([\p{{L}}\p{{N}}_]+)"
    number = F.regexp_extract(s, pattern, 1)
    unit = F.regexp_extract(s, pattern, 2)
    unit_map = F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(float(v)))])
    days = F.try_element_at(unit_map, unit)
    return F.when(number != "", number.try_cast("double") * days)


def company_profile(c: Column | str, data_type=None) -> tuple[Column, Column, Column]:
    """(company_location, company_size, company_type) by the number of comma tokens.

    4 tokens: ``t0, t1`` / t2 / t3; 3: t0 / t1 / t2; 2: NULL / t0 / t1;
    1: NULL / NULL / t0; any other count gives NULLs.  Content is never read.
    """
    t = tokens(c, data_type)
    n = F.size(t)

    def tok(i: int) -> Column:
        return F.get(t, i)

    location = F.when(n == 4, F.concat_ws(", ", tok(0), tok(1))).when(n == 3, tok(0))
    size = F.when(n == 4, tok(2)).when(n == 3, tok(1)).when(n == 2, tok(0))
    kind = F.when(n == 4, tok(3)).when(n == 3, tok(2)).when(n == 2, tok(1)).when(n == 1, tok(0))
    return location, size, kind


def cloud_provider(token: Column | str, rules=CLOUD_RULES) -> Column:
    """Provider named by a skill token, by the first matching substring rule."""
    low = F.lower(col_of(token))
    out = None
    for provider, needles in rules:
        cond = None
        for needle in needles:
            cond = low.contains(needle) if cond is None else cond | low.contains(needle)
        out = F.when(cond, F.lit(provider)) if out is None else out.when(cond, F.lit(provider))
    return out
