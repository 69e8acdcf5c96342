"""Properties: no text makes the typing expressions fail, and cleaning is idempotent."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.functions import fields as FX
from offerlens.functions.text import clean_list, normalize_text, tokens

# Generated texts, made up for the test: pieces of pay, date and duration texts, plus arbitrary Unicode.
PIECES = st.sampled_from(["k", "K", "-", " ", " ", " ", "€", "⁄", "an", "j", "/", ".", ",", "0", "9", "12",
                          "Publiée le ", " - Mise à jour le ", "31/02/2026", "mois", "ans", "asap", "9" * 30])
TEXTS = st.one_of(st.none(), st.text(max_size=40), st.lists(PIECES, max_size=12).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_typing_never_raises(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lo, hi = FX.pay_bounds(F.col("t"))
    pub, upd = FX.publication_dates(F.col("t"))
    start, asap = FX.start_date(F.col("t"))
    sal, day = FX.split_pay(F.col("t"))
    loc, size, kind = FX.company_profile(F.col("t"))
    out = df.select(
        lo, hi, pub, upd, start, asap, sal, day, loc, size, kind,
        FX.duration_days(F.col("t")), normalize_text("t"), tokens("t"),
    ).collect()
    assert len(out) == len(texts)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=5)), min_size=1, max_size=20))
def test_list_cleaning_is_idempotent(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "t array<string>")
    once = df.select(clean_list("t").alias("t"))
    twice = once.select(clean_list("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]
