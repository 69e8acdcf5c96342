"""Feed analytics on small hand-made feeds, including a hot URL and repeated lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlens.operators import feed as FD
from offerlens.schemas import FEED_SCHEMA, OFFER_FIELDS


def feed_rows(spark, rows):
    """rows: (offer_seq, minutes after start, job_url, job_title, job_category)."""
    start = dt.datetime(2026, 1, 5)
    full = []
    for seq, minutes, url, title, cat in rows:
        values = {f: None for f in OFFER_FIELDS}
        values.update(job_url=url, job_title=title, job_category=cat)
        full.append((seq, start + dt.timedelta(minutes=minutes), *[values[f] for f in OFFER_FIELDS]))
    return spark.createDataFrame(full, FEED_SCHEMA)


HOT = [(i, i * 7, "hot", "A" if (i // 3) % 2 == 0 else "B", "c") for i in range(1, 40)]
ROWS = HOT + [
    (100, 5, "u1", "x", "c"),
    (100, 5, "u1", "x", "c"),  # the same line delivered twice
    (101, 5, "u1", "x", "d"),  # same time, larger offer_seq
    (102, 3000, "u1", "x", "c"),  # back to the first content: a new version
]


def expected_versions(rows):
    by_url = {}
    for seq, minutes, url, title, cat in sorted(set(rows), key=lambda r: (r[2], r[1], r[0])):
        by_url.setdefault(url, []).append((minutes, seq, (title, cat)))
    out = []
    for url, lines in by_url.items():
        versions = []
        prev = object()
        for minutes, seq, content in lines:
            if content != prev:
                versions.append([seq, minutes, 0])
            versions[-1][2] += 1
            prev = content
        for k, (seq, minutes, n) in enumerate(versions):
            nxt = versions[k + 1][1] if k + 1 < len(versions) else None
            out.append((url, k + 1, seq, minutes, nxt, nxt is None, n))
    return sorted(out)


@pytest.mark.parametrize("bucket_seconds", [1, 600, 3600, 10**9])
def test_version_history_is_the_same_for_any_bucket(spark, bucket_seconds):
    df = feed_rows(spark, ROWS)
    start = dt.datetime(2026, 1, 5)
    got = sorted(
        (
            r.job_url,
            r.version,
            r.first_offer_seq,
            int((r.valid_from - start).total_seconds() // 60),
            None if r.valid_to is None else int((r.valid_to - start).total_seconds() // 60),
            r.is_current,
            r.lines,
        )
        for r in FD.offer_version_history(df, bucket_seconds=bucket_seconds).collect()
    )
    assert got == expected_versions(ROWS)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_late_lines_agree_with_a_global_running_max(spark, coalesce):
    rows = [(i, (i * 37) % 101, "u", "t", "c") for i in range(1, 200)] + [(10**12, 5, "u", "t", "c")]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r.offer_seq: r.lateness_seconds for r in FD.late_lines(feed_rows(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    high, want = None, {}
    for seq, minutes, *_ in rows:
        if high is not None and high > minutes:
            want[seq] = (high - minutes) * 60.0
        high = minutes if high is None else max(high, minutes)
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from offerlens.plans import feed_jobs

    jobs = [feed_jobs.weekly_new_offers, feed_jobs.offer_lifetime, feed_jobs.late_lines, feed_jobs.remote_share_monthly]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(map(repr, job(spark, sf001).collect())) for job in jobs])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_current_offers_table_takes_batches_in_any_order_and_twice(spark, tmp_path):
    from offerlens.operators.current_table import merge_batch, read_current

    df = feed_rows(spark, ROWS)
    early, late = df.where("offer_seq < 20"), df.where("offer_seq >= 20")
    for name, batches in (("forward", [early, late]), ("backward", [late, early, early, late])):
        table = str(tmp_path / name)
        for batch in batches:
            merge_batch(table, batch)
        assert sorted(map(tuple, read_current(spark, table).select("job_url", "offer_seq").collect())) == [("hot", 39), ("u1", 102)]
    stored = spark.read.parquet(table).count()
    merge_batch(table, df)
    assert spark.read.parquet(table).count() == stored
