"""Neighbours, pages, URLs, components and the pipeline's stages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlens.llm import neighbours, url_rules
from offerlens.operators import components
from offerlens.operators.components import connected_components
from offerlens.llm.rendering import render_pages, visible_text


def plain_neighbours(ids, x, query, k):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = x @ x[ids == query][0]
    score[ids == query] = -np.inf
    return ids[np.lexsort((ids, -score))[:k]].tolist()


def test_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((4000, 24))
    x[100:900] = x[100] * 2  # copies, scaled, so ties go by id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None, *[1.0] * 23]), (5005, [float("inf")] * 24), (5006, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("ids", F.lit("clash"))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_rows=128).collect()
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id] / np.linalg.norm(x[r.query_id]) / np.linalg.norm(x[r.vec_id]))
    ids = np.arange(4000)
    assert set(by_query) == set(range(0, 4000, 50)) and all(len(v) == 5 for v in by_query.values())
    same = sum(len(set(v) & set(plain_neighbours(ids, x, q, 5))) for q, v in by_query.items())
    assert same >= 0.9 * 5 * len(by_query)
    assert by_query[200] == [101, 102, 103, 104, 105] or by_query[200] == [100, 101, 102, 103, 104]


def test_neighbours_between_many_lists(spark):
    x = np.random.default_rng(1).standard_normal((4000, 8))  # no clusters, so neighbours often lie in another list
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_rows=64).collect()}
    true = {(q, i) for q in range(0, 4000, 50) for i in plain_neighbours(np.arange(4000), x, q, 5)}
    share = len(found & true) / len(true)
    assert share >= 0.95, share


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found)] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(few, F.lit(False)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {4: 4, 5: 4}


def test_edges_are_not_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("id + 1 AS a", "id AS b").write.parquet(str(tmp_path / "edges"))
    plan = components._with_smallest(spark.read.parquet(str(tmp_path / "edges")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>one<p>two   <b>b</b>old<br>x", "one\n\ntwo bold\nx"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><ol start=4><li>d</ol>", "- a\n- b\n  - c\n\n4. d"),
        ("<table><tr><th>Name<th>Price<tr><td>Apple pie<td>3</table>", "Name       Price\nApple pie  3"),
        ("<table><tr><td rowspan=2>r<td>1<tr><td>2</table>", "r  1\n   2"),
        ("<table>stray<td>x<td>y</table>", "stray\nx  y"),
        ("<head><title>t</title></head><script>'</p>'</script><p hidden>h</p><p style='display: none'>h</p>v<!-- c -->w", "vw"),
        ("<details><summary>s</summary>closed</details><details open><summary>s</summary>open</details>", "s\ns\nopen"),
        ("<head><title>t</title><p>text", "text"),
        ("<html><head><head>\n<meta charset=utf-8><style>s</style>text <b>bold</b><body>more", "text bold\nmore"),
        ("<pre>a\n  b</pre>&eacute; &lt;", "a\n  b\n\né <"),
        ("a </span> b </p> c < d", "a b c < d"),
        ("", ""),
        (None, ""),
    ],
)
def test_visible_text(page, text):
    assert visible_text(page) == text


def test_hidden_text_stays_hidden_at_any_depth():
    deep = "<div>" * 300
    assert visible_text(f"{deep}a<span hidden><b>h</b><i hidden>h</i>h</span>b") == "ab"
    assert visible_text(f"<div hidden>{deep}h{'</div>' * 300}h</div>a") == "a"
    assert visible_text(f"{deep}<details><summary>s</summary>h</details>a").split() == ["s", "a"]


@pytest.mark.parametrize("piece", ['<a "', "<a ", "<div>", "<", "<table><tr><td>", "<ul><li>", "<p>a<b>"])
def test_broken_pages_keep_their_text(spark, piece):
    assert visible_text(piece * 5000 + '">last').rstrip().endswith("last")


def test_pages_keep_their_rows(spark):
    rows = [(1, "<p>x", "clash"), (1, "<p>x", "clash"), (2, None, None)]
    found = render_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, "x"), (1, "x"), (2, "")]


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    address = rest.split("?")[0].split("#")[0]
    host, slash, path = address.partition("/")
    host, path = host.lower(), slash + path
    fits = [r for r in [*RULES, "bad.example.com/"] if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max((r for r in fits if r in RULES), key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if fits else "allow"


def test_urls_match_plain_rules(spark):
    urls = ["http://a.example.org/es/5?x#y", "https://EXAMPLE.org/en/12", "http://org/", "http://x.org", "http://borg/", "nothing", "", None]
    urls += ["http://www.bad.example.com/x", "http://bad.example.com", "http://notbad.example.com/", "a://b://c/d", "http://h?a://b", "http://é.org/ü"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, ["bad.example.com/"]).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_listed_domains_are_blocked_under_every_suffix(spark):
    hosts = ["m.casino-win.example.com", "free-bets.example.net", "ads-track.co.uk", "ADULT-X.com", "spam-farm.example.net", "www.cheap-pills.example.com"]
    hosts += ["spam-farm.example.org", "casino-winners.example.com", "win.example.com"]
    rows = [(i, f"https://{host}/a/b") for i, host in enumerate(hosts)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"org/": "allow"}, url_rules.blocked_domains()).collect()
    assert [r.verdict for r in sorted(found)] == ["block"] * 6 + ["allow"] * 3
    assert [r.rule for r in sorted(found)] == [None] * 6 + ["org/", None, None]


def test_equal_digests_are_told_apart_by_their_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda value, seed: len(value))
    files = {p: str(tmp_path / f"{p}.npy") for p in url_rules.DigestIndex.PARTS}
    entries = {"digest": [1, 2, 2, 2], "entry": ["d", "aa", "bb", "cc"], "flags": [2, 1, 2, 4]}
    url_rules.DigestIndex.write(pa.table(entries), files)
    assert url_rules.DigestIndex(files).find([b"cc", b"aa", b"zz", b"d", b"long"]).tolist() == [4, 1, 0, 2, 0]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div style='visibility:hidden'>a<p style='visibility: visible'>b</p>c</div>", "b"),
        ("<p style='display:none;display:block'>a<p style='display:block;display:none'>b", "a"),
        ("<p style='display:none!important;display:block'>a<p style='/*x*/display:/*y*/none'>b<p>c", "c"),
        ("<style>.off, p#gone {display:none} i{visibility:hidden}</style><p class='x off'>a<p id=gone>b<div id=gone>c<i>d</i></div>", "c"),
        ("<p class=off>a<p class='off on'>b<style>@media print {.on{display:none}} .off{display:none} .on{display:block}</style>", "b"),
        ("<style>.off{display:none}</style><table><tr class=off><td>a<tr><td>b<td class=off>c<td>d</table>", "b  d"),
        ("<table><tr><td style='visibility:hidden'>aaa<td>b<tr><td>c<td>d</table>", "   b\nc  d"),
        ("<ol><li>a<li value=5>b<li>c</ol>", "1. a\n5. b\n6. c"),
        ("<p hidden>a<p hidden style='display:block'>b", "b"),
    ],
)
def test_styles_hide_and_show(page, text):
    assert visible_text(page) == text


def test_long_cells_wrap_in_their_column():
    words = " ".join(["word"] * 30)
    lines = visible_text(f"<table><tr><td>{words}<td>x<tr><td>a<td>y</table>").split("\n")
    column = lines[0].index("x")
    assert lines[-1].index("y") == column <= 62 and " ".join(" ".join(lines[:-1]).replace("x", "").split()) == words
    assert visible_text(f"<table><tr><td>{words}</table>") == words


def test_rendering_of_empty_tables(spark):
    pages = spark.createDataFrame([(1, "<p>a", "clash"), (1, "<p>a", "clash"), (2, None, "")], "page_id long, html string, text string")
    assert sorted(map(tuple, render_pages(pages).collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert render_pages(pages.limit(0)).count() == 0


def test_long_hosts_and_a_million_listed_entries(spark):
    # Made-up hosts: a million labels, one label of a million characters, and listed ones under deep subdomains.
    hosts = ["a." * 1_000_000 + "h77.example", "x" * 1_000_000 + ".example", "a.b.c.d.e.h999999.example", "h1000000.example", "h5.example"]
    listed = spark.range(1_000_000).select(F.concat(F.lit("h"), "id", F.lit(".example/")).alias("entry"))
    odd = spark.createDataFrame([(None,), ("h7.example/",), ("no slash",)], "entry string")
    pages = spark.createDataFrame([(i, f"https://{h}/p") for i, h in enumerate(hosts)] * 2, "page_id long, url string")
    found = url_rules.judge_urls(pages, {"h5.example/p": "allow"}, listed.union(odd)).select("page_id", "verdict").collect()
    assert sorted(map(tuple, found)) == sorted([(i, v) for i, v in enumerate(["block", "allow", "block", "allow", "allow"])] * 2)
    assert url_rules.judge_urls(pages.limit(0), {}).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, {}).collect()} == {"allow"}


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def test_every_stage_takes_odd_and_empty_tables(spark, sf0001):
    words = "the quick brown fox jumps over the lazy dog and runs far away from all the noise of town".split()
    rows = [(i, " ".join(words[i % 7 :] + words[: i % 5]), "en", f"s{i % 3}", 9, "clash") for i in range(30)]
    rows += [(40, None, None, None, None, None), (41, "", "en", "s0", 0, ""), (42, "...", "en", "s0", 3, ""), rows[0], rows[0]]
    for table in (spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], DOCUMENTS)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, sf0001)
            assert out.columns[: len(table.columns)] == table.columns, name
            assert (out.count() > 0) == (table.count() > 0), name


def test_pipeline_keeps_one_of_each_group_and_fills_all_shards(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("text").distinct()
    assert {r[0] for r in out.select("shard").distinct().collect()} == set(range(corpus_pipeline.SHARDS))
    assert out.groupBy("text").agg(F.countDistinct("doc_id").alias("n")).where("n > 1").count() == 0
    assert out.select("text").distinct().count() < texts.count()
