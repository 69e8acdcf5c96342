"""The text operators against plain versions of their definitions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from offerlens.llm import decontamination, language, mixing, personal_data, quality, sharding, simhash, tagger

SCHEMA = "doc_id long, text string, lang string, source string, bits string, id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, empty, missing and very long texts, missing sources."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}," for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    base += [base[3]] * 8 + [base[4].replace("Word1", "Other1") + " end"] + ["", "", None, " \t\n", "one", "one two"]
    base += [" ".join(rng.choices(words, k=30_000)), "x" * 200_000]
    sources = ["b", "a", None, "é", "B", "b"]
    out = [(i, t, "en", sources[i % 6], "clash", "clash") for i, t in enumerate(base)]
    return out + [out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable from each id over all close pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if low[b] < low[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    low[a], changed = low[b], True
    return low


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if len(r[1] or "") < 100_000}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(found[i].fingerprint, 16) for i in prints} == prints
    every = {i: int(r.fingerprint, 16) for i, r in found.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(every, 2)


def test_blocks_find_every_close_pair(spark):
    rng = random.Random(2)
    prints = [0, 1 << 63, 3 << 62]
    for _ in range(60):
        x = rng.getrandbits(64)
        prints += [x, x ^ 1 << rng.randrange(64), x ^ (1 << rng.randrange(64) | 1 << rng.randrange(64)), x ^ 7 << rng.randrange(60)]
    prints = sorted(set(prints))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    pairs = simhash.linked_pairs(spark.createDataFrame(signed, "id long, bits long"), 2, 8)
    close = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2}
    assert {(max(p), min(p)) for p in pairs.collect()} == close


def test_fingerprints_by_mask_are_not_broadcast(spark):
    prints = spark.range(1000).select("id", F.xxhash64("id").alias("bits"))
    plan = simhash.linked_pairs(prints, 2, 8)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_not_broadcast(docs):
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 3 and "Broadcast" not in plan


def plain_overlap(text, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_overlap_matches_every_window(spark, docs, rows, no_docs):
    rng = random.Random(3)
    cut = lambda i, a, b: " ".join(rows[i][1].split()[a:b])
    long = max((i for i in range(60)), key=lambda i: len(rows[i][1]))
    items = [(10, cut(long, 5, 40)), (9, cut(long, 30, 39)), (8, cut(long, 50, 60)), (7, "one TWO"), (6, None), (5, "..."), (4, cut(-2 if rows[-2][1][0] != "x" else -3, 9_000, 9_100))]
    items += [(3, "a a a a a a a a a a a a"), (10, cut(long, 5, 40)), (2, cut(long, 60, 66) + " " + cut(long, 70, 80))]
    # Made-up repetitive texts, where many windows hold equal hashes.
    more = [(1000 + i, " ".join(rng.choices("ab", k=rng.randint(5, 40))), "en", "r", "", "") for i in range(60)] + [(2000, "a " * 25, "en", "r", "", "")]
    items += [(100 + i, " ".join(rng.choices("ab", k=rng.randint(3, 14)))) for i in range(8)]
    table = docs.dropDuplicates(["doc_id"]).union(spark.createDataFrame(more, SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in decontamination.benchmark_overlap(table, benchmark).collect()}
    assert found == {r[0]: plain_overlap(r[1], items) for r in rows + more}
    clean = decontamination.benchmark_overlap(table, benchmark.limit(0)).collect()
    assert len(clean) == table.count() and not any(r.contaminated for r in clean)
    assert decontamination.benchmark_overlap(no_docs, benchmark).count() == 0


def plain_targets(sizes):
    """Share the total by weight again and again until no target exceeds its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        open_ = [s for s in names if s not in capped]
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in open_) for s in names}
        over = {s for s in open_ if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_reaches_its_targets(docs, rows, no_docs):
    found = mixing.mix_sources(docs).collect()
    source = {r[0]: r[3] for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets, taken, longest = plain_targets(sizes), Counter(), Counter()
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken in [r.size * n for n in range(4)]
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
    assert len(found) == len(rows)
    for s, target in targets.items():
        # One document is most of its source, which can't be met closely.
        assert abs(taken[s] - target) <= (longest[s] / 2 if longest[s] > 1000 else 2)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    assert mixing.mix_sources(no_docs).count() == 0


def test_budgets_are_met_closely():
    import numpy as np

    lengths, counts = np.array([3, 7, 50, 900]), np.array([40, 30, 20, 5])
    for budget in (0, 1, 5, 11, 500, 2345, 5829, 5830, 9999):
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert abs(min(budget, int(lengths @ counts)) - int(lengths @ take)) <= 2


def test_budgets_beside_a_very_long_text():
    lengths = np.unique(np.concatenate([np.arange(1, 4000), [10_000_000]]))
    counts = np.full(len(lengths), 2)
    start = time.perf_counter()
    for budget in (7_000_000, 15_000_000, int(lengths @ counts) - 3):
        assert lengths @ mixing.fit_budget(lengths, counts, budget) == budget
    assert time.perf_counter() - start < 5
    # Only long texts: the right ones are found although none is short.
    assert mixing.fit_budget(np.array([700_001, 800_002, 950_000, 990_000]), np.ones(4, int), 1_500_003).tolist() == [1, 1, 0, 0]


def test_shards_keep_equal_texts_and_number_rows(docs, rows, no_docs):
    found = sharding.assign_shards(docs, 4).collect()
    text = {r[0]: r[1] or "" for r in rows}
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        assert (r.size, r.text_crc32) == (len(text[r.doc_id].encode()) + 1, zlib.crc32(text[r.doc_id].encode()))
        shards[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(found) == len(rows)
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_cuts_are_the_best_contiguous_ones():
    rng = random.Random(1)

    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    for _ in range(60):
        sizes = [rng.choice([0, 1, 5, rng.randint(1, 60)]) for _ in range(rng.randint(1, 9))]
        cuts = [0, *sharding.minimax_cuts(sizes, 3)]
        assert len(cuts) <= 4
        assert max([sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])], default=0) == best(sizes, 3)


def test_one_large_group_leaves_the_other_shards_even():
    def shard_sizes(sizes, shards):
        cuts = [0, *sharding.minimax_cuts(sizes, shards)]
        return [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]

    assert sorted(shard_sizes([1, 1, 1, 1, 4, 1, 1, 1, 1], 8)) == [1, 1, 1, 1, 1, 1, 2, 4]
    for place in (0, 30_000, 65_535):
        sizes = [10] * 65_536
        sizes[place] = 300_000
        largest, *others = sorted(shard_sizes(sizes, 8), reverse=True)
        assert len(others) == 7 and largest < 310_000 and min(others) > 75_000 and max(others) < 125_000

    def least_squares(sizes, shards, most):
        if shards == 1:
            return sum(sizes) ** 2 if sum(sizes) <= most else float("inf")
        return min(sum(sizes[:i]) ** 2 + least_squares(sizes[i:], shards - 1, most) for i in range(len(sizes) + 1) if sum(sizes[:i]) <= most)

    rng = random.Random(7)
    for _ in range(100):
        sizes = [rng.choice([0, 1, 5, rng.randint(1, 60)]) for _ in range(rng.randint(1, 9))]
        found = shard_sizes(sizes, 4)
        assert sum(s * s for s in found) == least_squares(sizes, 4, max(found, default=0))


def plain_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]


def test_exact_patterns_match_plain_expressions():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("a1@.2+ -(%é54", k=rng.randint(0, 45)))
        assert personal_data.pattern_spans(text)[0] == plain_spans(text)
    assert personal_data.pattern_spans("a" * 300 + "@b.c")[0] == [(0, 0, 304)]
    assert personal_data.pattern_spans("1" * 100_000 + "a" * 100_000 + "@")[0] == []


# Made-up addresses and numbers.
PERSONAL = [
    (1, "write to jo.ann@mail3.example.com or +1 (974) 555-3436 today"),
    (2, "from 97.51.17.173 with 4111 1111 1111 1111 paid"),
    (3, None),
    (4, ""),
    (5, "nothing in 2019, 12345 or 999.1.1.1"),
    (6, "é" * 70_000 + " 10.0.0.1 "),
]


def made_up(rng, kind):
    """A random address or number of a kind, as the exact patterns find it."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
    if kind == "email":
        return f"{name()}.{name()}@{name()}.com"
    if kind == "ip":
        return ".".join(str(rng.randint(1, 255)) for _ in range(4))
    if kind == "phone":
        return f"+{rng.randint(1, 9)} ({digits(3)}) {digits(3)}-{digits(4)}"
    number = digits(15)
    return " ".join(re.findall("....", number + next(c for c in "0123456789" if personal_data.luhn(number + c))))


#: How the held-out texts write each kind.
REWRITTEN = {
    "email": [lambda t: t.replace("@", " @ "), lambda t: t.replace("@", "(@)")],
    "ip": [lambda t: t.replace(".", "[.]"), lambda t: t.replace(".", " . "), lambda t: t.replace(".", "(.)")],
    "card": [lambda t: t.replace(" ", "."), lambda t: t.replace(" ", "/"), lambda t: t.replace(" ", " - ")],
    "phone": [lambda t: t.replace("+", "00"), lambda t: t.replace("+", "(+)"), lambda t: t.replace("+", "+ ")],
}


def test_tagger_finds_other_notations_in_new_texts(spark):
    rng = random.Random(6)
    words = "please call or write to the new desk before monday and ask for help with paid bills from our old server".split()
    say = lambda k: " ".join(rng.choices(words, k=k))
    train = [(i, f"{say(9)} {made_up(rng, kind)} {say(9)}") for i, kind in enumerate(personal_data.KINDS * 60)]
    train += [(i, say(30)) for i in range(1000, 3000)]  # most texts hold nothing
    model = personal_data.fit_tagger(spark.createDataFrame(train, "doc_id long, text string"))

    cases = [(kind, n, say(6) + " ", write(made_up(rng, kind))) for kind, ways in REWRITTEN.items() for n, write in enumerate(ways) for _ in range(50)]
    plain = [f"on 2024-73-19 45:12 {say(3)}", "born 12/05/1987 in", "1234567 of 20 000", "see 1.2.3 or 4000 - 5000", f"{say(4)} 19.99"] * 20
    texts = [before + text + " " + say(5) for _, _, before, text in cases] + plain
    rows = PERSONAL + [(100 + i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(table, model).collect()}
    for doc_id, text in rows:
        exact = [(personal_data.KINDS[k], a, b) for k, a, b in plain_spans(text or "")]
        assert [tuple(s) for s in found[doc_id].base] == exact
        assert set(exact) <= {tuple(s) for s in found[doc_id].spans}
    hits = Counter()
    for i, (kind, n, before, text) in enumerate(cases):
        hits[kind, n] += (kind, len(before), len(before) + len(text)) in {tuple(s) for s in found[100 + i].spans}
    assert min(hits[kind, n] for kind, ways in REWRITTEN.items() for n in range(len(ways))) >= 40, hits
    assert sum(len(found[100 + len(cases) + i].spans) for i in range(len(plain))) <= 2
    assert personal_data.find_personal_data(table.limit(0), model).count() == 0
    assert personal_data.fit_tagger(table.limit(0)).keys() == model.keys()


def test_tag_gradients_are_those_of_small_changes():
    rng = np.random.default_rng(4)
    model = tagger.new_model(3, hidden=4)
    codes, tags = rng.integers(0, 8, (5, 6)), rng.integers(0, 3, (5, 6))
    _, grads = tagger.gradients(model, codes, tags)
    for name, grad in grads.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for change in (0.01, -0.02):
            model[name][place] += change
            losses.append(tagger.gradients(model, codes, tags)[0])
        model[name][place] += 0.01
        assert grad[place] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02), name


def test_best_tags_score_highest_of_all_sequences():
    rng = np.random.default_rng(5)
    model = tagger.new_model(3, hidden=4)
    model["moves"] = rng.standard_normal((3, 3)).astype(np.float32)
    codes = rng.integers(0, 128, (20, 5))
    scores, _ = tagger.emissions(model, codes)

    def score(row, tags):
        return sum(scores[i, row, t] for i, t in enumerate(tags)) + sum(model["moves"][a, b] for a, b in zip(tags, tags[1:]))

    for row, tags in enumerate(tagger.best_tags(model, codes).tolist()):
        assert tuple(tags) == max(itertools.product(range(3), repeat=5), key=lambda t: score(row, t))


def test_windows_are_reconciled_over_the_whole_text():
    n, step = personal_data.WINDOW, personal_data.STEP
    cut = (0, (3, n - 5, n))  # ends with its window, so the next one decides
    whole = (step, (3, n - 5, n + 9))
    assert personal_data.reconcile([cut, whole], 1000) == [(3, n - 5, n + 9)]
    assert personal_data.reconcile([cut], n) == [(3, n - 5, n)]


def test_language_uses_all_evidence(spark):
    # Made-up words with the letter groups of two invented languages.
    rng = random.Random(8)
    speak = lambda parts, k: " ".join("".join(rng.choices(parts, k=3)) for _ in range(k))
    xx, yy = ["ka", "lo", "mi", "tu"], ["sch", "ung", "ße", "rt"]
    train = [(i, speak(xx if i % 2 else yy, 40), "xx" if i % 2 else "yy") for i in range(80)]
    profiles = language.fit_profiles(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    assert profiles.languages == ["xx", "yy", language.UNKNOWN]
    rows = [(i, speak(xx, 30), "xx-XX", "a.example.xx") for i in range(40)] + [(100 + i, speak(yy, 30), "yy", "b.example.yy") for i in range(40)]
    # A text with letter groups of neither language is settled by what is known beside it.
    mixed = "qq"
    rows += [(200, mixed, "xx", None), (201, mixed, "yy", None), (202, mixed, None, "a.example.xx"), (203, mixed, "", "B.example.yy")]
    rows += [(300, None, "xx", None), (301, "123 %%%", "yy", ""), (302, speak(xx, 50_000), None, None), (0, rows[0][1], "xx", "a.example.xx")]
    found = language.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string"), profiles).collect()
    by_id = {r.id: r.language for r in found}
    assert len(found) == len(rows)
    assert {by_id[i] for i in range(40)} == {"xx"} and {by_id[100 + i] for i in range(40)} == {"yy"}
    assert [by_id[i] for i in (200, 201, 202, 203)] == ["xx", "yy", "xx", "yy"]
    assert [by_id[i] for i in (300, 301, 302)] == [language.UNKNOWN, language.UNKNOWN, "xx"]
    assert all(0 < r.probability <= 1 for r in found)


def test_rare_languages_are_known(spark):
    # Made-up words; one language has 3 texts in 3,000.
    rng = random.Random(9)
    speak = lambda parts, k: " ".join("".join(rng.choices(parts, k=3)) for _ in range(k))
    common, rare = ["ka", "lo", "mi", "tu"], ["жо", "ще", "ла", "ры"]
    train = [(i, speak(common, 5), "xx") for i in range(3000)] + [(5000 + i, speak(rare, 200), "zz") for i in range(3)]
    profiles = language.fit_profiles(spark.createDataFrame(train, "doc_id long, text string, lang string"), sample_rows=20)
    assert profiles.languages == ["xx", "zz", language.UNKNOWN]
    texts = [(1, speak(rare, 30), None, None), (2, speak(common, 30), None, None)]
    found = language.identify_languages(spark.createDataFrame(texts, "id long, text string, declared string, host string"), profiles)
    assert {r.id: r.language for r in found.collect()} == {1: "zz", 2: "xx"}


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    scores = quality.fit_quality(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2")
    label = {r.doc_id: r.quality for r in held.collect()}
    found = quality.score_quality(held, scores).collect()
    right = sum((r.score >= 0.7) == (label[r.doc_id] == 1) for r in found)
    assert len(found) == len(label) and right >= 0.95 * len(label)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a" * 3_000_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, scores).collect())


def test_quality_without_both_labels_is_constant(spark, no_docs):
    one = spark.createDataFrame([(1, "good text", 1)], "doc_id long, text string, quality int")
    assert quality.score_quality(one, quality.fit_quality(one)).first().score > 0.9
    assert quality.score_quality(one, quality.fit_quality(one.limit(0))).first().score == 0.5
