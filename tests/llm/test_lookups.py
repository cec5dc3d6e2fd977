"""Address rules, lexical search and hard negatives against plain versions; all rows are made up for the tests."""

import collections
import math
import random
import re

from agentlake.llm import hard_negatives, lexical_search, url_rules
from pyspark.sql import functions as F

RULES = [("Example.org", "/es/", "block"), ("org", "/", "allow"), ("com", None, "block"), ("a.com", "/x", "allow"), ("a.com", "/x", "block"),
         ("b.com", "/é", "allow"), ("net", "/q", "maybe"), (None, "/", "block")]
URLS = ["https://m.EXAMPLE.org/es/1?x=/", "http://example.org/en/1#top", "http://org/", "http://org", "ftp://badexample.org/es/", "http://a.com/xyz",
        "http://b.com/été", "http://b.com/ete", "http://x.net/q", "no address", "", None, "http:///path", "x://a.b://c.com/", "http://com?/x\n",
        "http://" + "a." * 5000 + "com/" + "p" * 50000]


def _verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    best = max(((len(h + p), len(h), h + p, v) for (h, p), v in {(h.lower(), p or ""): v for h, p, v in RULES if h and v != "maybe"}.items()
                if ("." + host).endswith("." + h) and path.startswith(p)), default=(0, 0, None, "allow"))
    return host, path, *best[2:]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(URLS)] + [(0, URLS[0], None)], "page_id long, url string, host string")
    index = url_rules.index_rules(spark.createDataFrame(RULES, "host string, path string, verdict string"))
    got = url_rules.judge_urls(pages, index).orderBy("page_id").select("page_id", "host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [(i, *_verdict(URLS[i])) for i in [0, *range(len(URLS))]]
    none = url_rules.index_rules(spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in url_rules.judge_urls(pages, none, otherwise="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), index).isEmpty()


def test_url_rules_survive_equal_digests(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "_digest", lambda text: len(text))
    index = url_rules.index_rules(spark.createDataFrame([("a.org", "/", "block"), ("b.org", "/", "allow"), ("c.org", "/", "block")], "host string, path string, verdict string"))
    rows = [{"host": host, "path": "/", "url": f"x://{host}/"} for host in ("b.org", "c.org", "d.org")]
    got = url_rules.judge_urls(spark.createDataFrame(rows), index, otherwise="none").orderBy("host").collect()
    assert [(r.rule, r.verdict) for r in got] == [("b.org/", "allow"), ("c.org/", "block"), (None, "none")]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_search_scores_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT", 200)
    monkeypatch.setattr(lexical_search, "FIRST_STRATA", 2)
    monkeypatch.setattr(lexical_search, "BLOCK", 5)
    rng = random.Random(1)
    word = lambda: f"W{int(rng.paretovariate(0.7)) % 60}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", "-- !", "É w1,W2;w2", texts[3], texts[3], "w5 " * 30000]
    docs = list(enumerate(texts)) + [(3, texts[3])]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 9)))) for i in range(12)] + [(50, None), (51, "?"), (52, "unseen"), (53, "é w1 w1")]
    counts = [(i, collections.Counter(_terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    expected = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            scored.append((-score, i))
        expected |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scored if x[0])[:10])}
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("x"))
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search(frame, wanted)
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == expected
    assert lexical_search.search(frame.limit(0), wanted).isEmpty() and lexical_search.search(frame, wanted.limit(0)).isEmpty()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    monkeypatch.setattr(hard_negatives, "PAIRS", 400)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in centres[i % 4]], (i % 4 + (rng.random() < 0.3)) % 4) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(60)]
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    odd = [(900, None, 1), (1000, [1.0] * 24, None), (1010, [1.0] * 23 + [float("nan")], 1), (1020, [1.0] * 23 + [None], 1), (1030, [1.0], 1),
           (1040, [float("inf")] * 24, 1), (None, [1.0] * 24, 1)]
    expected = set()
    for a in range(0, 360, 10):
        score = {i: sum(x * y for x, y in zip(v, whole[a][0])) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:5]:
            near = [i for i in order if whole[i][1] != whole[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(near)}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3).withColumn("score", F.lit(1))
    got = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected) > 100
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
