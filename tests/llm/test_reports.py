"""Reports of the corpus operators against plain Python; all texts, pages and credentials are made up for the tests."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from agentlake.llm import language, pages, quality, repeated_spans, rules, secrets, text_stats, toxicity

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_spans(text):
    """Spans of assignments, access identifiers and hexadecimal runs, by start and then in that order."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_secret_report_matches_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["token=", 'Secret": "', "api_key : ", "APIKEY='", "password", " ", "\n", "é𝄞", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0a1b2c3d" * 3,
             "f" * 23, "abcdef", "x_y.z=", "12345", "==", "user=me", "https://host.example/p", "Ab3" * 12]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300))]
    found = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert found[i].base_sha256 == digest(",".join(spans)), text
        assert [found[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        assert set(spans) <= set(found[i].spans.split(",")) | {""}


def test_kept_text_digest(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"é  one\n{passage} end"), (2, f"{passage}\ttwo"), (3, None), (4, " a b  c ")], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in repeated_spans.span_report(docs).collect()}
    assert found == {1: (43, 40, digest("é one end")), 2: (41, 40, digest("two")), 3: (0, 0, digest("")), 4: (2, 0, digest("a b c"))}


def test_page_rows(spark):
    rows = [(1, "u", "<article><p>One &eacute;&#x1F600;</p><p>two\n  three</p></article><footer>f</footer>"), (2, None, None), (2, None, None), (None, "v", "")]
    found = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", "One é😀\ntwo three", 16), (2, None, "", 0), (2, None, "", 0), (None, "v", "", 0)], key=str)


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_held_out_labels_do_not_matter(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    fold = lambda folds: F.crc32(F.col("doc_id").cast("string")) % folds
    scores = lambda found: {r.doc_id: tuple(r) for r in found.collect()}
    before = scores(toxicity.document_toxicity(docs, labels))
    flipped = labels.withColumn("toxic", F.when(fold(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert scores(toxicity.document_toxicity(docs, flipped)) == before
    assert all(row[1] == held_out(i, 5, 0) for i, row in before.items())
    before = scores(language.document_languages(docs))
    other = docs.withColumn("lang", F.when(fold(3) == 1, F.lit("xx")).otherwise(F.col("lang")))
    assert scores(language.document_languages(other)) == before
    assert all(row[1] == held_out(i, 3, 1) for i, row in before.items())


def test_scores_without_any_id(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.score, r.predicted) for r in quality.score_quality(docs).collect()] == [(None, 0.5, 1)] * 2


def test_odd_and_very_long_texts(spark):
    rng = random.Random(4)
    long = " ".join(f"word{rng.randrange(50_000)}" for _ in range(400_000))
    docs = spark.createDataFrame([(0, long, "en"), (1, None, "en"), (2, " \n", "de"), (3, "123 !", "de"), (4, "das Haus", "de"), (5, "x" * 2_000_000, None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(6)], "doc_id long, toxic int, quality int")
    counts = {r.doc_id: (r.n_words, r.word_chars) for r in text_stats.text_counts(docs, ["doc_id"]).collect()}
    assert counts[0] == (400_000, len(long) - 399_999) and counts[1] == counts[2] == (0, 0) and counts[5] == (1, 2_000_000)
    found = {r.doc_id: r for r in language.document_languages(docs).collect()}
    assert len(found) == 6 and all(found[i].lang_pred == "und" for i in (1, 2, 3))
    for scored in (quality.score_quality(docs), toxicity.document_toxicity(docs, labels)):
        assert scored.where("score between 0 and 1").count() == 6
    kept = {r.doc_id: (r.base_failed, r.kept) for r in rules.quality_verdicts(docs, labels).collect()}
    assert kept[1] == kept[4] == (True, False) and not kept[0][0]
    assert repeated_spans.span_report(docs).where("n_removed = 0").count() == 6
