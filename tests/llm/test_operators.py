"""Corpus operators against brute force and hand-written results; all texts are made up for the tests."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agentlake.llm import (components, decontamination, language, mixing, near_duplicates, pages, quality, repeated_spans, rules, secrets,
                           text_stats, toxicity)
from agentlake.llm.automaton import compile_lexicon
from agentlake.llm.words import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node long, component string"
ODD = [None, "", " \n\t ", "one", "ÉTÉ ñ 漢字", "a b c d"]


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies, near copies and shared passages, odd texts, repeated rows, null ids and clashing columns."""
    rng = random.Random(5)
    base = [_words(rng, rng.randrange(30, 140)) for _ in range(25)]
    passage = _words(rng, 45)
    texts = [" ".join(t) for t in base] + [" ".join(base[0])] * 4
    for t in base[:12]:
        for _ in range(4):
            copy = list(t)
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 20) + passage + _words(rng, 20)) for _ in range(4)] + ODD
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None, None, None, None), (5, texts[9], "en", "s1", 1, 7, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def test_near_duplicates_match_all_pairs(corpus):
    rows = corpus.select("doc_id", "text").collect()
    split = [(r.text or "").lower().split() for r in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    expected = collections.Counter((r.doc_id, len(s), ids[g]) for r, s, g in zip(rows, sets, group))
    assert collections.Counter(map(tuple, near_duplicates.near_duplicates(corpus).collect())) == expected
    kept = near_duplicates.keep_one(corpus)
    assert kept.columns == corpus.columns
    assert sum(bool((r.text or "").split()) for r in kept.collect()) == len({g for g, s in zip(group, sets) if s})


def test_near_duplicates_at_the_limit(spark):
    """Texts of n shingles link with their beginnings of 75 % of them, and not with one shingle less."""
    rows, expected = [], {}
    for n in range(1, 60):
        least = -(-3 * n // 4)
        for i, part in enumerate((least, least - 1)):
            if part:
                first = 1000 * i + 4 * n
                text = [f"n{n}i{i}w{w}" for w in range(n + 4)]
                rows += [(first, " ".join(text)), (first + 1, " ".join(text[:part + 4]))]
                expected |= {first: first, first + 1: first + i}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_only_texts_that_may_be_needed_are_marked(spark):
    docs = spark.range(-1, 20_000).withColumnRenamed("id", "number")
    chosen = docs.where("number % 10 = 9 or number = -1")
    found = near_duplicates.marked(docs, "number", chosen).where("__marked")
    assert chosen.join(found, "number", "left_anti").isEmpty()
    assert found.count() < chosen.count() + 50


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}


def test_repeated_passages_match_every_window(corpus):
    rows = corpus.select("doc_id", "text").collect()
    split = [(r.text or "").split() for r in rows]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    expected = collections.Counter()
    for r, w in zip(rows, split):
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert collections.Counter(map(tuple, repeated_spans.remove_repeated(corpus).collect())) == expected
    differences = {(a - b) % repeated_spans.PERIOD for a in repeated_spans.COVER for b in repeated_spans.COVER}
    assert differences == set(range(repeated_spans.PERIOD))


def test_benchmark_items_with_edits_are_found(spark):
    rng = random.Random(2)
    items = [(i, _words(rng, rng.randrange(15, 90), 5000)) for i in range(60)]
    docs = []
    for i, words in items:
        for kind, edit in enumerate((lambda w: ["other"], lambda w: ["other", w], lambda w: [])):
            places = set(rng.sample(range(len(words)), len(words) // 5))
            edited = [x for at, w in enumerate(words) for x in (edit(w) if at in places else [w])]
            docs.append((100 * kind + i, " ".join(_words(rng, 50, 5000) + edited + _words(rng, 50, 5000))))
    docs += [(1000 + i, " ".join(_words(rng, 200, 5000))) for i in range(30)] + [(2000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, ""), (97, "w7"), (96, "one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert all(doc < 300 and doc % 100 == item for doc, item in found)
    # Replaced, inserted and deleted words.
    assert all(sum(doc // 100 == kind for doc, _ in found) >= 57 for kind in range(3))
    assert decontamination.remove_leaks(docs, items).count() == docs.count() - len(found)
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()


def test_secrets_and_weak_candidates(spark):
    key, opaque = "AKIA" + "ABCD1234" * 2, "aB3" * 12
    texts = [f'é token = "abcdef1" {key}', "token=abc", f"x {opaque} y", f"{key} then {opaque}", "see http://a.example/b", *ODD]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.spans] for r in rows]
    assert kinds[:5] == [["assign", "access"], [], [], ["access", "opaque"], []] and not any(kinds[5:])
    assert texts[0][rows[0].spans[0].start:rows[0].spans[0].end] == 'token = "abcdef1'
    clean = secrets.redact(spark.createDataFrame([(1, texts[0]), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ['é [assign removed]" [access removed]', None]


def test_mixing_reaches_its_targets(corpus):
    rows = mixing.mix_sources(corpus).collect()
    assert len(rows) == corpus.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert mixing.source_targets([10, 10, 80], [3, 2, 1]) == [30.0, 30.0, 40.0]
    # Pattern 0 lies in both sources, pattern 1 in the first only: the first one leaves the shared text to the second.
    assert mixing.route([10, 10], {(0, 0): 10, (0, 1): 10, (1, 0): 10}, [10, 10]) == {(0, 0): 0, (0, 1): 10, (1, 0): 10}


def test_mixing_counts_every_shared_text_once(spark, monkeypatch):
    rows = [(i, f"t{i} is short", f"s{bit}") for i in range(1, 700) for bit in range(10) if i >> bit & 1]
    planned, route_words = [], mixing.route_words
    monkeypatch.setattr(mixing, "route_words", lambda unique, *rest: planned.append(int(sum(unique))) or route_words(unique, *rest))
    mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert planned == [3 * 699]


def test_mixing_takes_other_texts_before_copies(spark):
    rows = [(i, f"text {i % 40}", "a") for i in range(80)] + [(100 + i, "text 0", "a") for i in range(100)]
    rows += [(200 + i, f"text {i}", "b") for i in range(40)] + [(300 + i, f"only {i}", "b") for i in range(100)]
    rows += [(500 + i, "text 7", "c") for i in range(30)] + [(600, "once", "c"), (601, "twice", "c"), (602, "twice", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).join(docs, "doc_id").collect()
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    words, by_source = collections.Counter(), collections.Counter()
    for r in found:
        words[r.text] += r.taken
        by_source[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in by_source.items())
    shared = [words[f"text {i}"] for i in range(40) if i not in (0, 7)]
    assert max(shared) - min(shared) <= 2 and min(words.values()) > 0


def test_final_mix_carries_the_documents(spark, corpus):
    mixed = corpus_pipeline.mix(spark, corpus, "")
    assert set(corpus.columns) < set(mixed.columns)
    texts = {(r.doc_id, r.text) for r in corpus.collect()}
    assert all(r.taken > 0 and (r.doc_id, r.text) in texts for r in mixed.collect())


def test_counts_of_a_text(spark):
    text = "a b c a b c\n\nx# é\nx# é\n \n"
    row = text_stats.text_counts(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), ["doc_id"]).orderBy("doc_id").collect()
    assert [row[0][c] for c in text_stats.COUNTS[:5]] == [10, 12, 2, 1, 6]
    assert not any(row[1][c] for c in text_stats.COUNTS)


def test_lexicon_finds_one_edit():
    import pyarrow as pa
    lexicon = compile_lexicon(["idiot", "bad"])
    texts = ["idiot", "idiots", "idi0t", "idot", "idiiot", "diot", "idt", "bat", "badly", "fine"]
    (_, block), = blocks([pa.RecordBatch.from_pydict({"text": texts})])
    found = {texts[w]: (lexicon.terms[t], bool(f)) for w, t, f in zip(*lexicon.find(block))}
    assert found == {"idiot": ("idiot", False), "idiots": ("idiot", False), "idi0t": ("idiot", True), "idot": ("idiot", True),
                     "idiiot": ("idiot", True), "diot": ("idiot", True), "badly": ("bad", False)}


def test_quotation_counts_less_than_abuse(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    texts = ["you stupid idiot loser", 'the report says "stupid idiot loser" was written', "a calm day", *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = [r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).orderBy("doc_id").collect()]
    assert score[0] > score[1] > score[2] and all(s == score[2] for s in score[3:])


def test_misspelt_terms_beside_short_stems(spark):
    # Made up for the test: insults, some invented and some misspelt late, so that only short stems cover them all.
    rng = random.Random(3)
    insults = ["idiot"] * 4 + ["idioot"] + ["grumblok"] * 4 + ["grumbblok"]
    texts = [(i, " ".join([*_words(rng, 20), insults[i // 2 % 10] if i % 2 else "friend", *_words(rng, 20)])) for i in range(400)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert "idio" in model.lexicon.terms
    asked = ["id1ot", "udiot", "idiot", "gru8blok", "grumblo", "vrumblok", "friend", "calm"]
    docs = spark.createDataFrame([(i, " ".join([*_words(rng, 20), word, *_words(rng, 20)])) for i, word in enumerate(asked)], "doc_id long, text string")
    score = {asked[r.doc_id]: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert {word for word, s in score.items() if s >= 0.5} == set(asked[:6]), score


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    found = language.document_languages(docs).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = quality.score_quality(docs).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    kept = rules.quality_verdicts(docs, labels).join(labels, "doc_id").where("not base_failed")
    assert kept.agg(F.avg((F.col("quality") == F.col("kept").cast("int")).cast("int"))).first()[0] > 0.9


def test_learned_operators_take_empty_tables(spark, corpus):
    empty, labels = corpus.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.document_toxicity(empty, labels).isEmpty() and language.document_languages(empty).isEmpty()
    assert rules.quality_verdicts(empty, labels).isEmpty() and quality.score_quality(empty).isEmpty()
    assert mixing.mix_sources(empty).isEmpty() and near_duplicates.near_duplicates(empty).isEmpty()
    assert repeated_spans.span_report(empty).isEmpty() and secrets.secret_report(empty).isEmpty()


def test_page_text():
    html = ('<nav><a href="/">Home</a></nav><div id="sidebar">x, y</div><article><h1>T &amp; U</h1><p>One<br>two <b>three</b>.<p>Four</article>'
            '<div class="comments"><p>hey, you, there</p></div><script>if(a<b){"</p>"}</script><footer>f</footer>')
    assert pages.main_text(html) == "T & U\nOne two three.\nFour"
    assert pages.main_text(None) == pages.main_text("") == "" and pages.main_text("plain < text") == "plain < text"


def test_page_text_within_marked_wrappers():
    article = "<article><h1>Title</h1><p>First, second and third.</p></article>"
    aside = '<div class="sidebar"><p>More, and more, to read here.</p></div>'
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class='sidebar-layout'>", "</div>"), ("<form id='page'>", "</form>"),
                       ("<form><div id='sidebarPage'>", "</div></form>")):
        assert pages.main_text(f"<nav>Home</nav>{start}{article}{aside}{end}") == "Title\nFirst, second and third."
    plain = "<p>" + "Long text, with commas, and so on. " * 9 + "</p>"
    assert pages.main_text(f"<form><div>{plain}</div>{aside}</form>") == pages.main_text(f"<div>{plain}</div>") != ""
    comments = "<div class='comments'><article><p>" + "I, for one, agree. " * 50 + "</p></article></div>"
    assert pages.main_text(f"<div>{plain}</div>{comments}") == pages.main_text(f"<div>{plain}</div>")
    assert pages.main_text(f"<div class='has-comments'>{article}{comments}</div>") == "Title\nFirst, second and third."


def test_page_text_keeps_siblings():
    intro, text = "A long introduction without any comma that tells what the whole page is about and why.", "Many words, with commas, in a row. " * 12
    links = "<ul><li><a href='/'>One more page to read</a><li><a href='/'>Another page to read</a></ul>"
    body = "".join(f"<p>{text}</p>" for _ in range(8))
    lines = [text.strip()] * 8
    html = f"<body>{links}<div><h1>Title</h1><p>{intro}</p>{links}<div>{body}</div><h2>Part</h2><p>Short.</p><p>{intro}</p>{links}</div></body>"
    assert pages.main_text(html).split("\n") == ["Title", intro, *lines, "Part", "Short.", intro]
    assert pages.main_text(f"<div><h1>Title</h1>{intro}<div><div>{body}</div></div></div>").split("\n") == ["Title", intro, *lines]
    html = f"<article><p>{intro}</p></article><article><p>Short.</p></article><article>{body}</article><article>{links}</article>"
    assert pages.main_text(html).split("\n") == [intro, "Short.", *lines]


def test_comments_marked_up_as_articles_are_left_out():
    body = "<p>A long first line, with a comma and many more words than most of the other lines have.</p><p>Second line, here.</p>"
    reply = "<article class='comment'><p>I read this, and I liked it, and I write far more than the author did, so that it counts, and counts.</p></article>"
    plain = pages.main_text(f"<article>{body}</article>")
    assert plain.count("\n") == 1
    for html in (f"<article>{body}{reply}{reply}</article>", f"<article>{body}</article>{reply}{reply}", f"<main><article>{body}</article>{reply}</main>",
                 f"<main><article class='post comments-open'>{body}</article></main>", f"<article class='post comments-open'>{body}</article>"):
        assert pages.main_text(html) == plain
    rows = "<table>" + "<tr><td>cell</b>" * 20_000 + "</table>"
    assert pages.main_text(rows).count("cell") == 20_000


def test_rules_take_documents_with_a_column_named_good(corpus, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert rules.quality_verdicts(corpus.withColumn("good", F.lit("x")), labels).count() == corpus.count()
