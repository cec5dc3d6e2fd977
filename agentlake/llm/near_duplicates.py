"""Near-duplicate documents by the Jaccard similarity of their word shingles.

First most sets leave. Two fifths of each set, its shingles with the smallest
hashes, are enough to see that it has no similar one: of what two similar sets have
in common, at least 15 % of either set lies in both parts. The whole sets that are
left are joined on a prefix of their shingles in rare-first order, with exact
counts; length, positional and suffix filters judge a pair at a common shingle, and
sets are compared once per pair.

Texts are large, so only those that may be needed are moved between tasks: a small
table of marks, the same size for any corpus, tells where a text is read whether it is.

Texts with equal sets form one class. Each set is first compared with one central
set among those that share its shingles, which joins large groups of near copies
in as many comparisons as they have members. Then all pairs between different
components are compared, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlake.llm.components import components
from agentlake.llm.text_stats import repeats
from agentlake.llm.words import Words, blocks, mix
from agentlake.session import materialize, work_path

SHINGLE = 5
#: Least similarity in percent.
SIMILARITY = 75
#: Buckets of the shingle counts that find very common shingles; their number never grows.
COUNT_BUCKETS = 1 << 16
#: Shingles above the average that make a bucket common.
COMMON = 2_000
#: Groups of 64 marks that tell which documents may be meant; their number never grows.
MARKS = 1 << 18


def shingle_sets(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as (text, hash); a text of fewer words is one shingle as a whole."""
    text, _, key = block.sequences(SHINGLE)
    parts = [(text, key)]
    for size in range(1, SHINGLE):
        short, _, whole = block.sequences(size)
        only = block.counts[short] == size
        parts.append((short[only], mix(whole[only], seed=size)))
    text, key = (np.concatenate(column) for column in zip(*parts, strict=True))
    later, _ = repeats(text, key)
    return text[~later], key[~later]


def set_keys(text: np.ndarray, key: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, key) of each text's set; equal sets have equal keys."""
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(n + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(key[order], seed=11))])
    return np.diff(cuts), mix(total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _new_sets(node: np.ndarray, size: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which texts have words and a set that this task has not met before."""
    fresh = np.zeros(len(node), bool)
    for i in np.flatnonzero(size).tolist():
        key = int(node[i])
        if key not in seen:
            seen.add(key)
            fresh[i] = True
    return fresh


def document_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, size, node) for every document, node being its class of equal sets, and which buckets are common.

    A bucket of shingles is common when it holds far more than the average one.
    Texts without words have a node each.
    """

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(COUNT_BUCKETS, np.int64), set()
        for rows, block in blocks(batches, lower=True):
            text, key = shingle_sets(block)
            size, node = set_keys(text, key, rows.num_rows)
            total += np.bincount(key[_new_sets(node, size, seen)[text]] % np.uint64(COUNT_BUCKETS), minlength=COUNT_BUCKETS)
            yield _batch(doc_id=rows.column("doc_id"), size=size, node=node, bucket=pa.nulls(len(node), pa.int32()))
        used = np.flatnonzero(total)
        none = pa.nulls(len(used), pa.int64())
        yield _batch(doc_id=none, size=total[used], node=none, bucket=used.astype(np.int32))

    found = materialize(docs.mapInArrow(keyed, "doc_id bigint, size bigint, node bigint, bucket int"))
    buckets = found.where("bucket is not null").groupBy("bucket").agg(F.sum("size").alias("n"))
    usual = (buckets.agg(F.sum("n")).first()[0] or 0) / COUNT_BUCKETS
    common = np.zeros(COUNT_BUCKETS, bool)
    common[buckets.where(F.col("n") > 2 * usual + COMMON).toArrow().column("bucket").to_numpy()] = True
    sets = found.where("bucket is null").select("doc_id", "size", F.when(F.col("size") > 0, F.col("node")).otherwise(F.xxhash64("doc_id")).alias("node"))
    return sets, common


def candidates(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(node, shared): how many shingles of each set's part lie in parts of other sets; nodes without any are left out.

    A part is the two fifths of a set with the smallest hashes. The larger of two
    similar sets shares 75 % of its shingles, and at most 60 % are left out, so both
    parts have 15 % of it in common.

    Shingles of the ``common`` buckets count as shared without a look, so no task
    gathers the sets of a very frequent one.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for rows, block in blocks(batches, lower=True):
            text, key = shingle_sets(block)
            size, node = set_keys(text, key, rows.num_rows)
            fresh = _new_sets(node, size, seen)[text]
            text, key = text[fresh], key[fresh]
            order = np.lexsort((key, text))
            text, key = text[order], key[order]
            kept = np.arange(len(text)) - np.searchsorted(text, text) < size[text] - size[text] * 3 // 5
            text, key = text[kept], key[kept]
            sure = common[key % np.uint64(COUNT_BUCKETS)]
            known = np.bincount(text[sure], minlength=rows.num_rows)
            some = np.flatnonzero(known)
            text, key = text[~sure], key[~sure]
            yield _batch(shingle=np.concatenate([key.view(np.int64), node[some]]), shared=np.concatenate([np.zeros(len(key), np.int64), known[some]]),
                         node=np.concatenate([node[text], node[some]]))

    rows = docs.select("text").mapInArrow(parts, "shingle bigint, shared bigint, node bigint")
    same = Window.partitionBy("shingle")
    rows = rows.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)}).where("shared > 0 or low <> high")
    return rows.groupBy("node").agg(F.sum(F.greatest("shared", F.lit(1))).alias("shared"))


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder; Spark then knows their true size and broadcasts them only if small."""
    path = work_path(rows.sparkSession, "near_duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def marked(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """The rows with ``__marked``: true if ``chosen`` holds the row's key, and for few other rows.

    Each chosen key sets one of a fixed count of marks, which every task gets, so no
    row has to move. The more keys are chosen, the more other rows are marked too.
    """
    place = F.xxhash64(key)
    group, mark = F.pmod(place, F.lit(MARKS)).alias("__group"), F.shiftrightunsigned(place, 58).cast("int").alias("__mark")
    marks = chosen.select(group, mark).groupBy("__group").agg(F.expr("bit_or(shiftleft(1L, __mark))").alias("__marks"))
    found = rows.select("*", group, mark).join(F.broadcast(marks), "__group", "left")
    return found.withColumn("__marked", F.coalesce(F.getbit("__marks", "__mark") == 1, F.lit(False))).drop("__group", "__mark", "__marks")


def whole_sets(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, size, shingles) with the whole set of every node that shares enough, read from one document of each; repeated rows repeat it."""
    firsts = sets.groupBy("node", "size").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("number"))
    chosen = _stored(firsts.join(nodes, "node").where("20 * shared >= 3 * size").select("node", "number"))
    texts = marked(docs.select("text", F.coalesce("doc_id", F.lit(-1)).alias("number")), "number", chosen)
    texts = texts.where("__marked").join(chosen, "number").select("node", "text")

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            text, key = shingle_sets(block)
            size, node = set_keys(text, key, rows.num_rows)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(rows.num_rows + 1)).astype(np.int32)
            # Several rows may carry the chosen id.
            same = pa.array(node == rows.column("node").to_numpy())
            yield _batch(node=rows.column("node"), size=size, shingles=pa.ListArray.from_arrays(cuts, key[order].view(np.int64))).filter(same)

    return texts.mapInArrow(listed, "node bigint, size bigint, shingles array<bigint>")


def needed(size: Column) -> Column:
    """Least number of shingles that a set shares with a similar one."""
    return F.ceil(size * SIMILARITY / 100)


def shared_shingles(whole: DataFrame) -> DataFrame:
    """(node, size, shingles, odd) of each set that may have a similar one: what it shares with others, rarest first."""
    rows = whole.select("node", "size", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(counts, "shingle").groupBy("node", "size").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("all"))
    odd = F.size(F.filter("all", lambda x: x["shingle"].bitwiseAND(F.lit(1)) == 1))
    return shared.where(F.size("all") >= needed(F.col("size"))).select("node", "size", F.col("all.shingle").alias("shingles"), odd.alias("odd"))


def prefixes(heads: DataFrame) -> DataFrame:
    """(shingle, set) for the rarest shared shingles of each set; similar sets have one of them in common.

    ``set`` holds the node, its size and how many even and odd shingles it has from
    this one on, in rare-first order. Unshared shingles are the rarest of all and
    take up the first places of a prefix.
    """
    length = F.size("shingles") - needed(F.col("size")) + 1
    rows = heads.select("node", "size", "odd", F.size("shingles").alias("shared"), F.slice("shingles", F.lit(1), length.cast("int")).alias("first"))
    rows = rows.select("node", "size", "odd", "shared", F.posexplode("first").alias("at", "shingle"))
    is_odd = F.col("shingle").bitwiseAND(F.lit(1))
    before = F.sum(is_odd).over(Window.partitionBy("node").orderBy("at")) - is_odd
    rows = rows.withColumn("odd", F.col("odd") - before)
    return rows.select("shingle", F.struct((F.col("shared") - F.col("at") - F.col("odd")).alias("even"), "odd", "size", "node").alias("set"))


def enough(overlap: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b with this overlap are similar enough."""
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (a + b)


def may_link(x: str, y: str) -> Column:
    """Whether two sets may be similar enough if this common shingle is their first one.

    Then all they share lies from here on in both orders, and no more of it is even
    or odd than in either set. A similar pair passes at its first common shingle,
    whatever its later ones say.
    """
    most = lambda part: F.least(f"{x}.{part}", f"{y}.{part}")
    return enough(most("even") + most("odd"), F.col(f"{x}.size"), F.col(f"{y}.size"))


def leader_pairs(rows: DataFrame) -> DataFrame:
    """Each set with the most central one among the leaders of its shingles.

    A shingle is led by the set that has the largest share of its shingles from
    there on: it has few of its own and is similar to most that hold the shingle.
    """
    central = F.struct(((F.col("set.even") + F.col("set.odd")) / F.col("set.size")).alias("share"), F.col("set").alias("set"))
    leaders = rows.groupBy("shingle").agg(F.max(central).alias("leader"))
    near = rows.join(leaders, "shingle").withColumn("y", F.col("leader.set")).where("set.node <> y.node").where(may_link("set", "y"))
    return near.groupBy(F.col("set.node").alias("a")).agg(F.max("leader").alias("leader")).select("a", F.col("leader.set.node").alias("b"))


def remaining_pairs(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs that share a shingle but not a component.

    Sets of a shingle's largest component are not paired with each other, so a
    large group of copies costs as many pairs as there are sets outside it.
    """
    placed = rows.withColumn("node", F.col("set.node")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    placed = placed.join(mixed, "shingle").select("shingle", "component", "largest", "set")
    x, y = placed.where("component <> largest").alias("x"), placed.alias("y")
    # Two sets outside the largest component meet once.
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.set.node") < F.col("y.set.node"))
    found = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & once & may_link("x.set", "y.set"))
    return found.select(F.least("x.set.node", "y.set.node").alias("a"), F.greatest("x.set.node", "y.set.node").alias("b")).distinct()


def verified(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs whose sets are similar enough; what two sets have in common is among the shingles they share with others.

    Only sets that occur in pairs are moved, as long as the pairs themselves are small.
    """
    pairs = _stored(pairs)
    side = lambda name: pairs.join(heads.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"set_{name}")), name)
    both = side("a").join(side("b"), ["a", "b"])
    return both.where(enough(F.size(F.array_intersect("set_a", "set_b")), F.col("size_a"), F.col("size_b"))).select("a", "b")


def grouped_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, size, node) of every document, and (node, component) of every node that has a similar one."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets, common = document_sets(docs)
    whole = materialize(whole_sets(docs, sets, candidates(docs, common)))
    heads = materialize(shared_shingles(whole))
    rows = materialize(prefixes(heads))
    links = materialize(verified(leader_pairs(rows), heads))
    joined = components(links)
    more = materialize(verified(remaining_pairs(rows, joined), heads))
    if not more.isEmpty():
        joined = components(links.unionAll(more))
    return sets, joined


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Texts without words (null, empty, blank) have no shingles and stay alone.
    Repeated rows are copies of each other; null ids never name a component that
    has another id.
    """
    sets, joined = grouped_sets(docs)
    firsts = sets.groupBy("node").agg(F.min("doc_id").alias("first")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    names = firsts.join(names, "component").select("node", "component_id")
    return sets.join(names, "node").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def _one_of_repeated(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Of documents whose ``__id`` is not their own alone: one row of each kept (node, first), and texts without words."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, lower=True):
            size, node = set_keys(*shingle_sets(block), rows.num_rows)
            yield rows.append_column("__size", pa.array(size)).append_column("__node", pa.array(node))

    whole = docs.mapInArrow(keyed, docs.withColumns({"__size": F.lit(0).cast("bigint"), "__node": F.lit(0).cast("bigint")}).schema)
    kept = kept.select(F.col("node").alias("__node"), F.coalesce("first", F.lit(-1)).alias("__id"), F.lit(True).alias("__kept"))
    copy = F.row_number().over(Window.partitionBy("__id", "__node").orderBy(F.xxhash64("text")))
    return whole.join(kept, ["__id", "__node"], "left").withColumn("__copy", copy).where("__size = 0 or __kept and __copy = 1")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Texts without words all stay. Of rows that repeat an id and a text, and of
    rows without an id, one stays for each group, whatever their other columns hold.
    """
    sets, joined = grouped_sets(docs)
    classes = sets.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first")).join(joined, "node", "left")
    best = classes.groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.min(F.struct(F.col("first").isNull().alias("last"), "first", "node")).alias("best"))
    kept = best.select("best.node", "best.first")
    # What becomes of each id's document; ids that several rows carry, and null, are settled by the texts.
    stays = (F.col("size") == 0) | F.coalesce(F.col("first") == F.col("doc_id"), F.lit(False))
    ids = sets.join(kept, "node", "left").groupBy("doc_id").agg(F.max(stays).alias("stays"), F.count("*").alias("rows"))
    ids = ids.withColumn("unclear", F.expr("rows > 1 or doc_id is null")).where("unclear or not stays")
    leaving = _stored(ids.select(F.coalesce("doc_id", F.lit(-1)).alias("__id"), F.col("unclear").alias("__unclear")))
    named = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)))
    named = marked(named, "__id", leaving)
    maybe = named.where("__marked").drop("__marked")
    clear = named.where("not __marked").select(*docs.columns).unionAll(maybe.join(leaving, "__id", "left_anti").select(*docs.columns))
    unclear = leaving.where("__unclear").select("__id").distinct()
    if unclear.isEmpty():
        return clear
    return clear.unionAll(_one_of_repeated(maybe.join(unclear, "__id", "left_semi"), kept).select(*docs.columns))
