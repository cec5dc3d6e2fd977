"""Mix documents of several sources to target weights, repeating text as little as possible.

The same text may lie in several sources. Texts are therefore summed up by the
set of sources that hold them (their pattern), and a minimum-cost flow routes
words from patterns to the sources' targets. Taking a text once is cheapest and
each repetition costs more than the one before, so a source is filled from texts
that no other source has used. The texts of each pattern then lie on a circle in a
seeded order, and its sources take their words from it one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Slices of the seeded order, so that no task has to order a whole source.
SLICES = 1024


def source_targets(sizes: list[int], weights: list[float], limit: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds ``limit`` times a source's size goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i in range(len(sizes)) if weights[i] > 0], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > limit * sizes[i]]
        for i in full or open_:
            targets[i] = float(limit * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def route(unique: list[int], held: dict[tuple[int, int], int], quotas: list[int], limit: int = MAX_REPEATS) -> dict[tuple[int, int], int]:
    """``route_words`` for few patterns: ``held[p, s]`` is what source s holds of pattern p."""
    pairs = sorted(held)
    pattern, source = np.array(pairs, np.int64).reshape(-1, 2).T
    flow = route_words(np.array(unique, np.int64), pattern, source, np.array([held[pair] for pair in pairs], np.int64), quotas, limit)
    return dict(zip(pairs, flow.tolist()))


def route_words(unique: np.ndarray, pattern: np.ndarray, source: np.ndarray, held: np.ndarray, quotas: list[int],
                limit: int = MAX_REPEATS) -> np.ndarray:
    """Minimum-cost flow of words from patterns to sources, for each pair of both.

    ``unique[p]`` is the number of distinct words of pattern p; pairs are in order
    of pattern and ``held`` is what the source holds of the pattern, with copies.
    Costs lie on the words that leave a pattern and rise with each repetition, so
    it is optimal to allow one repetition after the other and to send all that
    fits each time, with earlier routes free to change. Beyond the eighth,
    repetitions are allowed several at a time.

    Words move between two sources over all their common patterns at once, so the
    number of steps depends on the sources and not on the patterns.
    """
    need, most, flow = np.array(quotas, np.int64), limit * held, np.zeros(len(held), np.int64)
    order = np.argsort(source, kind="stable")
    pairs = np.split(order, np.searchsorted(source[order], np.arange(1, len(need))))
    total, sent = np.zeros(len(unique), np.int64), np.zeros(len(unique), np.int64)
    np.add.at(total, pattern, most)
    repeat, last = 1, max(-(-total // np.maximum(unique, 1)), default=0)
    while need.any():
        spare = np.minimum(total, repeat * unique) - sent
        while path := _shortest_path(pattern, source, flow, most, spare, need):
            start = pairs[path[0]]
            moves = [(None, start, np.minimum(spare[pattern[start]], most[start] - flow[start]))]
            for a, b in zip(path, path[1:]):
                _, i, j = np.intersect1d(pattern[pairs[a]], pattern[pairs[b]], assume_unique=True, return_indices=True)
                old, new = pairs[a][i], pairs[b][j]
                moves.append((old, new, np.minimum(flow[old], most[new] - flow[new])))
            words = min(need[path[-1]], *(room.sum() for _, _, room in moves))
            for old, new, room in moves:
                part = np.diff(np.minimum(np.cumsum(room), words), prepend=0)
                flow[new] += part
                if old is None:
                    spare[pattern[new]] -= part
                    sent[pattern[new]] += part
                else:
                    flow[old] -= part
            need[path[-1]] -= words
        if repeat >= last:
            break
        repeat += max(1, repeat // 8)
    return flow


def _shortest_path(pattern: np.ndarray, source: np.ndarray, flow: np.ndarray, most: np.ndarray, spare: np.ndarray, need: np.ndarray) -> list[int]:
    """Sources that pass words on, from one that can take spare words to one that needs some; empty if there is none."""
    before = np.full(len(need), -2)
    giver = np.full(len(spare), -1)
    now = spare > 0
    seen = now.copy()
    while True:
        pairs = np.flatnonzero(now[pattern] & (flow < most) & (before[source] == -2))
        if not len(pairs):
            return []
        before[source[pairs]] = giver[pattern[pairs]]
        fresh = np.zeros(len(need), bool)
        fresh[source[pairs]] = True
        ends = np.flatnonzero(fresh & (need > 0))
        if len(ends):
            path = [int(ends[0])]
            while before[path[-1]] >= 0:
                path.append(int(before[path[-1]]))
            return path[::-1]
        pairs = np.flatnonzero(fresh[source] & (flow > 0) & ~seen[pattern])
        giver[pattern[pairs]] = source[pairs]
        now = np.zeros(len(spare), bool)
        now[pattern[pairs]] = True
        seen |= now


def _shares(pattern: np.ndarray, place: np.ndarray, copies: np.ndarray, words: np.ndarray, targets: list[float]) -> pa.Table:
    """What each source takes of each pattern: every text ``rounds`` times, and ``more`` words from ``start`` on.

    ``words`` counts distinct words by pattern, source and number of copies. Sources
    take turns along one circle of ``circle`` words, so no text is taken again
    before all others of its pattern. Where a source takes more than its single
    copies may give, the circle holds only texts with enough copies.
    """
    order = np.lexsort([copies, place, pattern])
    pattern, place, copies, words = pattern[order], place[order], copies[order], words[order]
    first = np.flatnonzero(np.diff(pattern, prepend=pattern[:1] - 1) | np.diff(place, prepend=-1))
    circle, held = np.add.reduceat(words, first), np.add.reduceat(words * copies, first)
    names, opening, number = np.unique(pattern[first], return_index=True, return_inverse=True)
    flow = route_words(circle[opening], number, place[first], held, [round(t) for t in targets])
    past = np.cumsum(flow) - flow
    start = (past - past[opening][number]) % circle
    rounds, more = flow // circle, flow % circle
    for i in np.flatnonzero(flow > MAX_REPEATS * circle):
        group = slice(first[i], first[i + 1] if i + 1 < len(first) else None)
        left, done = int(flow[i]), 0
        for most, open_ in zip(MAX_REPEATS * copies[group], np.cumsum(words[group][::-1])[::-1]):
            rounds[i] = done + min(left // open_, most - done)
            left -= (rounds[i] - done) * open_
            done, circle[i] = most, open_
            if rounds[i] < most:
                break
        start[i], more[i] = 0, left
    return pa.table({"pattern": pattern[first], "place": place[first], "rounds": rounds, "more": more, "start": start, "circle": circle})


def draw_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add size, source_size, target (its source's) and taken to each document, all in words.

    Sources in code-point order, a null source last, weigh 1, 2, 3 and so on in
    turn. ``taken`` counts repetitions and never exceeds three times the size; the
    first and last text of a source's share may be taken in part. Null and empty
    texts have size 0 and nothing is taken of them.
    """
    spark, docs = docs.sparkSession, docs.drop("size", "source_size", "target", "taken")
    tagged = docs.withColumns({"__content": F.xxhash64("text"), "__part": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES))})
    tagged = tagged.withColumn("__spot", F.xxhash64("source", "__content"))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    parts = materialize(tagged.select("source", "__content", "__spot", "__part", words.alias("size"))
                        .groupBy("source", "__content", "__spot", "__part").agg(F.count("*").alias("n"), F.max("size").alias("size")))
    found = sorted(((r[0], r[1]) for r in parts.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in found], [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))])
    listed = F.broadcast(spark.createDataFrame([(name, i, n, t) for i, ((name, n), t) in enumerate(zip(found, targets, strict=True))],
                                               "__name string, place long, source_size long, target double"))
    parts = parts.where("size > 0").join(listed.select("__name", "place"), F.col("source").eqNullSafe(F.col("__name")))

    spots = parts.groupBy("__content", "__spot", "place").agg(F.sum("n").alias("copies"), F.max("size").alias("size"))
    texts = spots.groupBy("__content").agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "copies", "__spot"))).alias("holders"))
    draw = F.xxhash64("__content", F.lit(seed))
    texts = materialize(texts.select("size", F.xxhash64("holders.place").alias("pattern"), draw.alias("draw"), F.pmod(draw, F.lit(SLICES)).alias("slice"), F.inline("holders")))
    counted = texts.groupBy("pattern", "place", "copies").agg(F.sum("size").alias("words")).toArrow()
    shares = spark.createDataFrame(_shares(*(counted[name].to_numpy() for name in counted.column_names), targets))

    # A source's texts lie one after the other in the seeded order, slice by slice; those without enough copies take no room.
    room = F.when(F.col("rounds") < MAX_REPEATS * F.col("copies"), F.col("size")).otherwise(0)
    slices = texts.groupBy("pattern", "place", "slice", "copies").agg(F.sum("size").alias("size")).join(shares, ["pattern", "place"])
    slices = slices.groupBy("pattern", "place", "slice", "rounds", "more", "start", "circle").agg(F.sum(room).alias("room"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("room").over(earlier.partitionBy("pattern", "place").orderBy("slice")), F.lit(0))).drop("room")
    inside = earlier.partitionBy("pattern", "place", "slice").orderBy("draw", "__spot")
    at = texts.join(slices, ["pattern", "place", "slice"]).withColumn("room", room)
    at = at.withColumn("at", F.col("before") + F.coalesce(F.sum("room").over(inside), F.lit(0)))
    end = F.col("start") + F.col("more")
    overlap = lambda low, high: F.greatest(F.lit(0), F.least(F.col("at") + F.col("room"), high) - F.greatest(F.col("at"), low))
    given = (F.col("size") * F.least("rounds", MAX_REPEATS * F.col("copies")) + overlap(F.col("start"), F.least(end, "circle"))
             + overlap(F.lit(0), end - F.col("circle")))
    given = at.select("__spot", "copies", given.alias("given"))

    # Copies of a text within a source take turns too.
    ranks = parts.withColumn("rank", F.coalesce(F.sum("n").over(earlier.partitionBy("__spot").orderBy("__part")), F.lit(0)))
    ranks = ranks.join(given, "__spot").select("__spot", "__part", F.col("size").alias("__size"), F.col("rank").alias("__rank"),
                                               F.col("copies").alias("__copies"), F.col("given").alias("__given"))
    turn = F.row_number().over(Window.partitionBy("__spot", "__part").orderBy("doc_id")) - 1
    drawn = tagged.withColumn("__turn", turn).join(ranks, ["__spot", "__part"], "left").join(listed.drop("place"), F.col("source").eqNullSafe(F.col("__name")))
    whole = F.expr("__given div (__copies * __size)")
    rest = F.col("__given") - (whole * F.col("__copies") + F.col("__rank") + F.col("__turn")) * F.col("__size")
    taken = whole * F.col("__size") + F.greatest(F.lit(0), F.least("__size", rest))
    drawn = drawn.withColumns({"size": F.coalesce("__size", F.lit(0)), "taken": F.coalesce(taken, F.lit(0)).cast("bigint")})
    return drawn.drop("__content", "__part", "__spot", "__turn", "__size", "__rank", "__copies", "__given", "__name")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, as ``draw_mix`` finds them."""
    return draw_mix(docs.select("doc_id", "source", "text"), seed).select("doc_id", "size", "source_size", "target", "taken")
