"""Find benchmark items in documents, also when words were changed, added or lost.

A random walk over a window of words embeds edit distance into Hamming distance:
at each step it writes the current word and moves on or stays, depending on the
word and the step, so two walks fall into line again soon after an edit. Samples
of a few steps are hash keys; windows as long as the benchmark items that share a
key with an item are then verified by exact edit distance over whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.llm.words import LETTER, Words, blocks, letter_runs, mix

#: Edits (words) that a match may have, as a share of the item's words.
MAX_EDITS = 0.2
#: Shorter items match nothing: a few words occur in many texts that never saw the benchmark.
MIN_WORDS = 5
#: Independent walks, samples taken of each, and steps in a sample.
WALKS, SAMPLES, STEPS = 2, 4, 4
#: Places in an item where its walks start, spread over the first half. Edits put walks out of step, so an item that is
#: changed near its start is still met from a later place.
STARTS = 8
#: Items compared in one pass over the documents; the index of a pass is broadcast, so this bounds it.
ITEMS_PER_PASS = 20_000
#: Windows of similar length share a walk; each class is this much longer than the one before.
CLASS_GROWTH = 1.25
FILTER_BITS = 20

KEPT = LETTER.copy()
KEPT[[*b"0123456789"]] = True


def _bitmap(values: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << FILTER_BITS, bool)
    out[values >> np.uint64(64 - FILTER_BITS)] = True
    return out


def _maybe(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    return bitmap[values >> np.uint64(64 - FILTER_BITS)]


def walk_keys(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sample keys of the walks over ``hashes[start:end]``, one array for each sample of each walk."""
    padded = np.append(hashes, np.uint64(0))
    for walk in range(WALKS):
        rng = np.random.default_rng([size, walk])
        steps = np.sort(rng.integers(0, size, (SAMPLES, STEPS)), axis=1)
        moves = mix(padded, seed=100 + walk)
        keys = [np.full(len(start), 1000 * size + SAMPLES * walk + i, np.uint64) for i in range(SAMPLES)]
        at = start.copy()
        for step in range(steps.max() + 1):
            at = np.minimum(at, end)
            place = np.where(at < end, at, len(hashes))
            for i, chosen in enumerate(steps):
                if step in chosen:
                    keys[i] = mix(keys[i] ^ padded[place], seed=step)
            at += ((moves[place] >> np.uint64(step % 64)) & np.uint64(1)).astype(at.dtype)
        yield from keys


@dataclass
class ItemClass:
    """Items of similar length: sorted sample keys, each with its item and the words before its walk."""

    size: int
    edits: int
    keys: np.ndarray
    items: np.ndarray
    skipped: np.ndarray
    bitmap: np.ndarray


@dataclass
class Index:
    """Benchmark items of one pass, ready to be looked up."""

    ids: np.ndarray
    words: list[np.ndarray]
    vocabulary: np.ndarray
    classes: list[ItemClass]


def build_index(ids: np.ndarray, block: Words) -> Index:
    """Index items by length class; items of fewer than ``MIN_WORDS`` words never match."""
    counts = block.counts
    classes = []
    filled = np.flatnonzero(counts >= MIN_WORDS)
    level = np.floor(np.log(np.maximum(counts, 1)) / np.log(CLASS_GROWTH)).astype(int)
    for value in np.unique(level[filled]):
        members = filled[level[filled] == value]
        size = int(counts[members].min())
        places = np.unique(np.linspace(0, size // 2, STARTS).astype(int))
        first = np.repeat(block.first[members], len(places))
        start = first + np.tile(places, len(members))
        keys = np.concatenate(list(walk_keys(block.hashes, start, first + counts[members].repeat(len(places)), size)))
        items = np.tile(np.repeat(members, len(places)), WALKS * SAMPLES)
        skipped = np.tile(places, len(members) * WALKS * SAMPLES)
        order = np.argsort(keys, kind="stable")
        classes.append(ItemClass(size, int(MAX_EDITS * counts[members].max()), keys[order], items[order], skipped[order], _bitmap(keys)))
    own = [block.hashes[a:b] for a, b in zip(block.first[:-1], block.first[1:])]
    return Index(ids, own, _bitmap(block.hashes), classes)


def candidates(index: Index, block: Words) -> np.ndarray:
    """Distinct (text, item, start) rows where a window shares a sample key with an item.

    A window within the allowed edits of an item holds all but that many words of
    the benchmark's vocabulary; walks start at such windows only.
    """
    known = np.concatenate([[0], np.cumsum(_maybe(index.vocabulary, block.hashes))])
    owner = np.repeat(np.arange(len(block.counts)), block.counts)
    limit = block.first[1:][owner]
    found = [np.zeros((0, 3), np.int64)]
    place = np.arange(len(owner))
    for group in index.classes:
        stop = np.minimum(place + group.size, limit)
        full = np.concatenate([[0], np.cumsum(known[stop] - known[place] >= group.size - group.edits)])
        # Walks start at the windows that may hold an item and up to half an item further on.
        start = np.flatnonzero(full[1:] > full[np.maximum(place - group.size // 2, 0)])
        for keys in walk_keys(block.hashes, start, stop[start], group.size):
            hit = np.flatnonzero(_maybe(group.bitmap, keys))
            low = np.searchsorted(group.keys, keys[hit], side="left")
            n = np.searchsorted(group.keys, keys[hit], side="right") - low
            row = np.repeat(hit, n)
            key = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text = owner[start[row]]
            found.append(np.stack([text, group.items[key], np.maximum(start[row] - group.skipped[key], block.first[text])], 1))
    return np.unique(np.concatenate(found), axis=0)


def edit_distance(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least number of word edits between ``item`` and any part of each row of ``texts``."""
    width = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(width)), np.int64)
    for i, word in enumerate(item, 1):
        after = np.empty_like(row)
        after[:, 0] = i
        after[:, 1:] = np.minimum(row[:, :-1] + (texts != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(after - width, axis=1) + width
    return row.min(1)


def verify(index: Index, block: Words, found: np.ndarray) -> np.ndarray:
    """(text, item, start, edits) of the best true match of each item in each text."""
    out = [np.zeros((0, 4), np.int64)]
    padded = np.append(block.hashes, np.uint64(0))
    found = found[np.lexsort((found[:, 2], found[:, 0], found[:, 1]))]
    for rows in np.split(found, np.flatnonzero(np.diff(found[:, 1])) + 1) if len(found) else []:
        item = index.words[rows[0, 1]]
        most = int(MAX_EDITS * len(item))
        # Neighbouring starts see the same passage: one look covers starts up to ``most + 1`` words on.
        rows = rows[np.unique(np.stack([rows[:, 0], rows[:, 2] // (most + 1)], 1), axis=0, return_index=True)[1]]
        low = np.maximum(rows[:, 2] - 2 * most - 1, block.first[rows[:, 0]])
        place = low[:, None] + np.arange(len(item) + 5 * most + 3)
        place = np.where(place < block.first[rows[:, 0] + 1][:, None], place, len(block.hashes))
        edits = np.concatenate([edit_distance(item, padded[part]) for part in np.array_split(place, len(place) // 1000 + 1)])
        good = edits <= most
        out.append(np.column_stack([rows[good, 0], rows[good, 1], rows[good, 2] - block.first[rows[good, 0]], edits[good]]))
    matches = np.concatenate(out)
    matches = matches[np.lexsort((matches[:, 2], matches[:, 3], matches[:, 1], matches[:, 0]))]
    return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]


def _passes(items: DataFrame) -> Iterator[Index]:
    """Indexes over at most ``ITEMS_PER_PASS`` items each."""
    rows = items.select("item_id", "text").where("text is not null").toLocalIterator()
    batch: list[tuple[int, str]] = []
    for row in rows:
        batch.append((row[0], row[1]))
        if len(batch) == ITEMS_PER_PASS:
            yield _index(batch)
            batch = []
    if batch:
        yield _index(batch)


def _index(items: list[tuple[int, str]]) -> Index:
    batch = pa.RecordBatch.from_pydict({"text": pa.array([text for _, text in items], pa.string())})
    (_, block), = blocks([batch], size=1 << 40)
    return build_index(np.array([pa.scalar(i).as_py() if i is not None else -1 for i, _ in items]), letter_runs(block, KEPT))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, edits): the best match of every benchmark item in every document that holds it.

    ``start`` is the word near which the match begins. Documents without a match
    have no row; null and empty texts and very short items match nothing; repeated documents
    are reported each time.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, start bigint, edits bigint"

    def scan(index: Index) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in blocks(batches):
                runs = letter_runs(block, KEPT)
                text, item, start, edits = verify(shared.value, runs, candidates(shared.value, runs)).T
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), *map(pa.array, (shared.value.ids[item], start, edits))],
                                                 ["doc_id", "item_id", "start", "edits"])

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    found = [scan(index) for index in _passes(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    schema = docs.schema

    def clean(rest: DataFrame, index: Index) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, block in blocks(batches):
                runs = letter_runs(block, KEPT)
                kept = np.ones(rows.num_rows, bool)
                kept[verify(shared.value, runs, candidates(shared.value, runs))[:, 0]] = False
                yield rows.filter(pa.array(kept))

        return rest.mapInArrow(keep, schema)

    return reduce(clean, _passes(items), docs)
