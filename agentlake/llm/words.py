"""Words of whole texts and hashes of word sequences, for many texts at once.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Tasks take Arrow batches from Spark
and work on blocks of a few megabytes of text, so memory follows the block size
or the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Small letters: a to z, and every byte of a character beyond ASCII.
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give independent hashes."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64), seed=7)
_BASE = 0xD1342543DE82EF95
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span, independent of where the span lies."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    shift = _powers_of(pow(_BASE, -1, 2**64), len(codes) + 1)
    return mix((total[ends] - total[starts]) * shift[starts])


@dataclass
class Words:
    """Words of a block of texts: text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``size`` words within one text: (text, position in the text, hash)."""
        runs = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(runs)), runs)
        at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        start = self.first[text] + at
        return text, at, span_hashes(self.hashes, start, start + size)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split UTF-8 texts that lie one after the other in ``data``; ``lower`` maps A-Z to a-z first."""
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[heads], end[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), span_hashes(BYTE_CODES[data], starts, ends))


def letter_runs(block: Words, kept: np.ndarray = LETTER) -> Words:
    """The block's runs of ``kept`` bytes as words, with capitals of ASCII and Latin-1 made small."""
    data = LOWER[block.data]
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data = np.where(latin, data + 32, data).astype(np.uint8)
    return words(np.where(kept[data], data, 32).astype(np.uint8), block.offsets)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", lower: bool = False,
           size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut batches into row ranges of about ``size`` bytes of text; a longer text is a block of its own."""
    for batch in batches:
        data, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            stop = min(stop, batch.num_rows)
            part = offsets[row:stop + 1]
            yield batch.slice(row, stop - row), words(data[part[0]:part[-1]], part - part[0], lower)
            row = stop
