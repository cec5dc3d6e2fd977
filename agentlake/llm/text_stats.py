"""Counts that describe the shape of each whole text: words, symbols, repeated lines and sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agentlake.llm.words import BYTE_CODES, SPACE, Words, blocks, mix, span_hashes

REPEAT_WINDOW = 3


def byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = byte_table("#*$%&|<>")
CAPITALS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_table("0123456789")
MARKS = byte_table("!?.,;:")
#: First bytes of characters; the others continue a character in UTF-8.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_digits", "n_marks", "n_lines", "n_distinct_words"]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each ``offsets[t]:offsets[t + 1]``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, key) rows: whether a row equals an earlier one, and whether it equals any other."""
    code = mix(key.astype(np.uint64) ^ mix(text.astype(np.uint64), seed=1))
    order = np.argsort(code, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = code[order[1:]] == code[order[:-1]]
    later, shared = np.empty(len(key), bool), np.empty(len(key), bool)
    later[order], shared[order] = same[:-1], same[:-1] | same[1:]
    return later, shared


def covered(first: np.ndarray, text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Flags of the words that lie in a run of ``size`` words starting at (text, at)."""
    start, n = first[text] + at, first[-1] + 1
    return np.cumsum(np.bincount(start, minlength=n) - np.bincount(start + size, minlength=n))[:-1] > 0


def _line_counts(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that equal an earlier line of their text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    after = np.append(breaks, len(block.data))
    ends = np.minimum(after[np.searchsorted(breaks, starts)], block.offsets[text + 1])
    filled = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    text, starts, ends = text[filled], starts[filled], ends[filled]
    later, _ = repeats(text, span_hashes(BYTE_CODES[block.data], starts, ends))
    n = len(block.counts)
    return np.bincount(text, minlength=n), np.bincount(text[later], minlength=n)


def counts_of(block: Words) -> dict[str, np.ndarray]:
    """The columns of ``COUNTS`` for each text of a block."""
    data, offsets, n = block.data, block.offsets, len(block.counts)
    text, at, key = block.sequences(REPEAT_WINDOW)
    _, shared = repeats(text, key)
    lines, dup_lines = _line_counts(block)
    owner = np.repeat(np.arange(n), block.counts)
    again, _ = repeats(owner, block.hashes)
    return {
        "n_words": block.counts,
        "word_chars": per_text(FIRST_BYTES[data] & ~SPACE[data], offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_text(covered(block.first, text[shared], at[shared], REPEAT_WINDOW), block.first),
        "n_capitals": per_text(CAPITALS[data], offsets),
        "n_digits": per_text(DIGITS[data], offsets),
        "n_marks": per_text(MARKS[data], offsets),
        "n_lines": lines,
        "n_distinct_words": np.bincount(owner[~again], minlength=n),
    }


def text_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``COUNTS`` of every whole text, row for row; null counts as empty."""
    source = docs.select(*dict.fromkeys([*keys, text]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text):
            found = counts_of(block)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(k) for k in keys), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], [*keys, *COUNTS])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name in keys]
    return source.mapInArrow(count, ", ".join([*kinds, *(f"{c} bigint" for c in COUNTS)]))
