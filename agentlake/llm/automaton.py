"""A Levenshtein automaton run against a lexicon trie, as one table that many words walk at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from agentlake.llm.words import Words

#: Terms shorter than this (in bytes) are matched exactly only.
MIN_FUZZY = 5


@dataclass
class Lexicon:
    """``table[state, kind of byte]`` is the next state; state 0 is dead, state 1 the start.

    ``stem[state]`` is the term whose spelling has just been read, and
    ``misspelt[state]`` the term that the word is one edit away from if it ends
    here; both -1 where there is none.
    """

    terms: list[str]
    kinds: np.ndarray
    table: np.ndarray
    stem: np.ndarray
    misspelt: np.ndarray

    def find(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words that begin with a term or misspell one: (word, term, whether misspelt)."""
        word = np.arange(len(block.starts))
        state = np.ones(len(word), np.int32)
        found = []
        step = 0
        while len(word):
            ended = block.starts[word] + step == block.ends[word]
            near = self.misspelt[state[ended]]
            found.append((word[ended][near >= 0], near[near >= 0], True))
            word, state = word[~ended], state[~ended]
            state = self.table[state, self.kinds[block.data[block.starts[word] + step]]]
            term = self.stem[state]
            found.append((word[term >= 0], term[term >= 0], False))
            going = (state > 0) & (term < 0)
            word, state = word[going], state[going]
            step += 1
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
        return (np.concatenate([w for w, _, _ in found]), np.concatenate([t for _, t, _ in found]),
                np.concatenate([np.full(len(w), fuzzy) for w, _, fuzzy in found]))


def compile_lexicon(terms: list[str]) -> Lexicon:
    """Intersect the trie of ``terms`` with the automaton for at most one edit.

    Edits insert, delete or replace one UTF-8 byte. A state of the result is the
    set of (trie node, edits so far) that the bytes read so far can lead to.
    """
    children: list[dict[int, int]] = [{}]
    ends = {}
    for i, term in enumerate(terms):
        node = 0
        for byte in term.encode():
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
        ends.setdefault(node, i)
    alphabet = sorted({byte for node in children for byte in node})
    kinds = np.full(256, len(alphabet), np.int16)
    kinds[alphabet] = np.arange(len(alphabet))

    def closed(nodes: set[tuple[int, int]]) -> frozenset:
        return frozenset(nodes | {(child, 1) for node, edits in nodes if not edits for child in children[node].values()})

    def advance(state: frozenset, byte: int | None) -> frozenset:
        after = set()
        for node, edits in state:
            if byte in children[node]:
                after.add((children[node][byte], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in children[node].values())
        return closed(after)

    start = closed({(0, 0)})
    number = {frozenset(): 0, start: 1}
    rows, queue = [[0] * (len(alphabet) + 1)], [start]
    for state in queue:
        useful = {byte for node, _ in state for byte in children[node]}
        other = advance(state, None)
        row = []
        for byte in [*alphabet, None]:
            after = advance(state, byte) if byte in useful else other
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        rows.append(row)
    stem, misspelt = np.full(len(number), -1), np.full(len(number), -1)
    for state, i in number.items():
        for node, edits in sorted(state):
            term = ends.get(node)
            if term is not None and not edits:
                stem[i] = term
            elif term is not None and len(terms[term].encode()) >= MIN_FUZZY:
                misspelt[i] = term
    return Lexicon(terms, kinds, np.array(rows, np.int32), stem, misspelt)
