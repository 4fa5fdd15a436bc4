"""Boolean trigram queries derived from regular expressions, and an inverted index to answer them.

A text can only match a pattern if it holds certain three-byte strings.  ``required``
reads them off the parsed pattern; ``TrigramIndex`` holds, for a block of texts, the
postings of every trigram that some pattern needs.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from itertools import product

import numpy as np

from aerolog.llm import words

#: Beyond so many alternatives a part of a pattern is treated as "anything".
MOST_STRINGS = 64

Clause = frozenset[frozenset[int]]


def _strings(parsed) -> set[str] | None:
    """All strings that a parsed pattern can match, or None where they are too many."""
    found = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            part = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            part = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            part = None if None in parts else set().union(*parts)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 3:
            once = _strings(value[2])
            part = once and {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
        elif kind is op.AT:
            part = {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def _codes(string: str) -> frozenset[int]:
    raw = string.lower().encode()
    return frozenset(raw[i] << 16 | raw[i + 1] << 8 | raw[i + 2] for i in range(len(raw) - 2))


def required(pattern: str) -> list[Clause]:
    """Clauses that every matching text meets: of each clause, all trigrams of one alternative.

    An empty list means that the pattern has no mandatory trigram.  Case is folded, so
    the query serves case-insensitive patterns too.
    """
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if run != {""} and all(len(s.encode()) >= 3 for s in run):
            clauses.append(frozenset(map(_codes, run)))

    def walk(parsed) -> None:
        run = {""}
        for item in parsed:
            part = _strings([item])
            if part is not None and len(run) * len(part) <= MOST_STRINGS:
                run = {a + b for a in run for b in part}
                continue
            close(run)
            run = {""}
            kind, value = item
            if kind is op.SUBPATTERN:
                walk(value[3])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] >= 1:
                walk(value[2])
        close(run)

    walk(parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Postings of the needed trigrams over one block of texts."""

    def __init__(self, part: words.Slice, numbers: np.ndarray, n_trigrams: int):
        """``numbers`` maps a trigram's code to its number from 1, or to 0 where no pattern needs it."""
        data = part.data
        folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        found = numbers[(folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found)
        row = np.searchsorted(part.bounds, at, "right") - 1
        inside = at + 3 <= part.bounds[row + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) << 32 | row[inside])
        self.rows = pairs & 0xFFFFFFFF
        self.cuts = np.searchsorted(pairs >> 32, np.arange(n_trigrams + 2))
        self.everything = np.arange(len(part.bounds) - 1)

    def posting(self, number: int) -> np.ndarray:
        return self.rows[self.cuts[number]:self.cuts[number + 1]]

    def candidates(self, clauses: list[list[list[int]]]) -> np.ndarray:
        """Rows that meet every clause; all rows if there is none."""
        rows = self.everything
        for clause in clauses:
            either = np.zeros(0, np.int64)
            for alternative in clause:
                both = rows
                for number in alternative:
                    both = np.intersect1d(both, self.posting(number), assume_unique=True)
                either = np.union1d(either, both)
            rows = either
        return rows


def numbered(queries: list[list[Clause]]) -> tuple[list[int], list[list[list[list[int]]]]]:
    """Number the trigrams of all queries: their codes, and the queries in those numbers."""
    codes = sorted({code for query in queries for clause in query for way in clause for code in way})
    number = {code: i + 1 for i, code in enumerate(codes)}
    return codes, [[[sorted(number[c] for c in way) for way in clause] for clause in query] for query in queries]


def code_table(codes: list[int]) -> np.ndarray:
    table = np.zeros(1 << 24, np.int16)
    table[codes] = np.arange(1, len(codes) + 1)
    return table
