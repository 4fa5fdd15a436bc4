"""Vectorised word scanning of Arrow text columns, for use inside Python tasks.

A word is a maximal run of bytes that are neither a space nor one of the control
characters 0x09 to 0x0D.  Both are single bytes in UTF-8, so whole slices of a
column are scanned as bytes.  Words, lines and word n-grams are compared by 64-bit
hashes: two different ones agree with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NEWLINE = (0x0A,)
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93
_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    """Consecutive rows of a text column: their bytes and where each row starts and ends."""
    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Runs(NamedTuple):
    """Maximal runs of non-separators: byte bounds, hashes, and the first run of each row."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``max_bytes``; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Slice(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(STEP)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(BASE)
    return h ^ (h >> np.uint64(32))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base from 0 to at least ``n`` - 1, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(max(n, 1 << 20), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


def byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def runs(part: Slice, separators: tuple[int, ...] = SPACES, fold_case: bool = False) -> Runs:
    """Words (or lines, with ``NEWLINE``) of every row; ``fold_case`` ignores the case of A to Z."""
    data, bounds = part.data, part.bounds
    rows = len(bounds) - 1
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(starts):
        return Runs(starts, ends, np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64))
    up, down = power_tables(len(data))
    weighted = byte_codes(fold_case)[data] * up
    weighted[~inside] = 0
    hashes = mix(np.add.reduceat(weighted, starts) * down[starts] + (ends - starts).astype(np.uint64))
    return Runs(starts, ends, hashes, np.searchsorted(starts, bounds))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; rows' bounds are the caller's matter."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(STEP) + hashes[i:i + n]
    return mix(out)


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])
