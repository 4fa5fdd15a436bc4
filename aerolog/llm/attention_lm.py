"""A small causal self-attention language model in numpy, with its training.

The model reads subword ids and gives the chance of each next one.  A query attends to the inputs up to
its own within the window, nearer ones weighed by a learnt bias per distance; one hidden layer follows.

Ids are told in two steps, first a group and then a member of it.  Frequent ids are members of their own.
The others share one per band of frequency and divide its chance by their counts.  So every id has some
chance, and texts with any word can be scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WINDOW, STRIDE = 24, 16
WIDTH, HIDDEN = 32, 32
GROUPS = 32
SYMBOLS, BANDS = GROUPS * GROUPS, 8
BATCH, WIDEST, STRETCH = 64, 512, 512
BLOCK, SHARED = 512, 64
NEVER, MOST = np.float32(-1e9), np.float32(80)
BACK = np.arange(STRIDE)[:, None] + (WINDOW - STRIDE) - np.arange(WINDOW)
Weights = dict[str, np.ndarray]


class Symbols(NamedTuple):
    """For every id the symbol that the model knows it by, and the log of its share of that symbol."""
    of: np.ndarray
    share: np.ndarray


def symbols_from(counts: np.ndarray) -> Symbols:
    """Symbols for ids that occur so often in the training texts, the most frequent first."""
    smooth, own = counts + 0.1, SYMBOLS - BANDS
    order = np.argsort(-smooth, kind="stable")
    of = np.zeros(len(counts), np.int32)
    of[order[:own]] = np.arange(min(own, len(counts)))
    rest = order[own:]
    passed = np.cumsum(smooth[rest]) - smooth[rest] / 2
    of[rest] = own + (BANDS * passed / smooth[rest].sum()).astype(int)
    total = np.bincount(of, smooth, SYMBOLS)
    return Symbols(of, np.log(smooth / total[of]))


def fresh(pairs: np.ndarray, seed: int = 7) -> Weights:
    """Weights before training, from how often each symbol (line) came before each other one (column).

    The weighted singular vectors of the pairs' log chances make a model that knows the chance of a symbol after the last one.
    """
    draw = np.random.default_rng(seed)
    often = pairs.sum(axis=0) + 0.1
    groups = often.reshape(GROUPS, GROUPS).sum(axis=1)
    each = often.reshape(GROUPS, GROUPS) / groups[:, None]
    after = (pairs + 8 * often / often.sum()).reshape(SYMBOLS, GROUPS, GROUPS)
    after_group = after.sum(axis=2)
    surprise = np.concatenate([np.log(after_group / after_group.sum(axis=1, keepdims=True)) - np.log(groups / groups.sum()),
                               (np.log(after / after_group[:, :, None]) - np.log(each)).reshape(SYMBOLS, SYMBOLS)], axis=1)
    before = np.sqrt((pairs.sum(axis=1) + 0.1) / (pairs.sum() + 0.1 * SYMBOLS))
    told = np.sqrt(np.r_[groups, often] / often.sum())
    left, size, right = np.linalg.svd(before[:, None] * surprise * told, full_matrices=False)
    read = left[:, :WIDTH] * np.sqrt(size[:WIDTH]) / before[:, None]
    scale = read.std(axis=0) + 1e-6
    write = right[:WIDTH].T * np.sqrt(size[:WIDTH]) / told[:, None] * scale
    made = {"read": read / scale, "group": write[:GROUPS].T, "member": write[GROUPS:].reshape(GROUPS, GROUPS, WIDTH).transpose(0, 2, 1),
            "often": np.log(groups / groups.sum()), "each": np.log(each), "near": np.zeros(WINDOW), "shift": np.zeros(HIDDEN)}
    drawn = {"query": (WIDTH, WIDTH, 1), "key": (WIDTH, WIDTH, 1), "value": (WIDTH, WIDTH, 0.1), "widen": (WIDTH, HIDDEN, 1), "narrow": (HIDDEN, WIDTH, 0.1)}
    made |= {name: draw.normal(size=(rows, columns)) * size / rows ** 0.5 for name, (rows, columns, size) in drawn.items()}
    return {name: value.astype(np.float32) for name, value in made.items()}


def windows(symbols: np.ndarray, lengths: np.ndarray | None = None, first: int = 0, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts one after the other: inputs, and what to tell next at their last ``STRIDE`` places.

    ``lengths`` are those of the texts, by default one of all symbols.  A text's end, its last symbol, also stands before its start.
    Every symbol is told once; -1 is padding.  ``first`` and ``step`` choose windows as a slice does.
    """
    lengths = np.array([len(symbols)]) if lengths is None else lengths
    counts, ends = -(-lengths // STRIDE), np.cumsum(lengths)
    starts = (np.cumsum(counts) - counts) * STRIDE
    places = np.arange(len(symbols)) + np.repeat(starts - ends + lengths, lengths)
    told = np.full(counts.sum() * STRIDE, -1, np.int32)
    told[places] = symbols
    before = np.roll(symbols, 1)
    before[ends - lengths] = symbols[ends - 1]
    shift = np.arange(len(lengths)) * (WINDOW - STRIDE)
    inputs = np.full(len(told) + (WINDOW - STRIDE) * len(lengths), -1, np.int32)
    inputs[places + np.repeat(shift + (WINDOW - STRIDE), lengths)] = before
    at = np.arange(counts.sum()) * STRIDE + np.repeat(shift, counts)
    return np.lib.stride_tricks.sliding_window_view(inputs, WINDOW)[at[first::step]], told.reshape(-1, STRIDE)[first::step]


def raised(scores: np.ndarray) -> np.ndarray:
    """Scores along the last axis to their exponentials, in place; returns the sums of these."""
    if scores.size and scores.max() > MOST:
        np.minimum(scores, MOST, out=scores)
    np.exp(scores, out=scores)
    return scores @ np.ones(scores.shape[-1], scores.dtype)


def times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Product of short rows, a multiple of ``STRIDE``, and a small matrix, by blocks: these run about twice as fast as one tall product."""
    return (rows.reshape(-1, block(len(rows)), rows.shape[-1]) @ matrix).reshape(len(rows), -1)


def shift(rows: np.ndarray, by: np.ndarray) -> None:
    """Add the same to every row in place, ``STRIDE`` rows at a time."""
    wide = rows.reshape(-1, STRIDE * len(by))
    wide += np.tile(by, STRIDE)


def crossed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the rows of both, by blocks as well."""
    size = block(len(left))
    return (left.reshape(-1, size, left.shape[-1]).transpose(0, 2, 1) @ right.reshape(-1, size, right.shape[-1])).sum(axis=0)


def block(rows: int) -> int:
    return max(math.gcd(rows, BLOCK), 1)


def looked_up(w: Weights) -> tuple[np.ndarray, ...]:
    """What every symbol looks for in others, how that comes from its own numbers, and the bias of every pair of places."""
    match = w["query"] @ w["key"].T / np.float32(WIDTH ** 0.5)
    return w["read"] @ match, match, np.where(BACK < 0, NEVER, w["near"][np.maximum(BACK, 0)])


def forward(w: Weights, inputs: np.ndarray, tables: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    """All layers up to the states at the last ``STRIDE`` inputs of every window."""
    asking, _, near = tables
    ids = np.maximum(inputs, 0)
    read, asked = np.take(w["read"], ids, 0), np.take(asking, ids[:, -STRIDE:], 0)
    heed = asked @ read.transpose(0, 2, 1)
    heed += near
    first = np.flatnonzero(inputs[:, 0] < 0)
    heed[first] += np.where(inputs[first] < 0, NEVER, np.float32(0))[:, None, :]
    heed /= raised(heed)[:, :, None]
    heard = (heed @ read).reshape(-1, WIDTH)
    seen = times(heard, w["value"])
    seen.reshape(asked.shape)[...] += read[:, -STRIDE:]
    inner = times(seen, w["widen"])
    shift(inner, w["shift"])
    np.maximum(inner, 0, out=inner)
    state = times(inner, w["narrow"])
    state += seen
    return {"ids": ids, "read": read, "asked": asked, "heed": heed, "heard": heard, "seen": seen, "inner": inner, "state": state}


class Grouped(NamedTuple):
    """Places by the group of their symbols, in blocks of one group each that are filled up with place -1."""
    places: np.ndarray
    groups: np.ndarray


def by_group(symbols: np.ndarray) -> Grouped:
    """All places but padding."""
    own = (symbols // GROUPS).astype(np.int8)  # short integers sort in linear time
    order = np.argsort(own, kind="stable")
    counts = np.bincount(own + 1, minlength=GROUPS + 1)
    order, counts = order[counts[0]:], counts[1:]
    blocks = -(-counts // SHARED)
    places = np.full(blocks.sum() * SHARED, -1)
    places[np.arange(len(order)) + np.repeat((np.cumsum(blocks) - blocks) * SHARED - np.cumsum(counts) + counts, counts)] = order
    return Grouped(places, np.repeat(np.arange(GROUPS), blocks))


def member_scores(w: Weights, state: np.ndarray, own: Grouped) -> np.ndarray:
    """Scores of the members of every block's group."""
    scores = state.reshape(-1, SHARED, WIDTH) @ w["member"][own.groups]
    scores += w["each"][own.groups][:, None]
    return scores.reshape(-1, GROUPS)


def log_chances(w: Weights, inputs: np.ndarray, told: np.ndarray) -> np.ndarray:
    """Natural log of the chance of what every window tells."""
    tables, found = looked_up(w), np.zeros(len(told))
    for start in range(0, len(told), STRETCH):
        flat = told[start:start + STRETCH].ravel()
        own = by_group(flat)
        state = np.concatenate([forward(w, inputs[i:i + BATCH], tables)["state"] for i in range(start, start + len(flat) // STRIDE, BATCH)])
        groups, members = times(state, w["group"]), member_scores(w, np.take(state, own.places, 0), own)
        shift(groups, w["often"])
        chance = np.zeros(len(flat) + 1, state.dtype)
        for scores, symbols, places in ((members, flat[own.places] % GROUPS, own.places), (groups, flat // GROUPS, slice(-1))):
            total = raised(scores)
            chance[places] += np.log(scores.reshape(-1)[np.arange(len(scores)) * GROUPS + symbols] / total)
        chance[:-1][flat < 0] = 0
        found[start:start + STRETCH] = chance[:-1].reshape(-1, STRIDE).sum(axis=1, dtype=np.float64)
    return found


def slopes(w: Weights, inputs: np.ndarray, told: np.ndarray) -> Weights:
    """Gradient of the mean loss."""
    flat, tables = told.ravel(), looked_up(w)
    f, own = forward(w, inputs, tables), by_group(flat)
    padding, filling = np.flatnonzero(flat < 0), np.flatnonzero(own.places < 0)
    weight = np.float32(1 / max(len(flat) - len(padding), 1))
    state = np.take(f["state"], own.places, 0)
    groups, members = times(f["state"], w["group"]), member_scores(w, state, own)
    shift(groups, w["often"])
    for error, symbols, unreal in ((groups, np.maximum(flat, 0) // GROUPS, padding), (members, flat[own.places] % GROUPS, filling)):
        error *= (weight / raised(error))[:, None]
        error.reshape(-1)[np.arange(len(error)) * GROUPS + symbols] -= weight
        error[unreal] = 0
    ones = np.ones(len(flat), state.dtype)
    found = {"group": crossed(f["state"], groups), "often": ones @ groups}
    errors = members.reshape(-1, SHARED, GROUPS)
    of = (own.groups == np.arange(GROUPS)[:, None]).astype(state.dtype)
    found["member"] = (of @ (state.reshape(-1, SHARED, WIDTH).transpose(0, 2, 1) @ errors).reshape(-1, WIDTH * GROUPS)).reshape(w["member"].shape)
    found["each"] = of @ (np.ones(SHARED, state.dtype) @ errors)
    at = np.zeros(len(flat) + 1, np.int64)
    at[own.places] = np.arange(len(own.places))
    turned = {name: np.ascontiguousarray(w[name].swapaxes(-1, -2)) for name in ("group", "member", "narrow", "widen", "value")}
    state = np.take((errors @ turned["member"][own.groups]).reshape(-1, WIDTH), at[:-1], 0) if len(own.places) else np.zeros_like(f["state"])
    state[padding] = 0
    state += times(groups, turned["group"])
    inner = times(state, turned["narrow"])
    inner *= f["inner"] > 0
    found |= {"narrow": crossed(f["inner"], state), "widen": crossed(f["seen"], inner), "shift": ones @ inner}
    state += times(inner, turned["widen"])
    found["value"] = crossed(f["heard"], state)
    heard = times(state, turned["value"]).reshape(f["asked"].shape)
    heed = heard @ f["read"].transpose(0, 2, 1)
    heed -= np.einsum("ijk,ijk->ij", heed, f["heed"])[:, :, None]
    heed *= f["heed"]
    found["near"] = np.bincount(np.maximum(BACK, 0).ravel(), heed.sum(axis=0).ravel(), WINDOW)
    read = heed.transpose(0, 2, 1) @ f["asked"]
    read += f["heed"].transpose(0, 2, 1) @ heard
    asked = (heed @ f["read"]).reshape(-1, WIDTH)
    match = crossed(f["read"][:, -STRIDE:].reshape(-1, WIDTH), asked) / np.float32(WIDTH ** 0.5)
    found |= {"query": match @ w["key"], "key": match.T @ w["query"]}
    state += times(asked, np.ascontiguousarray(tables[1].T))
    read[:, -STRIDE:] += state.reshape(f["asked"].shape)
    found["read"] = gathered(f["ids"], read)
    return found


def gathered(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of every symbol."""
    flat = ids.ravel().astype(np.int16)
    order = np.argsort(flat, kind="stable")
    own = flat[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    total = np.zeros((SYMBOLS, WIDTH), rows.dtype)
    pairs = np.result_type(rows, np.complex64)  # two neighbouring numbers are added at once
    total.view(pairs)[own[starts]] = np.add.reduceat(np.take(rows.reshape(-1, WIDTH), order, 0).view(pairs), starts)
    return total


def batches(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows in batches that grow as training goes on: first many steps, then steady ones."""
    size = BATCH
    for inputs, told in parts:
        start = 0
        while start < len(told):
            yield inputs[start:start + size], told[start:start + size]
            start, size = start + size, min(size + BATCH // 16, WIDEST)


def trained(w: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.005) -> Weights:
    """Weights after training on windows, by Adam's rule."""
    flat = np.concatenate([value.ravel() for value in w.values()])
    bounds = np.cumsum([value.size for value in w.values()])[:-1]
    w = {name: part.reshape(w[name].shape) for name, part in zip(w, np.split(flat, bounds))}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for step, (inputs, told) in enumerate(batches, 1):
        found = slopes(w, inputs, told)
        slope = np.concatenate([found[name].ravel() for name in w], dtype=flat.dtype, casting="same_kind")
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w
