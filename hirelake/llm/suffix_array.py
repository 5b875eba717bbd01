"""Suffix arrays of many short texts by induced sorting, in whole-array steps.

The joined texts are bytes plus one, none empty, each closed by a zero. Suffixes are classed as smaller or
larger than their successor; the leftmost-smaller ones (smaller, after a larger one) are sorted by
naming the substrings between them and, recursively, the pairs of names. From their order that of
all others is induced, one first symbol after the other. The work is linear but for the names'
sorting, and a symbol's own runs are as short as the texts.
"""

from __future__ import annotations

import numpy as np

#: Symbols in a name: ten bits each, with the suffix's class.
PIECE = 6


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a symbol later (the last one does)."""
    turns = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[turns] < text[turns + 1], True)
    return np.repeat(rises, np.diff(np.append(turns, len(text) - 1), prepend=-1))


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and, in that order, the place of each key's first equal."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def _sort_names(names: np.ndarray, step: int, open_: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes of ``names``, whose ranks by the first ``step`` names are given.

    ``open_`` lists the places whose rank others share; only these are named again.
    """
    if not len(open_):
        return names
    after = np.where(open_ + step < len(names), names[np.minimum(open_ + step, len(names) - 1)] + 1, 0)
    order, _ = _ranks(names[open_] * (len(names) + 1) + after)
    places, after = open_[order], after[order]
    old = names[places]
    group = np.append(True, old[1:] != old[:-1])
    new = group | np.append(True, after[1:] != after[:-1])
    at = np.arange(len(places))
    ranks = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    names[places] = ranks
    alone = new & np.append(new[1:], True)
    return _sort_names(names, 2 * step, places[~alone])


def sort_leftmost(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The leftmost-smaller suffixes in order."""
    codes = np.zeros(len(text) + PIECE, np.int64)
    codes[:len(text)] = text.astype(np.int64) * 2 + small
    gaps = np.diff(leftmost, append=leftmost[-1] + 1)
    pieces = -(-gaps // PIECE)
    ends = np.cumsum(pieces)
    nth = np.arange(ends[-1]) - np.repeat(ends - pieces, pieces)
    starts = np.repeat(leftmost, pieces) + PIECE * nth
    length = np.minimum(np.repeat(gaps, pieces) - PIECE * nth + 1, PIECE)
    names = np.zeros(len(starts), np.int64)
    for i in range(PIECE):
        names = (names << 10) | np.where(i < length, codes[starts + i], 0)
    order, ranks = _ranks(names)
    names[order] = ranks
    shared = np.bincount(ranks, minlength=len(ranks))[names] > 1
    names = _sort_names(names, 1, np.flatnonzero(shared))
    whole = np.flatnonzero(nth == 0)
    sorted_ = np.full(len(names), -1, np.int64)
    sorted_[names[whole]] = leftmost
    return sorted_[sorted_ >= 0]


def _place(found: np.ndarray, symbols: np.ndarray, free: np.ndarray, out: np.ndarray, way: int) -> None:
    """Puts ``found`` into its symbols' buckets, from ``free`` onwards or backwards."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(free))
    within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[free[symbols[order]] + way * within] = found[order]
    free += way * counts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` (16-bit symbols, ending with its least one) in order."""
    small = smaller_suffixes(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    out = np.zeros(len(text), np.int32)
    if not len(leftmost):
        return np.arange(len(text), dtype=np.int32)[::-1]
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts
    seeds = sort_leftmost(text, small, leftmost).astype(np.int32)
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=len(counts)))
    before = np.append(text[-1:], text[:-1])  # the first suffix has no predecessor to induce
    larger = ~np.append(True, small[:-1])
    # Larger suffixes from the front: those after which a known suffix starts.
    free = heads.copy()
    for symbol in np.flatnonzero(counts):
        done = heads[symbol]
        while done < free[symbol]:
            known = out[done:free[symbol]]
            done = free[symbol]
            same = known[larger[known] & (before[known] == symbol)] - 1
            out[done:done + len(same)] = same
            free[symbol] += len(same)
        known = np.concatenate([out[heads[symbol]:done], seeds[seed_ends[symbol - 1] if symbol else 0:seed_ends[symbol]]])
        known = known[larger[known] & (before[known] > symbol)]
        if len(known):
            _place(known - 1, before[known], free, out, 1)
    # Smaller suffixes from the back.
    smaller = np.append(False, small[:-1])
    larger_ends, free = free, tails - 1
    for symbol in np.flatnonzero(counts)[::-1]:
        done = tails[symbol] - 1
        while done > free[symbol]:
            known = out[free[symbol] + 1:done + 1][::-1]
            done = free[symbol]
            same = known[smaller[known] & (before[known] == symbol)] - 1
            out[done - len(same) + 1:done + 1] = same[::-1]
            free[symbol] -= len(same)
        known = np.concatenate([out[larger_ends[symbol]:tails[symbol]][::-1], out[heads[symbol]:larger_ends[symbol]][::-1]])
        known = known[smaller[known] & (before[known] < symbol)]
        if len(known):
            _place(known - 1, before[known], free, out, -1)
    # Zeros end the texts: nothing smaller precedes them, so their own order is the seeds'.
    out[:counts[0]] = seeds[:counts[0]]
    return out


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By text position: the suffix sorted just before, and the length of their common prefix.

    Where the symbols before both suffixes agree, the length is the previous position's less one, so
    only the other positions are compared.
    """
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(len(text))
    fresh = (previous <= 0) | (at == 0) | (text[at - 1] != text[previous - 1])
    places = np.flatnonzero(fresh)
    padded = np.append(text, np.zeros(8, text.dtype)).view(np.uint8)
    words = np.ndarray(len(text) + 4, np.uint64, padded, strides=(2,))  # four symbols from each place
    common = np.zeros(len(places), np.int64)
    open_ = np.flatnonzero(previous[places] >= 0)
    while len(open_):
        a, b = places[open_] + common[open_], previous[places[open_]] + common[open_]
        inside = np.maximum(a, b) < len(text)
        same = inside & (words[np.where(inside, a, 0)] == words[np.where(inside, b, 0)])
        common[open_[same]] += 4
        open_ = open_[same]
    for _ in range(3):
        a, b = places + common, previous[places] + common
        inside = (previous[places] >= 0) & (np.maximum(a, b) < len(text))
        common += inside & (text[np.where(inside, a, 0)] == text[np.where(inside, b, 0)])
    # A place that differs stops there; adding after a difference is impossible, as it stays.
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    lengths = np.zeros(len(text), np.int64)
    lengths[places] = common
    return previous, lengths[last] - (at - last)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start elsewhere, inside one text each."""
    previous, common = permuted_prefixes(text, suffix_array(text))
    found = np.flatnonzero(common >= length)
    out = np.zeros(len(text), bool)
    out[found] = out[previous[found]] = True
    closes = np.flatnonzero(text == 0)
    return out & (np.repeat(closes, np.diff(closes, prepend=-1)) - np.arange(len(text)) >= length)
