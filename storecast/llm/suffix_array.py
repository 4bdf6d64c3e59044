"""Suffix arrays by induced sorting, vectorised over character buckets.

A suffix is S if it sorts before its right neighbour's suffix and L if after;
a leftmost S suffix starts a substring that reaches to the next one.  These
substrings are sorted and named, their names are sorted recursively, and the
order of all other suffixes is induced from them in two linear sweeps.
"""

from __future__ import annotations

import numpy as np


class Text:
    """Byte strings laid end to end, each closed by a separator that sorts first.

    Bytes are stored plus one: 255 never occurs in UTF-8, and 0 is the separator.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        """``data``: all strings; ``ends``: where each one ends in it (none is empty)."""
        self.symbols = np.insert(data + np.uint8(1), ends, 0)
        padded = np.concatenate([self.symbols, np.zeros(8, np.uint8)])
        # The eight symbols from every position on, read as one word.
        self.words = np.ndarray((len(self.symbols),), "<u8", padded.data, strides=(1,))

    def common_prefix(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share, counted up to ``most`` at least."""
        shared = np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        last = len(self.symbols) - 1
        for step in range(0, most, 8):
            differ = self.words[np.minimum(a[open_] + step, last)] ^ self.words[np.minimum(b[open_] + step, last)]
            lowest = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) // 8
            shared[open_] += lowest
            open_ = open_[differ == 0]
            if not len(open_):
                break
        return shared


def _is_s(symbols: np.ndarray) -> np.ndarray:
    """True where the suffix sorts before the one to its right; equal neighbours share a type."""
    turns = np.flatnonzero(symbols[1:] != symbols[:-1])
    rising = np.append(symbols[turns] < symbols[turns + 1], True)
    return np.repeat(rising, np.diff(np.concatenate([[-1], turns, [len(symbols) - 1]])))


def _induce(symbols: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the sorted ``leftmost`` S suffixes imply."""
    sizes = np.bincount(symbols, minlength=256)
    end = np.cumsum(sizes)
    start = end - sizes
    order = np.full(len(symbols), -1, np.int64)
    own = symbols[leftmost]
    seeds = np.bincount(own, minlength=256)
    within = np.arange(len(own)) - (np.cumsum(seeds) - seeds)[own]
    order[(end - seeds)[own] + within] = leftmost

    def spread(block: np.ndarray, to_s: bool, edge: np.ndarray) -> None:
        """Put the left neighbours of ``block`` of one type next in their buckets."""
        left = block[block > 0] - 1
        left = left[is_s[left] == to_s]
        if not len(left):
            return
        symbol = symbols[left]
        by_symbol = np.argsort(symbol, kind="stable")
        symbol, left = symbol[by_symbol], left[by_symbol]
        counts = np.bincount(symbol, minlength=256)
        rank = np.arange(len(left)) - (np.cumsum(counts) - counts)[symbol]
        if to_s:
            order[edge[symbol] - 1 - rank] = left
            edge -= counts
        else:
            order[edge[symbol] + rank] = left
            edge += counts

    used = np.flatnonzero(sizes)
    head = start.copy()
    for c in used:
        done = start[c]
        while done < head[c]:
            block, done = order[done:head[c]], head[c]
            spread(block, False, head)
        spread(order[end[c] - seeds[c]:end[c]], False, head)
    tail = end.copy()
    for c in used[::-1]:
        done = end[c]
        while done > tail[c]:
            block, done = order[tail[c]:done][::-1], tail[c]
            spread(block, True, tail)
        spread(order[start[c]:head[c]][::-1], True, tail)
    # The last separator has no right neighbour to be induced from.
    order[0] = len(symbols) - 1
    return order


def _sort_names(rank: np.ndarray, tied: np.ndarray, span: int) -> np.ndarray:
    """Ranks of all suffixes of a string of names, given their ranks by the first ``span`` names."""
    if not len(tied):
        return rank
    following = rank[np.minimum(tied + span, len(rank) - 1)]
    order = np.lexsort((following, rank[tied]))
    tied, following = tied[order], following[order]
    old = rank[tied]
    at = np.arange(len(tied))
    new_group = np.append(True, old[1:] != old[:-1])
    new_rank = new_group | np.append(True, following[1:] != following[:-1])
    base = np.maximum.accumulate(np.where(new_group, at, 0))
    first = np.maximum.accumulate(np.where(new_rank, at, 0))
    ranked = rank.copy()
    ranked[tied] = old + first - base
    alone = new_rank & np.append(new_rank[1:], True)
    return _sort_names(ranked, tied[~alone], 2 * span)


def suffix_array(text: Text) -> np.ndarray:
    """Start positions of all suffixes of ``text``, sorted; a string's end ends the comparison."""
    symbols = text.symbols
    is_s = _is_s(symbols)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    by_symbol = leftmost[np.argsort(symbols[leftmost], kind="stable")]
    order = _induce(symbols, is_s, by_symbol)
    number = np.full(len(symbols), -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    found = order[number[order] >= 0]
    # Name the substrings: equal ones share a name, separators are all different.
    length = np.diff(np.append(leftmost, len(symbols)))[number[found]] + 1
    same = (length[1:] == length[:-1]) & (symbols[found[1:]] > 0)
    maybe = np.flatnonzero(same)
    same[maybe] = text.common_prefix(found[maybe], found[maybe + 1], int(length.max(initial=1))) >= length[maybe]
    begins = np.append(True, ~same)
    name = np.empty(len(found), np.int64)
    name[number[found]] = np.maximum.accumulate(np.where(begins, np.arange(len(found)), 0))
    alone = begins & np.append(begins[1:], True)
    rank = _sort_names(name, np.sort(number[found[~alone]]), 1)
    sorted_leftmost = np.empty_like(leftmost)
    sorted_leftmost[rank] = leftmost
    return _induce(symbols, is_s, sorted_leftmost)
