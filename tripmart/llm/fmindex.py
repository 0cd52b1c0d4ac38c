"""Repeated passages of words, by backward search in a compressed index for each shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tripmart.llm.repeats import Segments, Units, remove_repeats
from tripmart.llm.textblocks import Block, hashes, ragged


class WaveletMatrix:
    """Symbols as one bit vector for each of their bits; counts a symbol before any position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)).astype(np.int32)
            self.levels.append((bit, packed, before, int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position beside it."""
        start = np.zeros(len(at), np.int64)
        for bit, packed, before, zeros in self.levels:
            both = np.concatenate([start, at])
            word = both >> 6
            tail = packed[word] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(tail)
            both = np.where(np.tile((symbol >> bit) & 1 == 1, 2), zeros + ones, both - ones)
            start, at = both[:len(at)], both[len(at):]
        return at - start


def order_to_depth(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by their next ``depth`` symbols, and the number of each position's group."""
    n = len(symbols)
    rank, done = symbols.astype(np.int64), 1
    bits = np.uint64(int(n + 1).bit_length())
    while True:
        step = min(done, depth - done)
        later = np.zeros(n, np.int64)
        later[:n - step] = rank[step:] + 1
        if 3 * int(bits) <= 64:  # both ranks and the position in one number
            key = np.sort((rank.astype(np.uint64) << bits | later.astype(np.uint64)) << bits | np.arange(n, dtype=np.uint64))
            order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        else:
            order = np.lexsort((later, rank))
        new = np.zeros(n, np.int64)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (later[order][1:] != later[order][:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        done += step
        if done >= depth:
            return order, rank


class FMIndex:
    """Symbols (0 ends a text) as their last column, ordered by the next ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.order, group = order_to_depth(symbols, depth)
        last = symbols[self.order - 1]
        size = int(symbols.max()) + 1
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        self.column = WaveletMatrix(last, max(1, size.bit_length()))
        group = group[self.order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        self.group, self.first = group, np.append(first, len(group))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that begin with the symbol and go on as the given rows do."""
        both = self.before[np.tile(symbol, 2)] + self.column.rank(np.tile(symbol, 2), np.concatenate([low, high]))
        return both[:len(low)], both[len(low):]


def index_match(units: Units, segments: Segments) -> np.ndarray:
    """For every window, the least id that holds an equal one.

    All segments stream through the index side by side, from their ends backwards.  The statistic kept for
    each is the rows that match its next symbols, at most ``length`` of them; where it is full, the window that
    starts there is in the documents of those rows.  Segments whose rarest gram only one segment holds can't
    match and stay outside the index.
    """
    best = np.repeat(segments.owner, segments.windows)
    block = segments.block
    starts, ends, first = units.spans(block)
    least = np.minimum.reduceat(_whole_grams(units, block, starts, ends, first), first[:-1]) if len(first) > 1 else np.empty(0)
    _, where, count = np.unique(least, return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(count[where] > 1)
    if not len(chosen):
        return best
    size = np.diff(first)[chosen]
    unit = ragged(first[:-1][chosen], size)
    _, symbol = np.unique(hashes(block.data, starts[unit], ends[unit]), return_inverse=True)
    text = np.zeros(len(symbol) + len(chosen), np.int64)
    begin = np.cumsum(size + 1) - size - 1
    text[ragged(begin, size)] = symbol + 1
    index = FMIndex(text, units.length)
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[ragged(begin, segments.windows[chosen])] = np.repeat(segments.owner[chosen], segments.windows[chosen])
    holder = np.minimum.reduceat(owner[index.order], index.first[:-1])

    order = np.argsort(-size, kind="stable")
    begin, size, windows = begin[order], size[order], segments.windows[chosen][order]
    offset = (np.cumsum(segments.windows) - segments.windows)[chosen][order]
    low, high = np.zeros(len(order), np.int64), np.full(len(order), len(text))
    lanes = len(order)
    for step in range(1, int(size[0]) + 1):
        lanes = int(np.searchsorted(-size[:lanes], -step, "right"))
        low, high = index.extend(text[begin[:lanes] + size[:lanes] - step], low[:lanes], high[:lanes])
        if step >= units.length:
            group = index.group[low]
            low, high = index.first[group], index.first[group + 1]  # no more than the last ``length`` symbols
            best[offset[:lanes] + size[:lanes] - step] = holder[group]
    return best


def _whole_grams(units: Units, block: Block, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The hash of each gram, and the largest number where a gram would leave its segment."""
    out = units.grams(block, starts, ends)
    for k in range(1, units.gram):
        out[first[1:] - k] = np.iinfo(np.uint32).max
    return out


def remove_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without words that lie in a passage of ``length`` words of an earlier document.

    See ``repeats.remove_repeats`` for the columns and for nulls and repeated ids.
    """
    return remove_repeats(docs, Units(length, by_word=True, gram=6, shard_bytes=8 << 20), index_match)
