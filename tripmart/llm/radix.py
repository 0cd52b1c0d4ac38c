"""Repeated byte strings, by ordering suffixes only as deep as the threshold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tripmart.llm.repeats import Segments, Units, remove_repeats
from tripmart.llm.textblocks import MIX, ragged


def _exact(loads: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """The ``length`` bytes at each position, as numbers of eight bytes (the last may overlap)."""
    return [loads[at + min(k, length - 8)] for k in range(0, length, 8)]


def radix_match(units: Units, segments: Segments, digit: int = 16) -> np.ndarray:
    """For every window, the least id that holds an equal one.

    Suffixes are ordered by passes over digits of ``digit`` bytes, the most significant first.  After each
    pass, suffixes that are alone in their group leave.  What stays after the last pass is repeated.  A pass
    sorts by a hash of group and digit, with the suffix's number in the low bits; groups in which two
    different windows met by such a hash are sorted again by their bytes.
    """
    data, length = segments.block.data, units.length
    loads = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    at = ragged(segments.block.offsets[:-1], segments.windows)
    best = np.repeat(segments.owner, segments.windows)
    owner = best.copy()
    live = np.arange(len(at))
    group = np.zeros(len(at), np.uint64)
    low = np.uint64(max(1, int(len(at)).bit_length()))
    mask = (np.uint64(1) << low) - np.uint64(1)
    for start in range(0, length, digit):
        key = group
        for k in range(start, min(start + digit, length), 8):
            key = (key ^ loads[at[live] + min(k, length - 8)]) * MIX
            key ^= key >> np.uint64(31)
        key = np.sort(((key * MIX) & ~mask) | np.arange(len(live), dtype=np.uint64))
        same = (key[1:] >> low) == (key[:-1] >> low)
        shared = np.append(same, False) | np.append(False, same)
        new = ~np.append(False, same)[shared]
        live = live[(key[shared] & mask).astype(np.int64)]
        group = np.cumsum(new).astype(np.uint64)
        if not len(live):
            return best
    words = _exact(loads, at[live], length)
    equal = np.ones(len(live), bool)
    for word in words:
        equal[1:] &= word[1:] == word[:-1]
    if (~equal[1:] & (group[1:] == group[:-1])).any():
        order = np.lexsort((*words[::-1], group))
        live, equal, words = live[order], np.ones(len(live), bool), [word[order] for word in words]
        for word in words:
            equal[1:] &= word[1:] == word[:-1]
    equal[0] = False
    first = np.flatnonzero(~equal)
    best[live] = np.repeat(np.minimum.reduceat(owner[live], first), np.diff(np.append(first, len(live))))
    return best


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without bytes that lie in a ``length``-byte string of an earlier document.

    See ``repeats.remove_repeats`` for the columns and for nulls and repeated ids.
    """
    return remove_repeats(docs, Units(length, by_word=False, gram=8, shard_bytes=3 << 20), radix_match)
