"""Texts of Arrow batches as flat byte arrays, so that numpy can split and hash them at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# What separates words: space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)
PAD = 8
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass
class Block:
    """Some texts behind one another: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray  # uint8, with PAD zero bytes after the last text
    offsets: np.ndarray  # int64, one more than texts

    @property
    def size(self) -> int:
        return int(self.offsets[-1])


def pack(texts: list[bytes]) -> Block:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    return Block(np.frombuffer(b"".join(texts) + bytes(PAD), np.uint8).copy(), offsets)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Slices of the batches with at most ``max_bytes`` of text each (a longer text stands alone)."""
    for batch in batches:
        array = batch.column(column)
        array = array.cast(pa.large_binary() if pa.types.is_binary(array.type) else pa.large_string())
        offsets = np.frombuffer(array.buffers()[1], np.int64, len(array) + 1, array.offset * 8) if len(array) else None
        raw = array.buffers()[2]
        row = 0
        while row < len(array):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            first, last = int(offsets[row]), int(offsets[end])
            data = np.zeros(last - first + PAD, np.uint8)
            if last > first:
                data[:-PAD] = np.frombuffer(raw, np.uint8, last - first, first)
            yield batch.slice(row, end - row), Block(data, offsets[row:end + 1] - first)
            row = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, span after span."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin among them."""
    solid = ~SPACE[block.data[:block.size]]
    full = block.offsets[1:] > block.offsets[:-1]
    joined = np.zeros(block.size + 1, bool)  # whether a byte continues the word before it
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[block.offsets[:-1][full]] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, read eight bytes at a time."""
    loads = np.ndarray((max(len(data) - PAD, 0) + 1,), "<u8", data, 0, (1,))
    out = (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    live = np.flatnonzero(ends > starts)
    at, left = starts[live], (ends - starts)[live]
    while live.size:
        value = (out[live] ^ (loads[at] & _MASKS[np.minimum(left, 8)])) * MIX
        out[live] = value ^ (value >> np.uint64(29))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def binary(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    large = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    if kind is not None and pa.types.is_string(kind):
        return large.cast(pa.large_string()).cast(pa.string())
    return large.cast(pa.binary())
