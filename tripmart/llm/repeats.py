"""Where documents repeat a passage of at least ``length`` units that an earlier document holds.

Every window of ``length`` units has a smallest gram (its minimizer), and equal windows have the same one.
A run of windows with the same minimizer travels as one segment to the shard that this gram names, so a
shard sees all copies of its windows, and texts travel about three times instead of ``length`` times.
A segment found several times in one block of texts is sent once, so a passage that very many documents
share doesn't fill its shard.  Shards compare windows by a matcher; the spans that it finds travel back to
the documents.  Segments, texts and spans are compressed on their way.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.textblocks import MIX, PAD, Block, binary, blocks, hashes, ragged, words

LAST = np.iinfo(np.int64).max  # stands for a null id: such documents come after all others


@dataclass(frozen=True)
class Units:
    """What a window counts: bytes or words."""

    length: int
    by_word: bool
    gram: int
    shard_bytes: int  # text to a shard, before its segments overlap

    def spans(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all units, and where each text's units begin."""
        if self.by_word:
            return words(block)
        at = np.arange(block.size)
        return at, at + 1, block.offsets

    def grams(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 32-bit hash of the gram at each unit (of no meaning where a text ends first)."""
        if self.by_word:
            word = hashes(block.data, starts, ends)
            out = word.copy()
            for k in range(1, self.gram):
                out[:-k or None] = out[:-k or None] * MIX + word[k:]
            return ((out * MIX) >> np.uint64(32)).astype(np.uint32)
        loads = np.ndarray((block.size,), "<u8", block.data, 0, (1,))
        out = np.empty(block.size, np.uint32)
        for at in range(0, block.size, 1 << 20):
            out[at:at + (1 << 20)] = (loads[at:at + (1 << 20)] * MIX) >> np.uint64(32)
        return out


@dataclass
class Segments:
    """Texts of segments behind one another, with the units in each and the least id that holds it."""

    block: Block
    windows: np.ndarray
    owner: np.ndarray


def _squeeze(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, protocol=5), 6)


def _expand(packed: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(packed))


def _segments(units: Units, block: Block) -> tuple[np.ndarray, ...]:
    """Text, first unit, windows, byte span and minimizer of each segment."""
    starts, ends, first = units.spans(block)
    n = len(starts) - units.length + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    least = units.grams(block, starts, ends)
    width, span = units.length - units.gram + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    least = least[:n]
    valid = np.zeros(n + 1, np.int32)
    room = np.diff(first) >= units.length
    valid[first[:-1][room]] += 1
    valid[first[1:][room] - units.length + 1] -= 1
    valid = np.cumsum(valid[:-1]) > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    new[first[:-1][room]] = True
    begin = np.flatnonzero(new)
    stop = np.flatnonzero(np.append(new[1:] | ~valid[1:], True) & valid) + 1
    text = np.searchsorted(first, begin, "right") - 1
    return text, begin - first[text], stop - begin, starts[begin], ends[stop + units.length - 2], least[begin]


def _route(units: Units, shards: int, buckets: int):
    def send(batches):
        for batch, block in blocks(batches):
            ids = batch.column("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            text, begin, windows, start, end, least = _segments(units, block)
            content = hashes(block.data, start, end)
            order = np.lexsort((ids[text], content))
            new = np.ones(len(order), bool)
            new[1:] = content[order][1:] != content[order][:-1]
            owner = np.empty(len(order), np.int64)
            owner[order] = ids[text[order]][new][np.cumsum(new) - 1] if len(order) else 0
            later = ids[text] > owner
            route, packed, done = [], [], []
            if later.any():
                for bucket, part in _parts(_bucket(keys[text], buckets), np.flatnonzero(later)):
                    route.append(bucket)
                    packed.append(_squeeze(ids[text[part]], keys[text[part]], begin[part], begin[part] + windows[part] + units.length - 1))
                    done.append(True)
            for shard, part in _parts((least % shards).astype(np.int64), np.flatnonzero(~later)):
                own, inverse = np.unique(text[part], return_inverse=True)
                length = end[part] - start[part]
                packed.append(_squeeze(ids[own], keys[own], np.diff(inverse, prepend=0).astype(np.uint16), begin[part].astype(np.uint32),
                                       windows[part].astype(np.uint32), length.astype(np.uint32), block.data[ragged(start[part], length)]))
                route.append(shard)
                done.append(False)
            yield pa.RecordBatch.from_arrays([pa.array(route, pa.int64()), pa.array(done, pa.bool_()), pa.array(packed, pa.binary())],
                                             ["route", "done", "packed"])
    return send


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return keys.astype(np.int64) % buckets


def _parts(label: np.ndarray, rows: np.ndarray):
    """``rows`` by their label, in order."""
    rows = rows[np.argsort(label[rows], kind="stable")]
    cut = np.flatnonzero(np.diff(label[rows], prepend=-1))
    for a, b in zip(cut, [*cut[1:], len(rows)]):
        yield int(label[rows[a]]), rows[a:b]


def _compare(units: Units, matcher: Callable[[Units, Segments], np.ndarray], buckets: int):
    def compare(table: pa.Table) -> pa.Table:
        route, done, packed = (table.column(c).to_pylist() for c in ("route", "done", "packed"))
        out = [(r, p) for r, d, p in zip(route, done, packed) if d]
        parts = [_expand(p) for d, p in zip(done, packed) if not d]
        if parts:
            text = [np.cumsum(p[2].view(np.int16), dtype=np.int64) for p in parts]
            ids = np.concatenate([p[0][t] for p, t in zip(parts, text)])
            keys = np.concatenate([p[1][t] for p, t in zip(parts, text)])
            begin, windows, length = (np.concatenate([p[k] for p in parts]).astype(np.int64) for k in (3, 4, 5))
            block = Block(np.concatenate([*(p[6] for p in parts), np.zeros(PAD, np.uint8)]), np.append(0, np.cumsum(length)))
            del parts, packed
            content = hashes(block.data, block.offsets[:-1], block.offsets[1:])
            order = np.lexsort((ids, content))
            new = np.ones(len(order), bool)
            new[1:] = content[order][1:] != content[order][:-1]
            distinct = order[new]  # of equal segments, one with the least id
            which = np.empty(len(order), np.int64)
            which[order] = np.cumsum(new) - 1
            size = length[distinct]
            own = Block(np.append(block.data[ragged(block.offsets[distinct], size)], np.zeros(PAD, np.uint8)), np.append(0, np.cumsum(size)))
            del block
            best = matcher(units, Segments(own, windows[distinct], ids[distinct]))
            whole = ids > ids[distinct][which]
            rest = np.flatnonzero(~whole)
            count = windows[rest]
            at = np.cumsum(windows[distinct]) - windows[distinct]
            hit = best[ragged(at[which[rest]], count)] < np.repeat(ids[rest], count)
            edge = np.diff(hit.astype(np.int8), prepend=0)
            first = np.cumsum(count) - count
            edge[first] = hit[first]
            stop = np.append(edge[1:] != 0, True) | ~np.append(hit[1:], False)
            a = np.flatnonzero(hit & (edge != 0))
            b = np.flatnonzero(hit & stop)
            seg = np.searchsorted(first, a, "right") - 1
            row = np.concatenate([np.flatnonzero(whole), rest[seg]])
            start = np.concatenate([begin[whole], begin[rest[seg]] + a - first[seg]])
            end = np.concatenate([(begin + windows)[whole], begin[rest[seg]] + b + 1 - first[seg]]) + units.length - 1
            for bucket, part in _parts(_bucket(keys[row], buckets), np.arange(len(row))):
                out.append((bucket, _squeeze(ids[row[part]], keys[row[part]], start[part], end[part])))
        return pa.table({"bucket": pa.array([r for r, _ in out], pa.int64()), "packed": pa.array([p for _, p in out], pa.binary())})
    return compare


def _pack_texts(buckets: int):
    def squeeze(batches):
        for batch, block in blocks(batches):
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            rows, bucket = [], []
            for label, part in _parts(_bucket(keys, buckets), np.arange(len(keys))):
                length = np.diff(block.offsets)[part]
                rows.append(_squeeze(batch.column("doc_id").take(pa.array(part)).fill_null(LAST).to_numpy(zero_copy_only=False),
                                     keys[part], length, block.data[ragged(block.offsets[part], length)]))
                bucket.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(rows, pa.binary())], ["bucket", "texts"])
    return squeeze


def _remove(units: Units):
    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        marks = [_expand(p) for p in found.column("packed").to_pylist()]
        marks = [np.concatenate([m[k] for m in marks]) for k in range(4)] if marks else [np.empty(0, np.int64)] * 4
        code = marks[0].astype(np.uint64) * MIX ^ marks[1].astype(np.uint64)
        order = np.argsort(code, kind="stable")
        code, start, end = code[order], marks[2][order], marks[3][order]
        out = []
        for packed in texts.column("texts").to_pylist():
            ids, keys, length, data = _expand(packed)
            block = Block(np.append(data, np.zeros(PAD, np.uint8)), np.append(0, np.cumsum(length)))
            unit_start, unit_end, first = units.spans(block)
            own = ids.astype(np.uint64) * MIX ^ keys.astype(np.uint64)
            low, high = np.searchsorted(code, own), np.searchsorted(code, own, "right")
            rows = ragged(low, high - low)
            base = np.repeat(first[:-1], high - low)
            change = np.zeros(len(unit_start) + 1, np.int64)
            np.add.at(change, base + start[rows], 1)
            np.add.at(change, base + end[rows], -1)
            gone = np.cumsum(change)[:-1] > 0
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            inner = first[:-1][first[:-1] < len(gone)]
            new[inner] = gone[inner]
            count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[first])
            kept = np.flatnonzero(~gone)
            if units.by_word:  # each kept word takes the byte after it along, for a space
                size = unit_end[kept] - unit_start[kept] + 1
                data = block.data[ragged(unit_start[kept], size)]
                data[np.cumsum(size) - 1] = 32
                offsets = np.append(0, np.cumsum(size))[np.searchsorted(kept, first)]
                some = np.diff(offsets) > 0
                mask = np.ones(len(data), bool)
                mask[offsets[1:][some] - 1] = False
                data, offsets = data[mask], offsets - np.append(0, np.cumsum(some))
            else:
                data, offsets = block.data[kept], np.searchsorted(kept, first)
            out.append(pa.table({"doc_id": pa.array(ids, mask=ids == LAST), "n_units": np.diff(first), "n_removed": count(gone),
                                 "n_spans": count(new), "kept": binary(data, offsets)}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "n_units": pa.array([], pa.int64()),
                                                           "n_removed": pa.array([], pa.int64()), "n_spans": pa.array([], pa.int64()),
                                                           "kept": pa.array([], pa.binary())})
    return remove


def remove_repeats(docs: DataFrame, units: Units, matcher: Callable[[Units, Segments], np.ndarray]) -> DataFrame:
    """Each document without the units that a window covers which also starts in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the rest,
    as bytes; words are joined by one space).  Rows with equal ids are never earlier than one another; a null
    id comes after all others; a null text is empty.  Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.abs(F.hash(text).cast("long")).alias("text_key"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + volume // units.shard_bytes
    buckets = 1 + volume // (8 << 20)
    segments = docs.mapInArrow(_route(units, shards, buckets), "route long, done boolean, packed binary")
    found = segments.groupBy("route").applyInArrow(_compare(units, matcher, buckets), "bucket long, packed binary")
    texts = docs.mapInArrow(_pack_texts(buckets), "bucket long, texts binary")
    return texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(
        _remove(units), "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
