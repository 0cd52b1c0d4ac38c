"""Removal of lines that many documents share.

Two Bloom filters, one of line hashes seen once and one of those seen twice, are built in one pass and
merged.  Only lines that the second filter holds can be repeats, so only they are shuffled, with their
whole text, to be counted exactly.  A full filter makes more lines suspects; it never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripmart.llm.textblocks import LOWER, MIX, SPACE, Block, binary, blocks, hashes
from tripmart.session import fresh_work_dir

FILTER_BITS = 26  # 2**26 bits: each filter takes 8 MB, whatever the input
SLICES = 64


def split_lines(block: Block) -> tuple[np.ndarray, ...]:
    """Starts and ends of all lines, starts and ends of their keys, and each text's first line."""
    breaks = np.flatnonzero(block.data[:block.size] == 10)
    first = np.searchsorted(breaks, block.offsets) + np.arange(len(block.offsets))
    ends = np.empty(first[-1], np.int64)
    last = np.zeros(first[-1], bool)
    last[first[1:] - 1] = True
    ends[last], ends[~last] = block.offsets[1:], breaks
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = block.offsets[:-1]
    solid = np.append(np.flatnonzero(~SPACE[block.data[:block.size]]), block.size)
    key_start = np.minimum(solid[np.searchsorted(solid[:-1], starts)], ends)
    key_end = np.maximum(solid[np.searchsorted(solid[:-1], ends) - 1] + 1, key_start)
    return starts, ends, key_start, np.where(key_start < ends, key_end, key_start), first


def _line_keys(block: Block) -> tuple[np.ndarray, ...]:
    """Lower-cased texts, key spans, key hashes and the text of each line, for lines with a key."""
    _, _, start, end, first = split_lines(block)
    lower = LOWER[block.data]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    some = end > start
    start, end, owner = start[some], end[some], owner[some]
    key = hashes(lower, start, end)
    order = np.lexsort((key, owner))
    once = np.ones(len(order), bool)
    once[1:] = (key[order][1:] != key[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    order = order[once]  # a line counts once in a document
    return lower, start[order], end[order], key[order], owner[order]


def _bits(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return key >> shift, (key * MIX) >> shift


def _build_filters(batches):
    once, twice = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
    for _, block in blocks(batches):
        key, count = np.unique(_line_keys(block)[3], return_counts=True)
        one, two = _bits(key)
        again = (count > 1) | (once[one] & once[two])
        twice[one[again]] = twice[two[again]] = True
        once[one] = once[two] = True
    parts = [[zstandard.compress(x.tobytes(), 1) for x in np.packbits(bits).reshape(SLICES, -1)] for bits in (once, twice)]
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), *(pa.array(p, pa.binary()) for p in parts)],
                                     ["slice", "once", "twice"])


def _merge_filters(batches):
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, *packed in zip(*(column.to_pylist() for column in batch.columns)):
            one, two = (np.frombuffer(zstandard.decompress(x), np.uint8) for x in packed)
            if part in merged:
                seen, again = merged[part]
                one, two = seen | one, again | two | (seen & one)
            merged[part] = one, two
    if merged:
        yield pa.RecordBatch.from_arrays([pa.array(merged, pa.int32()), pa.array([two.tobytes() for _, two in merged.values()], pa.binary())],
                                         ["slice", "twice"])


def _cut(block: Block, drop: list) -> tuple[np.ndarray, ...]:
    """The texts without the lines whose key hash is in ``drop``, joined by line breaks."""
    starts, ends, key_start, key_end, first = split_lines(block)
    lower = LOWER[block.data]
    counts = np.array([0 if x is None else len(x) for x in drop])
    owner = np.repeat(np.arange(len(drop)), np.diff(first))
    keep = np.ones(len(starts), bool)
    look = np.flatnonzero((counts > 0)[owner] & (key_end > key_start))
    key = hashes(lower, key_start[look], key_end[look])
    salt = (np.arange(len(drop)).astype(np.uint64) * MIX)
    gone = np.concatenate([np.asarray(x, np.int64).view(np.uint64) for x in drop if x is not None] or [np.empty(0, np.uint64)])
    keep[look] = ~np.isin(key ^ salt[owner[look]], gone ^ np.repeat(salt, counts))
    mask = np.ones(block.size + 1, np.int8)
    change = np.zeros(block.size + 2, np.int64)
    np.add.at(change, starts[~keep], 1)
    np.add.at(change, np.minimum(ends[~keep] + 1, block.offsets[1:][owner[~keep]]), -1)
    mask[np.cumsum(change[:-1]) > 0] = 0
    final = np.maximum.reduceat(np.where(keep, np.arange(len(keep)), -1), first[:-1])
    final = final[final >= 0]
    final = final[ends[final] < block.offsets[1:][owner[final]]]
    mask[ends[final]] = 0  # no break after the last line that stays
    mask = mask[:block.size].astype(bool)
    offsets = np.concatenate([[0], np.cumsum(mask)])[block.offsets]
    return block.data[:block.size][mask], offsets, np.diff(first), np.add.reduceat(~keep, first[:-1], dtype=np.int64)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Documents without the lines whose key at least ``min_docs`` documents hold.

    A line's key is the line without white space at its ends and with A-Z in lower case; lines without a
    key stay.  Returns ``doc_id``, ``text`` (what is left), ``n_lines``, ``n_dropped`` and ``row``, a
    struct of all other columns.  With ``keep_first``, the document with the smallest id keeps its lines
    (rows that share this id and text all do).  A null text is one empty line.  Each row counts as a
    document, even where ids repeat; an id may be null.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"),
                       (F.struct(*others) if others else F.struct(F.lit(0).alias("none"))).alias("row"))
    merged = (docs.select("text").mapInArrow(_build_filters, "slice int, once binary, twice binary")
              .repartition(SLICES, "slice").mapInArrow(_merge_filters, "slice int, twice binary"))
    parts = {r["slice"]: bytes(r["twice"]) for r in merged.collect()}  # FILTER_BITS bits in all
    twice = spark.sparkContext.broadcast(b"".join(parts[i] for i in sorted(parts)) or bytes(1 << FILTER_BITS - 3))

    def suspects(batches):
        seen = np.frombuffer(twice.value, np.uint8)
        held = lambda at: (seen[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
        for batch, block in blocks(batches):
            lower, start, end, key, owner = _line_keys(block)
            one, two = _bits(key)
            hit = np.flatnonzero(held(one) & held(two))
            spans = [lower[a:b].tobytes() for a, b in zip(start[hit], end[hit])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[hit])), batch.column(1).take(pa.array(owner[hit])),
                 pa.array(key[hit].view(np.int64)), pa.array(spans, pa.binary())],
                ["doc_id", "text_key", "line_key", "line"])

    path = fresh_work_dir(spark, "shared-lines")
    (docs.select("doc_id", "text_key", "text")
     .mapInArrow(suspects, "doc_id long, text_key long, line_key long, line binary").write.parquet(path))
    found = spark.read.parquet(path)
    shared = found.groupBy("line").agg(
        F.count("*").alias("docs"), F.min(F.struct("doc_id", "text_key")).alias("first")).filter(F.col("docs") >= min_docs)
    gone = found.join(shared, "line")
    if keep_first:
        gone = gone.filter(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
    gone = (gone.groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
            .agg(F.collect_set("line_key").alias("gone")))
    marked = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left")
    marked = marked.select("doc_id", "text", "gone", "row")
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                         StructField("n_lines", LongType()), StructField("n_dropped", LongType()), docs.schema["row"]])

    def cut(batches):
        for batch, block in blocks(batches):
            data, offsets, lines, dropped = _cut(block, batch.column("gone").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary(data, offsets, pa.string()), pa.array(lines, pa.int64()),
                 pa.array(dropped, pa.int64()), batch.column("row")], ["doc_id", "text", "n_lines", "n_dropped", "row"])

    return marked.mapInArrow(cut, schema)
