"""Packing of tokenized documents into training sequences of equal length, as a cutting-stock problem.

Documents longer than a sequence are cut into full ones and a rest.  How often each length occurs is all that the plan needs: a linear
program chooses patterns (sets of lengths that fill a sequence) and how often to use each.  Its columns are generated on demand, by a
knapsack over the prices that the current solution puts on each length.  Pieces then take the places of their length in order.
"""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.textblocks import binary, blocks
from tripmart.session import fresh_work_dir

CLASSES = 512  # lengths are rounded up to this many steps while patterns are chosen
NEAR = 1e-4  # a plan this close to the best one is good enough
# How byte-level tokenizers split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """The ids that a byte-level BPE file of the ``tokenizers`` library gives, several times faster.

    ``tiktoken`` does the work.  It gives up on very long white space; the library itself encodes such texts.
    """

    def __init__(self, definition: str):
        self.definition, self.slow = definition, None
        found = json.loads(definition)
        vocabulary, added = found["model"]["vocab"], {t["content"]: t["id"] for t in found["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in found["model"]["merges"]]
        if found["pre_tokenizer"]["type"] != "ByteLevel" or found["normalizer"] or merged != sorted(merged):
            raise ValueError("not a plain byte-level BPE tokenizer with ids in the order of its merges")
        # Bytes that can't be printed are written as the characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.definition)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def best_fill(price: np.ndarray, size: np.ndarray, room: int) -> np.ndarray:
    """How often to take each item, so that they fit into ``room`` and are worth most; any number of each may be taken."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    reach = np.searchsorted(size, np.arange(room + 1), "right")
    for c in range(int(size[0]), room + 1):
        gain = value[c - size[:reach[c]]] + price[:reach[c]]
        k = int(gain.argmax())
        if gain[k] > value[c - 1]:
            value[c], last[c] = gain[k], k
        else:
            value[c] = value[c - 1]
    counts, c = np.zeros(len(size), np.int64), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            counts[last[c]] += 1
            c -= int(size[last[c]])
    return counts


def first_patterns(need: np.ndarray, size: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """One pattern for each size: the largest that fit, used until one of its sizes is gone, which comes with it."""
    left, found = need.copy(), []
    while left.any():
        column, free = np.zeros(len(size), np.int64), room
        for k in np.flatnonzero(left)[::-1]:
            column[k] = free // size[k]
            free -= column[k] * size[k]
        used = np.flatnonzero(column)
        uses = left[used] / column[used]
        gone = int(used[uses.argmin()])
        left[used] -= uses.min() * column[used]
        left[gone] = 0
        found.append((gone, column))
    return found


def choose_patterns(demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and their uses that hold ``demand[s]`` pieces of each size ``s`` exactly, in few sequences of ``room``."""
    size = np.flatnonzero(demand)
    if not len(size):
        return []
    need = demand[size].astype(float)
    # Slightly different demands keep the program from going round in circles.
    apart = need * (1 + 1e-3 * np.random.default_rng(0).random(len(size)))
    patterns, inverse = np.diag(room // size), np.diag(1 / (room // size))

    def swap(out: int, column: np.ndarray) -> None:
        change = inverse @ column
        patterns[:, out] = column
        inverse[out] /= change[out]
        others = np.arange(len(size)) != out
        inverse[others] -= np.outer(change[others], inverse[out])

    for gone, column in reversed(first_patterns(apart, size, room)):  # each has only sizes that go with it or after it
        swap(gone, column)
    bound, totals = 0.0, []
    while True:
        price = inverse.sum(0)
        column = best_fill(price, size, room)
        # No plan needs fewer sequences than ``bound``.  What is closer than a sequence is lost in rounding.
        totals.append(price @ apart)
        bound = max(bound, totals[-1] / max(price @ column, 1))
        little = max(1, NEAR * bound)
        if totals[-1] - bound < little or len(totals) > len(size) and totals[-len(size)] - totals[-1] < little:
            break
        change, uses = inverse @ column, inverse @ apart
        swap(int(np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf).argmin()), column)
    uses = np.maximum(inverse @ need, 0)
    whole = np.floor(uses + 1e-6).astype(np.int64)
    left = demand[size] - patterns @ whole
    while (left < 0).any():  # rounding errors
        whole[np.flatnonzero(patterns[np.argmin(left)] * whole)[0]] -= 1
        left = demand[size] - patterns @ whole
    for k in np.argsort(whole - uses):
        if (patterns[:, k] <= left).all():
            whole[k] += 1
            left -= patterns[:, k]
    plan = [(patterns[:, k], int(n)) for k, n in enumerate(whole) if n]
    # What rounding left over goes, the largest first, where it fits best.
    free: dict[int, list[np.ndarray]] = defaultdict(list)
    for k in np.flatnonzero(left)[::-1]:
        for _ in range(left[k]):
            fits = min((f for f, some in free.items() if some and f >= size[k]), default=room)
            counts = free[fits].pop() if free.get(fits) else np.zeros(len(size), np.int64)
            counts[k] += 1
            free[fits - int(size[k])].append(counts)
    plan += [(counts, 1) for some in free.values() for counts in some]
    full = np.zeros((len(plan), len(demand)), np.int64)
    full[:, size] = [counts for counts, _ in plan]
    return [(counts, n) for counts, (_, n) in zip(full, plan)]


def _places(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each size in each pattern: the size, the first and last of its pieces there, the first sequence, and pieces a sequence."""
    taken, sequence, out = defaultdict(int), 0, []
    for counts, uses in plan:
        for size in np.flatnonzero(counts).tolist():
            per = int(counts[size])
            out.append((size, taken[size], taken[size] + per * uses - 1, sequence, per))
            taken[size] += per * uses
        sequence += uses
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``.  Texts get the ids that the tokenizer file gives, then ``end``.  Returns for each piece ``doc_id``, ``start``
    (ids of its document before it), ``ids`` (binary: little-endian unsigned 32-bit numbers), ``length``, ``doc_tokens`` (ids of the document),
    ``sequence_id`` and ``offset`` (ids before it in the sequence).  Only documents longer than a sequence are cut.  A null text is empty and has
    just its end.  Rows with equal ids are documents of their own.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    definition = spark.sparkContext.broadcast(text)
    stored = "<u2" if max(ByteTokenizer(text).fast.max_token_value, end) < 1 << 16 else "<u4"
    width = -(-length // CLASSES)

    def encode(batches):
        tokenizer, seen, task = ByteTokenizer(definition.value), np.zeros(-(-length // width) + 1, np.int64), TaskContext.get().partitionId()
        for batch, _ in blocks(batches):
            ids = [np.append(tokenizer.encode(text), np.uint32(end)) for text in batch.column("text").to_pylist()]
            tokens = np.array([len(i) for i in ids], np.int64)
            count = -(-tokens // length)
            doc = np.repeat(np.arange(len(ids)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
            own = np.minimum(tokens[doc] - start, length)
            size = -(-own // width)
            rank = np.empty(len(size), np.int64)
            for s in np.unique(size):
                same = np.flatnonzero(size == s)
                rank[same] = seen[s] + np.arange(len(same))
                seen[s] += len(same)
            flat = np.concatenate(ids).astype(stored)
            before = seen.sum() - len(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), binary(flat.view(np.uint8), np.append(0, np.cumsum(own)) * flat.itemsize),
                 pa.array(own), pa.array(tokens[doc]), pa.array(size), pa.array(rank), pa.array(np.full(len(doc), task)), pa.array(before + np.arange(len(doc)))],
                ["doc_id", "start", "ids", "length", "doc_tokens", "size", "rank", "task", "number"])

    path = fresh_work_dir(spark, "packing")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, ids binary, length long, doc_tokens long"
    docs.mapInArrow(encode, f"{columns}, size long, rank long, task long, number long").write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("task", "size").agg(F.count("*").alias("n"))
    demand = np.zeros(-(-length // width) + 1, np.int64)
    for size, n in counts.groupBy("size").agg(F.sum("n")).collect():
        demand[size] = n
    plan = _places(choose_patterns(demand, length // width))
    places = spark.createDataFrame(plan, "size long, first long, last long, sequence long, per long")  # bounded by CLASSES, not by documents
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Places are found for the pieces' lengths alone, so that the ids are shuffled only once.
    placed = pieces.select("task", "number", "size", "rank", "length").join(before, ["task", "size"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = placed.join(F.broadcast(places), "size").filter(F.col("rank").between(F.col("first"), F.col("last")))
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.expr("(rank - first) div per"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("task", "number", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))

    def widen(batches):
        for batch, block in blocks(batches, "ids"):
            ids = block.data[:block.size].view(stored).astype("<u4")
            offsets = block.offsets // np.dtype(stored).itemsize * 4
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", binary(ids.view(np.uint8), offsets))

    found = pieces.drop("size", "rank").join(placed, ["task", "number"]).drop("task", "number")
    return found.mapInArrow(widen, f"{columns}, sequence_id long, offset long")
