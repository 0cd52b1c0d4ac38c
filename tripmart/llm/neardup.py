"""Documents whose sets of word shingles are nearly equal, by Jaccard similarity.

Documents with equal sets are one class.  Classes that might be linked are gathered first: the minima of
72 hash functions, taken three at a time, make 24 keys, and classes that share a key are in one cluster.  Two
sets at the least similarity share no key with a chance of about one in ten billion.  In each cluster, a tree
over the sets joins them exactly: its nodes hold the union of their sets' token bitmaps and the range of
their sizes, and pairs of nodes that can't overlap enough are passed over together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components, in_blocks
from tripmart.llm.textblocks import LOWER, MIX, Block, blocks, hashes, pack, ragged, words
from tripmart.session import fresh_work_dir

WHITE = " \t\n\x0b\x0c\r"  # what separates words
KEYS, ROWS = 24, 3
BITS = 2048
LEAF, FAN = 16, 8
MOST = 8192  # sets that meet in a task, before a cluster is split
_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 1 << 64, KEYS * ROWS, np.uint64)
_FACTOR = _random.integers(0, 1 << 64, KEYS * ROWS, np.uint64) | np.uint64(1)


def shingles(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, and where each text's begin.

    A text with fewer words than ``length`` has all of them as one shingle; one without words has none.
    """
    data = LOWER[block.data]
    starts, ends, first = words(Block(data, block.offsets))
    word = hashes(data, starts, ends)
    n = np.diff(first)
    code = np.zeros(len(word), np.uint64)
    for k in range(length):
        size = len(word) - k
        if size > 0:
            inside = np.arange(size) + k < np.repeat(first[1:], n)[:size]  # a short text's only shingle ends with it
            code[:size] = np.where(inside, (code[:size] ^ word[k:]) * MIX, code[:size])
            code[:size] ^= code[:size] >> np.uint64(31)
    count = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    code = code[ragged(first[:-1], count)] * MIX
    owner = np.repeat(np.arange(len(n)), count)
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(n))))


def _describe(length: int):
    def describe(batches):
        for batch, block in blocks(batches):
            code, first = shingles(block, length)
            full = np.flatnonzero(np.diff(first))
            at = first[:-1][full]
            content = np.zeros(len(first) - 1, np.uint64)
            keys = np.zeros((len(first) - 1, KEYS), np.uint64)
            if len(full):
                content[full] = np.add.reduceat((code ^ (code >> np.uint64(29))) * MIX, at) ^ np.diff(first)[full].astype(np.uint64)
                for k in range(KEYS * ROWS):
                    least = np.minimum.reduceat((code ^ _FLIP[k]) * _FACTOR[k], at)
                    keys[full, k // ROWS] = (keys[full, k // ROWS] ^ least) * MIX + np.uint64(k)
            offsets = np.zeros(len(first), np.int32)
            offsets[1:][full] = KEYS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(first)), pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), pa.array(keys[full].ravel().view(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "content", "keys"])
    return describe


class SignatureTree:
    """Sets as leaves of a tree; nodes hold combined bitmaps, sizes and hash collisions."""

    def __init__(self, token: np.ndarray, first: np.ndarray):
        n = len(first) - 1
        self.size = np.diff(first)
        bits = np.zeros((n, BITS), bool)
        bits[np.repeat(np.arange(n), self.size), (token >> np.uint64(40)).astype(np.int64) % BITS] = True
        self.bitmap = np.packbits(bits, axis=1).view(np.uint64)
        self.extra = self.size - np.bitwise_count(self.bitmap).sum(1)  # tokens beyond one to a bit
        self.levels = [self._above(self.bitmap, self.size, self.size, self.extra, LEAF)]
        while len(self.levels[-1][0]) > FAN:
            self.levels.append(self._above(*self.levels[-1], FAN))

    @staticmethod
    def _above(bitmap, low, high, extra, fan):
        at = np.arange(0, len(bitmap), fan)
        return (np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at))

    @staticmethod
    def may_link(bitmap, low, high, extra, a, b, percent):
        """Whether the most that a set under ``a`` and one under ``b`` can share is enough."""
        overlap = np.minimum(np.bitwise_count(bitmap[a] & bitmap[b]).sum(1) + np.minimum(extra[a], extra[b]), np.minimum(high[a], high[b]))
        return 100 * overlap >= percent * np.maximum(low[a], low[b])

    def leaf_pairs(self, percent: int) -> np.ndarray:
        """Which pairs of leaves may hold linked sets, from the top of the tree down."""
        a, b = np.triu_indices(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            ok = np.concatenate([self.may_link(*level, a[k:k + 65536], b[k:k + 65536], percent) for k in range(0, len(a), 65536)])
            a, b = a[ok], b[ok]
            if depth:
                below = len(self.levels[depth - 1][0])
                step = np.arange(FAN)
                a, b = ((x[:, None, None] * FAN + y).repeat(FAN, z).ravel() for x, y, z in ((a, step[:, None], 2), (b, step[None, :], 1)))
                ok = (a <= b) & (b < below)
                a, b = a[ok], b[ok]
        out = np.zeros((len(self.levels[0][0]),) * 2, bool)
        out[a, b] = out[b, a] = True
        return out


def linked(token: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets that connect all that are linked, and no others.

    A set is compared with those that aren't reached yet, so a group of near copies costs few comparisons.
    """
    order = np.lexsort((np.minimum.reduceat(token, first[:-1]), np.diff(first)))  # like sets into like leaves
    size = np.diff(first)[order]
    token = token[ragged(first[:-1][order], size)]
    first = np.append(0, np.cumsum(size))
    tree = SignatureTree(token, first)
    near = tree.leaf_pairs(percent)
    _, token = np.unique(token, return_inverse=True)
    held = np.zeros(int(token.max()) + 1, bool)
    waiting = np.ones(len(size), bool)
    leaf = np.arange(len(size)) // LEAF
    left, right = [], []
    for seed in range(len(size)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            x = reached.pop()
            y = np.flatnonzero(waiting & near[leaf[x]][leaf])
            y = y[tree.may_link(tree.bitmap, tree.size, tree.size, tree.extra, np.full(len(y), x), y, percent)] if len(y) else y
            if not len(y):
                continue
            held[token[first[x]:first[x + 1]]] = True
            common = np.add.reduceat(held[token[ragged(first[y], size[y])]].astype(np.int64), np.cumsum(size[y]) - size[y])
            held[token[first[x]:first[x + 1]]] = False
            y = y[100 * common >= percent * (size[x] + size[y] - common)]
            waiting[y] = False
            reached.extend(y.tolist())
            left.append(np.full(len(y), order[x]))
            right.append(order[y])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64), np.empty(0, np.int64))


def _join(length: int, percent: int):
    def join(table: pa.Table) -> pa.Table:
        content, one = np.unique(table.column("content").to_numpy(), return_index=True)  # whole rows may repeat
        texts = table.column("text").take(pa.array(one)).to_pylist()
        token, first = shingles(pack([t.encode() for t in texts]), length)
        a, b = linked(token, first, percent)
        return pa.table({"a": content[a], "b": content[b]})
    return join


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of each document.

    Two documents are linked when their sets of ``length``-word shingles (A-Z in lower case) share at least
    ``percent`` percent of their union.  Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``group``
    (a number for the documents that links connect) and ``component_id``, the smallest id among them.  Documents without words have no shingles and no links.  Rows
    with equal ids are judged apart; a null id is never the smallest.  A null text is empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    path = fresh_work_dir(spark, "near-copies")
    (docs.mapInArrow(_describe(length), "doc_id long, text_key long, n_shingles long, content long, keys array<long>").write.parquet(path))
    known = spark.read.parquet(path)
    classes = known.filter("n_shingles > 0").groupBy("content").agg(F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("keys").alias("keys"))

    keys = classes.select("content", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("content").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    clusters = components(keys.join(heads, "key").select(F.col("content").alias("a"), F.col("head").alias("b")))
    members = classes.select("content", "of.*").join(clusters, F.col("content") == F.col("id")).select(
        "content", "component", F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    members = in_blocks(members, "component", "content", MOST)
    texts = docs.join(members, (F.col("text_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id")))
    links = texts.select("part", "content", "text").groupBy("part").applyInArrow(_join(length, percent), "a long, b long")

    groups = components(links)
    known = known.select("doc_id", "text_key", "n_shingles", "content").join(groups, F.col("content") == F.col("id"), "left")
    known = known.withColumn("group", F.coalesce("component", "content")).drop("id", "component", "content")
    full = known.filter("n_shingles > 0")
    least = full.groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    full = full.join(least, F.col("group") == F.col("of")).drop("of")
    alone = known.filter("n_shingles = 0").withColumn("group", F.lit(None).cast("long"))
    return full.unionByName(alone.withColumn("component_id", F.col("doc_id")))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    A null id is the largest.  Of rows with this id and text, one stays.  Documents without words all stay.
    """
    found = link_documents(docs, length, percent)
    first = F.struct(F.isnull("doc_id").alias("none"), F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    stay = found.filter("group is not null").groupBy("group").agg(F.min(first).alias("first")).select("first.of_id", "first.of_key")
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    full = docs.join(stay, F.col("doc_id").eqNullSafe(F.col("of_id")) & (text_key == F.col("of_key")))
    alone = docs.filter(F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(WHITE)) == "")
    return full.dropDuplicates(["of_id", "of_key"]).select(*docs.columns).unionByName(alone)
