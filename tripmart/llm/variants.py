"""Spelling variants: words that one letter more, less or changed turns into each other, and the form that most texts use.

A word is seen as the set of its letters, with the second ``e`` apart from the first.  One changed letter alters two members of the set at most.
The possible members are dealt into six parts.  Whichever two parts the change falls in, the other four are equal in both
words, so near words share one of the fifteen signatures that leave out two parts.  Words that share one are compared letter by letter.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.textblocks import LOWER, MIX, Block, binary, blocks, hashes, ragged, words
from tripmart.session import fresh_work_dir

PARTS = 6
SUBSETS = list(combinations(range(PARTS), PARTS - 2))
SHORT = 64  # bytes; checksums of longer words are worked out one by one

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
LATIN = 0xC3  # the first of the two bytes of every letter from U+00C0 to U+00FF


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The crc32 of each span of ``data`` after a text whose own crc32 is ``before``."""
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    out = ~before[order]
    long = int(np.searchsorted(-size[order], -SHORT))
    at, left = starts[order], size[order]
    for t in range(int(left[long]) if long < len(left) else 0):
        alive = slice(long, int(np.searchsorted(-left, -t)))  # spans of more than t bytes
        out[alive] = CRC[(out[alive] ^ data[at[alive] + t]) & 255] ^ out[alive] >> 8
    for k in range(long):
        out[k] = ~np.uint32(zlib.crc32(data[at[k]:at[k] + left[k]], int(~out[k])))
    result = np.empty_like(out)
    result[order] = ~out
    return result


def _without(word: str, place: int) -> str:
    return word[:place] + word[place + 1:]


def count_words(docs: DataFrame, shortest: int, slip: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the runs of Latin letters in ``doc_id`` and ``text``; A-Z count as a-z.

    Words have ``shortest`` letters at least.  With ``slip``, about one word of a document in that many loses a letter first: the one that
    the crc32 of ``<doc_id>:<word>`` names if ``slip`` divides it.
    """
    def count(batches):
        for batch, block in blocks(batches):
            letter = ASCII_LETTER[block.data] | (block.data == LATIN)
            letter[1:] |= block.data[:-1] == LATIN
            data = np.where(letter, LOWER[block.data], 32).astype(np.uint8)
            starts, ends, first = words(Block(data, block.offsets))
            pairs = np.append(0, np.cumsum(data == LATIN))
            size = ends - starts - pairs[ends] + pairs[starts]
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            enough = size >= shortest
            starts, ends, size, text = starts[enough], ends[enough], size[enough], text[enough]
            changed = []
            if slip:
                ids = np.array([zlib.crc32(f"{i}:".encode()) for i in batch.column("doc_id").to_pylist()], np.uint32)
                crc = checksums(data, starts, ends, ids[text])
                hit = crc % slip == 0
                changed = [_without(data[a:b].tobytes().decode(), int(c) % int(n)) for a, b, c, n in zip(starts[hit], ends[hit], crc[hit], size[hit])]
                changed = [w for w in changed if len(w) >= shortest]
                starts, ends = starts[~hit], ends[~hit]
            _, one, n = np.unique(hashes(data, starts, ends), return_index=True, return_counts=True)
            length = ends[one] - starts[one]
            found = binary(data[ragged(starts[one], length)], np.append(0, np.cumsum(length)), pa.string())
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([found, pa.array(changed, pa.string())]), pa.array(np.append(n, np.ones(len(changed), np.int64)))],
                                             ["word", "n"])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(texts: list[str]) -> np.ndarray:
    """For each word and subset of four parts, a hash of its letters in these parts."""
    size = np.array([len(t) for t in texts], np.int64)
    letter = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    both = np.sort(np.repeat(np.arange(len(texts)), size) << 21 | letter)
    new = np.append(True, both[1:] != both[:-1])[:len(both)]
    turn = np.arange(len(both)) - np.flatnonzero(new)[np.cumsum(new) - 1]  # 0 for the first e of a word, 1 for the second
    member = ((both & 0x1FFFFF) << 32 | turn).astype(np.uint64) * MIX
    member = (member ^ member >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    member ^= member >> np.uint64(32)
    parts = np.zeros((len(texts), PARTS), np.uint64)
    np.add.at(parts, (both >> 21, (member % np.uint64(PARTS)).astype(np.int64)), member)
    return np.stack([(parts[:, subset].sum(1) + np.uint64(k + 1)) * MIX for k, subset in enumerate(SUBSETS)], 1)


def near_words(counts: DataFrame) -> DataFrame:
    """The pairs of words in ``counts`` (``word``, ``n``) that one inserted, deleted or replaced letter tells apart: ``a``, ``a_n``, ``b``, ``b_n``.

    Each pair is there once.  Words meet by signature and length, so that only words of like letters are compared.  A table of words is many
    times larger in this join than its files are, so Spark is told not to broadcast it, here and in the other joins of words.
    """
    def sign(batches):
        for batch in batches:
            if len(batch):
                signed = signatures(batch.column("word").to_pylist())
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(SUBSETS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(signed.view(np.int64).ravel()))],
                                                 [*batch.schema.names, "signed"])

    signed = counts.select("word", "n").mapInArrow(sign, "word string, n long, signed array<long>").select("*", F.length("word").alias("length"))
    a = signed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode("signed").alias("signature"), "length")
    b = signed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("length").alias("b_length"), "length", F.explode("signed").alias("signature"))
    # A word meets those of its own length, and those that have one letter less.
    b = b.withColumn("length", F.explode(F.array("length", F.col("length") - 1)))
    near = ((F.col("b_length") > F.col("length")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b.hint("merge"), ["signature", "length"]).filter(near).select("a", "a_n", "b", "b_n").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the links from ``word`` to ``form`` end; each step doubles the links that are followed."""
    spark = forms.sparkSession
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        path = fresh_work_dir(spark, "word-roots")
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now.join(after.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        now = spark.read.parquet(path)
        if now.filter("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def group_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2, slip: int = 0) -> DataFrame:
    """Each word with the near word that is used most, and the root that such steps lead to.

    ``docs`` has ``doc_id`` and ``text``.  Words are as in ``count_words``, with ``least`` occurrences or more.  Returns ``word``, ``form`` (its near word
    of most occurrences, the first in code-point order of several, if it has at least ``ratio`` times as many; else null), ``root`` (where
    following forms ends; the word itself without one), ``n``, ``n_near`` (near words) and ``form_n``.  A null text has no words.  Rows with equal
    ids are documents of their own.
    """
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "words")
    count_words(docs, shortest, slip).filter(F.col("n") >= least).write.parquet(path)
    counts = spark.read.parquet(path)
    path = fresh_work_dir(spark, "near-words")
    near_words(counts).write.parquet(path)
    pairs = spark.read.parquet(path)
    pairs = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n")).toDF("word", "near", "near_n")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = counts.join(best.hint("merge"), "word", "left")
    fits = -F.col("best.less") >= ratio * F.col("n")
    path = fresh_work_dir(spark, "word-forms")
    known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
                 F.when(fits, -F.col("best.less")).alias("form_n")).write.parquet(path)
    known = spark.read.parquet(path)
    found = known.join(_follow(known.filter("form is not null")).hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
