"""Toxicity of texts by a two-way recurrent network over windows of words, trained on labelled documents.

A word enters the network by itself and by its character strings, so that unseen forms of a known word are
recognized.  Attention weighs the states of a window, and all overlapping windows of a text are scored.  A text
is as toxic as its worst window.  Training therefore shows the network the worst windows of each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import thin_out
from tripmart.llm.recurrent import Adam, backward, forward, normal, sigmoid
from tripmart.llm.textblocks import LOWER, MIX, Block, blocks, hashes, pack, ragged, words
from tripmart.session import fresh_work_dir

WINDOW, STRIDE = 32, 16
WORDS, STRINGS = 1 << 13, 1 << 14  # rows of the tables; hashes choose them
WIDTH, SIZE = 16, 12
SAMPLE_DOCS = 2000  # labelled documents of each kind that the network is fitted to, or about as many
ROUNDS, STEPS, BATCH = 5, 54, 64


def features(block: Block) -> tuple[np.ndarray, ...]:
    """The different words of a block by their rows in the tables, and each text's words among them.

    Returns the word row, the string rows with their word, each word's place among the different words, and
    where each text's words begin.
    """
    data = LOWER[block.data]
    starts, ends, first = words(Block(data, block.offsets))
    word, one, which = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
    start, size = starts[one], (ends - starts)[one]
    # Strings of three and four bytes; one from the first byte of a word is another string than one from within.
    loads = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    rows, owner = [], []
    for length in (3, 4):
        count = np.maximum(size - length + 1, 0)
        at = ragged(start, count)
        code = loads[at] & np.uint64((1 << 8 * length) - 1)
        front = at == np.repeat(start, count)
        code = (code ^ (front.astype(np.uint64) << np.uint64(63)) ^ np.uint64(length)) * MIX
        rows.append((code >> np.uint64(64 - 14)).astype(np.int64))
        owner.append(np.repeat(np.arange(len(word)), count))
    return (word >> np.uint64(64 - 13)).astype(np.int64), np.concatenate(rows), np.concatenate(owner), which, first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window and the text that it belongs to; a text without words has one window."""
    size = np.diff(first)
    count = np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(size)), count)
    return ragged(np.zeros(len(size), np.int64), count) * STRIDE + first[text], text


class Toxicity:
    """The weights, and scores of windows with their gradients."""

    def __init__(self):
        random = np.random.default_rng(3)
        self.weights = {
            "word": normal(random, WORDS, WIDTH, scale=0.1), "string": normal(random, STRINGS, WIDTH, scale=0.1),
            **{f"{way}_in": normal(random, WIDTH, 3 * SIZE, scale=0.4) for way in ("on", "back")},
            **{f"{way}_inner": normal(random, SIZE, 3 * SIZE, scale=0.3) for way in ("on", "back")},
            "look": normal(random, 2 * SIZE, scale=0.3), "out": normal(random, 2 * SIZE, scale=0.3), "bias": np.full(1, -1.0, np.float32)}

    def embed(self, word: np.ndarray, string: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each different word: its own and the mean of its strings'."""
        w = self.weights
        share = 1 / np.maximum(np.bincount(owner, minlength=len(word)), 1).astype(np.float32)
        sums = np.empty((len(word), WIDTH), np.float32)
        for k in range(WIDTH):
            sums[:, k] = np.bincount(owner, w["string"][string, k], len(word))
        return w["word"][word] + 3 * sums * share[:, None], share

    def score(self, vectors: np.ndarray, which: np.ndarray, first: np.ndarray, start: np.ndarray, text: np.ndarray, grads=None, truth=None):
        """The logit of each window; with ``grads``, gradients of the mean loss against ``truth``, down to the vectors."""
        w = self.weights
        at = start[None, :] + np.arange(WINDOW)[:, None]
        real = at < first[text + 1]
        at = np.where(real, np.append(which, 0)[np.minimum(at, len(which))], len(vectors))  # beyond the text: a word of zeros
        vectors = np.append(vectors, np.zeros((1, WIDTH), np.float32), axis=0)
        states, kept = {}, {}
        zero = np.zeros((len(start), SIZE), np.float32)
        for way, turn in (("on", slice(None)), ("back", slice(None, None, -1))):
            gates = vectors @ w[f"{way}_in"]
            states[way], kept[way] = forward(gates, zero, w[f"{way}_inner"], at=at[turn], keep=grads is not None)
        back = states["back"][::-1]
        ends = np.stack([w["look"], w["out"]], axis=1)
        steep, value = np.moveaxis(states["on"] @ ends[:SIZE] + back @ ends[SIZE:], 2, 0)
        steep = np.tanh(steep)
        look = np.exp(4 * steep) * real
        look /= np.maximum(look.sum(0), 1e-9)
        logit = (look * value).sum(0) + w["bias"]
        if grads is None:
            return logit
        both = np.concatenate([states["on"], back], axis=2)
        error = (sigmoid(logit) - truth) / len(truth)
        grads["bias"] = error.sum(keepdims=True)
        slope = look * error
        pull = slope * (value - (look * value).sum(0))  # through the weights of the attention
        pull *= 4 * (1 - steep ** 2)
        grads["out"], grads["look"] = np.tensordot(slope, both, 2), np.tensordot(pull, both, 2)
        errors = slope[..., None] * w["out"] + pull[..., None] * w["look"]
        down = np.zeros_like(vectors)
        for way, turn, own in (("on", slice(None), errors[..., :SIZE]), ("back", slice(None, None, -1), errors[::-1, :, SIZE:])):
            gates, grads[f"{way}_inner"] = backward(np.ascontiguousarray(own), kept[way], w[f"{way}_inner"])
            sums = np.empty((len(vectors), 3 * SIZE), np.float32)
            place = at[turn].ravel()
            for k in range(3 * SIZE):
                sums[:, k] = np.bincount(place, gates[..., k].ravel(), len(vectors))
            grads[f"{way}_in"] = vectors.T @ sums
            down += sums @ w[f"{way}_in"].T
        return logit, down[:-1]

    def worst(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit of each text and the window that has it."""
        word, string, owner, which, first = features(block)
        vectors, _ = self.embed(word, string, owner)
        start, text = windows(first)
        logit = np.concatenate([self.score(vectors, which, first, start[k:k + 4096], text[k:k + 4096]) for k in range(0, len(start), 4096)])
        order = np.lexsort((-logit, text))
        order = order[np.diff(text[order], prepend=-1) != 0]
        return logit[order], start[order] - first[:-1]

    def train(self, texts: list[bytes], toxic: np.ndarray) -> None:
        """Rounds over all texts; the first shows random windows, later ones the worst window of each text."""
        random, adam = np.random.default_rng(5), Adam(self.weights, 0.01)
        parts = np.array_split(np.argsort([len(t) for t in texts], kind="stable"), max(1, sum(map(len, texts)) >> 22))
        shown = [None] * len(texts)
        for number in range(ROUNDS):
            for part in parts:
                begin = self.worst(pack([texts[i] for i in part]))[1] if number else np.zeros(len(part), np.int64)
                for i, at in zip(part.tolist(), begin.tolist()):
                    spans = _spans(texts[i]) if shown[i] is None else shown[i][0]
                    if number == 0:
                        at = int(random.integers(0, max(1, len(spans) // STRIDE))) * STRIDE
                    shown[i] = spans, spans[at:at + WINDOW]
            order = np.concatenate([random.permutation(len(texts)) for _ in range(-(-STEPS * BATCH // len(texts)))])
            for k in range(0, STEPS * BATCH, BATCH):
                rows = order[k:k + BATCH]
                # A quarter of the words is left out by chance, so that no text is known by its own words.
                some = [[word for word, stay in zip(shown[i][1], random.random(WINDOW) < 0.75) if stay] for i in rows]
                word, string, owner, which, first = features(pack([b" ".join(words) for words in some]))
                if not len(word):
                    continue
                vectors, share = self.embed(word, string, owner)
                grads: dict[str, np.ndarray] = {}
                _, down = self.score(vectors, which, first, first[:-1], np.arange(len(rows)), grads, toxic[rows])
                grads["word"], grads["string"] = np.zeros_like(self.weights["word"]), np.zeros_like(self.weights["string"])
                np.add.at(grads["word"], word, down)
                np.add.at(grads["string"], string, (3 * down * share[:, None])[owner])
                adam.step(grads, share=1 - 0.9 * number / ROUNDS)


def _spans(text: bytes) -> list[bytes]:
    block = pack([text])
    starts, ends, _ = words(block)
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The toxicity of each document, from 0 to 1, learned from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are left out); ``held_out`` is a condition on ``doc_id`` under which a label is
    never read.  About ``sample_docs`` documents of each label are learned from, a fixed random choice.  Returns ``doc_id``,
    ``held_out`` and ``score``.  Scores come from the text alone.  A null or empty text has the score of a
    window without words.  Each row is scored by itself, even where ids repeat.  Without labels of both kinds,
    the scores are those of an untrained network.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    known = labels.filter(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    path = fresh_work_dir(spark, "labels")
    known.write.parquet(path)
    known = spark.read.parquet(path)
    counts = dict(known.groupBy("toxic").count().collect())
    parts = [thin_out(known.filter(F.col("toxic") == label), F.xxhash64("doc_id"), n, sample_docs) for label, n in counts.items()]
    sample = sorted((r["text"].encode(), r["toxic"]) for part in parts for r in docs.join(part, "doc_id").select("text", "toxic").collect())
    network = Toxicity()
    toxic = np.array([label for _, label in sample], np.float32)
    if 0 < toxic.sum() < len(toxic):
        network.train([text for text, _ in sample], toxic)
    shared = spark.sparkContext.broadcast(network)

    def score(batches):
        for batch, block in blocks(batches, max_bytes=4 << 20):
            logit, _ = shared.value.worst(block)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(logit.astype(float)))], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").select("doc_id", held_out.alias("held_out"), "score")
