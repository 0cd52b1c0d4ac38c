"""Scores of texts by a gated recurrent language model over words.

Words are counted over all training documents.  The most frequent ones are symbols of the model, in classes
of like frequency; all other words are in classes by their last two bytes.  The model gives a class, then a
frequent word within it; a rare word's share of its class follows from the counts.  The weights start from a
fit to a sample and are then trained on all training documents: tasks go on from the same weights, each with its
own documents, and the average of what they reach is where the next round starts.
"""

from __future__ import annotations

import heapq
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import thin_out
from tripmart.llm.recurrent import Adam, backward, forward, normal, step
from tripmart.llm.textblocks import LOWER, Block, blocks, hashes, pack, words
from tripmart.session import fresh_work_dir

TOP = 1 << 17  # words whose counts every worker holds; the counts of the others are joined
FREQUENT, CLASS = 2048, 32
ENDINGS = 32
SIZE = 32
START = FREQUENT + ENDINGS
SAMPLE_DOCS = 3000  # training documents, or about as many, that the weights start from
LANES, STRETCH = 128, 20
STRETCHES, PASSES = 600, 10  # a small sample is gone through again until one of these is reached
ROUNDS, RATE = 4, 0.004  # each training document is in one round
WIDE, LONG = 1024, 200  # lanes at most, and tokens of a lane at least, when all documents are trained on
SLICES = 16


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each token, and where each text's begin; the end of a text is an empty word."""
    data = LOWER[block.data]
    starts, ends, first = words(block)
    first = first + np.arange(len(first))
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    at = np.zeros((2, first[-1]), np.int64)
    at[0, inner], at[1, inner] = starts, ends
    last = np.where(inner, data[at[1] - 1], 0).astype(np.int64)
    before = np.where(at[1] - at[0] > 1, data[at[1] - 2], 0).astype(np.int64)
    return hashes(data, *at), (last * 31 + before * 17) % ENDINGS, first


def _count(batches):
    for _, block in blocks(batches):
        word, ending, _ = tokens(block)
        word, one, count = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[one].astype(np.int32)), pa.array(count)], ["word", "ending", "n"])


class Language:
    """Counts of the frequent words, totals of the endings, and the weights of the network."""

    def __init__(self, word: np.ndarray, ending: np.ndarray, count: np.ndarray, total: int, distinct: int, rest: np.ndarray):
        """``word`` in order of frequency; ``rest``: words and their occurrences outside FREQUENT, by ending."""
        order = np.argsort(word)
        symbol = np.where(np.arange(len(word)) < FREQUENT, np.arange(len(word)), FREQUENT + ending)
        self.word, self.count, self.symbol = word[order], count[order], symbol[order]
        self.total, self.distinct, self.room = total, distinct, rest.sum(0) + 1.0
        often = np.zeros(FREQUENT)
        often[:min(len(count), FREQUENT)] = count[:FREQUENT]
        random = np.random.default_rng(1)
        groups = np.append(often.reshape(-1, CLASS).sum(1), rest[1]) + 0.1
        self.weights = {
            "input": normal(random, START + 1, 3 * SIZE, scale=0.3), "inner": normal(random, SIZE, 3 * SIZE, scale=SIZE ** -0.5),
            "group": normal(random, SIZE, len(groups), scale=0.05), "group_bias": np.log(groups / groups.sum()).astype(np.float32),
            "choice": normal(random, FREQUENT // CLASS, SIZE, CLASS, scale=0.05),
            "choice_bias": np.log(often + 0.1).astype(np.float32).reshape(-1, CLASS)}
        self._measure()

    def look_up(self, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each token; the count is -1 for words outside TOP."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        known = self.word[at] == word
        return np.where(known, self.symbol[at], FREQUENT + ending), np.where(known, self.count[at], -1)

    def predict(self, states: np.ndarray, symbol: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each symbol after its state; with ``grads``, gradients of its mean too."""
        w = self.weights
        group = np.where(symbol < FREQUENT, symbol // CLASS, symbol - FREQUENT + FREQUENT // CLASS)
        out, errors = np.empty(len(symbol), np.float32), np.zeros_like(states) if grads is not None else None

        def softmax(x, matrix, bias, target):
            scores = x @ matrix + bias
            if grads is not None or self.steep:
                scores -= scores.max(1, keepdims=True)
            own = scores[np.arange(len(x)), target]
            np.exp(scores, out=scores)
            total = scores.sum(1)
            if grads is not None:
                scores /= -total[:, None] * len(symbol)
                scores[np.arange(len(x)), target] += 1 / len(symbol)
            return own - np.log(total), scores

        out[:], slope = softmax(states, w["group"], w["group_bias"], group)
        if grads is not None:
            grads["group"], grads["group_bias"], errors[:] = -states.T @ slope, -slope.sum(0), -slope @ w["group"].T
            grads["choice"], grads["choice_bias"] = np.zeros_like(w["choice"]), np.zeros_like(w["choice_bias"])
        order = np.argsort(group, kind="stable")
        edge = np.searchsorted(group[order], np.arange(FREQUENT // CLASS + 1))
        for g, (a, b) in enumerate(zip(edge, edge[1:])):
            if b > a:
                rows = order[a:b]
                more, slope = softmax(states[rows], w["choice"][g], w["choice_bias"][g], symbol[rows] % CLASS)
                out[rows] += more
                if grads is not None:
                    grads["choice"][g], grads["choice_bias"][g] = -states[rows].T @ slope, -slope.sum(0)
                    errors[rows] -= slope @ w["choice"][g].T
        return out, errors

    def train(self, symbol: np.ndarray, first: np.ndarray, adam: Adam | None = None) -> None:
        """Truncated backpropagation: states go on from stretch to stretch, gradients don't.

        With ``adam``, the tokens are gone through once, by its steps.
        """
        fresh = np.zeros(len(symbol), bool)
        fresh[first[:-1]] = True
        before = np.where(fresh, START, np.roll(symbol, 1))
        lanes = min(WIDE if adam else LANES, max(1, len(symbol) // (LONG if adam else 1)))
        steps = -(-len(symbol) // lanes)
        # The last lane is filled up from the first tokens, so none is left out.
        before, symbol, fresh = (np.resize(x, steps * lanes).reshape(lanes, steps).T for x in (before, symbol, fresh))
        state = np.zeros((lanes, SIZE), np.float32)
        starts = list(range(0, steps, STRETCH))
        once = adam is not None
        if not once:
            adam = Adam(self.weights, 0.01)
            starts *= min(PASSES, -(-STRETCHES // len(starts)))
        for number, t in enumerate(starts):
            part = slice(t, t + STRETCH)
            state = state if t else np.zeros_like(state)
            states, kept = forward(self.weights["input"], state, self.weights["inner"], before[part], fresh[part])
            grads: dict[str, np.ndarray] = {}
            _, errors = self.predict(states.reshape(-1, SIZE), symbol[part].ravel(), grads)
            gates, grads["inner"] = backward(errors.reshape(states.shape), kept, self.weights["inner"], fresh[part])
            at, which = np.unique(before[part], return_inverse=True)
            grads["input"] = np.zeros_like(self.weights["input"])
            for k, column in enumerate(gates.reshape(-1, 3 * SIZE).T):
                grads["input"][at, k] = np.bincount(which.ravel(), column)
            adam.step(grads, share=1 if once else 1 - 0.9 * number / len(starts))
            state = states[-1]
        self._measure()

    def _measure(self) -> None:
        """Whether a score could overflow the exponential function; states lie between -1 and 1."""
        w = self.weights
        most = max(float((np.abs(w[k]).sum(-2) + np.abs(w[f"{k}_bias"])).max()) for k in ("group", "choice"))
        self.steep = most > 80

    def score(self, symbol: np.ndarray, first: np.ndarray, lanes: int = 1024, stretch: int = 32) -> np.ndarray:
        """Natural log probability of each token's symbol, with the state carried through each whole text."""
        size = np.diff(first)
        heap = [(0, lane) for lane in range(min(lanes, len(size)))]
        place = [[] for _ in heap]
        for text in np.argsort(-size, kind="stable").tolist():  # the longest first, always to the shortest lane
            length, lane = heap[0]
            place[lane].append(text)
            heapq.heapreplace(heap, (length + int(size[text]), lane))
        place.sort(key=lambda texts: -int(size[texts].sum()))
        order = np.concatenate(place).astype(np.int64)
        at = np.concatenate([np.arange(first[t], first[t + 1]) for t in order])
        length = np.array([int(size[texts].sum()) for texts in place])
        begin = np.cumsum(length) - length
        fresh = np.zeros(len(symbol), bool)
        fresh[first[:-1]] = True
        before = np.where(fresh, START, np.roll(symbol, 1))[at]
        fresh = fresh[at]
        out = np.empty(len(symbol), np.float32)
        state = np.zeros((len(place), SIZE), np.float32)
        table, inner = self.weights["input"], self.weights["inner"]
        alive = np.searchsorted(-length, -np.arange(length[0])).tolist()
        for start in range(0, int(length[0]), stretch):
            states, rows = [], []
            for t in range(start, min(start + stretch, int(length[0]))):
                here = begin[:alive[t]] + t
                state = step(table[before[here]], state[:alive[t]] * ~fresh[here][:, None], inner)[0]
                states.append(state)
                rows.append(at[here])
            rows = np.concatenate(rows)
            out[rows] = self.predict(np.concatenate(states), symbol[rows])[0]
        return out


def _average(batches):
    """The mean of each slice of the tasks' weights, by their tokens."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for part, seen, packed in zip(*(column.to_pylist() for column in batch.columns)):
            count, total = sums.get(part, (0, 0.0))
            sums[part] = count + seen, total + seen * np.frombuffer(packed, np.float32).astype(float)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([(x / n).astype(np.float32).tobytes() for n, x in sums.values()], pa.binary())],
                                         ["slice", "weights"])


def train_on_all(model: Language, training: DataFrame) -> None:
    """Trains the model on all texts of ``training``, in tasks whose weights are averaged after each round."""
    spark = training.sparkSession
    for number in range(ROUNDS):
        shared, rate = spark.sparkContext.broadcast(model), RATE * (1 - number / ROUNDS)

        def learn(batches):
            own = copy(shared.value)  # a worker's other tasks start from the same weights
            own.weights = {name: w.copy() for name, w in own.weights.items()}
            adam, seen = Adam(own.weights, rate), 0
            for _, block in blocks(batches):
                word, ending, first = tokens(block)
                own.train(own.look_up(word, ending)[0], first, adam)
                seen += len(word)
            if seen:
                parts = np.array_split(np.concatenate([w.ravel() for w in own.weights.values()]), SLICES)
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([seen] * SLICES), pa.array([x.tobytes() for x in parts], pa.binary())],
                                                 ["slice", "tokens", "weights"])

        turn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(ROUNDS)) == number
        found = (training.filter(turn).select("text").mapInArrow(learn, "slice int, tokens long, weights binary")
                 .repartition(SLICES, "slice").mapInArrow(_average, "slice int, weights binary").collect())
        if found:
            flat, at = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(found)), np.float32), 0
            for name, w in model.weights.items():
                model.weights[name] = flat[at:at + w.size].reshape(w.shape).copy()
                at += w.size
    model._measure()


def score_documents(docs: DataFrame, held_out, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Log10 probabilities of whole texts, under a model learned from the other documents.

    ``held_out`` is a condition on ``doc_id``; where it is true, nothing is learned from a document.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (by word counts alone) and ``score`` (by the network).  A-Z count as lower case.  A null text is empty: one
    end.  Each row is scored by itself, even where ids repeat.  If nothing is left to learn from, all words are
    unseen.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.filter(~F.col("held_out")).select("doc_id", "text")
    path = fresh_work_dir(spark, "word-counts")
    (training.select("text").mapInArrow(_count, "word long, ending int, n long").groupBy("word")
     .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(path))
    counts = spark.read.parquet(path)
    # The frequent words are those above the lowest step of frequency that no more than TOP words reach.
    step = F.floor(16 * F.log2("n")).cast("int")
    steps = sorted(((r[0], r[1]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    reached = np.cumsum([n for _, n in steps])
    lowest = min((s for (s, _), n in zip(steps, reached) if n <= TOP), default=1 << 20)
    top = counts.filter(step >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rest = np.zeros((2, ENDINGS))
    for ending, n, own in counts.groupBy("ending").agg(F.count("*"), F.sum("n")).collect():
        rest[:, ending] = n, own
    np.subtract.at(rest[0], top["ending"][:FREQUENT], 1)
    np.subtract.at(rest[1], top["ending"][:FREQUENT], top["n"][:FREQUENT])
    if not len(top):
        top.loc[0] = 0, 0, 0
    model = Language(top["word"].to_numpy(np.int64).view(np.uint64), top["ending"].to_numpy(np.int64), top["n"].to_numpy(np.int64), total, distinct, rest)
    sample = thin_out(training, F.xxhash64("doc_id", "text"), training.count(), sample_docs).select("text").collect()
    if sample:
        word, ending, first = tokens(pack(sorted(r["text"].encode() for r in sample)))
        model.train(model.look_up(word, ending)[0], first)
        train_on_all(model, training)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch, block in blocks(batches):
            word, ending, first = tokens(block)
            symbol, count = model.look_up(word, ending)
            value = model.score(symbol, first).astype(float) / np.log(10)
            known = count >= 0
            tail = known & (symbol >= FREQUENT)
            value[tail] += np.log10((count[tail] + 1) / model.room[symbol[tail] - FREQUENT])
            value[~known] -= np.log10(model.room[ending[~known]])
            base = np.where(known, np.log10(np.maximum(count, 0) + 1), 0) - np.log10(model.total + model.distinct + 1)
            total = lambda x: np.add.reduceat(x, first[:-1])
            offsets = np.append(0, np.cumsum(~known))[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)), pa.array(total((count > 0).astype(np.int64))),
                 pa.array(total(base)), pa.array(total(value)), pa.ListArray.from_arrays(offsets, pa.array(word[~known].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    path = fresh_work_dir(spark, "scores")
    (docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy(F.col("row").alias("of")).agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    scored = scored.drop("rare").join(rare, F.col("row") == F.col("of"), "left")
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
