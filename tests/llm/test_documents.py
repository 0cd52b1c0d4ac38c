"""Jobs on documents against plain computations over small tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import fmindex, lines, mixing, neardup, pieces, quality, radix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_texts() -> list[str | None]:
    """Ordinary texts with near and exact copies, shared passages and lines, and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abdeghilnorstuéß") for _ in range(rng.randint(1, 9))) for _ in range(900)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = say(70), "All rights  reserved"
    texts: list[str | None] = [say(rng.randint(1, 300)) for _ in range(60)]
    for text in list(texts[:12]):
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [text, " ".join(parts), text.upper()]
    texts += [f"{say(9)}\n\t{line.upper() if k % 2 else line} \n{passage}\n{say(5)}" for k in range(14)]
    return [*texts, None, None, "", " ", "\n", "\n\n a \n", "x" * 5000, "ab " * 900, "é▁ x", line, say(6000), line + "\n" + line]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(k, text, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, None) for k, text in enumerate(make_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shared_lines_go(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOW)
    seen = Counter(k for row in rows for k in {key(x) for x in (row[1] or "").split("\n")} if k)
    want = {}
    for row in rows:
        all_ = (row[1] or "").split("\n")
        kept = [x for x in all_ if seen[key(x)] < 10]
        want[row[0]] = "\n".join(kept), len(all_), len(all_) - len(kept)
    got = lines.drop_shared_lines(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == want
    first = {r["doc_id"]: r["n_dropped"] for r in lines.drop_shared_lines(docs, keep_first=True).collect()}
    assert sum(want[k][2] > 0 and n == 0 for k, n in first.items()) == 1


def test_one_of_many_equal_texts_reaches_the_encoder(spark):
    rng = random.Random(2)
    say = lambda: "\n".join(" ".join(str(rng.randrange(10 ** 6)) for _ in range(30)) for _ in range(4))
    often, others = say(), [say() for _ in range(5)]
    docs = spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in enumerate([*others, *[often] * 12])], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
    assert sorted(r["text"] for r in docs.collect()) == sorted([often, *others])


@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_repeated_passages_go(docs, rows, kind):
    units = {r[0]: (r[1] or "").encode() if kind == "bytes" else WORD.findall(r[1] or "") for r in rows}
    least: dict = {}
    windows = lambda u: (u[k:k + 50] if kind == "bytes" else tuple(u[k:k + 50]) for k in range(len(u) - 49))
    for k, u in units.items():
        for window in windows(u):
            least.setdefault(window, k)
    want = {}
    for k, u in units.items():
        gone = bytearray(len(u))
        for at, window in enumerate(windows(u)):
            if least[window] < k:
                gone[at:at + 50] = b"\1" * 50
        kept = [x for x, y in zip(u, gone) if not y]
        want[k] = len(u), sum(gone), len(re.findall(b"\1+", gone)), bytes(kept) if kind == "bytes" else " ".join(kept).encode()
    remove = radix.remove_repeated_bytes if kind == "bytes" else fmindex.remove_repeated_words
    got = {r["doc_id"]: (r["n_units"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 1000


def test_ids_and_texts_are_those_of_the_library(docs, rows):
    import numpy as np
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r for r in pieces.encode_and_decode(docs, path).collect()}
    for k, text, *_ in rows:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == ids
        assert got[k]["decoded"] == model.decode(ids)


def test_ids_of_long_texts_without_spaces_are_those_of_the_library(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, draw = sentencepiece.SentencePieceProcessor(model_file=model), random.Random(2)
    say = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    texts = ["a" * 300_000, "ab" * 100_000, "-=" * 999, say("abcdefghijklmnopqrstuvwxyz", 200_000), say("日本語中文字", 50_000), say("etaoin", 20_000)]
    texts += [say(letters, draw.randint(1, 40)) for letters in ("ab", "aab", "lr", "<>/=", "0123", "thequick") for _ in range(150)]
    got = pieces.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for row in got:
        want = [library.bos_id(), *library.encode(texts[row["doc_id"]]), library.eos_id()]
        assert memoryview(row["ids"]).cast("I").tolist() == want
    assert len(got) == len(texts)


def test_mix_comes_near_its_targets(docs):
    take = lambda: sorted((r["row"]["doc_id"], r["source"] or "~", r["size"], r["target"], r["taken"]) for r in mixing.mixed_words(docs, ["doc_id"]).collect())
    got = take()
    assert got == take()
    assert all(taken <= 3 * size for *_, size, _, taken in got)
    taken, size, target = Counter(), Counter(), {}
    for _, source, n, aim, words in got:
        taken[source] += words
        size[source] += n
        target[source] = aim
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for place, source in enumerate(sorted(size)):
        assert taken[source] == pytest.approx(target[source], rel=0.02)
        assert target[source] <= 3 * size[source] + 1e-6


def test_small_sources_in_a_large_mix_get_their_targets(spark):
    text = F.when(F.col("id") < 60, F.repeat(F.lit("large "), 200000)).otherwise(F.repeat(F.lit("small "), 10))
    docs = spark.range(80).select(F.col("id").alias("doc_id"), text.alias("text"), F.greatest("id", F.lit(59)).cast("string").alias("source"))
    got = mixing.mixed_words(docs, ["doc_id"]).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 21
    assert all(abs(r["taken"] - r["target"]) <= 0.5 for r in got)


def test_stretches_of_the_mix_have_each_source_s_share(spark):
    docs = spark.range(300).select(F.struct("id").alias("row"), (F.col("id") % 7 % 3).cast("string").alias("source"),
                                   (F.col("id") * 37 % 900).alias("size"), F.xxhash64("id").alias("shuffled"))
    rows = mixing.schedule_mix(docs).collect()
    for source in "012":
        mine = [r for r in rows if r["source"] == source]
        for end in (0.1, 0.35, 0.8, 1.0):
            taken = sum(p["taken"] for r in mine for p in r["pieces"] if p["at"] < end)
            assert abs(taken - end * mine[0]["target"]) <= mixing.BLOCK
    assert all(0 <= p["start"] < p["start"] + p["taken"] <= r["size"] for r in rows for p in r["pieces"])


def test_counts_of_the_quality_rules(docs, rows):
    def count(text):
        words, seen, dup = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        window = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(window)
        repeated = {k + j for k, w in enumerate(window) if often[w] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)

    got = quality.judge_quality(docs, ["doc_id"]).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["row"]["doc_id"]: tuple(r[n] for n in names) for r in got} == {r[0]: count(r[1] or "") for r in rows}
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in got)


def test_texts_full_of_symbols_are_rejected(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    text = lambda mark: " ".join(rng.choice(words) + mark for _ in range(rng.randint(80, 400)))
    made = [(k, text("###" if k % 8 == 0 else ""), "en", f"s{k % 2}", 0) for k in range(160)]
    got = quality.judge_quality(spark.createDataFrame(made, SCHEMA), ["doc_id"]).collect()
    assert {r["row"]["doc_id"] for r in got if not r["kept"]} == {k for k, *_ in made if k % 8 == 0}


@pytest.mark.parametrize("most", [8192, 8])
def test_near_copies_are_linked(docs, rows, monkeypatch, most):
    monkeypatch.setattr(neardup, "MOST", most)  # the small one splits groups into blocks
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOW))
        sets[k] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.link_documents(docs, 4, 85).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}


def test_one_document_of_each_group_stays(docs, rows):
    twice = docs.union(docs)
    found = {r["doc_id"]: r["component_id"] for r in neardup.link_documents(docs).collect()}
    stay = Counter(r["doc_id"] for r in neardup.keep_one_of_each(twice).collect())
    bare = {r[0] for r in rows if not WORD.search(r[1] or "")}
    assert stay == Counter({k: 1 + (k in bare) for k, c in found.items() if k == c or k in bare})


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for found in (lines.drop_shared_lines(none), radix.remove_repeated_bytes(none), fmindex.remove_repeated_words(none), pieces.encode_and_decode(none, path),
                  mixing.mixed_words(none, ["doc_id"]), quality.judge_quality(none, ["doc_id"]), neardup.link_documents(none)):
        assert found.collect() == []
