"""Spelling variants against a comparison of every two words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tripmart.llm import queries, variants

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n long, word string"  # two columns that clash with those of the job


def make_rows() -> list[tuple]:
    rng = random.Random(7)
    stems = ["".join(rng.choice("abcdeéÀ×") for _ in range(rng.randint(4, 7))) for _ in range(60)]
    words = stems + [s[:k] + rng.choice("aé") + s[k + (k % 2):] for s in stems for k in (1, 2, 3)]
    weights = [rng.choice([1, 3, 9, 30]) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 300))) for _ in range(80)]
    texts += [texts[0]] * 5 + [None, None, "", " ", "7 8 ,", "STRASSE straße Strasse", "aaaaa aaaaaa aaaaaaa " * 3, "é" * 90 + " " + "a" * 5000, "x×y÷z" * 3]
    return [(k if k % 9 else 9, text, 1, "w") for k, text in enumerate(texts)]


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def plain(rows: list[tuple]) -> dict[str, tuple]:
    seen: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOW)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            seen[run] += 1
    n = {w: c for w, c in seen.items() if len(w) >= 5 and c >= 3}
    close = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(near_, key=lambda x: (-n[x], x)) for w, near_ in close.items() if near_}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_a_comparison_of_all_words(spark, tmp_path):
    rows = make_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in queries.spelling_variants(spark, str(tmp_path)).collect()}
    want = plain(rows)
    assert got == want
    assert sum(f is not None for f, *_ in want.values()) > 20 and any(f and f != r for f, r, *_ in want.values())


def test_no_documents_have_no_words(spark):
    assert variants.group_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_are_not_broadcast(spark, tmp_path):
    """A table of words takes little room in files, but many times as much once each word is dealt to all its signatures."""
    spark.createDataFrame([("apple", 5), ("appel", 3), ("apples", 9)], "word string, n long").write.parquet(f"{tmp_path}/words")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        pairs = variants.near_words(spark.read.parquet(f"{tmp_path}/words"))
        assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert [(r.a, r.b) for r in pairs.collect()] == [("apple", "apples")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
