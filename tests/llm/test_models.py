"""Trained models and embeddings on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import language, pivots, queries, toxicity


@pytest.mark.parametrize("most", [4096, 64])
def test_close_embeddings_are_linked(spark, monkeypatch, most):
    monkeypatch.setattr(pivots, "MOST", most)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 32))
    vectors = np.concatenate([centres + rng.standard_normal(centres.shape) * 0.25 for _ in range(10)])
    vectors[5] = vectors[25]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf"), *[1.0] * 31], [1.0], []]
    made = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(len(vectors) + k, v) for k, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in pivots.link_embeddings(spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    links = close.sum(1) - 1
    found = np.array([got[k]["n_links"] for k in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(close[k].sum() > 1 or got[k]["kept"] for k in range(len(vectors)))
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(len(vectors), len(made)))


def test_each_vector_length_has_links_of_its_own(spark, tmp_path):
    rng = np.random.default_rng(4)
    made = []
    for size in (24, 8, 24, 3):
        centres = np.eye(size) if size == 3 else rng.standard_normal((30, size)) * 3
        made += [(100 + len(made) + k, v.tolist(), 1) for k, v in enumerate(np.concatenate([centres, centres * 2 + 1e-3, centres]))]
    spark.createDataFrame(made, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v, _ in made}
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    group = {i: i for i in unit}
    while any(group[j] < group[i] for i in unit for j in links[i]):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in unit}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in queries.near_embeddings(spark, str(tmp_path)).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in unit}


def test_no_embeddings_have_no_links(spark):
    assert pivots.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def made_texts(count: int, bad: list[str] | None = None) -> list[str]:
    """Sentences in one of two invented languages; with ``bad`` words in every fourth text."""
    rng = random.Random(9)
    tongues = [["".join(rng.choice(s) for _ in range(rng.randint(2, 7))) for _ in range(400)] for s in ("aeiklmn", "oubdgrt")]
    texts = []
    for k in range(count):
        words = [rng.choice(tongues[k % 2]) for _ in range(rng.randint(20, 120))]
        if bad and k % 4 == 0:
            for at in range(0, len(words), 15):
                words[at] = rng.choice(bad)
        texts.append(" ".join(words))
    return texts


def test_language_model_beats_word_counts(spark):
    texts = [*made_texts(600), None, "", "unseen words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {k: [*(t or "").split(), ""] for k, t in enumerate(texts)}
    counts: dict[str, int] = {}
    for k, words in tokens.items():
        for word in words if k % 5 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for k, words in tokens.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[k]["base_score"] == pytest.approx(base)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
    held_out = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.97 * sum(r["base_score"] for r in held_out)


def test_language_model_learns_from_documents_outside_its_first_sample(spark):
    docs = spark.createDataFrame(list(enumerate(made_texts(3000))), "doc_id long, text string").repartition(4)
    scored = language.score_documents(docs, F.col("doc_id") % 5 == 0, sample_docs=20).filter("held_out")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.96 * base


def test_toxic_texts_are_found(spark):
    texts = made_texts(800, bad=["zorgface", "quimbler", "vexnut"])  # made-up insults
    docs = spark.createDataFrame([*enumerate(texts), (800, None), (801, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 == 1).collect()}
    held_out = [(r["score"] >= 0.7) == (k % 4 == 0) for k, r in got.items() if r["held_out"] and k < 800]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert got[800]["score"] == got[801]["score"] < 0.7
