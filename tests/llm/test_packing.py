"""Packed sequences: every id is there once, and little room is left. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import packing, queries

SCHEMA = "doc_id long, text string, length long, size string"  # two columns that clash with those of the job


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def make_rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["river", "stone", "é", "12", "\n", "don't", "紙"]) for _ in range(int(rng.lognormvariate(5, 1.2)))) for _ in range(700)]
    texts += [texts[3]] * 40 + [None, None, "", " ", "<|endoftext|> a", " " * 300_000 + "x", "ab" * 9000, "w " * 2047, "w " * 30_000]
    return [(k if k != 7 else 8, text, None, "x") for k, text in enumerate(texts)]


def test_sequences_hold_every_id_once(spark, tokenizer, tmp_path):
    rows = make_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.packed_sequences(spark, str(tmp_path), tokenizer).collect()
    library = Tokenizer.from_file(tokenizer)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, at, min(2048, len(ids) - at), zlib.crc32(ids[at:at + 2048].tobytes()), len(ids)) for at in range(0, len(ids), 2048)]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 2048
    assert sum(r["length"] for r in got) > 0.97 * 2048 * len(sequences)


def test_plans_are_near_the_least_number_of_sequences():
    rng, demand = np.random.default_rng(1), np.zeros(65, np.int64)
    for _ in range(300):  # patterns that fill a sequence exactly
        edges = np.unique(np.append(rng.integers(1, 64, rng.integers(0, 5)), [0, 64]))
        np.add.at(demand, np.diff(edges), rng.integers(1, 90))
    least = (demand * np.arange(65)).sum() // 64
    plan = packing.choose_patterns(demand, 64)
    assert (sum(counts * n for counts, n in plan) == demand).all() and all((counts * np.arange(65)).sum() <= 64 for counts, _ in plan)
    assert least <= sum(n for _, n in plan) < 1.001 * least + 3


def test_no_documents_need_no_sequences(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []
