"""Whitened embeddings against plain numpy. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripmart.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n int, copies int"


def make_vectors() -> list:
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 9).astype(np.float32).tolist()
    odd = [None, [None] + vectors[0][1:], [math.nan] + vectors[0][1:], [-math.inf] + vectors[0][1:]]
    return vectors + [vectors[5]] * 150 + [[0.0] * 40] * 2 + odd


def test_whitened_values_equal_plain_ones(spark, tmp_path):
    rows = [(k, v, 1, 2, 3) for k, v in enumerate(make_vectors())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array([v for _, v, *_ in rows[:-4]], float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    assert len(got) == n * 32 and {r["n"] for r in got} == {n}
    assert {r["vec_id"]: r["deviation"] for r in got} == dict(enumerate(((n * x - total) ** 2).sum(1).tolist()))
    centred = x - total / n
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    z = np.zeros((n, 32))
    for r in got:
        z[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["explained"] == pytest.approx(value[-r["component"]] / value.sum(), rel=1e-9) and r["identity_error"] < 1e-9
    want = (centred @ vector / np.sqrt(value))[:, ::-1][:, :32]
    np.testing.assert_allclose(z * np.sign((z * want).sum(0)), want, atol=1e-7)


def test_equal_vectors_may_count_once(spark):
    rows = [(k, [k % 5, k % 3, 7]) for k in range(15)]
    df = spark.createDataFrame(rows + [(99, [0, 0, 7])] * 50, "vec_id long, x array<long>")
    once = whitening.whiten(df, copies_count=False).collect()
    assert len(once) == 65 and {r["n"] for r in once} == {15}
    z = np.array([r["whitened"][:2] for r in once if r["vec_id"] < 15])
    np.testing.assert_allclose(z.T @ z / 15, np.eye(2), atol=1e-9)
    assert all(r["whitened"][2] is None and r["explained"][2] == 0 for r in once)  # the last entry never varies


def test_each_length_is_fitted_by_itself_and_large_values_stay_exact(spark):
    big = 1 << 30
    df = spark.createDataFrame([(1, [0, big]), (2, [big, 0]), (3, [5]), (4, [7]), (5, []), (6, None), (7, [3, 3])], "vec_id long, x array<long>")
    got = {r["vec_id"]: r for r in whitening.whiten(df).collect()}
    assert set(got) == {1, 2, 3, 4, 7} and got[3]["n"] == 2 and got[1]["n"] == 3
    assert int(got[1]["deviation"]) == (big + 3) ** 2 + (2 * big - 3) ** 2
    assert sorted(got[k]["whitened"][0] for k in (3, 4)) == pytest.approx([-1, 1])


def test_no_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, x array<long>")).collect() == []
