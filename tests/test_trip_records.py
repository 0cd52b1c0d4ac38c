"""Charges, the for-hire tables and identifying columns, against SQL and a search over all sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tripmart.operators import identifying
from tripmart.operators.identifying import distinct_records, smallest_keys
from tripmart.plans import charges, fhv
from tripmart.session import fresh_work_dir


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_charges_are_reconciled(spark, folder, request):
    data_dir, out = request.getfixturevalue(folder), fresh_work_dir(spark, "charges-test")
    summary = charges.reconcile_trip_charges(spark, data_dir, out_dir=out)
    if folder == "small_dir":  # which of several repeated keys the odd fact keeps is not what this tests
        assert_matches_sql(summary, charges.RECONCILE_TRIP_CHARGES_SQL, data_dir)
    off = spark.read.parquet(f"{out}/off_trips")
    assert off.count() == sum(r["off_trips"] for r in summary.collect())
    assert off.where("abs(recorded_fare - implied_fare) <= 0.01").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fhv_mart_equals_sql_also_when_rebuilt(spark, folder, request):
    data_dir, out = request.getfixturevalue(folder), fresh_work_dir(spark, "fhv-test")
    for _ in range(2):
        mart = fhv.fhv_fact_and_mart(spark, data_dir, out)
    assert_matches_sql(mart, fhv.FHV_FACT_AND_MART_SQL, data_dir)
    assert sum(r["trips"] for r in mart.collect()) == spark.read.parquet(f"{out}/fact_fhv_trips").count()


@pytest.mark.parametrize("seed", range(3))
def test_smallest_keys_equal_a_search_over_all_sets(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.choice([None, 1, 2, 3]), draw.choice([0.0, -0.0, 1.5, None]), draw.choice(["a", "A", None]), draw.randrange(9), draw.randrange(6))
            for _ in range(25)]
    records = distinct_records(spark.createDataFrame(rows + rows[:5], "a long, b double, c string, d long, e long"))
    different = {tuple(0.0 if v == 0 else v for v in r) for r in rows}
    assert records.count() == len(different)
    for size in range(1, 6):
        want = [s for s in combinations(range(5), size) if len({tuple(r[i] for i in s) for r in different}) == len(different)]
        if want:
            break
    assert smallest_keys(records) == [tuple("abcde"[i] for i in s) for s in want]


def test_every_column_identifies_a_single_record(spark):
    assert smallest_keys(distinct_records(spark.createDataFrame([(1, None)] * 3, "a long, b string"))) == [("a",), ("b",)]


def test_records_of_equal_hash_are_told_apart(spark):
    records = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert identifying._agreeing(records, ["a", "b"], [F.length(F.lit("x"))]) == {frozenset("ab")}
    assert identifying.agreeing_columns(records, ["a", "b"]) == set()
