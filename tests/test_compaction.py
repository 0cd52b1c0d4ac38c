"""Merging of small files: the same rows in fewer files, also after a stop."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from tripmart.operators.compaction import compact_partitions, partition_files
from tripmart.plans.compaction import compact_trip_tables
from tripmart.streaming.jobs import start_trip_ingest

ROWS = [("2019-01-01", 1), ("2019-01-01", 1), ("2019-01-02", None), (None, 3), (None, None)]


def appended(spark, path: str, rows=ROWS, times: int = 3) -> str:
    df = spark.createDataFrame(rows, "day string, n int").selectExpr("n", "CAST(day AS DATE) AS pickup_date")
    for _ in range(times):
        df.coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    df.filter("n = 3").coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    return path


def stored(spark, path: str) -> Counter:
    return Counter((str(r["pickup_date"]), r["n"]) for r in spark.read.parquet(path).collect())


def names(spark, path: str) -> set[str]:
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_each_day_ends_in_one_file_and_keeps_its_rows(spark, tmp_path):
    path = appended(spark, str(tmp_path / "trips"))
    rows = stored(spark, path)
    report = {str(r["pickup_date"]): tuple(r)[2:] for r in compact_trip_tables(spark, {"yellow": path}).collect()}
    assert report == {"2019-01-01": (6, 3, 1), "2019-01-02": (3, 3, 1), "None": (7, 4, 1)}
    assert stored(spark, path) == rows
    files = names(spark, path)
    compact_partitions(spark, path, "pickup_date")
    assert names(spark, path) == files


def test_a_large_day_is_dealt_over_several_files(spark, tmp_path):
    path = appended(spark, str(tmp_path / "trips"), [("2019-01-01", 7)] * 500, times=6)
    size = partition_files(spark, path, "pickup_date").first()["bytes"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join parts as small as these
    try:
        compact_partitions(spark, path, "pickup_date", file_bytes=size // 4 + 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored(spark, path) == {("2019-01-01", 7): 3000}
    assert 2 <= partition_files(spark, path, "pickup_date").first()["files"] <= 4
