"""Lake landing, backfill, consolidation, partitioned loads, seed and the full refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tripmart.plans import lake as jobs
from tripmart.plans import sqltext
from tripmart.plans.refresh import warehouse_full_refresh, warehouse_refresh_preview
from tripmart.schemas import YELLOW
from tripmart.sources import lake

CASES = [
    (jobs.ingest_trip_month, jobs.INGEST_TRIP_MONTH_SQL),
    (jobs.backfill_trip_months, jobs.BACKFILL_TRIP_MONTHS_SQL),
    (jobs.consolidate_service_files, jobs.CONSOLIDATE_SERVICE_FILES_SQL),
    (jobs.load_yellow_partitioned, jobs.LOAD_YELLOW_PARTITIONED_SQL),
    (jobs.load_green_partitioned, jobs.LOAD_GREEN_PARTITIONED_SQL),
    (jobs.load_fhv_partitioned, jobs.LOAD_FHV_PARTITIONED_SQL),
    (jobs.seed_zone_lookup, jobs.SEED_ZONE_LOOKUP_SQL),
    (warehouse_refresh_preview, sqltext.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_month_range():
    months = lake.month_range("2019-01", "2020-12")
    assert len(months) == 24 and months[0] == "2019-01" and months[-1] == "2020-12"


def test_rerun_replaces_only_that_month(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="lake-")
    raw = spark.read.parquet(f"{small_dir}/yellow_tripdata.parquet")
    lake.land_months(raw, YELLOW, ["2019-01", "2019-02"], folder)
    before = {r.source_month: r["count"] for r in lake.read_landed(spark, folder, YELLOW)
              .groupBy("source_month").count().collect()}
    lake.land_months(raw, YELLOW, ["2019-01"], folder)
    after = {r.source_month: r["count"] for r in lake.read_landed(spark, folder, YELLOW)
             .groupBy("source_month").count().collect()}
    assert before == after and set(after) == {"2019-01", "2019-02"}


def test_backfill_restart_gives_clean_result(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="backfill-")
    # A first run that stopped after a few months, then a full run.
    jobs.backfill(spark, small_dir, folder, "2019-01", "2019-04")
    jobs.backfill(spark, small_dir, folder)
    clean = tempfile.mkdtemp(prefix="backfill-clean-")
    jobs.backfill(spark, small_dir, clean)
    for svc in ("yellow_tripdata", "green_tripdata", "fhv_tripdata"):
        a = spark.read.parquet(f"{folder}/{svc}")
        b = spark.read.parquet(f"{clean}/{svc}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stray_row_keeps_file_month(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stray-")
    raw = spark.read.parquet(f"{small_dir}/yellow_tripdata.parquet")
    stored = jobs.ingest_months(spark, small_dir, YELLOW, ["2019-02"], folder)
    early = stored.where(F.col("tpep_pickup_datetime") < F.lit("2019-02-01").cast("timestamp_ntz")).count()
    expected = raw.where((F.col("source_file") == "yellow_tripdata_2019-02.parquet")
                         & (F.col("tpep_pickup_datetime") < F.lit("2019-02-01").cast("timestamp_ntz"))).count()
    assert early == expected


def test_partitioned_load_drops_stale_days(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="load-")
    jobs.load_yellow_partitioned(spark, small_dir, folder)
    full_days = spark.read.parquet(folder).select("pickup_date").distinct().count()
    fewer = spark.read.parquet(f"{small_dir}/yellow_tripdata.parquet").where(
        F.col("source_file") == "yellow_tripdata_2019-01.parquet")
    from tripmart.sources.tables import conform
    from tripmart.sources.warehouse import partitioned_load
    partitioned_load(conform(fewer, YELLOW.schema), YELLOW.pickup, folder)
    stored = spark.read.parquet(folder)
    assert stored.select("pickup_date").distinct().count() < full_days
    assert stored.count() == fewer.count()


def test_null_pickup_reads_back(spark):
    folder = tempfile.mkdtemp(prefix="nullday-")
    from tripmart.sources.warehouse import partitioned_load
    # Made-up trips for the test: one without a pickup time.
    df = spark.createDataFrame([(1, None), (2, "2019-01-01 10:00:00")], "VendorID long, t string").select(
        "VendorID", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    stored = partitioned_load(df, "tpep_pickup_datetime", folder)
    assert stored.where(F.col("pickup_date").isNull()).count() == 1


def test_refresh_rerun_is_idempotent(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wh-")
    first = warehouse_full_refresh(spark, small_dir, folder, fail_on_error=False).collect()
    second = warehouse_full_refresh(spark, small_dir, folder, fail_on_error=False).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    for table in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "dim_zones", "fact_trips",
                  "dm_monthly_zone_revenue", "check_report"):
        assert os.path.isdir(f"{folder}/{table}")
