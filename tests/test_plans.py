"""Physical-plan checks: map-side joins, group limits around the de-duplication shuffle, no Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.reports import daily_trip_counts, rolling_7day_zone_trips
from tripmart.sources.warehouse import read_fact
from tripmart.plans.models import fact_from_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from tripmart.plans.quality import airport_fee_monthly
    plan = _plan(airport_fee_monthly(spark, small_dir))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,airport_fee:double>" in plan
    staged = _plan(fact_from_raw(spark, small_dir))
    assert "PushedFilters: [IsNotNull(VendorID)]" in staged


def test_broadcast_only_within_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert "broadcast" in small.join(broadcast_if_small(small, 100), "k")._jdf.queryExecution().logical().toString().lower()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(big.join(broadcast_if_small(big, 100), "k"))
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_month_filter_reads_only_its_partitions(spark, small_fact):
    plan = _plan(daily_trip_counts(read_fact(spark, small_fact, "2019-03", "2019-04")))
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    files = {r.f for r in read_fact(spark, small_fact, "2019-03", "2019-03").select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("pickup_month=2019-03-01" in f for f in files)


def test_rolling_days_read_the_fact_once(spark, small_fact):
    assert _plan(rolling_7day_zone_trips(read_fact(spark, small_fact))).count("Scan parquet") == 1


def test_months_are_gathered_before_trips_grow_wide(spark, small_dir):
    plan = fact_from_raw(spark, small_dir, by_month=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 2  # one for each service
    for trips in plan.split("RebalancePartitions")[1:]:
        assert "md5(" not in trips.split("Relation")[0]
