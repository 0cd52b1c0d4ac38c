"""From files to the mart, dashboards, travel times and fleet peaks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tripmart.plans import models, refresh, travel
from tripmart.schemas import FHV, GREEN, YELLOW
from tripmart.session import fresh_work_dir
from tripmart.sources.tables import conform, read_trips


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def made_up_trips(spark, service, rows):
    """Made-up trips for the test, in the service's layout; what a row doesn't name is NULL."""
    names = ["VendorID", service.pickup, service.dropoff, "PULocationID", "DOLocationID", "trip_distance", "total_amount"]
    kinds = ["long", "timestamp_ntz", "timestamp_ntz", "long", "long", "double", "double"]
    return conform(spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))), service.schema)


def test_mart_by_hand(spark):
    folder = fresh_work_dir(spark, "by-hand")
    yellow = [
        (1, at("2019-01-05 10:00"), at("2019-01-05 10:20"), 1, 2, 2.0, 10.10),
        (1, at("2019-01-05 10:00"), at("2019-01-05 10:20"), 2, 2, 9.0, 99.0),   # same vendor and pickup: the smaller zone stays
        (2, at("2019-01-31 23:59"), at("2019-02-01 00:10"), 1, 1, 3.0, 5.05),
        (None, at("2019-01-06 10:00"), at("2019-01-06 10:20"), 1, 2, 2.0, 7.0),  # no vendor
        (1, at("2019-01-07 10:00"), at("2019-01-07 10:20"), 1, 264, 2.0, 7.0),   # dropoff in an unknown zone
    ]
    green = [(1, at("2019-01-05 10:00"), at("2019-01-05 10:20"), 1, 2, 1.0, -4.0)]
    made_up_trips(spark, YELLOW, yellow).write.parquet(f"{folder}/yellow_tripdata.parquet")
    made_up_trips(spark, GREEN, green).write.parquet(f"{folder}/green_tripdata.parquet")
    zones = [(1, "Queens", "Astoria", "Boro Zone"), (2, "Bronx", "Belmont", "Boro Zone"), (264, "Unknown", "NA", "N/A")]
    spark.createDataFrame(zones, "LocationID long, Borough string, Zone string, service_zone string").write.parquet(
        f"{folder}/taxi_zone_lookup.parquet")
    got = {(r.service_type, r.revenue_zone, str(r.revenue_month)[:10], r.total_monthly_trips, r.revenue_monthly_total_amount)
           for r in models.monthly_zone_revenue(spark, folder).collect()}
    assert got == {("Yellow", "Astoria", "2019-01-01", 2, Decimal("15.15")), ("Green", "Astoria", "2019-01-01", 1, Decimal("-4"))}


def test_test_run_limits_fact(spark, small_dir):
    assert 0 < models.build_fact_trips(spark, small_dir, test_rows=5).count() <= 10


def test_files_to_warehouse(spark, small_dir):
    root, out = fresh_work_dir(spark, "files"), fresh_work_dir(spark, "first-load")
    total = 0
    for service in (YELLOW, GREEN, FHV):
        for month in ("2019-01", "2019-02"):
            name = f"{service.name}_tripdata_{month}.parquet"
            rows = read_trips(spark, small_dir, service).where(F.col("source_file") == name).drop("source_file")
            total += rows.count()
            if month == "2019-02":
                rows = rows.withColumn("PULocationID", F.col("PULocationID").cast("double")).toDF(*(c.lower() for c in rows.columns))
            rows.write.parquet(f"{root}/{service.table}/2019/{name}")
    zones = spark.read.parquet(f"{small_dir}/taxi_zone_lookup.parquet")
    zones.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{root}/taxi_zone_lookup.csv")
    first = refresh.files_to_warehouse(spark, root, out).collect()
    assert sum(r.loaded_rows for r in first) == total
    taxi = [r for r in first if r.service != "fhv"]
    assert all(r.mart_trips == r.fact_trips <= r.staged_trips for r in taxi) and sum(r.fact_trips for r in taxi) > 0
    assert sorted(map(str, refresh.files_to_warehouse(spark, root, out).collect())) == sorted(map(str, first))


def test_dashboards_add_up(spark, small_dir):
    rows = {r.report: r for r in refresh.dashboard_refresh(spark, small_dir).collect()}
    assert len(rows) == 8
    for name in ("daily_trip_counts", "payment_mix_monthly", "borough_flow_matrix", "monthly_zone_revenue", "borough_monthly_revenue_rollup"):
        assert rows[name].trips == rows[name].fact_trips > 0
    assert rows["zone_revenue_yoy"].trips is None


@pytest.mark.parametrize("name", ["zone_travel_times", "fleet_peak_daily"])
def test_travel_matches_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(getattr(travel, name)(spark, folder), getattr(travel, name.upper() + "_SQL"), folder)


def test_peak_goes_on_past_midnight(spark):
    from tripmart.operators.travel import daily_peaks, timed_trips
    rows = [(1, at("2019-01-01 23:50"), at("2019-01-02 00:10"), 1, 1, 1.0, 1.0), (1, at("2019-01-02 00:05"), at("2019-01-02 00:20"), 1, 1, 1.0, 1.0),
            (1, at("2019-01-02 00:10"), at("2019-01-02 00:30"), 1, 1, 1.0, 1.0), (2, at("2019-01-01 12:00"), at("2019-01-02 00:00"), 1, 1, 1.0, 1.0)]
    got = sorted((str(r.pickup_date), r.trips, r.peak_trips, r.peak_time) for r in daily_peaks(timed_trips(made_up_trips(spark, YELLOW, rows), YELLOW)).collect())
    assert got == [("2019-01-01", 2, 2, at("2019-01-01 23:50")), ("2019-01-02", 2, 2, at("2019-01-02 00:05"))]
