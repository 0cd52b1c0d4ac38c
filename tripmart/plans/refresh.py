"""Whole-warehouse runs: the daily refresh, the first load from files, and the dashboards' tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start
from tripmart.operators import reports as r
from tripmart.operators.checks import check_report, enforce, staging_checks
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import monthly_zone_revenue
from tripmart.operators.staging import stage_trips, unique_trips
from tripmart.operators.zones import dim_zones
from tripmart.plans.models import STAGING_VIEWS, build_fact_trips
from tripmart.plans.sqltext import with_fact
from tripmart.schemas import FHV, GREEN, SERVICES, YELLOW
from tripmart.session import fresh_work_dir
from tripmart.sources import lake
from tripmart.sources.seed import csv_to_parquet
from tripmart.sources.tables import conform, read_trips, read_zones
from tripmart.sources.warehouse import partitioned_load, publish_fact, publish_table, publish_view, read_fact


def build_warehouse(trips: Mapping[str, DataFrame], zones: DataFrame, warehouse_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Rebuild every table from raw trips by service name, in dependency order, and return the mart.

    1. Replace the day-partitioned yellow, green and FHV tables.
    2. Rebuild the zone dimension.
    3. Stage green and yellow from the partitioned tables (published as views).
    4. Rebuild the fact from staging and the dimension, then the mart from the stored fact.
    5. Run the ten checks on staging and write the report (alongside step 4).

    Each table is overwritten in full, so rerunning, or restarting after a
    stop at any step, leaves the same tables as one clean run.  The run
    raises after all tables are written when an error-level check failed,
    unless ``fail_on_error`` is off.
    """
    wh = warehouse_dir.rstrip("/")
    # The three loads and the dimension are independent jobs: submit them together so
    # the scheduler can run their tasks side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        loads = {name: pool.submit(partitioned_load, conform(rows, SERVICES[name].schema), SERVICES[name].pickup,
                                   f"{wh}/{SERVICES[name].table}") for name, rows in trips.items()}
        dim_job = pool.submit(publish_table, dim_zones(zones), f"{wh}/dim_zones")
        loaded = {name: job.result() for name, job in loads.items()}
        dim = dim_job.result()
    staged = {s.name: publish_view(stage_trips(loaded[s.name], s), STAGING_VIEWS[s.name]) for s in (GREEN, YELLOW)}
    # Five checks and the fact read each model: keep its trips cached (spilling to disk) meanwhile, while they are narrow.
    unique = [unique_trips(loaded[s.name], s).persist(StorageLevel.MEMORY_AND_DISK) for s in (GREEN, YELLOW)]
    models = {STAGING_VIEWS[name]: df for name, df in staged.items()}
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            report_job = pool.submit(publish_table, check_report(staging_checks(), models, zones).coalesce(1),
                                     f"{wh}/check_report")
            fact = fact_trips(*(stage_trips(loaded[s.name], s, by_month=True) for s in (GREEN, YELLOW)), dim)
            fact = publish_fact(fact, f"{wh}/fact_trips", gathered=True)
            mart = publish_table(monthly_zone_revenue(fact), f"{wh}/dm_monthly_zone_revenue")
            report = report_job.result()
    finally:
        for df in unique:
            df.unpersist()
    if fail_on_error:
        enforce(report)
    return mart


def warehouse_full_refresh(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                           fail_on_error: bool = True) -> DataFrame:
    """The daily refresh: rebuild every table from the raw tables and return the mart."""
    trips = {s.name: read_trips(spark, data_dir, s) for s in (YELLOW, GREEN, FHV)}
    return build_warehouse(trips, read_zones(spark, data_dir), warehouse_dir or fresh_work_dir(spark, "warehouse"), fail_on_error)


def warehouse_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart of a full refresh, also where an error-level check failed."""
    return warehouse_full_refresh(spark, data_dir, fail_on_error=False)


def load_files(spark: SparkSession, files_dir: str, out_dir: str, fail_on_error: bool = True) -> None:
    """From monthly trip files and the zone CSV to a finished warehouse.

    ``files_dir`` holds ``<service>_tripdata/`` with monthly files in any sub-folders, and
    ``taxi_zone_lookup.csv``.  Files may differ in column types and in the case of names.  Every file lands in
    ``<out_dir>/lake`` by the month in its name; the tables in ``<out_dir>/warehouse`` are built from there.  A
    rerun replaces what the first run wrote.
    """
    root, lake_dir = files_dir.rstrip("/"), f"{out_dir.rstrip('/')}/lake"

    def land(service) -> DataFrame:
        folder = f"{root}/{service.table}"
        months = sorted(path[-len("YYYY-MM.parquet"):-len(".parquet")] for path in lake.monthly_files(spark, folder))
        lake.land_months(lake.read_drifted(spark, folder, service.schema), service, months, lake_dir, gathered=True)
        return lake.read_landed(spark, lake_dir, service)

    services = (YELLOW, GREEN, FHV)
    with ThreadPoolExecutor(max_workers=len(services)) as pool:
        landed = dict(zip((s.name for s in services), pool.map(land, services)))
    zones = csv_to_parquet(spark, f"{root}/taxi_zone_lookup.csv", f"{lake_dir}/taxi_zone_lookup")
    build_warehouse(landed, zones, f"{out_dir.rstrip('/')}/warehouse", fail_on_error)


def warehouse_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows of a service and pickup month at each step from the loaded tables to the mart.

    ``loaded_rows`` should add up to the rows of all files, and ``mart_trips`` should equal ``fact_trips``.  FHV
    trips are only loaded, so their later counts are NULL.
    """
    steps = ["loaded_rows", "staged_trips", "fact_trips", "mart_trips"]

    def step(rows: DataFrame, service, month, name: str, trips=F.lit(1)) -> DataFrame:
        found = rows.groupBy(service.alias("service"), month.cast("date").alias("month")).agg(F.sum(trips).cast("long").alias(name))
        return found.select("service", "month", *(F.col(c) if c == name else F.lit(0).cast("long").alias(c) for c in steps))

    parts = []
    for s in (YELLOW, GREEN, FHV):
        rows = spark.read.parquet(f"{warehouse_dir}/{s.table}")
        parts.append(step(rows, F.lit(s.name), month_start(s.pickup), "loaded_rows"))
        if s.staged:
            keys = rows.where("VendorID IS NOT NULL").select("VendorID", s.pickup).distinct()
            parts.append(step(keys, F.lit(s.name), month_start(s.pickup), "staged_trips"))
    fact, mart = read_fact(spark, f"{warehouse_dir}/fact_trips"), spark.read.parquet(f"{warehouse_dir}/dm_monthly_zone_revenue")
    parts.append(step(fact, F.lower("service_type"), month_start("pickup_datetime"), "fact_trips"))
    parts.append(step(mart, F.lower("service_type"), F.col("revenue_month"), "mart_trips", F.col("total_monthly_trips")))
    total = reduce(DataFrame.unionByName, parts).groupBy("service", "month").agg(*(F.sum(c).alias(c) for c in steps))
    taxi = F.col("service") != FHV.name
    return total.select("service", "month", "loaded_rows", *(F.when(taxi, F.col(c)).alias(c) for c in steps[1:]))


def files_to_warehouse(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of files into a new warehouse; rows of each service and month at every step.

    Failed checks are in the warehouse's report and don't stop this first load.
    """
    out_dir = out_dir or fresh_work_dir(spark, "first_load")
    load_files(spark, files_dir, out_dir, fail_on_error=False)
    return warehouse_counts(spark, f"{out_dir}/warehouse")


def _loaded_sql(s) -> str:
    staged = f"count(DISTINCT (VendorID, {s.pickup})) FILTER (WHERE VendorID IS NOT NULL)" if s.staged else "NULL"
    return (f"SELECT '{s.name}' AS service, CAST(date_trunc('month', {s.pickup}) AS DATE) AS month, count(*) AS loaded_rows, "
            f"{staged} AS staged_trips FROM {s.table} GROUP BY 2")


FILES_TO_WAREHOUSE_SQL = with_fact(f"""
, l AS ({' UNION ALL '.join(_loaded_sql(s) for s in (YELLOW, GREEN, FHV))}),
f AS (SELECT lower(service_type) AS service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS n
      FROM fact GROUP BY 1, 2)
SELECT l.service, l.month, l.loaded_rows, l.staged_trips,
  CASE WHEN l.service <> 'fhv' THEN coalesce(f.n, 0) END AS fact_trips,
  CASE WHEN l.service <> 'fhv' THEN coalesce(f.n, 0) END AS mart_trips
FROM l LEFT JOIN f ON l.service = f.service AND l.month IS NOT DISTINCT FROM f.month
""")


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fact once and write the dashboards' eight tables from it.

    Each table replaces the one of the last run, in ``<out_dir>/<report>``.  Returns, for each report, its rows, the
    trips that they add up to (NULL where a report has none) and the rows of the fact, read back.
    """
    out_dir = (out_dir or fresh_work_dir(spark, "dashboards")).rstrip("/")
    fact = build_fact_trips(spark, data_dir, f"{out_dir}/fact_trips")
    mart = publish_table(monthly_zone_revenue(fact), f"{out_dir}/monthly_zone_revenue")
    reports = {
        "daily_trip_counts": r.daily_trip_counts(fact),
        "hourly_demand_profile": r.hourly_demand_profile(fact),
        "payment_mix_monthly": r.payment_mix_monthly(fact),
        "borough_flow_matrix": r.borough_flow_matrix(fact),
        "borough_monthly_revenue_rollup": r.borough_monthly_revenue_rollup(fact),
        "top_revenue_zones_monthly": r.top_revenue_zones_monthly(mart),
        "zone_revenue_yoy": r.zone_revenue_yoy(mart),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = {name: pool.submit(publish_table, df, f"{out_dir}/{name}") for name, df in reports.items()}
        stored = {name: job.result() for name, job in jobs.items()} | {"monthly_zone_revenue": mart}
    trips = {"monthly_zone_revenue": F.col("total_monthly_trips"), "zone_revenue_yoy": F.lit(None),
             "borough_monthly_revenue_rollup": F.when(F.col("level") == 3, F.col("trips"))}
    n = fact.count()
    return reduce(DataFrame.unionByName, (
        df.agg(F.count("*").alias("report_rows"), F.sum(trips.get(name, F.col("trips")).cast("long")).alias("trips"))
        .select(F.lit(name).alias("report"), "report_rows", "trips", F.lit(n).cast("long").alias("fact_trips"))
        for name, df in stored.items()))
