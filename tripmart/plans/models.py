"""The core models: staging, zone dimension, trip fact, revenue mart and checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checks import check_report, enforce, staging_checks
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import monthly_zone_revenue as revenue_mart
from tripmart.operators.staging import stage_trips, test_run_limit
from tripmart.operators.zones import dim_zones
from tripmart.schemas import GREEN, YELLOW, Service
from tripmart.session import fresh_work_dir
from tripmart.sources.tables import read_trips, read_zones
from tripmart.sources.warehouse import publish_fact, publish_table, publish_view, read_fact

STAGING_VIEWS = {GREEN.name: "stg_green_tripdata", YELLOW.name: "stg_yellow_tripdata"}


def staged(spark: SparkSession, data_dir: str, service: Service, test_rows: int | None = None, by_month: bool = False) -> DataFrame:
    """Staged trips of one service; in a test run, at most ``test_rows`` of them."""
    trips = stage_trips(read_trips(spark, data_dir, service), service, by_month=by_month)
    return trips if test_rows is None else test_run_limit(trips, test_rows)


def fact_from_raw(spark: SparkSession, data_dir: str, test_rows: int | None = None, by_month: bool = False) -> DataFrame:
    """The fact computed lazily from the raw tables (nothing written)."""
    return fact_trips(staged(spark, data_dir, GREEN, test_rows, by_month), staged(spark, data_dir, YELLOW, test_rows, by_month),
                      dim_zones(read_zones(spark, data_dir)))


def fact_rows(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The fact stored in ``fact_dir``, or derived from the raw tables where none is named."""
    return read_fact(spark, fact_dir) if fact_dir else fact_from_raw(spark, data_dir)


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned green trips, published as the view stg_green_tripdata."""
    return publish_view(staged(spark, data_dir, GREEN), STAGING_VIEWS[GREEN.name])


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned yellow trips, published as the view stg_yellow_tripdata."""
    return publish_view(staged(spark, data_dir, YELLOW), STAGING_VIEWS[YELLOW.name])


def stage_test_run_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most ``n`` staged rows per service, for quick development runs."""
    parts = []
    for svc in (GREEN, YELLOW):
        sample = test_run_limit(staged(spark, data_dir, svc), n)
        parts.append(sample.select(F.lit(svc.label).alias("service_type"), "tripid", "vendorid",
                                   "pickup_datetime", "total_amount"))
    return parts[0].unionByName(parts[1])


def build_dim_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zone dimension, written as a table rebuilt in full."""
    out_dir = out_dir or fresh_work_dir(spark, "dim_zones")
    return publish_table(dim_zones(read_zones(spark, data_dir)), out_dir)


def build_fact_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     test_rows: int | None = None) -> DataFrame:
    """Trip fact, written as a table by service and pickup month, rebuilt in full.

    ``test_rows`` limits the staged rows of each service, for quick development runs.
    """
    out_dir = out_dir or fresh_work_dir(spark, "fact_trips")
    whole = test_rows is None
    return publish_fact(fact_from_raw(spark, data_dir, test_rows, by_month=whole), out_dir, gathered=whole)


def monthly_zone_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         test_rows: int | None = None) -> DataFrame:
    """Revenue mart over the stored fact, written as a table rebuilt in full."""
    out_dir = out_dir or fresh_work_dir(spark, "revenue")
    fact = build_fact_trips(spark, data_dir, f"{out_dir}/fact_trips", test_rows)
    return publish_table(revenue_mart(fact), f"{out_dir}/dm_monthly_zone_revenue")


def staging_report(spark: SparkSession, data_dir: str, models: dict | None = None) -> DataFrame:
    """The ten staging checks as a lazy report (zone lookup unfiltered as parent)."""
    models = models or {STAGING_VIEWS[s.name]: staged(spark, data_dir, s) for s in (GREEN, YELLOW)}
    return check_report(staging_checks(), models, read_zones(spark, data_dir))


def staging_check_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         fail_on_error: bool = True) -> DataFrame:
    """Run the checks, write the report, and by default stop on an error-level failure.

    The report is written before the gate runs, so a failed run still leaves
    its report behind.
    """
    out_dir = out_dir or fresh_work_dir(spark, "check_report")
    # Each model is read by five checks: keep the columns they use cached (spilling to disk) while they run.
    used = sorted({check.column for check in staging_checks()})
    models = {STAGING_VIEWS[s.name]: staged(spark, data_dir, s).select(*used).persist(StorageLevel.MEMORY_AND_DISK)
              for s in (GREEN, YELLOW)}
    try:
        report = publish_table(staging_report(spark, data_dir, models).coalesce(1), out_dir)
    finally:
        for df in models.values():
            df.unpersist()
    if fail_on_error:
        enforce(report)
    return report


def staging_check_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written check report, also where an error-level check failed."""
    return staging_check_report(spark, data_dir, fail_on_error=False)
