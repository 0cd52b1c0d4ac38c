"""Lake and warehouse-load jobs: landing months, backfill, consolidation, partitioned loads, seed."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import FHV, GREEN, SERVICES, YELLOW, Service
from tripmart.session import fresh_work_dir
from tripmart.sources import lake
from tripmart.sources.seed import csv_to_parquet, seed_from_lookup
from tripmart.sources.tables import conform, read_trips, read_zones
from tripmart.sources.warehouse import partitioned_load, publish_table

BACKFILL_FIRST, BACKFILL_LAST = "2019-01", "2020-12"


def ingest_months(spark: SparkSession, data_dir: str, service: Service, months: Sequence[str],
                  lake_dir: str) -> DataFrame:
    """Land the listed months of one service into the lake and return the stored dataset."""
    lake.land_months(read_trips(spark, data_dir, service), service, months, lake_dir)
    return lake.read_landed(spark, lake_dir, service)


def ingest_trip_month(spark: SparkSession, data_dir: str, service: str = "yellow",
                      months: Sequence[str] | None = None, lake_dir: str | None = None) -> DataFrame:
    """Land each listed month (default: every month of the table), then the first again.

    The rerun replaces only its own month.  Returns, per stored month, the rows
    and the pickup range read back from the lake.
    """
    svc = SERVICES[service]
    lake_dir = lake_dir or fresh_work_dir(spark, "lake")
    months = list(months) if months else lake.months_in(read_trips(spark, data_dir, svc), svc)
    ingest_months(spark, data_dir, svc, months, lake_dir)
    stored = ingest_months(spark, data_dir, svc, months[:1], lake_dir)
    return stored.groupBy(F.col("source_month").cast("string").alias("source_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(svc.pickup).alias("pickup_min"),
        F.max(svc.pickup).alias("pickup_max"))


INGEST_TRIP_MONTH_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, count(*) AS rows,
  min(tpep_pickup_datetime) AS pickup_min, max(tpep_pickup_datetime) AS pickup_max
FROM yellow_tripdata GROUP BY 1
"""


def backfill(spark: SparkSession, data_dir: str, lake_dir: str, first: str = BACKFILL_FIRST,
             last: str = BACKFILL_LAST, services: Sequence[Service] = (YELLOW, GREEN, FHV)) -> dict[str, DataFrame]:
    """Land every month of the range for each service; rerunning is idempotent.

    The services land into separate datasets, so their jobs are submitted together.
    """
    months = lake.month_range(first, last)
    with ThreadPoolExecutor(max_workers=len(services)) as pool:
        jobs = {s.name: pool.submit(ingest_months, spark, data_dir, s, months, lake_dir) for s in services}
        return {name: job.result() for name, job in jobs.items()}


def backfill_trip_months(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Backfill 2019-2020 for all services; per stored month, rows and stray rows."""
    lake_dir = lake_dir or fresh_work_dir(spark, "backfill")
    stored = backfill(spark, data_dir, lake_dir)
    parts = []
    for name, df in stored.items():
        svc = SERVICES[name]
        start = F.to_date(F.concat(F.col("source_month"), F.lit("-01"))).cast("timestamp_ntz")
        nxt = F.add_months(F.to_date(F.concat(F.col("source_month"), F.lit("-01"))), 1).cast("timestamp_ntz")
        p = F.col(svc.pickup)
        stray = p.isNull() | (p < start) | (p >= nxt)
        parts.append(df.groupBy(F.lit(name).alias("service"),
                                F.col("source_month").cast("string").alias("source_month")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(stray).alias("stray_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _backfill_sql(s: Service) -> str:
    m = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"
    start = f"CAST(CAST({m} || '-01' AS DATE) AS TIMESTAMP)"
    return (f"SELECT '{s.name}' AS service, {m} AS source_month, count(*) AS rows, "
            f"count(*) FILTER (WHERE {s.pickup} IS NULL OR {s.pickup} < {start} "
            f"OR {s.pickup} >= {start} + INTERVAL 1 MONTH) AS stray_rows "
            f"FROM {s.table} WHERE {m} BETWEEN '2019-01' AND '2020-12' GROUP BY 2")


BACKFILL_TRIP_MONTHS_SQL = " UNION ALL ".join(_backfill_sql(s) for s in (YELLOW, GREEN, FHV))


def consolidate_service_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One dataset per service from all of its monthly files; rows per file read back."""
    out_dir = out_dir or fresh_work_dir(spark, "consolidated")
    services = (YELLOW, GREEN, FHV)
    with ThreadPoolExecutor(max_workers=len(services)) as pool:
        jobs = [pool.submit(lake.consolidate, read_trips(spark, data_dir, s), s, out_dir) for s in services]
        datasets = [job.result() for job in jobs]
    parts = []
    for stored in datasets:
        service = F.regexp_extract("source_file", r"^([a-z]+)_tripdata_", 1)
        parts.append(stored.groupBy(service.alias("service"), "source_file").agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSOLIDATE_SERVICE_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS service, source_file, count(*) AS rows FROM {s.table} GROUP BY source_file"
    for s in (YELLOW, GREEN, FHV))


def load_partitioned(spark: SparkSession, data_dir: str, service: Service, table_dir: str) -> DataFrame:
    """Scan one service under its declared schema and replace its day-partitioned table."""
    conformed = conform(read_trips(spark, data_dir, service), service.schema)
    return partitioned_load(conformed, service.pickup, table_dir)


def _load_summary(stored: DataFrame, count_name: str, null_column: str) -> DataFrame:
    return stored.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(null_column).isNull()).alias(count_name))


def load_yellow_partitioned(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Yellow trips under the 19-column schema, by pickup day; rows and NULL-vendor rows per day."""
    table_dir = table_dir or fresh_work_dir(spark, "yellow_tripdata")
    return _load_summary(load_partitioned(spark, data_dir, YELLOW, table_dir), "null_vendor_rows", "VendorID")


def load_green_partitioned(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Green trips under the declared schema, by pickup day; rows and NULL-vendor rows per day."""
    table_dir = table_dir or fresh_work_dir(spark, "green_tripdata")
    return _load_summary(load_partitioned(spark, data_dir, GREEN, table_dir), "null_vendor_rows", "VendorID")


def load_fhv_partitioned(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """For-hire records under the 6-column schema, by pickup day; rows and NULL-pickup-zone rows."""
    table_dir = table_dir or fresh_work_dir(spark, "fhv_tripdata")
    return _load_summary(load_partitioned(spark, data_dir, FHV, table_dir), "null_location_rows", "PULocationID")


LOAD_YELLOW_PARTITIONED_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
  count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows FROM yellow_tripdata GROUP BY 1
"""
LOAD_GREEN_PARTITIONED_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
  count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows FROM green_tripdata GROUP BY 1
"""
LOAD_FHV_PARTITIONED_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
  count(*) FILTER (WHERE PULocationID IS NULL) AS null_location_rows FROM fhv_tripdata GROUP BY 1
"""


def seed_zone_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The zone lookup as the seed table: numeric LocationID, text columns unchanged."""
    out_dir = out_dir or fresh_work_dir(spark, "taxi_zone_lookup")
    return publish_table(seed_from_lookup(read_zones(spark, data_dir)), out_dir)


SEED_ZONE_LOOKUP_SQL = """
SELECT CAST(LocationID AS DECIMAL(38,9)) AS LocationID, Borough, Zone, service_zone FROM taxi_zone_lookup
"""


def zone_csv_to_parquet(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Convert a zone CSV delivery to Parquet and return the copy read back."""
    out_dir = out_dir or fresh_work_dir(spark, "zones_parquet")
    return csv_to_parquet(spark, csv_path, out_dir)


def conform_drifted(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly yellow file under ``root``: rows, passengers and NULL congestion surcharges."""
    df = lake.read_drifted(spark, root, YELLOW.schema)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.count_if(F.col("congestion_surcharge").isNull()).alias("null_congestion"))
