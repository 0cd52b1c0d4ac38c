"""Corrected monthly files: the lake, the trip fact and the revenue mart as if the old files had never come.

The lake is what counts.  After a month's files are replaced there, the pickup months that the old or the new files touch are staged
again from all files, so trips that no file holds any more leave the fact.  The fact and the mart are stored as in
``operators.incremental``, by service and pickup month.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start
from tripmart.operators import incremental as inc
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.swap import empty_partitions, finish_pending, mark, replace_partitions
from tripmart.operators.zones import dim_zones, known_zones
from tripmart.plans.incremental import file_fact_rows
from tripmart.schemas import SERVICES, TAXI_SERVICES
from tripmart.session import _fs, path_exists
from tripmart.sources import lake


def _trip_keys(rows: DataFrame, service) -> DataFrame:
    """The trips of raw rows: one row for each vendor and pickup time."""
    keys = rows.where("VendorID IS NOT NULL").select(F.lit(service.label).alias("service_type"), F.col("VendorID").alias("vendorid"), F.col(service.pickup).alias("pickup_datetime"))
    return keys.distinct()


def _all_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (_trip_keys(lake.read_landed(spark, lake_dir, s), s) for s in TAXI_SERVICES))


def rebuild_months(spark: SparkSession, lake_dir: str, zones: DataFrame, state_dir: str, parts: Sequence[tuple]) -> None:
    """Stage the (service, pickup month) pairs in ``parts`` anew from the lake and replace them in the fact and the mart."""
    fact_dir, mart_dir = f"{state_dir}/fact_trips", f"{state_dir}/dm_monthly_zone_revenue"
    known = broadcast_if_small(known_zones(dim_zones(zones)).select("locationid", "borough", "zone"))
    rows = []
    for s in TAXI_SERVICES:
        months = [m for label, m in parts if label == s.label]
        landed = lake.read_landed(spark, lake_dir, s).withColumn(inc.PART, inc.month_part(s.pickup))
        rows.append(file_fact_rows(landed.where(F.col(inc.PART).isin([m for m in months if m]) | (F.col(inc.PART).isNull() & F.lit(None in months))), s, known, by_month=True))
    finish_pending(spark, fact_dir, inc.PARTITIONS)
    content = reduce(DataFrame.unionByName, rows).withColumn(inc.PART, inc.month_part())
    # Trips carry their key's month, so a partition that got no new rows has none left.
    gone = replace_partitions(spark, content, fact_dir, inc.PARTITIONS, parts)
    empty_partitions(spark, fact_dir, inc.PARTITIONS, gone)
    inc.refresh_mart(spark, fact_dir, mart_dir, parts)
    empty_partitions(spark, mart_dir, inc.PARTITIONS, gone)


def _months_of(trips: DataFrame) -> list[tuple]:
    return [tuple(r) for r in trips.select("service_type", inc.month_part()).distinct().collect()]


def build_from_lake(spark: SparkSession, lake_dir: str, zones: DataFrame, state_dir: str) -> None:
    """The fact and the mart of all files in the lake."""
    rebuild_months(spark, lake_dir, zones, state_dir, _months_of(_all_trips(spark, lake_dir)))


def _unfinished(spark: SparkSession, folder: str) -> str | None:
    """A reissue's notes that an earlier run left ready but not done."""
    if path_exists(spark, folder):
        fs, path = _fs(spark, folder)
        for entry in fs.listStatus(path):
            note = entry.getPath().toString()
            if path_exists(spark, f"{note}/ready") and not path_exists(spark, f"{note}/done"):
                return note
    return None


def apply_reissued_month(spark: SparkSession, lake_dir: str, state_dir: str, zones: DataFrame, files: Mapping[str, DataFrame], month: str) -> DataFrame:
    """Replace one month's files, given by service name with their ``source_file``, everywhere.

    What the old files held is noted before they go, so that a run after a stop still knows which months to stage anew and what was withdrawn.
    Returns, for each service and pickup month, the trips before, those withdrawn, those left of them, and the rows of the stored fact.
    Applying the same files again changes nothing.
    """
    state_dir = state_dir.rstrip("/")
    notes = f"{state_dir}/reissues/{month}"
    note = _unfinished(spark, notes)
    if note is None:
        note = f"{notes}/{uuid.uuid4().hex}"
        old = [_trip_keys(lake.read_landed(spark, lake_dir, SERVICES[name]).where(F.col("source_month") == month), SERVICES[name]) for name in files]
        reduce(DataFrame.unionByName, old).write.parquet(f"{note}/old")
        _by_month(_all_trips(spark, lake_dir), "trips_before").write.parquet(f"{note}/before")
        mark(spark, f"{note}/ready")
    old = spark.read.parquet(f"{note}/old")
    new = reduce(DataFrame.unionByName, (_trip_keys(rows, SERVICES[name]) for name, rows in files.items()))
    for name, rows in files.items():
        lake.land_months(rows, SERVICES[name], [month], lake_dir)
    rebuild_months(spark, lake_dir, zones, state_dir, _months_of(old.unionByName(new)))

    left = _all_trips(spark, lake_dir).withColumnRenamed("service_type", "service").withColumnsRenamed({"vendorid": "vendor", "pickup_datetime": "pickup"})
    same = (F.col("service_type") == F.col("service")) & (F.col("vendorid") == F.col("vendor")) & F.col("pickup_datetime").eqNullSafe(F.col("pickup"))
    withdrawn = _by_month(old.join(left, same, "left_anti"), "withdrawn_trips")
    fact = _by_month(spark.read.parquet(f"{state_dir}/fact_trips"), "fact_trips")
    counts = ["trips_before", "withdrawn_trips", "fact_trips"]
    parts = [df.select("service_type", "month", *(F.col(c) if c in df.columns else F.lit(0).cast("long").alias(c) for c in counts))
             for df in (spark.read.parquet(f"{note}/before"), withdrawn, fact)]
    report = reduce(DataFrame.unionByName, parts).groupBy("service_type", "month").agg(*(F.sum(c).alias(c) for c in counts)).where("trips_before > 0")
    report.select("service_type", "month", "trips_before", "withdrawn_trips", (F.col("trips_before") - F.col("withdrawn_trips")).alias("trips_after"), "fact_trips").write.mode("overwrite").parquet(f"{note}/report")
    mark(spark, f"{note}/done")
    return spark.read.parquet(f"{note}/report")


def _by_month(trips: DataFrame, name: str) -> DataFrame:
    return trips.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(F.count("*").alias(name))
