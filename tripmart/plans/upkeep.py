"""Jobs that compare, summarise and lay out stored trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import pickup_date
from tripmart.operators.breaks import demand_breaks
from tripmart.operators.layout import files_opened, write_crossed
from tripmart.operators.sketches import distinct_over_ranges, store_summaries
from tripmart.operators.versions import changed_rows
from tripmart.plans.models import fact_rows
from tripmart.schemas import FACT_COLUMNS, GREEN, YELLOW, Service
from tripmart.session import fresh_work_dir
from tripmart.sources.tables import read_trips


def trip_table_diff(spark: SparkSession, service: Service, old: DataFrame, new: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What changed between two versions of a trip table, by pickup day; the changed rows go to ``out_dir``."""
    day = lambda rows: rows.withColumn("pickup_date", pickup_date(service.pickup))
    return changed_rows(day(old), day(new), "pickup_date", out_dir or fresh_work_dir(spark, "changes"))


def distinct_trips_over_files(spark: SparkSession, deliveries: dict[str, DataFrame], months: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Approximate number of distinct trips in any run of monthly deliveries, from summaries stored in ``out_dir``.

    ``deliveries`` are raw trips by service name ('yellow' or 'green') with the ``month`` they were delivered in.  Trips without a vendor are left out.
    """
    services = {s.name: s for s in (YELLOW, GREEN)}
    trip = lambda s: F.concat_ws("|", F.col("VendorID").cast("string"), F.coalesce(F.col(s.pickup).cast("string"), F.lit("none")))
    trips = reduce(DataFrame.unionByName, (rows.where("VendorID IS NOT NULL").select(F.lit(name).alias("service"), "month", trip(services[name]).alias("trip"))
                                           for name, rows in deliveries.items()))
    return distinct_over_ranges(store_summaries(trips, out_dir or fresh_work_dir(spark, "summaries")), list(deliveries), months)


def zone_demand_breaks(spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    """Days on which a zone's daily taxi demand moved to a new level, such as a lockdown or a reopening."""
    rows = reduce(DataFrame.unionByName, (read_trips(spark, data_dir, s).where("VendorID IS NOT NULL AND PULocationID IS NOT NULL").select(
        F.col("PULocationID").alias("zone"), pickup_date(s.pickup).alias("day")) for s in (YELLOW, GREEN)))
    return demand_breaks(rows.groupBy("zone", "day").agg(F.count("*").alias("trips")), first, last).withColumnRenamed("zone", "pickup_locationid")


def fact_zone_day_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None, fact_dir: str | None = None) -> DataFrame:
    """Store the trip fact so that filters on pickup zone or pickup day open few files, and show how many each value needs."""
    fact = fact_rows(spark, data_dir, fact_dir).withColumn("pickup_date", pickup_date("pickup_datetime"))
    stored = write_crossed(fact.select(*FACT_COLUMNS, "pickup_date"), "pickup_locationid", "pickup_date", out_dir or fresh_work_dir(spark, "fact-layout"))
    total = stored.select(F.col("_metadata.file_path").alias("f")).distinct().count()
    return reduce(DataFrame.unionByName, (files_opened(stored, c).select(
        F.lit(c).alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "trips", "files_read", F.lit(total).cast("long").alias("files_total"))
        for c in ("pickup_locationid", "pickup_date")))
