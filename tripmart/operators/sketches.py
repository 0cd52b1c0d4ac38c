"""Distinct trips in any run of deliveries, from one stored summary for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 registers: estimates are within about 1 percent


def store_summaries(trips: DataFrame, path: str) -> DataFrame:
    """One row for each ``service`` and ``month`` of delivery in ``trips``: its rows, and a mergeable sketch of its different ``trip`` values.

    Sketches are built by map tasks and merged, so a large delivery is no burden for one task.
    """
    trips.groupBy("service", "month").agg(F.count("*").alias("rows"), F.hll_sketch_agg("trip", F.lit(PRECISION)).alias("sketch")).write.mode("overwrite").parquet(path)
    return trips.sparkSession.read.parquet(path)


def distinct_over_ranges(summaries: DataFrame, services: Sequence[str], months: Sequence[str]) -> DataFrame:
    """Rows and approximate distinct trips for each service and each run of ``months``, which are in order; 0 for a run without deliveries."""
    spark = summaries.sparkSession
    ranges = [(s, a, b) for s in services for k, a in enumerate(months) for b in months[k:]]
    ranges = spark.createDataFrame(ranges, "service string, first_month string, last_month string")  # bounded by the calendar
    parts = summaries.withColumnRenamed("service", "of")
    found = ranges.join(parts, (F.col("service") == F.col("of")) & F.col("month").between(F.col("first_month"), F.col("last_month")), "left")
    return found.groupBy("service", "first_month", "last_month").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("approx_trips"))
