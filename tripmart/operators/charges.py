"""Trips whose charges don't add up to their recorded total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start
from tripmart.schemas import MONEY

CHARGES = ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")
TOLERANCE = "0.01"


def with_implied_fare(fact: DataFrame) -> DataFrame:
    """The fact with ``implied_fare`` (what the total leaves for the fare) and ``off``.

    Early files lack the congestion surcharge, so a NULL there is 0.  Where the fare, the total or another charge is NULL, the trip
    can't be judged and both new columns are NULL.
    """
    implied = F.col("total_amount") - F.coalesce("congestion_surcharge", F.lit(0).cast(MONEY))
    for charge in CHARGES:
        implied = implied - F.col(charge)
    implied = F.when(F.col("fare_amount").isNotNull(), implied.cast(MONEY))
    return fact.withColumn("implied_fare", implied).withColumn(
        "off", F.abs(F.col("fare_amount") - F.col("implied_fare")) > F.lit(TOLERANCE).cast(MONEY))


def charge_summary(judged: DataFrame) -> DataFrame:
    """Per service and pickup month: trips, how many can't be judged or are off, and both fare totals over judged trips."""
    return judged.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("off").isNull()).alias("unjudged_trips"),
        F.count_if("off").alias("off_trips"),
        F.sum(F.when(F.col("off").isNotNull(), F.col("fare_amount"))).cast(MONEY).alias("recorded_fare"),
        F.sum("implied_fare").cast(MONEY).alias("implied_fare"))
