"""For-hire trips as a fact table and a monthly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start
from tripmart.operators.fact import attach_zone, zone_side
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quality import normalise_base
from tripmart.operators.zones import known_zones


def fhv_fact(fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """For-hire trips between known zones, each once, whichever files its record came in.

    Records are equal if they agree in base (white space around it and letter case aside), times, zones and flag.  Trips
    without known zones go first, so that they aren't shuffled.
    """
    trips = fhv.select(
        normalise_base("dispatching_base_num").alias("base"), "pickup_datetime", F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_locationid"), F.col("DOLocationID").alias("dropoff_locationid"), F.col("SR_Flag").alias("sr_flag"))
    zones = broadcast_if_small(known_zones(dim).select("locationid", "borough", "zone"))
    columns = trips.columns
    trips = attach_zone(trips, zone_side(zones, "pickup"), "pickup_locationid", "pickup")
    trips = attach_zone(trips, zone_side(zones, "dropoff"), "dropoff_locationid", "dropoff")
    return trips.dropDuplicates(columns)


def fhv_monthly_mart(fact: DataFrame) -> DataFrame:
    """Trips, shared trips and active bases per pickup zone name and pickup month.

    Trips are first counted per base, so a busy zone's rows don't meet in one task.
    """
    keys = [F.col("pickup_zone"), month_start("pickup_datetime").alias("month")]
    per_base = fact.groupBy(*keys, "base").agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("sr_flag") == 1).alias("shared_trips"))
    return per_base.groupBy("pickup_zone", "month").agg(
        F.sum("trips").alias("trips"), F.sum("shared_trips").alias("shared_trips"), F.count("base").alias("bases"))
