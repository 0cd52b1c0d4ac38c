"""Travel times and trips under way, from raw trips of known duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.dealing import deal
from tripmart.operators.fact import attach_zone, zone_side
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import known_zones
from tripmart.schemas import Service


def timed_trips(raw: DataFrame, service: Service) -> DataFrame:
    """Trips with vendor, pickup and dropoff that took more than 0 seconds and at most a day.

    Rows equal in these and in both zone ids are one trip.
    """
    rows = raw.select(F.lit(service.name).alias("service"), F.col("VendorID").alias("vendorid"), F.col(service.pickup).alias("start"),
                      F.col(service.dropoff).alias("end"), F.col("PULocationID").alias("pickup_locationid"),
                      F.col("DOLocationID").alias("dropoff_locationid"))
    rows = rows.where("vendorid IS NOT NULL AND end > start AND end <= start + INTERVAL 24 HOURS")
    return deal(rows, raw.count(), *rows.columns).distinct()


def travel_times(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Median and 90 % duration in minutes between known zones, by clock hour of the pickup.

    Zones are joined map-side.  Percentiles are exact: a group's state holds its different durations with
    their counts, which map tasks merge before the shuffle.
    """
    zones = broadcast_if_small(known_zones(dim).select("locationid", "borough", "zone"))
    trips = attach_zone(trips, zone_side(zones, "pickup"), "pickup_locationid", "pickup")
    trips = attach_zone(trips, zone_side(zones, "dropoff"), "dropoff_locationid", "dropoff")
    seconds = F.expr("CAST(CAST(end - start AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    trips = trips.select("pickup_locationid", "dropoff_locationid", F.hour("start").cast("int").alias("hour"), "pickup_zone",
                         "dropoff_zone", (seconds / 60).alias("minutes"))
    return trips.groupBy("pickup_locationid", "dropoff_locationid", "hour").agg(
        F.first("pickup_zone").alias("pickup_zone"), F.first("dropoff_zone").alias("dropoff_zone"),
        F.count("*").alias("trips"), F.percentile("minutes", F.lit(0.5)).alias("median_minutes"),
        # A hair below 0.9, so that rounding doesn't move a rank that 0.9 hits exactly.
        F.expr("percentile_disc(0.899999999999D) WITHIN GROUP (ORDER BY minutes)").alias("slow_minutes"))


def daily_peaks(trips: DataFrame, rows: int = 0) -> DataFrame:
    """The most trips under way at the pickup of any trip of a service and day, and when that was first.

    A trip is under way from its pickup to just before its dropoff.  It counts up at its pickup and down at
    its dropoff; one that goes on past midnight also counts up at the start of the next day.  So each day is summed by itself.
    Counts of equal times are merged before they are put in order.  ``rows`` says about how many trips there are, so that
    the days of a long table are dealt over more tasks.
    """
    day, last = F.to_date("start"), F.to_date("end")
    event = lambda at, change, begun: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))
    events = F.array(event(F.col("start"), 1, 1), event(F.col("end"), -1, 0))
    over = F.array(event(last.cast("timestamp_ntz"), 1, 0))
    changes = trips.select("service", F.explode(F.when(last > day, F.concat(events, over)).otherwise(events)).alias("e")).select("service", "e.*")
    changes = deal(changes.withColumn("pickup_date", F.to_date("at")), 2 * rows, "service", "pickup_date")
    changes = changes.groupBy("service", "pickup_date", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    so_far = Window.partitionBy("service", "pickup_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    changes = changes.withColumn("under_way", F.sum("change").over(so_far)).where("begun > 0")
    peak = changes.groupBy("service", "pickup_date").agg(
        F.sum("begun").alias("trips"), F.min(F.struct((-F.col("under_way")).alias("n"), "at")).alias("peak"))
    return peak.select("service", "pickup_date", "trips", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.at").alias("peak_time"))
