"""The next pickup in the zone where a trip ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import duration_minutes


def next_pickups(trips: DataFrame) -> DataFrame:
    """``trips`` with ``next_pickup``, the earliest pickup of any of them at the dropoff or later in the dropoff zone, and the wait for it.

    ``trips`` is as from ``travel.timed_trips``, without null zones.  Pickups and dropoffs are put in one order by zone and day, so a busy
    zone is spread over as many tasks as it has days.  Where no pickup follows on the same day, the first one of a later day counts; a zone has
    one row a day for that.
    """
    day = lambda c: F.to_date(c).alias("day")
    pickups = trips.select(F.col("pickup_locationid").alias("zone"), day("start"), F.col("start").alias("at"), F.col("start").alias("pickup")).distinct()
    dropoffs = trips.select(F.col("dropoff_locationid").alias("zone"), day("end"), F.col("end").alias("at"), F.struct(*trips.columns).alias("trip"))
    # Latest first: rows up to an event's own time, equal times included, are the events that follow it.
    following = Window.partitionBy("zone", "day").orderBy(F.desc("at"))
    events = dropoffs.unionByName(pickups, allowMissingColumns=True).withColumn("same_day", F.min("pickup").over(following)).where("trip IS NOT NULL")
    days = pickups.groupBy("zone", "day").agg(F.min("pickup").alias("first")).unionByName(dropoffs.select("zone", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("zone", "day").agg(F.min("first").alias("first"))
    later = Window.partitionBy("zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("zone", "day", F.min("first").over(later).alias("later_day"))
    found = events.join(days, ["zone", "day"]).select("trip.*", F.coalesce("same_day", "later_day").alias("next_pickup"))
    return found.withColumn("wait_minutes", duration_minutes("end", "next_pickup"))
