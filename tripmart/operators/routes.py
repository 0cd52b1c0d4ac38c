"""Fastest routes on the graph of zones, whose legs are typical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import known_zones, zone_id_key
from tripmart.session import fresh_work_dir


def legs(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``minutes``: the exact median duration of the trips from one known zone to another."""
    zones = broadcast_if_small(known_zones(dim).select(zone_id_key("locationid").alias("zone")))
    trips = trips.join(zones.withColumnRenamed("zone", "a"), F.col("pickup_locationid") == F.col("a"))
    trips = trips.join(zones.withColumnRenamed("zone", "b"), F.col("dropoff_locationid") == F.col("b")).where("a != b")
    seconds = F.expr("CAST(CAST(end - start AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return trips.groupBy("a", "b").agg(F.percentile(seconds / 60, F.lit(0.5)).alias("minutes"))


def fastest_routes(edges: DataFrame) -> DataFrame:
    """For each ordered pair of zones that edges (``a``, ``b``, ``minutes``) join, the fastest route and the direct time, if any.

    Each round joins the best routes so far end to end, which doubles the legs that a route may have, until none gets faster.  Its
    work is bounded by the zones (their number cubed), whatever the number of trips.  Rounds are stored, so a lost executor costs one.
    """
    spark = edges.sparkSession

    def store(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_work_dir(spark, "routes")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.col("minutes").cast("decimal(38,9)"))).first())

    # ``via`` holds the zones between the two ends.
    best, state = store(edges.select("a", "b", "minutes", F.array().cast("array<bigint>").alias("via")))
    while True:
        onward = best.select(F.col("a").alias("mid"), F.col("b").alias("end"), F.col("minutes").alias("more"), F.col("via").alias("then"))
        joined = best.join(onward, F.col("b") == F.col("mid")).where("a != end")
        joined = joined.select("a", F.col("end").alias("b"), (F.col("minutes") + F.col("more")).alias("minutes"), "via", "mid", "then")
        new = joined.groupBy("a", "b").agg(F.min_by(F.struct("minutes", "via", "mid", "then"), "minutes").alias("new"))
        found = new.join(best.withColumnsRenamed({"minutes": "old", "via": "old_via"}), ["a", "b"], "full")
        # A route over other zones must be faster by more than a rounding error.
        faster = F.col("old").isNull() | (F.col("new.minutes") < F.col("old") - 1e-9)
        way = F.concat("new.via", F.array("new.mid"), "new.then")
        before = state
        best, state = store(found.select("a", "b", F.when(faster, F.col("new.minutes")).otherwise(F.col("old")).alias("minutes"), F.when(faster, way).otherwise(F.col("old_via")).alias("via")))
        if state == before:
            break
    direct = edges.select("a", "b", F.col("minutes").alias("direct_minutes"))
    return best.join(direct, ["a", "b"], "left").select(
        F.col("a").alias("pickup_locationid"), F.col("b").alias("dropoff_locationid"), "direct_minutes", F.col("minutes").alias("fastest_minutes"),
        F.concat(F.array("a"), "via", F.array("b")).alias("route"))
