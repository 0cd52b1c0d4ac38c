"""Trip fact: both staged services, tagged, joined to their pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import known_zones, zone_id_key
from tripmart.schemas import FACT_COLUMNS


def tag_service(staged: DataFrame, label: str) -> DataFrame:
    return staged.withColumn("service_type", F.lit(label))


def trips_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """UNION ALL of tagged green and yellow staged trips; repeats are kept."""
    return tag_service(green, "Green").unionByName(tag_service(yellow, "Yellow"))


def zone_side(zones: DataFrame, prefix: str) -> DataFrame:
    """The dimension in one role (pickup or dropoff), keyed by a bigint id."""
    return zones.select(
        zone_id_key("locationid").alias(f"{prefix}_zone_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )


def attach_zone(trips: DataFrame, side: DataFrame, id_column: str, prefix: str) -> DataFrame:
    """Inner join: a trip whose id is NULL or unmatched is dropped."""
    joined = trips.join(side, trips[id_column] == side[f"{prefix}_zone_id"], "inner")
    return joined.drop(f"{prefix}_zone_id")


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips between known zones, with borough and zone names for both ends.

    The known-zone dimension is small and its size is checked before it is
    broadcast, so both joins are map-side and a hot zone causes no skew.
    """
    zones = broadcast_if_small(known_zones(dim).select("locationid", "borough", "zone"))
    trips = trips_union(green, yellow)
    trips = attach_zone(trips, zone_side(zones, "pickup"), "pickup_locationid", "pickup")
    trips = attach_zone(trips, zone_side(zones, "dropoff"), "dropoff_locationid", "dropoff")
    return trips.select(*FACT_COLUMNS)
