"""Zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import MONEY


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Lower-case names; 'Boro' becomes 'Green' in service_zone (exact, case-sensitive)."""
    return lookup.select(
        F.col("LocationID").cast(MONEY).alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones a trip may start or end in: borough present and not 'Unknown'."""
    return dim.where(F.col("borough").isNotNull() & (F.col("borough") != F.lit("Unknown")))


def zone_id_key(c) -> F.Column:
    """Integral zone id as bigint (NULL for a fractional id), for long-keyed joins."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.floor(c), c.cast("long"))
