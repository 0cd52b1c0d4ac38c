"""Staging: clean raw trips into one typed row per (vendor, pickup time).

Steps, in order: drop rows without a vendor, project onto the shared staged
layout, keep one row per key, turn distance and money into exact decimals,
then add the trip key and the payment description.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import trip_key
from tripmart.functions.money import to_money
from tripmart.functions.payment import payment_description
from tripmart.functions.timefuncs import month_start
from tripmart.schemas import MONEY_COLUMNS, STAGED_COLUMNS, Service

STAGE_KEY = ("pickup_datetime", "vendorid")  # the time first: it tells most rows apart, which makes sorting by the key faster


def required_vendor(df: DataFrame, column: str = "VendorID") -> DataFrame:
    """Keep rows with a vendor.  The only validity filter staging applies."""
    return df.where(F.col(column).isNotNull())


def typed_projection(df: DataFrame, service: Service) -> DataFrame:
    """Rename raw columns into the staged layout (without key and description).

    Integers and times are cast to their staged types; distance and money stay
    double here and become decimals in ``money_columns`` after de-duplication,
    so the de-duplication sort compares doubles rather than 38-digit decimals.
    """
    has_trip_type = "trip_type" in {c.lower() for c in df.columns}
    trip_type = F.col("trip_type").cast("long") if has_trip_type else F.lit(1).cast("long")
    cols = {
        "vendorid": F.col("VendorID").cast("long"),
        "ratecodeid": F.col("RatecodeID").cast("long"),
        "pickup_locationid": F.col("PULocationID").cast("long"),
        "dropoff_locationid": F.col("DOLocationID").cast("long"),
        "pickup_datetime": F.col(service.pickup).cast("timestamp_ntz"),
        "dropoff_datetime": F.col(service.dropoff).cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "passenger_count": F.col("passenger_count").cast("long"),
        "trip_distance": F.col("trip_distance").cast("double"),
        "trip_type": trip_type,
        "payment_type": F.col("payment_type").cast("long"),
    }
    for name in MONEY_COLUMNS:
        cols[name] = F.col(name).cast("double")
    order = [c for c in STAGED_COLUMNS if c in cols]
    return df.select(*[cols[c].alias(c) for c in order])


def money_columns(df: DataFrame) -> DataFrame:
    """Distance and amounts as decimal(38,9), half up, NaN as NULL."""
    exact = set(MONEY_COLUMNS) | {"trip_distance"}
    return df.select(*[to_money(c).alias(c) if c in exact else F.col(c) for c in df.columns])


def dedup_trips(df: DataFrame, keys: Sequence[str] = STAGE_KEY,
                order: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key.

    The survivor is the row that sorts first on ``order`` (default: every
    non-key column in layout order), ascending with NULLs last, so the result
    does not depend on partitioning.  ``row_number() = 1`` is planned with a
    group limit on both sides of the shuffle: each map task already keeps only
    its best row per key, so a key holding a large share of all rows still
    sends one row per task through the shuffle.
    """
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def add_key_and_description(df: DataFrame) -> DataFrame:
    out = (df.withColumn("tripid", trip_key("vendorid", "pickup_datetime"))
             .withColumn("payment_type_description", payment_description("payment_type")))
    return out.select(*STAGED_COLUMNS)


def unique_trips(raw: DataFrame, service: Service, order: Sequence[str] | None = None) -> DataFrame:
    """One row per (vendor, pickup), still without what makes staged rows wide: exact amounts, key and description."""
    return dedup_trips(typed_projection(required_vendor(raw), service), STAGE_KEY, order)


def gather_months(trips: DataFrame) -> DataFrame:
    """The trips of a pickup month in few tasks, for a table stored by month."""
    return trips.withColumn("_month", month_start("pickup_datetime")).hint("rebalance", "_month").drop("_month")


def stage_trips(raw: DataFrame, service: Service, order: Sequence[str] | None = None, by_month: bool = False) -> DataFrame:
    """Staged trips of one service: 21 columns, one row per (vendor, pickup).

    With ``by_month``, months are gathered before the rows grow wide, which shuffles a third of what it would afterwards.
    """
    trips = unique_trips(raw, service, order)
    return add_key_and_description(money_columns(gather_months(trips) if by_month else trips))


def test_run_limit(staged: DataFrame, n: int = 100) -> DataFrame:
    """Development mode: at most ``n`` staged rows, the ones with the smallest keys."""
    return staged.orderBy("tripid").limit(n)
