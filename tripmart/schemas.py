"""Declared schemas and the description of each trip service.

One ``Service`` value replaces per-service copies of the same logic: it names
the raw table, its pickup and dropoff columns and the constants staging adds.
Integers are 64-bit and money is double on input; staging turns money and
distance into ``decimal(38,9)`` so sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YELLOW_SCHEMA = _struct([
    ("VendorID", _LONG), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _LONG), ("trip_distance", _DOUBLE), ("RatecodeID", _LONG),
    ("store_and_fwd_flag", _STRING), ("PULocationID", _LONG), ("DOLocationID", _LONG),
    ("payment_type", _LONG), ("fare_amount", _DOUBLE), ("extra", _DOUBLE), ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE), ("tolls_amount", _DOUBLE), ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE), ("congestion_surcharge", _DOUBLE), ("airport_fee", _DOUBLE),
])

# The declared green list has 18 columns; staging also reads congestion_surcharge,
# so it is added as a nullable double.
GREEN_SCHEMA = _struct([
    ("VendorID", _LONG), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("passenger_count", _LONG), ("trip_distance", _DOUBLE), ("RatecodeID", _LONG),
    ("store_and_fwd_flag", _STRING), ("PULocationID", _LONG), ("DOLocationID", _LONG),
    ("payment_type", _LONG), ("fare_amount", _DOUBLE), ("extra", _DOUBLE), ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE), ("tolls_amount", _DOUBLE), ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE), ("trip_type", _LONG), ("congestion_surcharge", _DOUBLE),
])

# The base licence is text such as B00009, so it is declared a string.
FHV_SCHEMA = _struct([
    ("dispatching_base_num", _STRING), ("pickup_datetime", _TS), ("dropOff_datetime", _TS),
    ("PULocationID", _LONG), ("DOLocationID", _LONG), ("SR_Flag", _LONG),
])

ZONE_SCHEMA = _struct([
    ("LocationID", _LONG), ("Borough", _STRING), ("Zone", _STRING), ("service_zone", _STRING),
])

SEED_SCHEMA = T.StructType([
    T.StructField("LocationID", MONEY, True),
    T.StructField("Borough", _STRING, True),
    T.StructField("Zone", _STRING, True),
    T.StructField("service_zone", _STRING, True),
])


@dataclass(frozen=True)
class Service:
    """Everything that differs between the trip services."""

    name: str          # 'yellow', 'green' or 'fhv'; also the file-name prefix
    label: str         # service_type value in the fact and mart
    schema: T.StructType
    pickup: str
    dropoff: str
    staged: bool       # whether staging models exist for the service

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


YELLOW = Service("yellow", "Yellow", YELLOW_SCHEMA, "tpep_pickup_datetime", "tpep_dropoff_datetime", True)
GREEN = Service("green", "Green", GREEN_SCHEMA, "lpep_pickup_datetime", "lpep_dropoff_datetime", True)
FHV = Service("fhv", "FHV", FHV_SCHEMA, "pickup_datetime", "dropOff_datetime", False)

SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV)}
TAXI_SERVICES = (GREEN, YELLOW)

# Staged trip layout shared by both taxi services, in output order.
STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]
