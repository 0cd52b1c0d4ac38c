"""Jobs for trip planning and fleet sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import travel
from tripmart.operators.routes import fastest_routes, legs
from tripmart.operators.waits import next_pickups
from tripmart.operators.zones import dim_zones
from tripmart.schemas import GREEN, YELLOW
from tripmart.sources.tables import read_trips, read_zones


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    yellow, green = (travel.timed_trips(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN))
    return yellow.unionByName(green)


_TRIPS_SQL = "WITH t AS (" + " UNION ALL ".join(
    f"(SELECT DISTINCT '{s.name}' AS service, VendorID, {s.pickup} AS a, {s.dropoff} AS b, PULocationID AS pu, DOLocationID AS dz "
    f"FROM {s.table} WHERE VendorID IS NOT NULL AND {s.dropoff} > {s.pickup} AND {s.dropoff} <= {s.pickup} + INTERVAL 24 HOUR)"
    for s in (YELLOW, GREEN)) + ")"


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times between every two zones by hour of day, for arrival estimates."""
    return travel.travel_times(_trips(spark, data_dir), dim_zones(read_zones(spark, data_dir)))


ZONE_TRAVEL_TIMES_SQL = _TRIPS_SQL + """
, z AS (SELECT CAST(LocationID AS BIGINT) AS id, Zone FROM taxi_zone_lookup WHERE Borough <> 'Unknown'),
m AS (SELECT pu, dz, CAST(hour(a) AS INTEGER) AS hour, (epoch_us(b) - epoch_us(a)) / 60000000.0 AS m FROM t)
SELECT pu AS pickup_locationid, dz AS dropoff_locationid, hour, any_value(p.Zone) AS pickup_zone, any_value(d.Zone) AS dropoff_zone,
  count(*) AS trips, median(m) AS median_minutes, list_extract(list(m ORDER BY m), CAST((9 * count(*) + 9) // 10 AS BIGINT)) AS slow_minutes
FROM m JOIN z p ON pu = p.id JOIN z d ON dz = d.id GROUP BY 1, 2, 3
"""


def fleet_peak_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at the same moment, per service and day, to size the fleet."""
    rows = sum(read_trips(spark, data_dir, s).count() for s in (YELLOW, GREEN))
    return travel.daily_peaks(_trips(spark, data_dir), rows)


FLEET_PEAK_DAILY_SQL = _TRIPS_SQL + """
, s AS (SELECT service, a, count(*) AS n FROM t GROUP BY 1, 2),
w AS (SELECT s.service, s.a, any_value(s.n) AS n, count(*) AS under_way
      FROM s JOIN t ON s.service = t.service AND t.a <= s.a AND t.b > s.a GROUP BY 1, 2)
SELECT service, CAST(a AS DATE) AS pickup_date, CAST(sum(n) AS BIGINT) AS trips, max(under_way) AS peak_trips,
  arg_min(a, (-under_way, a)) AS peak_time
FROM w GROUP BY 1, 2
"""


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each dropoff the next pickup follows in the same zone, to see where a free taxi finds its next passenger."""
    trips = _trips(spark, data_dir).where("pickup_locationid IS NOT NULL AND dropoff_locationid IS NOT NULL")
    return next_pickups(trips).withColumnsRenamed({"start": "pickup_datetime", "end": "dropoff_datetime"}).select(
        "service", "vendorid", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid", "next_pickup", "wait_minutes")


NEXT_PICKUP_WAIT_SQL = _TRIPS_SQL + """
, c AS (SELECT * FROM t WHERE pu IS NOT NULL AND dz IS NOT NULL), p AS (SELECT DISTINCT pu AS zone, a AS next_pickup FROM c)
SELECT service, VendorID AS vendorid, a AS pickup_datetime, b AS dropoff_datetime, pu AS pickup_locationid, dz AS dropoff_locationid, next_pickup,
  (epoch_us(next_pickup) - epoch_us(b)) / 60000000.0 AS wait_minutes
FROM c ASOF LEFT JOIN p ON c.dz = p.zone AND p.next_pickup >= c.b
"""


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest way between every two zones, over others where that beats the direct trip, for dispatch and trip planning."""
    return fastest_routes(legs(_trips(spark, data_dir), dim_zones(read_zones(spark, data_dir))))
