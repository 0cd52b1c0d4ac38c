"""Building blocks for expected-result SQL (DuckDB dialect) used to test the jobs.

The statements run over the raw tables registered as views under their own
names (``yellow_tripdata``, ``green_tripdata``, ``fhv_tripdata``,
``taxi_zone_lookup``) and state independently what each job returns.
"""

from __future__ import annotations

MONEY_SQL = "DECIMAL(38,9)"


def money(col: str) -> str:
    """Double to decimal(38,9) with NaN as NULL."""
    return f"CAST(CASE WHEN NOT isnan({col}) THEN {col} END AS {MONEY_SQL})"


def exact_mean(col: str) -> str:
    """Mean of a decimal(38,9) column rounded half away from zero to 9 decimals."""
    s = f"CAST(sum({col}) * 1000000000 AS HUGEINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) * 0.000000001 AS {MONEY_SQL}) END")


def trip_key(vendor: str, pickup: str) -> str:
    return (f"md5(coalesce(CAST({vendor} AS VARCHAR), '') || '-' || "
            f"coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S') || '+00', ''))")


PAYMENT_CASE = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END"
)

_ORDER_COLUMNS = [
    "ratecodeid", "pickup_locationid", "dropoff_locationid", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "congestion_surcharge",
]

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount", "congestion_surcharge"]


def staged_sql(table: str, prefix: str, has_trip_type: bool, by_file: bool = False) -> str:
    """Staging: vendor filter, one row per (vendor, pickup), cast, key and decode.

    The survivor of a key is the row first in layout order of the raw values,
    ascending, NULLs last.  With ``by_file`` each monthly file is staged on its
    own and ``source_file`` leads the output.
    """
    file_col = "source_file, " if by_file else ""
    trip_type = "trip_type" if has_trip_type else "CAST(1 AS BIGINT)"
    raw_money = ", ".join(_MONEY)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in _ORDER_COLUMNS)
    money_cols = ",\n  ".join(f"{money(c)} AS {c}" for c in _MONEY if c != "congestion_surcharge")
    return f"""
WITH typed AS (
  SELECT {file_col}VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
    DOLocationID AS dropoff_locationid, {prefix}_pickup_datetime AS pickup_datetime,
    {prefix}_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
    trip_distance, {trip_type} AS trip_type, payment_type, {raw_money}
  FROM {table} WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {file_col}vendorid, pickup_datetime ORDER BY {order}) AS rn
  FROM typed
)
SELECT {file_col}{trip_key('vendorid', 'pickup_datetime')} AS tripid, vendorid, ratecodeid, pickup_locationid,
  dropoff_locationid, pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
  {money('trip_distance')} AS trip_distance, trip_type,
  {money_cols},
  payment_type, {PAYMENT_CASE} AS payment_type_description, {money('congestion_surcharge')} AS congestion_surcharge
FROM ranked WHERE rn = 1
"""


STAGED_GREEN_SQL = staged_sql("green_tripdata", "lpep", True)
STAGED_YELLOW_SQL = staged_sql("yellow_tripdata", "tpep", False)

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS DECIMAL(38,9)) AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zone_lookup
"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGED_YELLOW_SQL})
), zones AS (
  SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown'
)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
  t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount, t.extra,
  t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid
"""


def with_fact(select: str) -> str:
    """A statement over the fact, available as ``fact``."""
    return f"WITH fact AS ({FACT_TRIPS_SQL})\n{select}"


def mart_sql(fact_sql: str) -> str:
    """The revenue mart over any statement producing fact rows."""
    return f"""WITH fact AS ({fact_sql})
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
  sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
  sum(tolls_amount) AS revenue_monthly_tolls_amount,
  sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  sum(total_amount) AS revenue_monthly_total_amount,
  sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
  count(tripid) AS total_monthly_trips, avg(passenger_count) AS avg_montly_passenger_count,
  {exact_mean('trip_distance')} AS avg_montly_trip_distance
FROM fact GROUP BY 1, 2, 3
"""


MONTHLY_ZONE_REVENUE_SQL = mart_sql(FACT_TRIPS_SQL)


def with_mart(select: str) -> str:
    """A statement over the revenue mart, available as ``mart``."""
    return f"WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL})\n{select}"


def _check_rows(model: str, view: str) -> list[str]:
    dropoff_severity = "error" if model == "stg_green_tripdata" else "warn"
    orphan = ("(SELECT count(*) FROM {v} WHERE {c} IS NOT NULL "
              "AND {c} NOT IN (SELECT LocationID FROM taxi_zone_lookup))")
    return [
        f"SELECT '{model}', 'tripid', 'unique', 'warn', (SELECT count(*) FROM (SELECT tripid FROM {view} "
        f"WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))",
        f"SELECT '{model}', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM {view} WHERE tripid IS NULL)",
        f"SELECT '{model}', 'pickup_locationid', 'relationships', 'warn', "
        + orphan.format(v=view, c="pickup_locationid"),
        f"SELECT '{model}', 'dropoff_locationid', 'relationships', '{dropoff_severity}', "
        + orphan.format(v=view, c="dropoff_locationid"),
        f"SELECT '{model}', 'payment_type', 'accepted_values', 'warn', (SELECT count(DISTINCT payment_type) "
        f"FROM {view} WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))",
    ]


STAGING_CHECK_REPORT_SQL = f"""
WITH g AS ({STAGED_GREEN_SQL}), y AS ({STAGED_YELLOW_SQL}),
checks(model, column_name, check_name, severity, failures) AS (
  {' UNION ALL '.join(_check_rows('stg_green_tripdata', 'g') + _check_rows('stg_yellow_tripdata', 'y'))}
)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
"""

STAGE_TEST_RUN_SAMPLE_SQL = f"""
SELECT * FROM (SELECT 'Green' AS service_type, tripid, vendorid, pickup_datetime, total_amount
               FROM ({STAGED_GREEN_SQL}) ORDER BY tripid LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'Yellow' AS service_type, tripid, vendorid, pickup_datetime, total_amount
               FROM ({STAGED_YELLOW_SQL}) ORDER BY tripid LIMIT 100)
"""
