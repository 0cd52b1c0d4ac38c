"""Feed-health and raw-table report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality as q
from tripmart.plans.sqltext import PAYMENT_CASE, money, trip_key
from tripmart.schemas import FHV, GREEN, YELLOW
from tripmart.session import fresh_work_dir
from tripmart.sources.tables import read_trips, read_zones


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stray_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows picked up before, after, or without a date in the file's month."""
    return _union([q.stray_rows(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN, FHV)])


def _stray_sql(svc) -> str:
    start = "CAST(CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS TIMESTAMP)"
    return (f"SELECT '{svc.name}' AS service, source_file, count(*) AS rows, "
            f"count(*) FILTER (WHERE {svc.pickup} < {start}) AS earlier_rows, "
            f"count(*) FILTER (WHERE {svc.pickup} >= {start} + INTERVAL 1 MONTH) AS later_rows, "
            f"count(*) FILTER (WHERE {svc.pickup} IS NULL) AS null_pickup_rows "
            f"FROM {svc.table} GROUP BY source_file")


STRAY_ROW_REPORT_SQL = " UNION ALL ".join(_stray_sql(s) for s in (YELLOW, GREEN, FHV))


def trip_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible raw taxi records per service, file and kind of anomaly."""
    zones = read_zones(spark, data_dir)
    return _union([q.anomaly_counts(read_trips(spark, data_dir, s), s, zones) for s in (YELLOW, GREEN)])


def _anomaly_sql(svc) -> str:
    p, d = svc.pickup, svc.dropoff
    ids = "(SELECT LocationID FROM taxi_zone_lookup)"
    conds = {
        "negative_fare": "fare_amount < 0",
        "zero_distance": "trip_distance = 0",
        "dropoff_before_pickup": f"{p} IS NOT NULL AND {d} IS NOT NULL AND {d} < {p}",
        "over_day": f"(epoch_us({d}) - epoch_us({p})) > 86400000000",
        "out_of_range": f"{p} IS NOT NULL AND CAST({p} AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'",
        "orphan_zone": f"(PULocationID IS NOT NULL AND PULocationID NOT IN {ids}) OR "
                       f"(DOLocationID IS NOT NULL AND DOLocationID NOT IN {ids})",
        "null_vendor": "VendorID IS NULL",
    }
    parts = [f"SELECT '{svc.name}' AS service, source_file, '{n}' AS anomaly, count(*) AS rows "
             f"FROM {svc.table} WHERE coalesce({c}, false) GROUP BY source_file" for n, c in conds.items()]
    return " UNION ALL ".join(parts)


TRIP_ANOMALY_FLAGS_SQL = " UNION ALL ".join(_anomaly_sql(s) for s in (YELLOW, GREEN))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw taxi rows into accepted and quarantined tables; count rows per reason.

    The accepted rows and the rejected rows with their reason go to separate
    tables, each in one scan with map-side joins.  The counts are read back from the written tables.
    """
    out_dir = out_dir or fresh_work_dir(spark, "quarantine")
    zones = read_zones(spark, data_dir)
    counts = []
    for svc in (YELLOW, GREEN):
        flagged = q.quarantine_reason(read_trips(spark, data_dir, svc), zones)
        accepted_path, quarantine_path = f"{out_dir}/{svc.name}/accepted", f"{out_dir}/{svc.name}/quarantine"
        flagged.where(F.col("reason") == "accepted").drop("reason").write.mode("overwrite").parquet(accepted_path)
        flagged.where(F.col("reason") != "accepted").write.mode("overwrite").parquet(quarantine_path)
        accepted = spark.read.parquet(accepted_path).groupBy(F.lit("accepted").alias("reason")).count()
        rejected = spark.read.parquet(quarantine_path).groupBy("reason").count()
        counts.append(accepted.unionByName(rejected).select(
            F.lit(svc.name).alias("service"), "reason", F.col("count").alias("rows")))
    return _union(counts)


def _quarantine_sql(svc) -> str:
    ids = "(SELECT LocationID FROM taxi_zone_lookup)"
    reason = ("CASE WHEN VendorID IS NULL THEN 'null_vendor' "
              f"WHEN PULocationID IS NOT NULL AND PULocationID NOT IN {ids} THEN 'orphan_pickup' "
              f"WHEN DOLocationID IS NOT NULL AND DOLocationID NOT IN {ids} THEN 'orphan_dropoff' "
              "WHEN payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) THEN 'bad_payment' "
              "ELSE 'accepted' END")
    return f"SELECT '{svc.name}' AS service, {reason} AS reason, count(*) AS rows FROM {svc.table} GROUP BY 2"


QUARANTINE_INVALID_TRIPS_SQL = " UNION ALL ".join(_quarantine_sql(s) for s in (YELLOW, GREEN))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are exact copies of another row, per service and monthly file."""
    return _union([q.exact_duplicates(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN, FHV)])


EXACT_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS service, source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies "
    f"FROM (SELECT *, count(*) AS copies FROM {s.table} GROUP BY ALL) GROUP BY source_file"
    for s in (YELLOW, GREEN, FHV))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of every trip table per monthly file."""
    return _union([q.null_profile(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN, FHV)])


def _null_sql(svc) -> str:
    cols = svc.columns
    parts = [f"SELECT '{svc.name}' AS service, source_file, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
             f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) AS null_share "
             f"FROM {svc.table} GROUP BY source_file" for c in cols]
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_null_sql(s) for s in (YELLOW, GREEN, FHV))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor and pickup keys shared by differing rows, per service and pickup month."""
    return _union([q.key_collisions(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN)])


def _collision_sql(svc) -> str:
    return f"""SELECT '{svc.name}' AS service, CAST(date_trunc('month', {svc.pickup}) AS DATE) AS month,
  count(*) AS colliding_keys, CAST(sum(rows) AS BIGINT) AS rows_in_collisions,
  CAST(sum(versions) AS BIGINT) AS distinct_versions
FROM (SELECT VendorID, {svc.pickup}, count(*) AS versions, sum(copies) AS rows
      FROM (SELECT *, count(*) AS copies FROM {svc.table} WHERE VendorID IS NOT NULL GROUP BY ALL)
      GROUP BY VendorID, {svc.pickup} HAVING count(*) > 1)
GROUP BY 2"""


KEY_COLLISION_REPORT_SQL = " UNION ALL ".join(_collision_sql(s) for s in (YELLOW, GREEN))


def trip_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip key of every distinct (service, vendor, pickup) pair in the raw taxi tables."""
    return _union([q.surrogate_keys(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN)])


TRIP_SURROGATE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS service, vendorid, pickup_datetime, {trip_key('vendorid', 'pickup_datetime')} AS tripid "
    f"FROM (SELECT DISTINCT VendorID AS vendorid, {s.pickup} AS pickup_datetime FROM {s.table})"
    for s in (YELLOW, GREEN))


def payment_type_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw taxi trips per payment code, with the code's description."""
    return q.payment_decode([read_trips(spark, data_dir, s) for s in (YELLOW, GREEN)])


PAYMENT_TYPE_DECODE_SQL = f"""
SELECT payment_type, {PAYMENT_CASE} AS payment_type_description, count(*) AS trips
FROM (SELECT payment_type FROM yellow_tripdata UNION ALL SELECT payment_type FROM green_tripdata)
GROUP BY payment_type
"""


def airport_fee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport fee collected per pickup month from raw yellow trips."""
    return q.airport_fees(read_trips(spark, data_dir, YELLOW))


AIRPORT_FEE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE airport_fee > 0) AS fee_trips, count(*) FILTER (WHERE airport_fee IS NULL) AS unknown_fee_trips,
  sum({money('airport_fee')}) AS fees
FROM yellow_tripdata GROUP BY 1
"""


def cross_service_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pickups per zone and day for yellow, green and for-hire side by side."""
    frames = {s.name: (read_trips(spark, data_dir, s), s.pickup) for s in (YELLOW, GREEN, FHV)}
    return q.cross_service_demand(frames)


CROSS_SERVICE_ZONE_DEMAND_SQL = """
WITH u AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS d, 'yellow' AS s FROM yellow_tripdata
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  UNION ALL SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE), 'green' FROM green_tripdata
    WHERE lpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  UNION ALL SELECT PULocationID, CAST(pickup_datetime AS DATE), 'fhv' FROM fhv_tripdata
    WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL)
SELECT PULocationID, d AS pickup_date, count(*) FILTER (WHERE s = 'yellow') AS yellow_trips,
  count(*) FILTER (WHERE s = 'green') AS green_trips, count(*) FILTER (WHERE s = 'fhv') AS fhv_trips,
  count(*) AS total_trips
FROM u GROUP BY 1, 2
"""


def fhv_base_daily_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dispatches per for-hire base, base numbers normalised for case and padding."""
    return q.fhv_base_daily(read_trips(spark, data_dir, FHV))


FHV_BASE_DAILY_DISPATCHES_SQL = r"""
SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base,
  CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
FROM fhv_tripdata WHERE pickup_datetime IS NOT NULL AND dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""


def fhv_shared_ride_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of for-hire trips flagged as shared rides."""
    return q.fhv_shared_share(read_trips(spark, data_dir, FHV))


FHV_SHARED_RIDE_SHARE_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
  CAST(count(*) FILTER (WHERE SR_Flag = 1) AS DOUBLE) / count(*) AS share
FROM fhv_tripdata GROUP BY 1
"""


def fhv_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per pickup and dropoff zone pair, with zone and borough names."""
    return q.fhv_flows(read_trips(spark, data_dir, FHV), read_zones(spark, data_dir))


FHV_ZONE_FLOWS_SQL = """
SELECT f.PULocationID, f.DOLocationID, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
  d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, f.trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS trips FROM fhv_tripdata
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2) f
LEFT JOIN taxi_zone_lookup p ON f.PULocationID = p.LocationID
LEFT JOIN taxi_zone_lookup d ON f.DOLocationID = d.LocationID
"""


def fhv_zone_relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire pickup and dropoff ids missing from the zone lookup, with row counts."""
    return q.fhv_orphan_zones(read_trips(spark, data_dir, FHV), read_zones(spark, data_dir))


FHV_ZONE_RELATIONSHIP_CHECK_SQL = """
SELECT 'PULocationID' AS column_name, PULocationID AS orphan_id, count(*) AS rows FROM fhv_tripdata
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zone_lookup) GROUP BY 2
UNION ALL
SELECT 'DOLocationID', DOLocationID, count(*) FROM fhv_tripdata
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zone_lookup) GROUP BY 2
"""


def late_row_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, its rows picked up in other months, by pickup month.

    These are the months an incremental refresh must recompute when the file
    lands; NULL stands for rows without a pickup time.
    """
    return _union([q.late_row_backlog(read_trips(spark, data_dir, s), s) for s in (YELLOW, GREEN, FHV)])


LATE_ROW_BACKLOG_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS service, source_file, CAST(date_trunc('month', {s.pickup}) AS DATE) AS pickup_month, "
    f"count(*) AS rows FROM {s.table} WHERE {s.pickup} IS NULL "
    f"OR strftime({s.pickup}, '%Y-%m') <> regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) GROUP BY 2, 3"
    for s in (YELLOW, GREEN, FHV))
