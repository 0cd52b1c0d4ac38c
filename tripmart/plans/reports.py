"""Report jobs over the trip fact and the revenue mart.

Each job runs one report operator on the fact.  ``fact_dir`` names a stored fact
to read; without one, the fact is derived from the raw tables.  The expected-result SQL beside each job
states the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import reports as r
from tripmart.operators.marts import monthly_zone_revenue as revenue_mart
from tripmart.operators.zones import dim_zones
from tripmart.plans.models import fact_rows
from tripmart.plans.sqltext import exact_mean, with_fact, with_mart
from tripmart.sources.tables import read_zones


def _mart(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    return revenue_mart(fact_rows(spark, data_dir, fact_dir))


def green_trip_type_mix(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Street-hail versus dispatched green trips per pickup month, with revenue."""
    return r.green_trip_type_mix(fact_rows(spark, data_dir, fact_dir))


GREEN_TRIP_TYPE_MIX_SQL = with_fact("""
, g AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, trip_type, count(*) AS trips,
               sum(total_amount) AS revenue
        FROM fact WHERE service_type = 'Green' GROUP BY 1, 2)
SELECT month, trip_type, trips, revenue,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY month) AS share FROM g
""")


def borough_monthly_revenue_rollup(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Revenue with subtotals per service, borough and month; service and month; month."""
    return r.borough_monthly_revenue_rollup(fact_rows(spark, data_dir, fact_dir))


BOROUGH_MONTHLY_REVENUE_ROLLUP_SQL = with_fact("""
, f AS (SELECT service_type, pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
               total_amount FROM fact)
SELECT 3 AS level, service_type, pickup_borough, month, count(*) AS trips, sum(total_amount) AS revenue
FROM f GROUP BY service_type, pickup_borough, month
UNION ALL
SELECT 2, service_type, NULL, month, count(*), sum(total_amount) FROM f GROUP BY service_type, month
UNION ALL
SELECT 1, NULL, NULL, month, count(*), sum(total_amount) FROM f GROUP BY month
""")


def zone_revenue_yoy(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """2020 against 2019 revenue per pickup zone, service and calendar month."""
    return r.zone_revenue_yoy(_mart(spark, data_dir, fact_dir))


ZONE_REVENUE_YOY_SQL = with_mart("""
SELECT revenue_zone, service_type, CAST(month(revenue_month) AS INTEGER) AS month_of_year,
  max(CASE WHEN year(revenue_month) = 2019 THEN revenue_monthly_total_amount END) AS revenue_2019,
  max(CASE WHEN year(revenue_month) = 2020 THEN revenue_monthly_total_amount END) AS revenue_2020,
  CASE WHEN max(CASE WHEN year(revenue_month) = 2019 THEN revenue_monthly_total_amount END) <> 0 THEN
    CAST(max(CASE WHEN year(revenue_month) = 2020 THEN revenue_monthly_total_amount END) AS DOUBLE)
    / CAST(max(CASE WHEN year(revenue_month) = 2019 THEN revenue_monthly_total_amount END) AS DOUBLE) - 1
  END AS change
FROM mart WHERE year(revenue_month) IN (2019, 2020) GROUP BY 1, 2, 3
""")


def top_revenue_zones_monthly(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """The five pickup zones with most revenue in each service and month."""
    return r.top_revenue_zones_monthly(_mart(spark, data_dir, fact_dir))


TOP_REVENUE_ZONES_MONTHLY_SQL = with_mart("""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_type, revenue_month
    ORDER BY revenue_monthly_total_amount DESC, revenue_zone ASC NULLS LAST) AS rn
  FROM mart WHERE revenue_month IS NOT NULL AND revenue_monthly_total_amount IS NOT NULL)
SELECT service_type, revenue_month, CAST(rn AS INTEGER) AS rank_in_month, revenue_zone,
  revenue_monthly_total_amount AS total, total_monthly_trips AS trips
FROM ranked WHERE rn <= 5
""")


def congestion_surcharge_monthly(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Congestion surcharge per service and pickup month, with trips charged."""
    return r.congestion_surcharge_monthly(fact_rows(spark, data_dir, fact_dir))


CONGESTION_SURCHARGE_MONTHLY_SQL = with_fact("""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
  count(*) FILTER (WHERE congestion_surcharge IS NULL) AS unknown_trips,
  sum(congestion_surcharge) AS surcharge
FROM fact GROUP BY 1, 2
""")


def zone_rank_in_borough(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Dense rank of pickup zones within their borough by monthly trips, with share."""
    return r.zone_rank_in_borough(fact_rows(spark, data_dir, fact_dir))


ZONE_RANK_IN_BOROUGH_SQL = with_fact("""
, a AS (SELECT pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
               pickup_locationid, count(*) AS trips
        FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT pickup_borough, month, pickup_locationid, trips,
  CAST(dense_rank() OVER (PARTITION BY pickup_borough, month ORDER BY trips DESC) AS INTEGER) AS zone_rank,
  CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY pickup_borough, month) AS borough_share
FROM a
""")


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Daily pickups per zone over 2019-2020 with a trailing seven-day total."""
    return r.rolling_7day_zone_trips(fact_rows(spark, data_dir, fact_dir))


ROLLING_7DAY_ZONE_TRIPS_SQL = with_fact("""
, d AS (SELECT pickup_locationid, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
        FROM fact WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
        GROUP BY 1, 2),
cal AS (SELECT CAST(x AS DATE) AS pickup_date
        FROM generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY) t(x)),
grid AS (SELECT z.pickup_locationid, c.pickup_date FROM (SELECT DISTINCT pickup_locationid FROM d) z, cal c),
full_ AS (SELECT g.pickup_locationid, g.pickup_date, coalesce(d.trips, 0) AS trips
          FROM grid g LEFT JOIN d USING (pickup_locationid, pickup_date))
SELECT pickup_locationid, pickup_date, CAST(trips AS BIGINT) AS trips,
  CAST(sum(trips) OVER (PARTITION BY pickup_locationid ORDER BY pickup_date
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM full_
""")


def daily_trip_counts(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Trips, passengers and revenue per service and pickup day."""
    return r.daily_trip_counts(fact_rows(spark, data_dir, fact_dir))


DAILY_TRIP_COUNTS_SQL = with_fact("""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(total_amount) AS revenue
FROM fact GROUP BY 1, 2
""")


def hourly_demand_profile(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Trips and mean distance per service, weekday and hour of pickup."""
    return r.hourly_demand_profile(fact_rows(spark, data_dir, fact_dir))


HOURLY_DEMAND_PROFILE_SQL = with_fact(f"""
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
  {exact_mean('trip_distance')} AS avg_distance
FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
""")


def borough_flow_matrix(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    return r.borough_flow_matrix(fact_rows(spark, data_dir, fact_dir))


BOROUGH_FLOW_MATRIX_SQL = with_fact(f"""
SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue,
  {exact_mean('trip_distance')} AS avg_distance
FROM fact GROUP BY 1, 2, 3
""")


def payment_mix_monthly(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Share of trips by payment kind per service and pickup month."""
    return r.payment_mix_monthly(fact_rows(spark, data_dir, fact_dir))


PAYMENT_MIX_MONTHLY_SQL = with_fact("""
, a AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
               payment_type_description, count(*) AS trips FROM fact GROUP BY 1, 2, 3)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, month) AS share FROM a
""")


def tip_rate_by_payment(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Tip as a fraction of fare per service and payment kind, positive fares only."""
    return r.tip_rate_by_payment(fact_rows(spark, data_dir, fact_dir))


TIP_RATE_BY_PAYMENT_SQL = with_fact("""
SELECT service_type, payment_type_description, count(*) AS trips,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
  CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM fact WHERE fare_amount > 0 GROUP BY 1, 2
""")


def trip_duration_stats(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Mean duration and impossible-duration counts per service and pickup month."""
    return r.trip_duration_stats(fact_rows(spark, data_dir, fact_dir))


TRIP_DURATION_STATS_SQL = with_fact("""
, d AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
               (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS m
        FROM fact WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
SELECT service_type, month, count(*) AS trips,
  avg(CASE WHEN m BETWEEN 0 AND 1440 THEN m END) AS avg_minutes,
  count(*) FILTER (WHERE m < 0) AS negative_trips, count(*) FILTER (WHERE m > 1440) AS over_day_trips
FROM d GROUP BY 1, 2
""")


def vendor_monthly_share(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Trips and market share of each vendor per service and pickup month."""
    return r.vendor_monthly_share(fact_rows(spark, data_dir, fact_dir))


VENDOR_MONTHLY_SHARE_SQL = with_fact("""
, a AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, vendorid,
               count(*) AS trips FROM fact GROUP BY 1, 2, 3)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type, month) AS share FROM a
""")


def ratecode_distance_profile(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Trips, mean distance and mean fare per service and rate code."""
    return r.ratecode_distance_profile(fact_rows(spark, data_dir, fact_dir))


RATECODE_DISTANCE_PROFILE_SQL = with_fact(f"""
SELECT service_type, ratecodeid, count(*) AS trips, {exact_mean('trip_distance')} AS avg_distance,
  {exact_mean('fare_amount')} AS avg_fare
FROM fact GROUP BY 1, 2
""")


def airport_trip_summary(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Monthly trips and revenue to and from airport zones per service."""
    return r.airport_trip_summary(fact_rows(spark, data_dir, fact_dir), dim_zones(read_zones(spark, data_dir)))


AIRPORT_TRIP_SUMMARY_SQL = with_fact("""
, air AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS id FROM taxi_zone_lookup WHERE service_zone = 'Airports'),
d AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, 'pickup' AS direction,
             total_amount FROM fact WHERE pickup_locationid IN (SELECT id FROM air)
      UNION ALL
      SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE), 'dropoff', total_amount
      FROM fact WHERE dropoff_locationid IN (SELECT id FROM air))
SELECT service_type, month, direction, count(*) AS trips, sum(total_amount) AS revenue FROM d GROUP BY 1, 2, 3
""")


def passenger_count_distribution(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Distribution of driver-entered passenger counts per service."""
    return r.passenger_count_distribution(fact_rows(spark, data_dir, fact_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = with_fact("""
, a AS (SELECT service_type, passenger_count, count(*) AS trips FROM fact GROUP BY 1, 2)
SELECT *, CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service_type) AS share FROM a
""")


def zone_pair_revenue_monthly(spark: SparkSession, data_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Monthly trips and revenue per pickup-dropoff zone pair, for sizing flows."""
    return r.zone_pair_revenue_monthly(fact_rows(spark, data_dir, fact_dir))


ZONE_PAIR_REVENUE_MONTHLY_SQL = with_fact(f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_zone, dropoff_zone,
  count(*) AS trips, sum(total_amount) AS revenue, {exact_mean('trip_distance')} AS avg_distance
FROM fact GROUP BY 1, 2, 3, 4
""")
