"""Job that brings for-hire trips into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start
from tripmart.operators.fhv import fhv_fact, fhv_monthly_mart
from tripmart.operators.zones import dim_zones
from tripmart.schemas import FHV
from tripmart.session import fresh_work_dir
from tripmart.sources.tables import conform, read_trips, read_zones
from tripmart.sources.warehouse import publish_table


def fhv_fact_and_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For-hire trips between known zones and their monthly mart, both rebuilt in full in ``out_dir``; returns the mart."""
    out_dir = out_dir or fresh_work_dir(spark, "fhv")
    fact = fhv_fact(conform(read_trips(spark, data_dir, FHV), FHV.schema), dim_zones(read_zones(spark, data_dir)))
    fact = fact.withColumn("pickup_month", month_start("pickup_datetime")).hint("rebalance", "pickup_month")
    stored = publish_table(fact, f"{out_dir}/fact_fhv_trips", ["pickup_month"])
    return publish_table(fhv_monthly_mart(stored.drop("pickup_month")).orderBy(F.col("month")), f"{out_dir}/dm_monthly_zone_fhv")


FHV_FACT_AND_MART_SQL = r"""
WITH t AS (
  SELECT DISTINCT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, pickup_datetime, dropOff_datetime,
    PULocationID, DOLocationID, SR_Flag
  FROM fhv_tripdata),
z AS (SELECT CAST(LocationID AS BIGINT) AS id, Zone FROM taxi_zone_lookup WHERE Borough <> 'Unknown')
SELECT p.Zone AS pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips, count(DISTINCT base) AS bases
FROM t JOIN z p ON PULocationID = p.id JOIN z d ON DOLocationID = d.id GROUP BY 1, 2
"""
