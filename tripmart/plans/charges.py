"""Job that reconciles the charges of trips with their recorded totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.charges import charge_summary, with_implied_fare
from tripmart.plans.models import build_fact_trips
from tripmart.plans.sqltext import with_fact
from tripmart.session import fresh_work_dir
from tripmart.sources.warehouse import publish_table, read_fact


def reconcile_trip_charges(spark: SparkSession, data_dir: str, fact_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """How far fares that don't fit their trip's total distort each month's fare revenue.

    Trips that are off are written to ``off_trips`` in ``out_dir``, with recorded and implied fare, and the returned summary to
    ``charge_summary``.  The fact is built first where ``fact_dir`` names none.
    """
    out_dir = out_dir or fresh_work_dir(spark, "charges")
    fact = read_fact(spark, fact_dir) if fact_dir else build_fact_trips(spark, data_dir, f"{out_dir}/fact_trips")
    judged = with_implied_fare(fact)
    publish_table(judged.where("off").drop("off").withColumnRenamed("fare_amount", "recorded_fare"), f"{out_dir}/off_trips")
    return publish_table(charge_summary(judged).orderBy(F.col("service_type"), F.col("month")), f"{out_dir}/charge_summary")


RECONCILE_TRIP_CHARGES_SQL = with_fact("""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE implied IS NULL) AS unjudged_trips, count(*) FILTER (WHERE abs(fare_amount - implied) > 0.01) AS off_trips,
  sum(fare_amount) FILTER (WHERE implied IS NOT NULL) AS recorded_fare, sum(implied) AS implied_fare
FROM (SELECT *, CASE WHEN fare_amount IS NOT NULL THEN total_amount - extra - mta_tax - tip_amount - tolls_amount - improvement_surcharge
                - coalesce(congestion_surcharge, 0) END AS implied FROM fact)
GROUP BY 1, 2
""")
