"""Reports over the trip fact and the revenue mart.

Every report is one aggregation over the fact (partial aggregation before
the shuffle, so hot zones or months do not skew).  Shares and ranks are
windows over the aggregated rows, whose number is bounded by zones, months
and codes, not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import exact_mean
from tripmart.functions.timefuncs import duration_minutes, month_start, pickup_date, weekday_iso
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import zone_id_key
from tripmart.schemas import MONEY


def _share(trips_col: str, *partition: str):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (F.col(trips_col) / F.sum(trips_col).over(w)).cast("double")


def revenue_sum(col: str = "total_amount"):
    return F.sum(col).cast(MONEY)


def green_trip_type_mix(fact: DataFrame) -> DataFrame:
    green = fact.where(F.col("service_type") == "Green")
    agg = green.groupBy(month_start("pickup_datetime").alias("month"), "trip_type").agg(
        F.count(F.lit(1)).alias("trips"), revenue_sum().alias("revenue"))
    return agg.withColumn("share", _share("trips", "month"))


def borough_monthly_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Subtotals per (service, borough, month), (service, month) and month.

    One grouping-sets aggregation: the fact is read once and the three levels
    come out of the same shuffle; ``level`` tells subtotal rows from real NULLs.
    """
    base = fact.select("service_type", "pickup_borough",
                       month_start("pickup_datetime").alias("month"), "total_amount")
    agg = base.groupingSets(
        [["service_type", "pickup_borough", "month"], ["service_type", "month"], ["month"]],
        "service_type", "pickup_borough", "month",
    ).agg(F.count(F.lit(1)).alias("trips"), revenue_sum().alias("revenue"),
          F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 2, 2).otherwise(1).cast("int")
    return agg.select(level.alias("level"), "service_type", "pickup_borough", "month", "trips", "revenue")


def zone_revenue_yoy(mart: DataFrame) -> DataFrame:
    years = mart.where(F.year("revenue_month").isin(2019, 2020))
    year = F.year("revenue_month")
    agg = years.groupBy("revenue_zone", "service_type",
                        F.month("revenue_month").cast("int").alias("month_of_year")).agg(
        F.max(F.when(year == 2019, F.col("revenue_monthly_total_amount"))).alias("revenue_2019"),
        F.max(F.when(year == 2020, F.col("revenue_monthly_total_amount"))).alias("revenue_2020"),
    )
    change = F.when(F.col("revenue_2019") != 0,
                    F.col("revenue_2020").cast("double") / F.col("revenue_2019").cast("double") - 1)
    return agg.withColumn("change", change.cast("double"))


def top_revenue_zones_monthly(mart: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` pickup zones by total revenue per service and month."""
    rows = mart.where(F.col("revenue_month").isNotNull() & F.col("revenue_monthly_total_amount").isNotNull())
    w = Window.partitionBy("service_type", "revenue_month").orderBy(
        F.col("revenue_monthly_total_amount").desc(), F.col("revenue_zone").asc_nulls_last())
    ranked = rows.withColumn("rank_in_month", F.row_number().over(w)).where(F.col("rank_in_month") <= k)
    return ranked.select("service_type", "revenue_month", F.col("rank_in_month").cast("int"), "revenue_zone",
                         F.col("revenue_monthly_total_amount").alias("total"),
                         F.col("total_monthly_trips").alias("trips"))


def congestion_surcharge_monthly(fact: DataFrame) -> DataFrame:
    cs = F.col("congestion_surcharge")
    return fact.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(cs > 0).alias("charged_trips"),
        F.count_if(cs.isNull()).alias("unknown_trips"),
        revenue_sum("congestion_surcharge").alias("surcharge"),
    )


def zone_rank_in_borough(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    agg = rows.groupBy("pickup_borough", month_start("pickup_datetime").alias("month"),
                       "pickup_locationid").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_borough", "month").orderBy(F.col("trips").desc())
    return agg.select("pickup_borough", "month", "pickup_locationid", "trips",
                      F.dense_rank().over(w).cast("int").alias("zone_rank"),
                      _share("trips", "pickup_borough", "month").alias("borough_share"))


def rolling_7day_zone_trips(fact: DataFrame, start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Daily pickups per zone over a full calendar, with a trailing 7-day total.

    Each day with pickups also makes the empty days up to the next one, and a zone's
    first day those before it, so trips are read once.  The trailing sum is a
    window of seven rows inside one zone, which has no more rows than the calendar has days.
    """
    day = pickup_date("pickup_datetime")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = fact.where(day.between(lo, hi))
    daily = in_range.groupBy("pickup_locationid", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = Window.partitionBy("pickup_locationid").orderBy("day")
    first = F.when(F.lag("day").over(days).isNull(), lo).otherwise(F.col("day"))
    last = F.coalesce(F.date_sub(F.lead("day").over(days), 1), hi)
    spans = daily.select("pickup_locationid", "day", "n", first.alias("first"), last.alias("last"))
    full = spans.select("pickup_locationid", "day", "n", F.explode(F.sequence("first", "last")).alias("pickup_date"))
    full = full.select("pickup_locationid", "pickup_date",
                       F.when(F.col("pickup_date") == F.col("day"), F.col("n")).otherwise(0).cast("long").alias("trips"))
    w = Window.partitionBy("pickup_locationid").orderBy("pickup_date").rowsBetween(-6, 0)
    return full.select("pickup_locationid", "pickup_date", "trips",
                       F.sum("trips").over(w).cast("long").alias("trips_7d"))


def daily_trip_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type", pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        revenue_sum().alias("revenue"),
    )


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy("service_type", weekday_iso("pickup_datetime").cast("int").alias("weekday"),
                        F.hour("pickup_datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), exact_mean("trip_distance").alias("avg_distance"))


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), revenue_sum().alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"))


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("service_type", month_start("pickup_datetime").alias("month"),
                       "payment_type_description").agg(F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", _share("trips", "service_type", "month"))


def tip_rate_by_payment(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("fare_amount") > 0)
    agg = rows.groupBy("service_type", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.sum("tip_amount").alias("_tips"), F.sum("fare_amount").alias("_fares"))
    rate = (F.col("_tips").cast("double") / F.col("_fares").cast("double")).alias("tip_rate")
    return agg.select("service_type", "payment_type_description", "trips", "tipped_trips", rate)


def trip_duration_stats(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime")
    rows = rows.select("service_type", month_start("pickup_datetime").alias("month"), minutes.alias("m"))
    return rows.groupBy("service_type", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(F.col("m").between(0, 1440), F.col("m"))).cast("double").alias("avg_minutes"),
        F.count_if(F.col("m") < 0).alias("negative_trips"),
        F.count_if(F.col("m") > 1440).alias("over_day_trips"),
    )


def vendor_monthly_share(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("service_type", month_start("pickup_datetime").alias("month"), "vendorid").agg(
        F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", _share("trips", "service_type", "month"))


def ratecode_distance_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type", "ratecodeid").agg(
        F.count(F.lit(1)).alias("trips"), exact_mean("trip_distance").alias("avg_distance"),
        exact_mean("fare_amount").alias("avg_fare"))


def airport_trip_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips to and from airport zones; a trip between two airports counts in both."""
    airports = broadcast_if_small(
        dim.where(F.col("service_zone") == "Airports")
           .select(zone_id_key("locationid").alias("airport_id")).distinct())
    pu = airports.select(F.col("airport_id").alias("pu_airport"))
    do = airports.select(F.col("airport_id").alias("do_airport"))
    flagged = (fact.join(pu, fact["pickup_locationid"] == pu["pu_airport"], "left")
                   .join(do, F.col("dropoff_locationid") == do["do_airport"], "left"))
    directions = F.filter(F.array(F.when(F.col("pu_airport").isNotNull(), F.lit("pickup")),
                                  F.when(F.col("do_airport").isNotNull(), F.lit("dropoff"))),
                          lambda d: d.isNotNull())
    exploded = flagged.select("service_type", month_start("pickup_datetime").alias("month"),
                              F.explode(directions).alias("direction"), "total_amount")
    return exploded.groupBy("service_type", "month", "direction").agg(
        F.count(F.lit(1)).alias("trips"), revenue_sum().alias("revenue"))


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("service_type", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return agg.withColumn("share", _share("trips", "service_type"))


def zone_pair_revenue_monthly(fact: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean distance per service, pickup month and (pickup, dropoff) zone name."""
    return fact.groupBy("service_type", month_start("pickup_datetime").alias("month"), "pickup_zone",
                        "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), revenue_sum().alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"))
