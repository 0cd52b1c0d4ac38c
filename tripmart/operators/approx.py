"""Approximate and sampled summaries: sketches in place of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-key estimate.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keys(df: DataFrame, service: str, pickup: str) -> DataFrame:
    """Exact rows and HLL++ distinct (vendor, pickup) keys per monthly file.

    A NULL pickup is a value of the key (the struct is never NULL).  The
    estimate is capped at the row count, which is a hard upper bound.
    """
    rows = df.where(F.col("VendorID").isNotNull())
    key = F.struct(F.col("VendorID"), F.col(pickup))
    agg = rows.groupBy(F.lit(service).alias("service"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_keys"))
    return agg.withColumn("approx_keys", F.least("approx_keys", "rows").cast("long"))


def distance_quantiles(fact: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile trip distance per service and pickup borough.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; every returned value is one of the group's values.
    """
    rows = fact.where(F.col("trip_distance").isNotNull())
    q = F.percentile_approx(F.col("trip_distance").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("service_type", "pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select("service_type", "pickup_borough", "trips", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_zone_pairs(frames: list[DataFrame], k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup, dropoff) zone pairs.

    Counts are exact: partial aggregation keeps one counter per pair and task
    (pairs are bounded by the zone-id domain, not by trips) and the top ``k``
    is taken per partition before the final merge.
    """
    pairs = None
    for df in frames:
        p = df.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
            "PULocationID", "DOLocationID")
        pairs = p if pairs is None else pairs.unionByName(p)
    counts = pairs.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    top = counts.orderBy(F.col("est_trips").desc(), "PULocationID", "DOLocationID").limit(k)
    w = Window.orderBy(F.col("est_trips").desc(), "PULocationID", "DOLocationID")
    return top.select(F.row_number().over(w).cast("int").alias("rank_est"), "PULocationID", "DOLocationID",
                      "est_trips")


def stratified_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's key and the seed, so it does not depend
    on partitioning or task order; every (service, month) stratum is sampled
    at the same rate, which is what drawing separately per stratum means here.
    """
    h = F.xxhash64(F.col("service_type"), F.col("tripid"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return fact.where(u < fraction).select("service_type", "tripid", "pickup_datetime", "pickup_locationid",
                                          "total_amount")
