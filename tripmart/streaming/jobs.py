"""Streaming queries: partitioned ingest, hourly zone counts, key dedup, monthly revenue.

Each ``start_*`` function starts a query that processes what has landed and
returns the ``StreamingQuery``; with ``once=True`` it stops when the backlog
is done (``availableNow``), which is how a scheduled run or a restart uses it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.keys import trip_key
from tripmart.functions.money import to_money
from tripmart.functions.timefuncs import month_start, pickup_date
from tripmart.operators.upsert import upsert_partitions
from tripmart.schemas import MONEY, Service
from tripmart.session import path_exists
from tripmart.sources.tables import conform
from tripmart.streaming.landing import landing_sink


MONTH_TASKS = 4  # tasks that keep totals by month: there are a few hundred at most
HOUR_TASKS = 24  # tasks that keep totals by zone and hour: a year has about two million


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def _start_with_tasks(spark: SparkSession, writer, once: bool, most: int) -> StreamingQuery:
    """Start a query whose state is kept by ``most`` tasks, or by the session's number of shuffle partitions if that is less.

    Each batch opens and stores the state of every task, so their number should follow the totals that are kept, not the trips.
    The query keeps the number that its checkpoint was begun with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(most, int(before)))
    try:
        return _trigger(writer, once).start()
    finally:
        spark.conf.set(setting, before)


def start_trip_ingest(stream: DataFrame, service: Service, table_dir: str, checkpoint_dir: str,
                      once: bool = True) -> StreamingQuery:
    """Append conformed rows to the service's table partitioned by pickup day.

    Each batch's files move into the table once, also when a batch runs again after a stop (see ``landing``).  The table is an
    ordinary folder of Parquet files: anything may read it, and compaction may merge its files between two runs.
    """
    rows = conform(stream, service.schema).withColumn("pickup_date", pickup_date(service.pickup))
    writer = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
                  .foreachBatch(landing_sink(table_dir, f"{checkpoint_dir}/landed", ["pickup_date"])))
    return _trigger(writer, once).start()


def hour_start(c: str):
    col = F.col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def taxi_pickups(streams: Mapping[str, tuple[DataFrame, Service]]) -> DataFrame:
    """Union of taxi streams in one layout: service, vendor, pickup, zone, total."""
    out = None
    for name, (df, svc) in streams.items():
        part = df.select(F.lit(name).alias("service"), F.col("VendorID").alias("vendorid"),
                         F.col(svc.pickup).alias("pickup_datetime"), "PULocationID", "total_amount")
        out = part if out is None else out.unionByName(part)
    return out


def _upsert_sink(table_dir: str, key: list[str], partition_cols: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.sparkSession, table_dir, batch, key, partition_cols)
    return sink


def start_zone_hourly_counts(streams: Mapping[str, tuple[DataFrame, Service]], table_dir: str,
                             checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Pickups per (zone, clock hour) per service, kept current in a stored table.

    The aggregation keeps running totals in checkpointed state without a
    watermark, so a row counts in its own hour however late it arrives.  Each
    micro-batch emits the groups it changed with their full totals, and those
    replace the stored rows (upsert by key within the touched months), which
    makes a replayed batch harmless.
    """
    rows = taxi_pickups(streams).where(F.col("vendorid").isNotNull() & F.col("pickup_datetime").isNotNull()
                                       & F.col("PULocationID").isNotNull())
    counts = [F.count_if(F.col("service") == n).alias(f"{n}_trips") for n in streams]
    agg = rows.groupBy("PULocationID", hour_start("pickup_datetime").alias("hour_start")).agg(
        *counts, F.count(F.lit(1)).alias("trips"))
    agg = agg.withColumn("month", F.substring(F.to_date("hour_start").cast("string"), 1, 7))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_upsert_sink(table_dir, ["PULocationID", "hour_start"], ["month"])))
    return _start_with_tasks(agg.sparkSession, writer, once, HOUR_TASKS)


SPREAD = 64  # state keys that the trips without pickup time of a vendor are spread over


def _first_undated(table_dir: str, sink):
    """``sink`` behind a check that lets a vendor's key without pickup time through once; a batch holds few of them."""
    def checked(batch: DataFrame, batch_id: int) -> None:
        spark, undated = batch.sparkSession, F.col("pickup_datetime").isNull()
        new = batch.where(undated).dropDuplicates(["tripid", "service"])
        if path_exists(spark, table_dir):
            known = spark.read.schema(batch.schema).parquet(table_dir).where(undated).select("service", "tripid")
            new = new.join(known, ["service", "tripid"], "left_anti").select(*batch.columns)
        sink(batch.where(~undated).unionByName(new), batch_id)
    return checked


def start_trip_dedup(streams: Mapping[str, tuple[DataFrame, Service]], table_dir: str, checkpoint_dir: str,
                     once: bool = True) -> StreamingQuery:
    """Emit each (service, vendor, pickup) key once, the first time it arrives.

    Seen keys live in checkpointed state with no expiry, so a repeat is dropped however late it comes.  All trips of a
    vendor without pickup time share one key; they are spread over several state keys, and the table
    itself shows whether their key was emitted before.
    """
    rows = taxi_pickups(streams).where(F.col("vendorid").isNotNull())
    part = F.when(F.col("pickup_datetime").isNull(), F.pmod(F.xxhash64("PULocationID", "total_amount"), F.lit(SPREAD)))
    first = rows.withColumn("part", part).dropDuplicates(["service", "vendorid", "pickup_datetime", "part"])
    out = first.select("service", "vendorid", "pickup_datetime",
                       trip_key("vendorid", "pickup_datetime").alias("tripid"))
    sink = _first_undated(table_dir, landing_sink(table_dir, f"{checkpoint_dir}/landed", []))
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return _trigger(writer, once).start()


def start_monthly_revenue(streams: Mapping[str, tuple[DataFrame, Service]], table_dir: str,
                          checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running trips and exact revenue per (service, pickup month), updated in place."""
    rows = taxi_pickups(streams).where(F.col("vendorid").isNotNull())
    agg = rows.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_money("total_amount")).cast(MONEY).alias("revenue"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_upsert_sink(table_dir, ["service", "month"], ["service"])))
    return _start_with_tasks(agg.sparkSession, writer, once, MONTH_TASKS)
