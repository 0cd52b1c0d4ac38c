"""Activity sessions of trip providers, kept up to date from streams of trip files.

A session is a longest run of pickups of one provider, each less than an hour after the one before.  Pickups within the same clock hour are
always in one session, so a batch is first summed up by hour, and only these sums are joined to the sessions that are still open.
Monthly files come in order and hold pickups of their own month and the two before it.  Sessions that end earlier can't change
any more: they are stored for good and leave the state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.timefuncs import file_month
from tripmart.operators.quality import normalise_base
from tripmart.schemas import Service
from tripmart.session import _fs, path_exists, remove_own_folder

LATE_MONTHS = 2  # a file may hold pickups of this many months before its own
KEY = ["service", "provider"]


def provider_pickups(trips: DataFrame, service: Service) -> DataFrame:
    """``service``, ``provider``, ``pickup`` and ``file_start`` (first day of the file's month) of all rows that count.

    The provider is the vendor's number or the for-hire base.  Rows without provider or pickup and those that don't belong in their file are left out.
    """
    provider = F.col("VendorID").cast("string") if service.staged else normalise_base("dispatching_base_num")
    rows = trips.select(F.lit(service.name).alias("service"), provider.alias("provider"), F.col(service.pickup).alias("pickup"),
                        F.to_date(F.concat(file_month("source_file"), F.lit("-01"))).alias("file_start"))
    day = F.to_date("pickup")
    return rows.where(F.col("provider").isNotNull() & (day >= F.add_months("file_start", -LATE_MONTHS)) & (day < F.add_months("file_start", 1)))


def hourly_runs(pickups: DataFrame) -> DataFrame:
    """Pickups summed up by provider and clock hour, in the layout of sessions."""
    hour = [F.to_date("pickup").alias("_day"), F.hour("pickup").alias("_hour")]
    return pickups.groupBy(*KEY, *hour).agg(F.min("pickup").alias("session_start"), F.max("pickup").alias("session_end"),
                                            F.count(F.lit(1)).alias("trips")).drop("_day", "_hour")


def join_sessions(runs: DataFrame) -> DataFrame:
    """Runs of the same provider that overlap or lie less than an hour apart, as one."""
    line = Window.partitionBy(*KEY).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_reach", reach).withColumn(
        "_new", F.when(F.expr("session_start < _reach + INTERVAL 60 MINUTES"), 0).otherwise(1))
    return (runs.withColumn("_number", F.sum("_new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEY, "_number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                          F.sum("trips").alias("trips")).drop("_number"))


def _open_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Batches whose open sessions are stored whole, in order."""
    fs, folder = _fs(spark, f"{table_dir}/open")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n) for n in names if n.isdigit() and path_exists(spark, f"{table_dir}/open/{n}/_SUCCESS"))


def session_sink(table_dir: str):
    """A sink for ``foreachBatch`` over ``provider_pickups``.

    A batch reads the open sessions that the one before it left, and stores first what is closed, then what is open.  A batch that
    runs again after a stop writes the same folders again.
    """
    made: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            runs = hourly_runs(batch)
            before = [b for b in _open_batches(spark, table_dir) if b < batch_id]
            if before:
                runs = runs.unionByName(spark.read.parquet(f"{table_dir}/open/{before[-1]}"))
            latest = batch.groupBy(F.col("service").alias("of")).agg(F.max("file_start").alias("latest"))
            first = F.add_months("latest", -LATE_MONTHS).cast("timestamp_ntz")
            sessions = join_sessions(runs).join(F.broadcast(latest), F.col("service") == F.col("of"), "left")
            sessions = sessions.withColumn("closed", F.coalesce(F.col("session_end") + F.expr("INTERVAL 60 MINUTES") <= first, F.lit(False)))
            sessions = sessions.drop("of", "latest").persist()
            try:
                sessions.where("closed").drop("closed").write.mode("overwrite").parquet(f"{table_dir}/closed/batch={batch_id}")
                sessions.where("NOT closed").drop("closed").write.mode("overwrite").parquet(f"{table_dir}/open/{batch_id}")
            finally:
                sessions.unpersist()
        finally:
            batch.unpersist()
        made.append(f"{table_dir}/open/{batch_id}")
        while len(made) > 2:  # the last but one stays for a batch that runs again
            remove_own_folder(spark, made.pop(0))
    return sink


def start_activity_sessions(streams: Mapping[str, tuple[DataFrame, Service]], table_dir: str, checkpoint_dir: str,
                            once: bool = True) -> StreamingQuery:
    """Keep the sessions of all providers in ``table_dir``; read them with ``read_activity_sessions``."""
    rows = None
    for stream, service in streams.values():
        part = provider_pickups(stream, service)
        rows = part if rows is None else rows.unionByName(part)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(session_sink(table_dir.rstrip("/")))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


def read_activity_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All sessions as of the last finished batch, those that may still grow included."""
    last = _open_batches(spark, table_dir)[-1]
    closed = spark.read.parquet(f"{table_dir}/closed").where(F.col("batch") <= last).drop("batch")
    return closed.unionByName(spark.read.parquet(f"{table_dir}/open/{last}"))
