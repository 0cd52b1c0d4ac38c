"""Publishing models: views, full-rebuild tables and day-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefuncs import month_start, pickup_date
from tripmart.schemas import FACT_COLUMNS


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """A view: the query is evaluated again on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back from storage."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def partitioned_load(df: DataFrame, pickup_column: str, path: str) -> DataFrame:
    """Replace a table with every row of ``df``, partitioned by the pickup day.

    Static overwrite removes days the new load does not have.  A rebalance on
    the day clusters each day into few files, while adaptive execution splits
    a day that is too large for one task and merges small ones.  A NULL pickup
    lands in the default partition and reads back as NULL.
    """
    with_day = df.withColumn("pickup_date", pickup_date(pickup_column))
    clustered = with_day.hint("rebalance", "pickup_date")
    return publish_table(clustered, path, ["pickup_date"])


def publish_fact(fact: DataFrame, path: str, gathered: bool = False) -> DataFrame:
    """Replace the stored fact, partitioned by service and pickup month, and return its rows.

    ``gathered``: the trips of a month are in few tasks already (see ``stage_trips``).
    """
    keys = ["service_type", "pickup_month"]
    rows = fact.withColumn("pickup_month", month_start("pickup_datetime"))
    publish_table(rows if gathered else rows.hint("rebalance", *keys), path, keys)
    return read_fact(fact.sparkSession, path)


def read_fact(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The stored fact, or its trips picked up in the months from ``first`` to ``last`` ('YYYY-MM').

    Only the partitions of these months are read.
    """
    rows = spark.read.parquet(path)
    if first:
        rows = rows.where(F.col("pickup_month") >= F.lit(f"{first}-01").cast("date"))
    if last:
        rows = rows.where(F.col("pickup_month") <= F.lit(f"{last}-01").cast("date"))
    return rows.select(*FACT_COLUMNS)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
