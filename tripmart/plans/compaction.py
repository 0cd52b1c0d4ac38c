"""Upkeep of the day-partitioned trip tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.compaction import compact_partitions, partition_files
from tripmart.session import fresh_work_dir

DAY = "pickup_date"


def compact_trip_tables(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Merge the files of each pickup day in the tables, given as paths by service name.

    Returns each service's days with their stored rows and the number of data files before and after.
    """
    parts = []
    for service, path in tables.items():
        before_dir = fresh_work_dir(spark, "files-before")
        partition_files(spark, path, DAY).select(F.col(DAY).alias("day"), F.col("files").alias("files_before")).write.parquet(before_dir)
        compact_partitions(spark, path, DAY)
        after = partition_files(spark, path, DAY).join(spark.read.parquet(before_dir), F.col(DAY).eqNullSafe(F.col("day")))
        parts.append(after.select(F.lit(service).alias("service"), DAY, "rows", "files_before", F.col("files").alias("files_after")))
    return reduce(DataFrame.unionByName, parts)
