"""Merging of the small files that frequent appends leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.swap import FILE_NUMBER, finish_pending, replace_partitions
from tripmart.streaming.landing import refuse_sink_log

FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table_dir: str, column: str) -> DataFrame:
    """Rows, files and bytes of each partition that has rows.  Reads no data columns."""
    rows = spark.read.parquet(table_dir).select(column, "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy(column, "file_path", "file_size").agg(F.count("*").alias("rows"))
    return files.groupBy(column).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_partitions(spark: SparkSession, table_dir: str, column: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of each partition into as few as ``file_bytes`` allows, without changing a row.

    Partitions that have no more files than they need are left alone, so a second run changes nothing.  A
    large partition's rows are dealt over its files by their place in the old ones, so repeated rows don't meet in
    one task.  After a stop, run this again before anything is appended: it finishes the replacement first, and
    that would take out rows appended meanwhile.  Tables with the log of a streaming file sink are refused.
    """
    refuse_sink_log(spark, table_dir)
    finish_pending(spark, table_dir, [column])
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    crowded = (partition_files(spark, table_dir, column).withColumn("needed", needed).filter(F.col("files") > F.col("needed"))
               .select(F.col(column).alias("_partition"), "needed").persist())
    try:
        if crowded.isEmpty():
            return
        rows = spark.read.parquet(table_dir)
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        content = rows.select("*", place.alias("_place")).join(broadcast_if_small(crowded), F.col(column).eqNullSafe(F.col("_partition")))
        content = content.select(*rows.columns, F.pmod("_place", "needed").alias(FILE_NUMBER))
        replace_partitions(spark, content, table_dir, [column])
    finally:
        crowded.unpersist()
