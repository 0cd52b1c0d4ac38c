"""Key-based upsert into a partitioned Parquet table (copy-on-write of touched partitions).

Rows of ``updates`` replace stored rows with the same key (NULL equal to
NULL, so a NULL month is one key); all other rows
stay.  Only the partitions the updates fall in are read and rewritten, by
``swap.replace_partitions``, so a stop in the middle loses no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.swap import finish_pending, replace_partitions
from tripmart.session import fresh_work_dir, path_exists, remove_own_folder


def _partition_filter(parts: Sequence[tuple], cols: Sequence[str]):
    cond = F.lit(False)
    for values in parts:
        one = F.lit(True)
        for c, v in zip(cols, values):
            one = one & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        cond = cond | one
    return cond


def upsert_partitions(spark: SparkSession, table_dir: str, updates: DataFrame, key: Sequence[str],
                      partition_cols: Sequence[str]) -> list[tuple]:
    """Upsert ``updates`` by ``key``; returns the touched partition values."""
    finish_pending(spark, table_dir, partition_cols)
    scratch = []
    try:
        path = fresh_work_dir(spark, "upsert-batch")
        updates.write.parquet(path)
        scratch.append(path)
        incoming = spark.read.parquet(path)
        parts = [tuple(r) for r in incoming.select(*partition_cols).distinct().collect()]
        if not parts:
            return []
        content = incoming
        if path_exists(spark, table_dir):
            existing = spark.read.parquet(table_dir).where(_partition_filter(parts, partition_cols))
            keys = incoming.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
            same = None
            for i, k in enumerate(key):
                cond = existing[k].eqNullSafe(keys[f"_k{i}"])
                same = cond if same is None else same & cond
            kept = existing.join(keys, same, "left_anti")
            content = kept.unionByName(incoming.select(*kept.columns))
        replace_partitions(spark, content, table_dir, partition_cols)
        return parts
    finally:
        for p in scratch:
            remove_own_folder(spark, p)
