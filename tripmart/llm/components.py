"""Connected components of links, and groups whose members must all meet."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import fresh_work_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for each id in the links ``a`` and ``b``.

    Each step links every node's larger neighbours, then its smaller ones, to the smallest node that it
    knows.  Stars around the smallest ids are left when nothing changes any more.  Links stay on the
    executors; each step is stored, so a lost executor costs one step.
    """
    spark = links.sparkSession

    def store(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_work_dir(spark, "components")
        rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().write.parquet(path)
        rows = spark.read.parquet(path)
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = store(links.select("a", "b"))
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
        before = state
        now, state = store(small)
        if state == before:
            roots = now.select("b").distinct()
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", "b"))


def in_blocks(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """``rows`` copied so that any two members of a group meet under one ``part``.

    A group of up to ``most`` members is one part.  A larger one is split into blocks, and each pair of blocks is
    a part, so no task gets more than about twice ``most`` rows.  ``block`` names a row's block; two rows of one
    block belong to the part whose ``i`` and ``j`` are equal.  Groups of one member are left out.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / most).alias("_blocks"), F.count("*").alias("_n")).filter("_n > 1")
    rows = rows.join(sizes, F.col(group) == F.col("_group"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks").cast("int") - 1)))
    part = F.struct(F.col(group).alias("group"), F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"))
    return rows.withColumn("part", part).drop("_group", "_blocks", "_n", "_other")


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by the links."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def thin_out(rows: DataFrame, number: Column, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows: those whose ``number``, a 64-bit hash, is lowest; all rows if there are no more.

    Unlike a sorted limit, no task sends more than its share to the driver.
    """
    return rows if count <= most else rows.filter(number < int(most / count * 2 ** 64) - 2 ** 63)
