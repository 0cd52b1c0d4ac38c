"""Near copies among embeddings, through an index of their nearest reference points.

Some of the vectors serve as pivots.  Each vector is described by its nearest pivots in order, and stands in
the list of each of them.  Vectors that share enough pivots are compared by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components, in_blocks, roots, thin_out
from tripmart.session import fresh_work_dir

PIVOTS = 64  # at least; beyond that, twice the square root of the vectors
NEAREST = 10
SHARED = 2
MOST = 4096  # vectors of a list that meet in a task


def _describe(pivots: np.ndarray):
    def describe(batches):
        for batch in batches:
            if len(batch):
                unit = np.asarray(batch.column("vector").flatten(), float).reshape(len(batch), -1)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                near = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * near.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("copies"), batch.column("vector"),
                                                  pa.ListArray.from_arrays(offsets, pa.array(near.ravel()))], ["content", "copies", "vector", "near"])
    return describe


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        part = table.column("part")[0].as_py()
        n = len(table)
        matrix = lambda name: np.asarray(table.column(name).combine_chunks().flatten()).reshape(n, -1)
        block, copies, content = (table.column(c).to_numpy() for c in ("block", "copies", "content"))
        unit, near = matrix("vector").astype(float), matrix("near")
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        pivot, column = np.unique(near, return_inverse=True)
        held = np.zeros((n, len(pivot)), np.float32)
        held[np.arange(n)[:, None], column.reshape(near.shape)] = 1
        earlier = held[:, pivot < part["group"]]
        weight, label = np.zeros(n, np.int64), np.arange(n)
        for start in range(0, n, 512):
            rows = slice(start, start + 512)
            shared = held[rows] @ held.T >= SHARED
            shared &= earlier[rows] @ earlier.T == 0  # a pair counts in the list of its first common pivot
            shared &= np.arange(n) > np.arange(start, min(start + 512, n))[:, None]
            if part["i"] != part["j"]:
                shared &= block[rows][:, None] != block
            a, b = np.nonzero(shared)
            close = np.concatenate([np.einsum("ij,ij->i", unit[a[k:k + 65536] + start], unit[b[k:k + 65536]]) for k in range(0, len(a), 65536)] or [np.empty(0)]) >= cosine
            a, b = a[close] + start, b[close]
            weight += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
            label = roots(n, np.append(np.arange(n), a), np.append(label, b))
        some = weight > 0
        return pa.table({"a": content[some], "b": content[label[some]], "links": weight[some]})
    return compare


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """For each vector, how many others are as close as ``cosine``, and the group that such links connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether it is the vector's own).  Vectors that are null or zero, or hold
    a null or a number that isn't finite, have no links.  Vectors of different lengths are never linked; each length has an index of its own.
    Equal vectors are compared once.  Rows with
    equal ids are vectors of their own; a null id is never the smallest.  Links below ``cosine`` are never
    made; the index finds nearly all others (see the tests for its recall).
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    fine = F.exists(value, lambda x: x != 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.select("vec_id", value.alias("vector"), F.coalesce(fine, F.lit(False)).alias("fine"))
    vectors = vectors.withColumn("content", F.when(F.col("fine"), F.xxhash64("vector")))
    path = fresh_work_dir(spark, "pivots")
    distinct = vectors.filter("content is not null").groupBy("content").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)

    path = fresh_work_dir(spark, "pivots")
    spark.createDataFrame([], "a long, b long, links long").write.parquet(path)
    for size, count in distinct.groupBy(F.size("vector")).count().collect():  # one length as a rule
        own = distinct.filter(F.size("vector") == size)
        pivots = sorted(thin_out(own, F.col("content"), count, max(PIVOTS, int(2 * count ** 0.5))).select("vector").collect())
        pivots = np.array([r[0] for r in pivots]).reshape(-1, size)
        pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
        listed = own.mapInArrow(_describe(pivots), "content long, copies long, vector array<double>, near array<int>")
        listed = in_blocks(listed.withColumn("pivot", F.explode("near")), "pivot", "content", MOST)
        (listed.select("part", "block", "content", "copies", "vector", "near").groupBy("part")
         .applyInArrow(_compare(cosine), "a long, b long, links long").write.mode("append").parquet(path))
    links = spark.read.parquet(path)
    counts = links.groupBy(F.col("a").alias("of")).agg(F.sum("links").alias("links"))
    groups = components(links.select("a", "b"))

    known = vectors.select("vec_id", "content").join(distinct.select(F.col("content").alias("c"), "copies"), F.col("content") == F.col("c"), "left")
    known = known.join(counts, F.col("content") == F.col("of"), "left").join(groups, F.col("content") == F.col("id"), "left")
    known = known.select("vec_id", F.coalesce("component", "content").alias("group"),
                         (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"))
    least = known.filter("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("vec_id").alias("least"))
    known = known.join(least, F.col("group") == F.col("of"), "left")
    component = F.coalesce("least", "vec_id")
    return known.select("vec_id", "n_links", component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
