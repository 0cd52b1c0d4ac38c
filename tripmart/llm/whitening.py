"""Whitening of embeddings: principal components, each scaled to a variance of one.

Equal vectors are grouped first.  Sums, covariances and the projection then touch each different vector once, with the number of
its copies as its weight.  Tasks add up matrices of the size of a vector squared; only their sum reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hotjoin import join_counted
from tripmart.session import fresh_work_dir

LARGEST = 1 << 24  # entries beyond this count as not finite, so that whole-number sums are exact
NO_VARIANCE = 1e-12  # of the largest component's variance


def fixed_point(vector: str, steps: int, offset: int) -> Column:
    """Each entry as a whole number of ``steps`` to one, plus ``offset``; null if the vector is null or has a bad entry.

    Bad are nulls, NaN, infinities and entries beyond LARGEST.
    """
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    return F.when(~bad, F.transform(value, lambda x: F.floor(x * steps) + offset))


def _matrices(batch: pa.RecordBatch, column: str):
    """The lengths of vectors in a batch, each with its rows and their vectors as a matrix."""
    vectors = batch.column(column)
    length = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        yield int(size), rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def _added(batches):
    """Sums of the value arrays with equal group and row."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for group, row, values in zip(batch.column("group").to_pylist(), batch.column("row").to_pylist(), batch.column("values")):
            values = values.values.to_numpy(zero_copy_only=False)
            sums[group, row] = sums[group, row] + values if (group, row) in sums else values
    if sums:
        yield pa.RecordBatch.from_pydict({"group": [g for g, _ in sums], "row": [r for _, r in sums], "values": list(sums.values())})


def _total(table: DataFrame, kind: str, measure) -> dict[int, np.ndarray]:
    """The sum over all batches of the matrices that ``measure`` yields for the ``group`` column, by group."""
    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, matrix in measure(batch):
                sums[group] = sums[group] + matrix if group in sums else matrix
        for group, matrix in sums.items():
            yield pa.RecordBatch.from_pydict({"group": np.full(len(matrix), group), "row": np.arange(len(matrix)), "values": list(matrix)})

    schema = f"group long, row long, values array<{kind}>"
    found = table.mapInArrow(partial, schema).repartition("group", "row").mapInArrow(_added, schema)
    sums: dict[int, list] = {}
    for group, _, values in sorted(found.collect(), key=lambda r: (r["group"], r["row"])):
        sums.setdefault(group, []).append(values)
    return {group: np.array(rows) for group, rows in sums.items()}


def whiten(vectors: DataFrame, components: int = 32, copies_count: bool = True) -> DataFrame:
    """Each vector along its ``components`` strongest principal components, uncorrelated and with variance one.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers (see ``fixed_point``).  Rows whose ``x`` is null or empty are left out.
    Equal vectors all count in the fit, or once if ``copies_count`` is off.  Returns for each row ``vec_id``, ``n`` (vectors in the fit),
    ``deviation`` (decimal: squared distance of n times the vector from the fit's sum, exact), ``whitened`` and ``explained`` (arrays by
    component: the value, and the component's share of all variance) and ``identity_error`` (the largest entry by which the
    covariance of the whitened fit differs from the identity).  A component without variance is null in ``whitened``.  Vectors of
    different lengths are fitted apart.  Rows with equal ids are vectors of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(F.size("x") > 0).select("vec_id", "x", F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x")).alias("key"))
    path = fresh_work_dir(spark, "whitening")
    rows.groupBy("key").agg(F.first("x").alias("x"), F.count("*").alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path)

    def weights(batch, at):
        return batch.column("copies").to_numpy()[at] if copies_count else np.ones(len(at), np.int64)

    def sums(column):
        def measure(batch):
            for size, at, x in _matrices(batch, column):
                w = weights(batch, at)
                yield size, np.append(w @ x, w.sum())[None]
        return measure

    def products(column, centred):
        def measure(batch):
            for size, at, x in _matrices(batch, column):
                x = centred(size, x)
                yield size, (x * weights(batch, at)[:, None]).T @ x
        return measure

    fit = {size: (int(total[0, -1]), total[0, :-1]) for size, total in _total(distinct, "long", sums("x")).items()}
    centred = lambda size, x: (fit[size][0] * x - fit[size][1]) / fit[size][0]
    turned, explained = {}, {}
    for size, total in _total(distinct, "double", products("x", centred)).items():
        value, vector = np.linalg.eigh(total / fit[size][0])
        value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
        live = value > max(value[0], 0) * NO_VARIANCE
        turned[size] = np.divide(vector, np.sqrt(np.where(live, value, 1)), where=live, out=np.full(vector.shape, np.nan))
        explained[size] = np.where(live, value, 0) / max(np.trace(total) / fit[size][0], np.finfo(float).tiny)

    def project(batches):
        for batch in batches:
            for size, at, x in _matrices(batch, "x"):
                away = fit[size][0] * x - fit[size][1]
                if (away.astype(float) ** 2).sum(1).max() > 2.0 ** 62:
                    away = away.astype(object)
                deviation = [str(d) for d in (away * away).sum(1).tolist()]
                value = away.astype(float) / fit[size][0] @ turned[size]
                keep = batch.take(pa.array(at))
                offsets = np.arange(len(at) + 1, dtype=np.int32) * value.shape[1]
                yield pa.RecordBatch.from_arrays([keep.column("key"), keep.column("copies"), pa.array(np.full(len(at), size)), pa.array(deviation),
                                                  pa.ListArray.from_arrays(offsets, pa.array(value.ravel()))], ["key", "copies", "size", "deviation", "z"])

    path = fresh_work_dir(spark, "whitening")
    key = distinct.schema["key"].dataType.simpleString()
    distinct.mapInArrow(project, f"key {key}, copies long, size long, deviation string, z array<double>").write.parquet(path)
    whitened = spark.read.parquet(path)
    error = 0.0
    for size in fit:  # one length as a rule
        own = whitened.filter(F.col("size") == size)
        mean = {k: t[0, :-1] / t[0, -1] for k, t in _total(own, "double", sums("z")).items()}
        for k, total in _total(own, "double", products("z", lambda k, z: z - mean[k])).items():
            live = ~np.isnan(turned[size][0])
            error = max(error, np.abs(total / fit[size][0] - np.eye(k))[np.ix_(live, live)].max(initial=0))
    facts = F.create_map(*(F.lit(x) for size in fit for x in (size, fit[size][0]))) if fit else F.create_map(F.lit(0), F.lit(0))
    shares = F.create_map(*(x for size in fit for x in (F.lit(size), F.array(*map(F.lit, explained[size].tolist()))))) if fit else F.create_map(F.lit(0), F.array(F.lit(0.0)))
    found = join_counted(rows.select("vec_id", "key"), whitened, "key")
    return found.select("vec_id", facts[F.col("size")].cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        F.transform("z", lambda z: F.when(~F.isnan(z), z)).alias("whitened"), shares[F.col("size")].alias("explained"),
                        F.lit(float(error)).alias("identity_error"))
