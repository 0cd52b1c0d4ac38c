"""A file layout that serves filters on either of two columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.session import fresh_work_dir

BITS = 10
FEWEST, FILE_ROWS = 80, 2_000_000  # a pair of values with very many rows may leave a few of the files out


def write_crossed(rows: DataFrame, a: str, b: str, path: str) -> DataFrame:
    """Store ``rows`` so that a filter on ``a`` or on ``b`` opens few files; returns them with the column ``file``, which numbers these.

    Values of both columns are placed by the share of rows before them.  The bits of both places, taken in turn, put pairs of values on a curve that
    stays close in both directions.  The curve is cut into about FEWEST files of like size, or more for a large table.  Only different pairs of values are put in order; the
    rows follow them.  A null comes first.
    """
    spark = rows.sparkSession
    stored = fresh_work_dir(spark, "layout")
    rows.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.count("*").alias("n")).write.parquet(stored)
    cells = spark.read.parquet(stored)
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]

    def places(c: str) -> DataFrame:
        before = Window.orderBy(F.asc_nulls_first(c)).rowsBetween(Window.unboundedPreceding, -1)
        sums = cells.groupBy(c).agg(F.sum("n").alias("n"))
        middle = (F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("n") / 2) / total
        return sums.select(F.col(c).alias(f"{c}_of"), F.floor(middle * ((1 << BITS) - 1)).alias(f"{c}_place"))

    for c in ("a", "b"):
        cells = cells.join(places(c), F.col(c).eqNullSafe(F.col(f"{c}_of")))
    curve = sum((F.shiftleft(F.shiftright(F.col(f"{c}_place"), k).bitwiseAND(1), 2 * k + odd) for k in range(BITS) for odd, c in enumerate(("a", "b"))), F.lit(0).cast("long"))
    files = max(FEWEST, -(-total // FILE_ROWS))
    order = Window.orderBy("curve", "a", "b").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("curve", curve).select("a", "b", F.floor(F.coalesce(F.sum("n").over(order), F.lit(0)) * files / total).cast("int").alias("file"))
    placed = rows.join(broadcast_if_small(cells, 1_000_000), F.col(a).eqNullSafe(F.col("a")) & F.col(b).eqNullSafe(F.col("b"))).select(*rows.columns, "file")
    placed.repartition(files, "file").write.mode("overwrite").partitionBy("file").parquet(path)
    return spark.read.parquet(path)


def files_opened(stored: DataFrame, column: str) -> DataFrame:
    """For each value of a stored column, its rows and the data files whose range of values holds it."""
    file = F.col("_metadata.file_path")
    ranges = stored.select(file.alias("f"), F.col(column).alias("v")).groupBy("f").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    values = stored.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("trips")).where("value IS NOT NULL")
    return values.join(ranges, F.col("value").between(F.col("low"), F.col("high"))).groupBy("value", "trips").agg(F.count("*").alias("files_read"))
