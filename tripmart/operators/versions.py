"""What changed between two versions of a table that has no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import fresh_work_dir


def _fingerprints(rows: DataFrame, part: str) -> DataFrame:
    """Rows of each part and two sums of their hashes, which don't depend on the order of the rows."""
    columns = [F.col(f"`{c}`") for c in sorted(rows.columns)]
    total = lambda *more: F.sum(F.xxhash64(*more, *columns).cast("decimal(38,0)"))
    return rows.groupBy(F.col(part).alias("part")).agg(F.count("*").alias("rows"), total().alias("first"), total(F.lit(1)).alias("second"))


def changed_rows(old: DataFrame, new: DataFrame, part: str, out_dir: str) -> DataFrame:
    """Writes the rows that only one version has, and returns how many there are in each part that differs.

    Both versions have the same columns.  Rows are the same if all columns are equal, null equal to null; of repeated rows, those count that the other
    version lacks.  Parts (the values of the column ``part``) are compared by fingerprint first, so whole rows are only shuffled for those that differ.
    The table in ``out_dir`` has the changed rows once each, with their ``copies`` and ``change``, 'removed' or 'added'.  Returns ``part``, ``rows_before``,
    ``rows_after``, ``removed_rows`` and ``added_rows``.
    """
    spark = old.sparkSession
    now = _fingerprints(new, part).toDF("other", "rows_after", "first_after", "second_after")
    both = _fingerprints(old, part).join(now, F.col("part").eqNullSafe(F.col("other")), "full")
    same = (F.col("rows") == F.col("rows_after")) & (F.col("first") == F.col("first_after")) & (F.col("second") == F.col("second_after"))
    path = fresh_work_dir(spark, "changed-parts")
    both.filter(~F.coalesce(same, F.lit(False))).select(F.coalesce("part", "other").alias("_part"), F.coalesce("rows", F.lit(0)).alias("rows_before"),
                                                       F.coalesce("rows_after", F.lit(0)).alias("rows_after")).write.parquet(path)
    parts = spark.read.parquet(path)

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        rows = rows.join(parts.select("_part"), F.col(part).eqNullSafe(F.col("_part")), "left_semi")
        return rows.select(*new.columns).withColumn("_sign", F.lit(sign))

    # Map tasks add up equal rows, so a row with many copies is no burden for one task.
    rows = counted(old, -1).unionByName(counted(new, 1)).groupBy(*new.columns).agg(F.sum("_sign").alias("_more")).where("_more != 0")
    rows.select(*new.columns, F.abs("_more").alias("copies"), F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change")).write.mode("overwrite").parquet(out_dir)
    count = lambda change: F.sum(F.when(F.col("change") == change, F.col("copies")).otherwise(0)).alias(f"{change}_rows")
    changes = spark.read.parquet(out_dir).groupBy(part).agg(count("removed"), count("added"))
    return changes.join(parts, F.col(part).eqNullSafe(F.col("_part"))).select(part, "rows_before", "rows_after", "removed_rows", "added_rows")
