"""The lake: monthly trip files landed per service and source month.

Layout: ``<lake>/<service>_tripdata/source_month=YYYY-MM/``.  A month is
taken from the file name (``<service>_tripdata_YYYY-MM.parquet``), never from
pickup times, so late rows stay with the file they arrived in.  Landing uses
dynamic partition overwrite: a rerun of a month replaces that month only, and
a job stopped part-way leaves no partial month behind because partitions are
committed at job end.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.timefuncs import file_month
from tripmart.schemas import Service
from tripmart.sources.tables import conform


def month_range(first: str, last: str) -> list[str]:
    """Months 'YYYY-MM' from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_name(service: Service, month: str) -> str:
    return f"{service.name}_tripdata_{month}.parquet"


def dataset_path(lake_dir: str, service: Service) -> str:
    return f"{lake_dir.rstrip('/')}/{service.table}"


def months_in(raw: DataFrame, service: Service) -> list[str]:
    """The file months present in a raw table (one small row per file)."""
    prefix = f"{service.name}_tripdata_"
    files = raw.where(F.col("source_file").startswith(prefix)).select(
        file_month("source_file").alias("m")).distinct()
    return sorted(r.m for r in files.collect() if r.m)


def month_rows(raw: DataFrame, service: Service, months: Iterable[str]) -> DataFrame:
    """Every row of the listed monthly files, unchanged, with ``source_month`` instead of ``source_file``."""
    names = [file_name(service, m) for m in months]
    rows = raw.where(F.col("source_file").isin(names))
    return rows.withColumn("source_month", file_month("source_file")).drop("source_file")


def land_months(raw: DataFrame, service: Service, months: Sequence[str], lake_dir: str, gathered: bool = False) -> None:
    """Land the listed months of one service; each month replaces only its own partition.

    ``gathered``: ``raw`` is read from a file a month, so that few tasks have rows of the same month and no shuffle is needed.
    """
    rows = month_rows(raw, service, months)
    ((rows if gathered else rows.hint("rebalance", "source_month")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month").parquet(dataset_path(lake_dir, service)))


def read_landed(spark: SparkSession, lake_dir: str, service: Service) -> DataFrame:
    return spark.read.parquet(dataset_path(lake_dir, service))


def consolidate(raw: DataFrame, service: Service, out_dir: str) -> DataFrame:
    """Gather every monthly file of one service, across years, into one dataset.

    Only files named ``<service>_tripdata_*`` are taken; rows are copied
    unchanged and the inputs stay where they are.
    """
    mine = raw.where(F.col("source_file").startswith(f"{service.name}_tripdata_"))
    path = f"{out_dir.rstrip('/')}/{service.name}"
    mine.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


MONTHLY = r"[A-Za-z]+_tripdata_\d{4}-\d{2}\.parquet"


def monthly_files(spark: SparkSession, root: str) -> dict[str, str]:
    """The monthly files under ``root``, in any sub-folder, each with one of its data files.

    A monthly file is a Parquet file, or a folder of them, named ``<service>_tripdata_YYYY-MM.parquet``.
    Only names are read, and the driver gets one row a month however many data files there are.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    monthly = F.regexp_extract("path", f"^(.*/{MONTHLY})(/|$)", 1)
    found = listing.groupBy(monthly.alias("file")).agg(F.min("path").alias("sample")).where("file != ''")
    return {r.file: r.sample for r in found.collect()}


def read_drifted(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read monthly files whose physical schemas differ into one declared schema.

    One footer a monthly file is read, several at a time, and months of equal schemas are read
    together.  Each row's monthly file name is recorded in ``source_file``, and the groups are conformed
    to ``schema`` and unioned by name.  Nothing is skipped: every monthly file under ``root`` belongs to
    exactly one group.
    """
    files = monthly_files(spark, root)
    if not files:
        raise FileNotFoundError(f"no monthly trip files under {root}")
    with ThreadPoolExecutor(max_workers=8) as pool:
        schemas = pool.map(lambda sample: spark.read.parquet(sample).schema.json(), files.values())
        groups: dict[str, list[str]] = {}
        for path, key in zip(files, schemas):
            groups.setdefault(key, []).append(path)
    parts = []
    for paths in groups.values():
        name = F.regexp_extract(F.col("_metadata.file_path"), f"({MONTHLY})", 1)
        parts.append(conform(spark.read.parquet(*paths).withColumn("source_file", name), schema, keep=["source_file"]))
    return reduce(DataFrame.unionByName, parts)
