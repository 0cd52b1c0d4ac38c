"""Reading the raw trip tables and the zone lookup, and conforming schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import SERVICES, Service


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, service: Service | str) -> DataFrame:
    svc = SERVICES[service] if isinstance(service, str) else service
    return read_table(spark, data_dir, svc.table)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zone_lookup")


def _cast_to(c: Column, source: T.DataType | None, target: T.DataType) -> Column:
    integral = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    if isinstance(target, integral) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        # Floating-point counts and codes round half away from zero.
        if isinstance(source, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        return F.round(c).cast(target)
    return c.cast(target)


def conform(df: DataFrame, schema: T.StructType, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto a declared schema.

    Names match regardless of case, each column is cast to its declared type
    (doubles bound for integer columns are rounded, not truncated), and a
    declared column the input lacks becomes a typed NULL.  Columns named in
    ``keep`` are carried through unchanged after the declared ones.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_cast_to(F.col(f"`{src.name}`"), src.dataType, field.dataType).alias(field.name))
    for name in keep:
        src = by_lower.get(name.lower())
        cols.append(F.col(f"`{src.name}`").alias(name) if src is not None else F.lit(None).alias(name))
    return df.select(*cols)
