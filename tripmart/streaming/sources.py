"""Streaming reads of landed trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.schemas import Service

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def raw_schema(service: Service) -> T.StructType:
    return T.StructType(service.schema.fields + [T.StructField("source_file", T.StringType(), True)])


def trip_stream(spark: SparkSession, landing_dir: str, service: Service,
                max_files_per_trigger: int | None = 4) -> DataFrame:
    """New trip files under ``landing_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(raw_schema(service)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
