"""Job that finds which columns identify a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.identifying import distinct_records, smallest_keys
from tripmart.schemas import FHV, GREEN, YELLOW
from tripmart.sources.tables import read_trips


def smallest_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, every smallest set of columns that tells all different trip records apart.

    Which file a record came in doesn't count.  Vendor and pickup time, the usual key, merge some trips; this shows what it would take.
    """
    found = []
    for service in (YELLOW, GREEN, FHV):
        records = distinct_records(read_trips(spark, data_dir, service).drop("source_file"))
        count = records.count()
        found += [(service.name, ", ".join(key), len(key), count) for key in smallest_keys(records)]
    return spark.createDataFrame(found, "service string, key_columns string, column_count int, records long")
