"""Landing of files in tables, and the state of streamed totals."""

from __future__ import annotations

import pytest

from tripmart.schemas import YELLOW
from tripmart.streaming import jobs
from tripmart.streaming.sources import trip_stream


@pytest.mark.parametrize("start,tasks", [(jobs.start_monthly_revenue, jobs.MONTH_TASKS), (jobs.start_zone_hourly_counts, jobs.HOUR_TASKS)])
def test_totals_are_kept_by_few_tasks(spark, tmp_path, start, tasks):
    files, table, checkpoint = (str(tmp_path / name) for name in ("files", "table", "checkpoint"))
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 30)
    try:
        for hour in (10, 11):
            spark.sql(f"SELECT 1L AS VendorID, TIMESTAMP_NTZ '2019-01-01 {hour}:00:00' AS tpep_pickup_datetime, 7L AS PULocationID, "
                      "2.5D AS total_amount, 'x' AS source_file").write.mode("append").parquet(files)
            start({"yellow": (trip_stream(spark, files, YELLOW), YELLOW)}, table, checkpoint).awaitTermination()
        assert spark.conf.get(setting) == "30"
    finally:
        spark.conf.set(setting, before)
    assert sum(r["trips"] for r in spark.read.parquet(table).collect()) == 2
    assert len([p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]) == tasks
