"""Core models compared with expected-result SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tripmart.operators.checks import DataQualityError, enforce
from tripmart.plans import models, sqltext

CASES = [
    (models.stage_green_trips, sqltext.STAGED_GREEN_SQL),
    (models.stage_yellow_trips, sqltext.STAGED_YELLOW_SQL),
    (models.stage_test_run_sample, sqltext.STAGE_TEST_RUN_SAMPLE_SQL),
    (models.build_dim_zones, sqltext.DIM_ZONES_SQL),
    (models.build_fact_trips, sqltext.FACT_TRIPS_SQL),
    (models.monthly_zone_revenue, sqltext.MONTHLY_ZONE_REVENUE_SQL),
    (models.staging_check_preview, sqltext.STAGING_CHECK_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_small(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_odd(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_staging_rows_equal_distinct_keys(spark, mid_dir):
    from pyspark.sql import functions as F
    from tripmart.sources.tables import read_trips
    for svc, job in (("green", models.stage_green_trips), ("yellow", models.stage_yellow_trips)):
        raw = read_trips(spark, mid_dir, svc).where(F.col("VendorID").isNotNull())
        pickup = "lpep_pickup_datetime" if svc == "green" else "tpep_pickup_datetime"
        assert job(spark, mid_dir).count() == raw.select("VendorID", pickup).distinct().count()


def test_error_check_stops_the_run(spark, mid_dir, tmp_path):
    with pytest.raises(DataQualityError):  # some green dropoff zones aren't in the lookup
        models.staging_check_report(spark, mid_dir, str(tmp_path / "report"))
    left = spark.read.parquet(str(tmp_path / "report"))
    assert left.count() == 10 and left.where("status = 'error'").count()
    enforce(left.where("status != 'error'"))  # without one, a run goes on


def test_mart_totals_equal_fact_totals(spark, small_dir):
    from pyspark.sql import functions as F
    fact = models.fact_from_raw(spark, small_dir)
    mart = models.monthly_zone_revenue(spark, small_dir)
    f = fact.agg(F.count("tripid"), F.sum("total_amount")).first()
    m = mart.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")).first()
    assert tuple(f) == tuple(m)
