"""Fact and mart reports compared with expected-result SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tripmart.plans import reports

NAMES = [
    "green_trip_type_mix", "borough_monthly_revenue_rollup", "zone_revenue_yoy",
    "top_revenue_zones_monthly", "congestion_surcharge_monthly", "zone_rank_in_borough",
    "rolling_7day_zone_trips", "daily_trip_counts", "hourly_demand_profile", "borough_flow_matrix",
    "payment_mix_monthly", "tip_rate_by_payment", "trip_duration_stats", "vendor_monthly_share",
    "ratecode_distance_profile", "airport_trip_summary", "passenger_count_distribution",
    "zone_pair_revenue_monthly",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, small_dir, small_fact, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_matches_sql(job(spark, small_dir, small_fact), sql, small_dir)


@pytest.mark.parametrize("name", ["borough_monthly_revenue_rollup", "top_revenue_zones_monthly",
                                  "rolling_7day_zone_trips", "airport_trip_summary"])
def test_report_matches_sql_odd(spark, odd_dir, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", ["trip_duration_stats", "hourly_demand_profile", "daily_trip_counts"])
def test_results_do_not_depend_on_session_time_zone(spark, mid_dir, name):  # from raw: staging must not depend on it either
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(getattr(reports, name)(spark, mid_dir), getattr(reports, name.upper() + "_SQL"), mid_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
