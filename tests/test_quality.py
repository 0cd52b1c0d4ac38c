"""Raw-table reports compared with expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tripmart.plans import quality

NAMES = [
    "stray_row_report", "trip_anomaly_flags", "quarantine_invalid_trips", "exact_duplicate_report",
    "column_null_profile", "key_collision_report", "trip_surrogate_key", "payment_type_decode",
    "airport_fee_monthly", "cross_service_zone_demand", "fhv_base_daily_dispatches",
    "fhv_shared_ride_share", "fhv_zone_flows", "fhv_zone_relationship_check", "late_row_backlog",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, name):
    assert_matches_sql(getattr(quality, name)(spark, small_dir), getattr(quality, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    assert_matches_sql(getattr(quality, name)(spark, odd_dir), getattr(quality, name.upper() + "_SQL"), odd_dir)


def test_base_normalisation_ignores_case_and_padding(spark):
    from pyspark.sql import functions as F
    from tripmart.operators.quality import normalise_base
    # Made-up base numbers for the test, padded and in lower case.
    df = spark.createDataFrame([(" b01234 ",), ("B01234",), ("\tb01234",)], "b string")
    assert {r[0] for r in df.select(normalise_base(F.col("b"))).collect()} == {"B01234"}
