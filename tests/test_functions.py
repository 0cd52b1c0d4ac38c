"""Column functions and schema conformance on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripmart.functions import (duration_minutes, month_start, month_start_ts, payment_description, to_money,
                                trip_key, weekday_iso)
from tripmart.schemas import YELLOW_SCHEMA
from tripmart.sources.tables import conform


def _ts(text):
    return F.lit(text).cast("timestamp_ntz")


def test_trip_key_known_values(spark):
    row = spark.range(1).select(
        trip_key(F.lit(1).cast("long"), _ts("2019-01-05 08:00:00")).alias("a"),
        trip_key(F.lit(2).cast("long"), F.lit(None).cast("timestamp_ntz")).alias("b"),
        F.md5(F.lit("2-")).alias("b_expected"),
        trip_key(F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz")).alias("c"),
        F.md5(F.lit("-")).alias("c_expected"),
    ).first()
    assert row.a == "b9e1ab985e782fdc3f27ac1b5b30c2e3"
    assert row.b == row.b_expected and row.c == row.c_expected


def test_trip_key_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist on New York clocks; the zone-less value must keep it.
        row = spark.range(1).select(trip_key(F.lit(1).cast("long"), _ts("2019-03-10 02:30:00")).alias("k"),
                                    F.md5(F.lit("1-2019-03-10 02:30:00+00")).alias("e")).first()
        assert row.k == row.e
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_payment_description(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, 7, None]], "p long")
    got = {r.p: r.d for r in df.select("p", payment_description("p").alias("d")).collect()}
    assert got == {0: None, 1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown",
                   6: "Voided trip", 7: None, None: None}


def test_money_rounds_half_up_and_drops_nan(spark):
    df = spark.createDataFrame([(12.345678901,), (-2.5,), (float("nan"),), (None,), (0.0000000005,)], "x double")
    got = [r.m for r in df.select(to_money("x").alias("m")).collect()]
    assert got[0] == Decimal("12.345678901") and got[1] == Decimal("-2.500000000")
    assert got[2] is None and got[3] is None and got[4] == Decimal("0.000000001")


def test_calendar_helpers(spark):
    row = spark.range(1).select(
        month_start(_ts("2019-01-31 23:59:59")).alias("m"), month_start_ts(_ts("2020-02-29 12:00:00")).alias("mt"),
        weekday_iso(_ts("2019-01-06 10:00:00")).alias("sun"), weekday_iso(_ts("2019-01-07 10:00:00")).alias("mon"),
        duration_minutes(_ts("2019-01-01 10:00:00"), _ts("2019-01-01 09:30:00")).alias("neg"),
    ).first()
    assert row.m == dt.date(2019, 1, 1) and row.mt == dt.datetime(2020, 2, 1)
    assert row.sun == 7 and row.mon == 1 and row.neg == -30.0


def test_duration_across_daylight_saving_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        minutes = spark.range(1).select(
            duration_minutes(_ts("2019-03-10 01:30:00"), _ts("2019-03-10 03:30:00")).alias("d")).first().d
        assert minutes == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_conform_rounds_doubles_fills_missing_and_ignores_case(spark):
    # Made-up rows for the test: counts stored as doubles, lower-case names, no surcharge columns.
    df = spark.createDataFrame([(1, 2.5, 1.0, -2.5), (2, None, float("nan"), 3.4)],
                               "vendorid long, passenger_count double, ratecodeid double, payment_type double")
    out = conform(df, YELLOW_SCHEMA)
    assert out.columns == [f.name for f in YELLOW_SCHEMA.fields]
    assert dict(out.dtypes)["passenger_count"] == "bigint"
    rows = out.orderBy("VendorID").collect()
    assert (rows[0].passenger_count, rows[0].RatecodeID, rows[0].payment_type) == (3, 1, -3)
    assert (rows[1].passenger_count, rows[1].RatecodeID, rows[1].payment_type) == (None, None, 3)
    assert rows[0].congestion_surcharge is None and rows[0].airport_fee is None


def test_payment_decode_callable_from_sql(spark):
    from tripmart.functions import register_sql_functions
    register_sql_functions(spark)
    got = [r.d for r in spark.sql("SELECT payment_type_description(c) AS d FROM VALUES (1), (6), (9), (NULL) AS t(c)").collect()]
    assert got == ["Credit card", "Voided trip", None, None]
