"""Feed-health reports over the raw trip tables.

All of these read raw rows (repeats counted, nothing staged).  Zone-id checks
use the small zone lookup as a checked broadcast; all counting is hash
aggregation with map-side combine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import trip_key
from tripmart.functions.money import to_money
from tripmart.functions.payment import payment_description
from tripmart.functions.timefuncs import duration_minutes, file_month, month_start, pickup_date
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import Service

ACCEPTED_PAYMENTS = (1, 2, 3, 4, 5, 6)


def zone_ids(lookup: DataFrame, name: str = "zone_id") -> DataFrame:
    """Distinct lookup ids, checked small and marked for broadcast."""
    return broadcast_if_small(lookup.select(F.col("LocationID").cast("long").alias(name)).distinct())


def flag_orphans(df: DataFrame, lookup: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a boolean per ``{flag: id column}``: id is non-NULL and not in the lookup."""
    out = df
    for flag, column in columns.items():
        ids = zone_ids(lookup, f"_{flag}_id")
        out = out.join(ids, out[column] == ids[f"_{flag}_id"], "left")
        out = out.withColumn(flag, F.col(column).isNotNull() & F.col(f"_{flag}_id").isNull()).drop(f"_{flag}_id")
    return out


def month_bounds(source_file: str = "source_file"):
    """First instant of the file's month and of the month after, as timestamp_ntz."""
    first = F.to_date(F.concat(file_month(source_file), F.lit("-01")))
    return first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz")


def stray_rows(df: DataFrame, service: Service) -> DataFrame:
    start, nxt = month_bounds()
    p = F.col(service.pickup)
    return df.groupBy(F.lit(service.name).alias("service"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p < start).alias("earlier_rows"),
        F.count_if(p >= nxt).alias("later_rows"),
        F.count_if(p.isNull()).alias("null_pickup_rows"),
    )


ANOMALIES = ("negative_fare", "zero_distance", "dropoff_before_pickup", "over_day",
             "out_of_range", "orphan_zone", "null_vendor")


def anomaly_counts(df: DataFrame, service: Service, lookup: DataFrame,
                   first_day: str = "2019-01-01", last_day: str = "2020-12-31") -> DataFrame:
    """Rows per (service, file, anomaly); one row may count under several anomalies."""
    flagged = flag_orphans(df, lookup, {"pu_orphan": "PULocationID", "do_orphan": "DOLocationID"})
    p, d = F.col(service.pickup), F.col(service.dropoff)
    day = pickup_date(p)
    conditions = {
        "negative_fare": F.col("fare_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "dropoff_before_pickup": p.isNotNull() & d.isNotNull() & (d < p),
        "over_day": duration_minutes(p, d) > 1440,
        "out_of_range": p.isNotNull() & ~day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")),
        "orphan_zone": F.col("pu_orphan") | F.col("do_orphan"),
        "null_vendor": F.col("VendorID").isNull(),
    }
    names = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conditions.items()])
    exploded = flagged.select("source_file", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("anomaly"))
    return exploded.groupBy(F.lit(service.name).alias("service"), "source_file", "anomaly").agg(
        F.count(F.lit(1)).alias("rows"))


def quarantine_reason(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or 'accepted'."""
    flagged = flag_orphans(df, lookup, {"_pu_orphan": "PULocationID", "_do_orphan": "DOLocationID"})
    pay = F.col("payment_type")
    reason = (F.when(F.col("VendorID").isNull(), "null_vendor")
               .when(F.col("_pu_orphan"), "orphan_pickup")
               .when(F.col("_do_orphan"), "orphan_dropoff")
               .when(pay.isNotNull() & ~pay.isin(*ACCEPTED_PAYMENTS), "bad_payment")
               .otherwise("accepted"))
    return flagged.withColumn("reason", reason).drop("_pu_orphan", "_do_orphan")


def exact_duplicates(df: DataFrame, service: Service) -> DataFrame:
    """Rows, distinct rows and extra copies per file (all columns compared, NULL = NULL)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy(F.lit(service.name).alias("service"), "source_file").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def null_profile(df: DataFrame, service: Service) -> DataFrame:
    """NULL count of every column per file, one pass over the table."""
    cols = [c for c in df.columns if c != "source_file"]
    counts = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(cols)]))
    long_form = counts.select("source_file", "rows", stacked.alias("s"))
    return long_form.select(
        F.lit(service.name).alias("service"), "source_file", F.col("s.column_name").alias("column_name"),
        "rows", F.col("s.null_rows").cast("long").alias("null_rows"),
        (F.col("s.null_rows") / F.col("rows")).cast("double").alias("null_share"))


def key_collisions(df: DataFrame, service: Service) -> DataFrame:
    """Keys (vendor, pickup) whose rows are not all identical, counted per pickup month."""
    rows = df.where(F.col("VendorID").isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    keys = versions.groupBy("VendorID", service.pickup).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
    colliding = keys.where(F.col("versions") > 1)
    return colliding.groupBy(F.lit(service.name).alias("service"),
                             month_start(service.pickup).alias("month")).agg(
        F.count(F.lit(1)).alias("colliding_keys"),
        F.sum("rows").cast("long").alias("rows_in_collisions"),
        F.sum("versions").cast("long").alias("distinct_versions"))


def surrogate_keys(df: DataFrame, service: Service) -> DataFrame:
    """Distinct (vendor, pickup) pairs with their trip key; the key is hashed once per pair."""
    pairs = df.select(F.col("VendorID").alias("vendorid"),
                      F.col(service.pickup).alias("pickup_datetime")).distinct()
    return pairs.select(F.lit(service.name).alias("service"), "vendorid", "pickup_datetime",
                        trip_key("vendorid", "pickup_datetime").alias("tripid"))


def payment_decode(frames: list[DataFrame]) -> DataFrame:
    codes = frames[0].select("payment_type")
    for f in frames[1:]:
        codes = codes.unionByName(f.select("payment_type"))
    agg = codes.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return agg.select("payment_type", payment_description("payment_type").alias("payment_type_description"), "trips")


def airport_fees(yellow: DataFrame) -> DataFrame:
    fee = F.col("airport_fee")
    return yellow.groupBy(month_start("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(fee > 0).alias("fee_trips"),
        F.count_if(fee.isNull()).alias("unknown_fee_trips"),
        F.sum(to_money(fee)).cast("decimal(38,9)").alias("fees"))


def cross_service_demand(frames: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw pickups per zone and day, one column per service, in one shuffle."""
    parts = None
    for name, (df, pickup) in frames.items():
        part = df.where(F.col(pickup).isNotNull() & F.col("PULocationID").isNotNull()).select(
            F.col("PULocationID"), pickup_date(pickup).alias("pickup_date"), F.lit(name).alias("service"))
        parts = part if parts is None else parts.unionByName(part)
    counts = [F.count_if(F.col("service") == n).alias(f"{n}_trips") for n in frames]
    agg = parts.groupBy("PULocationID", "pickup_date").agg(*counts)
    total = sum((F.col(f"{n}_trips") for n in frames), F.lit(0)).cast("long")
    return agg.withColumn("total_trips", total)


def normalise_base(c) -> F.Column:
    """Base licence without surrounding white space, upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def fhv_base_daily(fhv: DataFrame) -> DataFrame:
    rows = fhv.where(F.col("pickup_datetime").isNotNull() & F.col("dispatching_base_num").isNotNull())
    return rows.groupBy(normalise_base("dispatching_base_num").alias("base"),
                        pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"))


def fhv_shared_share(fhv: DataFrame) -> DataFrame:
    agg = fhv.groupBy(month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"))
    return agg.withColumn("share", (F.col("shared_trips") / F.col("trips")).cast("double"))


def fhv_flows(fhv: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per (pickup, dropoff) id pair, named from the lookup; unnamed ids are kept."""
    pairs = fhv.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).groupBy(
        "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    names = broadcast_if_small(lookup.select(F.col("LocationID").cast("long").alias("id"), "Borough", "Zone"))
    pu = names.select(F.col("id").alias("pu_id"), F.col("Borough").alias("pickup_borough"),
                      F.col("Zone").alias("pickup_zone"))
    do = names.select(F.col("id").alias("do_id"), F.col("Borough").alias("dropoff_borough"),
                      F.col("Zone").alias("dropoff_zone"))
    out = (pairs.join(pu, pairs["PULocationID"] == pu["pu_id"], "left")
                .join(do, F.col("DOLocationID") == do["do_id"], "left"))
    return out.select("PULocationID", "DOLocationID", "pickup_borough", "pickup_zone",
                      "dropoff_borough", "dropoff_zone", "trips")


def fhv_orphan_zones(fhv: DataFrame, lookup: DataFrame) -> DataFrame:
    """Non-NULL pickup or dropoff ids missing from the lookup, with their raw row counts."""
    ids = F.explode(F.array(
        F.struct(F.lit("PULocationID").alias("column_name"), F.col("PULocationID").alias("orphan_id")),
        F.struct(F.lit("DOLocationID").alias("column_name"), F.col("DOLocationID").alias("orphan_id"))))
    long_form = fhv.select(ids.alias("s")).select("s.*").where(F.col("orphan_id").isNotNull())
    counted = long_form.groupBy("column_name", "orphan_id").agg(F.count(F.lit(1)).alias("rows"))
    known = zone_ids(lookup)
    return counted.join(known, counted["orphan_id"] == known["zone_id"], "left_anti")


def late_row_backlog(df: DataFrame, service: Service) -> DataFrame:
    """Rows of each monthly file whose pickup lies in another month or is NULL, per that pickup month."""
    pickup_month = F.substring(F.to_date(F.col(service.pickup)).cast("string"), 1, 7)
    rows = df.where(F.col(service.pickup).isNull() | (pickup_month != file_month("source_file")))
    return rows.groupBy(F.lit(service.name).alias("service"), "source_file",
                        month_start(service.pickup).alias("pickup_month")).agg(F.count(F.lit(1)).alias("rows"))
