"""Data-quality checks on staged trips.

Each check counts failures the way the declared tests do:

- unique: distinct non-NULL values that occur more than once;
- not_null: rows where the column is NULL;
- relationships: rows whose non-NULL value has no parent row;
- accepted_values: distinct non-NULL values outside the accepted list.

``check_report`` unions the counts into one table with a severity and a
status, and ``enforce`` stops a run when an error-level check failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small


class DataQualityError(RuntimeError):
    """Raised when an error-level check has failures."""


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str                      # unique, not_null, relationships, accepted_values
    severity: str = "warn"
    values: tuple = ()             # accepted values
    parent_field: str = "LocationID"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                  .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    parents = broadcast_if_small(parent.select(F.col(field).alias("_parent")).distinct())
    orphans = df.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.agg(F.count_distinct(F.col(column)).alias("failures"))


def run_check(check: Check, df: DataFrame, parent: DataFrame | None = None) -> DataFrame:
    if check.name == "unique":
        out = check_unique(df, check.column)
    elif check.name == "not_null":
        out = check_not_null(df, check.column)
    elif check.name == "relationships":
        out = check_relationships(df, check.column, parent, check.parent_field)
    elif check.name == "accepted_values":
        out = check_accepted_values(df, check.column, check.values)
    else:
        raise ValueError(f"unknown check {check.name!r}")
    return out.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        F.col("failures").cast("long").alias("failures"),
    )


def _row_level_failures(checks: list[Check], df: DataFrame, parents: dict) -> DataFrame:
    """not_null, relationships and accepted_values checks of one model in a single pass.

    Relationship checks join the (broadcast) parent ids to flag orphans; the
    failures of every check are aggregated together and then unpivoted into
    one row per check.
    """
    flagged = df
    aggs = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        if c.name == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"f{i}"))
        elif c.name == "relationships":
            ids = parents[c.parent_field].select(F.col("_parent").alias(f"_p{i}"))
            flagged = flagged.join(ids, col == ids[f"_p{i}"], "left")
            aggs.append(F.count_if(col.isNotNull() & F.col(f"_p{i}").isNull()).alias(f"f{i}"))
        else:
            bad = col.isNotNull() & ~col.isin(list(c.values))
            aggs.append(F.count_distinct(F.when(bad, col)).alias(f"f{i}"))
    counts = flagged.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                 F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                 F.col(f"f{i}").cast("long").alias("failures")) for i, c in enumerate(checks)]))
    return counts.select(rows.alias("r")).select("r.*")


def check_report(checks: Iterable[Check], models: Mapping[str, DataFrame],
                 parent: DataFrame | None = None) -> DataFrame:
    """One row per check: model, column_name, check_name, severity, failures, status.

    Per model, uniqueness needs its own aggregation by the column; all other
    checks share one pass over the model.  Parent ids are broadcast once.
    """
    checks = list(checks)
    parents = {}
    for c in checks:
        if c.name == "relationships" and c.parent_field not in parents:
            parents[c.parent_field] = broadcast_if_small(
                parent.select(F.col(c.parent_field).alias("_parent")).distinct())
    parts = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        parts += [run_check(c, df) for c in mine if c.name == "unique"]
        row_level = [c for c in mine if c.name != "unique"]
        if row_level:
            parts.append(_row_level_failures(row_level, df, parents))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


def staging_checks(payment_values=(1, 2, 3, 4, 5, 6)) -> list[Check]:
    """The ten declared checks on the two staging models.

    Every check warns except referential integrity of green dropoffs, which
    declares no severity and therefore is an error.
    """
    checks = []
    for model in ("stg_green_tripdata", "stg_yellow_tripdata"):
        checks += [
            Check(model, "tripid", "unique"),
            Check(model, "tripid", "not_null"),
            Check(model, "pickup_locationid", "relationships"),
            Check(model, "dropoff_locationid", "relationships",
                  severity="error" if model == "stg_green_tripdata" else "warn"),
            Check(model, "payment_type", "accepted_values", values=tuple(payment_values)),
        ]
    return checks


def enforce(report: DataFrame) -> None:
    """Raise ``DataQualityError`` if any error-level check failed.

    Only the failing check rows (at most one per check) reach the driver.
    """
    failed = report.where(F.col("status") == F.lit("error")).collect()
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise DataQualityError(f"error-level checks failed: {names}")
