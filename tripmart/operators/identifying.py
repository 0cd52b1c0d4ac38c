"""Smallest sets of columns that tell all records of a table apart.

Two records that agree in some columns rule out every set within these columns.  The search collects such pairs and
only tests sets that no known pair rules out, the smallest first.  A set that fails brings new pairs, which rule
out many more sets, so few of the many possible sets are ever tested on the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import fresh_work_dir

PAIRS = 200  # pairs that a failed test brings back at most; more would only save tests


def distinct_records(rows: DataFrame) -> DataFrame:
    """Different rows, with NULL equal to NULL and -0.0 to 0.0, stored for repeated reading."""
    zero = {f.name: F.col(f"`{f.name}`") + F.lit(0.0) for f in rows.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    path = fresh_work_dir(rows.sparkSession, "records")
    rows.withColumns(zero).distinct().write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def agreeing_columns(records: DataFrame, columns: Sequence[str]) -> set[frozenset[str]]:
    """For some pairs of records that are equal in ``columns``, all columns in which they are equal; empty if there is no such pair.

    Equal columns have equal hashes, so a first search shuffles only these.  Should it find no more than different records of the same
    hash, a second one compares the columns themselves.
    """
    everything = frozenset(records.columns)
    found = _agreeing(records, columns, [F.xxhash64(*columns, *(F.isnull(c) for c in columns))])
    if found == {everything}:
        found = _agreeing(records, columns, [F.col(c) for c in columns])
    return found - {everything}


def _agreeing(records: DataFrame, columns: Sequence[str], keys: Sequence[Column]) -> set[frozenset[str]]:
    """As ``agreeing_columns``, among records whose ``keys`` repeat; a record that is equal to no other there agrees with itself in all columns."""
    shared = (records.groupBy(*(k.alias(f"_{i}") for i, k in enumerate(keys))).agg(F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").limit(PAIRS).drop("_n"))
    on = F.lit(True)
    for i, k in enumerate(keys):
        on = on & k.eqNullSafe(F.col(f"_{i}"))
    row = F.struct(*records.columns)
    pairs = records.join(F.broadcast(shared), on).groupBy(*columns).agg(F.min(row).alias("_a"), F.max(row).alias("_b"))
    same = F.array_compact(F.array(*(F.when(F.col("_a")[c].eqNullSafe(F.col("_b")[c]), F.lit(c)) for c in records.columns)))
    return {frozenset(r[0]) for r in pairs.select(same).distinct().collect()}


def smallest_open_sets(columns: Sequence[str], agreeing: set[frozenset[str]]) -> list[tuple[str, ...]]:
    """The smallest sets of columns that lie within none of ``agreeing``, in the order of ``columns``."""
    bit = {c: 1 << i for i, c in enumerate(columns)}
    ruled_out = [sum(bit[c] for c in s) for s in agreeing if not any(s < other for other in agreeing)]
    for size in range(1, len(columns) + 1):
        found = [s for s in combinations(columns, size) if all(sum(bit[c] for c in s) & ~out for out in ruled_out)]
        if found:
            return found
    return []


def smallest_keys(records: DataFrame) -> list[tuple[str, ...]]:
    """Every set with the fewest columns, at least one, that identifies the (different) ``records``."""
    columns = records.columns
    agreeing: set[frozenset[str]] = set()
    # Leave out one column after the other while the rest still identifies the records: failures here bring
    # pairs that differ in few columns, which rule out most.
    rest = list(columns)
    for c in columns:
        fewer = [x for x in rest if x != c]
        if not fewer or any(agreed.issuperset(fewer) for agreed in agreeing):
            continue
        found = agreeing_columns(records, fewer)
        agreeing |= found
        if not found:
            rest = fewer
    keys = {tuple(rest)}
    while True:
        candidates = smallest_open_sets(columns, agreeing)
        untested = next((s for s in candidates if s not in keys), None)
        if untested is None:
            return candidates
        found = agreeing_columns(records, untested)
        agreeing |= found
        if not found:
            keys.add(untested)
