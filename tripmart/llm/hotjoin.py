"""A join for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """``rows`` with the other columns of ``counted``, which has each of their keys once and how many ``copies`` it has.

    Fewer than SHARE keys can hold more than that part of all rows each, so these few are sent to every task.
    The other keys are joined by a shuffle, where none of them weighs much.  ``counted`` should be a stored table, as it is
    read three times.
    """
    total = counted.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) * SHARE > total
    hot = F.broadcast(counted.filter(frequent))
    rest = rows.join(hot.select(key), key, "left_anti").join(counted.filter(~frequent), key)
    return rows.join(hot, key).unionByName(rest)
