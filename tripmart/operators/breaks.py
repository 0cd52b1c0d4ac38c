"""Days on which a series of daily counts moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_cut(counts: np.ndarray) -> tuple[list[int], float]:
    """Where the periods of the cheapest cut begin, and what it saves over no cut.

    A period of n days with s trips costs 2 s ln(n / s), from the likelihood of a Poisson rate.  Each break costs 2 ln(days), and more where counts vary from
    one day to the next by more than chance.  The best cut of the first days is known for every number of days before the next is added.
    """
    total, days = np.append(0.0, np.cumsum(counts)), len(counts)
    spread = np.mean(np.diff(counts) ** 2.0) / (2 * counts.mean()) if days > 1 and counts.any() else 1.0
    price = 2 * np.log(days) * max(1.0, spread)

    def cost(first: np.ndarray, end: int) -> np.ndarray:
        trips = total[end] - total[first]
        return np.where(trips > 0, 2 * trips * np.log((end - first) / np.where(trips > 0, trips, 1)), 0)

    best, begin = np.full(days + 1, -price), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        options = best[:end] + price + cost(np.arange(end), end)
        begin[end] = options.argmin()
        best[end] = options[begin[end]]
    starts, end = [], days
    while end:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1], float(cost(np.array([0]), days)[0] - best[days])


def demand_breaks(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Periods of level demand in each ``zone`` of ``daily`` (``zone``, ``day``, ``trips``) between two dates; days without a row count 0.

    A group holds one row a day, whatever the number of trips.
    """
    calendar = pd.date_range(first, last)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(calendar))
        counts[calendar.get_indexer(pd.to_datetime(rows["day"]))] = rows["trips"]
        starts, saving = cheapest_cut(counts)
        ends = [*starts[1:], len(calendar)]
        return pd.DataFrame({"zone": rows["zone"].iloc[0], "start_date": calendar[starts].date, "end_date": calendar[[e - 1 for e in ends]].date,
                             "mean_trips": [counts[a:b].mean() for a, b in zip(starts, ends)], "saving": saving})

    return daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("zone").applyInPandas(
        cut, "zone long, start_date date, end_date date, mean_trips double, saving double")
