"""Table versions, summaries, demand breaks and file layout against plain computations on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tripmart.operators.breaks import cheapest_cut
from tripmart.operators.layout import files_opened, write_crossed
from tripmart.operators.sketches import distinct_over_ranges, store_summaries
from tripmart.operators.versions import changed_rows


def test_changes_between_versions_are_multiset_differences(spark, tmp_path):
    old = [("a", 1, 1.0)] * 3 + [("a", None, None), ("b", 2, 0.0), (None, 5, 1.0), ("gone", 1, 1.0), ("same", 7, math.nan)]
    new = [("a", 1, 1.0), ("a", None, None), ("a", None, None), ("b", 2, -0.0), (None, 6, 1.0), ("new", None, 2.0), ("same", 7, math.nan)]
    frame = lambda rows: spark.createDataFrame(rows, "day string, rows int, `a.b` double").withColumnRenamed("a.b", "value")
    run = lambda a, b, name: {r[0]: tuple(r)[1:] for r in changed_rows(frame(a), frame(b), "day", str(tmp_path / name)).collect()}
    assert run(old, new, "x") == {"a": (4, 3, 2, 1), None: (1, 1, 1, 1), "gone": (1, 0, 1, 0), "new": (0, 1, 0, 1)}
    assert run(new, old, "y") == {"a": (3, 4, 1, 2), None: (1, 1, 1, 1), "gone": (0, 1, 0, 1), "new": (1, 0, 1, 0)}
    written = spark.read.parquet(str(tmp_path / "x")).collect()
    assert Counter({(r["day"], r["change"]): r["copies"] for r in written})["a", "removed"] == 2
    assert run(old, old[::-1], "z") == {}


def test_ranges_count_a_trip_once(spark, tmp_path):
    rows = [("yellow", f"2019-0{m}", f"{k}") for m in (1, 2, 4) for k in range(m * 300, m * 300 + 500)]
    stored = store_summaries(spark.createDataFrame(rows, "service string, month string, trip string"), str(tmp_path / "s"))
    got = {tuple(r)[:3]: (r["rows"], r["approx_trips"]) for r in distinct_over_ranges(stored, ["yellow", "green"], ["2019-01", "2019-02", "2019-03", "2019-04"]).collect()}
    assert len(got) == 20 and got["green", "2019-01", "2019-04"] == got["yellow", "2019-03", "2019-03"] == (0, 0)
    assert got["yellow", "2019-01", "2019-02"][0] == 1000 and abs(got["yellow", "2019-01", "2019-02"][1] - 800) < 40


def test_the_cheapest_cut_is_the_best_of_all():
    rng = np.random.default_rng(2)
    for case in range(12):
        counts = np.concatenate([rng.poisson(rate, n) for rate, n in zip(rng.choice([0, 3, 20], 3), (4, 3, 4))]).astype(float)
        days = len(counts)
        spread = np.mean(np.diff(counts) ** 2) / (2 * counts.mean()) if counts.any() else 1
        cost = lambda a, b: 2 * counts[a:b].sum() * math.log((b - a) / counts[a:b].sum()) if counts[a:b].any() else 0.0
        total = lambda cuts: sum(cost(a, b) for a, b in zip((0, *cuts), (*cuts, days))) + len(cuts) * 2 * math.log(days) * max(1, spread)
        least = min(total(cuts) for n in range(days) for cuts in combinations(range(1, days), n))
        starts, saving = cheapest_cut(counts)
        assert math.isclose(total(starts[1:]), least, abs_tol=1e-9) and math.isclose(saving, total(()) - least, abs_tol=1e-9)


def test_filters_on_either_column_open_few_files(spark, tmp_path):
    rows = spark.range(6000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id % 50 END AS zone", "IF(id % 97 = 0, NULL, id div 100) AS day", "id")
    stored = write_crossed(rows, "zone", "day", str(tmp_path / "t"))
    assert Counter(map(tuple, stored.select("zone", "day", "id").collect())) == Counter(map(tuple, rows.collect()))
    files = stored.select("_metadata.file_path").distinct().count()
    assert files >= 60
    for column in ("zone", "day"):
        found = files_opened(stored, column).collect()
        assert sum(r["files_read"] for r in found) / len(found) < files / 2
