"""Waits for the next pickup and fastest routes, against SQL and a plain search."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_matches_sql
from tripmart.operators.routes import fastest_routes
from tripmart.plans import travel


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_next_pickups_equal_an_as_of_join(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(travel.next_pickup_wait(spark, data_dir), travel.NEXT_PICKUP_WAIT_SQL, data_dir)


def test_routes_equal_a_search_over_all_zones(spark):
    edges = {(a, b): float((a * 7 + b * 13) % 31 + 1 + 40 * (abs(a - b) > 2)) for a in range(14) for b in range(14) if a != b and (a + 2 * b) % 5}
    del edges[0, 1]
    rows = [(a, b, m) for (a, b), m in edges.items()] + [(90, 91, 5.0)]
    best = {(a, b): m for a, b, m in rows}
    zones = {z for pair in best for z in pair}
    for mid in zones:
        for a in zones:
            for b in zones - {a}:
                best[a, b] = min(best.get((a, b), math.inf), best.get((a, mid), math.inf) + best.get((mid, b), math.inf))
    got = fastest_routes(spark.createDataFrame(rows, "a long, b long, minutes double")).collect()
    assert {(r[0], r[1]): r["fastest_minutes"] for r in got} == {k: m for k, m in best.items() if m < math.inf}
    known = {(a, b): m for a, b, m in rows}
    for r in got:
        route = r["route"]
        assert (route[0], route[-1]) == (r[0], r[1]) and sum(known[leg] for leg in zip(route, route[1:])) == r["fastest_minutes"]
        assert r["direct_minutes"] == known.get((r[0], r[1]))
    assert max(len(r["route"]) for r in got) > 3
