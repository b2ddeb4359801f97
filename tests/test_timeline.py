"""Comparisons along time, across slices."""

from __future__ import annotations

import datetime as dt

from strata.operators.timeline import SLICE, numbered, periods, time_slice, with_neighbour

T0 = dt.datetime(2026, 3, 1)


def test_periods_of_equal_status(spark):
    days = {"a": ["active", "active", "standby", "active"], "b": ["standby"] * 3, "c": [None, None, "active"]}
    rows = [(rig, status, T0 + dt.timedelta(hours=20 * i), f"{i}") for rig, statuses in days.items() for i, status in enumerate(statuses)]
    got = sorted(tuple(r) for r in periods(spark.createDataFrame(rows, "rig string, status string, at timestamp, id string"),
                                           "rig", "status", "at", "id").collect())
    at = lambda i: T0 + dt.timedelta(hours=20 * i)
    assert got == [("a", 1, "active", at(0), at(2), 2, False), ("a", 2, "standby", at(2), at(3), 1, False), ("a", 3, "active", at(3), None, 1, True),
                   ("b", 1, "standby", at(0), None, 3, True), ("c", 1, None, at(0), at(2), 2, False), ("c", 2, "active", at(2), None, 1, True)]


def test_neighbours_and_numbers_do_not_depend_on_slices(spark):
    rows = [(key, T0 + dt.timedelta(minutes=(i * i * 37) % 9000), i) for key in "ab" for i in range(60)]
    frame = spark.createDataFrame(rows, "key string, at timestamp, id int")
    found = []
    for hours in (1, 24, 10_000):
        sliced = numbered(frame.select("*", time_slice("at", hours)), ["key"], ["at", "id"], "n", "total")
        both = with_neighbour(with_neighbour(sliced, ["key"], ["at", "id"], ["id"], "last"), ["key"], ["at", "id"], ["id"], "next", step=1)
        found.append(sorted(both.drop(SLICE).collect(), key=lambda r: (r.key, r.n)))
    assert found[0] == found[1] == found[2]
    ordered = sorted(rows)
    assert [r.id for r in found[0]] == [row[2] for row in ordered] and {r.total for r in found[0]} == {60}
    assert [r.last and r.last.id for r in found[0]][1:60] == [row[2] for row in ordered[:59]]
    assert [r.next and r.next.id for r in found[0]][:59] == [row[2] for row in ordered[1:60]] and found[0][59].next is None
