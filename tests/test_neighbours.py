"""Exact nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators import neighbours


@pytest.mark.parametrize("count", [1, 4, 900])
def test_nearest_equals_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    draw = np.random.default_rng(1)
    places = draw.normal(size=(count, 3))
    places[count // 3:count // 2] = places[0]  # many points at one place
    places[count // 2:2 * count // 3, 1:] = 0  # many points on one line
    places[-(count // 9):] = places[-(count // 9):].round()  # ties
    names = [f"n{i:04d}" for i in range(count)]
    points = spark.createDataFrame([(n, *map(float, p)) for n, p in zip(names, places)], "name string, x double, y double, z double")
    got = {(r["name"], r["rank"]): (r.other, r.distance) for r in neighbours.nearest(points, "name", ["x", "y", "z"], 3).collect()}
    apart = neighbours.distances(places, places)
    wanted = {}
    for i, name in enumerate(names):
        others = [j for j in np.argsort(apart[i], kind="stable") if j != i][:3]
        wanted |= {(name, rank + 1): (names[j], apart[i, j]) for rank, j in enumerate(others)}
    assert got == wanted


def test_far_cells_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    places = np.random.default_rng(2).normal(size=(1000, 2))
    dims, cuts = neighbours.cut_space(places, 6)
    sizes = np.bincount(neighbours.find_cell(places, dims, cuts), minlength=64)
    assert sizes.min() > 10 and sizes.max() < 20
    points = spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(places)], "name string, x double, y double")
    plan = neighbours.nearest(points, "name", ["x", "y"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
