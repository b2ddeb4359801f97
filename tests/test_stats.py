"""Exact grouped quantiles against a sorted-list definition."""

from __future__ import annotations

import math
import random

from strata.operators.stats import exact_quantiles, grouped_with_quantiles
from pyspark.sql import functions as F


def _brute(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


def test_exact_quantiles_match_definition(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None] + [float(rng.randint(0, 40)) for _ in range(5)]))
            for _ in range(400)]
    rows += [("only_null", None), ("one", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    got = {r.k: r for r in grouped_with_quantiles(df, ["k"], [F.count(F.lit(1)).alias("n")], "v", probs).collect()}
    for key in {r[0] for r in rows}:
        values = [v for k, v in rows if k == key]
        for alias, p in probs.items():
            assert got[key][alias] == _brute(values, p), (key, alias)
        assert got[key].n == len(values)
    assert {r.k for r in exact_quantiles(df, ["k"], "v", probs).collect()} == {"a", "b", None, "one"}


def test_median_of_four_is_the_second(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0)], "k int, v double")
    (r,) = exact_quantiles(df, ["k"], "v", {"m": 0.5}).collect()
    assert r.m == 2.0
