"""Exact per-group top-k by a uniform key, including short groups and the plan."""

from __future__ import annotations

from strata.operators.sampling import top_k_by_key, uniform_key


def test_top_k_matches_sorting(spark):
    rows = [("big", i) for i in range(3000)] + [("small", i) for i in range(7)] + [("mid", i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i long").withColumn("u", uniform_key("g", "i"))
    got = top_k_by_key(df, ["g"], "u", ["i"], 25).collect()
    expected = {}
    for r in sorted(df.collect(), key=lambda r: (r.u, r.i)):
        expected.setdefault(r.g, [])
        if len(expected[r.g]) < 25:
            expected[r.g].append(r.i)
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, set()).add(r.i)
    assert by_group == {g: set(v) for g, v in expected.items()}
    assert len(got) == 25 + 7 + 25


def test_rows_are_not_shuffled_by_group(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS g").withColumn("u", uniform_key("id"))
    sample = top_k_by_key(df, ["g"], "u", ["id"], 10)
    assert sample.count() == 30
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
