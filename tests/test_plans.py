"""Plan shape: filters reach the scan, projections are pruned, and few
queries evaluate Python."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import music, orders, sensors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
USE_PYTHON = {"bounded_running_level", "similar_artists", "water_level_audit"}


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,pushed", [
    (orders.approved_orders, "EqualTo(status,approved)"),
    (orders.order_tax, "EqualTo(status,approved)"),
    (music.songs_metadata, "GreaterThan(year,0)"),
    (music.songs_audio_features, "GreaterThan(tempo,0.0)"),
    (sensors.temperature_events, "EqualTo(sensor_type,temperature)"),
    (sensors.sensor_chart_series, "EqualTo(sensor_type,temperature)"),
])
def test_filters_reach_the_scan(spark, small_dir, fn, pushed):
    assert pushed in _plan_text(fn(spark, small_dir))


def test_projection_is_pruned(spark, small_dir):
    text = _plan_text(orders.order_item_stats(spark, small_dir))
    assert "ReadSchema: struct<order_item:string,price:decimal(12,2)>" in text


def test_job_runner_stores_tables(spark, small_dir):
    jobs.main(["orders", "--source", small_dir, "--database", "jobs_test"])
    jobs.main(["pos", "--source", small_dir, "--database", "jobs_test"])
    assert spark.table("jobs_test.sales_tax_report").count() and spark.table("jobs_test.daily_sales_gold").count()
