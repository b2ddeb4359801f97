"""Sensor operators: cycle examples, brute-force levels, DuckDB comparisons."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import levels
from strata.operators import sensors as ops
from strata.plans import sensors as plans
from tests.oracle import assert_same, duck

READING = ("event_id string, rig_name string, location string, region string, sensor_type string, "
           "sensor_value double, timestamp timestamp, latitude double, longitude double, received_at timestamp")
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def readings(spark, rows):
    full = [(e, rig, "loc", "reg", st, v, ts, 1.0, 2.0, ts) for e, rig, st, v, ts in rows]
    return spark.createDataFrame(full, READING)


def test_cycle_phase_examples(spark):
    hours = [0, 7.75, 8, 10.25, 10.5, 12]
    rows = [(f"e{i}", "r", "temperature", 200.0, T0 + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    got = {r.event_id: (r.phase, r.progress) for r in ops.sensor_cycle_phase(readings(spark, rows)).collect()}
    assert [got[f"e{i}"][0] for i in range(1, 6)] == ["drilling", "pump_out", "pump_out", "late_idle", "drilling"]
    assert got["e1"][1] == pytest.approx(7.75 / 8) and got["e3"][1] == pytest.approx(2.25 / 4)


def test_pressure_spike_threshold(spark):
    rows = [("start", "r", "water_level", 100.0, T0),
            ("a", "r", "pressure", 3400.0, T0 + dt.timedelta(hours=4)),
            ("b", "r", "pressure", 3401.0, T0 + dt.timedelta(hours=4)),
            ("n", "r", "pressure", None, T0 + dt.timedelta(hours=4))]
    got = {r.event_id: (r.threshold, r.is_spike) for r in ops.sensor_spikes(readings(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"] == (pytest.approx(3400.0), False) and got["b"][1] is True


def test_clamp_keeps_nulls_and_unknown_types(spark):
    rows = [("a", "r", "temperature", 400.0, T0), ("b", "r", "temperature", None, T0),
            ("c", "r", "Temperature", 999.0, T0), ("d", "r", "water_level", 80.0, T0)]
    got = {r.event_id: (r.sensor_value, r.clamped) for r in ops.sensor_clamp(readings(spark, rows)).collect()}
    assert got == {"a": (350.0, True), "b": (None, False), "c": (999.0, False), "d": (80.0, False)}


def test_running_level_clamps_every_step(spark):
    flows = spark.createDataFrame(
        [(1, "r", T0, -100.0), (2, "r", T0 + dt.timedelta(hours=1), 10.0), (3, "r", T0 + dt.timedelta(days=3), 500.0),
         (4, "r", T0 + dt.timedelta(days=3), None), (5, "s", T0, 1.0)],
        "flow_id long, rig_name string, flow_time timestamp, change_feet double")
    got = {r.flow_id: r.level for r in levels.bounded_running_level(flows).collect()}
    assert got == {1: 80.0, 2: 90.0, 3: 450.0, 4: 450.0, 5: 121.0}


def _brute_levels(pdf):
    out = {}
    for _, g in pdf.sort_values(["rig_name", "flow_time", "flow_id"]).groupby("rig_name"):
        level = 120.0
        for fid, c in zip(g.flow_id, g.change_feet):
            if not pd.isna(c):
                level = min(450.0, max(80.0, level + c))
            out[fid] = level
    return out


@pytest.mark.parametrize("chunk_hours", [1.0, 24.0, 1e6])
def test_running_level_matches_sequential_loop(spark, odd_dir, chunk_hours):
    flows = spark.read.parquet(f"{odd_dir}/tank_flows.parquet")
    expected = _brute_levels(flows.toPandas())
    got = levels.bounded_running_level(flows, chunk_hours=chunk_hours).collect()
    assert len(got) == len(expected)
    assert all(abs(expected[r.flow_id] - r.level) < 1e-9 for r in got)


def test_chart_series_sample_is_bounded_and_repeatable(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet")
    rig = ops.busiest_rig(df).first().rig_name
    n = df.where((F.col("rig_name") == rig) & (F.col("sensor_type") == "temperature")).count()
    small = ops.sensor_chart_series(df, "temperature", rig, max_rows=50).collect()
    assert len(small) == min(50, n)
    assert small == ops.sensor_chart_series(df, "temperature", rig, max_rows=50).collect()
    assert [r.timestamp for r in small] == sorted(r.timestamp for r in small)
    assert len(ops.sensor_chart_series(df, "temperature", rig, max_rows=10 ** 6).collect()) == n


def test_metric_tables_partition_exact_types(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet")
    exact = df.where(F.col("sensor_type").isin(list(ops.METRICS))).count()
    assert sum(ops.metric_events(m, df).count() for m in ops.METRICS) == exact
    assert ops.all_metric_events(df).count() == exact


def test_enrich_keeps_every_reading(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet")
    sites = spark.read.parquet(f"{odd_dir}/rig_sites.parquet")
    assert ops.enrich_with_rig(df, sites).count() == df.count()


@pytest.mark.parametrize("name", ["temperature_events", "pressure_events", "water_level_events", "rig_readings",
                                  "table_row_counts", "distinct_rigs", "sensor_stats", "sensor_chart_report",
                                  "rig_tables_report", "sensor_hourly_profile", "cross_rig_comparison",
                                  "rig_dimension", "enrich_with_rig", "sensor_unpivot", "sensor_clamp",
                                  "sensor_cycle_phase", "sensor_spikes", "sensor_daily_rollup",
                                  "spike_rate_by_phase", "sensor_outages", "rig_tables_previews"])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_failure_risk_scores_every_rig(spark, odd_dir):
    risk = plans.rig_failure_risk(spark, odd_dir)
    rigs = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet").select("rig_name").distinct().count()
    rows = risk.collect()
    assert len(rows) == rigs and all(0 <= r.risk_score <= 100 for r in rows)


def test_refreshed_tables_are_read_by_name(spark, small_dir):
    out = plans.rig_events_refresh(spark, small_dir, "rigs_test")
    raw = spark.read.parquet(f"{small_dir}/rig_sensor_events.parquet")
    assert out.count() == raw.where(F.col("sensor_type").isin(list(ops.METRICS))).count()
    assert spark.table("rigs_test.readings").count() == raw.count()
    previews = plans.stored_rig_tables_previews(spark, "rigs_test", n=3).collect()
    first = [r.event_id for r in raw.orderBy("timestamp", "event_id").limit(3).collect()]
    assert [r.event_id for r in previews if r.table_name == "readings"] == first
    assert {r.table_name for r in previews} == set(plans.RIG_TABLES)


def test_report_shows_the_first_rows_of_each_table(spark, small_dir, capfd):
    report = plans.rig_tables_report(spark, small_dir, "rigs_test").collect()
    shown = capfd.readouterr().out
    assert {r.table_name for r in report} == set(plans.RIG_TABLES) and all(name in shown for name in plans.RIG_TABLES)


def test_outages_across_days_and_at_the_limit(spark):
    minutes = [0, 30, 61, 61, 24 * 60 - 10, 24 * 60 + 25, 3 * 24 * 60]  # the third reading was sent twice
    rows = [(f"e{i}", "r", "pressure", 3000.0, T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [("n", "r", "pressure", None, T0 + dt.timedelta(minutes=45)), ("t", "r", "temp", 1.0, T0 + dt.timedelta(minutes=50))]
    got = sorted((r.last_reading - T0, r.silent_minutes) for r in ops.sensor_outages(readings(spark, rows)).collect())
    assert got == [(dt.timedelta(minutes=m), float(n - m)) for m, n in [(30, 61), (61, 1430), (1430, 1465), (1465, 4320)]]


def test_all_chart_series_bounded_per_chart(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet")
    series = ops.sensor_chart_series_all(df, max_rows=40)
    sizes = {(r.rig_name, r.metric): r["count"] for r in series.groupBy("rig_name", "metric").count().collect()}
    cands = {(r.rig_name, r.sensor_type): r["count"] for r in
             df.where(F.col("sensor_type").isin(list(ops.METRICS))).groupBy("rig_name", "sensor_type").count().collect()}
    assert sizes == {k: min(40, v) for k, v in cands.items()}
    rig = ops.busiest_rig(df).first().rig_name
    one = {r.event_id for r in ops.sensor_chart_series(df, "temperature", rig, 40).collect()}
    assert one == {r.event_id for r in series.where((F.col("rig_name") == rig) & (F.col("metric") == "temperature")).collect()}


def test_chart_report_stores_each_series(spark, small_dir):
    report = plans.sensor_chart_report(spark, small_dir, "rigs_test")
    series = spark.table("rigs_test.sensor_chart_series")
    assert series.select("rig_name", "metric").distinct().count() == report.count()
    for part in series.select("rig_name", "metric", "timestamp").rdd.glom().collect():
        assert part == sorted(part)


def test_spike_tolerance_is_a_parameter(spark):
    rows = [("start", "r", "water_level", 100.0, T0),
            ("a", "r", "pressure", 3400.0, T0 + dt.timedelta(hours=4))]
    got = {r.event_id: r.is_spike for r in
           ops.sensor_spikes(readings(spark, rows), tolerances={"pressure": (100.0, 100.0)}).collect()}
    assert got == {"a": True}


def test_failure_risk_counts_match_pandas(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/rig_sensor_events.parquet")
    pdf = raw.toPandas().drop_duplicates("event_id")
    spikes = {r.event_id for r in ops.sensor_spikes(raw).where("is_spike").collect()}
    bounds = ops.SENSOR_BOUNDS
    expected = {}
    for rig, g in pdf.groupby("rig_name"):
        known = g[g["sensor_type"].isin(list(bounds))]
        lo = known["sensor_type"].map(lambda t: bounds[t][0])
        hi = known["sensor_type"].map(lambda t: bounds[t][1])
        out = int(((known["sensor_value"] < lo) | (known["sensor_value"] > hi)).sum())
        n_known = len(known)
        spike_n = int(g["event_id"].isin(spikes).sum())
        missing = int(known["sensor_value"].isna().sum())
        unknown = len(g) - n_known
        share = (lambda a, b: a / b if b else 0.0)
        score = 100 * (0.4 * share(out, n_known) + 0.3 * share(spike_n, n_known) + 0.2 * share(missing, n_known)
                       + 0.1 * share(unknown, len(g)))
        expected[rig] = (len(g), n_known, out, spike_n, missing, unknown, round(score, 9))
    got = {r.rig_name: (r.events, r.readings, r.out_of_range, r.spikes, r.missing_values, r.unknown_types,
                        round(r.risk_score, 9)) for r in plans.rig_failure_risk(spark, odd_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["drilling_cycle_report", "sensor_trends", "rig_metrics_timeline"])
def test_cycle_trend_and_timeline_match_duckdb(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_timeline_fills_short_gaps_only(spark):
    rows = [(f"e{m}", "r", "temperature", v, T0 + dt.timedelta(minutes=m)) for m, v in ((0, 250.0), (50, 260.0))]
    got = {(r.slot - T0).seconds // 60: r.temperature_f for r in ops.rig_metrics_timeline(readings(spark, rows)).collect()}
    assert got == {0: 250.0, 15: 250.0, 30: 250.0, 60: 260.0, 75: 260.0}


def test_audit_takes_the_level_after_the_last_flow(spark):
    at = lambda hour, minute=0: T0 + dt.timedelta(hours=hour, minutes=minute)
    flows = spark.createDataFrame([(1, "r", at(8), -100.0), (2, "r", at(9), 10.0)], "flow_id long, rig_name string, flow_time timestamp, change_feet double")
    rows = [("a", "r", "water_level", 120.0, at(7, 59)), ("b", "r", "water_level", 85.0, at(8)), ("b", "r", "water_level", 85.0, at(8)),
            ("c", "r", "water_level", 90.0, at(9, 30)), ("d", "r", "water_level", 97.5, at(60)), ("e", "other", "water_level", 1.0, at(1))]
    got = sorted(tuple(r)[2:] for r in ops.water_level_audit(readings(spark, rows), flows).collect())
    assert got == [(1, 97.5, 90.0, 7.5), (3, pytest.approx(295 / 3), pytest.approx(290 / 3), 5.0)]
