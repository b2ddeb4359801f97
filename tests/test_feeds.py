"""Feed parsing, JSON batches and generated tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from strata.functions.timeparse import parse_date, parse_utc_timestamp
from strata.operators import feeds as ops
from strata.operators import synth
from strata.sources.json_batches import ORDER_EVENT_SCHEMA, read_json_batches, write_json_batches


def test_strict_time_and_date_parsing(spark):
    # Made-up feed values, some deliberately malformed.
    texts = ["2026-03-01T10:00:00Z", "2026-03-01T10:00:00.123456Z", "2026-03-01T10:00:00.1234567Z",
             "2026-02-30T10:00:00Z", "2026-03-01 10:00:00Z", "2026-03-01T10:00:00", "", "soon", None,
             "1767225600", "2026-03-01T24:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_utc_timestamp("s").alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 10, 0) and got[1].microsecond == 123456
    assert all(v is None for v in got[2:])
    dates = ["2026-03-01", "2026-02-29", "03/01/2026", "2026-3-1", "", None]
    df = spark.createDataFrame([(d,) for d in dates], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [dt.date(2026, 3, 1), None, None, None, None, None]


def _event(order_id, batch, ts="2026-03-01T10:00:00Z", day="2026-02-20", price=12.345):
    return (order_id, "Drone", price, 2, "approved", day, "c1", ts, batch)


def test_order_feed_keeps_earliest_valid_delivery(spark):
    schema = ("order_id string, order_item string, price double, items_ordered int, status string, "
              "date_ordered string, customer_id string, order_timestamp string, batch_id bigint")
    rows = [_event("a", 3), _event("a", 1), _event("b", 2, ts="bad"), _event("c", 1, day="02/20/2026"),
            _event("d", 5, price=None)]
    typed, bad = ops.order_feed_typed(spark.createDataFrame(rows, schema))
    got = {r.order_id: r for r in typed.collect()}
    assert set(got) == {"a", "d"} and got["a"].batch_id == 1 and str(got["a"].price) == "12.35"
    assert got["d"].price is None
    assert {r.order_id for r in bad.collect()} == {"b", "c"}


def test_json_batches_round_trip_and_ignore_hidden_files(spark, tmp_path):
    folder = str(tmp_path / "feed")
    df = spark.createDataFrame([_event(f"o{i}", 0)[:8] for i in range(250)], ORDER_EVENT_SCHEMA)
    path = write_json_batches(df, folder, batch_id=1, batch_size=100)
    write_json_batches(df.limit(5), folder, batch_id=2)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    assert all(sum(1 for _ in open(os.path.join(path, f))) <= 100 for f in files)
    with open(os.path.join(folder, "_counter"), "w") as fh:
        fh.write("2")
    back = read_json_batches(spark, folder, ORDER_EVENT_SCHEMA)
    counts = {r.batch_id: r["count"] for r in back.groupBy("batch_id").count().collect()}
    assert counts == {1: 250, 2: 5}


def test_indented_array_files(spark, tmp_path):
    # A made-up batch file in the indented-array layout.
    batch = tmp_path / "arrays" / "batch_id=7"
    batch.mkdir(parents=True)
    records = [dict(zip([f.name for f in ORDER_EVENT_SCHEMA.fields], _event(f"x{i}", 7)[:8])) for i in range(3)]
    (batch / "batch_7.json").write_text(json.dumps(records, indent=2))
    back = read_json_batches(spark, str(tmp_path / "arrays"), ORDER_EVENT_SCHEMA, array_files=True)
    assert back.count() == 3 and back.where("batch_id = 7 AND order_id IS NOT NULL").count() == 3


def test_generators_ignore_partitioning(spark):
    as_of = dt.datetime(2026, 12, 31, 12, 0, 0)
    results = []
    for parallelism in ("1", "7"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        results.append([sorted(map(str, gen().collect())) for gen in (
            lambda: synth.synth_orders(spark, 500, 7, as_of),
            lambda: synth.synth_order_events(spark, 500, 7, as_of),
            lambda: synth.synth_rig_fleet(spark, 500, 7, as_of),
            lambda: synth.synth_pos_sales(spark, "Online", 500, 7, as_of))])
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert results[0] == results[1]
    other = sorted(map(str, synth.synth_orders(spark, 500, 8, as_of).collect()))
    assert other != results[0][0]


def test_generated_orders_respect_ranges(spark):
    as_of = dt.datetime(2026, 12, 31, 12, 0, 0)
    df = synth.synth_orders(spark, 2000, 1, as_of)
    r = df.agg(F.count_distinct("order_id").alias("ids"), F.min("price").alias("lo"), F.max("price").alias("hi"),
               F.min("items_ordered").alias("qlo"), F.max("items_ordered").alias("qhi"),
               F.count_distinct("order_item").alias("items"), F.min("date_ordered").alias("d0"),
               F.max("date_ordered").alias("d1")).first()
    assert r.ids == 2000 and 10 <= float(r.lo) and float(r.hi) <= 1000 and (r.qlo, r.qhi) == (1, 10)
    assert r.items == 20 and (dt.date(2026, 12, 31) - r.d0).days <= 30 and r.d1 <= dt.date(2026, 12, 31)
    fleet = synth.synth_rig_fleet(spark, 2000, 1, as_of)
    assert fleet.where("coordinates.latitude < -60 OR coordinates.latitude > 70").count() == 0
    assert fleet.where("sensor_type = 'pressure' AND (sensor_value < 1900 OR sensor_value > 5250)").count() == 0


def test_generated_sales_carry_every_defect(spark):
    df = synth.synth_pos_sales(spark, "POS", 1000, 3, dt.datetime(2026, 12, 31))
    r = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in
                 ("product_id", "quantity", "unit_price", "customer_id", "total_amount")],
               F.count_if(F.col("total_amount") == 0).alias("zero"),
               F.count_if(F.col("total_amount") < 0).alias("negative"),
               F.count_distinct("transaction_id").alias("ids")).first()
    assert all(v > 0 for v in r) and r.ids == 1000


def test_feed_summaries_match_duckdb_on_odd_rows(spark, odd_dir):
    from strata.plans import feeds as plans
    from tests.oracle import assert_same, duck
    for name in ("fleet_status_summary", "order_feed_daily", "fleet_sensor_alerts", "fleet_inspection_backlog"):
        assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_generated_times_do_not_depend_on_the_session_zone(spark):
    as_of = dt.datetime(2026, 12, 31, 23, 30, 0)
    rows = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows.append(sorted(map(str, synth.synth_order_events(spark, 200, 4, as_of)
                               .select("order_id", "date_ordered", "order_timestamp").collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1]
    latest = max(r.split("order_timestamp='")[1][:19] for r in rows[0])
    assert latest <= "2026-12-31T23:30:00"


def test_production_is_divided_between_months(spark):
    rows = [("1", "r", "o", 2400, dt.datetime(2026, 1, 30, 12)), ("2", "r", "p", 9, dt.datetime(2026, 2, 2))]
    fleet = spark.createDataFrame(rows, "rig_id string, rig_name string, operator string, daily_production_barrels int, timestamp timestamp")
    got = sorted(tuple(r) for r in ops.fleet_monthly_production(fleet).collect())
    assert got == [("o", dt.date(2026, 1, 1), 1, 1.5, 3600.0), ("o", dt.date(2026, 2, 1), 1, 1.0, 2400.0)]
