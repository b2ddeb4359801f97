"""Order operators: hand-built edge cases and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.operators import orders as ops
from strata.plans import orders as plans
from tests.oracle import assert_same, duck

SCHEMA = "order_id string, order_item string, price decimal(12,2), items_ordered int, status string, date_ordered date"
DAY = dt.date(2026, 12, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_tax_examples(spark):
    # Worked by hand: price, quantity -> total, tax (15%, half up), total with tax.
    sample = [(D("100.00"), 2, "200.00", "30.00", "230.00"), (D("19.99"), 3, "59.97", "9.00", "68.97"),
              (D("12.30"), 7, "86.10", "12.92", "99.02"), (D("333.33"), 1, "333.33", "50.00", "383.33"),
              (D("45.45"), 4, "181.80", "27.27", "209.07"), (D("10.10"), 1, "10.10", "1.52", "11.62")]
    rows = [(f"o{i}", "item", p, q, "approved", DAY) for i, (p, q, *_) in enumerate(sample)]
    got = {r.order_id: r for r in ops.order_tax(frame(spark, rows)).collect()}
    for i, (_, _, total, tax, with_tax) in enumerate(sample):
        r = got[f"o{i}"]
        assert (r.total_price, r.sales_tax, r.total_with_tax) == (D(total), D(tax), D(with_tax))


def test_tax_by_item_sums_rounded_rows(spark):
    rows = [("a", "Drone", D("45.45"), 4, "approved", DAY), ("b", "Drone", D("12.30"), 7, "approved", DAY),
            ("c", "Drone", D("1.00"), 1, "Approved", DAY), ("d", "Drone", None, 1, "approved", DAY)]
    (r,) = ops.tax_by_item(ops.order_tax(frame(spark, rows))).collect()
    assert (r.total_sales_before_tax, r.total_tax_collected, r.total_sales_with_tax) == (
        D("267.90"), D("40.19"), D("308.09"))
    report = ops.sales_tax_report(ops.order_tax(frame(spark, rows))).collect()
    assert report[-1].order_item is None and report[-1].total_sales_with_tax == D("308.09")


def test_tax_summary_without_approved_rows_is_one_null_row(spark):
    rows = [("a", "Drone", D("5.00"), 1, "pending", DAY)]
    (r,) = ops.tax_summary(ops.order_tax(frame(spark, rows))).collect()
    assert tuple(r) == (None, None, None)


def test_price_band_edges(spark):
    prices = ["99.99", "100", "499.99", "500", None]
    rows = [(f"o{i}", "x", None if p is None else D(p), 1, "approved", DAY) for i, p in enumerate(prices)]
    got = {r.band: r.order_count for r in ops.order_price_bands(frame(spark, rows)).collect()}
    assert got == {"low": 1, "middle": 2, "high": 1}
    empty = {r.band: r.order_count for r in ops.order_price_bands(frame(spark, rows[:1])).collect()}
    assert empty == {"low": 1, "middle": 0, "high": 0}


def test_status_views_are_exact_and_reconciliation_fails_on_variants(spark):
    statuses = ["approved", "Approved", " approved", None, "fulfilled", "pending", "approved"]
    rows = [(f"o{i}", "x", D("1.00"), 1, s, DAY) for i, s in enumerate(statuses)]
    df = frame(spark, rows)
    assert ops.approved_orders(df).count() == 2
    rec = {r.table_name: (r.row_count, r.adds_up) for r in ops.status_reconciliation(df).collect()}
    assert rec == {"approved": (2, False), "fulfilled": (1, False), "pending": (1, False), "base": (7, False)}
    dom = {r.status: (r.row_count, r.allowed) for r in ops.status_domain_check(df).collect()}
    assert dom[None] == (1, False) and dom["Approved"] == (1, False) and dom["approved"] == (2, True)
    checks = {r.check: r.passed for r in ops.orders_checks_report(df).collect()}
    assert checks["views_add_up"] is False and checks["approved_domain"] is True
    assert checks["base_columns"] is True and checks["bands_cover_all"] is True


def test_daily_revenue_trailing_week_with_gaps(spark):
    rows = [("a", "x", D("10.00"), 2, "approved", dt.date(2026, 12, 1)),
            ("b", "x", D("5.00"), 1, "pending", dt.date(2026, 12, 5)),
            ("c", "x", None, 1, "pending", dt.date(2026, 12, 8)),
            ("d", "x", D("1.00"), 1, "pending", None)]
    got = {r.date_ordered.day: (r.order_count, r.revenue, r.revenue_7d)
           for r in ops.daily_order_revenue(frame(spark, rows)).collect()}
    assert got == {1: (1, D("20.00"), D("20.00")), 5: (1, D("5.00"), D("25.00")), 8: (1, D("0.00"), D("5.00"))}


def test_table_preview_orders_nulls_first(spark):
    rows = [("b", "x", D("1.00"), 1, "p", DAY), (None, "x", D("1.00"), 1, "p", DAY), ("a", "x", D("1.00"), 1, "p", DAY)]
    got = [r.order_id for r in ops.table_preview(frame(spark, rows), ["order_id", "date_ordered"], 2).collect()]
    assert got == [None, "a"]


@pytest.mark.parametrize("name", ["approved_orders", "order_tax", "tax_summary", "tax_by_item", "sales_tax_report",
                                  "order_item_stats", "top_order_items", "order_price_bands", "order_date_range",
                                  "status_reconciliation", "status_domain_check", "daily_order_revenue",
                                  "table_preview"])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_refresh_replaces_tables_read_by_name(spark, small_dir):
    plans.refresh_order_tables(spark, small_dir, "orders_test")
    stored = plans.refresh_order_tables(spark, small_dir, "orders_test")
    raw = spark.read.parquet(f"{small_dir}/food_orders.parquet")
    assert spark.table("orders_test.orders").count() == raw.count()
    assert {t.name for t in spark.catalog.listTables("orders_test") if not t.isTemporary} == set(stored)
    out = plans.orders_refresh(spark, small_dir, "orders_test")
    assert {r.view_name for r in out.select("view_name").distinct().collect()} <= set(ops.STATUSES)
    assert out.where("status <> view_name").count() == 0


def test_checks_read_the_stored_views(spark, small_dir):
    checks = {r.check: (r.passed, r.detail) for r in plans.orders_checks_report(spark, small_dir, "orders_test").collect()}
    assert len(checks) == 8 and checks["approved_domain"][0]
    assert checks["approved_domain"][1].startswith(f"{spark.table('orders_test.approved_orders').count()} rows")


def test_inventory_carries_levels_over_days_without_orders(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [("a", "x", D("1.00"), 3, "fulfilled", day(0)), ("a", "x", D("1.00"), 3, "fulfilled", day(0)),  # sent twice
            ("b", "x", D("1.00"), 2, "approved", day(2)), ("c", "x", D("1.00"), None, "fulfilled", day(2)), ("d", "y", D("1.00"), 9, None, day(3))]
    got = {(r.order_item, (r.stock_date - DAY).days): tuple(r)[2:] for r in ops.inventory_levels(frame(spark, rows), 10).collect()}
    assert [got["x", n] for n in range(4)] == [(3, 0, 7, 7), (0, 0, 7, 7), (0, 2, 7, 5), (0, 0, 7, 5)]
    assert [got["y", n] for n in range(4)] == [(0, 0, 10, 10)] * 4
    assert ops.inventory_levels(frame(spark, [])).count() == 0


def test_stored_view_with_a_stray_status_fails_its_check(spark):
    rows = [("a", "x", D("1.00"), 1, "approved", DAY), ("b", "x", D("1.00"), 1, "pending", DAY)]
    df = frame(spark, rows)
    views = {"approved": df, "fulfilled": ops.fulfilled_orders(df), "pending": ops.pending_orders(df)}
    checks = {r.check: r.passed for r in ops.orders_checks_report(df, views).collect()}
    assert checks["approved_domain"] is False and checks["fulfilled_domain"] is True
    assert checks["pending_domain"] is True


def test_stored_table_keeps_its_comment(spark):
    from strata.sources.tables import store_table
    store_table(spark.range(2), "t", "orders_test", comment="two rows, 'id' only")
    assert store_table(spark.range(5), "t", "orders_test", comment="it's five").count() == 5
    assert {t.description for t in spark.catalog.listTables("orders_test") if t.name == "t"} == {"it's five"}


def test_mean_price_rounds_the_true_mean_once(spark):
    # 20001 prices whose mean, 20101 / 20001 = 1.0049997..., lies just under
    # the half cent: the true mean rounds to 1.00, while a mean first rounded
    # to 6 places (1.005000) would give 1.01.
    rows = [(f"o{i}", "x", D("1.00"), 1, "pending", DAY) for i in range(10000)]
    rows += [(f"p{i}", "x", D("1.01"), 1, "pending", DAY) for i in range(10000)]
    rows += [("q", "x", D("1.00"), 1, "pending", DAY)]
    (r,) = ops.order_item_stats(frame(spark, rows)).collect()
    exact = (D("1.00") * 10000 + D("1.01") * 10000 + D("1.00")) / 20001
    assert r.avg_price == exact.quantize(D("0.01"), rounding="ROUND_HALF_UP")


def test_stored_query_and_tagged_views(spark, small_dir):
    from strata.sources.tables import store_query
    orders = spark.read.parquet(f"{small_dir}/food_orders.parquet")
    orders.createOrReplaceTempView("orders_for_views")
    stored = store_query(spark, "approved", "SELECT * FROM orders_for_views WHERE status = 'approved'", "orders_test")
    assert stored.count() == ops.approved_orders(orders).count()
    tagged = ops.status_views(orders)
    assert tagged.where("status <> view_name").count() == 0
    assert tagged.count() == sum(ops.status_view(orders, s).count() for s in ops.STATUSES)


def test_reconciliation_over_stored_views(spark):
    statuses = ["approved", "pending", "Approved"]
    df = frame(spark, [(f"o{i}", "x", D("1.00"), 1, s, DAY) for i, s in enumerate(statuses)])
    views = {s: ops.status_view(df, s) for s in ops.STATUSES}
    got = {r.table_name: (r.row_count, r.adds_up) for r in ops.status_reconciliation(df, views=views).collect()}
    assert got == {"base": (3, False), "approved": (1, False), "fulfilled": (0, False), "pending": (1, False)}
    clean = df.where("status <> 'Approved'")
    views = {s: ops.status_view(clean, s) for s in ops.STATUSES}
    assert {r.adds_up for r in ops.status_reconciliation(clean, views=views).collect()} == {True}
