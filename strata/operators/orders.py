"""Food orders: status views, sales tax, item statistics and health checks.

Money stays ``decimal(12,2)`` end to end; multiplying by an integer quantity
or a decimal tax rate is exact, and ``round`` rounds half up, so per-row tax
matches hand arithmetic to the cent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import decimal_mean
from strata.functions.frames import union_all

ORDER_COLUMNS = ["order_id", "order_item", "price", "items_ordered", "status", "date_ordered"]
STATUSES = ("approved", "fulfilled", "pending")
MONEY = "decimal(12,2)"
WIDE_MONEY = "decimal(22,2)"
DEFAULT_TAX_RATE = Decimal("0.15")


def status_view(orders: DataFrame, status: str) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces matter)."""
    return orders.where(F.col("status") == F.lit(status))


def approved_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``approved``."""
    return status_view(orders, "approved")


def fulfilled_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``fulfilled``."""
    return status_view(orders, "fulfilled")


def pending_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``pending``."""
    return status_view(orders, "pending")


def status_views(orders: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """All status views in one frame, tagged with ``view_name``.

    A single filtered scan with ``isin`` instead of one scan per view.
    """
    return (orders.where(F.col("status").isin(list(statuses)))
            .withColumn("view_name", F.col("status")))


def approved_order_list(orders: DataFrame) -> DataFrame:
    """Approved orders as id, status, item and unit price."""
    return approved_orders(orders).select("order_id", "status", "order_item", "price")


def order_tax(orders: DataFrame, rate: Decimal | str = DEFAULT_TAX_RATE) -> DataFrame:
    """Per approved order: line total, tax and total with tax, to the cent."""
    rate = Decimal(str(rate))
    x = F.col("price") * F.col("items_ordered")
    return approved_orders(orders).select(
        "order_id", "order_item", "price", "items_ordered", "date_ordered",
        F.round(x, 2).cast(MONEY).alias("total_price"),
        F.round(x * F.lit(rate), 2).cast(MONEY).alias("sales_tax"),
        F.round(x * F.lit(Decimal(1) + rate), 2).cast(MONEY).alias("total_with_tax"),
    )


def _tax_totals() -> list[Column]:
    return [F.round(F.sum(c), 2).cast(MONEY).alias(name) for c, name in (
        ("total_price", "total_sales_before_tax"),
        ("sales_tax", "total_tax_collected"),
        ("total_with_tax", "total_sales_with_tax"))]


def tax_summary(taxed: DataFrame) -> DataFrame:
    """One row of totals; all null when there are no approved orders."""
    return taxed.agg(*_tax_totals())


def tax_by_item(taxed: DataFrame) -> DataFrame:
    """Tax totals per item, largest total with tax first."""
    return (taxed.groupBy("order_item").agg(*_tax_totals())
            .orderBy(F.desc("total_sales_with_tax"), "order_item"))


def sales_tax_report(taxed: DataFrame) -> DataFrame:
    """Per-item totals plus a grand-total row (``order_item`` null).

    ``rollup`` computes both levels from one shuffle; the total row comes
    last.
    """
    return (taxed.rollup("order_item").agg(*_tax_totals(), F.grouping("order_item").alias("_total"))
            .orderBy("_total", F.desc("total_sales_with_tax"), "order_item")
            .drop("_total"))


def order_item_stats(orders: DataFrame) -> DataFrame:
    """Per item over all statuses: rows, summed and mean unit price."""
    return (orders.groupBy("order_item")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.round(F.sum("price"), 2).cast(MONEY).alias("total_value"),
                 F.round(decimal_mean("price"), 2).cast(MONEY).alias("avg_price"))
            .orderBy(F.desc("order_count"), "order_item"))


def top_order_items(orders: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the item statistics (a distributed top-k)."""
    return order_item_stats(orders).limit(k)


def order_price_bands(orders: DataFrame, edges: tuple[float, float] = (100, 500)) -> DataFrame:
    """Row counts for price < lo, lo <= price < hi and price >= hi.

    One pass with three conditional counts; every band appears, with 0 when
    empty.  Null prices fall in no band.
    """
    lo, hi = edges
    p = F.col("price")
    counts = orders.agg(F.count_if(p < lo).alias("low"),
                        F.count_if((p >= lo) & (p < hi)).alias("middle"),
                        F.count_if(p >= hi).alias("high"))
    return counts.unpivot([], ["low", "middle", "high"], "band", "order_count")


def order_date_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest order date over all rows."""
    return orders.agg(F.min("date_ordered").alias("earliest_order"),
                      F.max("date_ordered").alias("latest_order"))


def status_reconciliation(orders: DataFrame, statuses: Sequence[str] = STATUSES,
                          views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Row counts of each status view and the base table, and whether the
    views add up to the base.

    Without ``views`` the views are the status filters of ``orders`` and all
    counts come from one pass over it; with stored ``views`` (status ->
    table) each view is counted itself and the four counts are compared
    over a window of four rows.
    """
    if views:
        parts = [orders.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("base").alias("table_name"), "row_count")]
        parts += [v.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s).alias("table_name"), "row_count")
                  for s, v in views.items()]
        counts = union_all(parts)
        every = Window.partitionBy()
        views_total = F.sum(F.when(F.col("table_name") != "base", F.col("row_count"))).over(every)
        base_total = F.max(F.when(F.col("table_name") == "base", F.col("row_count"))).over(every)
        return counts.withColumn("adds_up", views_total == base_total)
    names = list(statuses)
    counts = orders.agg(*[F.count_if(F.col("status") == s).alias(s) for s in names],
                        F.count(F.lit(1)).alias("base"))
    adds_up = sum((F.col(s) for s in names), F.lit(0)) == F.col("base")
    return (counts.withColumn("adds_up", adds_up)
            .unpivot(["adds_up"], names + ["base"], "table_name", "row_count")
            .select("table_name", "row_count", "adds_up"))


def status_domain_check(orders: DataFrame, column: str = "status",
                        allowed: Iterable[str] = STATUSES) -> DataFrame:
    """Distinct values of ``column`` (null included) with counts, each
    marked allowed when it is exactly one of ``allowed``."""
    c = F.col(column)
    return (orders.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("allowed", F.coalesce(F.col(column).isin(list(allowed)), F.lit(False))))


def table_preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in the given order (nulls first for ascending
    names).  A required order makes the preview repeatable."""
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*cols).limit(n)


def daily_order_revenue(orders: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Orders, items and revenue per order date, plus trailing revenue.

    The trailing sum avoids a single-partition window: each day's revenue is
    fanned out to the ``trailing_days`` dates it contributes to, summed per
    target date, and joined back.  Days without orders add nothing.
    """
    line = F.when(F.col("price").isNotNull() & F.col("items_ordered").isNotNull(),
                  F.col("price") * F.col("items_ordered"))
    daily = (orders.where(F.col("date_ordered").isNotNull())
             .groupBy("date_ordered")
             .agg(F.count(F.lit(1)).alias("order_count"),
                  F.sum("items_ordered").cast("bigint").alias("items_sold"),
                  F.coalesce(F.sum(line), F.lit(0)).cast(WIDE_MONEY).alias("revenue")))
    spread = (daily.select(F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1))).alias("k"),
                           "date_ordered", "revenue")
              .select(F.date_add("date_ordered", F.col("k")).alias("date_ordered"), "revenue")
              .groupBy("date_ordered").agg(F.sum("revenue").cast(WIDE_MONEY).alias("revenue_7d")))
    return (daily.join(spread, "date_ordered", "left")
            .select("date_ordered", "order_count", "items_sold", "revenue", "revenue_7d"))


def orders_checks_report(orders: DataFrame,
                         views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Health checks of the order tables, one row per named check.

    ``views`` maps a status to its stored view; when omitted the views are
    the status filters of ``orders`` and every check comes from one
    aggregation pass over the base table.  Each stored view adds one pass
    over that view.
    """
    p = F.col("price")
    s = F.col("status")
    base = orders.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(s == st).alias(f"n_{st}") for st in STATUSES],
        F.count_if(p < 100).alias("b_low"),
        F.count_if((p >= 100) & (p < 500)).alias("b_mid"),
        F.count_if(p >= 500).alias("b_high"),
        F.count_distinct("order_item").alias("items"),
        F.min("date_ordered").alias("first_date"),
        F.max("date_ordered").alias("last_date"),
    )
    columns_ok = list(orders.columns) == ORDER_COLUMNS
    view_sum = sum((F.col(f"n_{st}") for st in STATUSES), F.lit(0))
    band_sum = F.col("b_low") + F.col("b_mid") + F.col("b_high")
    rows = [
        ("base_columns", F.lit(columns_ok),
         F.lit("columns: " + ", ".join(orders.columns))),
        ("views_add_up", view_sum == F.col("n"),
         F.format_string("views %d of %d rows", view_sum, F.col("n"))),
        ("bands_cover_all", band_sum == F.col("n"),
         F.format_string("bands %d of %d rows", band_sum, F.col("n"))),
        ("item_stats_nonempty", F.col("items") > 0,
         F.format_string("%d items", F.col("items"))),
        ("date_range_known", F.col("first_date").isNotNull() & F.col("last_date").isNotNull(),
         F.concat_ws(" to ", F.col("first_date").cast("string"), F.col("last_date").cast("string"))),
    ]
    views_given = views is not None
    if not views_given:
        # Views derived from the base hold only their status by construction;
        # report their sizes from the same pass instead of rescanning.
        rows += [(f"{st}_domain", F.lit(True),
                  F.format_string("%d rows, 0 with another status", F.col(f"n_{st}"))) for st in STATUSES]
    checks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(passed, F.lit(False)).alias("passed"),
                 F.coalesce(detail, F.lit("")).alias("detail")) for name, passed, detail in rows]))
    out = base.select(checks.alias("c")).select("c.*")
    if not views_given:
        return out
    for st, view in views.items():
        stray = view.agg(F.count_if(~F.coalesce(F.col("status") == st, F.lit(False))).alias("bad"),
                         F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(stray.select(
            F.lit(f"{st}_domain").alias("check"), (F.col("bad") == 0).alias("passed"),
            F.format_string("%d rows, %d with another status", F.col("rows"), F.col("bad")).alias("detail")))
    return out


def inventory_levels(orders: DataFrame, opening_stock: int = 0) -> DataFrame:
    """Per item and calendar day: units shipped and reserved, and the stock left.

    Fulfilled orders ship their units, approved orders reserve them.  Every
    item has a row for each day from the first to the last order date of all,
    so levels carry over days without orders.  Copies of an order count once.
    Levels may be negative: that is what has to be restocked.
    """
    once = orders.select("order_id", "order_item", "status", "items_ordered", "date_ordered").distinct()
    units = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, F.col("items_ordered"))), F.lit(0)).cast("bigint")
    daily = once.groupBy("order_item", F.col("date_ordered").alias("stock_date")).agg(
        units("fulfilled").alias("units_shipped"), units("approved").alias("units_reserved"))
    first, last = daily.agg(F.min("stock_date")).scalar(), daily.agg(F.max("stock_date")).scalar()
    calendar = daily.select("order_item").distinct().select("order_item", F.explode(F.sequence(first, last)).alias("stock_date"))
    so_far = Window.partitionBy("order_item").orderBy("stock_date")
    return (calendar.join(daily, ["order_item", "stock_date"], "left").na.fill(0, ["units_shipped", "units_reserved"])
            .withColumn("stock_level", F.lit(opening_stock).cast("bigint") - F.sum("units_shipped").over(so_far))
            .withColumn("available_stock", F.col("stock_level") - F.sum("units_reserved").over(so_far)))
