"""Order queries over the raw ``food_orders`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.frames import union_all
from strata.operators import orders as ops
from strata.sources.tables import DATABASE, read_table, store_table

TABLE = "food_orders"


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TABLE)


def approved_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The approved orders table."""
    return ops.approved_orders(_orders(spark, source_dir))


def fulfilled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fulfilled orders table."""
    return ops.fulfilled_orders(_orders(spark, source_dir))


def pending_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pending orders table."""
    return ops.pending_orders(_orders(spark, source_dir))


def approved_order_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved orders as id, status, item and price."""
    return ops.approved_order_list(_orders(spark, source_dir))


def order_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per approved order: line total, 15% tax and total with tax."""
    return ops.order_tax(_orders(spark, source_dir))


def tax_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved sales, tax and total with tax, over all items."""
    return ops.tax_summary(ops.order_tax(_orders(spark, source_dir)))


def tax_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved sales, tax and total with tax per item."""
    return ops.tax_by_item(ops.order_tax(_orders(spark, source_dir)))


def sales_tax_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-item tax totals plus the grand total, 15% on approved orders."""
    return ops.sales_tax_report(ops.order_tax(_orders(spark, source_dir)))


def order_item_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, summed and mean unit price per item, over all statuses."""
    return ops.order_item_stats(_orders(spark, source_dir))


def order_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts below 100, from 100 to under 500, and from 500."""
    return ops.order_price_bands(_orders(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest order date."""
    return ops.order_date_range(_orders(spark, source_dir))


def top_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten items with the most orders."""
    return ops.top_order_items(_orders(spark, source_dir), k=10)


def status_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status view sizes against the base table."""
    return ops.status_reconciliation(_orders(spark, source_dir))


def status_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each status value with its count and whether it is allowed."""
    return ops.status_domain_check(_orders(spark, source_dir))


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten orders by id, then date."""
    return ops.table_preview(_orders(spark, source_dir), ["order_id", "date_ordered"], n=10)


def daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, items and revenue with a trailing seven-day revenue."""
    return ops.daily_order_revenue(_orders(spark, source_dir))


def orders_checks_report(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Store the order tables, then check them; one row per check."""
    stored = refresh_order_tables(spark, source_dir, database)
    return ops.orders_checks_report(stored["orders"], {status: stored[f"{status}_orders"] for status in ops.STATUSES})


def refresh_order_tables(spark: SparkSession, source_dir: str, database: str = DATABASE) -> dict[str, DataFrame]:
    """Replace the base orders table, the three status views and the tax
    report, each computed from the stored base table; returns them by name."""
    stored = {"orders": store_table(_orders(spark, source_dir).select(*ops.ORDER_COLUMNS), "orders", database)}
    for status in ops.STATUSES:
        stored[f"{status}_orders"] = store_table(ops.status_view(stored["orders"], status), f"{status}_orders", database)
    report = ops.sales_tax_report(ops.order_tax(stored["orders"]))
    return stored | {"sales_tax_report": store_table(report, "sales_tax_report", database)}


def orders_refresh(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Refresh the order tables, then return the stored status views
    together, each row tagged with ``view_name``."""
    stored = refresh_order_tables(spark, source_dir, database)
    return union_all(stored[f"{status}_orders"].withColumn("view_name", F.lit(status)) for status in ops.STATUSES)


# DuckDB SQL stating what the order queries return, over views named like
# the raw tables; the tests compare each query with it.
_TAXED_SQL = """
SELECT order_id, order_item, price, items_ordered, date_ordered,
       CAST(round(price * items_ordered, 2) AS DECIMAL(12,2)) AS total_price,
       CAST(round(price * items_ordered * 0.15, 2) AS DECIMAL(12,2)) AS sales_tax,
       CAST(round(price * items_ordered * 1.15, 2) AS DECIMAL(12,2)) AS total_with_tax
FROM food_orders WHERE status = 'approved'"""

APPROVED_ORDERS_SQL = "SELECT * FROM food_orders WHERE status = 'approved'"
FULFILLED_ORDERS_SQL = "SELECT * FROM food_orders WHERE status = 'fulfilled'"
PENDING_ORDERS_SQL = "SELECT * FROM food_orders WHERE status = 'pending'"
APPROVED_ORDER_LIST_SQL = ("SELECT order_id, status, order_item, price FROM food_orders "
                           "WHERE status = 'approved'")
ORDER_TAX_SQL = _TAXED_SQL
TAX_SUMMARY_SQL = f"""
SELECT CAST(round(sum(total_price), 2) AS DECIMAL(12,2)) AS total_sales_before_tax,
       CAST(round(sum(sales_tax), 2) AS DECIMAL(12,2)) AS total_tax_collected,
       CAST(round(sum(total_with_tax), 2) AS DECIMAL(12,2)) AS total_sales_with_tax
FROM ({_TAXED_SQL}) t"""
TAX_BY_ITEM_SQL = f"""
SELECT order_item,
       CAST(round(sum(total_price), 2) AS DECIMAL(12,2)) AS total_sales_before_tax,
       CAST(round(sum(sales_tax), 2) AS DECIMAL(12,2)) AS total_tax_collected,
       CAST(round(sum(total_with_tax), 2) AS DECIMAL(12,2)) AS total_sales_with_tax
FROM ({_TAXED_SQL}) t GROUP BY order_item
ORDER BY total_sales_with_tax DESC, order_item"""
SALES_TAX_REPORT_SQL = f"""
SELECT order_item,
       CAST(round(sum(total_price), 2) AS DECIMAL(12,2)) AS total_sales_before_tax,
       CAST(round(sum(sales_tax), 2) AS DECIMAL(12,2)) AS total_tax_collected,
       CAST(round(sum(total_with_tax), 2) AS DECIMAL(12,2)) AS total_sales_with_tax
FROM ({_TAXED_SQL}) t GROUP BY ROLLUP (order_item)"""
ORDER_ITEM_STATS_SQL = """
SELECT order_item, count(*) AS order_count,
       CAST(round(sum(price), 2) AS DECIMAL(12,2)) AS total_value,
       CAST(round(avg(price), 2) AS DECIMAL(12,2)) AS avg_price
FROM food_orders GROUP BY order_item ORDER BY order_count DESC, order_item"""
TOP_ORDER_ITEMS_SQL = ORDER_ITEM_STATS_SQL + " LIMIT 10"
ORDER_PRICE_BANDS_SQL = """
SELECT 'low' AS band, count(*) FILTER (WHERE price < 100) AS order_count FROM food_orders
UNION ALL SELECT 'middle', count(*) FILTER (WHERE price >= 100 AND price < 500) FROM food_orders
UNION ALL SELECT 'high', count(*) FILTER (WHERE price >= 500) FROM food_orders"""
ORDER_DATE_RANGE_SQL = ("SELECT min(date_ordered) AS earliest_order, max(date_ordered) AS latest_order "
                        "FROM food_orders")
STATUS_RECONCILIATION_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE status = 'approved') AS a,
                  count(*) FILTER (WHERE status = 'fulfilled') AS f,
                  count(*) FILTER (WHERE status = 'pending') AS p, count(*) AS n FROM food_orders)
SELECT 'approved' AS table_name, a AS row_count, a + f + p = n AS adds_up FROM c
UNION ALL SELECT 'fulfilled', f, a + f + p = n FROM c
UNION ALL SELECT 'pending', p, a + f + p = n FROM c
UNION ALL SELECT 'base', n, a + f + p = n FROM c"""
STATUS_DOMAIN_CHECK_SQL = """
SELECT status, count(*) AS row_count,
       coalesce(status IN ('approved', 'fulfilled', 'pending'), false) AS allowed
FROM food_orders GROUP BY status"""
DAILY_ORDER_REVENUE_SQL = """
WITH d AS (SELECT date_ordered, count(*) AS order_count, sum(items_ordered) AS items_sold,
                  CAST(coalesce(sum(CASE WHEN price IS NOT NULL AND items_ordered IS NOT NULL
                                         THEN price * items_ordered END), 0) AS DECIMAL(22,2)) AS revenue
           FROM food_orders WHERE date_ordered IS NOT NULL GROUP BY date_ordered)
SELECT a.date_ordered, a.order_count, a.items_sold, a.revenue,
       CAST((SELECT sum(b.revenue) FROM d b
             WHERE b.date_ordered BETWEEN a.date_ordered - INTERVAL 6 DAY AND a.date_ordered)
            AS DECIMAL(22,2)) AS revenue_7d
FROM d a ORDER BY a.date_ordered"""
ORDERS_REFRESH_SQL = """
SELECT *, status AS view_name FROM food_orders
WHERE status IN ('approved', 'fulfilled', 'pending')"""
TABLE_PREVIEW_SQL = "SELECT * FROM food_orders ORDER BY order_id NULLS FIRST, date_ordered NULLS FIRST LIMIT 10"


def inventory_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units shipped, reserved and left per item and calendar day."""
    return ops.inventory_levels(_orders(spark, source_dir))


INVENTORY_LEVELS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
     c AS (SELECT order_item, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS stock_date
           FROM (SELECT DISTINCT order_item FROM o), (SELECT min(date_ordered) AS lo, max(date_ordered) AS hi FROM o)),
     d AS (SELECT c.order_item, stock_date, coalesce(sum(items_ordered) FILTER (WHERE status = 'fulfilled'), 0) AS shipped,
                  coalesce(sum(items_ordered) FILTER (WHERE status = 'approved'), 0) AS reserved
           FROM c LEFT JOIN o ON o.order_item = c.order_item AND date_ordered = stock_date GROUP BY 1, 2)
SELECT order_item, stock_date, shipped, reserved, -sum(shipped) OVER w, -sum(shipped + reserved) OVER w
FROM d WINDOW w AS (PARTITION BY order_item ORDER BY stock_date)"""
