"""Feed jobs: typed tables from landed JSON batches, and generated feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators import feeds as ops
from strata.operators import synth
from strata.session import fresh_dir, measured
from strata.sources.json_batches import FLEET_SCHEMA, ORDER_EVENT_SCHEMA, read_json_batches, write_json_batches
from strata.sources.tables import DATABASE, read_table, store_table

# The order table as written to JSON: money as a decimal number, the date as
# yyyy-MM-dd text.
ORDER_BATCH_DDL = ("order_id string, order_item string, price decimal(12,2), items_ordered int, "
                   "status string, date_ordered string")

# Generated tables use a fixed seed and as-of time so reruns agree.
SEED = 42
AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def ingest_order_feed(spark: SparkSession, landing_path: str, database: str = DATABASE) -> DataFrame:
    """Typed order table from landed batches; unparsable rows are stored in
    ``order_feed_quarantine`` with their raw text.  Returns the typed table."""
    typed, bad = ops.order_feed_typed(read_json_batches(spark, landing_path, ORDER_EVENT_SCHEMA))
    store_table(bad, "order_feed_quarantine", database)
    return store_table(typed, "order_events", database)


def ingest_fleet_feed(spark: SparkSession, landing_path: str, database: str = DATABASE) -> DataFrame:
    """Flat typed fleet table from landed batches; rows with an unparsable
    timestamp are stored in ``fleet_feed_quarantine``."""
    typed, bad = ops.fleet_feed_typed(read_json_batches(spark, landing_path, FLEET_SCHEMA))
    store_table(bad, "fleet_feed_quarantine", database)
    return store_table(typed, "rig_fleet", database)


def write_json_batches_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the orders as JSON batch 1 into a new folder and read it back."""
    folder = fresh_dir(spark, "json_batches")
    orders = read_table(spark, source_dir, "food_orders")
    write_json_batches(orders, folder, batch_id=1, batch_size=100)
    return read_json_batches(spark, folder, StructType.fromDDL(ORDER_BATCH_DDL))


def synth_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many generated orders as the raw order table holds."""
    n = read_table(spark, source_dir, "food_orders").count()
    return synth.synth_orders(spark, n, SEED, AS_OF)


def synth_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many generated order events as the landed order feed holds."""
    n = read_table(spark, source_dir, "order_feed").count()
    return synth.synth_order_events(spark, n, SEED, AS_OF)


def synth_rig_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many generated fleet records as the landed fleet feed holds."""
    n = read_table(spark, source_dir, "fleet_feed").count()
    return synth.synth_rig_fleet(spark, n, SEED, AS_OF)


def synth_pos_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many generated point-of-sale rows (one channel) as the sales table holds."""
    n = read_table(spark, source_dir, "pos_transactions").count()
    return synth.synth_pos_sales(spark, "POS", n, SEED, AS_OF)


# DuckDB SQL stating what the JSON round trip returns, over a view named
# food_orders.
WRITE_JSON_BATCHES_SQL = """
SELECT order_id, order_item, price, items_ordered, status, strftime(date_ordered, '%Y-%m-%d') AS date_ordered,
       CAST(1 AS BIGINT) AS batch_id
FROM food_orders"""


def fleet_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet composition from the landed fleet feed table (typed, earliest
    delivery per record, unparsable rows left out)."""
    typed, _ = ops.fleet_feed_typed(read_table(spark, source_dir, "fleet_feed"))
    return ops.fleet_status_summary(typed)


def order_feed_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order events from the landed order feed table."""
    typed, _ = ops.order_feed_typed(read_table(spark, source_dir, "order_feed"))
    return ops.order_feed_daily(typed)
# The typed order and fleet tables stated in DuckDB SQL over views named
# order_feed and fleet_feed: strict time and date shapes, then the earliest
# batch per record.
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TYPED_ORDER_FEED_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN regexp_matches(order_timestamp, '{_TS_SHAPE}')
                 THEN try_cast(order_timestamp AS TIMESTAMPTZ) END AS ts,
            CASE WHEN regexp_matches(date_ordered, '{_DATE_SHAPE}') THEN try_cast(date_ordered AS DATE) END AS d
  FROM order_feed)
SELECT order_id, order_item, CAST(price AS DECIMAL(12,2)) AS price, items_ordered, status, d AS date_ordered,
       customer_id, ts AS order_timestamp, batch_id
FROM v WHERE ts IS NOT NULL AND d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id) = 1"""
TYPED_FLEET_FEED_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '{_TS_SHAPE}') THEN try_cast(timestamp AS TIMESTAMPTZ) END AS ts
  FROM fleet_feed)
SELECT rig_id, rig_name, rig_type, location, operator, depth_meters, daily_production_barrels, crew_size, status,
       CASE WHEN regexp_matches(commissioning_date, '{_DATE_SHAPE}') THEN try_cast(commissioning_date AS DATE) END
           AS commissioning_date,
       CASE WHEN regexp_matches(last_inspection, '{_DATE_SHAPE}') THEN try_cast(last_inspection AS DATE) END
           AS last_inspection,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude, sensor_type, sensor_value,
       ts AS timestamp, batch_id
FROM v WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rig_id ORDER BY batch_id) = 1"""
FLEET_STATUS_SUMMARY_SQL = f"""
SELECT status, operator, count(DISTINCT rig_name) AS rigs, count(*) AS records,
       sum(daily_production_barrels) AS total_daily_production,
       avg(daily_production_barrels) AS avg_daily_production, avg(crew_size) AS avg_crew_size,
       avg(depth_meters) AS avg_depth_meters
FROM ({TYPED_FLEET_FEED_SQL}) f GROUP BY status, operator"""
ORDER_FEED_DAILY_SQL = f"""
SELECT date_ordered, count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(items_ordered) AS items,
       CAST(coalesce(sum(CASE WHEN price IS NOT NULL AND items_ordered IS NOT NULL
                              THEN price * items_ordered END), 0) AS DECIMAL(22,2)) AS revenue
FROM ({TYPED_ORDER_FEED_SQL}) o GROUP BY date_ordered"""


def fleet_sensor_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range fleet readings per operator, UTC day and sensor type,
    from the landed fleet feed table (typed, earliest delivery per record)."""
    typed, _ = ops.fleet_feed_typed(read_table(spark, source_dir, "fleet_feed"))
    return ops.fleet_sensor_alerts(typed)


FLEET_SENSOR_ALERTS_SQL = f"""
WITH f AS ({TYPED_FLEET_FEED_SQL}),
     b AS (SELECT *, CASE sensor_type WHEN 'temperature' THEN 150 WHEN 'pressure' THEN 2000 ELSE 100 END AS lo,
                     CASE sensor_type WHEN 'temperature' THEN 350 WHEN 'pressure' THEN 5000 ELSE 500 END AS hi
           FROM f WHERE sensor_type IN ('temperature', 'pressure', 'water_level') AND sensor_value IS NOT NULL)
SELECT operator, CAST(timezone('UTC', timestamp) AS DATE) AS reading_date, sensor_type, count(*) AS readings,
       count(*) FILTER (WHERE sensor_value < lo) AS low_alerts, count(*) FILTER (WHERE sensor_value > hi) AS high_alerts,
       (count(*) FILTER (WHERE sensor_value < lo) + count(*) FILTER (WHERE sensor_value > hi)) / count(*) AS alert_share
FROM b GROUP BY 1, 2, 3"""


def fleet_inspection_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rigs per operator overdue for inspection (more than 90 days) at their
    latest fleet record."""
    typed, _ = ops.fleet_feed_typed(read_table(spark, source_dir, "fleet_feed"))
    return ops.fleet_inspection_backlog(typed, 90)


FLEET_INSPECTION_BACKLOG_SQL = f"""
WITH f AS ({TYPED_FLEET_FEED_SQL}),
     l AS (SELECT rig_name, arg_max(operator, (timestamp, rig_id)) AS operator,
                  arg_max(last_inspection, (timestamp, rig_id)) AS last_inspection,
                  max(timestamp) AS ts
           FROM f GROUP BY rig_name),
     a AS (SELECT operator, datediff('day', last_inspection, CAST(timezone('UTC', ts) AS DATE)) AS age FROM l)
SELECT operator, count(*) AS rigs, count(*) FILTER (WHERE coalesce(age > 90, true)) AS overdue_rigs,
       max(age) AS max_days_since_inspection,
       count(*) FILTER (WHERE coalesce(age > 90, true)) / count(*) AS overdue_share
FROM a GROUP BY operator"""


def rig_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which each rig kept one status, from the landed fleet feed table."""
    typed, _ = ops.fleet_feed_typed(read_table(spark, source_dir, "fleet_feed"))
    return ops.rig_status_history(measured(typed, "typed-fleet"))


RIG_STATUS_HISTORY_SQL = f"""
WITH f AS ({TYPED_FLEET_FEED_SQL}),
     c AS (SELECT *, row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status AS starts
           FROM f WINDOW w AS (PARTITION BY rig_name ORDER BY timestamp, rig_id)),
     p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY rig_name ORDER BY timestamp, rig_id) AS period FROM c),
     g AS (SELECT rig_name, period, any_value(status) AS status, min(timestamp) AS valid_from, count(*) AS records FROM p GROUP BY 1, 2)
SELECT rig_name, CAST(period AS INTEGER), status, valid_from, lead(valid_from) OVER w AS valid_to, records, lead(period) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY rig_name ORDER BY period)"""


def fleet_monthly_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Barrels produced per operator and month, from the landed fleet feed table."""
    typed, _ = ops.fleet_feed_typed(read_table(spark, source_dir, "fleet_feed"))
    return ops.fleet_monthly_production(measured(typed, "typed-fleet"))


FLEET_MONTHLY_PRODUCTION_SQL = f"""
WITH f AS (SELECT *, timezone('UTC', timestamp) AS a, lead(timezone('UTC', timestamp)) OVER (PARTITION BY rig_name ORDER BY timestamp, rig_id) AS b
           FROM ({TYPED_FLEET_FEED_SQL}) x),
     m AS (SELECT *, unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS month FROM f WHERE b > a),
     d AS (SELECT *, (epoch_us(least(b, month + INTERVAL 1 MONTH)) - epoch_us(greatest(a, month))) / 86400000000.0 AS days FROM m)
SELECT operator, CAST(month AS DATE) AS month, count(DISTINCT rig_name) AS rigs, sum(days) AS rig_days, sum(daily_production_barrels * days) AS barrels
FROM d WHERE days > 0 GROUP BY ALL"""
