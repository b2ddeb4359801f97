"""Typed tables from landed feed batches: parsing, de-duplication, quarantine.

A text time is valid only as ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z`` naming a real
UTC instant, a text date only as ``yyyy-MM-dd`` naming a real day.  Rows
that cannot be parsed go to quarantine with their raw text.  A record
delivered in several batches keeps the copy from the earliest batch; the
choice is a grouped ``min_by``, which combines partially on each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timeparse import parse_date, parse_utc_timestamp
from strata.operators.timeline import periods, time_slice, with_neighbour

MONEY = "decimal(12,2)"


def _earliest_delivery(rows: DataFrame, key: str, batch_column: str = "batch_id") -> DataFrame:
    cols = [c for c in rows.columns]
    picked = rows.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(batch_column)).alias("_r"))
    return picked.select("_r.*")


def _split(rows: DataFrame, valid: Column, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = rows.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = tagged.where("_valid").drop("_valid")
    bad = tagged.where(~F.col("_valid")).drop("_valid").withColumn("reject_reason", reason)
    return good, bad


def order_feed_typed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(orders, quarantine)`` from landed order events.

    Orders: one row per ``order_id`` among valid rows, from its earliest
    batch; price as a decimal rounded half up to cents, date and time typed.
    Quarantine: rows whose time or date is not valid, raw text kept.
    """
    ts = parse_utc_timestamp("order_timestamp")
    d = parse_date("date_ordered")
    parsed = raw.withColumn("_ts", ts).withColumn("_d", d)
    reason = F.concat_ws("; ", F.when(F.col("_ts").isNull(), F.lit("invalid order_timestamp")),
                         F.when(F.col("_d").isNull(), F.lit("invalid date_ordered")))
    good, bad = _split(parsed, F.col("_ts").isNotNull() & F.col("_d").isNotNull(), reason)
    typed = good.select(
        "order_id", "order_item", F.col("price").cast(MONEY).alias("price"), "items_ordered", "status",
        F.col("_d").alias("date_ordered"), "customer_id", F.col("_ts").alias("order_timestamp"), "batch_id")
    return _earliest_delivery(typed, "order_id"), bad.drop("_ts", "_d")


def fleet_feed_typed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fleet, quarantine)`` from landed rig fleet records.

    Fleet: one flat row per ``rig_id`` among rows with a valid timestamp,
    from its earliest batch; dates typed (null when invalid), coordinates
    flattened (null when the struct or field is null).
    """
    ts = parse_utc_timestamp("timestamp")
    parsed = raw.withColumn("_ts", ts)
    good, bad = _split(parsed, F.col("_ts").isNotNull(), F.lit("invalid timestamp"))
    typed = good.select(
        "rig_id", "rig_name", "rig_type", "location", "operator", "depth_meters",
        "daily_production_barrels", "crew_size", "status",
        parse_date("commissioning_date").alias("commissioning_date"),
        parse_date("last_inspection").alias("last_inspection"),
        F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude"),
        "sensor_type", "sensor_value", F.col("_ts").alias("timestamp"), "batch_id")
    return _earliest_delivery(typed, "rig_id"), bad.drop("_ts")


def fleet_status_summary(fleet: DataFrame) -> DataFrame:
    """Per status and operator over typed fleet records: distinct rigs,
    records, total and mean daily production, mean crew and depth."""
    return (fleet.groupBy("status", "operator")
            .agg(F.count_distinct("rig_name").alias("rigs"), F.count(F.lit(1)).alias("records"),
                 F.sum("daily_production_barrels").cast("bigint").alias("total_daily_production"),
                 F.avg("daily_production_barrels").alias("avg_daily_production"),
                 F.avg("crew_size").alias("avg_crew_size"), F.avg("depth_meters").alias("avg_depth_meters")))


def order_feed_daily(orders: DataFrame) -> DataFrame:
    """Per order date over typed order events: orders, distinct customers,
    items and revenue (price x quantity where both are known)."""
    line = F.when(F.col("price").isNotNull() & F.col("items_ordered").isNotNull(),
                  F.col("price") * F.col("items_ordered"))
    return (orders.groupBy("date_ordered")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("items_ordered").cast("bigint").alias("items"),
                 F.coalesce(F.sum(line), F.lit(0)).cast("decimal(22,2)").alias("revenue")))


# Nominal sensor ranges of the fleet feed's readings, before their +-5%
# noise: (lower, upper), both allowed.
FLEET_SENSOR_RANGES = {"temperature": (150.0, 350.0), "pressure": (2000.0, 5000.0),
                       "water_level": (100.0, 500.0)}


def fleet_sensor_alerts(fleet: DataFrame, ranges=None) -> DataFrame:
    """Per operator, UTC day and sensor type over typed fleet records:
    readings, readings below and above the nominal range, and their share.
    Records of other sensor types or without a value are not readings."""
    ranges = ranges or FLEET_SENSOR_RANGES
    kind = F.col("sensor_type")
    lo = hi = None
    for name, (a, b) in ranges.items():
        lo = F.when(kind == name, F.lit(a)) if lo is None else lo.when(kind == name, F.lit(a))
        hi = F.when(kind == name, F.lit(b)) if hi is None else hi.when(kind == name, F.lit(b))
    v = F.col("sensor_value")
    rows = fleet.where(kind.isin(list(ranges)) & v.isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (rows.groupBy("operator", day.alias("reading_date"), "sensor_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(v < lo).alias("low_alerts"),
                 F.count_if(v > hi).alias("high_alerts"))
            .withColumn("alert_share", (F.col("low_alerts") + F.col("high_alerts")) / F.col("readings")))


def fleet_inspection_backlog(fleet: DataFrame, max_days: int = 90) -> DataFrame:
    """Per operator: rigs, and rigs overdue for inspection.

    Each rig is assessed by its latest record (ties by ``rig_id``): overdue when
    that record's ``last_inspection`` is more than ``max_days`` days before
    its UTC timestamp date, or unknown.  The latest record per rig is a
    grouped ``max_by``, which combines partially per task.
    """
    latest = (fleet.groupBy("rig_name")
              .agg(F.max_by(F.struct("operator", "last_inspection", "timestamp"),
                            F.struct("timestamp", "rig_id")).alias("_r"))
              .select("rig_name", "_r.*"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    age = F.datediff(day, F.col("last_inspection"))
    overdue = F.coalesce(age > max_days, F.lit(True))
    return (latest.groupBy("operator")
            .agg(F.count(F.lit(1)).alias("rigs"), F.count_if(overdue).alias("overdue_rigs"),
                 F.max(age).alias("max_days_since_inspection"))
            .withColumn("overdue_share", F.col("overdue_rigs") / F.col("rigs")))


def rig_status_history(fleet: DataFrame) -> DataFrame:
    """Periods in which each rig of the typed fleet table kept one status."""
    return periods(fleet, "rig_name", "status", "timestamp", "rig_id")


_DAY_US = 86_400_000_000


def fleet_monthly_production(fleet: DataFrame) -> DataFrame:
    """Barrels per operator and month from the daily rates that rigs report now and then.

    A record's rate holds until its rig's next record; stretches are divided at
    the start of each month (UTC).
    """
    order = ["timestamp", "rig_id"]
    rates = with_neighbour(fleet.select("rig_name", "operator", "daily_production_barrels", *order, time_slice("timestamp", 24 * 30)),
                           ["rig_name"], order, ["timestamp"], "next", step=1)
    start, end = F.unix_micros("timestamp"), F.unix_micros("next.timestamp")
    month = lambda at: F.trunc(F.date_from_unix_date(F.floor(at / _DAY_US).cast("int")), "month")
    months = rates.where(end > start).select(
        "*", F.explode(F.sequence(month(start), month(end), F.expr("interval 1 month"))).alias("month"))
    opens, closes = (F.unix_date(day).cast("long") * _DAY_US for day in ("month", F.add_months("month", 1)))
    days = (F.least(end, closes) - F.greatest(start, opens)) / float(_DAY_US)
    return months.withColumn("days", days).where("days > 0").groupBy("operator", "month").agg(
        F.count_distinct("rig_name").alias("rigs"), F.sum("days").alias("rig_days"),
        F.sum(F.col("daily_production_barrels") * F.col("days")).alias("barrels"))
