"""Repeatable test tables generated on the cluster.

Each generator starts from ``spark.range(n)`` and derives every column from
a hash of ``(seed, column, id)`` (see ``strata.functions.draws``), so the
same ``n``, ``seed`` and ``as_of`` give the same rows however many
partitions run the work, and generation scales out with ``n``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import draws

# Invented product names of the base order table (20).
ORDER_ITEMS = [
    "Amber Kite", "Birch Stool", "Copper Kettle", "Dune Lantern", "Elm Chessboard",
    "Felt Slippers", "Glass Marbles", "Harbor Blanket", "Iris Notebook", "Juniper Candle",
    "Knit Scarf", "Linen Apron", "Maple Yo-yo", "Nickel Whistle", "Oak Bookend",
    "Paper Globe", "Quartz Timer", "River Canoe", "Slate Coaster", "Tin Robot",
]
# Invented product names of the order event feed (the 20 above plus 15 more).
ORDER_EVENT_ITEMS = ORDER_ITEMS + [
    "Umber Easel", "Velvet Cushion", "Willow Basket", "Xylo Set", "Yarn Bundle",
    "Zinc Planter", "Ash Ladder", "Brass Compass", "Cedar Chest", "Denim Satchel",
    "Enamel Mug", "Fern Terrarium", "Granite Mortar", "Hazel Broom", "Ivory Teapot",
]
ORDER_STATUSES = ["approved", "fulfilled", "pending"]
# Invented rig fleet vocabularies: 9 model names for the rig type, 12 locations, 12 operators.
RIG_TYPES = ["Aurora", "Basalt", "Cygnet", "Dynamo", "Everest", "Falcon", "Gallant", "Horizon", "Ivory"]
RIG_LOCATIONS = ["Alder Basin", "Brine Shelf", "Cobalt Reach", "Drift Bank", "Ember Trough",
                 "Fallow Deep", "Gannet Ridge", "Heron Bight", "Islet Field", "Jetty Sound",
                 "Kelp Plateau", "Lantern Bay"]
RIG_OPERATORS = ["Northwake Drilling", "Saltmere Energy", "Palefin Offshore", "Quillstone", "Redharbor Wells",
                 "Tidewright", "Umberline Resources", "Vantry Deepwater", "Westmoor Rigs", "Yarrow Petroleum",
                 "Zephyr Subsea", "Ostrel Exploration"]
RIG_STATUSES = ["active", "maintenance", "standby", "decommissioned"]
# Fleet sensor base ranges before the +-5% noise.
FLEET_SENSOR_RANGES = {"temperature": (150.0, 350.0), "pressure": (2000.0, 5000.0),
                       "water_level": (100.0, 500.0)}
POS_LOCATIONS = {"POS": None, "Online": "WEB-01", "Mobile": "APP-01"}


_DAY_US = 86_400_000_000


def _as_of(as_of: dt.datetime | dt.date | str) -> Column:
    """The as-of instant; a naive datetime or a date is taken as UTC, so the
    generated rows do not depend on the session time zone."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = as_of.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    elif isinstance(as_of, dt.date):
        text = f"{as_of.isoformat()}T00:00:00Z"
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp")


def _days_before(as_of, days: Column) -> Column:
    """The UTC calendar day ``days`` before the as-of instant."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_as_of(as_of)) / F.lit(_DAY_US)).cast("int"))
    return F.date_sub(day, days)


def _iso_before(as_of, seed: int, name: str, max_seconds: int) -> Column:
    """ISO UTC text of an instant up to ``max_seconds`` before ``as_of``."""
    offset = draws.integer(seed, name, 0, max_seconds * 1_000_000)
    ts = F.timestamp_micros(F.unix_micros(_as_of(as_of)) - offset)
    # Shift to UTC wall-clock before formatting, whatever the session zone.
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def _cents(seed: int, name: str, lo: float, hi: float) -> Column:
    return (draws.integer(seed, name, int(round(lo * 100)), int(round(hi * 100))) / 100).cast("decimal(12,2)")


def synth_orders(spark: SparkSession, n: int, seed: int, as_of) -> DataFrame:
    """``n`` orders in the base order schema, all values uniform, no nulls."""
    return spark.range(int(n)).select(
        draws.uuid4(seed, "order_id").alias("order_id"),
        draws.choice(seed, "order_item", ORDER_ITEMS).alias("order_item"),
        _cents(seed, "price", 10.0, 1000.0).alias("price"),
        draws.integer(seed, "items_ordered", 1, 10).alias("items_ordered"),
        draws.choice(seed, "status", ORDER_STATUSES).alias("status"),
        _days_before(as_of, draws.integer(seed, "date_ordered", 0, 30)).alias("date_ordered"),
    )


def synth_order_events(spark: SparkSession, n: int, seed: int, as_of) -> DataFrame:
    """``n`` order events for the JSON feed, dates and times as text."""
    return spark.range(int(n)).select(
        draws.uuid4(seed, "order_id").alias("order_id"),
        draws.choice(seed, "order_item", ORDER_EVENT_ITEMS).alias("order_item"),
        _cents(seed, "price", 10.0, 1000.0).cast("double").alias("price"),
        draws.integer(seed, "items_ordered", 1, 10).alias("items_ordered"),
        draws.choice(seed, "status", ORDER_STATUSES).alias("status"),
        F.date_format(_days_before(as_of, draws.integer(seed, "date_ordered", 0, 30)), "yyyy-MM-dd")
        .alias("date_ordered"),
        draws.uuid4(seed, "customer_id").alias("customer_id"),
        _iso_before(as_of, seed, "order_timestamp", 86_400).alias("order_timestamp"),
    )


def synth_rig_fleet(spark: SparkSession, n: int, seed: int, as_of) -> DataFrame:
    """``n`` rig fleet records with nested coordinates and one reading each.

    The reading is a base value uniform in its sensor's range times a factor
    uniform in 0.95 to 1.05, rounded to cents.
    """
    sensor = draws.choice(seed, "sensor_type", list(FLEET_SENSOR_RANGES))
    lo = F.element_at(F.create_map(*[x for k, (a, _) in FLEET_SENSOR_RANGES.items()
                                     for x in (F.lit(k), F.lit(a))]), sensor)
    hi = F.element_at(F.create_map(*[x for k, (_, b) in FLEET_SENSOR_RANGES.items()
                                     for x in (F.lit(k), F.lit(b))]), sensor)
    base = lo + draws.uniform(seed, "sensor_base") * (hi - lo)
    factor = draws.between(seed, "sensor_noise", 0.95, 1.05)
    coords = F.struct(F.round(draws.between(seed, "latitude", -60.0, 70.0), 6).alias("latitude"),
                      F.round(draws.between(seed, "longitude", -180.0, 180.0), 6).alias("longitude"))
    return spark.range(int(n)).select(
        draws.uuid4(seed, "rig_id").alias("rig_id"),
        F.concat(F.lit("RIG-"), draws.integer(seed, "rig_name", 1000, 9999).cast("string")).alias("rig_name"),
        draws.choice(seed, "rig_type", RIG_TYPES).alias("rig_type"),
        draws.choice(seed, "location", RIG_LOCATIONS).alias("location"),
        draws.choice(seed, "operator", RIG_OPERATORS).alias("operator"),
        draws.integer(seed, "depth_meters", 50, 3000).alias("depth_meters"),
        draws.integer(seed, "daily_production_barrels", 1000, 50000).alias("daily_production_barrels"),
        draws.integer(seed, "crew_size", 50, 200).alias("crew_size"),
        draws.choice(seed, "status", RIG_STATUSES).alias("status"),
        F.date_format(_days_before(as_of, draws.integer(seed, "commissioning", 365, 7300)), "yyyy-MM-dd")
        .alias("commissioning_date"),
        F.date_format(_days_before(as_of, draws.integer(seed, "inspection", 1, 180)), "yyyy-MM-dd")
        .alias("last_inspection"),
        coords.alias("coordinates"),
        sensor.alias("sensor_type"),
        F.round(base * factor, 2).alias("sensor_value"),
        _iso_before(as_of, seed, "timestamp", 86_400).alias("timestamp"),
    )


def synth_pos_sales(spark: SparkSession, channel: str, n: int, seed: int, as_of) -> DataFrame:
    """``n`` sales of one channel with deliberate defects.

    Defects are placed by id, one residue of ``id % 100`` each, so every
    kind occurs in any 1000 consecutive ids: null product (7), quantity (17),
    unit price (27), customer (37), total (47); zero total (57); negative
    total, a refund (67).  Other totals are quantity x unit price; missing
    fields do not change the sale's total.
    """
    slot = F.col("id") % 100
    qty = draws.integer(seed, "quantity", 1, 10)
    price = _cents(seed, "unit_price", 1.0, 200.0)
    total = (qty * price).cast("decimal(12,2)")
    location = (F.lit(POS_LOCATIONS[channel]) if POS_LOCATIONS.get(channel)
                else F.concat(F.lit("L"), draws.integer(seed, "location", 1000, 1099).cast("string")))
    return spark.range(int(n)).select(
        F.concat(F.lit(f"{channel[:3].upper()}-"), F.col("id").cast("string")).alias("transaction_id"),
        F.lit(channel).alias("source_channel"),
        F.when(slot != 7, F.concat(F.lit("P"), draws.integer(seed, "product", 1, 5000).cast("string")))
        .alias("product_id"),
        F.when(slot != 17, qty).alias("quantity"),
        F.when(slot != 27, price).alias("unit_price"),
        F.when(slot == 47, F.lit(None)).when(slot == 57, F.lit(0).cast("decimal(12,2)"))
        .when(slot == 67, -total).otherwise(total).cast("decimal(12,2)").alias("total_amount"),
        _days_before(as_of, draws.integer(seed, "sale_date", 0, 29)).alias("sale_date"),
        F.when(slot != 37, F.concat(F.lit("C"), draws.integer(seed, "customer", 1, 2000).cast("string")))
        .alias("customer_id"),
        location.alias("location_id"),
    )
