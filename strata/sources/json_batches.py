"""Numbered JSON batch files: the landing format of the order and fleet feeds.

A feed folder holds one sub-folder per batch, ``<folder>/<batch column>=<n>``,
each with JSON Lines files of at most ``batch_size`` records.  Writing a
batch never touches other batches; reading the folder back recovers the
batch number from the folder name.  Files whose names start with ``_`` or
``.`` (such as a counter file) are ignored by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

# Order events as landed: every value as sent, dates and times as text.
ORDER_EVENT_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("order_item", StringType()),
    StructField("price", DoubleType()),
    StructField("items_ordered", IntegerType()),
    StructField("status", StringType()),
    StructField("date_ordered", StringType()),
    StructField("customer_id", StringType()),
    StructField("order_timestamp", StringType()),
])

COORDINATES = StructType([StructField("latitude", DoubleType()), StructField("longitude", DoubleType())])

# Rig fleet records as landed: nested coordinates, dates and times as text.
FLEET_SCHEMA = StructType([
    StructField("rig_id", StringType()),
    StructField("rig_name", StringType()),
    StructField("rig_type", StringType()),
    StructField("location", StringType()),
    StructField("operator", StringType()),
    StructField("depth_meters", IntegerType()),
    StructField("daily_production_barrels", IntegerType()),
    StructField("crew_size", IntegerType()),
    StructField("status", StringType()),
    StructField("commissioning_date", StringType()),
    StructField("last_inspection", StringType()),
    StructField("coordinates", COORDINATES),
    StructField("sensor_type", StringType()),
    StructField("sensor_value", DoubleType()),
    StructField("timestamp", StringType()),
])

# Writer options: JSON Lines, times in UTC ISO 8601, dates yyyy-MM-dd.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
}


def write_json_batches(df: DataFrame, path: str, batch_id: int, batch_size: int | None = 100,
                       batch_column: str = "batch_id", mode: str = "errorifexists") -> str:
    """Add batch ``batch_id`` under ``path``; returns the batch folder.

    Files hold at most ``batch_size`` records (no cap when None), one JSON
    record per line.
    The default mode refuses to write a batch that already exists; a stream
    retrying its own batch passes ``mode="overwrite"`` so only that batch's
    folder is replaced.
    """
    target = f"{path.rstrip('/')}/{batch_column}={int(batch_id)}"
    writer = df.write.mode(mode).options(**JSON_WRITE_OPTIONS)
    if batch_size:
        writer = writer.option("maxRecordsPerFile", int(batch_size))
    writer.json(target)
    return target


def read_json_batches(spark: SparkSession, path: str, schema: StructType,
                      array_files: bool = False, batch_column: str = "batch_id") -> DataFrame:
    """Read every batch under ``path`` with an explicit schema.

    ``array_files`` reads files that hold one indented JSON array each
    instead of JSON Lines.  The batch number comes from the folder name.
    """
    full = StructType(list(schema.fields) + [StructField(batch_column, LongType())])
    return (spark.read.schema(full).option("multiLine", "true" if array_files else "false")
            .option("timeZone", "UTC").json(path))
