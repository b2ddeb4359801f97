"""Streaming sensor ingest and range alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from strata.operators.sensors import latest_readings, out_of_range
from strata.session import measured
from strata.sources.tables import DATABASE, store_table

READING_COLUMNS = ["event_id", "rig_name", "location", "region", "sensor_type", "sensor_value",
                   "timestamp", "latitude", "longitude", "received_at"]
ALERT_COLUMNS = ["event_id", "rig_name", "sensor_type", "sensor_value", "timestamp", "bound",
                 "limit_value"]


def _store_once(stream: DataFrame, columns: Sequence[str], table_path: str, checkpoint: str, available_now: bool,
                replace: bool = False) -> StreamingQuery:
    """Append rows to a table that holds one row per ``event_id``.

    The table is partitioned by ``reading_date``, the UTC day of the
    reading's timestamp, which all copies of an event share.  Each micro-batch:

    1. keeps, per event, the copy received first within the batch;
    2. drops events already stored, by a join against only the table
       partitions of the dates present in the batch -- late readings touch
       their own old day, never the whole table;
    3. appends the rest, grouped by date so that each date gets few files.

    With ``replace``, a copy received before the stored one is appended too, and its
    column ``replaces`` names the ``received_at`` of the copy whose place it takes.

    Rows are dealt by ``event_id`` once, for steps 1 and 2 together.  No state grows
    with the stream, and step 2 makes a retried micro-batch harmless: rows it
    already wrote are found and skipped.
    """
    spark = stream.sparkSession
    fields = {f.name: f for f in stream.schema.fields}
    marks = [StructField("replaces", TimestampType())] if replace else []
    table_schema = StructType([fields[c] for c in columns] + marks + [StructField("reading_date", DateType())])
    # Create the (empty) table up front so every batch can read it.
    (spark.createDataFrame([], table_schema).write.mode("append")
     .partitionBy("reading_date").parquet(table_path))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select(day.alias("reading_date")).distinct().collect()]
        firsts = (batch.repartition("event_id").groupBy("event_id")
                  .agg(F.min_by(F.struct(*columns), F.col("received_at")).alias("_r")).select("_r.*"))
        stored = spark.read.schema(table_schema).parquet(table_path).where(F.col("reading_date").isin(dates))
        if replace:
            seen = stored.groupBy("event_id").agg(F.min("received_at").alias("replaces"))
            new = firsts.join(seen, "event_id", "left").where("replaces IS NULL OR received_at < replaces")
        else:
            new = firsts.join(stored.select("event_id"), "event_id", "left_anti")
        (new.withColumn("reading_date", day).hint("rebalance", "reading_date")
         .write.mode("append").partitionBy("reading_date").parquet(table_path))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_readings(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of readings, of each ``event_id`` the copy received first.

    Readings may arrive in any order; ``read_readings`` reads the table.
    """
    return _store_once(stream, READING_COLUMNS, table_path, checkpoint, available_now, replace=True)


def read_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings that ``ingest_readings`` keeps, without copies whose place an earlier one took."""
    stored = spark.read.parquet(table_path)
    # Usually few or none; stored, so that Spark knows and leaves the readings where they are.
    replaced = measured(stored.where("replaces IS NOT NULL").select("event_id", F.col("replaces").alias("received_at")), "replaced-readings")
    return stored.join(replaced, ["event_id", "received_at"], "left_anti").select(*READING_COLUMNS)


def threshold_alerts(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one alert per event whose value is outside its sensor range.

    A copy of an alerted reading, however late, finds the stored alert of its
    date and raises no second one.
    """
    return _store_once(out_of_range(stream), ALERT_COLUMNS, table_path, checkpoint, available_now)


def live_dashboard(stream: DataFrame, table: str, checkpoint: str, database: str = DATABASE,
                   available_now: bool = True) -> StreamingQuery:
    """Keep a stored table of each rig's latest readings.

    The latest readings are the stream's checkpointed state, one row per rig, so an
    old reading never replaces a newer one, also after a restart.  Every
    micro-batch replaces the small table whole, which makes a repeated one harmless.
    """
    def write(rigs: DataFrame, batch_id: int) -> None:
        store_table(rigs, table, database, comment="Latest readings of every rig")

    writer = latest_readings(stream).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
