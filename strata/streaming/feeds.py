"""Landing a stream of feed records as numbered JSON batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.sources.json_batches import read_json_batches, write_json_batches

LANDED = "landed_batch"


def _batch_number(spark: SparkSession, record: str, micro_batch: int) -> int:
    """The landed number of a micro-batch: the one recorded, else the next free one."""
    schema = "micro_batch long, number long"
    try:
        known = dict(spark.read.schema(schema).json(record).groupBy("micro_batch").agg(F.max("number"))
                     .orderBy(F.desc("micro_batch")).limit(2).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = {}
    if micro_batch in known:
        return known[micro_batch]
    number = max(known.values(), default=0) + 1
    spark.createDataFrame([(micro_batch, number)], schema).coalesce(1).write.mode("append").json(record)
    return number


def land_json_feed(stream: DataFrame, landing_path: str, checkpoint: str, batch_size: int | None = None,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write each micro-batch as one numbered JSON batch.

    Batch numbers start at 1, have no gaps, and continue after a restart;
    a micro-batch without records takes none.  The number of each micro-batch
    is recorded beside the checkpoint before its records land.  ``batch_size``
    caps the records per file; by default a batch's files follow the
    micro-batch's partitions, so a large batch does not become a flood of
    small files.  A micro-batch
    that is retried after a failure writes the same number again and
    replaces only that batch's folder, so a retry never duplicates rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            number = _batch_number(batch.sparkSession, f"{checkpoint}/landed_numbers", batch_id)
            write_json_batches(batch, landing_path, number, batch_size, LANDED, mode="overwrite")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed_feed(spark: SparkSession, landing_path: str, schema: StructType) -> DataFrame:
    """Every landed record with its ``landed_batch`` number."""
    return read_json_batches(spark, landing_path, schema, batch_column=LANDED)
