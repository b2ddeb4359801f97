"""Bronze song table: each newly arrived song file appended exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.songs_tsv import read_songs_tsv


def songs_bronze_stream(spark: SparkSession, landing_path: str, bronze_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append every song file under ``landing_path`` not yet ingested.

    A file stream source with the fixed 20-column schema feeds a Parquet
    file sink; the checkpoint records processed files and the sink's commit
    log makes each micro-batch land exactly once, so a rerun with no new
    file adds nothing and a stop between or during runs neither loses nor
    repeats a file.  Runs until all available files are processed.
    """
    options = {"recursiveFileLookup": "true"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(int(max_files_per_trigger))
    stream = read_songs_tsv(spark, landing_path, streaming=True, **options)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", bronze_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table as committed by the stream's sink."""
    return spark.read.parquet(bronze_path)
