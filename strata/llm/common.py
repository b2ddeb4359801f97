"""Column expressions and storage shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = 2**63 - 1


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def body(column: str = "text") -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def filled_id() -> Column:
    """The doc_id for Python workers, where a missing one would turn its neighbours into floats.

    ``NO_ID``, the largest number, stands for a missing doc_id; ``real_id`` turns it back.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def real_id(column: str = "doc_id") -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder under the shared root and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = fresh_dir(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hash_remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of an id written as text, modulo ``divisor`` (null: -1)."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(-1))


def ship_file(frame: DataFrame, path: str) -> str:
    """Send a file to every executor once; returns its name there."""
    frame.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)
