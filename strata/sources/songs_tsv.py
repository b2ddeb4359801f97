"""Headerless tab-separated song files, read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The 20 columns of a song file, in file order, with their types.
SONG_SCHEMA = StructType([
    StructField("artist_id", StringType()),
    StructField("artist_lat", DoubleType()),
    StructField("artist_long", DoubleType()),
    StructField("artist_location", StringType()),
    StructField("artist_name", StringType()),
    StructField("duration", DoubleType()),
    StructField("end_of_fade_in", DoubleType()),
    StructField("key", IntegerType()),
    StructField("key_confidence", DoubleType()),
    StructField("loudness", DoubleType()),
    StructField("release", StringType()),
    StructField("song_hotnes", DoubleType()),
    StructField("song_id", StringType()),
    StructField("start_of_fade_out", DoubleType()),
    StructField("tempo", DoubleType()),
    StructField("time_signature", DoubleType()),
    StructField("time_signature_confidence", DoubleType()),
    StructField("title", StringType()),
    StructField("year", IntegerType()),
    StructField("partial_sequence", IntegerType()),
])
SONG_COLUMNS = [f.name for f in SONG_SCHEMA.fields]

# Reader options: tab separated, no header, values kept exactly as written
# (no whitespace trimming), an empty field is null, a malformed number null,
# and a quote inside a quoted field is doubled.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "mode": "PERMISSIVE",
}


def read_songs_tsv(spark: SparkSession, path: str, streaming: bool = False,
                   **options: str) -> DataFrame:
    """Read song files under ``path`` with the fixed 20-column schema.

    ``streaming=True`` returns a file-stream source that picks up each new
    file once; extra reader options (for example ``maxFilesPerTrigger``)
    pass through.  Every line gives a row, also one whose fields are all
    empty, which a CSV source would skip.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.options(**options).text(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SONG_SCHEMA.fields)
    return lines.select(F.from_csv("value", schema, TSV_OPTIONS).alias("song")).select("song.*")


def songs_bronze_from_rows(song_rows: DataFrame) -> DataFrame:
    """The bronze song table from rows already holding the 20 columns."""
    return song_rows.select(*SONG_COLUMNS)
