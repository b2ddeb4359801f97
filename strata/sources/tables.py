"""Raw tables, and tables stored by name in Spark's catalog.

Stored tables belong to a database.  A job replaces its tables whole on every
run, and readers ask the catalog for them by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.frames import union_all
from strata.session import fresh_dir

DATABASE = "strata"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read the raw Parquet table ``<source_dir>/<name>.parquet``.

    Passing ``columns`` prunes the scan early; Catalyst would prune anyway
    for later projections, this only documents intent at the call site.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def store_table(df: DataFrame, name: str, database: str = DATABASE, comment: str | None = None) -> DataFrame:
    """Replace the table ``name`` by the rows of ``df``; returns the stored table.

    The database is created on first use, with its files in a new folder under
    the shared root.  Only tables that the catalog already holds are replaced, so no
    other files are ever touched.
    """
    spark = df.sparkSession
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{fresh_dir(spark, database)}'")
    full_name = f"`{database}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(full_name)
    if comment:
        spark.sql("COMMENT ON TABLE IDENTIFIER(:name) IS '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'",
                  args={"name": full_name})
    return stored_table(spark, name, database)


def store_query(spark: SparkSession, name: str, select_sql: str, database: str = DATABASE,
                comment: str | None = None) -> DataFrame:
    """Replace the table ``name`` by the result of a SQL ``SELECT``."""
    return store_table(spark.sql(select_sql), name, database, comment)


def stored_table(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """Read a stored table by its name."""
    return spark.table(f"`{database}`.`{name}`")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``row_count``.

    Each count is a global aggregate with map-side partial counts; the
    union runs as one Spark job.
    """
    return union_all(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                     for name, df in tables.items())
