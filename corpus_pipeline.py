"""Prepare a folder's documents for training a language model.

Poor documents go, then exact and near copies; the sources are mixed to their
weights, and the texts are encoded.  ``STAGES`` lists the steps in order.  Each
takes (spark, docs, source_dir) and returns the documents it keeps, with all
their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pair import encode_documents
from strata.llm.common import body, documents, stored
from strata.llm.exact_dedup import exact_duplicates, normalised
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality import THRESHOLD, fit_quality, quality_score
from strata.llm.queries import ranks_path


def _key() -> Column:
    """The id of a row; rows without a doc_id go by a hash of their text."""
    return F.coalesce("doc_id", F.xxhash64(body()))


def _text_key() -> Column:
    """A key for each doc_id and text, since different texts may share a doc_id."""
    return F.xxhash64("doc_id", body())


def _keyed(docs: DataFrame, key: Column, *extra: Column) -> DataFrame:
    """Whole rows in one column, beside their key, so that no column names clash."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"), *extra)


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(quality_score(model, body()) >= THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    kept = exact_duplicates(docs.select(_key().alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("key"), "text_sha256")
    rows = _keyed(docs, _key(), F.sha2(normalised(), 256).alias("text_sha256")).join(kept, ["key", "text_sha256"], "left_semi")
    return rows.dropDuplicates(["key", "text_sha256"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by similar shingles."""
    kept = near_duplicates(docs.select(_text_key().alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return _keyed(docs, _text_key()).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    taken = mix_sources(docs.select(_text_key().alias("doc_id"), "text", "source")).where("taken > 0").select(
        F.col("doc_id").alias("key"), F.expr("explode(sequence(1, cast(taken div size as int)))").alias("pass"))
    return _keyed(docs, _text_key()).join(taken, "key").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, ranks_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents; each one's result is stored."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
