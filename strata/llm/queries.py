"""Named corpus queries: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pair import round_trip
from strata.llm.common import documents, hash_remainder
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.fill_middle import fill_in_middle, original_text
from strata.llm.importance import resample
from strata.llm.language_model import code_lengths
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality import fit_quality, score_quality
from strata.llm.repeats import remove_repeats
from strata.llm.sharding import minimax_shards
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.llm.vectors import nearest_vectors

RANKS = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, equal texts together."""
    shards = minimax_shards(documents(spark, source_dir), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates of the documents and the one of each group that stays."""
    return exact_duplicates(documents(spark, source_dir))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return round_trip(documents(spark, source_dir), ranks_path())


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words a mix of all sources by weights 5, 2 and 1 takes from each document."""
    return mix_sources(documents(spark, source_dir))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return near_duplicates(documents(spark, source_dir))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the fit."""
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(hash_remainder(5) != 0))
    return score_quality(docs, model).select("doc_id", (hash_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document; a fifth of the ids is held out of the fit."""
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(hash_remainder(5) != 0))
    return score_toxicity(docs, model).withColumn("held_out", hash_remainder(5) == 0)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def document_code_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code length of every document; a seventh of the ids is held out of the model."""
    scored = code_lengths(documents(spark, source_dir), hash_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages from earlier documents."""
    return remove_repeats(documents(spark, source_dir))


def document_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in a middle, and of the text rebuilt from that."""
    made = fill_in_middle(documents(spark, source_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(), 256).alias("restored_sha256"))


def document_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in packed sequences of 2048 tokens."""
    pieces = pack_documents(documents(spark, source_dir), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
