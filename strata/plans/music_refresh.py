"""Music medallion jobs: song files -> bronze -> silver -> gold.

Bronze grows incrementally from a file stream.  Silver and gold are rebuilt
from all of bronze on every run, with the 15 quality rules counted while
their tables are written.  Silver is written once and read back by the gold tables, instead of being recomputed
per table; so are the sums over songs with audio features, which two gold tables share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.frames import union_all
from strata.operators import music as ops
from strata.operators.quality import observation_report, observe_rules
from strata.sources.tables import DATABASE, store_table, stored_table, table_row_counts
from strata.streaming.songs import read_bronze, songs_bronze_stream

METADATA_SILVER = "songs_metadata_silver"
AUDIO_SILVER = "songs_audio_features_silver"
LOCATION_GOLD = "artist_location_summary_gold"
GOLD_TABLES = ["top_artists_by_year_gold", "top_artists_overall_gold", "yearly_song_stats_gold",
               LOCATION_GOLD, "release_trends_gold", "artist_discography_gold",
               "musical_characteristics_gold", "tempo_time_signature_analysis_gold",
               "comprehensive_artist_profile_gold"]


def build_music_tables(spark: SparkSession, bronze: DataFrame, database: str = DATABASE, exact: bool = True) -> DataFrame:
    """Store silver and gold from ``bronze``; returns the quality report
    (``table_name, rule, passed, failed``), 15 rows, counted while the tables are written."""
    prepared = ops.songs_prepared(bronze)
    metadata, meta_obs = observe_rules(ops.songs_metadata(prepared), ops.METADATA_RULES, "metadata_rules")
    audio, audio_obs = observe_rules(ops.songs_audio_features(prepared), ops.AUDIO_RULES, "audio_rules")
    meta = store_table(metadata, METADATA_SILVER, database)
    aud = store_table(audio, AUDIO_SILVER, database)
    locations, location_obs = observe_rules(ops.artist_location_summary(meta), ops.LOCATION_RULES, "location_rules")
    pairs = ops.stored_pairs(meta, aud)
    gold = {
        "top_artists_by_year_gold": ops.top_artists_by_year(meta),
        "top_artists_overall_gold": ops.top_artists_overall(meta),
        "yearly_song_stats_gold": ops.yearly_song_stats(meta, aud, pairs),
        LOCATION_GOLD: locations,
        "release_trends_gold": ops.release_trends(meta, exact),
        "artist_discography_gold": ops.artist_discography(meta),
        "musical_characteristics_gold": ops.musical_characteristics(aud, exact),
        "tempo_time_signature_analysis_gold": ops.tempo_by_time_signature(aud, exact),
        "comprehensive_artist_profile_gold": ops.artist_profile(meta, aud, pairs=pairs),
    }
    for name, df in gold.items():
        store_table(df, name, database)
    return union_all([observation_report(spark, meta_obs, ops.METADATA_RULES, METADATA_SILVER),
                      observation_report(spark, audio_obs, ops.AUDIO_RULES, AUDIO_SILVER),
                      observation_report(spark, location_obs, ops.LOCATION_RULES, LOCATION_GOLD)])


def _ingest(spark: SparkSession, landing_path: str, work_dir: str) -> DataFrame:
    """Add new song files to the bronze table under ``work_dir`` and read it."""
    bronze = f"{work_dir.rstrip('/')}/songs_raw_bronze"
    songs_bronze_stream(spark, landing_path, bronze, f"{work_dir.rstrip('/')}/checkpoints/songs_raw_bronze")
    return read_bronze(spark, bronze)


def songs_medallion_refresh(spark: SparkSession, landing_path: str, work_dir: str, database: str = DATABASE) -> DataFrame:
    """Ingest new song files into bronze, rebuild silver and gold, and
    return the quality report of the 15 rules."""
    return build_music_tables(spark, _ingest(spark, landing_path, work_dir), database)


def songs_incremental_refresh(spark: SparkSession, landing_path: str, work_dir: str, database: str = DATABASE) -> DataFrame:
    """One incremental run: ingest new files, rebuild silver and gold from
    all of bronze, and return the row count of every stored table."""
    bronze = _ingest(spark, landing_path, work_dir)
    build_music_tables(spark, bronze, database)
    tables = {name: stored_table(spark, name, database) for name in [METADATA_SILVER, AUDIO_SILVER, *GOLD_TABLES]}
    return table_row_counts({"songs_raw_bronze": bronze, **tables})
