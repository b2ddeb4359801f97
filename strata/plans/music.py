"""Music queries over the raw ``song_rows`` table, used as the bronze table.

Silver is recomputed from bronze inside each plan; the medallion job in
``strata.plans.music_refresh`` stores silver once and reads it for gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.frames import union_all
from strata.operators import music as ops
from strata.operators.quality import expectation_report, split_quarantine
from strata.sources.songs_tsv import songs_bronze_from_rows
from strata.sources.tables import DATABASE, read_table, store_table

TABLE = "song_rows"


def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_bronze_from_rows(read_table(spark, source_dir, TABLE))


def _prepared(spark, source_dir):
    return ops.songs_prepared(_bronze(spark, source_dir))


def _metadata(spark, source_dir):
    return ops.songs_metadata(_prepared(spark, source_dir))


def _audio(spark, source_dir):
    return ops.songs_audio_features(_prepared(spark, source_dir))


def _joined(spark, source_dir):
    return ops.songs_with_audio(_metadata(spark, source_dir), _audio(spark, source_dir))


def songs_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows cut to the nine columns the silver tables read."""
    return _prepared(spark, source_dir)


def songs_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metadata silver: songs with a known year."""
    return _metadata(spark, source_dir)


def songs_audio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audio silver: songs with a positive tempo and time signature."""
    return _audio(spark, source_dir)


def metadata_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of the metadata rules over metadata silver."""
    return expectation_report(_metadata(spark, source_dir), ops.METADATA_RULES)


def audio_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of the audio rules over audio silver."""
    return expectation_report(_audio(spark, source_dir), ops.AUDIO_RULES)


def location_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of the location rules over the location summary."""
    return expectation_report(ops.artist_location_summary(_metadata(spark, source_dir)),
                              ops.LOCATION_RULES)


def songs_quarantine(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Store metadata silver's valid rows and, apart, the rows that fail a rule
    with the rules' names; returns both tables' rows with a validity flag."""
    valid, rejected = split_quarantine(_metadata(spark, source_dir), ops.METADATA_RULES)
    valid = store_table(valid, "songs_valid", database).withColumn("failed_rules", F.array().cast("array<string>"))
    rejected = store_table(rejected, "songs_quarantined", database)
    return union_all([valid.withColumn("is_valid", F.lit(True)), rejected.withColumn("is_valid", F.lit(False))])


def songs_with_audio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metadata silver joined to audio silver on artist and title."""
    return _joined(spark, source_dir)


def top_artists_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: songs per artist and year."""
    return ops.top_artists_by_year(_metadata(spark, source_dir))


def top_artists_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: songs per artist."""
    return ops.top_artists_overall(_metadata(spark, source_dir))


def yearly_song_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: per year over joined songs, with the exact median tempo."""
    return ops.yearly_song_stats(_metadata(spark, source_dir), _audio(spark, source_dir))


def yearly_song_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: per year over joined songs, for callers that accept a median near the exact one.

    Counting tempos made the exact median as cheap as a sketch, so this returns it too."""
    return yearly_song_stats(spark, source_dir)


def artist_location_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: songs, mean duration and artists per location."""
    return ops.artist_location_summary(_metadata(spark, source_dir))


def release_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: per-year release statistics with the exact median duration."""
    return ops.release_trends(_metadata(spark, source_dir))


def artist_discography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: catalogue of artists with at least three songs."""
    return ops.artist_discography(_metadata(spark, source_dir), min_songs=3)


def musical_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: songs by tempo category, time signature and duration category."""
    return ops.musical_characteristics(_audio(spark, source_dir))


def tempo_by_time_signature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: tempo distribution per time signature, exact quartiles."""
    return ops.tempo_by_time_signature(_audio(spark, source_dir), exact=True)


def tempo_by_time_signature_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: tempo distribution per time signature, sketch quartiles."""
    return ops.tempo_by_time_signature(_audio(spark, source_dir), exact=False)


def artist_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: profile of artists with at least five joined songs."""
    return ops.artist_profile(_metadata(spark, source_dir), _audio(spark, source_dir))


def popularity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time signatures ranked by how many audio songs use them."""
    return ops.popularity_rank(_audio(spark, source_dir))


def top_k_artists_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most prolific artists of each year."""
    return ops.top_k_artists_per_year(_metadata(spark, source_dir), k=5)


def decade_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decade's leading artist by songs and by albums."""
    return ops.decade_leaders(_metadata(spark, source_dir))


def decade_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-decade catalogue measures and their change from the decade before."""
    return ops.decade_trends(_metadata(spark, source_dir), _audio(spark, source_dir))


def record_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest and lowest year of every yearly measure."""
    return ops.record_years(yearly_song_stats(spark, source_dir),
                            ops.release_trends(_metadata(spark, source_dir)))


def largest_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten releases with the most tracks."""
    return ops.largest_releases(_metadata(spark, source_dir), k=10)


def catalog_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top hundred artists with rank, gap to first and cumulative share."""
    return ops.catalog_concentration(_metadata(spark, source_dir), k=100)


def location_tempo(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location summary with each location's mean tempo."""
    return ops.location_tempo(_metadata(spark, source_dir), _audio(spark, source_dir))


def career_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten artists by career span, hours of music and songs per year."""
    return ops.career_leaders(ops.artist_discography(_metadata(spark, source_dir)), k=10)


def style_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most and ten least consistent artists by tempo variation.

    Reads no quantile of the profile, so the profile's single-aggregation
    form (sketch median) serves.
    """
    return ops.style_extremes(ops.artist_careers(_metadata(spark, source_dir), _audio(spark, source_dir)), k=10)


def music_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three Pearson correlations across the catalogue.

    No correlation reads a median, so the single-aggregation forms of the
    release trends and artist profiles (sketch medians) serve.
    """
    return ops.music_correlations(ops.release_trends(_metadata(spark, source_dir), exact=False),
                                  ops.artist_careers(_metadata(spark, source_dir), _audio(spark, source_dir)),
                                  _audio(spark, source_dir))


def tempo_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song shares by tempo category, overall and per split."""
    return ops.tempo_category_mix(_audio(spark, source_dir))


# DuckDB SQL stating what the music queries return, over a view named
# song_rows; the tests compare each query with it.
_META = ("SELECT title AS song_title, artist_name, artist_id, artist_location, release, year, "
         "duration FROM song_rows WHERE year > 0")
_AUDIO = ("SELECT title AS song_title, artist_name, tempo, time_signature, duration FROM song_rows "
          "WHERE tempo > 0 AND time_signature > 0")
_JOINED = (f"SELECT m.*, a.tempo, a.time_signature FROM ({_META}) m JOIN ({_AUDIO}) a "
           "ON m.artist_name = a.artist_name AND m.song_title = a.song_title")


def _rules_sql(source: str, rules) -> str:
    parts = [f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({pred}, false)) AS passed, "
             f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS failed FROM ({source}) s"
             for name, pred in rules]
    return " UNION ALL ".join(parts)


SONGS_PREPARED_SQL = ("SELECT artist_id, artist_name, artist_location, duration, release, tempo, "
                      "time_signature, title AS song_title, year FROM song_rows")
SONGS_METADATA_SQL = _META
SONGS_AUDIO_FEATURES_SQL = _AUDIO
SONGS_WITH_AUDIO_SQL = _JOINED
_LOCATION_SUMMARY = f"""
SELECT coalesce(artist_location, 'Unknown') AS location, count(*) AS songs_from_location,
       avg(duration) AS avg_duration_seconds, count(DISTINCT artist_name) AS unique_artists_from_location
FROM ({_META}) m GROUP BY 1"""
METADATA_EXPECTATIONS_SQL = _rules_sql(_META, ops.METADATA_RULES)
AUDIO_EXPECTATIONS_SQL = _rules_sql(_AUDIO, ops.AUDIO_RULES)
LOCATION_EXPECTATIONS_SQL = _rules_sql(_LOCATION_SUMMARY, ops.LOCATION_RULES)
TOP_ARTISTS_BY_YEAR_SQL = (f"SELECT artist_name, year, count(*) AS total_number_of_songs FROM ({_META}) m "
                           "GROUP BY artist_name, year")
TOP_ARTISTS_OVERALL_SQL = (f"SELECT artist_name, count(*) AS total_number_of_songs FROM ({_META}) m "
                           "GROUP BY artist_name")
YEARLY_SONG_STATS_SQL = f"""
SELECT year, count(*) AS song_count, avg(duration) AS avg_duration_seconds,
       max(duration) AS max_duration_seconds, min(duration) AS min_duration_seconds,
       avg(tempo) AS avg_tempo_bpm, quantile_disc(tempo, 0.5) AS median_tempo_bpm
FROM ({_JOINED}) j WHERE year > 0 GROUP BY year"""
ARTIST_LOCATION_SUMMARY_SQL = _LOCATION_SUMMARY
RELEASE_TRENDS_SQL = f"""
SELECT year, count(*) AS total_songs_released, count(DISTINCT release) AS unique_releases,
       count(DISTINCT artist_name) AS active_artists, avg(duration) AS avg_song_duration,
       quantile_disc(duration, 0.5) AS median_song_duration, max(duration) AS longest_song_duration,
       min(duration) AS shortest_song_duration,
       count(*) / nullif(count(DISTINCT release), 0) AS songs_per_release
FROM ({_META}) m GROUP BY year"""
ARTIST_DISCOGRAPHY_SQL = f"""
SELECT artist_name, count(*) AS total_songs, count(DISTINCT release) AS album_count,
       min(year) AS career_start_year, max(year) AS career_end_year,
       avg(duration) AS avg_song_duration, sum(duration) AS total_catalog_duration_seconds,
       max(year) - min(year) + 1 AS career_span_years,
       count(*) / nullif(count(DISTINCT release), 0) AS songs_per_album,
       sum(duration) / 3600.0 AS total_catalog_duration_hours
FROM ({_META}) m GROUP BY artist_name HAVING count(*) >= 3"""
_CATEGORIES = f"""
SELECT *, CASE WHEN tempo < 80 THEN 'Slow' WHEN tempo < 120 THEN 'Medium' WHEN tempo < 160 THEN 'Fast'
               ELSE 'Very Fast' END AS tempo_category,
          CASE WHEN duration < 180 THEN 'Short' WHEN duration < 300 THEN 'Medium' ELSE 'Long' END
              AS duration_category
FROM ({_AUDIO}) a"""
MUSICAL_CHARACTERISTICS_SQL = f"""
SELECT tempo_category, time_signature, duration_category, count(*) AS song_count,
       avg(tempo) AS avg_tempo, avg(duration) AS avg_duration, quantile_disc(tempo, 0.5) AS median_tempo
FROM ({_CATEGORIES}) c GROUP BY 1, 2, 3"""
TEMPO_BY_TIME_SIGNATURE_SQL = f"""
SELECT time_signature, count(*) AS song_count, avg(tempo) AS avg_tempo, min(tempo) AS min_tempo,
       max(tempo) AS max_tempo, quantile_disc(tempo, 0.25) AS tempo_q1,
       quantile_disc(tempo, 0.5) AS tempo_median, quantile_disc(tempo, 0.75) AS tempo_q3,
       stddev_samp(tempo) AS tempo_stddev, avg(duration) AS avg_duration,
       max(tempo) - min(tempo) AS tempo_range,
       CAST(row_number() OVER (ORDER BY count(*) DESC, time_signature) AS INTEGER) AS popularity_rank
FROM ({_AUDIO}) a GROUP BY time_signature"""
POPULARITY_RANK_SQL = f"""
SELECT time_signature, count(*) AS song_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, time_signature) AS INTEGER) AS popularity_rank
FROM ({_AUDIO}) a GROUP BY time_signature"""
ARTIST_PROFILE_SQL = f"""
WITH ts AS (SELECT artist_name, time_signature, count(*) AS n FROM ({_JOINED}) j
            GROUP BY artist_name, time_signature),
     mc AS (SELECT artist_name, first(time_signature ORDER BY n DESC, time_signature) AS mc
            FROM ts GROUP BY artist_name),
     p AS (SELECT artist_name, count(*) AS total_songs, count(DISTINCT release) AS album_count,
                  min(year) AS career_start, max(year) AS career_end, avg(duration) AS avg_song_length,
                  avg(tempo) AS avg_tempo, quantile_disc(tempo, 0.5) AS median_tempo,
                  stddev_samp(tempo) AS tempo_variation,
                  count(DISTINCT time_signature) AS time_signature_diversity,
                  sum(duration) AS total_catalog_duration
           FROM ({_JOINED}) j GROUP BY artist_name HAVING count(*) >= 5)
SELECT p.artist_name, total_songs, album_count, career_start, career_end, avg_song_length, avg_tempo,
       median_tempo, tempo_variation, time_signature_diversity, mc.mc AS most_common_time_signature,
       total_catalog_duration, career_end - career_start + 1 AS career_span,
       total_songs / (career_end - career_start + 1) AS songs_per_year,
       CASE WHEN tempo_variation < 15 THEN 'Very Consistent' WHEN tempo_variation < 25 THEN 'Consistent'
            WHEN tempo_variation < 35 THEN 'Moderate' ELSE 'Diverse' END AS musical_consistency
FROM p JOIN mc ON p.artist_name IS NOT DISTINCT FROM mc.artist_name"""
TOP_K_ARTISTS_PER_YEAR_SQL = f"""
SELECT year, rank, artist_name, songs FROM (
  SELECT year, artist_name, count(*) AS songs,
         CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, artist_name) AS INTEGER) AS rank
  FROM ({_META}) m WHERE artist_name IS NOT NULL GROUP BY year, artist_name) t WHERE rank <= 5"""
LARGEST_RELEASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, release) AS INTEGER) AS rank, release,
       count(*) AS track_count, count(DISTINCT artist_name) AS artists, min(year) AS first_year,
       max(year) AS last_year
FROM ({_META}) m WHERE release IS NOT NULL GROUP BY release ORDER BY rank LIMIT 10"""
TEMPO_CATEGORY_MIX_SQL = f"""
WITH c AS ({_CATEGORIES}),
     s AS (SELECT 'all' AS split_by, CAST(NULL AS VARCHAR) AS split_value, tempo_category, count(*) AS n
           FROM c GROUP BY tempo_category
           UNION ALL SELECT 'time_signature', CAST(time_signature AS VARCHAR), tempo_category, count(*)
           FROM c GROUP BY 2, 3
           UNION ALL SELECT 'duration_category', duration_category, tempo_category, count(*)
           FROM c GROUP BY 2, 3)
SELECT split_by, split_value, tempo_category, n AS song_count,
       n / sum(n) OVER (PARTITION BY split_by, split_value) AS share FROM s"""
_DISCOGRAPHY = ARTIST_DISCOGRAPHY_SQL
DECADE_LEADERS_SQL = f"""
WITH m AS ({_META}),
     a AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, artist_name, count(*) AS songs,
                  count(DISTINCT release) AS albums
           FROM m WHERE artist_name IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT decade, 'songs' AS measure, artist_name, songs AS value FROM a
           UNION ALL SELECT decade, 'albums', artist_name, albums FROM a)
SELECT decade, measure, artist_name, value FROM l
QUALIFY row_number() OVER (PARTITION BY decade, measure ORDER BY value DESC, artist_name) = 1"""
DECADE_TRENDS_SQL = f"""
WITH m AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, count(*) AS songs,
                  count(DISTINCT artist_name) AS artists,
                  count(*) / nullif(count(DISTINCT release), 0) AS songs_per_release,
                  avg(duration) AS avg_duration
           FROM ({_META}) x GROUP BY 1),
     t AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, avg(tempo) AS avg_tempo FROM ({_JOINED}) j GROUP BY 1),
     c AS (SELECT m.*, t.avg_tempo FROM m LEFT JOIN t USING (decade))
SELECT c.decade, c.songs, c.artists, c.songs_per_release, c.avg_duration, c.avg_tempo,
       c.songs - p.songs AS songs_change, c.avg_duration - p.avg_duration AS avg_duration_change,
       c.avg_tempo - p.avg_tempo AS avg_tempo_change
FROM c LEFT JOIN c p ON p.decade = c.decade - 10"""


def _record_years_sql() -> str:
    measures = [("yearly", m) for m in ("song_count", "avg_duration_seconds", "max_duration_seconds",
                                         "min_duration_seconds", "avg_tempo_bpm", "median_tempo_bpm")]
    measures += [("trends", m) for m in ("total_songs_released", "unique_releases", "active_artists",
                                         "avg_song_duration", "median_song_duration", "longest_song_duration",
                                         "shortest_song_duration", "songs_per_release")]
    longs = " UNION ALL ".join(f"SELECT '{m}' AS measure, year, CAST({m} AS DOUBLE) AS value FROM {t}"
                               for t, m in measures)
    return f"""
WITH yearly AS ({YEARLY_SONG_STATS_SQL}), trends AS ({RELEASE_TRENDS_SQL}),
     l AS (SELECT * FROM ({longs}) u WHERE value IS NOT NULL)
SELECT measure, 'highest' AS extreme, year, value FROM l
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY value DESC, year) = 1
UNION ALL
SELECT measure, 'lowest', year, value FROM l
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY value, year) = 1"""


RECORD_YEARS_SQL = _record_years_sql()
CATALOG_CONCENTRATION_SQL = f"""
WITH a AS (SELECT artist_name, count(*) AS songs FROM ({_META}) m WHERE artist_name IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(row_number() OVER (ORDER BY songs DESC, artist_name) AS INTEGER) AS rank, artist_name, songs
           FROM a)
SELECT rank, artist_name, songs, max(songs) OVER () - songs AS gap_to_first,
       sum(songs) OVER (ORDER BY rank) / (SELECT count(*) FROM ({_META}) m2) AS cumulative_share
FROM r WHERE rank <= 100"""
LOCATION_TEMPO_SQL = f"""
WITH s AS ({_LOCATION_SUMMARY}),
     t AS (SELECT coalesce(artist_location, 'Unknown') AS location, avg(tempo) AS avg_tempo
           FROM ({_JOINED}) j GROUP BY 1)
SELECT s.*, t.avg_tempo FROM s LEFT JOIN t USING (location)"""
CAREER_LEADERS_SQL = f"""
WITH d AS ({_DISCOGRAPHY}),
     l AS (SELECT 'career_span_years' AS measure, artist_name, CAST(career_span_years AS DOUBLE) AS value FROM d
           UNION ALL SELECT 'total_catalog_duration_hours', artist_name, total_catalog_duration_hours FROM d
           UNION ALL SELECT 'songs_per_year', artist_name, total_songs / career_span_years FROM d)
SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, artist_name NULLS FIRST)
                     AS INTEGER) AS rank, artist_name, value
FROM l WHERE value IS NOT NULL
QUALIFY rank <= 10"""
STYLE_EXTREMES_SQL = f"""
WITH p AS (SELECT artist_name, tempo_variation, musical_consistency FROM ({ARTIST_PROFILE_SQL}) x
           WHERE tempo_variation IS NOT NULL)
SELECT 'most_consistent' AS side,
       CAST(row_number() OVER (ORDER BY tempo_variation, artist_name NULLS FIRST) AS INTEGER) AS rank,
       artist_name, tempo_variation, musical_consistency FROM p QUALIFY rank <= 10
UNION ALL
SELECT 'least_consistent',
       CAST(row_number() OVER (ORDER BY tempo_variation DESC, artist_name NULLS FIRST) AS INTEGER),
       artist_name, tempo_variation, musical_consistency FROM p QUALIFY row_number() OVER (
           ORDER BY tempo_variation DESC, artist_name NULLS FIRST) <= 10"""


def _corr_sql(name: str, source: str, x: str, y: str) -> str:
    return (f"SELECT '{name}' AS pair, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
            f"covar_samp({x}, {y}) / nullif(stddev_samp(CASE WHEN {y} IS NOT NULL THEN {x} END) * "
            f"stddev_samp(CASE WHEN {x} IS NOT NULL THEN {y} END), 0) AS correlation FROM ({source}) s")


MUSIC_CORRELATIONS_SQL = " UNION ALL ".join([
    _corr_sql("songs_vs_releases", RELEASE_TRENDS_SQL, "total_songs_released", "unique_releases"),
    _corr_sql("career_span_vs_tempo_variation", ARTIST_PROFILE_SQL, "career_span", "tempo_variation"),
    _corr_sql("tempo_vs_duration", _AUDIO, "tempo", "duration")])


def _quarantine_sql() -> str:
    checks = ", ".join(f"CASE WHEN NOT coalesce({pred}, false) THEN '{name}' END" for name, pred in ops.METADATA_RULES)
    return (f"SELECT *, list_filter([{checks}], lambda r: r IS NOT NULL) AS failed_rules, "
            f"len(list_filter([{checks}], lambda r: r IS NOT NULL)) = 0 AS is_valid FROM ({_META}) m")


SONGS_QUARANTINE_SQL = _quarantine_sql()


def repeated_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles recorded under several song ids and their join inflation."""
    return ops.repeated_titles(_bronze(spark, source_dir))


REPEATED_TITLES_SQL = f"""
WITH ids AS (SELECT artist_name, title AS song_title, count(DISTINCT song_id) AS song_ids FROM song_rows
             WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT song_id) > 1),
     m AS (SELECT artist_name, song_title, count(*) AS metadata_rows FROM ({_META}) x GROUP BY 1, 2),
     a AS (SELECT artist_name, song_title, count(*) AS audio_rows FROM ({_AUDIO}) y GROUP BY 1, 2)
SELECT ids.artist_name, ids.song_title, song_ids, coalesce(metadata_rows, 0) AS metadata_rows,
       coalesce(audio_rows, 0) AS audio_rows, coalesce(metadata_rows, 0) * coalesce(audio_rows, 0) AS joined_rows,
       CASE WHEN coalesce(audio_rows, 0) > 0 THEN coalesce(metadata_rows, 0) * audio_rows - coalesce(metadata_rows, 0)
            ELSE 0 END AS extra_joined_rows
FROM ids LEFT JOIN m USING (artist_name, song_title) LEFT JOIN a USING (artist_name, song_title)"""


def artist_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per artist_id with the usual name, location, coordinates and number of songs."""
    return ops.artist_directory(_bronze(spark, source_dir))


def similar_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five artists nearest to each artist in tempo, loudness and song length."""
    return ops.similar_artists(_bronze(spark, source_dir))


ARTIST_DIRECTORY_SQL = """
WITH s AS (SELECT * FROM song_rows WHERE artist_id IS NOT NULL),
     n AS (SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name) AS r
           FROM (SELECT artist_id, artist_name, count(*) AS n FROM s WHERE trim(artist_name) <> '' GROUP BY ALL)),
     l AS (SELECT artist_id, artist_location,
                  row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_location) AS r
           FROM (SELECT artist_id, artist_location, count(*) AS n FROM s WHERE trim(artist_location) <> '' GROUP BY ALL)),
     p AS (SELECT artist_id, artist_lat, artist_long,
                  row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_lat, artist_long) AS r
           FROM (SELECT artist_id, artist_lat, artist_long, count(*) AS n FROM s WHERE artist_lat IS NOT NULL AND artist_long IS NOT NULL GROUP BY ALL))
SELECT a.artist_id, n.artist_name, l.artist_location, p.artist_lat, p.artist_long,
       (SELECT count(*) FROM n x WHERE x.artist_id = a.artist_id) AS name_spellings, a.songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM s GROUP BY 1) a
LEFT JOIN n ON n.artist_id = a.artist_id AND n.r = 1
LEFT JOIN l ON l.artist_id = a.artist_id AND l.r = 1
LEFT JOIN p ON p.artist_id = a.artist_id AND p.r = 1"""
SIMILAR_ARTISTS_SQL = """
WITH m AS (SELECT artist_name, avg(tempo) AS t, avg(loudness) AS l, avg(duration) AS d FROM song_rows
           WHERE tempo > 0 AND time_signature > 0 AND loudness IS NOT NULL AND duration IS NOT NULL AND trim(artist_name) <> ''
           GROUP BY 1 HAVING count(*) >= 5),
     s AS (SELECT artist_name, coalesce(t / nullif(stddev_samp(t) OVER (), 0), 0) AS t,
                  coalesce(l / nullif(stddev_samp(l) OVER (), 0), 0) AS l, coalesce(d / nullif(stddev_samp(d) OVER (), 0), 0) AS d FROM m),
     p AS (SELECT a.artist_name, b.artist_name AS other, sqrt((a.t - b.t) ** 2 + (a.l - b.l) ** 2 + (a.d - b.d) ** 2) AS distance
           FROM s a JOIN s b ON a.artist_name <> b.artist_name)
SELECT artist_name, CAST(row_number() OVER (PARTITION BY artist_name ORDER BY distance, other) AS INTEGER) AS similarity_rank, other, distance
FROM p QUALIFY similarity_rank <= 5"""


def song_years_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every song with its year, or else the usual year of its release."""
    return ops.song_years_filled(_bronze(spark, source_dir))


SONG_YEARS_FILLED_SQL = """
WITH c AS (SELECT artist_id, release, year, count(*) AS n FROM song_rows WHERE year > 0 AND trim(release) <> '' GROUP BY 1, 2, 3),
     u AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY artist_id, release ORDER BY n DESC, year) = 1)
SELECT song_id, title, s.artist_id, s.release, s.year, CASE WHEN s.year > 0 THEN s.year ELSE u.year END AS filled_year,
       CASE WHEN s.year > 0 THEN 'given' WHEN u.year IS NOT NULL THEN 'release' ELSE 'unknown' END AS year_source
FROM song_rows s LEFT JOIN u ON s.artist_id = u.artist_id AND s.release = u.release"""
