"""Music catalogue: silver tables, gold aggregates and catalogue questions.

Silver: ``songs_metadata`` (known year) and ``songs_audio_features``
(positive tempo and time signature), both projections of the prepared bronze
rows.  Gold tables aggregate silver; two of them aggregate the join of the
two silver tables on artist and title, where repeated keys multiply.  Both
sides are summed up before that join (``paired_songs``).

Quantiles are exact by default (the smallest value with at least a fraction
p of the values <= it, computed by ``strata.operators.stats`` with bounded
memory); ``exact=False`` switches to the ``percentile_approx`` sketch, whose
rank error is at most n / 10000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import bucket, holds, pearson, pair_count, present, ratio
from strata.functions.frames import union_all
from strata.operators.neighbours import nearest
from strata.operators.quality import Rule
from strata.operators.stats import (CENTRE, deviation, grouped_value_stats, grouped_with_quantiles,
                                    weighted_mean, weighted_quantiles, weighted_stddev)
from strata.session import measured

# Quality rules of the metadata silver table: name, passing predicate.
METADATA_RULES: list[Rule] = [
    ("valid_release_year", "year > 1900 AND year <= 2030"),
    ("valid_song_title_metadata", "song_title IS NOT NULL AND trim(song_title) != ''"),
    ("valid_artist_name_metadata", "artist_name IS NOT NULL AND trim(artist_name) != ''"),
    ("valid_release_info", "release IS NOT NULL AND trim(release) != ''"),
    ("reasonable_duration_metadata", "duration > 10 AND duration < 3600"),
    ("valid_artist_location", "artist_location IS NULL OR trim(artist_location) != ''"),
]
# Quality rules of the audio-features silver table.
AUDIO_RULES: list[Rule] = [
    ("valid_tempo_range", "tempo > 40 AND tempo < 250"),
    ("valid_time_signature_range", "time_signature >= 1 AND time_signature <= 12"),
    ("valid_song_title_audio", "song_title IS NOT NULL AND trim(song_title) != ''"),
    ("valid_artist_name_audio", "artist_name IS NOT NULL AND trim(artist_name) != ''"),
    ("reasonable_duration_audio", "duration > 10 AND duration < 3600"),
]
# Quality rules of the artist location summary (gold).
LOCATION_RULES: list[Rule] = [
    ("valid_location_summary", "location IS NOT NULL AND trim(location) != ''"),
    ("positive_song_count", "songs_from_location > 0"),
    ("positive_artist_count", "unique_artists_from_location > 0"),
    ("reasonable_duration_location", "avg_duration_seconds > 0 AND avg_duration_seconds < 3600"),
]

# Category labels: (exclusive upper bound, label) in order, then the label
# for everything else, null included.
TEMPO_CATEGORIES = ([(80, "Slow"), (120, "Medium"), (160, "Fast")], "Very Fast")
DURATION_CATEGORIES = ([(180, "Short"), (300, "Medium")], "Long")
CONSISTENCY_LABELS = ([(15, "Very Consistent"), (25, "Consistent"), (35, "Moderate")], "Diverse")

METADATA_COLUMNS = ["song_title", "artist_name", "artist_id", "artist_location", "release",
                    "year", "duration"]
AUDIO_COLUMNS = ["song_title", "artist_name", "tempo", "time_signature", "duration"]


# ---------------------------------------------------------------- silver --

def songs_prepared(bronze: DataFrame) -> DataFrame:
    """The nine columns downstream tables read, ``title`` as ``song_title``."""
    return bronze.select("artist_id", "artist_name", "artist_location", "duration", "release",
                         "tempo", "time_signature", F.col("title").alias("song_title"), "year")


def songs_metadata(prepared: DataFrame) -> DataFrame:
    """Songs with a known year (not null, > 0)."""
    return prepared.where(F.col("year") > 0).select(*METADATA_COLUMNS)


def songs_audio_features(prepared: DataFrame) -> DataFrame:
    """Songs with a positive tempo and time signature."""
    return (prepared.where((F.col("tempo") > 0) & (F.col("time_signature") > 0))
            .select(*AUDIO_COLUMNS))


def songs_with_audio(metadata: DataFrame, audio: DataFrame) -> DataFrame:
    """Inner equi-join on exact ``artist_name`` and ``song_title``.

    Null keys never match; a key repeated m times on the left and n on the
    right gives m * n rows.  Audio's ``duration`` is dropped before the join
    so the metadata duration is the only one.  Adaptive execution splits a
    skewed key's partition.
    """
    right = audio.select("artist_name", "song_title", "tempo", "time_signature")
    return (metadata.join(right, ["artist_name", "song_title"], "inner")
            .select(*METADATA_COLUMNS, "tempo", "time_signature"))


def paired_songs(metadata: DataFrame, audio: DataFrame, by: Sequence[str] = (), heard: Sequence[str] = ()) -> DataFrame:
    """The join of both silver tables in sums instead of single pairs.

    Each side is summed up per artist and title first, and per the columns
    ``by`` (metadata) and ``heard`` (audio) that the caller groups by.  So a title
    repeated on both sides gives a few rows, each standing for ``_c`` joined rows,
    with the sums over them: duration (``_sd`` of ``_nd`` known), tempo and its square
    about ``CENTRE`` (``_st``, ``_sq``).

    Rows are dealt by artist and title before they are summed up, so that sums and join
    share one shuffle.
    """
    off = F.col("tempo") - CENTRE
    named = F.col("artist_name").isNotNull() & F.col("song_title").isNotNull()
    metadata = metadata.where(named).select("artist_name", "song_title", *dict.fromkeys(["duration", "year", *by])).repartition("artist_name", "song_title")
    audio = audio.where(named).select("artist_name", "song_title", *dict.fromkeys(["tempo", *heard])).repartition("artist_name", "song_title")
    songs = metadata.groupBy("artist_name", "song_title", *by).agg(
        F.count("*").alias("_m"), F.sum("duration").alias("_d"), F.count("duration").alias("_k"), F.min("duration").alias("_mn"),
        F.max("duration").alias("_mx"), F.min("year").alias("_y0"), F.max("year").alias("_y1"))
    features = audio.groupBy("artist_name", "song_title", *heard).agg(
        F.count("*").alias("_a"), F.sum(off).alias("_t"), F.sum(off * off).alias("_t2"), F.min("tempo").alias("_t0"), F.max("tempo").alias("_t1"))
    return songs.join(features, ["artist_name", "song_title"]).select(
        "artist_name", *by, *heard, (F.col("_m") * F.col("_a")).alias("_c"), (F.col("_d") * F.col("_a")).alias("_sd"),
        (F.col("_k") * F.col("_a")).alias("_nd"), "_mn", "_mx", "_y0", "_y1", "_t0", "_t1",
        (F.col("_t") * F.col("_m")).alias("_st"), (F.col("_t2") * F.col("_m")).alias("_sq"))


def stored_pairs(metadata: DataFrame, audio: DataFrame) -> DataFrame:
    """``paired_songs`` by year, tempo and time signature, stored for the tables that share it."""
    return measured(paired_songs(metadata, audio, by=["year"], heard=["tempo", "time_signature"]), "song-pairs")


def _pair_tempo() -> Column:
    """Mean tempo over the joined rows that ``paired_songs`` sums up."""
    return F.try_divide(F.sum("_st"), F.sum("_c").cast("double")) + CENTRE


# ------------------------------------------------------------------ gold --

def top_artists_by_year(metadata: DataFrame) -> DataFrame:
    """Songs per artist and year, most songs first, then the later year, then the name."""
    return (metadata.where(F.col("year") > 0).groupBy("artist_name", "year")
            .agg(F.count(F.lit(1)).alias("total_number_of_songs"))
            .orderBy(F.desc("total_number_of_songs"), F.desc("year"), F.asc_nulls_first("artist_name")))


def top_artists_overall(metadata: DataFrame) -> DataFrame:
    """All-time songs per artist, most first; a missing name is its own group."""
    return (metadata.groupBy("artist_name").agg(F.count(F.lit(1)).alias("total_number_of_songs"))
            .orderBy(F.desc("total_number_of_songs"), F.asc_nulls_first("artist_name")))


def yearly_song_stats(metadata: DataFrame, audio: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per year over the songs with audio features: count, duration and tempo statistics.

    ``pairs`` are the ``stored_pairs`` of both tables, if the caller has them.
    """
    if pairs is None:
        pairs = paired_songs(metadata, audio, by=["year"], heard=["tempo"])
    per_tempo = measured(pairs.where(F.col("year") > 0).groupBy("year", "tempo").agg(
        *[F.sum(c).alias(c) for c in ("_c", "_sd", "_nd")], F.min("_mn").alias("_mn"), F.max("_mx").alias("_mx")), "tempos-per-year")
    stats = per_tempo.groupBy("year").agg(
        F.sum("_c").alias("song_count"), F.try_divide(F.sum("_sd"), F.sum("_nd").cast("double")).alias("avg_duration_seconds"),
        F.max("_mx").alias("max_duration_seconds"), F.min("_mn").alias("min_duration_seconds"), weighted_mean("tempo").alias("avg_tempo_bpm"))
    return stats.join(weighted_quantiles(per_tempo, ["year"], "tempo", {"median_tempo_bpm": 0.5}), "year", "left").orderBy("year")


def _location() -> Column:
    return F.coalesce(F.col("artist_location"), F.lit("Unknown"))


def artist_location_summary(metadata: DataFrame) -> DataFrame:
    """Per location (null becomes 'Unknown', blank stays its own group)."""
    return (metadata.groupBy(_location().alias("location"))
            .agg(F.count(F.lit(1)).alias("songs_from_location"),
                 F.avg("duration").alias("avg_duration_seconds"),
                 F.count_distinct("artist_name").alias("unique_artists_from_location"))
            .orderBy(F.desc("songs_from_location"), "location"))


def release_trends(metadata: DataFrame, exact: bool = True) -> DataFrame:
    """Per year: songs, distinct releases and artists, duration statistics and songs per release."""
    aggs = [F.count(F.lit(1)).alias("total_songs_released"),
            F.count_distinct("release").alias("unique_releases"),
            F.count_distinct("artist_name").alias("active_artists"),
            F.avg("duration").alias("avg_song_duration"),
            F.max("duration").alias("longest_song_duration"),
            F.min("duration").alias("shortest_song_duration")]
    out = grouped_with_quantiles(metadata, ["year"], aggs, "duration", {"median_song_duration": 0.5}, exact)
    return (out.withColumn("songs_per_release", ratio("total_songs_released", "unique_releases"))
            .select("year", "total_songs_released", "unique_releases", "active_artists", "avg_song_duration",
                    "median_song_duration", "longest_song_duration", "shortest_song_duration",
                    "songs_per_release")
            .orderBy("year"))


def artist_discography(metadata: DataFrame, min_songs: int = 3) -> DataFrame:
    """Per artist with at least ``min_songs`` songs: albums, career years, durations and output rates."""
    return (metadata.groupBy("artist_name")
            .agg(F.count(F.lit(1)).alias("total_songs"),
                 F.count_distinct("release").alias("album_count"),
                 F.min("year").alias("career_start_year"),
                 F.max("year").alias("career_end_year"),
                 F.avg("duration").alias("avg_song_duration"),
                 F.sum("duration").alias("total_catalog_duration_seconds"))
            .where(F.col("total_songs") >= min_songs)
            .withColumn("career_span_years",
                        (F.col("career_end_year") - F.col("career_start_year") + 1).cast("int"))
            .withColumn("songs_per_album", ratio("total_songs", "album_count"))
            .withColumn("total_catalog_duration_hours", F.col("total_catalog_duration_seconds") / 3600.0)
            .orderBy(F.desc("total_songs"), F.asc_nulls_first("artist_name")))


def _categories(df: DataFrame) -> DataFrame:
    return (df.withColumn("tempo_category", bucket("tempo", *TEMPO_CATEGORIES))
            .withColumn("duration_category", bucket("duration", *DURATION_CATEGORIES)))


def musical_characteristics(audio: DataFrame, exact: bool = True) -> DataFrame:
    """Songs per tempo category, time signature and duration category, with tempo and duration statistics."""
    keys = ["tempo_category", "time_signature", "duration_category"]
    rows = _categories(audio)
    if not exact:
        aggs = [F.count(F.lit(1)).alias("song_count"), F.avg("tempo").alias("avg_tempo"),
                F.avg("duration").alias("avg_duration")]
        return grouped_with_quantiles(rows, keys, aggs, "tempo", {"median_tempo": 0.5}, False).orderBy(*keys)
    partial = [F.sum("duration").alias("_sd"), F.count("duration").alias("_nd")]
    final = [F.sum("_c").alias("song_count"), weighted_mean("tempo").alias("avg_tempo"),
             F.try_divide(F.sum("_sd"), F.sum("_nd").cast("double")).alias("avg_duration")]
    return grouped_value_stats(rows, keys, "tempo", {"median_tempo": 0.5}, partial, final).orderBy(*keys)


def _rank_signatures(counts: DataFrame) -> DataFrame:
    # The counts hold one row per time signature, so this ordered window runs
    # over a handful of aggregated rows.
    w = Window.orderBy(F.desc("song_count"), F.asc("time_signature"))
    return counts.withColumn("popularity_rank", F.row_number().over(w))


def popularity_rank(audio: DataFrame) -> DataFrame:
    """Songs per time signature, numbered from 1 by count (ties by signature)."""
    counts = audio.groupBy("time_signature").agg(F.count(F.lit(1)).alias("song_count"))
    return _rank_signatures(counts).orderBy("popularity_rank")


def tempo_by_time_signature(audio: DataFrame, exact: bool = True) -> DataFrame:
    """Tempo distribution per time signature: extremes, quartiles, spread and popularity rank."""
    quartiles = {"tempo_q1": 0.25, "tempo_median": 0.5, "tempo_q3": 0.75}
    if exact:
        partial = [F.sum("duration").alias("_sd"), F.count("duration").alias("_nd")]
        final = [F.sum("_c").alias("song_count"), weighted_mean("tempo").alias("avg_tempo"),
                 F.min("tempo").alias("min_tempo"), F.max("tempo").alias("max_tempo"),
                 weighted_stddev("tempo").alias("tempo_stddev"),
                 F.try_divide(F.sum("_sd"), F.sum("_nd").cast("double")).alias("avg_duration")]
        stats = grouped_value_stats(audio, ["time_signature"], "tempo", quartiles, partial, final)
    else:
        aggs = [F.count(F.lit(1)).alias("song_count"), F.avg("tempo").alias("avg_tempo"),
                F.min("tempo").alias("min_tempo"), F.max("tempo").alias("max_tempo"),
                F.stddev_samp("tempo").alias("tempo_stddev"), F.avg("duration").alias("avg_duration")]
        stats = grouped_with_quantiles(audio, ["time_signature"], aggs, "tempo", quartiles, False)
    stats = stats.withColumn("tempo_range", F.col("max_tempo") - F.col("min_tempo"))
    return (_rank_signatures(stats)
            .select("time_signature", "song_count", "avg_tempo", "min_tempo", "max_tempo",
                    "tempo_q1", "tempo_median", "tempo_q3", "tempo_stddev", "avg_duration",
                    "tempo_range", "popularity_rank")
            .orderBy("popularity_rank"))


def artist_careers(metadata: DataFrame, audio: DataFrame, min_songs: int = 5, pairs: DataFrame | None = None) -> DataFrame:
    """Per artist over the songs with audio features: totals, career and tempo variation.

    ``pairs`` are the ``stored_pairs`` of both tables, if the caller has them.
    """
    n = F.sum("_c")
    return ((paired_songs(metadata, audio) if pairs is None else pairs).groupBy("artist_name").agg(
        n.alias("total_songs"), F.min("_y0").alias("career_start"), F.max("_y1").alias("career_end"),
        F.try_divide(F.sum("_sd"), F.sum("_nd").cast("double")).alias("avg_song_length"), _pair_tempo().alias("avg_tempo"),
        deviation(n.cast("double"), F.sum("_st"), F.sum("_sq"), F.min("_t0"), F.max("_t1")).alias("tempo_variation"),
        F.sum("_sd").alias("total_catalog_duration"))
        .where(F.col("total_songs") >= min_songs)
        .withColumn("career_span", (F.col("career_end") - F.col("career_start") + 1).cast("int"))
        .withColumn("songs_per_year", ratio("total_songs", "career_span"))
        .withColumn("musical_consistency", bucket("tempo_variation", *CONSISTENCY_LABELS)))


def artist_profile(metadata: DataFrame, audio: DataFrame, min_songs: int = 5, pairs: DataFrame | None = None) -> DataFrame:
    """Per artist over the songs with audio features: catalogue, career and tempo profile.

    Albums are counted over the songs that have features at all, and tempos
    and time signatures over their counts, so a title repeated on both sides never
    multiplies and no artist's songs meet in one task.  ``pairs`` are the
    ``stored_pairs`` of both tables, if the caller has them.
    """
    if pairs is None:
        pairs = stored_pairs(metadata, audio)
    albums = (metadata.join(audio.select("artist_name", "song_title"), ["artist_name", "song_title"], "left_semi")
              .groupBy("artist_name").agg(F.count_distinct("release").alias("album_count")))
    # Largest count first, then the lowest signature: the maximum of (count, -signature).
    common = F.max(F.struct("n", (-F.col("time_signature")).alias("neg")))
    signatures = (pairs.groupBy("artist_name", "time_signature").agg(F.sum("_c").alias("n"))
                  .groupBy("artist_name").agg(F.count("*").alias("time_signature_diversity"), (-common["neg"]).alias("most_common_time_signature")))
    # Most artists have few songs: with wider slices there are fewer totals than songs.
    medians = weighted_quantiles(pairs, ["artist_name"], "tempo", {"median_tempo": 0.5}, width=4.0)
    out = artist_careers(metadata, audio, min_songs, pairs)
    for part in (albums, signatures, medians):
        out = out.join(part, "artist_name")
    return out.select("artist_name", "total_songs", "album_count", "career_start", "career_end", "avg_song_length",
                      "avg_tempo", "median_tempo", "tempo_variation", "time_signature_diversity",
                      "most_common_time_signature", "total_catalog_duration", "career_span", "songs_per_year",
                      "musical_consistency").orderBy(F.desc("total_songs"), "artist_name")


# ------------------------------------------------------------- questions --

def top_k_artists_per_year(metadata: DataFrame, k: int = 5) -> DataFrame:
    """Each year's k most prolific artists (ties by name)."""
    counts = (metadata.where(F.col("artist_name").isNotNull() & (F.col("year") > 0))
              .groupBy("year", "artist_name").agg(F.count(F.lit(1)).alias("songs")))
    w = Window.partitionBy("year").orderBy(F.desc("songs"), "artist_name")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", "artist_name", "songs"))


def _decade() -> Column:
    return (F.col("year") - F.col("year") % 10).cast("int")


def decade_leaders(metadata: DataFrame) -> DataFrame:
    """Each decade's leading artist by songs and by distinct albums."""
    per_artist = (metadata.where(F.col("artist_name").isNotNull())
                  .groupBy(_decade().alias("decade"), "artist_name")
                  .agg(F.count(F.lit(1)).alias("songs"), F.count_distinct("release").alias("albums")))
    long = per_artist.unpivot(["decade", "artist_name"], ["songs", "albums"], "measure", "value")
    w = Window.partitionBy("decade", "measure").orderBy(F.desc("value"), "artist_name")
    return (long.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("decade", "measure", "artist_name", F.col("value").cast("bigint").alias("value")))


def decade_trends(metadata: DataFrame, audio: DataFrame) -> DataFrame:
    """Per decade, with the change from the decade ten years earlier.

    Decade values are aggregated from silver rows (gold means and distinct
    counts do not add up across years).  The change comes from a join on
    ``decade - 10``, so a missing previous decade gives null.
    """
    meta = (metadata.groupBy(_decade().alias("decade"))
            .agg(F.count(F.lit(1)).alias("songs"),
                 F.count_distinct("artist_name").alias("artists"),
                 F.count_distinct("release").alias("_releases"),
                 F.avg("duration").alias("avg_duration"))
            .withColumn("songs_per_release", ratio("songs", "_releases")).drop("_releases"))
    tempo = paired_songs(metadata, audio, by=["year"]).groupBy(_decade().alias("decade")).agg(_pair_tempo().alias("avg_tempo"))
    cur = meta.join(tempo, "decade", "left")
    prev = cur.select((F.col("decade") + 10).alias("decade"),
                      F.col("songs").alias("_ps"), F.col("avg_duration").alias("_pd"),
                      F.col("avg_tempo").alias("_pt"))
    return (cur.join(prev, "decade", "left")
            .select("decade", "songs", "artists", "songs_per_release", "avg_duration", "avg_tempo",
                    (F.col("songs") - F.col("_ps")).alias("songs_change"),
                    (F.col("avg_duration") - F.col("_pd")).alias("avg_duration_change"),
                    (F.col("avg_tempo") - F.col("_pt")).alias("avg_tempo_change")))


def record_years(*yearly_tables: DataFrame) -> DataFrame:
    """The year with the highest and lowest value of every measure.

    Each measure's extremes come from one aggregation over (value, year)
    structs: the largest ``(value, -year)`` and the smallest ``(value, year)``
    break ties toward the earliest year.
    """
    longs = []
    for t in yearly_tables:
        measures = [c for c in t.columns if c != "year"]
        longs.append(t.select("year", *[F.col(m).cast("double").alias(m) for m in measures])
                     .unpivot(["year"], measures, "measure", "value"))
    long = union_all(longs).where(F.col("value").isNotNull())
    ext = long.groupBy("measure").agg(
        F.max(F.struct("value", (-F.col("year")).alias("ny"))).alias("hi"),
        F.min(F.struct("value", "year")).alias("lo"))
    return union_all([
        ext.select("measure", F.lit("highest").alias("extreme"),
                   (-F.col("hi.ny")).cast("int").alias("year"), F.col("hi.value").alias("value")),
        ext.select("measure", F.lit("lowest").alias("extreme"),
                   F.col("lo.year").cast("int").alias("year"), F.col("lo.value").alias("value")),
    ])


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` runs as a distributed top-k; the numbering window
    then sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def largest_releases(metadata: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` releases with the most tracks, with artists and first and last year."""
    per_release = (metadata.where(F.col("release").isNotNull()).groupBy("release")
                   .agg(F.count(F.lit(1)).alias("track_count"),
                        F.count_distinct("artist_name").alias("artists"),
                        F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    return (_ranked_top(per_release, [F.desc("track_count"), F.asc("release")], k)
            .select("rank", "release", "track_count", "artists", "first_year", "last_year")
            .orderBy("rank"))


def catalog_concentration(metadata: DataFrame, k: int = 100) -> DataFrame:
    """Top artists with gap to first place and cumulative share of all
    metadata rows (null artists count in the total).

    The total is a scalar subquery, so no cross join is needed.
    """
    total = metadata.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_artist = (metadata.where(F.col("artist_name").isNotNull()).groupBy("artist_name")
                  .agg(F.count(F.lit(1)).alias("songs")))
    order = [F.desc("songs"), F.asc("artist_name")]
    top = _ranked_top(per_artist, order, k)
    w_all = Window.orderBy(*order)
    w_run = w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (top.select("rank", "artist_name", "songs",
                       (F.first("songs").over(w_run) - F.col("songs")).alias("gap_to_first"),
                       (F.sum("songs").over(w_run) / total).alias("cumulative_share"))
            .orderBy("rank"))


def location_tempo(metadata: DataFrame, audio: DataFrame) -> DataFrame:
    """The location summary plus the mean tempo of each location's
    songs with audio features (null when it has none)."""
    tempo = (paired_songs(metadata, audio, by=["artist_location"])
             .groupBy(_location().alias("location")).agg(_pair_tempo().alias("avg_tempo")))
    return artist_location_summary(metadata).join(tempo, "location", "left")


def career_leaders(discography: DataFrame, k: int = 10) -> DataFrame:
    """Top artists by career span, hours of music and songs per career year."""
    measures = {
        "career_span_years": F.col("career_span_years").cast("double"),
        "total_catalog_duration_hours": F.col("total_catalog_duration_hours").cast("double"),
        "songs_per_year": ratio("total_songs", "career_span_years"),
    }
    parts = []
    for name, value in measures.items():
        vals = discography.select("artist_name", value.alias("value")).where(F.col("value").isNotNull())
        parts.append(_ranked_top(vals, [F.desc("value"), F.asc_nulls_first("artist_name")], k)
                     .select(F.lit(name).alias("measure"), "rank", "artist_name", "value"))
    return union_all(parts).orderBy("measure", "rank")


def style_extremes(careers: DataFrame, k: int = 10) -> DataFrame:
    """The k most and k least consistent artists by tempo variation."""
    vals = careers.where(F.col("tempo_variation").isNotNull()).select(
        "artist_name", "tempo_variation", "musical_consistency")
    sides = {"most_consistent": F.asc("tempo_variation"), "least_consistent": F.desc("tempo_variation")}
    parts = [_ranked_top(vals, [o, F.asc_nulls_first("artist_name")], k)
             .select(F.lit(side).alias("side"), "rank", "artist_name", "tempo_variation",
                     "musical_consistency")
             for side, o in sides.items()]
    return union_all(parts).orderBy("side", "rank")


def music_correlations(trends: DataFrame, careers: DataFrame, audio: DataFrame) -> DataFrame:
    """Three Pearson correlations, each with its number of complete pairs."""
    pairs = [("songs_vs_releases", trends, "total_songs_released", "unique_releases"),
             ("career_span_vs_tempo_variation", careers, "career_span", "tempo_variation"),
             ("tempo_vs_duration", audio, "tempo", "duration")]
    parts = [df.agg(pair_count(x, y).alias("n"), pearson(x, y).alias("correlation"))
               .select(F.lit(name).alias("pair"), F.col("n").cast("bigint").alias("n"), "correlation")
             for name, df, x, y in pairs]
    return union_all(parts)


def tempo_category_mix(audio: DataFrame) -> DataFrame:
    """Song counts and shares by tempo category, overall and split by time
    signature or by duration category.

    The audio rows are aggregated once at the finest grain; the three splits
    are re-aggregations of that small table.
    """
    fine = (_categories(audio)
            .groupBy("tempo_category", "time_signature", "duration_category")
            .agg(F.count(F.lit(1)).alias("song_count")))
    splits = {"all": F.lit(None).cast("string"),
              "time_signature": F.col("time_signature").cast("string"),
              "duration_category": F.col("duration_category")}
    parts = [fine.groupBy(F.lit(name).alias("split_by"), value.alias("split_value"), "tempo_category")
                 .agg(F.sum("song_count").cast("bigint").alias("song_count"))
             for name, value in splits.items()]
    w = Window.partitionBy("split_by", "split_value")
    return union_all(parts).withColumn("share", F.col("song_count") / F.sum("song_count").over(w))


def repeated_titles(bronze: DataFrame) -> DataFrame:
    """Titles an artist recorded under more than one ``song_id``, and how
    much they inflate the metadata-audio join.

    Per non-null artist and title: distinct song ids, metadata rows m, audio
    rows n, joined rows m * n and the extra rows beyond one per metadata row
    (m * n - m when n > 0).  Every count is a grouped aggregate, joined on
    the (artist, title) key once per side.
    """
    prepared = songs_prepared(bronze)
    keys = ["artist_name", "song_title"]
    ids = (bronze.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
           .groupBy("artist_name", F.col("title").alias("song_title"))
           .agg(F.count_distinct("song_id").alias("song_ids"))
           .where(F.col("song_ids") > 1))
    meta = songs_metadata(prepared).groupBy(*keys).agg(F.count(F.lit(1)).alias("metadata_rows"))
    audio = songs_audio_features(prepared).groupBy(*keys).agg(F.count(F.lit(1)).alias("audio_rows"))
    out = (ids.join(meta, keys, "left").join(audio, keys, "left")
           .fillna(0, ["metadata_rows", "audio_rows"])
           .withColumn("joined_rows", F.col("metadata_rows") * F.col("audio_rows"))
           .withColumn("extra_joined_rows", F.when(F.col("audio_rows") > 0,
                                                   F.col("joined_rows") - F.col("metadata_rows"))
                       .otherwise(F.lit(0).cast("bigint"))))
    return out.select("artist_name", "song_title", "song_ids", "metadata_rows", "audio_rows", "joined_rows",
                      "extra_joined_rows")


def artist_directory(songs: DataFrame) -> DataFrame:
    """One row per artist_id with the usual name, location and coordinates.

    The usual value is the one on most rows, ties going to the smallest.  Each
    row's attributes are counted together, per artist and value, so all choices come
    from one shuffle and no artist's songs meet in one task.
    """
    values = {"row": F.lit(True), "name": present("artist_name"), "location": present("artist_location"),
              "position": F.col("artist_lat").isNotNull() & F.col("artist_long").isNotNull(), "song": F.col("song_id").isNotNull()}
    text = {"name": F.col("artist_name"), "location": F.col("artist_location"), "song": F.col("song_id")}
    lat, long = F.col("artist_lat"), F.col("artist_long")
    entries = F.array_compact(F.array(*(F.when(F.coalesce(known, F.lit(False)), F.struct(
        F.lit(kind).alias("kind"), text.get(kind, F.lit(None).cast("string")).alias("text"),
        (lat if kind == "position" else F.lit(None).cast("double")).alias("lat"),
        (long if kind == "position" else F.lit(None).cast("double")).alias("long"))) for kind, known in values.items())))
    counted = (songs.where(F.col("artist_id").isNotNull()).select("artist_id", F.explode(entries).alias("e"))
               .groupBy("artist_id", "e.kind", "e.text", "e.lat", "e.long").agg(F.count("*").alias("n")))
    usual = lambda kind, *value: F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("n"), *value)))
    return counted.groupBy("artist_id").agg(
        usual("name", "text").alias("name"), usual("location", "text").alias("place"), usual("position", "lat", "long").alias("at"),
        F.count_if(F.col("kind") == "name").alias("name_spellings"), F.count_if(F.col("kind") == "song").alias("songs"),
    ).select("artist_id", F.col("name.text").alias("artist_name"), F.col("place.text").alias("artist_location"),
             F.col("at.lat").alias("artist_lat"), F.col("at.long").alias("artist_long"), "name_spellings", "songs")


def artist_styles(songs: DataFrame, min_songs: int = 5) -> DataFrame:
    """Mean tempo, loudness and duration of each artist, in deviations over all artists.

    Takes songs with audio features and a present artist name, and artists
    with at least ``min_songs`` of them.  A measure without spread is 0 for all.
    """
    measures = ["tempo", "loudness", "duration"]
    heard = songs.where((F.col("tempo") > 0) & (F.col("time_signature") > 0) & F.col("loudness").isNotNull()
                        & F.col("duration").isNotNull() & present("artist_name"))
    means = measured(heard.groupBy("artist_name").agg(F.count("*").alias("n"), *(F.avg(m).alias(m) for m in measures))
                     .where(F.col("n") >= min_songs).drop("n"), "artist-means")
    spread = means.agg(*(F.stddev_samp(m).alias(m) for m in measures)).first()
    return means.select("artist_name", *((F.col(m) / spread[m] if spread[m] else F.lit(0.0)).alias(m) for m in measures))


def similar_artists(songs: DataFrame, k: int = 5, min_songs: int = 5) -> DataFrame:
    """The ``k`` artists whose style is nearest to each artist's."""
    return nearest(artist_styles(songs, min_songs), "artist_name", ["tempo", "loudness", "duration"], k).select(
        "artist_name", F.col("rank").alias("similarity_rank"), F.col("other").alias("similar_artist"), "distance")


def song_years_filled(songs: DataFrame) -> DataFrame:
    """Every song with its year, or else the usual year of its release.

    The usual year is the known one on most of the release's rows, the earliest
    of several.  Only songs without a year are joined to it.
    """
    columns = ["song_id", F.col("title").alias("song_title"), "artist_id", "release", "year"]
    known, release = holds(F.col("year") > 0), ["artist_id", "release"]
    usual = (songs.where(known & present("release")).groupBy(*release, "year").count()
             .groupBy(*release).agg(F.min(F.struct((-F.col("count")).alias("n"), "year"))["year"].alias("filled_year")))
    given = songs.where(known).select(*columns, F.col("year").alias("filled_year"), F.lit("given").alias("year_source"))
    source = F.when(F.col("filled_year").isNotNull(), "release").otherwise("unknown")
    filled = songs.where(~known).select(*columns).join(usual, release, "left").select(
        "song_id", "song_title", "artist_id", "release", "year", "filled_year", source.alias("year_source"))
    return given.unionByName(filled)
