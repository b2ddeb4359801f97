"""Music operators: edge cases from the rules and DuckDB comparisons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import music as ops
from strata.operators.quality import expectation_report, quarantine, split_quarantine
from strata.plans import music as plans
from tests.oracle import assert_same, duck

PREPARED = ("artist_id string, artist_name string, artist_location string, duration double, release string, "
            "tempo double, time_signature double, song_title string, year int")


def prepared(spark, rows):
    return spark.createDataFrame(rows, PREPARED)


def song(title="t", artist="a", location="city", duration=200.0, release="r", tempo=100.0, ts=4.0, year=2000):
    return ("id", artist, location, duration, release, tempo, ts, title, year)


def test_metadata_year_filter_and_rules(spark):
    rows = [song(year=y) for y in (None, 0, 1900, 1901, 2030, 2031)]
    meta = ops.songs_metadata(prepared(spark, rows))
    assert sorted(r.year for r in meta.collect()) == [1900, 1901, 2030, 2031]
    rep = {r.rule: (r.passed, r.failed) for r in expectation_report(meta, ops.METADATA_RULES).collect()}
    assert rep["valid_release_year"] == (2, 2)
    assert all(p + f == 4 for p, f in rep.values())


def test_audio_filter_and_tempo_rule(spark):
    rows = [song(tempo=t) for t in (None, 0.0, 40.0, 41.0, 250.0)]
    audio = ops.songs_audio_features(prepared(spark, rows))
    assert sorted(r.tempo for r in audio.collect()) == [40.0, 41.0, 250.0]
    rep = {r.rule: (r.passed, r.failed) for r in expectation_report(audio, ops.AUDIO_RULES).collect()}
    assert rep["valid_tempo_range"] == (1, 2)


def test_present_trims_spaces_not_tabs(spark):
    rows = [song(title=" "), song(title="\t"), song(title=None), song(title="x")]
    meta = ops.songs_metadata(prepared(spark, rows))
    rep = {r.rule: r.passed for r in expectation_report(meta, ops.METADATA_RULES).collect()}
    assert rep["valid_song_title_metadata"] == 2


def test_join_multiplies_repeated_keys_and_drops_null_keys(spark):
    rows = [song(title="t1")] * 2 + [song(title=None)]
    p = prepared(spark, rows)
    joined = ops.songs_with_audio(ops.songs_metadata(p), ops.songs_audio_features(p))
    assert joined.count() == 4


def test_location_summary_unknown_and_blank(spark):
    rows = [song(location=None), song(location=" "), song(location="x", artist=None)]
    summary = ops.artist_location_summary(ops.songs_metadata(prepared(spark, rows)))
    got = {r.location: r.unique_artists_from_location for r in summary.collect()}
    assert got == {"Unknown": 1, " ": 1, "x": 0}
    rep = {r.rule: (r.passed, r.failed) for r in expectation_report(summary, ops.LOCATION_RULES).collect()}
    assert rep["valid_location_summary"] == (2, 1) and rep["positive_artist_count"] == (2, 1)


def test_discography_threshold_and_missing_releases(spark):
    rows = [song(artist="two", title=f"s{i}") for i in range(2)] + \
           [song(artist="three", title=f"s{i}", release=None) for i in range(3)]
    (r,) = ops.artist_discography(ops.songs_metadata(prepared(spark, rows))).collect()
    assert r.artist_name == "three" and r.album_count == 0 and r.songs_per_album is None


def test_categories(spark):
    rows = [song(tempo=80.0, duration=180.0), song(tempo=120.0, duration=300.0), song(tempo=160.0, duration=None)]
    got = sorted((r.tempo_category, r.duration_category) for r in
                 ops.musical_characteristics(ops.songs_audio_features(prepared(spark, rows))).collect())
    assert got == [("Fast", "Long"), ("Medium", "Medium"), ("Very Fast", "Long")]


def test_exact_median_and_single_row_deviation(spark):
    rows = [song(tempo=t, ts=4.0) for t in (1.0, 2.0, 3.0, 4.0)] + [song(tempo=9.0, ts=3.0)]
    stats = {r.time_signature: r for r in
             ops.tempo_by_time_signature(ops.songs_audio_features(prepared(spark, rows))).collect()}
    assert stats[4.0].tempo_median == 2.0 and stats[4.0].tempo_q1 == 1.0 and stats[4.0].tempo_q3 == 3.0
    assert stats[3.0].tempo_stddev is None and stats[4.0].popularity_rank == 1


def test_profile_mode_prefers_lowest(spark):
    rows = [song(ts=t, title=f"s{i}") for i, t in enumerate((3.0, 3.0, 4.0, 4.0, 5.0))]
    p = prepared(spark, rows)
    (r,) = ops.artist_profile(ops.songs_metadata(p), ops.songs_audio_features(p)).collect()
    assert r.most_common_time_signature == 3.0 and r.total_songs == 5


def test_quarantine_lists_failed_rules_in_order(spark):
    rows = [song(year=1850, duration=5.0), song()]
    meta = ops.songs_metadata(prepared(spark, rows))
    got = {r.duration: (r.failed_rules, r.is_valid) for r in quarantine(meta, ops.METADATA_RULES).collect()}
    assert got[5.0] == (["valid_release_year", "reasonable_duration_metadata"], False)
    assert got[200.0] == ([], True)
    valid, rejected = split_quarantine(meta, ops.METADATA_RULES)
    assert valid.count() + rejected.count() == meta.count()


def test_record_years_breaks_ties_by_earliest_year(spark):
    yearly = spark.createDataFrame([(2001, 5.0), (1999, 5.0), (2000, 1.0)], "year int, m double")
    got = {r.extreme: (r.year, r.value) for r in ops.record_years(yearly).collect()}
    assert got == {"highest": (1999, 5.0), "lowest": (2000, 1.0)}


@pytest.mark.parametrize("name", ["songs_prepared", "songs_metadata", "songs_audio_features", "songs_with_audio",
                                  "metadata_expectations", "audio_expectations", "location_expectations",
                                  "top_artists_by_year", "top_artists_overall", "yearly_song_stats",
                                  "artist_location_summary", "release_trends", "artist_discography",
                                  "musical_characteristics", "tempo_by_time_signature", "popularity_rank",
                                  "artist_profile", "top_k_artists_per_year", "largest_releases",
                                  "tempo_category_mix", "decade_leaders", "decade_trends", "record_years",
                                  "catalog_concentration", "location_tempo", "career_leaders", "style_extremes",
                                  "music_correlations", "songs_quarantine", "repeated_titles"])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    exact = {r.time_signature: r for r in plans.tempo_by_time_signature(spark, odd_dir).collect()}
    approx = plans.tempo_by_time_signature_approx(spark, odd_dir).collect()
    audio = plans.songs_audio_features(spark, odd_dir)
    for r in approx:
        tempos = sorted(x.tempo for x in audio.where(F.col("time_signature") == r.time_signature).collect())
        n = len(tempos)
        for p, v in ((0.25, r.tempo_q1), (0.5, r.tempo_median), (0.75, r.tempo_q3)):
            import math
            target = math.ceil(p * n)
            ranks = [i + 1 for i, t in enumerate(tempos) if t == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert r.song_count == exact[r.time_signature].song_count


def test_question_queries_run_on_odd_rows(spark, odd_dir):
    for name in ["decade_leaders", "decade_trends", "record_years", "catalog_concentration", "location_tempo",
                 "career_leaders", "style_extremes", "music_correlations"]:
        getattr(plans, name)(spark, odd_dir).collect()
    shares = plans.catalog_concentration(spark, odd_dir).collect()
    assert all(a.cumulative_share <= b.cumulative_share for a, b in zip(shares, shares[1:]))
    assert shares[0].gap_to_first == 0


def test_yearly_approx_median_within_rank_error(spark, odd_dir):
    exact = {r.year: r for r in plans.yearly_song_stats(spark, odd_dir).collect()}
    joined = plans.songs_with_audio(spark, odd_dir).where("year > 0")
    tempos = {}
    for r in joined.select("year", "tempo").collect():
        if r.tempo is not None:
            tempos.setdefault(r.year, []).append(r.tempo)
    for r in plans.yearly_song_stats_approx(spark, odd_dir).collect():
        vals = sorted(tempos[r.year])
        import math
        target = math.ceil(0.5 * len(vals))
        ranks = [i + 1 for i, t in enumerate(vals) if t == r.median_tempo_bpm]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9
        e = exact[r.year]
        assert (r.song_count, r.max_duration_seconds, r.min_duration_seconds) == (
            e.song_count, e.max_duration_seconds, e.min_duration_seconds)


def test_directory_takes_the_usual_spelling(spark):
    schema = "artist_id string, artist_name string, artist_location string, artist_lat double, artist_long double, song_id string"
    rows = [("a", "Zed", "x", 1.0, 2.0, "s1"), ("a", "zed", None, 1.0, 3.0, "s1"), ("a", "Zed", " ", 1.0, 3.0, "s2"),
            ("a", "zed", "y", None, 3.0, None), ("b", " ", None, None, None, None), (None, "n", "n", 1.0, 1.0, "s3")]
    got = {r.artist_id: tuple(r)[1:] for r in ops.artist_directory(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": ("Zed", "x", 1.0, 3.0, 2, 2), "b": (None, None, None, None, 0, 0)}


@pytest.mark.parametrize("name", ["artist_directory", "similar_artists", "song_years_filled"])
def test_artist_tables_match_duckdb(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_quarantine_stores_both_parts(spark, odd_dir):
    both = plans.songs_quarantine(spark, odd_dir, "music_test")
    assert both.count() == plans.songs_metadata(spark, odd_dir).count()
    bad = spark.table("music_test.songs_quarantined")
    assert bad.where("size(failed_rules) = 0").count() == 0 < bad.count() == both.where("NOT is_valid").count()
    report = {r.rule: r.failed for r in plans.metadata_expectations(spark, odd_dir).collect()}
    found = {r.rule: r["count"] for r in bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()}
    assert found == {rule: n for rule, n in report.items() if n}


def test_repeated_titles_do_not_multiply_rows(spark):
    rows = [song(year=1990 + i % 3, tempo=100.0 + i, duration=100.0 + i, release=f"r{i}") for i in range(200)]
    p = prepared(spark, rows)
    metadata, audio = ops.songs_metadata(p), ops.songs_audio_features(p)
    assert ops.paired_songs(metadata, audio, by=["year"], heard=["tempo"]).count() == 3 * 200
    (r,) = ops.artist_profile(metadata, audio).collect()
    assert (r.total_songs, r.album_count, r.median_tempo) == (200 * 200, 200, 199.0)
    joined = ops.songs_with_audio(metadata, audio).agg(F.stddev_samp("tempo"), F.avg("duration")).first()
    assert (r.tempo_variation, r.avg_song_length) == pytest.approx(tuple(joined))


def test_pairing_songs_shuffles_each_table_once(spark):
    p = prepared(spark, [song(year=1990 + i, tempo=100.0 + i) for i in range(3)])
    pairs = ops.paired_songs(ops.songs_metadata(p), ops.songs_audio_features(p), by=["year"], heard=["tempo"])
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
