"""Streaming jobs: restarts, reruns and exactly-once results."""

from __future__ import annotations

import datetime as dt

from strata.sources.json_batches import ORDER_EVENT_SCHEMA
from strata.sources.songs_tsv import SONG_COLUMNS, read_songs_tsv
from strata.streaming import feeds, sensors
from strata.streaming.songs import read_bronze, songs_bronze_stream

READING = ("event_id string, rig_name string, location string, region string, sensor_type string, "
           "sensor_value double, timestamp timestamp, latitude double, longitude double, received_at timestamp")
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _song_line(title):
    values = ["" for _ in SONG_COLUMNS]
    values[SONG_COLUMNS.index("title")] = title
    values[SONG_COLUMNS.index("year")] = "2001"
    return "\t".join(values)


def test_bronze_reads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    bronze, checkpoint = str(tmp_path / "bronze"), str(tmp_path / "cp")
    (landing / "a.tsv").write_text(_song_line("one") + "\n" + _song_line("two") + "\n")
    songs_bronze_stream(spark, str(landing), bronze, checkpoint)
    first = read_bronze(spark, bronze).count()
    (landing / "b.tsv").write_text(_song_line("three") + "\n")
    songs_bronze_stream(spark, str(landing), bronze, checkpoint)
    second = read_bronze(spark, bronze).count()
    songs_bronze_stream(spark, str(landing), bronze, checkpoint)
    assert (first, second, read_bronze(spark, bronze).count()) == (2, 3, 3)
    assert read_bronze(spark, bronze).where("year = 2001 AND artist_id IS NULL").count() == 3


def _readings(spark, rows):
    return spark.createDataFrame([(e, "r", "l", "g", st, v, ts, 1.0, 2.0, rec) for e, st, v, ts, rec in rows], READING)


def test_sensor_ingest_keeps_first_delivery_across_restarts(spark, tmp_path):
    source = tmp_path / "source"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    late = T0 + dt.timedelta(days=20)
    waves = [
        [("e1", "pressure", 3000.0, T0, T0), ("e2", "pressure", 3100.0, T0, T0),
         ("e1", "pressure", 3000.0, T0, T0 + dt.timedelta(hours=1))],
        [("e1", "pressure", 3000.0, T0, late), ("e3", "temperature", 200.0, T0 - dt.timedelta(days=15), late)],
    ]
    schema = _readings(spark, waves[0]).schema
    for k, rows in enumerate(waves):
        _readings(spark, rows).write.parquet(str(source / f"wave-{k}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(source))
        sensors.ingest_readings(stream, table, checkpoint).awaitTermination()
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(source))
    sensors.ingest_readings(stream, table, checkpoint).awaitTermination()
    got = {r.event_id: r.received_at for r in spark.read.parquet(table).collect()}
    assert got == {"e1": T0, "e2": T0, "e3": late}


def test_alerts_once_per_event(spark, tmp_path):
    rows = [("a", "temperature", 351.0, T0, T0), ("a", "temperature", 351.0, T0, T0 + dt.timedelta(days=1)),
            ("b", "pressure", 2000.0, T0, T0), ("c", "water_level", 79.0, T0, T0),
            ("d", "Temperature", 999.0, T0, T0), ("e", "pressure", None, T0, T0)]
    src = str(tmp_path / "src")
    df = _readings(spark, rows)
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    table = str(tmp_path / "alerts")
    sensors.threshold_alerts(stream, table, str(tmp_path / "cp")).awaitTermination()
    got = {r.event_id: (r.bound, r.limit_value) for r in spark.read.parquet(table).collect()}
    assert got == {"a": ("high", 350.0), "c": ("low", 80.0)}


def test_earlier_copy_takes_the_place_of_a_later_one(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "source"), str(tmp_path / "table"), str(tmp_path / "cp")
    hour = dt.timedelta(hours=1)
    for received in (T0 + 3 * hour, T0 + 2 * hour, T0 + 4 * hour, T0 + hour):
        frame = _readings(spark, [("e1", "pressure", 3000.0, T0, received), (f"e{received}", "pressure", 1.0, T0, received)])
        frame.write.mode("append").parquet(source)
        stream = spark.readStream.schema(frame.schema).parquet(source)
        sensors.ingest_readings(stream, table, checkpoint).awaitTermination()
    found = sensors.read_readings(spark, table)
    assert found.columns == sensors.READING_COLUMNS and found.count() == 5
    assert [r.received_at for r in found.where("event_id = 'e1'").collect()] == [T0 + hour]


def test_landing_numbers_batches_across_restarts(spark, tmp_path):
    source = tmp_path / "source"
    landing, checkpoint = str(tmp_path / "landed"), str(tmp_path / "cp")
    row = lambda i: (f"o{i}", "Drone", 10.0, 1, "approved", "2026-01-01", "c", "2026-01-02T00:00:00Z")
    schema = ORDER_EVENT_SCHEMA
    for wave in range(2):
        spark.createDataFrame([row(wave * 10 + i) for i in range(10)], schema).coalesce(1) \
            .write.parquet(str(source / f"wave-{wave}"))
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", "1").parquet(str(source)))
        feeds.land_json_feed(stream, landing, checkpoint).awaitTermination()
    back = feeds.read_landed_feed(spark, landing, schema)
    assert back.count() == 20 and back.select("order_id").distinct().count() == 20
    assert sorted(r.landed_batch for r in back.select("landed_batch").distinct().collect()) == [1, 2]


def test_landing_skips_empty_batches_and_keeps_numbers_on_retry(spark, tmp_path):
    source, landing, checkpoint = tmp_path / "source", str(tmp_path / "landed"), str(tmp_path / "cp")
    row = ("o1", "Drone", 10.0, 1, "approved", "2026-01-01", "c", "2026-01-02T00:00:00Z")
    for wave, rows in enumerate([[row], [], [row, row]]):
        spark.createDataFrame(rows, ORDER_EVENT_SCHEMA).coalesce(1).write.parquet(str(source / f"wave-{wave}"))
        stream = spark.readStream.schema(ORDER_EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))
        feeds.land_json_feed(stream, landing, checkpoint).awaitTermination()
    counts = feeds.read_landed_feed(spark, landing, ORDER_EVENT_SCHEMA).groupBy("landed_batch").count().collect()
    assert sorted(map(tuple, counts)) == [(1, 1), (2, 2)]
    record = f"{checkpoint}/landed_numbers"
    assert feeds._batch_number(spark, record, 2) == 2 and feeds._batch_number(spark, record, 3) == 3


def test_song_lines_without_values_and_with_doubled_quotes(spark, tmp_path):
    # Made-up lines: one with every field empty, one with a quoted title.
    (tmp_path / "a.tsv").write_text("\t" * 19 + "\n" + _song('"say ""hi"""', "ann", 2001, "120.0", "4.0") + "\n")
    rows = read_songs_tsv(spark, str(tmp_path)).collect()
    assert sorted(str(r.title) for r in rows) == ["None", 'say "hi"']


def test_late_copies_raise_no_second_alert_and_dates_get_few_files(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "src"), tmp_path / "alerts", str(tmp_path / "cp")
    first = [(f"a{i}", "temperature", 351.0, T0 + dt.timedelta(minutes=i), T0) for i in range(50)]
    late = [(e, kind, value, at, T0 + dt.timedelta(days=40)) for e, kind, value, at, _ in first[:9]] + [("c", "water_level", 79.0, T0, T0)]
    for wave in (first, late):
        frame = _readings(spark, wave).repartition(8)
        frame.write.mode("append").parquet(source)
        sensors.threshold_alerts(spark.readStream.schema(frame.schema).parquet(source), str(table), checkpoint).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(str(table)).collect()) == sorted([e for e, *_ in first] + ["c"])
    assert len(list(table.glob("reading_date=*/*.parquet"))) == 2


def _song(title, artist, year, tempo, ts, duration="200.5", release="r1", location="city"):
    values = {c: "" for c in SONG_COLUMNS}
    values.update(title=title, artist_name=artist, year=str(year), tempo=tempo, time_signature=ts,
                  duration=duration, release=release, artist_location=location, song_id=f"{artist}-{title}")
    return "\t".join(values[c] for c in SONG_COLUMNS)


def test_medallion_job_reports_all_rules(spark, tmp_path):
    from strata.plans import music_refresh
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up song rows: two good songs, one with year 0 (not in metadata
    # silver), one with a blank title and a 5-second duration.
    (landing / "a.tsv").write_text("\n".join([
        _song("one", "ann", 2001, "120.0", "4.0"), _song("two", "ann", 2002, "90.0", "3.0"),
        _song("three", "bob", 0, "100.0", "4.0"), _song(" ", "bob", 1999, "0", "4.0", duration="5.0")]) + "\n")
    report = music_refresh.songs_medallion_refresh(spark, str(landing), str(tmp_path / "work")).collect()
    assert len(report) == 15
    totals = {}
    for r in report:
        totals.setdefault(r.table_name, set()).add(r.passed + r.failed)
    assert totals == {"songs_metadata_silver": {3}, "songs_audio_features_silver": {3},
                      "artist_location_summary_gold": {1}}
    got = {(r.table_name, r.rule): r.failed for r in report}
    assert got[("songs_metadata_silver", "valid_song_title_metadata")] == 1
    assert got[("songs_metadata_silver", "reasonable_duration_metadata")] == 1
    counts = {r.table_name: r.row_count for r in
              music_refresh.songs_incremental_refresh(spark, str(landing), str(tmp_path / "work")).collect()}
    assert counts["songs_raw_bronze"] == 4 and counts["songs_metadata_silver"] == 3


def test_dashboard_is_the_same_in_any_order_and_after_restarts(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    rows = [("e1", "temperature", 360.0, T0, T0), ("e2", "temperature", 200.0, T0 - hour, T0), ("e3", "pressure", 5000.0, T0, T0),
            ("e4", "pressure", 1999.0, T0, T0), ("e5", "water_level", None, T0, T0), ("e6", "temp", 1.0, T0 + hour, T0), ("e1", "temperature", 360.0, T0, T0)]
    found = []
    for run, order in enumerate((rows, rows[::-1])):
        source, checkpoint = str(tmp_path / f"source{run}"), str(tmp_path / f"cp{run}")
        for wave in (order[:3], order[3:], []):
            frame = _readings(spark, wave)
            frame.write.mode("append").parquet(source)
            stream = spark.readStream.schema(frame.schema).parquet(source)
            sensors.live_dashboard(stream, f"dashboard{run}", checkpoint, "streams_test").awaitTermination()
        found.append([tuple(r) for r in spark.table(f"streams_test.dashboard{run}").collect()])
    assert found[0] == found[1] == [("r", 360.0, T0, 1999.0, T0, None, None, 2)]
