"""Sensor queries over ``rig_sensor_events``, ``rig_sites`` and ``tank_flows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.frames import union_all
from strata.operators import levels
from strata.operators import sensors as ops
from strata.sources import tables as store
from strata.sources.tables import DATABASE, read_table, store_table, stored_table

READINGS = "rig_sensor_events"
RAW_TABLES = ["rig_sites", "rig_sensor_events", "tank_flows", "food_orders", "order_feed",
              "fleet_feed", "pos_transactions", "song_rows"]
RIG_TABLES = ["readings", *(f"{metric}_events" for metric in ops.METRICS)]
PREVIEW_ROWS = 10


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, READINGS)


def rig_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest rig's readings (semi-join with a one-row frame)."""
    readings = _readings(spark, source_dir)
    return readings.join(F.broadcast(ops.busiest_rig(readings)), "rig_name", "left_semi") \
        .select(*readings.columns)


def temperature_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rig's temperature readings."""
    return ops.temperature_events(_readings(spark, source_dir))


def pressure_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rig's pressure readings."""
    return ops.pressure_events(_readings(spark, source_dir))


def water_level_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rig's water-level readings."""
    return ops.water_level_events(_readings(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table, as one job."""
    return store.table_row_counts({n: read_table(spark, source_dir, n) for n in RAW_TABLES})


def distinct_rigs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rig names present in the readings."""
    return ops.distinct_rigs(_readings(spark, source_dir))


def sensor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature minimum, maximum and mean per rig."""
    return ops.sensor_stats(_readings(spark, source_dir), "temperature", None)


def sensor_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled temperature points of the busiest rig, in time order."""
    readings = _readings(spark, source_dir)
    return ops.sensor_chart_series(readings, "temperature", ops.busiest_rig(readings), 10000)


def sensor_chart_report(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Reading statistics per rig and metric; each chart's series is stored beside them."""
    return store_sensor_charts(spark, source_dir, database)["sensor_chart_report"]


def rig_tables_report(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Store the sensor tables, show the first rows of each, and return their row counts."""
    refresh_rig_tables(spark, source_dir, database)
    stored_rig_tables_previews(spark, database).show(4 * PREVIEW_ROWS, truncate=False)
    return stored_rig_tables_report(spark, database)


def sensor_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading statistics by rig, metric and UTC hour, each event once."""
    return ops.sensor_hourly_profile(_readings(spark, source_dir))


def cross_rig_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rig's mean per metric against the fleet mean, ranked."""
    return ops.cross_rig_comparison(_readings(spark, source_dir))


def rig_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """A failure-risk score per rig from its readings."""
    return ops.rig_failure_risk(_readings(spark, source_dir))


def rig_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per rig site, coordinates nested."""
    return ops.rig_dimension(read_table(spark, source_dir, "rig_sites"))


def enrich_with_rig(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with their site's location, region and coordinates."""
    return ops.enrich_with_rig(_readings(spark, source_dir), read_table(spark, source_dir, "rig_sites"))


def sensor_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings pivoted wide per rig and time, then back to one row per metric."""
    return ops.sensor_unpivot(ops.sensor_wide(_readings(spark, source_dir)))


def sensor_clamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings clamped into their physical range, with a changed flag."""
    return ops.sensor_clamp(_readings(spark, source_dir))


def sensor_cycle_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings with their drilling-cycle phase and progress."""
    return ops.sensor_cycle_phase(_readings(spark, source_dir)).select(
        "event_id", "rig_name", "sensor_type", "timestamp", "cycle_hours", "phase", "progress")


def sensor_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature and pressure readings checked against their cycle baseline."""
    return ops.sensor_spikes(_readings(spark, source_dir))


def bounded_running_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tank level after every inflow and outflow, per rig."""
    return levels.bounded_running_level(read_table(spark, source_dir, "tank_flows"))


def refresh_rig_tables(spark: SparkSession, source_dir: str, database: str = DATABASE) -> dict[str, DataFrame]:
    """Replace the readings table and the three metric tables; returns them by name.

    Readings lie in order of rig and time, so the files' value ranges lead a
    query for one rig to few of them, however many rigs there are.
    """
    ordered = _readings(spark, source_dir).repartitionByRange("rig_name", "timestamp").sortWithinPartitions("rig_name", "timestamp")
    stored = {"readings": store_table(ordered, "readings", database)}
    for metric in ops.METRICS:
        stored[f"{metric}_events"] = store_table(ops.metric_events(metric, stored["readings"]), f"{metric}_events", database)
    return stored


def stored_rig_tables_report(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Row counts of the stored readings and metric tables."""
    return store.table_row_counts({name: stored_table(spark, name, database) for name in RIG_TABLES})


def store_sensor_charts(spark: SparkSession, source_dir: str, database: str = DATABASE,
                        max_rows: int = 10000) -> dict[str, DataFrame]:
    """Store the statistics shown beside each sensor chart and every chart's
    sampled series (at most ``max_rows`` points per rig and metric, in time order)."""
    readings = _readings(spark, source_dir)
    series = ops.sensor_chart_series_all(readings, max_rows)
    order = ["rig_name", "metric", "timestamp"]
    return {"sensor_chart_report": store_table(ops.sensor_chart_report(readings), "sensor_chart_report", database),
            "sensor_chart_series": store_table(series.repartitionByRange(*order).sortWithinPartitions(*order),
                                               "sensor_chart_series", database)}


def rig_events_refresh(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Refresh the sensor tables, store the table report computed from the
    stored tables, then return the three stored metric tables together
    (``metric`` names the table, ``value`` holds its reading)."""
    stored = refresh_rig_tables(spark, source_dir, database)
    store_table(stored_rig_tables_report(spark, database), "rig_tables_report", database)
    return union_all(
        stored[f"{metric}_events"].select(F.lit(metric).alias("metric"), "event_id", "rig_name", "location", "region",
                                          F.col(value).alias("value"), "timestamp", "latitude", "longitude")
        for metric, value in ops.METRIC_COLUMNS.items())


def stored_rig_tables_previews(spark: SparkSession, database: str = DATABASE, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by time of each stored sensor table, read by its name."""
    parts = []
    for name in RIG_TABLES:
        table, metric = stored_table(spark, name, database), name.removesuffix("_events")
        if metric in ops.METRICS:
            table = table.withColumn("sensor_type", F.lit(metric)).withColumnRenamed(ops.METRIC_COLUMNS[metric], "sensor_value")
        first = table.orderBy("timestamp", "event_id").limit(n)
        position = F.row_number().over(Window.orderBy("timestamp", "event_id")).alias("position")
        parts.append(first.select(F.lit(name).alias("table_name"), position, "event_id", "rig_name", "location", "region", "sensor_type",
                                  F.col("sensor_value").alias("value"), "timestamp", "latitude", "longitude"))
    return union_all(parts)


def rig_tables_previews(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Store the sensor tables, then return the first ten rows of each."""
    refresh_rig_tables(spark, source_dir, database)
    return stored_rig_tables_previews(spark, database)


# DuckDB SQL stating what the sensor queries return, over views named like
# the raw tables; the tests compare each query with it.
def _metric_sql(metric: str, value: str) -> str:
    return (f"SELECT event_id, rig_name, location, region, sensor_value AS {value}, timestamp, latitude, "
            f"longitude FROM rig_sensor_events WHERE sensor_type = '{metric}'")


TEMPERATURE_EVENTS_SQL = _metric_sql("temperature", "temperature_f")
PRESSURE_EVENTS_SQL = _metric_sql("pressure", "pressure_psi")
WATER_LEVEL_EVENTS_SQL = _metric_sql("water_level", "water_level_feet")
RIG_READINGS_SQL = """
SELECT * FROM rig_sensor_events WHERE rig_name = (
  SELECT rig_name FROM rig_sensor_events GROUP BY rig_name ORDER BY count(*) DESC, rig_name LIMIT 1)"""
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
DISTINCT_RIGS_SQL = "SELECT DISTINCT rig_name FROM rig_sensor_events"
SENSOR_STATS_SQL = """
SELECT rig_name, min(sensor_value) AS min_temperature, max(sensor_value) AS max_temperature,
       avg(sensor_value) AS avg_temperature
FROM rig_sensor_events WHERE sensor_type = 'temperature' GROUP BY rig_name"""
SENSOR_CHART_REPORT_SQL = """
SELECT rig_name, sensor_type AS metric, count(*) AS readings, min(sensor_value) AS min_value,
       max(sensor_value) AS max_value, avg(sensor_value) AS avg_value
FROM rig_sensor_events WHERE sensor_type IN ('temperature', 'pressure', 'water_level')
GROUP BY rig_name, sensor_type"""
RIG_TABLES_REPORT_SQL = """
SELECT 'readings' AS table_name, count(*) AS row_count FROM rig_sensor_events
UNION ALL SELECT 'temperature_events', count(*) FROM rig_sensor_events WHERE sensor_type = 'temperature'
UNION ALL SELECT 'pressure_events', count(*) FROM rig_sensor_events WHERE sensor_type = 'pressure'
UNION ALL SELECT 'water_level_events', count(*) FROM rig_sensor_events WHERE sensor_type = 'water_level'"""
_EVENTS = """
SELECT event_id, any_value(rig_name) AS rig_name, any_value(sensor_type) AS sensor_type,
       any_value(sensor_value) AS sensor_value, any_value(timestamp) AS timestamp
FROM rig_sensor_events WHERE sensor_type IN ('temperature', 'pressure', 'water_level')
GROUP BY event_id"""
SENSOR_HOURLY_PROFILE_SQL = f"""
SELECT rig_name, sensor_type, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(sensor_value) AS avg_value, min(sensor_value) AS min_value, max(sensor_value) AS max_value
FROM ({_EVENTS}) e GROUP BY 1, 2, 3"""
CROSS_RIG_COMPARISON_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) x WHERE sensor_value IS NOT NULL),
     r AS (SELECT sensor_type, rig_name, count(*) AS readings, avg(sensor_value) AS rig_avg
           FROM e GROUP BY 1, 2),
     f AS (SELECT sensor_type, avg(sensor_value) AS fleet_avg FROM e GROUP BY 1)
SELECT r.sensor_type, rig_name, readings, rig_avg, fleet_avg, rig_avg - fleet_avg AS diff,
       CAST(row_number() OVER (PARTITION BY r.sensor_type ORDER BY rig_avg DESC, rig_name) AS INTEGER)
           AS rig_rank
FROM r JOIN f USING (sensor_type)"""
RIG_DIMENSION_SQL = """
SELECT rig_name, location, region,
       CASE WHEN latitude IS NULL AND longitude IS NULL THEN NULL
            ELSE {'latitude': latitude, 'longitude': longitude} END AS coordinates
FROM rig_sites"""
ENRICH_WITH_RIG_SQL = """
SELECT e.event_id, e.rig_name, e.sensor_type, e.sensor_value, e.timestamp, s.location AS site_location,
       s.region AS site_region, s.latitude AS site_latitude, s.longitude AS site_longitude
FROM rig_sensor_events e LEFT JOIN rig_sites s ON e.rig_name = s.rig_name"""
SENSOR_UNPIVOT_SQL = """
WITH w AS (SELECT rig_name, timestamp,
                  max(sensor_value) FILTER (WHERE sensor_type = 'temperature') AS temperature,
                  max(sensor_value) FILTER (WHERE sensor_type = 'pressure') AS pressure,
                  max(sensor_value) FILTER (WHERE sensor_type = 'water_level') AS water_level
           FROM rig_sensor_events WHERE sensor_type IN ('temperature', 'pressure', 'water_level')
           GROUP BY rig_name, timestamp)
SELECT rig_name, timestamp, 'temperature' AS sensor_type, temperature AS sensor_value FROM w
UNION ALL SELECT rig_name, timestamp, 'pressure', pressure FROM w
UNION ALL SELECT rig_name, timestamp, 'water_level', water_level FROM w"""
SENSOR_CLAMP_SQL = """
WITH b AS (SELECT *, CASE sensor_type WHEN 'temperature' THEN 150 WHEN 'pressure' THEN 2000
                                      WHEN 'water_level' THEN 80 END AS lo,
                     CASE sensor_type WHEN 'temperature' THEN 350 WHEN 'pressure' THEN 5000
                                      WHEN 'water_level' THEN 450 END AS hi
           FROM rig_sensor_events)
SELECT event_id, rig_name, sensor_type, timestamp, sensor_value AS raw_value,
       CASE WHEN lo IS NULL OR sensor_value IS NULL THEN sensor_value
            ELSE greatest(lo, least(hi, sensor_value)) END AS sensor_value,
       coalesce(lo IS NOT NULL AND (sensor_value < lo OR sensor_value > hi), false) AS clamped
FROM b"""
SENSOR_CYCLE_PHASE_SQL = """
WITH t AS (SELECT *, (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER (PARTITION BY rig_name))
                      % 43200000000 / 3600000000.0 AS p
           FROM rig_sensor_events)
SELECT event_id, rig_name, sensor_type, timestamp, p AS cycle_hours,
       CASE WHEN p < 8 THEN 'drilling' WHEN p < 10.4 THEN 'pump_out' ELSE 'late_idle' END AS phase,
       CASE WHEN p < 8 THEN p / 8 ELSE (p - 8) / 4 END AS progress
FROM t"""


def sensor_chart_series_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rig's and metric's chart series, at most 10000 points each."""
    return ops.sensor_chart_series_all(_readings(spark, source_dir), 10000)


def sensor_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading statistics and out-of-range share per rig, metric and UTC day."""
    return ops.sensor_daily_rollup(_readings(spark, source_dir))


SENSOR_DAILY_ROLLUP_SQL = f"""
WITH b AS (SELECT *, CASE sensor_type WHEN 'temperature' THEN 150 WHEN 'pressure' THEN 2000 ELSE 80 END AS lo,
                     CASE sensor_type WHEN 'temperature' THEN 350 WHEN 'pressure' THEN 5000 ELSE 450 END AS hi
           FROM ({_EVENTS}) e)
SELECT rig_name, sensor_type AS metric, CAST(timezone('UTC', timestamp) AS DATE) AS reading_date,
       count(*) AS readings, avg(sensor_value) AS avg_value, min(sensor_value) AS min_value,
       max(sensor_value) AS max_value,
       count(*) FILTER (WHERE sensor_value < lo OR sensor_value > hi) / nullif(count(sensor_value), 0)
           AS out_of_range_share
FROM b GROUP BY 1, 2, 3"""
SENSOR_SPIKES_SQL = f"""
WITH p AS ({SENSOR_CYCLE_PHASE_SQL.replace("SELECT event_id, rig_name, sensor_type, timestamp,",
                                           "SELECT event_id, rig_name, sensor_type, timestamp, sensor_value,")}),
     b AS (SELECT *, epoch_us(timestamp) % 86400000000 / 3600000000.0 AS h FROM p
           WHERE sensor_type IN ('temperature', 'pressure') AND sensor_value IS NOT NULL),
     t AS (SELECT *, CASE WHEN sensor_type = 'temperature'
                          THEN CASE WHEN phase = 'drilling' THEN 260 ELSE 200 END + 15 * sin((h - 5) * pi() / 12)
                          ELSE CASE WHEN phase = 'drilling' THEN 2500 + 1500 * progress
                                    ELSE 4000 - 1500 * progress END END AS baseline,
                     CASE WHEN sensor_type = 'temperature' THEN CASE WHEN phase = 'drilling' THEN 20 ELSE 15 END
                          ELSE CASE WHEN phase = 'drilling' THEN 150 ELSE 100 END END AS tol
           FROM b)
SELECT event_id, rig_name, sensor_type, timestamp, sensor_value, baseline, baseline + tol AS threshold,
       sensor_value > baseline + tol AS is_spike
FROM t"""
RIG_EVENTS_REFRESH_SQL = """
SELECT sensor_type AS metric, event_id, rig_name, location, region, sensor_value AS value, timestamp, latitude,
       longitude
FROM rig_sensor_events WHERE sensor_type IN ('temperature', 'pressure', 'water_level')"""


def spike_rate_by_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spike share per rig and drilling-cycle phase."""
    return ops.spike_rate_by_phase(_readings(spark, source_dir))


SPIKE_RATE_BY_PHASE_SQL = f"""
WITH s AS ({SENSOR_SPIKES_SQL}),
     p AS ({SENSOR_CYCLE_PHASE_SQL}),
     e AS (SELECT s.event_id, any_value(s.rig_name) AS rig_name, any_value(p.phase) AS phase,
                  any_value(s.is_spike) AS is_spike
           FROM s JOIN (SELECT DISTINCT event_id, phase FROM p) p USING (event_id) GROUP BY s.event_id)
SELECT rig_name, phase, count(*) AS readings, count(*) FILTER (WHERE is_spike) AS spikes,
       count(*) FILTER (WHERE is_spike) / count(*) AS spike_share
FROM e GROUP BY 1, 2"""


def sensor_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of more than 30 minutes without a reading, per rig and sensor."""
    return ops.sensor_outages(_readings(spark, source_dir))


_KNOWN = "sensor_type IN ('temperature', 'pressure', 'water_level') AND sensor_value IS NOT NULL"
SENSOR_OUTAGES_SQL = f"""
WITH d AS (SELECT DISTINCT rig_name, sensor_type, timestamp FROM rig_sensor_events WHERE {_KNOWN}),
     s AS (SELECT *, lag(timestamp) OVER (PARTITION BY rig_name, sensor_type ORDER BY timestamp) AS before FROM d)
SELECT rig_name, sensor_type, before, timestamp, (epoch_us(timestamp) - epoch_us(before)) / 60000000.0 AS silent_minutes
FROM s WHERE epoch_us(timestamp) - epoch_us(before) > 1800000000"""
RIG_TABLES_PREVIEWS_SQL = """
WITH t AS (SELECT 'readings' AS table_name, * FROM rig_sensor_events
           UNION ALL SELECT sensor_type || '_events', * FROM rig_sensor_events WHERE sensor_type IN ('temperature', 'pressure', 'water_level'))
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY timestamp, event_id) AS INTEGER) AS position, event_id, rig_name,
       location, region, sensor_type, sensor_value, timestamp, latitude, longitude
FROM t QUALIFY position <= 10"""
_LATEST = ", ".join(
    f"arg_max(sensor_value, (timestamp, event_id)) FILTER (WHERE sensor_type = '{m}') AS {v}, "
    f"max(timestamp) FILTER (WHERE sensor_type = '{m}') AS {m}_at" for m, v in ops.METRIC_COLUMNS.items())
RIG_LIVE_DASHBOARD_SQL = f"""
WITH l AS (SELECT rig_name, {_LATEST} FROM rig_sensor_events WHERE {_KNOWN} GROUP BY 1)
SELECT *, CAST(coalesce(temperature_f NOT BETWEEN 150 AND 350, false) AS INTEGER)
          + CAST(coalesce(pressure_psi NOT BETWEEN 2000 AND 5000, false) AS INTEGER)
          + CAST(coalesce(water_level_feet NOT BETWEEN 80 AND 450, false) AS INTEGER) AS out_of_range
FROM l"""


def drilling_cycle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperatures, pressure and water level per rig and 12-hour drilling cycle."""
    return ops.drilling_cycle_report(_readings(spark, source_dir))


def sensor_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift per day of each rig's temperature, pressure and water level."""
    return ops.sensor_trends(_readings(spark, source_dir))


def rig_metrics_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three metrics of each rig side by side every quarter hour."""
    return ops.rig_metrics_timeline(_readings(spark, source_dir))


def water_level_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured water level per rig and day against the level its tank flows add up to."""
    return ops.water_level_audit(_readings(spark, source_dir), read_table(spark, source_dir, "tank_flows"))


DRILLING_CYCLE_REPORT_SQL = f"""
WITH t AS (SELECT rig_name, min(epoch_us(timestamp)) AS t0 FROM rig_sensor_events GROUP BY 1),
     e AS (SELECT e.*, t0, (epoch_us(timestamp) - t0) // 43200000000 AS cycle, (epoch_us(timestamp) - t0) % 43200000000 < 28800000000 AS drilling
           FROM ({_EVENTS}) e JOIN t USING (rig_name))
SELECT rig_name, cycle, make_timestamptz(t0 + cycle * 43200000000) AS cycle_start, count(*) AS readings,
       avg(sensor_value) FILTER (WHERE sensor_type = 'temperature' AND drilling) AS drilling_temperature,
       avg(sensor_value) FILTER (WHERE sensor_type = 'temperature' AND NOT drilling) AS idle_temperature,
       max(sensor_value) FILTER (WHERE sensor_type = 'pressure') AS peak_pressure,
       min(sensor_value) FILTER (WHERE sensor_type = 'water_level') AS lowest_water_level,
       max(sensor_value) FILTER (WHERE sensor_type = 'water_level') AS highest_water_level
FROM e GROUP BY rig_name, cycle, t0"""
SENSOR_TRENDS_SQL = f"""
SELECT rig_name, sensor_type, count(*) AS readings, min(timestamp) AS first_reading, max(timestamp) AS last_reading,
       avg(sensor_value) AS mean_value,
       CASE WHEN min(timestamp) < max(timestamp) THEN regr_slope(sensor_value, epoch_us(timestamp) / 86400000000.0) END AS slope_per_day
FROM ({_EVENTS}) e WHERE sensor_value IS NOT NULL GROUP BY 1, 2"""
RIG_METRICS_TIMELINE_SQL = f"""
WITH r AS (SELECT * FROM rig_sensor_events WHERE {_KNOWN}),
     s AS (SELECT *, unnest(range((epoch_us(timestamp) + 899999999) // 900000000, (epoch_us(timestamp) + 1800000000) // 900000000 + 1)) AS step FROM r)
SELECT rig_name, make_timestamptz(step * 900000000) AS slot,
       {", ".join(f"arg_max(sensor_value, (timestamp, event_id)) FILTER (WHERE sensor_type = '{m}') AS {v}" for m, v in ops.METRIC_COLUMNS.items())}
FROM s GROUP BY rig_name, step"""
