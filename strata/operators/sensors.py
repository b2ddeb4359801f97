"""Drilling-rig sensor readings: metric tables, statistics and cycle logic.

Readings are long format: one row per rig, time and sensor.  Sensor types
are matched exactly; variant spellings belong to no metric.  Where a reading
may be delivered more than once, queries that describe events count each
``event_id`` once (its copies carry the same reading).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import clamp
from strata.functions.frames import union_all
from strata.operators.levels import bounded_running_level
from strata.operators.sampling import top_k_by_key, uniform_key
from strata.operators.timeline import carried, time_slice, with_neighbour
from strata.session import measured

# Metric name -> value column name of its per-metric table.
METRIC_COLUMNS = {"temperature": "temperature_f", "pressure": "pressure_psi",
                  "water_level": "water_level_feet"}
METRICS = tuple(METRIC_COLUMNS)
# Physical range of each sensor type: (lower, upper), both allowed.
SENSOR_BOUNDS = {"temperature": (150.0, 350.0), "pressure": (2000.0, 5000.0),
                 "water_level": (80.0, 450.0)}

# Drilling-cycle baselines: temperature (drilling, idle) levels plus a daily
# wave of the given amplitude peaking at hour 11 UTC; pressure rises from
# its drilling start by the ramp while drilling and falls from its idle
# start by the ramp while idle.
SPIKE_BASELINES = {"temperature": (260.0, 200.0), "wave_amplitude": 15.0, "wave_shift_hours": 5.0,
                   "pressure": (2500.0, 4000.0), "pressure_ramp": 1500.0}
# Allowed excess over the baseline: (drilling, idle).
SPIKE_TOLERANCES = {"temperature": (20.0, 15.0), "pressure": (150.0, 100.0)}

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def utc_hour_fraction(ts: str | Column = "timestamp") -> Column:
    """Hour of the UTC day with its fraction, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.unix_micros(c), F.lit(_DAY_US)) / float(_HOUR_US)


def rig_readings(readings: DataFrame, rig_name: str) -> DataFrame:
    """One rig's rows, all columns; an unknown name gives no rows."""
    return readings.where(F.col("rig_name") == F.lit(rig_name))


def metric_events(metric: str, *rig_tables: DataFrame) -> DataFrame:
    """Every rig's rows of one metric, the value renamed for the metric.

    The filter is written once above the union; Catalyst pushes it into
    each branch's scan.
    """
    rows = union_all(rig_tables).where(F.col("sensor_type") == metric)
    return rows.select("event_id", "rig_name", "location", "region",
                       F.col("sensor_value").alias(METRIC_COLUMNS[metric]),
                       "timestamp", "latitude", "longitude")


def temperature_events(*rig_tables: DataFrame) -> DataFrame:
    """All rigs' temperature rows, the value named ``temperature_f``."""
    return metric_events("temperature", *rig_tables)


def pressure_events(*rig_tables: DataFrame) -> DataFrame:
    """All rigs' pressure rows, the value named ``pressure_psi``."""
    return metric_events("pressure", *rig_tables)


def water_level_events(*rig_tables: DataFrame) -> DataFrame:
    """All rigs' water-level rows, the value named ``water_level_feet``."""
    return metric_events("water_level", *rig_tables)


def all_metric_events(readings: DataFrame) -> DataFrame:
    """The three metric tables together, tagged with ``metric``."""
    return (readings.where(F.col("sensor_type").isin(list(METRICS)))
            .select(F.col("sensor_type").alias("metric"), "event_id", "rig_name", "location", "region",
                    F.col("sensor_value").alias("value"), "timestamp", "latitude", "longitude"))


def distinct_rigs(readings: DataFrame) -> DataFrame:
    """Distinct rig names, in byte order."""
    return readings.select("rig_name").distinct().orderBy("rig_name")


def sensor_stats(readings: DataFrame, metric: str = "temperature", rig_name: str | None = None,
                 names: tuple[str, str, str] | None = None) -> DataFrame:
    """Per rig: minimum, maximum and mean of one metric.

    ``rig_name`` None or ``"all"`` means every rig; ``names`` overrides the
    default ``min_<metric>``, ``max_<metric>``, ``avg_<metric>``.
    """
    rows = readings.where(F.col("sensor_type") == metric)
    if rig_name is not None and rig_name != "all":
        rows = rows.where(F.col("rig_name") == rig_name)
    lo, hi, mean = names or (f"min_{metric}", f"max_{metric}", f"avg_{metric}")
    return (rows.groupBy("rig_name")
            .agg(F.min("sensor_value").alias(lo), F.max("sensor_value").alias(hi),
                 F.avg("sensor_value").alias(mean)))


def busiest_rig(readings: DataFrame) -> DataFrame:
    """A one-row frame naming the rig with the most rows (ties by name)."""
    return (readings.groupBy("rig_name").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), "rig_name").limit(1).select("rig_name"))


def _chart_candidates(readings: DataFrame) -> DataFrame:
    return readings.select("rig_name", "sensor_type", "event_id", "timestamp", "sensor_value", "received_at",
                           uniform_key("event_id", "timestamp", "sensor_value", "received_at").alias("_u"))


def sensor_chart_series(readings: DataFrame, metric: str, rig: str | DataFrame,
                        max_rows: int = 10000) -> DataFrame:
    """The points behind one rig's chart: at most ``max_rows`` readings.

    The sample keeps the ``max_rows`` candidates with the smallest hash of
    their content, so the same input always gives the same sample; it is
    taken by ``strata.operators.sampling.top_k_by_key``, which never sorts
    or merges a rig's readings in one task.  ``rig`` is a name or a frame of
    rig names (joined as a semi-join).
    """
    cand = readings.where(F.col("sensor_type") == metric)
    if isinstance(rig, str):
        cand = cand.where(F.col("rig_name") == rig)
    else:
        cand = cand.join(F.broadcast(rig.select("rig_name")), "rig_name", "left_semi")
    sample = top_k_by_key(_chart_candidates(cand), ["rig_name", "sensor_type"], "_u",
                          ["event_id", "received_at"], max_rows)
    return (sample.select("event_id", "timestamp", F.col("sensor_value").alias("value"))
            .orderBy("timestamp", "event_id"))


def sensor_chart_series_all(readings: DataFrame, max_rows: int = 10000) -> DataFrame:
    """The points behind every rig's chart of every metric: per rig and
    metric at most ``max_rows`` readings, chosen by the same content hash as
    ``sensor_chart_series`` (so each chart holds the same points)."""
    cand = readings.where(F.col("sensor_type").isin(list(METRICS)))
    sample = top_k_by_key(_chart_candidates(cand), ["rig_name", "sensor_type"], "_u",
                          ["event_id", "received_at"], max_rows)
    return sample.select("rig_name", F.col("sensor_type").alias("metric"), "event_id", "timestamp",
                         F.col("sensor_value").alias("value"))


def sensor_chart_report(readings: DataFrame) -> DataFrame:
    """Per rig and metric: readings, minimum, maximum and mean value."""
    return (readings.where(F.col("sensor_type").isin(list(METRICS)))
            .groupBy("rig_name", F.col("sensor_type").alias("metric"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("sensor_value").alias("min_value"),
                 F.max("sensor_value").alias("max_value"), F.avg("sensor_value").alias("avg_value")))


def rig_tables_report(readings: DataFrame) -> DataFrame:
    """Row counts of the readings table and the three metric tables, in one
    pass."""
    names = {"temperature_events": "temperature", "pressure_events": "pressure",
             "water_level_events": "water_level"}
    counts = readings.agg(F.count(F.lit(1)).alias("readings"),
                          *[F.count_if(F.col("sensor_type") == m).alias(t) for t, m in names.items()])
    return counts.unpivot([], ["readings", *names], "table_name", "row_count")


def unique_events(readings: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``event_id`` over the given columns.

    Copies of an event carry the same reading, so distinct rows are distinct
    events; a hash aggregate finds them without sorting.
    """
    return readings.select("event_id", *[c for c in columns if c != "event_id"]).distinct()


def sensor_hourly_profile(readings: DataFrame) -> DataFrame:
    """Per rig, metric and UTC hour of day: distinct events and value stats."""
    events = unique_events(readings.where(F.col("sensor_type").isin(list(METRICS))),
                           ["rig_name", "sensor_type", "timestamp", "sensor_value"])
    hour = F.floor(utc_hour_fraction("timestamp")).cast("int")
    return (events.groupBy("rig_name", "sensor_type", hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("sensor_value").alias("avg_value"),
                 F.min("sensor_value").alias("min_value"), F.max("sensor_value").alias("max_value")))


def cross_rig_comparison(readings: DataFrame) -> DataFrame:
    """Each rig's mean reading per metric against the fleet mean, ranked.

    The fleet mean weighs every event equally (total over all rigs' events),
    computed from the per-rig sums with a window over the small per-rig
    table.
    """
    events = unique_events(readings.where(F.col("sensor_type").isin(list(METRICS))
                                          & F.col("sensor_value").isNotNull()),
                           ["rig_name", "sensor_type", "sensor_value"])
    per_rig = (events.groupBy("sensor_type", "rig_name")
               .agg(F.count(F.lit(1)).alias("readings"), F.sum("sensor_value").alias("_sum"),
                    F.avg("sensor_value").alias("rig_avg")))
    by_type = Window.partitionBy("sensor_type")
    rank_w = Window.partitionBy("sensor_type").orderBy(F.desc("rig_avg"), "rig_name")
    return (per_rig
            .withColumn("fleet_avg", F.sum("_sum").over(by_type) / F.sum("readings").over(by_type))
            .withColumn("diff", F.col("rig_avg") - F.col("fleet_avg"))
            .withColumn("rig_rank", F.row_number().over(rank_w))
            .select("sensor_type", "rig_name", "readings", "rig_avg", "fleet_avg", "diff", "rig_rank"))


def rig_dimension(sites: DataFrame) -> DataFrame:
    """One row per site row; coordinates nested, null when both are null."""
    coords = F.when(F.col("latitude").isNull() & F.col("longitude").isNull(), F.lit(None)).otherwise(
        F.struct(F.col("latitude").cast("double").alias("latitude"),
                 F.col("longitude").cast("double").alias("longitude")))
    return sites.select("rig_name", "location", "region", coords.alias("coordinates"))


def enrich_with_rig(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings with their site's location, region and coordinates.

    A left join on the exact rig name: unknown rigs get nulls and no reading
    is dropped or repeated (site names are unique).  No broadcast hint:
    adaptive execution broadcasts the site table when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
    sort-merge join, splitting the partition of a hot rig.
    """
    site = sites.select("rig_name", F.col("location").alias("site_location"),
                        F.col("region").alias("site_region"),
                        F.col("latitude").alias("site_latitude"),
                        F.col("longitude").alias("site_longitude"))
    return (readings.select("event_id", "rig_name", "sensor_type", "sensor_value", "timestamp")
            .join(site, "rig_name", "left")
            .select("event_id", "rig_name", "sensor_type", "sensor_value", "timestamp",
                    "site_location", "site_region", "site_latitude", "site_longitude"))


def sensor_wide(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per rig and timestamp with a column per metric (the largest
    value of that type there, else null)."""
    return (readings.where(F.col("sensor_type").isin(list(metrics)))
            .groupBy("rig_name", "timestamp")
            .agg(*[F.max(F.when(F.col("sensor_type") == m, F.col("sensor_value"))).alias(m)
                   for m in metrics]))


def sensor_unpivot(wide: DataFrame, metrics=METRICS) -> DataFrame:
    """Three long rows per wide row; null cells are kept."""
    return wide.unpivot(["rig_name", "timestamp"], list(metrics), "sensor_type", "sensor_value")


def _bounds_of(bounds, which: int) -> Column:
    expr = None
    for metric, pair in bounds.items():
        cond = F.col("sensor_type") == metric
        expr = F.when(cond, F.lit(float(pair[which]))) if expr is None else expr.when(cond, F.lit(float(pair[which])))
    return expr


def sensor_clamp(readings: DataFrame, bounds=None) -> DataFrame:
    """Clamp readings into their type's range and flag the changed ones.

    Nulls stay null and unflagged; unknown spellings have no range.
    """
    bounds = bounds or SENSOR_BOUNDS
    lo, hi = _bounds_of(bounds, 0), _bounds_of(bounds, 1)
    raw = F.col("sensor_value")
    clamped = F.when(lo.isNull(), raw).otherwise(clamp(raw, lo, hi))
    return (readings.select("event_id", "rig_name", "sensor_type", "timestamp",
                            raw.alias("raw_value"), clamped.alias("sensor_value"))
            .withColumn("clamped", F.coalesce(F.col("raw_value") != F.col("sensor_value"), F.lit(False))))


def out_of_range(readings: DataFrame, bounds=None) -> DataFrame:
    """Readings below or above their type's range, with the bound crossed."""
    bounds = bounds or SENSOR_BOUNDS
    lo, hi = _bounds_of(bounds, 0), _bounds_of(bounds, 1)
    v = F.col("sensor_value")
    bound = F.when(v < lo, F.lit("low")).when(v > hi, F.lit("high"))
    return (readings.withColumn("bound", bound).where(F.col("bound").isNotNull())
            .withColumn("limit_value", F.when(F.col("bound") == "low", lo).otherwise(hi)))


def sensor_cycle_phase(readings: DataFrame, active_hours: float = 8, idle_hours: float = 4,
                       pump_out_share: float = 0.6) -> DataFrame:
    """Label each reading with its rig's drilling-cycle phase and progress.

    Each rig's cycle starts at its earliest reading (any sensor type).  The
    start times, one row per rig, are stored first, so that the readings are
    joined to them by broadcast instead of being shuffled by rig.
    """
    cycle_us = int(round((active_hours + idle_hours) * _HOUR_US))
    starts = measured(readings.where(F.col("rig_name").isNotNull()).groupBy("rig_name")
                      .agg(F.min("timestamp").alias("_t0")), "cycle-starts")
    p = F.pmod(F.unix_micros("timestamp") - F.unix_micros("_t0"), F.lit(cycle_us)) / float(_HOUR_US)
    pump_out_end = active_hours + pump_out_share * idle_hours
    return (readings.join(starts, "rig_name")
            .withColumn("cycle_hours", p)
            .withColumn("phase", F.when(F.col("cycle_hours") < active_hours, "drilling")
                        .when(F.col("cycle_hours") < pump_out_end, "pump_out").otherwise("late_idle"))
            .withColumn("progress", F.when(F.col("phase") == "drilling", F.col("cycle_hours") / active_hours)
                        .otherwise((F.col("cycle_hours") - active_hours) / idle_hours))
            .drop("_t0"))


def spike_flags(readings: DataFrame, active_hours: float = 8, idle_hours: float = 4,
                baselines=None, tolerances=None) -> DataFrame:
    """All readings with ``baseline``, ``threshold`` and ``is_spike``; the
    three are null except on temperature and pressure rows with a value.

    Temperature: 260 drilling or 200 idle, plus a daily wave
    ``15 * sin((h - 5) * pi / 12)`` on the UTC hour with fraction; tolerance
    20 drilling or 15 idle.  Pressure: ``2500 + 1500 * progress`` drilling or
    ``4000 - 1500 * progress`` idle; tolerance 150 or 100.  Phases come from
    all of a rig's readings, whatever their type.  ``baselines`` and
    ``tolerances`` override ``SPIKE_BASELINES`` and ``SPIKE_TOLERANCES``.
    """
    base = {**SPIKE_BASELINES, **(baselines or {})}
    tol = {**SPIKE_TOLERANCES, **(tolerances or {})}
    phased = sensor_cycle_phase(readings, active_hours, idle_hours)
    drilling = F.col("phase") == "drilling"
    wave = base["wave_amplitude"] * F.sin(
        (utc_hour_fraction("timestamp") - base["wave_shift_hours"]) * math.pi / 12.0)
    temp_base = F.when(drilling, base["temperature"][0]).otherwise(base["temperature"][1]) + wave
    ramp = base["pressure_ramp"] * F.col("progress")
    pres_base = F.when(drilling, base["pressure"][0] + ramp).otherwise(base["pressure"][1] - ramp)
    kind = F.col("sensor_type")
    has_value = F.col("sensor_value").isNotNull()
    baseline = (F.when(has_value & (kind == "temperature"), temp_base)
                .when(has_value & (kind == "pressure"), pres_base))
    tolerance = (F.when(kind == "temperature", F.when(drilling, tol["temperature"][0])
                        .otherwise(tol["temperature"][1]))
                 .otherwise(F.when(drilling, tol["pressure"][0]).otherwise(tol["pressure"][1])))
    return (phased.withColumn("baseline", baseline)
            .withColumn("threshold", F.col("baseline") + tolerance)
            .withColumn("is_spike", F.col("sensor_value") > F.col("threshold")))


def sensor_spikes(readings: DataFrame, active_hours: float = 8, idle_hours: float = 4,
                  baselines=None, tolerances=None) -> DataFrame:
    """Temperature and pressure readings with their cycle baseline, the
    threshold (baseline plus tolerance) and whether the value exceeds it."""
    flags = spike_flags(readings, active_hours, idle_hours, baselines, tolerances)
    return (flags.where(F.col("baseline").isNotNull())
            .select("event_id", "rig_name", "sensor_type", "timestamp", "sensor_value", "baseline",
                    "threshold", "is_spike"))


def rig_failure_risk(readings: DataFrame, bounds=None) -> DataFrame:
    """Score each rig's risk of failure from its readings.

    Over each rig's distinct events: among readings of the three exact
    sensor types, the share out of physical range, the share of cycle spikes
    and the share of missing values; among all events, the share with an
    unrecognised sensor type.  The score weighs them 0.4, 0.3, 0.2 and 0.1
    into 0..100; ``risk_level`` is ``high`` from 5, ``medium`` from 1, else
    ``low``.
    """
    bounds = bounds or SENSOR_BOUNDS
    lo, hi = _bounds_of(bounds, 0), _bounds_of(bounds, 1)
    # Spike flags are computed per reading before de-duplication; copies of
    # an event carry the same reading and therefore the same flag.
    flagged = spike_flags(readings).withColumn("_spike", F.coalesce(F.col("is_spike"), F.lit(False)))
    events = unique_events(flagged, ["rig_name", "sensor_type", "sensor_value", "timestamp", "_spike"])
    v = F.col("sensor_value")
    known = F.col("sensor_type").isin(list(METRICS))
    scored = (events.groupBy("rig_name")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(known).alias("readings"),
                   F.count_if(known & ((v < lo) | (v > hi))).alias("out_of_range"),
                   F.count_if(F.col("_spike")).alias("spikes"),
                   F.count_if(known & v.isNull()).alias("missing_values"),
                   F.count_if(~known).alias("unknown_types"),
                   F.max("timestamp").alias("last_reading")))
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))

    score = 100.0 * (0.4 * share("out_of_range", "readings") + 0.3 * share("spikes", "readings")
                     + 0.2 * share("missing_values", "readings") + 0.1 * share("unknown_types", "events"))
    return (scored.withColumn("risk_score", score)
            .withColumn("risk_level", F.when(F.col("risk_score") >= 5, "high")
                        .when(F.col("risk_score") >= 1, "medium").otherwise("low"))
            .orderBy(F.desc("risk_score"), "rig_name"))


def sensor_daily_rollup(readings: DataFrame, bounds=None) -> DataFrame:
    """Per rig, metric and UTC day over distinct events: readings, mean,
    minimum, maximum, and the share of readings outside the sensor's
    physical range (of those with a value)."""
    bounds = bounds or SENSOR_BOUNDS
    events = unique_events(readings.where(F.col("sensor_type").isin(list(METRICS))),
                           ["rig_name", "sensor_type", "timestamp", "sensor_value"])
    lo, hi = _bounds_of(bounds, 0), _bounds_of(bounds, 1)
    v = F.col("sensor_value")
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(_DAY_US)).cast("int"))
    return (events.groupBy("rig_name", F.col("sensor_type").alias("metric"), day.alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(v).alias("avg_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.try_divide(F.count_if((v < lo) | (v > hi)).cast("double"),
                              F.count(v).cast("double")).alias("out_of_range_share")))


def spike_rate_by_phase(readings: DataFrame) -> DataFrame:
    """Per rig and drilling-cycle phase over distinct temperature and
    pressure events with a value: readings, spikes and the spike share.  A
    rig that follows the 12-hour cycle shows low shares in every phase."""
    flagged = spike_flags(readings).where(F.col("baseline").isNotNull())
    events = unique_events(flagged, ["rig_name", "phase", "is_spike"])
    return (events.groupBy("rig_name", "phase")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if("is_spike").alias("spikes"))
            .withColumn("spike_share", F.col("spikes") / F.col("readings")))


def sensor_outages(readings: DataFrame, max_gap_minutes: float = 30) -> DataFrame:
    """Stretches of more than ``max_gap_minutes`` between a sensor's readings.

    Repeated readings share their time, so they make no gap.  Times are
    compared within days and across their borders, never a whole sensor at once.
    """
    known = readings.where(F.col("sensor_type").isin(list(METRICS)) & F.col("sensor_value").isNotNull())
    timed = known.select("rig_name", "sensor_type", "timestamp", time_slice("timestamp"))
    steps = with_neighbour(timed, ["rig_name", "sensor_type"], ["timestamp"], ["timestamp"], "last")
    silent = (F.unix_micros("timestamp") - F.unix_micros("last.timestamp")) / F.lit(60_000_000.0)
    return steps.select("rig_name", "sensor_type", F.col("last.timestamp").alias("last_reading"), F.col("timestamp").alias("next_reading"),
                        silent.alias("silent_minutes")).where(F.col("silent_minutes") > max_gap_minutes)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each rig's latest temperature, pressure and water level, and how many are out of range.

    The latest reading has the greatest timestamp, then event_id, so neither the
    order of arrival nor copies matter.  Works on tables and streams alike;
    a stream's state is one row per rig.
    """
    known = readings.where(F.col("sensor_type").isin(list(METRICS)) & F.col("sensor_value").isNotNull())
    latest = known.groupBy("rig_name").agg(*(
        F.max(F.when(F.col("sensor_type") == metric, F.struct("timestamp", "event_id", "sensor_value"))).alias(metric) for metric in METRICS))
    outside = sum((F.coalesce(~F.col(f"{metric}.sensor_value").between(*SENSOR_BOUNDS[metric]), F.lit(False)).cast("int")
                   for metric in METRICS), F.lit(0))
    columns = [column for metric, value in METRIC_COLUMNS.items()
               for column in (F.col(f"{metric}.sensor_value").alias(value), F.col(f"{metric}.timestamp").alias(f"{metric}_at"))]
    return latest.select("rig_name", *columns, outside.alias("out_of_range"))


def drilling_cycle_report(readings: DataFrame, active_hours: int = 8, idle_hours: int = 4) -> DataFrame:
    """Temperatures, peak pressure and range of the water level per rig and drilling cycle.

    A rig's first cycle starts with its earliest reading of any kind.
    """
    length = (active_hours + idle_hours) * _HOUR_US
    starts = measured(readings.groupBy("rig_name").agg(F.unix_micros(F.min("timestamp")).alias("_t0")), "cycle-starts")
    events = unique_events(readings.where(F.col("sensor_type").isin(list(METRICS))), ["rig_name", "sensor_type", "timestamp", "sensor_value"])
    since = F.unix_micros("timestamp") - F.col("_t0")
    value = lambda metric, part=F.lit(True): F.when((F.col("sensor_type") == metric) & part, F.col("sensor_value"))
    drilling = since % length < active_hours * _HOUR_US
    return events.join(starts, "rig_name").groupBy("rig_name", F.floor(since / length).alias("cycle"), "_t0").agg(
        F.count("*").alias("readings"), F.avg(value("temperature", drilling)).alias("drilling_temperature"),
        F.avg(value("temperature", ~drilling)).alias("idle_temperature"), F.max(value("pressure")).alias("peak_pressure"),
        F.min(value("water_level")).alias("lowest_water_level"), F.max(value("water_level")).alias("highest_water_level"),
    ).withColumn("cycle_start", F.timestamp_micros(F.col("_t0") + F.col("cycle") * length)).select(
        "rig_name", "cycle", "cycle_start", "readings", "drilling_temperature", "idle_temperature", "peak_pressure",
        "lowest_water_level", "highest_water_level")


def sensor_trends(readings: DataFrame) -> DataFrame:
    """Drift of each rig's sensors per day: the slope of a least-squares line, every event once."""
    known = readings.where(F.col("sensor_type").isin(list(METRICS)) & F.col("sensor_value").isNotNull())
    events = unique_events(known, ["rig_name", "sensor_type", "timestamp", "sensor_value"])
    return events.groupBy("rig_name", "sensor_type").agg(
        F.count("*").alias("readings"), F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.avg("sensor_value").alias("mean_value"),
        F.regr_slope("sensor_value", F.unix_micros("timestamp") / F.lit(float(_DAY_US))).alias("slope_per_day"))


def rig_metrics_timeline(readings: DataFrame, step_minutes: int = 15, max_age_minutes: int = 30) -> DataFrame:
    """The three metrics side by side at every step, each from the latest reading not too old.

    A reading serves the few steps within its age limit, so it is copied to
    those and the latest one per step wins; no series is sorted.
    """
    step, age = step_minutes * 60_000_000, max_age_minutes * 60_000_000
    known = readings.where(F.col("sensor_type").isin(list(METRICS)) & F.col("sensor_value").isNotNull())
    at = F.unix_micros("timestamp")
    first, last = F.ceil(at / step), F.floor((at + age) / step)
    steps = known.where(first <= last).select(
        "rig_name", "sensor_type", "timestamp", "event_id", "sensor_value", F.explode(F.sequence(first, last)).alias("_step"))
    latest = {value: F.max(F.when(F.col("sensor_type") == metric, F.struct("timestamp", "event_id", "sensor_value")))["sensor_value"].alias(value)
              for metric, value in METRIC_COLUMNS.items()}
    return steps.groupBy("rig_name", "_step").agg(*latest.values()).select(
        "rig_name", F.timestamp_micros(F.col("_step") * step).alias("slot"), *latest)


def water_level_audit(readings: DataFrame, flows: DataFrame, start: float = 120.0) -> DataFrame:
    """Measured water level per rig and day against the level its tank flows add up to.

    Readings and flows are put on one timeline, and each reading takes the
    level after the last flow before it (``start`` before the first).
    """
    known = readings.where((F.col("sensor_type") == "water_level") & F.col("sensor_value").isNotNull())
    measured_levels = unique_events(known, ["rig_name", "timestamp", "sensor_value"]).join(
        flows.select("rig_name").distinct(), "rig_name", "left_semi")
    nothing = F.lit(None).cast("double")
    timeline = union_all([
        bounded_running_level(flows).select("rig_name", F.col("flow_time").alias("at"), F.col("flow_id").alias("tie"), "level", nothing.alias("value")),
        measured_levels.select("rig_name", F.col("timestamp").alias("at"), F.lit(2**63 - 1).alias("tie"), nothing.alias("level"),
                               F.col("sensor_value").alias("value"))])
    placed = carried(timeline.select("*", time_slice("at")), ["rig_name"], ["at", "tie"], "level", "last_level")
    expected = F.coalesce("last_level", F.lit(start))
    day = F.date_from_unix_date(F.floor(F.unix_micros("at") / _DAY_US).cast("int"))
    return placed.where(F.col("value").isNotNull()).groupBy("rig_name", day.alias("reading_date")).agg(
        F.count("*").alias("readings"), F.avg("value").alias("measured_level"), F.avg(expected).alias("expected_level"),
        F.round(F.max(F.abs(F.col("value") - expected)), 4).alias("largest_gap"))
