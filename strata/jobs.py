"""Command-line runner for the domain jobs.

    python -m strata.jobs orders  --source DIR [--database NAME]
    python -m strata.jobs sensors --source DIR
    python -m strata.jobs pos     --source DIR
    python -m strata.jobs music   --landing DIR --work DIR

(or ``spark-submit strata/jobs.py <job> ...`` on a cluster).  ``--source``
holds the raw tables as ``<name>.parquet``; the music job reads song files
from ``--landing`` and keeps its bronze table under ``--work``.  Tables are
stored in Spark's catalog, in the database ``--database`` names, and
replaced on every run.
This is the one place that builds a SparkSession; on a cluster the
submitting environment supplies master and resources.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.plans import music_refresh, orders, pos, sensors
from strata.sources.tables import DATABASE


def _session() -> SparkSession:
    spark = (SparkSession.builder.appName("strata")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .getOrCreate())
    return spark


def main(argv: list[str] | None = None) -> None:
    """Run one domain job from command-line arguments."""
    parser = argparse.ArgumentParser(prog="strata.jobs")
    parser.add_argument("job", choices=["orders", "sensors", "pos", "music"])
    parser.add_argument("--source")
    parser.add_argument("--database", default=DATABASE)
    parser.add_argument("--landing")
    parser.add_argument("--work")
    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "music":
        music_refresh.songs_medallion_refresh(spark, args.landing, args.work, args.database).show(truncate=False)
        return
    if args.job == "orders":
        stored = orders.refresh_order_tables(spark, args.source, args.database)
    elif args.job == "sensors":
        stored = sensors.refresh_rig_tables(spark, args.source, args.database)
        stored |= sensors.store_sensor_charts(spark, args.source, args.database)
    else:
        stored = pos.refresh_pos_tables(spark, args.source, args.database)
    print("\n".join(f"{args.database}.{name}" for name in stored))


if __name__ == "__main__":
    main()
