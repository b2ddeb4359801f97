"""strata: bronze, silver and gold data pipelines on Apache Spark.

The package turns raw food orders, drilling-rig sensor readings, a music
catalogue and point-of-sale sales into cleaned, checked and aggregated
tables.  Everything is a DataFrame transformation or a Structured Streaming
query, so Catalyst plans the work and the cluster scales it.

Layout:

* ``sources``   -- table loading, stored (versioned) tables, song TSV files,
  numbered JSON batch files.
* ``functions`` -- reusable ``Column`` expressions: text presence, bucketing,
  clamping, exact quantiles, strict time parsing, hashed random draws.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     -- one function per named query, ``(spark, source_dir)``.
* ``streaming`` -- incremental ingest and landing jobs with checkpoints.
"""

__version__ = "0.1.0"
