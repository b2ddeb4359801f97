"""Named queries: one function per query, taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Each function
reads only the columns it needs and returns a lazy DataFrame; jobs that also
store tables take the name of the ``database`` that holds them.
"""
