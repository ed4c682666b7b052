"""staylens: short-term rental analytics on Spark.

Listings, reviews and availability calendars arrive as per-city dumps and as
JSON message feeds.  The package turns them into popularity, word, availability
and data-quality reports with DataFrames, Spark SQL and Structured Streaming.

Layout:

* ``functions``  column expressions shared by batch and streaming jobs
  (id validation, month keys, money parsing, tokenizers, feed decoding).
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, joins,
  counting, top-k, sampling, profiling).
* ``sources``    readers and writers: Parquet tables, CSV dumps, text files,
  JDBC, generic connectors, and message feeds.
* ``plans``      the end-to-end reports, each a function of DataFrames plus a
  ``run_*`` wrapper that reads the tables from a folder.
* ``streaming``  the feed jobs: decoding, landing, windowed counts and
  running totals with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
