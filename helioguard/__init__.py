"""UV exposure and melanoma analytics on Spark.

The package turns raw UV station readings, cancer statistics, live UV
messages and stored UV-provider responses into cleaned tables and reports.
Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark expressions, so the same code runs on a laptop and on a cluster, and
most of it runs unchanged on batch and streaming frames.

Layout:

* ``functions``  column expressions: lenient parsing, territory lookup,
  advice bands, CSV field splitting, message tokens.
* ``sources``    readers and writers: tables, CSV files and lines, Kafka.
* ``operators``  the transformations and reports.
* ``streaming``  Structured Streaming jobs and their restart-safe sinks.
* ``plans``      named jobs that read tables from a folder and return a result.
"""

__version__ = "0.1.0"
