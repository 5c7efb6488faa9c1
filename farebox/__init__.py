"""farebox: trip-record and event-stream analytics as composable Spark jobs.

The package is organised by role:

* ``sources``   - readers for Parquet tables, raw CSV lines, JSON payloads, JDBC and topics
* ``sinks``     - writers: balanced Parquet, single-file reports, JSON, JDBC, partition overwrite
* ``functions`` - column expressions (fingerprints, durations, code decoders, strict text parsing)
* ``operators`` - generic DataFrame operators (lookups, de-duplication, top-k, merges, data tests)
* ``models``    - the taxi warehouse models: staging, union, clean trips, fact, dimensions, mart
* ``plans``     - runnable jobs of ``(spark, data_dir)`` that wire sources, models and sinks
* ``streaming`` - Structured Streaming decoders, windowed counts and keyed sinks
"""

__version__ = "0.1.0"
