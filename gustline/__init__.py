"""gustline: weather observation and alert processing on Apache Spark.

Batch and streaming jobs share one set of DataFrame operators:

* ``sources``   – topic records, raw HTTP responses, keyed tables and sinks.
* ``functions`` – column expressions (lenient JSON, time parsing, names, URLs).
* ``operators`` – DataFrame -> DataFrame building blocks (decode, aggregate,
  enrich, upsert, change capture, sequence analytics).
* ``plans``     – runnable jobs and reports over a folder of input tables.
* ``streaming`` – Structured Streaming jobs with checkpoints and keyed sinks.
"""

__version__ = "0.1.0"
