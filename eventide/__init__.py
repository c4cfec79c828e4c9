"""eventide: device-event analytics on Apache Spark.

Raw controller messages (XML and JSON) become one normalized event table,
JSON Lines logs and a per-device property history; on top of those sit
history range queries with boundary rows, event classification, telemetry
reports and outlier scoring, in batch and in Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so it composes with ``DataFrame.transform`` and runs unchanged on
batch and streaming inputs.
"""

__version__ = "0.1.0"
