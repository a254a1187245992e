"""vidpulse: a Spark-native collector and warehouse for video engagement statistics.

The library turns landed API responses (playlist listings and video details) into
snapshots, publishes them as JSON messages on a topic, keeps the first snapshot of
each video in a keyed table, exports that table as date-partitioned CSV and serves
it as a warehouse table. Around that flow it offers reports over the topic, the
crawls and the warehouse.

Layout:

* ``functions``  column expressions (message codec, time arithmetic, CSV fields)
* ``sources``    readers of landed tables, the topic and the warehouse folder
* ``operators``  DataFrame -> DataFrame transforms (snapshots, audits, graphs)
* ``plans``      jobs of ``(spark, tables_dir)`` that compose sources and operators
* ``streaming``  Structured Streaming versions of the ingest and the live reports
"""

__all__ = ["session"]
