"""logtide: a Spark-native daily log lake.

Raw web access logs (NDJSON), API access logs (gzipped JSON arrays) and
service error logs (XML) land as files.  logtide validates each file and
routes it to an event day, normalizes the records of the current files
into one partitioned ``logs`` table, rolls every day up into one
``daily_activity`` metrics row, and answers operational reports over both
tables.  Every step is a DataFrame-to-DataFrame function, so the same
plan serves one day, a backfill of many days, or a stream of arriving
files.

Sub-packages:

* ``sources``   -- readers for the landed file table, raw folders and log tables
* ``functions`` -- column expressions (timestamps, status codes, keys, dates)
* ``operators`` -- validation, normalization, metrics, quality and reports
* ``sinks``     -- partition-replacing writers for logs, rejects and gold
* ``plans``     -- end-to-end jobs: daily run, backfill, merge and refresh
* ``streaming`` -- Structured Streaming versions of ingest and metrics
"""

from logtide.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
