"""reqlens: analytics over HTTP request logs, written as Spark DataFrame jobs.

The library turns raw API request records (from Parquet tables, JSON batch
files or a message topic) into error-rate, latency, status, traffic and client
reports, per-batch endpoint summaries and threshold alerts, in batch or with
Structured Streaming.

Layout:

* ``reqlens.schema``      declared schemas of every table the jobs read or write
* ``reqlens.functions``   column expressions (time parsing, rounding, JSON, text)
* ``reqlens.operators``   DataFrame -> DataFrame transforms (reports, alerts, ...)
* ``reqlens.sources``     readers and writers (tables, raw and processed zones, topic)
* ``reqlens.streaming``   Structured Streaming jobs over the topic and the raw zone
* ``reqlens.plans``       multi-step jobs and every query as a function of a table folder
"""

__version__ = "0.1.0"
