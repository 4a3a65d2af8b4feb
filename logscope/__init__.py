"""logscope: Spark-native analytics for the syslog of large compute clusters.

The package turns raw syslog text into a typed eleven-column Parquet table and
answers operational and security questions over it with DataFrame functions:
hourly activity and cron load, root sessions and SSH logins, failing
components, noisy and silent nodes, data-quality reports, message templates,
learned views (alert lines, node behaviour), and streaming versions of the
main counters over a message feed.

Layout:

- ``logscope.schema``      the stored table schemas
- ``logscope.functions``   column expressions (parsing, clocks, predicates)
- ``logscope.sources``     readers and writers (raw text, log table, feed)
- ``logscope.operators``   reusable DataFrame operators (ties, quantiles, sessions)
- ``logscope.plans``       the analyses, DataFrame in, DataFrame out
- ``logscope.streaming``   Structured Streaming jobs over the feed
- ``logscope.jobs``        one runnable job per analysis over a dataset folder

``python -m logscope --list`` lists the jobs; ``python -m logscope JOB DATASET``
runs one.
"""

__all__ = ["schema"]
