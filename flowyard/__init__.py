"""flowyard: batch and streaming analytics for web traffic, text, score and
event feeds, written as DataFrame functions over Spark SQL and Structured
Streaming.

Layout:

* ``sources``    readers for tables, text, JSON, catalog, JDBC and Kafka
* ``functions``  column expressions: tokenising, strict parsing, dates
* ``operators``  DataFrame -> DataFrame building blocks (joins, aggregates,
                 ranking, sessions, partitioning, sampling)
* ``streaming``  stream sources, sinks, windows, state and run helpers
* ``plans``      the named jobs, each a function of (spark, data_dir)
"""

__all__ = ["session"]
