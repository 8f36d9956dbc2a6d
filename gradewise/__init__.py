"""gradewise: descriptive analytics and profiling of large student-record tables on Spark.

The library is a set of DataFrame-to-DataFrame functions (``operators``), column
expressions (``functions``), readers and writers (``sources``), batch jobs that tie them
together (``plans``) and Structured Streaming jobs (``streaming``).  Everything runs as
Spark SQL expressions, aggregates, joins and windows; no per-row Python is on a hot path.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
