"""brook: batch and streaming text, distribution, correlation and export jobs on Spark.

The package is a set of DataFrame-to-DataFrame operators (``brook.operators``),
column expressions (``brook.functions``), readers (``brook.sources``), writers
(``brook.sinks``), Structured Streaming jobs (``brook.streaming``) and end-to-end
jobs over a folder of Parquet tables (``brook.plans``).
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans", "session"]
