"""quarry: everyday data-engineering jobs as composable Spark DataFrame operators.

Layout:

* ``quarry.sources``   readers and writers: tables, delimited text, JSON lines, paged API
  responses, positional candle arrays, poller logs, flight text lines, HTML listings.
* ``quarry.functions`` Column -> Column helpers (cleaning channel labels, reading day-first
  dates, minutes played, tokenising text).
* ``quarry.operators`` DataFrame -> DataFrame building blocks (profiling, cleaning,
  distributed exact quantiles, latest-row-per-key, nested documents, vectors, k-NN,
  model metrics, features).
* ``quarry.plans``     complete jobs over a folder of Parquet tables, one function
  ``job(spark, data_dir) -> DataFrame`` per report.
* ``quarry.streaming`` Structured Streaming jobs (log ingestion, hourly windows, upserts).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
