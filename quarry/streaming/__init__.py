"""Structured Streaming jobs: ``polls`` (log ingestion and hourly windows), ``candles``
(upserts) and ``batchlog`` (exactly-once ``foreachBatch`` output)."""
