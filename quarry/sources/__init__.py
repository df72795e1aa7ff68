"""Readers and writers: ``tables`` (Parquet with stable row ids), ``delimited`` (CSV),
``jsonlines``, ``pages`` (recorded API pages), ``candles`` (positional arrays), ``logs``
(poller logs), ``flights`` (headerless text lines), ``html`` (listing pages), ``api``
(fetching on the executors) and ``synthetic`` (seeded generated data)."""
