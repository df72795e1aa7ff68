"""Calling HTTP-style APIs from the executors, one request per row.

Requests are rows of a DataFrame, so Spark spreads them over tasks: the number of
partitions is the number of concurrent clients, and each task pauses between its own
requests, which bounds the total request rate. Every response is kept as a row with its
status, body, attempt count and fetch time; failures are rows too, never exceptions, so a
job can report and retry them. Tasks may be retried by Spark, so ``fetch`` must be safe
to repeat (a GET).

``fetch(params: dict, timeout: float) -> (status: int, body: str | None)`` is supplied by
the caller, which keeps transport, credentials and endpoints out of this module.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import shared_root

Fetch = Callable[[dict, float], tuple[int, "str | None"]]
RESPONSE_FIELDS = "status int, body string, attempts int, fetched_at timestamp"
RETRY_STATUSES = (429, 500, 502, 503, 504)
# Characters of response bodies that a task holds before it hands them on.
HELD_CHARS = 8_000_000


def _call(fetch: Fetch, params: dict, timeout: float, attempts: int, pause: float) -> tuple[int, str | None, int]:
    status, body = 0, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = fetch(params, timeout)
        except Exception as exc:  # a transport failure becomes a status-0 response row
            status, body = 0, f"{type(exc).__name__}: {exc}"
        if status not in RETRY_STATUSES and status != 0:
            return status, body, attempt
        time.sleep(pause * attempt)
    return status, body, attempts


def response_frames(rows: Iterable[dict], columns: list[str], held_chars: int = HELD_CHARS) -> Iterator[pd.DataFrame]:
    """The responses in frames bounded by the size of their bodies, not by the number of requests."""
    frame, held = [], 0
    for row in rows:
        frame.append(row)
        held += len(row["body"] or "")
        if held >= held_chars:
            yield pd.DataFrame(frame, columns=columns)
            frame, held = [], 0
    if frame:
        yield pd.DataFrame(frame, columns=columns)


def fetch_rows(requests: DataFrame, param_cols: list[str], fetch: Fetch, clients: int = 4, timeout: float = 10.0,
               attempts: int = 3, pause: float = 0.75) -> DataFrame:
    """One response row per request row: the request columns plus status, body,
    attempts and fetched_at. Transient failures (429, 5xx, transport errors) are retried
    with a growing pause; the last response is kept either way."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.select(*param_cols).schema.fields)
    out_schema = f"{schema}, {RESPONSE_FIELDS}"

    def responses(pdf: pd.DataFrame) -> Iterator[dict]:
        for rec in pdf.to_dict("records"):
            status, body, n = _call(fetch, rec, timeout, attempts, pause)
            yield {**rec, "status": status, "body": body, "attempts": n,
                   "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)}
            time.sleep(pause)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from response_frames(responses(pdf), [*param_cols, "status", "body", "attempts", "fetched_at"])

    return requests.select(*param_cols).repartition(clients).mapInPandas(run, out_schema)


def fetch_all_pages(requests: DataFrame, param_cols: list[str], fetch: Fetch, page_col: str = "page",
                    clients: int = 4, **kw) -> DataFrame:
    """Every page of a paged API for each parameter set.

    Page 1 is fetched for every parameter set; its ``meta.total_pages`` then expands into
    requests for pages 2..n, fetched in a second distributed pass. All responses are
    returned with their page number."""
    shared_root(requests.sparkSession)
    # Checkpointed in the shared folder, so that no later use of the result sends a request again.
    first = fetch_rows(requests.withColumn(page_col, F.lit(1)), [*param_cols, page_col], fetch, clients, **kw)
    first = first.checkpoint(eager=True)
    total = F.get_json_object(F.col("body"), "$.meta.total_pages").try_cast("int")
    more = first.where((F.col("status") == 200) & (total > 1)).select(
        *param_cols, F.explode(F.sequence(F.lit(2), total)).alias(page_col)
    )
    rest = fetch_rows(more, [*param_cols, page_col], fetch, clients, **kw).checkpoint(eager=True)
    return first.unionByName(rest)


def enrich_by_key(df: DataFrame, key: str, fetch: Fetch, body_schema: str, keep: dict[str, str],
                  clients: int = 4, **kw) -> DataFrame:
    """Join fields fetched once per distinct ``key`` onto ``df``.

    ``keep`` maps output names to paths inside the parsed body (``a.b`` for nested
    fields, ``a[0].b`` for the first item of an array). Keys are deduplicated before
    fetching, so each is requested once however many rows share it."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    shared_root(df.sparkSession)
    got = fetch_rows(keys, [key], fetch, clients, **kw).checkpoint(eager=True)  # later uses of the result send nothing
    parsed = got.withColumn("_b", F.from_json("body", body_schema))
    picked = parsed.select(
        key, *[F.expr(f"_b.{path}").alias(name) for name, path in keep.items()],
        F.col("status").alias("fetch_status"), "fetched_at",
    )
    return df.join(picked, key, "left")
