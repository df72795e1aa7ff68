"""Requests to an outside service whose answers are stored, so that none is sent twice.

Every answer becomes a file of its own, named after the request and the attempt, before the
next request goes out. Whoever is about to send a request looks for that file first. So a job
that is started again, a task that Spark repeats after losing an executor, and a second action
on the result all read what is stored, and only go on where the record ends. Only a request
whose answer was under way when its process died is sent again.

Keep speculative execution (``spark.speculation``) off for such jobs: it runs a task twice at
the same time.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.api import Fetch, response_frames
from quarry.workspace import fresh_dir


class AnswerStore:
    """The stored answers below one shared folder."""

    def __init__(self, folder: str):
        self.files, self.root = FileSystem.from_uri(folder)
        self.files.create_dir(self.root, recursive=True)

    def _path(self, params: dict, attempt: int) -> str:
        request = json.dumps(params, sort_keys=True, default=str)
        return f"{self.root}/{hashlib.sha256(request.encode()).hexdigest()}-{attempt}.json"

    def read(self, params: dict, attempt: int) -> tuple[int, str | None] | None:
        path = self._path(params, attempt)
        if self.files.get_file_info(path).type == FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as f:
            return tuple(json.loads(f.read()))

    def write(self, params: dict, attempt: int, status: int, body: str | None) -> None:
        path = self._path(params, attempt)
        unfinished = f"{path}.{uuid.uuid4().hex}"  # a half-written answer never has the final name
        with self.files.open_output_stream(unfinished) as f:
            f.write(json.dumps([status, body]).encode())
        self.files.move(unfinished, path)


def usable_answer(status: int, body: str | None) -> bool:
    return status == 200 and body is not None


def fetch_stored(requests: DataFrame, param_cols: list[str], fetch: Fetch, folder: str, attempts: int | Column = 3,
                 usable=usable_answer, clients: int = 4, timeout: float = 10.0, pause: float = 0.75,
                 quota: int | None = None) -> DataFrame:
    """One row per answer: the request's columns, ``attempt`` (from 1), ``status``, ``body`` and ``usable``.

    A request is repeated until ``usable(status, body)`` holds or it has had its ``attempts``, a
    number or a column of ``requests``. Answers stored below ``folder`` are taken from there.
    With a ``quota``, each client stops after that many new requests, as services with a daily
    allowance need it; call again with the same folder to go on. A request that gets no answer
    is stored with status 0 and the error. Repeated rows of ``requests`` are asked once."""
    spark = requests.sparkSession
    most = attempts if isinstance(attempts, Column) else F.lit(attempts)
    asked = requests.select(*param_cols, most.cast("int").alias("_most")).groupBy(*param_cols).agg(F.max("_most").alias("_most"))
    schema = StructType(requests.select(*param_cols).schema.fields).add("attempt", "integer").add("status", "integer").add(
        "body", "string").add("usable", "boolean")

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, sent = AnswerStore(folder), 0

        def of(batch: pd.DataFrame) -> Iterator[dict]:
            nonlocal sent
            for most, params in zip(batch.pop("_most").tolist(), batch.astype(object).to_dict("records")):
                for attempt in range(1, most + 1):
                    answer = store.read(params, attempt)
                    if answer is None:
                        if sent == quota:
                            break
                        sent += 1
                        try:
                            answer = fetch(params, timeout)
                        except Exception as exc:  # no answer at all is an outcome to store too
                            answer = 0, f"{type(exc).__name__}: {exc}"
                        store.write(params, attempt, *answer)
                        time.sleep(pause)
                    good = usable(*answer)
                    yield dict(zip(schema.names, (*params.values(), attempt, *answer, good)))
                    if good:
                        break

        for batch in batches:
            yield from response_frames(of(batch), schema.names)

    path = fresh_dir(spark, "answers")
    asked.repartition(clients).mapInPandas(answers, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)
