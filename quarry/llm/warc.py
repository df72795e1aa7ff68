"""Web archives written and read as a chunked record table.

A page becomes rows of (record, chunk number, data), each of at most ``chunk_chars``
characters, with the digest of the payload up to and including this chunk. The last chunk's
digest is the payload's. No step holds a whole oversized record beyond the page it reads.

The archives are WARC 1.1 files, gzipped by Spark's text writer. A payload of several chunks
is written as the format's segments: the first chunk in the record itself, the others in
``continuation`` records behind it. Of records with equal payloads, all but one are
``revisit`` records, which name the ``response`` and have no payload.

Reading streams each file: headers and payloads are told apart by the declared lengths, and
each chunk updates the record's digest, which must match the declared one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

CHUNK_CHARS = 1 << 20
#: Payloads of fewer bytes are never written as revisits.
MIN_REVISIT = 100
END = "\r\n\r\n"


def chunks(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(``record_id``, ``page_id``, ``url``, ``chunk``, ``data``, ``size``, ``digest``, ``last``).

    ``size`` and ``digest`` (SHA-256) are those of the payload's UTF-8 bytes up to the chunk's
    end. A missing payload is one empty chunk. Repeated rows are separate records."""
    names = ["record_id", "page_id", "url", "chunk", "data", "size", "digest", "last"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows, held = [], 0
            for key, page, address, text in zip(*part.columns):
                text, digest, size = text.as_py() or "", hashlib.sha256(), 0
                for n, start in enumerate(range(0, len(text) or 1, chunk_chars)):
                    data = text[start:start + chunk_chars]
                    raw = data.encode()
                    digest.update(raw)
                    size += len(raw)
                    held += len(data)
                    rows.append((key.as_py(), page.as_py(), address.as_py(), n, data, size, digest.hexdigest(), start + chunk_chars >= len(text)))
                    if held >= chunk_chars:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
    rows = pages.select(F.monotonically_increasing_id(), F.col(page_id).cast("long"), F.col(url).cast("string"), F.col(payload).cast("string"))
    return rows.toDF("record_id", "page_id", "url", "payload").mapInArrow(
        batches, "record_id long, page_id long, url string, chunk long, data string, size long, digest string, last boolean")


def with_record_types(records: DataFrame, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Add ``response_id`` and ``response_page`` to the records that revisit another one.

    ``records`` has a row a record. Only payloads that occur more than once are joined."""
    known = records.where(F.col("size") >= min_revisit)
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id")).alias("first")
    repeated = known.groupBy("digest", "size").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "digest", "size", F.col("first.record_id").alias("response_id"), F.col("first.page_id").alias("response_page"))
    out = records.join(written(repeated, "repeated_payloads"), ["digest", "size"], "left")
    other = F.col("record_id") != F.col("response_id")
    return out.withColumn("response_id", F.when(other, F.col("response_id"))).withColumn(
        "response_page", F.when(other, F.col("response_page")))


def _urn(record_id) -> F.Column:
    """A stable UUID for a record number."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(record_id.cast("string")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   chunk_chars: int = CHUNK_CHARS, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record a page into gzipped WARC files in the new folder ``path``.

    ``date`` is the capture date of all records. Line breaks in addresses are escaped."""
    table = written(chunks(pages, page_id, url, payload, chunk_chars), "warc_chunks")
    types = with_record_types(table.where("last").select("record_id", "page_id", "size", "digest"))
    types = written(types.select("record_id", F.col("size").alias("full_size"), F.col("digest").alias("full_digest"),
                                 "response_id", "response_page"), "warc_records")
    rows = table.where("chunk = 0 or size > 0").join(types, "record_id").where("chunk = 0 or response_id is null")

    def header(name, value):
        return F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))).otherwise("")

    first, revisit, whole = F.col("chunk") == 0, F.col("response_id").isNotNull(), F.col("last")
    body = F.when(revisit, "").otherwise(F.col("data"))
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    own_id = F.when(first, _urn(F.col("record_id"))).otherwise(_urn(F.concat_ws("/", "record_id", "chunk")))
    record = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", kind), header("WARC-Record-ID", own_id), header("WARC-Date", F.lit(date)),
        header("Content-Length", F.octet_length(body)),
        header("WARC-Target-URI", F.regexp_replace(F.when(first, F.col("url")), r"[\r\n]", "%0A")),
        header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "full_digest"))),
        header("WARC-Refers-To", F.when(first, _urn(F.col("response_id")))),
        header("WARC-Segment-Number", F.when(~revisit & ~(first & whole), F.col("chunk") + 1)),
        header("WARC-Segment-Origin-ID", F.when(~first, _urn(F.col("record_id")))),
        header("WARC-Segment-Total-Length", F.when(~first & whole, F.col("full_size"))),
        # Extension fields: what the page table knows, so that it can be restored.
        header("Page-ID", F.when(first, F.col("page_id"))), header("Refers-To-Page-ID", F.when(first, F.col("response_page"))),
        header("Payload-Length", F.when(first, F.col("full_size"))), F.lit(END), body)
    in_order = rows.select("record_id", "chunk", record.alias("value")).repartition("record_id").sortWithinPartitions("record_id", "chunk")
    in_order.select("value").write.option("lineSep", END).option("compression", "gzip").text(path)


class _Stream:
    """The bytes of archives, from the parts that Spark's reader cuts at each blank line."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held = parts, b""

    def more(self) -> bool:
        part = next(self.parts, None)
        if part is not None:
            self.held += part + END.encode()
        return part is not None

    def header(self) -> dict[str, str] | None:
        """The fields of the next record; None at the end."""
        self.held = self.held.lstrip(b"\r\n")
        while END.encode() not in self.held:
            if not self.more():
                return None
            self.held = self.held.lstrip(b"\r\n")
        head, _, self.held = self.held.partition(END.encode())
        first, *lines = head.decode().split("\r\n")
        if first != "WARC/1.1":
            raise ValueError(f"not the start of a record: {first[:60]!r}")
        return dict(x.split(": ", 1) for x in lines)

    def payload(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.held and not self.more():
                raise ValueError("a record is cut off")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row a record of the archives in ``path``, its continuations included.

    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the response's page id). Raises if a payload doesn't have its digest."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(x.as_py() for part in parts for x in part.column(0))
        rows, open_ = [], None

        def closed():
            fields, digest, size = open_
            found = digest.hexdigest() if fields["WARC-Type"] == "response" else fields["WARC-Payload-Digest"][7:]
            if f"sha256:{found}" != fields["WARC-Payload-Digest"] or fields["WARC-Type"] == "response" and size != int(fields["Payload-Length"]):
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            number = lambda name: int(fields[name]) if name in fields else None
            rows.append((number("Page-ID"), fields.get("WARC-Target-URI"), number("Payload-Length"), found, fields["WARC-Type"], number("Refers-To-Page-ID")))

        while fields := stream.header():
            if fields["WARC-Type"] != "continuation":
                if open_:
                    closed()
                open_ = [fields, hashlib.sha256(), 0]
            for piece in stream.payload(int(fields["Content-Length"])):
                open_[1].update(piece)
                open_[2] += len(piece)
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows.clear()
        if open_:
            closed()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    lines = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(batches, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records and list them as read back."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
