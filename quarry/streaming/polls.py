"""Streaming ingestion of poller logs and hourly sales over the readings.

``ingest_poll_logs`` reads landed files of log lines as a stream. Each batch parses its lines and
appends the readings, and the lines that are none, to exactly-once batch logs. A reading takes its
time from the date line before it, which may have come in an earlier batch, so every log file has
a state: how far it has come without a gap, and its last date line up to there. Lines beyond the
first gap are written once to a log of waiting lines and read again when the gap is filled.
``poll_readings`` returns what was appended, and lines still waiting with the time known for them
so far.

``hourly_sales`` reads readings as a second stream and appends each batch's sums per UTC hour of
event time. The final totals add these up (``hourly_totals``), so a reading counts once however
late it comes. The stream's watermark only reports how far event time has got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.polls import LOG_LINES_SQL
from quarry.sources.logs import READING_COLUMNS, date_line_instant, parse_poll_log, tag_log_lines
from quarry.sources.tables import stream_path
from quarry.streaming.batchlog import BATCH_BYTES, BatchLog
from quarry.workspace import fresh_dir

READING_SCHEMA = "host string, file string, line_no int, ts timestamp, product string, sales int"
LINE_SCHEMA = "file string, line_no int, line string"
LINE = ["file", "line_no", "line"]
STATE_SCHEMA = "file string, upto int, date_line struct<line_no int, line string>"
HOURLY_SCHEMA = "window_start timestamp, product string, host string, sales bigint, readings bigint"


class PollLog:
    """The tables below ``out`` that the ingestion appends to."""

    def __init__(self, spark: SparkSession, out: str):
        self.readings = BatchLog(spark, f"{out}/readings")
        self.rejected = BatchLog(spark, f"{out}/rejected")
        self.beyond_gap = BatchLog(spark, f"{out}/beyond_gap")
        self.states = BatchLog(spark, f"{out}/states")

    def state(self, before: int | None = None) -> DataFrame:
        """Every log file's state, or what it was before a batch."""
        return _earlier(self.states.read(STATE_SCHEMA), before).groupBy("file").agg(
            F.max_by(F.struct("upto", "date_line"), "batch").alias("s")).select("file", "s.*")

    def waiting(self, state: DataFrame, before: int | None = None) -> DataFrame:
        """The lines that still wait in the log files of ``state``, with the state's columns."""
        return _earlier(self.beyond_gap.read(LINE_SCHEMA), before).join(state, "file").where("line_no > upto").select(*LINE, "upto", "date_line")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Parse a batch's lines, with the lines that waited for them.

        One log file covers one day, which bounds its window. A batch that is repeated after a
        crash starts from the same state and skips the tables it has written."""
        new = batch.select(*LINE).join(self.state(before=batch_id), "file", "left").withColumn("upto", F.coalesce("upto", F.lit(0)))
        # Only a file whose next line has come can go on; the others' waiting lines stay where they are.
        going_on = new.where("line_no = upto + 1").select("file", "upto", "date_line").dropDuplicates(["file"])
        known = new.withColumn("is_new", F.lit(True)).union(self.waiting(going_on, before=batch_id).withColumn("is_new", F.lit(False)))
        is_late = F.col("line_no") <= F.col("upto")  # a further copy of a line
        place = F.dense_rank().over(Window.partitionBy("file", is_late).orderBy("line_no"))
        known = known.withColumn("settled", is_late | (F.col("line_no") - place == F.col("upto"))).persist()
        try:
            before = known.where("date_line is not null").select("file", "date_line.*").distinct()
            tagged = tag_log_lines(known.where("settled").select(*LINE).union(before))
            self.readings.write(tagged.where("reason is null").select(*READING_COLUMNS), batch_id)
            self.rejected.write(tagged.where("reason is not null").select(*LINE, "reason"), batch_id)
            self.beyond_gap.write(known.where("is_new and not settled").select(*LINE), batch_id)
            is_date = F.col("settled") & date_line_instant(F.col("line")).isNotNull()
            self.states.write(known.groupBy("file").agg(
                F.greatest(F.max(F.when(F.col("settled"), F.col("line_no"))), F.max("upto")).alias("upto"),
                F.greatest(F.max(F.when(is_date, F.struct("line_no", "line"))), F.max("date_line")).alias("date_line")), batch_id)
        finally:
            known.unpersist()


def _earlier(rows: DataFrame, before: int | None) -> DataFrame:
    return rows if before is None else rows.where(F.col("batch") < before)


def start_poll_ingestion(spark: SparkSession, landing: str, out: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES,
                         every: str | None = "1 minute"):
    """Start the ingestion stream and return the running ``StreamingQuery``.

    With ``every`` the stream polls the landing folder on that processing-time trigger
    (as a minute-by-minute poller would be collected); with ``every=None`` it processes
    what has landed and stops. Readings go to tables below ``out``; progress is kept in
    ``checkpoint``, so a restart resumes there. ``landing`` is a folder or one file.
    A batch takes the files that wait, up to ``bytes_per_batch`` but at least one.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(PollLog(spark, out).append).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def ingest_poll_logs(spark: SparkSession, landing: str, out: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES) -> PollLog:
    """Run the ingestion stream until every landed file is processed; return its tables."""
    start_poll_ingestion(spark, landing, out, checkpoint, bytes_per_batch, every=None).awaitTermination()
    return PollLog(spark, out)


def poll_readings(log: PollLog) -> tuple[DataFrame, DataFrame]:
    """The appended readings and quarantined lines, and those among lines still waiting."""
    state = log.state()
    waiting = log.waiting(state)
    before = waiting.where("date_line is not null").select("file", "date_line.*").distinct()
    readings, rejected = parse_poll_log(waiting.select(*LINE).union(before))
    return (log.readings.read(READING_SCHEMA).drop("batch").union(readings),
            log.rejected.read(f"{LINE_SCHEMA}, reason string").drop("batch").union(rejected))


def stream_poll_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the poller log table as a stream; returns the readings table."""
    base = fresh_dir(spark, "stream_poll_append")
    return poll_readings(ingest_poll_logs(spark, stream_path(data_dir, "poll_log"), f"{base}/polls", f"{base}/checkpoint"))[0]


def hourly_sales(spark: SparkSession, readings: str, out: str, checkpoint: str, late_by: str = "6 hours",
                 bytes_per_batch: int = BATCH_BYTES) -> BatchLog:
    """Sum each batch of a stream of readings files per UTC hour, product and host."""
    updates = BatchLog(spark, out)
    stream = spark.readStream.schema(READING_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(readings)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.window("ts", "1 hour").alias("w"), "product", "host").agg(
            F.sum("sales").cast("long").alias("sales"), F.count(F.lit(1)).alias("readings"))
        updates.write(sums.select(F.col("w.start").alias("window_start"), "product", "host", "sales", "readings"), batch_id)

    (stream.withWatermark("ts", late_by).writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return updates


def hourly_totals(updates: BatchLog) -> DataFrame:
    """Every window's totals over all batches."""
    return updates.read(HOURLY_SCHEMA).groupBy("window_start", "product").agg(
        F.sum("sales").alias("total_sales"), F.sum("readings").alias("n_readings"), F.countDistinct("host").alias("n_hosts"))


def stream_sales_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the poller log as a stream, then total sales per product and UTC hour."""
    base = fresh_dir(spark, "stream_sales_hourly")
    lines = ingest_poll_logs(spark, stream_path(data_dir, "poll_log"), f"{base}/lines", f"{base}/lines_checkpoint")
    poll_readings(lines)[0].write.parquet(f"{base}/readings")
    return hourly_totals(hourly_sales(spark, f"{base}/readings", f"{base}/hourly", f"{base}/hourly_checkpoint"))


# The final hourly result stated in DuckDB SQL over the raw log lines.
STREAM_SALES_HOURLY_SQL = "WITH " + LOG_LINES_SQL + """
SELECT date_trunc('hour', ts) AS window_start, product, CAST(sum(CAST(val AS INTEGER)) AS BIGINT) AS total_sales,
       count(*) AS n_readings, count(DISTINCT host) AS n_hosts
FROM k WHERE kind = 'reading' GROUP BY 1, 2
"""
