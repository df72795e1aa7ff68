import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import candles, polls
from quarry.streaming import candles as scandles
from quarry.streaming import polls as spolls
from quarry.streaming.batchlog import BatchLog
from tests.conftest import data_root
from tests.oracle import assert_same, duck

HOURLY_SQL = spolls.STREAM_SALES_HOURLY_SQL


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_jobs_equal_batch(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    con = duck(d)
    assert_same(spolls.stream_poll_append(spark, d), con, polls.BLOCK_LOG_SCAN_SQL)
    assert_same(scandles.candle_stream_latest(spark, d), con, candles.CANDLE_INGEST_SQL)
    assert_same(spolls.stream_sales_hourly(spark, d), con, HOURLY_SQL)


def _land(df, folder, key, parts):
    """Write ``df`` as ``parts`` landing files, one group of keys per file."""
    os.makedirs(folder, exist_ok=True)
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    groups = [keys[i::parts] for i in range(parts)]
    paths = []
    for i, g in enumerate(groups):
        p = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col(key).isin(g)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("table", ["readings", "states"])
def test_poll_ingest_survives_restart_and_replay(spark, monkeypatch, table):
    src = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(f"{src}/poll_log.parquet")
    work = tempfile.mkdtemp(prefix="poll-stream-")
    staged = _land(lines, os.path.join(work, "staged"), "file", 4)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")

    def arrive(path, name):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{name}-{f}"))

    arrive(staged[2], "a")
    arrive(staged[0], "b")
    spolls.ingest_poll_logs(spark, landing, out, chk)

    # Fail once right after a batch is written, before Spark records it as done.
    real_write = BatchLog.write
    state = {"failed": False}

    def flaky(self, df, batch_id):
        if self.root == f"{out}/{table}" and not state["failed"]:  # data written, but no commit marker
            state["failed"] = True
            df.write.parquet(f"{self.root}/data/batch={batch_id}/attempt=crashed")
            raise RuntimeError("simulated crash")
        real_write(self, df, batch_id)

    monkeypatch.setattr(BatchLog, "write", flaky)
    arrive(staged[3], "c")
    with pytest.raises(Exception):
        spolls.ingest_poll_logs(spark, landing, out, chk)
    monkeypatch.setattr(BatchLog, "write", real_write)
    arrive(staged[1], "d")
    log = spolls.ingest_poll_logs(spark, landing, out, chk)
    assert_same(spolls.poll_readings(log)[0], duck(src), polls.BLOCK_LOG_SCAN_SQL)


def test_candle_upsert_any_order_with_restart(spark):
    src = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(f"{src}/candles.parquet").withColumn("_h", F.abs(F.xxhash64("fetched_at", "kline")) % 5)
    work = tempfile.mkdtemp(prefix="candle-stream-")
    staged = _land(raw, os.path.join(work, "staged"), "_h", 5)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    for i, path in enumerate(reversed(staged)):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{i}-{f}"))
        if i in (1, 4):
            deltas = scandles.upsert_candles(spark, landing, out, chk)
    assert_same(scandles.current_candles(deltas), duck(src), candles.CANDLE_INGEST_SQL)


def test_batch_log_skips_committed_batches_and_reads_empty_ones(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="batchlog-"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    log.write(df, 0)
    log.write(df, 0)
    log.write(df.limit(0), 1)
    out = log.read("k int, v string")
    assert sorted((r["k"], r["batch"]) for r in out.collect()) == [(1, 0), (2, 0)]
    assert BatchLog(spark, tempfile.mkdtemp(prefix="batchlog-")).read("k int").count() == 0


def test_continuous_ingestion_picks_up_new_files(spark, small_dir):
    work = tempfile.mkdtemp(prefix="poll-live-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    lines = spark.read.parquet(f"{small_dir}/poll_log.parquet")
    lines.coalesce(1).write.parquet(os.path.join(work, "staged"))
    q = spolls.start_poll_ingestion(spark, landing, os.path.join(work, "out"), os.path.join(work, "chk"), every="1 second")
    try:
        q.processAllAvailable()
        staged = os.path.join(work, "staged")
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f), os.path.join(landing, f))
        q.processAllAvailable()
    finally:
        q.stop()
    got = spolls.poll_readings(spolls.PollLog(spark, os.path.join(work, "out")))[0]
    assert_same(got, duck(small_dir), polls.BLOCK_LOG_SCAN_SQL)


def test_stream_jobs_read_tables_in_several_files(spark, small_dir):
    """The tables as folders, with log files and blocks cut across their parts."""
    work = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("poll_log", "candles"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{work}/{name}.parquet")
    con = duck(small_dir)
    assert_same(spolls.stream_poll_append(spark, work), con, polls.BLOCK_LOG_SCAN_SQL)
    assert_same(scandles.candle_stream_latest(spark, work), con, candles.CANDLE_INGEST_SQL)
    assert_same(spolls.stream_sales_hourly(spark, work), con, HOURLY_SQL)


def test_readings_a_day_late_count_after_a_restart(spark):
    work = tempfile.mkdtemp(prefix="late-")
    row = "SELECT 'h' AS host, 'h/f' AS file, {n} AS line_no, timestamp'{ts}' AS ts, 'arc100' AS product, {n} AS sales"
    for n, ts in ((1, "2023-05-02 10:00:00"), (2, "2023-05-03 10:00:00"), (3, "2023-05-02 10:30:00")):
        spark.sql(row.format(n=n, ts=ts)).write.mode("append").parquet(f"{work}/readings")
        updates = spolls.hourly_sales(spark, f"{work}/readings", f"{work}/hourly", f"{work}/checkpoint")
    got = {str(r["window_start"]): (r["total_sales"], r["n_readings"]) for r in spolls.hourly_totals(updates).collect()}
    assert sorted(got.values()) == [(2, 1), (4, 2)]


def test_blocks_cut_between_batches_are_appended_when_complete(spark):
    """Made-up lines of one log file that arrive in pieces, the middle one last, and one that never comes."""
    lines = ["arc100 : 9", "Mon May  1 09:30:01 UTC 2023", "arc100 : 1", "arc200 : 2", "Mon May  1 09:31:01 UTC 2023",
             "arc100 : 3", "arc200 : 4", "missing", "arc300 : 5"]
    work = tempfile.mkdtemp(prefix="cut-blocks-")
    appended = []
    for piece in ([0, 1, 2], [5, 6, 8], [3, 4]):
        rows = [("host/may01", i + 1, lines[i]) for i in piece]
        spark.createDataFrame(rows, spolls.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        log = spolls.ingest_poll_logs(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
        appended.append(sorted(r["sales"] for r in log.readings.read(spolls.READING_SCHEMA).collect()))
    assert appended == [[1], [1], [1, 2, 3, 4]]
    readings, rejected = spolls.poll_readings(log)
    got = sorted((r["sales"], r["ts"].minute) for r in readings.collect())
    assert got == [(1, 30), (2, 30), (3, 31), (4, 31), (5, 31)]
    assert [(r["line_no"], r["reason"]) for r in rejected.collect()] == [(1, "before the first date line")]


def _in_four_files(spark, small_dir, name):
    work = tempfile.mkdtemp(prefix="many-files-")
    spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{work}/landing")
    return work


@pytest.mark.parametrize("limit,batches", [({}, 1), ({"bytes_per_batch": 1}, 4)])
def test_poll_batches_follow_bytes_not_files(spark, small_dir, limit, batches):
    work = _in_four_files(spark, small_dir, "poll_log")
    log = spolls.ingest_poll_logs(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", **limit)
    assert len(os.listdir(f"{work}/out/states/commits")) == batches
    assert_same(spolls.poll_readings(log)[0], duck(small_dir), polls.BLOCK_LOG_SCAN_SQL)


def test_waiting_lines_are_stored_once(spark):
    """Made-up lines of one log file whose first line comes last."""
    work = tempfile.mkdtemp(prefix="waiting-")
    lines = {1: "Mon May  1 09:30:01 UTC 2023"} | {n: f"arc100 : {n}" for n in range(2, 5)}
    for n in (4, 3, 2, 1):
        spark.createDataFrame([("host/may01", n, lines[n])], spolls.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        log = spolls.ingest_poll_logs(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
    stored = spark.read.option("recursiveFileLookup", True).schema(spolls.LINE_SCHEMA).parquet(f"{work}/out/beyond_gap/data")
    assert sorted(r["line_no"] for r in stored.collect()) == [2, 3, 4]
    assert sorted(r["sales"] for r in log.readings.read(spolls.READING_SCHEMA).collect()) == [2, 3, 4]


def test_hourly_sales_take_many_small_files_in_one_batch(spark):
    work = tempfile.mkdtemp(prefix="hourly-files-")
    spark.range(101).selectExpr("'h' AS host", "'h/f' AS file", "CAST(id AS INT) AS line_no", "timestamp'2023-05-02 10:00:00' AS ts",
                                "'arc100' AS product", "1 AS sales").repartition(101, "line_no").write.option("maxRecordsPerFile", 1).parquet(f"{work}/readings")
    updates = spolls.hourly_sales(spark, f"{work}/readings", f"{work}/hourly", f"{work}/checkpoint")
    assert os.listdir(f"{work}/hourly/commits") == ["0"]
    assert [(r["total_sales"], r["n_readings"]) for r in spolls.hourly_totals(updates).collect()] == [(101, 101)]


@pytest.mark.parametrize("limit,batches", [({}, 1), ({"bytes_per_batch": 1}, 4)])
def test_candle_batches_follow_bytes_not_files(spark, small_dir, limit, batches):
    work = _in_four_files(spark, small_dir, "candles")
    deltas = scandles.upsert_candles(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", **limit)
    assert len(os.listdir(f"{work}/out/deltas/commits")) == batches
    assert_same(scandles.current_candles(deltas), duck(small_dir), candles.CANDLE_INGEST_SQL)
