import os
import tempfile

from quarry.sources.delimited import read_headerless, read_padded_csv, write_padded_csv
from quarry.sources.logs import parse_poll_log, read_log_files

# A made-up poller log for the test: two hosts, a padded day, an empty and a failed count.
LOG_A = "Mon May  1 09:30:01 UTC 2023\narc100 : 12\narc200 : \nnova50 :  7 \n\nTue May  2 00:00:02 UTC 2023\narc300 : oops\n"
LOG_B = "orphan : 1\nMon May  1 23:59:59 UTC 2023\nnova70 : 3\n"


def test_raw_log_files_parse_into_readings(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    for host, name, text in (("h1", "sales-2023-05-01.log", LOG_A), ("h2", "sales-2023-05-01.log", LOG_B)):
        os.makedirs(os.path.join(root, host))
        with open(os.path.join(root, host, name), "w") as f:
            f.write(text)
    lines = read_log_files(spark, root)
    assert lines.count() == 7 + 3
    readings, bad = parse_poll_log(lines)
    got = sorted((r["host"], r["line_no"], r["product"], r["sales"], str(r["ts"])) for r in readings.collect())
    assert [(h, n, p, s) for h, n, p, s, _ in got] == [("h1", 2, "arc100", 12), ("h1", 4, "nova50", 7), ("h2", 3, "nova70", 3)]
    reasons = sorted((r["file"], r["line_no"], r["reason"]) for r in bad.collect())
    assert reasons == [
        ("h1/sales-2023-05-01.log", 3, "empty count"), ("h1/sales-2023-05-01.log", 5, "blank line"),
        ("h1/sales-2023-05-01.log", 7, "not a count"), ("h2/sales-2023-05-01.log", 1, "before the first date line"),
    ]


def test_headerless_and_padded_csv(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("1,x,2.5\n2,y,NA\n")
    df = read_headerless(spark, root, ["id", "name", "v"])
    assert df.columns == ["id", "name", "v"] and df.count() == 2
    src = spark.createDataFrame([(1, " a\t", 1.0 / 3), (2, None, None)], "id bigint, s string, x double")
    out = os.path.join(root, "padded")
    write_padded_csv(src, out)
    with open([os.path.join(out, p) for p in os.listdir(out) if p.endswith(".csv")][0]) as f:
        assert f.readline().startswith("id,\ts,\tx")
    back = read_padded_csv(spark, out, "x double, id bigint, s string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [(1.0 / 3, 1, "a"), (None, 2, None)]
