import pytest

from quarry.operators.fill import carry_forward
from quarry.plans import polls
from tests.oracle import assert_same, duck

CASES = [
    (polls.block_log_scan, polls.BLOCK_LOG_SCAN_SQL),
    (polls.poll_failure_report, polls.POLL_FAILURE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_carry_forward_crosses_buckets(spark):
    rows = [("f", i, (f"v{i}" if i in (3, 11) else None)) for i in range(1, 25)] + [("g", 5, None), ("g", 7, "x")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    out = {(r["k"], r["pos"]): r["filled"] for r in carry_forward(df, ["k"], "pos", "v", "filled", bucket_size=4).collect()}
    assert out[("f", 2)] is None and out[("f", 3)] == "v3" and out[("f", 10)] == "v3"
    assert out[("f", 11)] == "v11" and out[("f", 24)] == "v11"
    assert out[("g", 5)] is None and out[("g", 7)] == "x"
