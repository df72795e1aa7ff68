"""Requests whose answers are stored, and rows put back into their parents."""

import pytest

from quarry.operators.documents import embed_array, split_array
from quarry.operators.relational import changed_rows
from quarry.sources.answers import fetch_stored


@pytest.mark.parametrize("quota", [0, 1, 3, None])
def test_no_request_is_sent_twice(spark, tmp_path, quota):
    sent = tmp_path / "sent"
    sent.mkdir()

    def service(params, timeout):
        # Made-up: odd keys answer at the third attempt, key 4 never does.
        k = len(list(sent.glob(f"{params['key']}-*")))
        (sent / f"{params['key']}-{k}").touch()
        if params["key"] == 4:
            raise TimeoutError("no answer")
        return (200, f"answer {params['key']}") if k == params["key"] % 2 * 2 else (503, None)

    requests = spark.createDataFrame([(k,) for k in (0, 1, 2, 3, 4, 4)], "key long")
    for most in (quota, quota, None):
        got = fetch_stored(requests, ["key"], service, str(tmp_path / "answers"), clients=2, pause=0.0, quota=most)
    want = [(0, 1, 200, True), (1, 1, 503, False), (1, 2, 503, False), (1, 3, 200, True), (2, 1, 200, True),
            (3, 1, 503, False), (3, 2, 503, False), (3, 3, 200, True), *[(4, k, 0, False) for k in (1, 2, 3)]]
    for _ in range(2):
        assert sorted((r["key"], r["attempt"], r["status"], r["usable"]) for r in got.collect()) == want
    assert len(list(sent.iterdir())) == len(want)


def test_split_arrays_come_back_whole(spark):
    rows = [("a", [{"x": 2, "m": {"k": 1}}, None, {"x": 1, "m": None}], 1), ("b", [], 2), ("c", None, 3), ("d", [None], 4)]
    docs = spark.createDataFrame(rows, "id string, items array<struct<x:int,m:map<string,int>>>, parent int")
    parents, children = split_array(docs, "id", "items")
    back = embed_array(parents, children.repartition(3), "id", "items")
    assert back.columns == docs.columns
    assert sorted(back.collect(), key=lambda r: r["id"]) == docs.collect()


def test_changes_mirror_each_other(spark):
    old = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None), (3, 1.0), (None, 2.0), (4, None)], "k int, v double")
    new = spark.createDataFrame([(1, 5.0), (2, 3.0), (None, 2.0), (5, 7.0), (4, None), (4, 6.0)], "k int, v double")
    want = {(2, "corrected", None, 3.0), (3, "removed", 1.0, None), (5, "added", None, 7.0), (4, "corrected", None, 6.0)}
    swap = {"added": "removed", "removed": "added", "corrected": "corrected"}
    assert set(map(tuple, changed_rows(old, new, ["k"], "v").collect())) == want
    assert set(map(tuple, changed_rows(new, old, ["k"], "v").collect())) == {(k, swap[c], b, a) for k, c, a, b in want}
    assert changed_rows(old, old, ["k"], "v").count() == 0
