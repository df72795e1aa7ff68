import math

import pytest

from quarry.plans import flights
from tests.oracle import assert_same, duck

CASES = [
    (flights.flight_lines_parse, flights.FLIGHT_LINES_PARSE_SQL),
    (flights.origin_flight_counts, flights.ORIGIN_FLIGHT_COUNTS_SQL),
    (flights.carrier_delay_summary, flights.CARRIER_DELAY_SUMMARY_SQL),
    (flights.top_routes, flights.TOP_ROUTES_SQL),
    (flights.delay_histogram_edges, flights.DELAY_HISTOGRAM_EDGES_SQL),
    (flights.flight_vector_index, flights.FLIGHT_VECTOR_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_sample_is_reproducible_and_sized(spark, odd_dir):
    a = flights.flight_sample(spark, odd_dir)
    b = flights.flight_sample(spark, odd_dir).repartition(5)
    def keys(df):
        return sorted((r["src_file"], r["line_no"]) for r in df.select("src_file", "line_no").collect())

    ka = keys(a)
    assert ka == keys(b) and len(set(ka)) == len(ka)
    n = flights.flights(spark, odd_dir).count()
    assert abs(len(ka) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_cancel_pipeline(spark, odd_dir):
    rows = {r["split"]: r for r in flights.flight_cancel_pipeline(spark, odd_dir).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"]["accuracy"] >= rows["train"]["baseline_accuracy"] - 1e-9
    assert rows["test"]["accuracy"] >= rows["test"]["baseline_accuracy"] - 0.02
