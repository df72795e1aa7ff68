import os

import numpy as np
import pytest

from quarry.plans import candles
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (candles.candle_ingest, candles.CANDLE_INGEST_SQL),
    (candles.candle_change_pct, candles.CANDLE_CHANGE_PCT_SQL),
    (candles.candle_daily_bars, candles.CANDLE_DAILY_BARS_SQL),
    (candles.candle_return_volume_grid, candles.CANDLE_RETURN_VOLUME_GRID_SQL),
    (candles.candle_gap_report, candles.CANDLE_GAP_REPORT_SQL),
    (candles.candle_melt, candles.CANDLE_MELT_SQL),
    (candles.change_density, candles.CHANGE_DENSITY_SQL),
    (candles.naive_close_metrics, candles.NAIVE_CLOSE_METRICS_SQL),
    (candles.naive_close_residuals, candles.NAIVE_CLOSE_RESIDUALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_moving_averages_match_sql(spark, small_dir, odd_dir, which):
    """Compared within a tolerance: means of prices with 8 decimals often end in a five, which rounding would split."""
    d = small_dir if which == "small" else odd_dir
    got = candles.candle_moving_averages(spark, d).toPandas().sort_values(["symbol", "interval", "open_time"])
    want = duck(d).execute(candles.CANDLE_MOVING_AVERAGES_SQL).df().sort_values(["symbol", "interval", "open_time"])
    assert list(got) == list(want) and (got.iloc[:, :3].to_numpy() == want.iloc[:, :3].to_numpy()).all()
    assert np.allclose(got.iloc[:, 3:].to_numpy(float), want.iloc[:, 3:].to_numpy(float), rtol=1e-11, atol=0)


def _candle_count(d):
    return duck(d).execute(candles.CANDLE_INGEST_SQL.replace("SELECT * FROM cdl", "SELECT count(*) FROM cdl")).fetchone()[0]


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_price_model_properties(spark, mid_dir):
    rows = {r["split"]: r for r in candles.candle_price_model(spark, mid_dir).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"]["n"] + rows["test"]["n"] == _candle_count(mid_dir)
    assert rows["test"]["r2"] >= 0.9
    assert rows["train"]["best_reg"] in (0.0, 0.5, 1.0) and rows["train"]["best_mix"] in (0.0, 0.5, 1.0)


def test_tree_regression_properties(spark, mid_dir):
    rows = {r["split"]: r for r in candles.close_tree_regression(spark, mid_dir).collect()}
    assert rows["train"]["n"] + rows["test"]["n"] == _candle_count(mid_dir)
    assert rows["test"]["r2"] >= 0.5


def test_boosted_regression_properties(spark, mid_dir):
    from pyspark.sql import functions as F

    rows = {r["split"]: r for r in candles.close_boosted_regression(spark, mid_dir).collect()}
    assert rows["train"]["n"] + rows["test"]["n"] == _candle_count(mid_dir)
    assert rows["train"]["mae"] <= rows["test"]["mae"] * 1.5
    data = candles._model_frame(spark, mid_dir)
    mean_close = data.where("split = 'train'").agg(F.avg("close")).first()[0]
    base = data.where("split = 'test'").agg(F.avg(F.abs(F.col("close") - F.lit(mean_close)))).first()[0]
    assert rows["test"]["mae"] < base
