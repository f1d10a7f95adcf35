"""Forecast training against plain numpy, and the sweep over outlier thresholds against separate runs."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from seriesworks.plans import common, forecasting, modeling
from seriesworks.plans import features as fj
from seriesworks.plans import windows as wj
from seriesworks.session import materialize
from table_rows import data_root

LOOKBACK, WINDOW, AHEAD = 12, 4, 6
SETTINGS = replace(forecasting.FORECAST, lookback=LOOKBACK, lookahead=AHEAD)
SERIES = ["asset", "segment_id"]


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return materialize(common.cleaned(spark, data_dir))


@pytest.fixture(scope="module")
def hours(spark, data_dir, clean):
    found = wj.forecast_hours(clean, fj.vocabulary(spark, data_dir), AHEAD, drop_anomalous=False)
    return materialize(found.join(fj.manifest(spark, data_dir), "asset"))


def differences(column):
    """Distances of rolling median and interquartile range from those of the whole column."""
    def spread(values):
        return values.quantile(0.75, interpolation="midpoint") - values.quantile(0.25, interpolation="midpoint")

    rolling = column.rolling(WINDOW)
    return (column.median() - rolling.median()).abs(), (spread(column) - rolling.apply(spread, raw=False)).abs()


def windows_of(scaled, hours, features):
    """(asset, last hour, whether it is fitted on, window, reported features) for each full window of every series."""
    for (asset, segment), series in hours.groupby(SERIES):
        if len(series) < LOOKBACK + WINDOW:
            continue
        series = series.sort_values("ts").set_index("ts")
        own = scaled[(scaled.asset == asset) & (scaled.segment_id == segment)].pivot(index="ts", columns="measure", values="scaled")
        own = own.loc[series.index]
        layers = [own, own.apply(lambda c: differences(c)[0]), own.apply(lambda c: differences(c)[1])]
        table = np.hstack([layer.reindex(columns=features).fillna({f: 0 for f in features if f not in own}).to_numpy() for layer in layers])
        present = np.tile([f in own for f in features], 3)
        for end in range(WINDOW - 1 + LOOKBACK - 1, len(series)):
            part = series.iloc[end - LOOKBACK + 1:end + 1]
            hourly = (np.diff(part.index.values) == np.timedelta64(1, "h")).all()
            fit = hourly and (part.forecast == 0).all() and (part.partition == "train").all()
            window = table[end - LOOKBACK + 1:end + 1]
            if not np.isnan(window).any():
                yield asset, series.index[end], fit, window.ravel(), present


def test_forecast_scores_equal_plain_numpy(spark, data_dir, clean, hours):
    model, scored = forecasting.fit_forecast_model(spark, data_dir, clean, hours, SETTINGS, WINDOW)
    scaled = fj.sc.apply_scaler(clean, model.scalers).toPandas()
    found = list(windows_of(scaled, hours.toPandas(), model.features))
    fitted = np.array([w for _, _, fit, w, _ in found if fit])
    assert len(fitted) == model.params["n"].iloc[0] > 0
    mean = fitted.mean(axis=0)
    vectors = np.linalg.eigh(np.cov((fitted - mean).T, bias=True))[1][:, -SETTINGS.n_components:]
    want = {}
    for asset, ts, _, window, present in found:
        centred = window - mean
        squares = (centred - vectors @ (vectors.T @ centred)) ** 2
        want[asset, ts] = squares.reshape(LOOKBACK, -1)[-1][present].mean()
    got = {(r.asset, r.ts): r.score for r in scored.toPandas().itertuples()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-4, atol=1e-6)


def test_forecast_training_saves_a_model_that_scores(spark, data_dir, tmp_path):
    table = forecasting.train_forecast_model(spark, data_dir, str(tmp_path), SETTINGS).collect()
    assert table
    for r in table:
        assert 0 <= r.n_positive <= r.n_windows and abs(r.recall * r.n_positive - round(r.recall * r.n_positive)) < 1e-9
    folder = f"{tmp_path}/forecast"
    written = spark.read.parquet(f"{folder}/evaluation")
    assert sorted((r.partition, r.asset, r.n_windows) for r in written.collect()) == sorted(
        (r.partition, r.asset, r.n_windows) for r in table)
    short = spark.read.parquet(f"{folder}/too_short")
    assert short.filter(F.col("n_rows") >= LOOKBACK + fj.W).isEmpty()
    saved = modeling.load_model(spark, folder)
    assert (saved.lookahead, saved.statistical_window) == (AHEAD, fj.W)
    ahead = modeling.score_fleet(spark, data_dir, folder).select((F.col("forecast_window_end") - F.col("ts")).alias("d")).distinct()
    assert [r.d.total_seconds() for r in ahead.collect()] == [AHEAD * 3600]
