"""Training, saving, loading and scoring; wide frames and appended predictions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seriesworks.config import ModelParams
from seriesworks.operators import scale, scores
from seriesworks.plans import common, modeling
from seriesworks.sources.readings import combine_measures
from table_rows import data_root

T = dt.datetime(2021, 8, 1)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    table = modeling.train_anomaly_model(spark, data_dir, folder, ModelParams(lookback=24))
    return folder, rows(table.select("asset", "partition", "pointwise_recall"))


def test_training_writes_what_it_returns(spark, trained):
    folder, table = trained
    assert rows(spark.read.parquet(f"{folder}/evaluation").select("asset", "partition", "pointwise_recall")) == table


def test_saved_model_scales_and_scores_alike(spark, data_dir, trained, tmp_path):
    model = modeling.load_model(spark, trained[0])
    assert not model.params.empty and model.vocabulary and 0 < len(model.features)
    clean = common.cleaned(spark, data_dir)
    fitted = scale.fit_scalers(clean, modeling.fj.manifest(spark, data_dir))
    assert rows(scale.apply_scaler(clean, fitted)) == rows(scale.apply_scaler(clean, model.scalers))
    out = modeling.score_fleet(spark, data_dir, trained[0], str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/hourly")
    assert written.count() == out.count() > 0
    scored = {r["asset"] for r in written.select("asset").distinct().collect()}
    skipped = {r["asset"] for r in spark.read.parquet(f"{tmp_path}/skipped").collect()}
    registered = {r["asset"] for r in spark.read.parquet(f"{data_dir}/asset_registry.parquet").collect()}
    assert not scored & skipped and registered <= scored | skipped


def test_inference_data_takes_the_saved_vocabulary(spark, data_dir, trained):
    assert rows(modeling.prepare_inference_data(spark, data_dir, trained[0])) == rows(
        modeling.prepare_inference_data(spark, data_dir))


def test_measures_side_by_side(spark):
    raw = spark.createDataFrame(
        [("a", "f1", "Speed ", 2, T, 1.0), ("a", "f1", "Speed", 3, T, 9.0), ("a", "f1", "Flow", 2, T, None),
         ("a", "f1", "Flow", 3, T, 5.0), ("a", "f2", "Flow", 2, T, 7.0), ("a", "f2", "Flow", 3, None, 8.0)],
        "asset string, source_file string, measure string, sheet_row int, ts timestamp_ntz, value double")
    got = combine_measures(raw, ["Flow", "Speed"]).orderBy("source_file").collect()
    assert [tuple(r) for r in got] == [("a", "f1", T, None, 1.0), ("a", "f2", T, 7.0, None)]


def test_appended_predictions(spark):
    series = spark.createDataFrame([("a", T), ("b", T)], "asset string, ts timestamp_ntz")
    latest = spark.createDataFrame([("a", T, 0.7, 1)], "asset string, ts timestamp_ntz, score double, operating int")
    now = scores.append_predictions(series, latest).orderBy("asset").collect()
    assert [tuple(r) for r in now] == [("a", T, 0.7, 1), ("b", T, None, None)]
    ahead = scores.append_predictions(series, latest, lookahead=24).orderBy("asset")
    assert ahead.columns[2:] == ["predicted_anomaly_score_window", "predicted_anomaly_window", "forecast_window_end"]
    assert ahead.first()["forecast_window_end"] == T + dt.timedelta(hours=24)


def test_series_are_put_together_once_for_fitting_and_scoring(spark, tmp_path, monkeypatch):
    machines = {"Fan_1": "train", "Fan_2": "val", "Pump_1": "test"}
    spark.createDataFrame(list(machines.items()), "asset string, partition string").write.parquet(f"{tmp_path}/split_manifest.parquet")
    spark.createDataFrame([("Speed", True), ("Skin Temperature", True), ("Notes", False)], "measure string, is_feature boolean").write.parquet(
        f"{tmp_path}/measure_catalog.parquet")
    clean = spark.createDataFrame(
        [(asset, 0, measure, T + dt.timedelta(hours=i), float((i * 7 + k * k) % 11), int(30 <= i < 33))
         for k, asset in enumerate(machines) for j, measure in enumerate(["Speed", "Skin Temperature"]) if j <= k for i in range(60)],
        "asset string, segment_id int, measure string, ts timestamp_ntz, value double, anomaly int")
    made, put_together = [], modeling.fleet_series
    monkeypatch.setattr(modeling, "fleet_series", lambda *a: made.append(a) or put_together(*a))
    model, hours = modeling.fit_model(spark, str(tmp_path), ModelParams(lookback=6, n_components=2), clean)
    assert len(made) == 1
    # Fitted on the windows of Fan_1 that end in a normal hour, while every window of the fleet is scored.
    assert model.params["n"].iloc[0] == 60 - 5 - 3
    got = {(r.asset, r.ts): r.score for r in hours.collect()}
    again = {(r.asset, r.ts): r.score for r in modeling.machine_scores(clean, model).collect()}
    assert len(got) == 3 * 55 and got == pytest.approx(again)
