"""Explained alerts, monthly retraining, and relabelling with a new sheet."""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.plans import common, ingest, modeling
from seriesworks.session import materialize
from table_rows import data_root

SETTINGS = replace(DEFAULTS.model, lookback=24)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_alerts_split_the_error_among_measures(spark, data_dir, tmp_path):
    modeling.model_threshold_table(spark, data_dir, str(tmp_path), SETTINGS)
    saved = modeling.load_model(spark, str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/window_errors")
    clean = materialize(common.cleaned(spark, data_dir))
    running = modeling.fj.fe.operating_flag(clean).filter("operating = 1").select("asset", "ts", "segment_id")
    everyone = modeling.machine_scores(clean, saved).join(running, ["asset", "ts"]).filter(F.col("score") >= saved.threshold)
    hours = sorted((r.asset, r.segment_id, r.ts) for r in everyone.collect())
    want, last = defaultdict(int), None
    for asset, segment, ts in hours:
        if last is None or last[:2] != (asset, segment) or (ts - last[2]).total_seconds() != 3600:
            start = ts
        want[asset, start] += 1
        last = asset, segment, ts
    alerts = defaultdict(list)
    for r in modeling.explain_alerts(spark, data_dir, str(tmp_path)).collect():
        alerts[r.asset, r.start_ts].append(r)
    assert want and {key: rows[0].n_hours for key, rows in alerts.items()} == want
    values = {(r.asset, r.measure, r.ts): r.value for r in clean.collect()}
    for (asset, start), rows in alerts.items():
        assert np.isclose(sum(r.share for r in rows), 1) and all((r.end_ts - start).total_seconds() == 3600 * (r.n_hours - 1) for r in rows)
        assert [r.measure for r in sorted(rows, key=lambda r: r["rank"])] == [r.measure for r in sorted(rows, key=lambda r: (-r.share, r.measure))]
        for r in rows:
            own = [v for (a, m, ts), v in values.items() if (a, m) == (asset, r.measure) and start <= ts <= r.end_ts] if r["rank"] == 1 else None
            assert own is None or np.isclose(r.actual, np.mean(own))
    assert errors.count() > 0


def test_each_month_is_scored_by_what_came_before(spark, data_dir, tmp_path):
    rows = modeling.backtest_retraining(spark, data_dir, str(tmp_path), SETTINGS).orderBy("month").collect()
    clean = common.cleaned(spark, data_dir).groupBy("asset", "segment_id", "ts").agg(F.max("anomaly").alias("anomaly")).toPandas()
    clean = clean.sort_values("ts")
    place = clean.groupby(["asset", "segment_id"]).cumcount()
    ends = clean[place >= SETTINGS.lookback - 1]
    assert rows
    for r in rows:
        month = np.datetime64(r.month)
        inside = ends["ts"].dt.to_period("M").dt.to_timestamp() == month
        # Windows with a measure that no machine had before cannot be scaled, and are neither fitted on nor scored.
        assert 0 < r.n_fit <= ((ends["ts"] < month) & (ends["anomaly"] == 0)).sum() and 0 < r.n_windows <= inside.sum()
        assert abs(r.recall * r.n_positive - round(r.recall * r.n_positive)) < 1e-9
        assert modeling.load_model(spark, f"{tmp_path}/{r.month:%Y-%m}").threshold == r.threshold
    assert spark.read.parquet(f"{tmp_path}/months").count() == len(rows)


def test_the_same_sheet_changes_labels_once(spark, tmp_path):
    odd = os.path.join(data_root(), "odd")
    changes = ingest.relabel_with_new_sheet(spark, odd, out_dir=f"{tmp_path}/labels")
    assert changes.count() > 0
    assert ingest.relabel_with_new_sheet(spark, odd, f"{tmp_path}/labels").isEmpty()


def test_alerts_of_a_new_model_come_from_the_series_it_was_fitted_on(spark, data_dir, monkeypatch):
    made, put_together = [], modeling.fleet_series
    monkeypatch.setattr(modeling, "fleet_series", lambda *a: made.append(put_together(*a)) or made[-1])
    alerts = modeling.explain_alerts(spark, data_dir, settings=SETTINGS)
    assert len(made) == 1 and alerts.filter("share IS NOT NULL").count() > 0
