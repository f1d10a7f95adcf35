"""Exact vectors for single operators on small hand-built series, and brute-force checks of the window operators."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesworks.functions.distributed import exact_quantiles
from seriesworks.operators import clean as cl
from seriesworks.operators import evaluate as ev
from seriesworks.operators import features as fe
from seriesworks.operators import labels
from seriesworks.operators import scale as sc
from seriesworks.operators import split as sp
from seriesworks.operators import windows as wn

T0 = dt.datetime(2021, 7, 1)


def hours(n: int, start: dt.datetime = T0) -> list[dt.datetime]:
    return [start + dt.timedelta(hours=i) for i in range(n)]


def series(spark, values, asset="Blower_1", measure="Speed", segment=0, col="value"):
    rows = [(asset, segment, measure, t, None if v is None else float(v)) for t, v in zip(hours(len(values)), values)]
    return spark.createDataFrame(rows, f"asset string, segment_id int, measure string, ts timestamp_ntz, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def rounded(values, digits=1):
    return [None if v is None else round(v + 0.0, digits) + 0.0 for v in values]


def test_minmax_golden(spark):
    assert rounded(ordered(sc.scale_minmax(series(spark, [22, 23, 25, 26, 27])), "scaled")) == [0, .2, .6, .8, 1]
    assert ordered(sc.scale_minmax(series(spark, [50] * 5)), "scaled") == [0.0] * 5


def test_robust_golden(spark):
    assert rounded(ordered(sc.scale_robust(series(spark, [22, 23, 25, 26, 27])), "scaled")) == [-1, -.7, 0, .3, .7]
    assert rounded(ordered(sc.scale_robust(series(spark, [33, 34, 35, 36, 35])), "scaled")) == [-2, -1, 0, 1, 0]
    assert rounded(ordered(sc.scale_robust(series(spark, [50] * 5)), "scaled")) == [0.0] * 5


def test_standard_golden(spark):
    assert rounded(ordered(sc.scale_standard(series(spark, [22, 23, 25, 26, 27])), "scaled")) == [
        -1.4, -.9, .2, .8, 1.3]


def test_trailing_impute_and_forward_fill(spark):
    a = series(spark, [22, 23, None, 26, 27], measure="Speed")
    b = series(spark, [13, 15, 19, 20, None], measure="Skin Temperature")
    out = cl.impute(a.unionByName(b), window=3, centered=False, label=None)
    assert ordered(out.filter("measure = 'Speed'"), "value")[2] == 22.5
    assert ordered(out.filter("measure = 'Skin Temperature'"), "value")[4] == 18.0
    cond = series(spark, [5, 6, 3, 1, None], measure="Bearing Condition")
    assert ordered(cl.forward_fill(cond), "value")[-1] == 1.0


def test_round_half_even(spark):
    d = series(spark, [0.5, 1.5, 2.5, 3.5], measure="Bearing Condition").withColumn("anomaly", F.col("value") / 5)
    out = cl.round_half_even(d)
    assert ordered(out, "value") == [0.0, 2.0, 2.0, 4.0]
    assert ordered(out, "anomaly") == [0, 0, 0, 1]


def label_frame(spark, labels):
    rows = [("A", 0, t, v) for t, v in zip(hours(len(labels)), labels)]
    return spark.createDataFrame(rows, "asset string, segment_id int, ts timestamp_ntz, anomaly int")


@pytest.mark.parametrize("labels, expected", [
    ([0, 0, 0, 0, 1, 0, 0, 0, 0, 1], [0, 1, 1, 1, 0, 1, 1, 1]),
    ([0, 0, 0, 0, 1, 0, 0, 0, 1, 0], [0, 1, 1, 1, 1, 1, 1]),
])
def test_curve_shift_golden(spark, labels, expected):
    d = wn.drop_ambiguous_tail(label_frame(spark, labels), 3)
    assert ordered(wn.curve_shift(d, 3, drop_anomalous=True), "forecast") == expected


@pytest.mark.parametrize("labels, kept", [
    ([0, 0, 0, 0, 1, 0, 0, 0, 0, 0], 6),
    ([0, 0, 0, 0, 1, 0, 1, 0, 1, 0], 9),
    ([0, 0, 0, 0, 1, 0, 0, 1, 1, 1], 10),
])
def test_drop_ambiguous_tail_golden(spark, labels, kept):
    out = ordered(wn.drop_ambiguous_tail(label_frame(spark, labels), 4), "anomaly")
    assert out == labels[:kept]


def test_rolling_feature_goldens(spark):
    d = series(spark, range(1, 10), col="scaled")
    assert ordered(fe.rolling_median_diff(d, 3), "rolling_median_diff") == [None, None, 3, 2, 1, 0, 1, 2, 3]
    assert ordered(fe.rolling_iqr_diff(d, 3), "rolling_iqr_diff") == [None, None] + [3.0] * 7
    assert len(ordered(fe.statistical_features(d, 3), "ts")) == 7


def test_rolling_features_match_pandas_on_random_series(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=60).round(3).tolist()
    d = series(spark, values, col="scaled")
    s = pd.Series(values)
    w = 5
    med = (s.median() - s.rolling(w).median()).abs()

    def iqr(x):
        return np.percentile(x, 75, method="midpoint") - np.percentile(x, 25, method="midpoint")

    iq = (iqr(s) - s.rolling(w).apply(iqr, raw=True)).abs()
    got_med = ordered(fe.rolling_median_diff(d, w), "rolling_median_diff")
    got_iqr = ordered(fe.rolling_iqr_diff(d, w), "rolling_iqr_diff")
    for g, e in zip(got_med, med):
        assert (g is None and math.isnan(e)) or math.isclose(g, e, abs_tol=1e-9)
    for g, e in zip(got_iqr, iq):
        assert (g is None and math.isnan(e)) or math.isclose(g, e, abs_tol=1e-9)


def test_application_names(spark):
    names = ["Agitator1001_20210101-20210201", "Blower_9_20210101-20210201", "Fan - Cooling Tower Fan_3_x",
             "Fan-CoolingTowerFan_3_x"]
    from seriesworks.functions.text import application_of
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(application_of("n")).collect()]
    assert got == ["Agitator", "Blower", "Fan", "Fan"]


def truth_pred(spark, truth, pred):
    rows = [("A", t, int(a), int(b)) for t, a, b in zip(hours(len(truth)), truth, pred)]
    return spark.createDataFrame(rows, "asset string, ts timestamp_ntz, truth int, pred int")


def test_pointwise_and_overlap_goldens(spark):
    d = truth_pred(spark, "0100100011", "0001101001")
    p = ev.pointwise_metrics(d).collect()[0]
    assert (round(p["recall"], 3), round(p["f1"], 3), round(p["fpr"], 3)) == (0.5, 0.5, 0.333)
    o = ev.overlap_metrics(d).collect()[0]
    assert (round(o["recall"], 3), round(o["f1"], 3), round(o["fpr"], 3)) == (0.667, 0.667, 0.2)
    segs = ev.label_segments(d).filter("series = 'pred'").orderBy("start_idx").collect()
    assert [(r["start_idx"], r["end_idx"]) for r in segs] == [(3, 5), (6, 7), (9, 10)]


def test_sliding_windows_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for seg, n in ((0, 9), (1, 4), (2, 3)):
        vec = rng.normal(size=(n, 2)).round(3)
        ts = hours(n, T0 + dt.timedelta(days=seg))
        for i in range(n):
            rows.append(("A", seg, ts[i], ["m1", "m2"], vec[i].tolist()))
        for i in range(3 - 1, n):
            expected[(seg, ts[i])] = vec[i - 2:i + 1].tolist()
    d = spark.createDataFrame(rows, "asset string, segment_id int, ts timestamp_ntz, measures array<string>, "
                                    "vector array<double>")
    got = {(r["segment_id"], r["end_ts"]): r["window"] for r in wn.sliding_windows(d, 3).collect()}
    assert got.keys() == expected.keys()
    for k, w in expected.items():
        assert np.allclose(np.array(got[k]), np.array(w))


def test_split_by_asset_quotas_and_repeatability(spark):
    names = ([f"Blower_{i}" for i in range(200)] + [f"Agitator_{i}" for i in range(100)]
             + [f"Fan_{i}" for i in range(5)] + [f"Pump_{i}" for i in range(4)] + ["Crusher_1", "Pelletizer_1"])
    assets = spark.createDataFrame([(n,) for n in names], "asset string")
    out = sp.split_by_asset(assets, 0.2, seed=42)
    counts = {(r["application"], r["partition"]): r["count"] for r in out.groupBy("application", "partition").count().collect()}
    assert counts[("Blower", "test")] == 40 and counts[("Blower", "val")] == 40 and counts[("Blower", "train")] == 120
    assert counts[("Agitator", "test")] == 20 and counts[("Agitator", "val")] == 20
    assert counts.get(("Crusher", "train")) == 1 and counts.get(("Pelletizer", "train")) == 1
    again = {r["asset"]: r["partition"] for r in sp.split_by_asset(assets, 0.2, seed=42).collect()}
    assert again == {r["asset"]: r["partition"] for r in out.collect()}


def test_cut_off_does_not_move_with_the_local_time_zone(spark, monkeypatch):
    rows = [(dt.datetime(2021, 6, 30, 20), "before"), (dt.datetime(2021, 7, 1), "at"), (dt.datetime(2021, 7, 1, 1), "after")]
    readings = spark.createDataFrame([(str(t), name) for t, name in rows], "ts string, name string").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"), "name")
    for zone in ("Asia/Singapore", "America/New_York", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        kept = labels.cutoff_filter(readings, dt.datetime(2021, 7, 1)).select("name").collect()
        assert [r.name for r in kept] == ["after"], zone
    monkeypatch.undo()
    time.tzset()


def test_exact_quantiles_of_a_large_group_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=4000), "b": np.repeat(rng.normal(size=7), 500), "c": np.array([1.5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.95], accuracy=200).collect()}
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        assert np.allclose([got[g][f"q{i}"] for i in range(3)], np.quantile(values, [0.25, 0.5, 0.95]))
