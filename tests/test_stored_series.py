"""Stored segments and their refresh, machines that cannot be scored, and windows with rolling statistics."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from seriesworks.operators import windows
from seriesworks.plans import evaluation, features, modeling, scoring
from table_rows import data_root

T = dt.datetime(2021, 8, 1)
HOUR = dt.timedelta(hours=1)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_status_of_each_machine(spark):
    assets = spark.createDataFrame([(a,) for a in ["empty", "short", "nulls", "broken", "good"]], "asset string")
    clean = spark.createDataFrame([(a, 0, T + i * HOUR) for a, n in [("short", 1), ("nulls", 3), ("broken", 3), ("good", 3)]
                                   for i in range(n)], "asset string, segment_id int, ts timestamp_ntz")
    scores = spark.createDataFrame([("good", T + HOUR, 0.1, None), ("good", T + 2 * HOUR, 0.2, None),
                                    ("broken", None, None, "ValueError: made up for the test")],
                                   "asset string, ts timestamp_ntz, score double, failure string")
    got = {r["asset"]: tuple(r)[1:5] for r in modeling.fleet_status(assets, clean, scores, 2).collect()}
    assert got == {"empty": ("empty", 0, 0, 0), "short": ("too_short", 1, 0, 0), "nulls": ("unscaled", 3, 2, 0),
                   "broken": ("failed", 3, 2, 0), "good": ("scored", 3, 2, 2)}


def test_statistics_stand_behind_the_values(spark):
    df = spark.createDataFrame([("a", 0, "x", T, 1.0, 2.0, None), ("a", 0, "b", T, 4.0, 5.0, 6.0)],
                               "asset string, segment_id int, measure string, ts timestamp_ntz, scaled double, "
                               "rolling_median_diff double, rolling_iqr_diff double")
    row = windows.statistical_vectors(df).first()
    assert row["measures"] == ["b", "x", "b_rolling_median_diff", "x_rolling_median_diff", "b_rolling_iqr_diff",
                               "x_rolling_iqr_diff"]
    assert row["vector"] == [4.0, 1.0, 5.0, 2.0, 6.0, None]


def test_features_of_series_stored_by_machine_move_no_rows(spark, data_dir, tmp_path, capsys):
    spark.sql("DROP TABLE IF EXISTS series_by_machine")
    found = features.stored_statistical_features(spark, data_dir, "series_by_machine", f"{tmp_path}/series")
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    columns = ["asset", "segment_id", "measure", "ts"]
    wanted = features.statistical_features(spark, data_dir)
    assert found.count() == wanted.count() > 0
    both = found.join(wanted.withColumnsRenamed({c: f"{c}_wanted" for c in wanted.columns if c not in columns}), columns)
    same = " AND ".join(f"abs({c} - {c}_wanted) < 1e-9" for c in ("scaled", "rolling_median_diff", "rolling_iqr_diff"))
    assert both.filter(same).count() == wanted.filter("rolling_median_diff IS NOT NULL AND rolling_iqr_diff IS NOT NULL").count()


@pytest.mark.parametrize("job, name", [(scoring.daily_report, "daily_report"), (scoring.inference_report, "inference_report"),
                                       (evaluation.evaluate_scores, "evaluation")])
def test_reports_are_written_as_returned(spark, data_dir, tmp_path, job, name):
    returned = job(spark, data_dir, str(tmp_path))
    assert rows(returned) == rows(spark.read.parquet(f"{tmp_path}/{name}")) == rows(job(spark, data_dir))
