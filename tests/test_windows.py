"""Training windows, scores attached to their hours, and floored forest scores on small series."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from seriesworks import session
from seriesworks.operators import windows
from seriesworks.plans import common, features
from seriesworks.plans import windows as jobs
from seriesworks.session import materialize
from seriesworks.sources.tables import read_table
from table_rows import data_root

T = dt.datetime(2021, 8, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_scores_belong_to_the_last_hour_of_their_window(spark):
    hours = spark.createDataFrame([("a", 0, T + i * HOUR) for i in range(4)], "asset string, segment_id int, ts timestamp_ntz")
    found = spark.createDataFrame([("a", 0, T + 2 * HOUR, 0.5), ("a", 0, T + 3 * HOUR, 0.7), ("b", 0, T, 1.0)],
                                  "asset string, segment_id int, end_ts timestamp_ntz, error double")
    aligned = windows.align_scores(hours, found).orderBy("ts").collect()
    assert [(r.ts, r.error) for r in aligned] == [(T, None), (T + HOUR, None), (T + 2 * HOUR, 0.5), (T + 3 * HOUR, 0.7)]


def test_training_windows_hold_consecutive_quiet_hours(spark):
    data_dir, lookback, ahead = os.path.join(data_root(), "sf0.001"), 8, 3
    got = {(r.asset, r.end_ts): r for r in jobs.window_set(spark, data_dir, "train", lookback, ahead).collect()}
    clean = materialize(common.cleaned(spark, data_dir))
    quiet = {(r.asset, r.segment_id, r.ts) for r in jobs.training_hours(clean, features.vocabulary(spark, data_dir), ahead).collect()}
    ends = {(a, ts) for a, s, ts in quiet if all((a, s, ts - i * HOUR) in quiet for i in range(lookback))}
    assert got.keys() == ends and ends
    scaled = {}
    for r in features.scaled_series(spark, data_dir, clean).orderBy("measure").collect():
        scaled.setdefault((r.asset, r.ts), []).append(r.scaled)
    for asset, ts in sorted(ends)[::50]:
        assert got[asset, ts].start_ts == ts - (lookback - 1) * HOUR
        assert got[asset, ts].window == [scaled[asset, ts - i * HOUR] for i in range(lookback)][::-1]


def test_evaluation_windows_take_the_label_of_their_last_hour_without_being_moved(spark, capsys):
    data_dir, lookback, ahead = os.path.join(data_root(), "sf0.001"), 8, 3
    found = jobs.window_set(spark, data_dir, "eval", lookback, ahead)
    found.explain()
    assert "Join" not in capsys.readouterr().out.split("Window [")[0]
    clean = materialize(common.cleaned(spark, data_dir))
    hours = jobs.forecast_hours(clean, features.vocabulary(spark, data_dir), ahead, drop_anomalous=False)
    labels = {(r.asset, r.segment_id, r.ts): r.forecast for r in hours.collect()}
    got = found.collect()
    assert got and all(r.forecast == labels[r.asset, r.segment_id, r.end_ts] for r in got)


def test_rolling_statistics_take_few_machines_a_task(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    parts = -(-read_table(spark, data_dir, "sensor_readings").count() // 100)
    assert features.rolling_median_diff(spark, data_dir).rdd.getNumPartitions() == parts


def test_statistical_windows_move_hours_by_machine_only(spark, data_dir, capsys):
    jobs.statistical_windows(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert not re.search(r"hashpartitioning\(asset#\d+, segment_id#\d+, (measure#\d+, )?\d+\)", plan.split("BroadcastExchange")[0])
