"""Splits that grow, stored score profiles, counts taken while writing, and the saved threshold table."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesworks import session
from seriesworks.operators import labels, split
from seriesworks.plans import common, features, ingest, modeling, profiles
from seriesworks.sources.tables import read_table
from table_rows import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def assets(spark, names):
    return spark.createDataFrame([(n,) for n in names], "asset string")


def test_an_extended_split_keeps_what_was_saved(spark):
    old = {f"Fan_{i}": "test" if i < 2 else "val" if i < 3 else "train" for i in range(8)} | {"Pump_1": "train", "Pump_9": "val"}
    manifest = spark.createDataFrame(list(old.items()), "asset string, partition string")
    present = [f"Fan_{i}" for i in range(1, 21)] + ["Pump_1", "Pump_2", "Press_1"]
    rows = {r.asset: r for r in split.extend_split(assets(spark, present), manifest).collect()}
    assert rows.keys() == old.keys() | set(present)
    for name, r in rows.items():
        assert r.status == ("new" if name not in old else "kept" if name in present else "retired")
        assert r.status == "new" or r.partition == old[name]
    # 20 fans with readings: 4 for test, of the other 16 another 4 for validation. Types of one or two machines train.
    fans = Counter(r.partition for r in rows.values() if r.application == "Fan" and r.status != "retired")
    assert fans == {"test": 4, "val": 4, "train": 12}
    assert rows["Pump_2"].partition == rows["Press_1"].partition == "train"
    again = spark.createDataFrame([(r.asset, r.partition) for r in rows.values()], "asset string, partition string")
    second = {r.asset: r for r in split.extend_split(assets(spark, present), again).collect()}
    assert {a: r.partition for a, r in second.items()} == {a: r.partition for a, r in rows.items()}
    assert "new" not in {r.status for r in second.values()}


def test_splits_write_manifest_and_reports(spark, data_dir, tmp_path):
    made = features.split_by_asset(spark, data_dir, f"{tmp_path}/new")
    saved = spark.read.parquet(f"{tmp_path}/new/split_manifest.parquet")
    assert sorted(map(tuple, saved.collect())) == sorted((r.asset, r.partition) for r in made.collect())
    table = features.extend_split(spark, data_dir, f"{tmp_path}/more").collect()
    assert spark.read.parquet(f"{tmp_path}/more/changed").count() == sum(r.status != "kept" for r in table)
    features.follow_split(spark, data_dir, f"{tmp_path}/same")
    for report, status in (("without_readings", "retired"), ("not_listed", "new")):
        found = {r.asset for r in spark.read.parquet(f"{tmp_path}/same/{report}").collect()}
        assert found == {r.asset for r in table if r.status == status}


def test_profiles_keep_their_rank_error_when_merged(spark):
    rng = np.random.default_rng(5)
    start = dt.datetime(2021, 12, 20)
    rows = [(f"Fan_{i % 40}", start + dt.timedelta(hours=i // 40), float(v), 1, "run_1") for i, v in enumerate(rng.lognormal(0, 2, 40_000))]
    rows += [("Fan_1", start + dt.timedelta(days=400), None, 1, "run_1"), ("Fan_1", start + dt.timedelta(days=401), float("nan"), 1, "run_1")]
    scores = spark.createDataFrame(rows, "asset string, ts timestamp_ntz, score double, operating int, model_run string")
    got = profiles.profiles_of(profiles.daily_profiles(scores)).collect()
    assert Counter(r.grain for r in got) == {"day": 42, "month": 2, "all": 1}
    for r in got:
        inside = [v for _, ts, v, *_ in rows[:40_000] if r.grain == "all" or (ts.date() == r.start if r.grain == "day" else
                                                                               ts.date().replace(day=1) == r.start)]
        assert (r.n, r.max_score) == (len(inside), max(inside))
        for name, q in profiles.QUANTILES.items():
            value, n = r[name], len(inside)
            assert sum(v < value for v in inside) <= (q + 0.01) * n + 1 and sum(v <= value for v in inside) >= (q - 0.01) * n - 1


def test_only_days_with_new_scores_are_profiled_again(spark, tmp_path):
    day = dt.datetime(2022, 1, 1)
    first = [("Fan_1", day + dt.timedelta(hours=i), float(i), 1, "run_1") for i in range(72)]
    schema = "asset string, ts timestamp_ntz, score double, operating int, model_run string"
    spark.createDataFrame(first, schema).write.parquet(f"{tmp_path}/a/model_scores.parquet")
    # Hours of the first day change without a new run, which must not be seen; one of the second is scored again.
    second = [(a, ts, s + 100 * (ts < day + dt.timedelta(days=1)), o, r) for a, ts, s, o, r in first]
    second.append(("Fan_1", day + dt.timedelta(hours=30), 500.0, 1, "run_2"))
    spark.createDataFrame(second, schema).write.parquet(f"{tmp_path}/b/model_scores.parquet")
    profiles.score_profile_history(spark, f"{tmp_path}/a", out_dir=f"{tmp_path}/1").collect()
    got = profiles.score_profile_history(spark, f"{tmp_path}/b", f"{tmp_path}/1", f"{tmp_path}/2").filter("grain = 'day'")
    assert [(r.n, r.max_score) for r in got.orderBy("start").collect()] == [(24, 23.0), (24, 500.0), (24, 71.0)]


def test_readings_are_counted_while_they_are_written(spark, tmp_path):
    odd = os.path.join(data_root(), "odd")
    table = ingest.ingest_readings(spark, odd, str(tmp_path))
    raw = spark.read.parquet(f"{odd}/sensor_readings.parquet")
    counts = spark.read.parquet(f"{tmp_path}/counts").first()
    bad = raw.filter("ts IS NULL").count()
    assert (counts.n_rows, counts.n_quarantined) == (raw.count(), bad)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == bad > 0
    assert table.exceptAll(ingest.ingest_readings(spark, odd)).isEmpty() and table.count() == ingest.ingest_readings(spark, odd).count()


def test_threshold_table_follows_from_the_written_errors(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    table = modeling.model_threshold_table(spark, data_dir, str(tmp_path)).orderBy("threshold").collect()
    windows = spark.read.parquet(f"{tmp_path}/window_errors").filter("partition = 'train'").toPandas()
    assert len(windows)
    candidates = sorted({float(np.round(s, 1)) for s in windows["score"]})[1:-1]
    want = []
    for t in candidates:
        hit, true = windows["score"] >= t, windows["truth"] == 1
        recall, fpr = (hit & true).sum() / max(true.sum(), 1), (hit & ~true).sum() / (~true).sum()
        if recall >= 0.4:
            want.append((t, recall, fpr))
    assert np.allclose([(r.threshold, r.recall, r.fpr) for r in table], want) if want else not table
    allowed = [(-recall, t) for t, recall, fpr in want if fpr <= 0.2]
    chosen = [r.threshold for r in table if r.chosen]
    assert chosen == ([min(allowed)[1]] if allowed else [])
    saved = modeling.load_model(spark, str(tmp_path))
    assert saved.threshold == (chosen[0] if chosen else 0.5) and saved.train_max_error == windows["score"].max()
    assert windows["truth"].notna().all() and windows.groupby(["asset", "ts"]).size().max() == 1
    assert spark.read.parquet(f"{tmp_path}/thresholds").filter(F.col("recall") < 0.4).isEmpty()


def test_large_tables_are_cleaned_in_more_partitions(spark, data_dir, monkeypatch):
    usual = common.cleaned(spark, data_dir)
    assert usual.rdd.getNumPartitions() == 8
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    expected = -(-read_table(spark, data_dir, "sensor_readings").count() // 100)
    for cleaned in (common.cleaned(spark, data_dir), common.cleaned_unlabelled(spark, data_dir)):
        assert cleaned.rdd.getNumPartitions() == expected > 8
    # Sums add up in another order, so the last digits differ.
    cut, usual = (d.withColumn("value", F.round("value", 6)).collect() for d in (common.cleaned(spark, data_dir), usual))
    assert Counter(cut) == Counter(usual)


def test_tasks_over_whole_machines_get_fewer_readings(spark, tmp_path):
    rows = spark.range(450_001).select(F.concat(F.lit("Fan_"), F.col("id") % 9).alias("asset"))
    rows.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert common.machine_partitions(spark, str(tmp_path)) == 10
    assert common.reading_partitions(spark, str(tmp_path)) == 8


def test_raw_readings_get_more_rows_to_a_task_before_they_are_sorted(spark, monkeypatch):
    rows = spark.range(450_001)
    monkeypatch.setattr(session, "UNSORTED_PARTITIONS", 12)
    assert session.partitions_for(rows, 10_000) == 46
    assert session.partitions_for(rows, 10_000, 100_000) == 12
    assert session.partitions_for(rows, 10_000, 30_000) == 16


def test_labelling_leaves_the_readings_of_a_machine_where_they_are(spark):
    day = dt.datetime(2022, 1, 1)
    readings = spark.createDataFrame([("Fan_1", "Speed", day + dt.timedelta(minutes=20 * i), float(i)) for i in range(12)],
                                     "asset string, measure string, ts timestamp_ntz, value double")
    intervals = spark.createDataFrame([("Fan_1", "IGNORE", day, day + dt.timedelta(minutes=30)),
                                       ("Fan_1", "ANOMALY", day + dt.timedelta(hours=2), day + dt.timedelta(hours=3))],
                                      "asset string, kind string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were too large to be broadcast unasked
    try:
        found = labels.mark_border_hours(labels.label_readings(readings, intervals, day - dt.timedelta(days=1)), intervals)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = [(int(r.value), r.anomaly, r.at_border) for r in found.orderBy("ts").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert got == [(i, int(6 <= i <= 9), i >= 6) for i in range(2, 12)]
