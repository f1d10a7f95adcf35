"""Window jobs: forecast labels, series length checks and look-back windows for the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.operators import clean as cl
from seriesworks.operators import windows as wn
from seriesworks.plans import common
from seriesworks.plans import features as fj
from seriesworks.session import materialize

M = DEFAULTS.model
FORECAST_L = 24  # lookahead of the forecasting-label jobs


def drop_ambiguous_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    eng = fj.engineer_features(spark, data_dir).select("asset", "segment_id", "ts", "anomaly")
    return wn.drop_ambiguous_tail(eng, FORECAST_L)


def curve_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.curve_shift(drop_ambiguous_tail(spark, data_dir), FORECAST_L).select(
        "asset", "segment_id", "ts", "forecast")


def min_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = common.cleaned(spark, data_dir).select("asset", "segment_id", "ts").distinct()
    return wn.min_length_filter(hours, M.lookback, 0)


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = wn.hour_vectors(fj.scaled_series(spark, data_dir))
    return wn.sliding_windows(vectors, M.lookback)


def statistical_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Look-back windows with the rolling statistics beside the scaled values.

    The statistics take the first hours of a series, so a series needs that many more. With ``out_dir`` the series that
    are too short are listed there in ``too_short``.
    """
    clean = materialize(common.cleaned(spark, data_dir))
    lengths = wn.min_length_filter(clean.select(*wn.SEGMENT, "ts").distinct(), M.lookback, fj.W)
    if out_dir:
        lengths.filter("NOT kept").write.parquet(f"{out_dir}/too_short")
    # One row per series, so the hours stay where they are.
    kept = F.broadcast(lengths.filter("kept"))
    long_enough = fj.series_by_machine(spark, data_dir, clean).join(kept, wn.SEGMENT, "left_semi")
    # Hours and windows are both made within a machine, so the rows move once for the two.
    rows = cl.by_asset(fj.fe.statistical_features(long_enough, fj.W), common.machine_partitions(spark, data_dir))
    return wn.sliding_windows(wn.statistical_vectors(rows), M.lookback).withColumnRenamed("measures", "features")


def training_hours(clean: DataFrame, vocabulary: list[str], lookahead: int) -> DataFrame:
    """The hours to train on: normal operating hours with no anomaly in the forecast window."""
    hours = forecast_hours(clean, vocabulary, lookahead, drop_anomalous=True)
    return hours.filter("operating = 1 AND forecast = 0").drop("operating")


def forecast_hours(clean: DataFrame, vocabulary: list[str], lookahead: int, drop_anomalous: bool) -> DataFrame:
    """Hours with their forecast label, without the ambiguous tail of each segment."""
    eng = fj.fe.engineer_features(clean, vocabulary, DEFAULTS.features.min_data_points)
    labelled = wn.drop_ambiguous_tail(eng.select("asset", "segment_id", "ts", "operating", "anomaly"), lookahead)
    return wn.curve_shift(labelled, lookahead, drop_anomalous=drop_anomalous).select(
        "asset", "segment_id", "ts", "operating", "forecast")


def window_set(spark: SparkSession, data_dir: str, mode: str = "train", lookback: int | None = None,
               lookahead: int | None = None) -> DataFrame:
    """Look-back windows of scaled features for training or evaluation.

    train: forecast labels (ambiguous tail dropped, anomalous hours dropped), normal operating hours only, series
    re-split into runs of consecutive hours, windows per run. eval: forecast labels kept for every hour, windows
    over each segment's consecutive kept hours, label of the window's last hour. Scoring new data takes the saved scalers
    instead (``modeling.machine_scores``).
    """
    k = lookback or M.lookback
    lookahead = M.lookahead if lookahead is None else lookahead
    clean = materialize(common.cleaned(spark, data_dir))
    vocabulary = fj.vocabulary(spark, data_dir)
    scaled = fj.scaled_series(spark, data_dir, clean)
    if mode == "train":
        hours = training_hours(clean, vocabulary, lookahead)
        runs = cl.split_training_series(scaled.join(hours, ["asset", "segment_id", "ts"]))
        keys = ["asset", "segment_id", "run_id"]
        vectors = wn.hour_vectors(runs, keys=keys)
        return wn.sliding_windows(vectors, k, keys=keys)
    hours = forecast_hours(clean, vocabulary, lookahead, drop_anomalous=False).drop("operating")
    kept = scaled.join(hours, ["asset", "segment_id", "ts"], "inner")
    return wn.sliding_windows(wn.hour_vectors(kept, label="forecast"), k, label="forecast")


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_set(spark, data_dir, "train")


def eval_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_set(spark, data_dir, "eval")
