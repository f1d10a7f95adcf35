"""Forecasting: a model that warns of anomalies within the next hours, from windows that hold rolling statistics."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS, ModelParams
from seriesworks.operators import clean as cl
from seriesworks.operators import evaluate as ev
from seriesworks.operators import linear_ae
from seriesworks.operators import windows as wn
from seriesworks.plans import common, modeling
from seriesworks.plans import features as fj
from seriesworks.plans import windows as wj
from seriesworks.session import materialize

FORECAST = replace(DEFAULTS.model, lookahead=wj.FORECAST_L)


def quiet_ends(hours: DataFrame, lookback: int, skipped: int) -> DataFrame:
    """Hours that end ``lookback`` consecutive ones with ``forecast`` 0, not counting the first ``skipped`` of a series."""
    place = F.row_number().over(Window.partitionBy(*wn.SEGMENT).orderBy("ts"))
    quiet = hours.withColumn("_place", place).filter((F.col("_place") > skipped) & (F.col("forecast") == 0))
    run = Window.partitionBy(*wn.SEGMENT, "run_id").orderBy("ts")
    ends = cl.split_training_series(quiet).withColumn("_length", F.row_number().over(run))
    return ends.filter(F.col("_length") >= lookback).select(*wn.SEGMENT, "ts")


def fit_forecast_model(spark: SparkSession, data_dir: str, clean: DataFrame, hours: DataFrame, settings: ModelParams = FORECAST,
                       window: int = fj.W) -> tuple[modeling.FleetModel, DataFrame]:
    """The autoencoder fitted on quiet windows of the training machines, and every window's ``score`` with its last hour.

    ``hours`` are the rows of :func:`forecast_hours` in the split, with their ``partition``. A quiet window lies within
    consecutive hours that have no anomaly ahead. The threshold suits all windows of the training machines.
    """
    features = common.feature_measures(spark, data_dir)
    scalers = materialize(fj.sc.fit_scalers(clean, fj.manifest(spark, data_dir)))
    ends = quiet_ends(hours.filter("partition = 'train'"), settings.lookback, window - 1).withColumn("_end", F.lit(True))
    marked = hours.select(*wn.SEGMENT, "ts").join(ends, [*wn.SEGMENT, "ts"], "left")
    marked = marked.select(*wn.SEGMENT, "ts", F.col("_end").isNotNull().alias("fit"))
    scaled = fj.sc.apply_scaler(clean, scalers).join(marked, [*wn.SEGMENT, "ts"])
    series = modeling.model_series(scaled, features, window, settings.lookback)
    width = len(features) * (1 + len(wn.STATISTICS))
    params = linear_ae.fit(series, width, settings.lookback, settings.n_components, seed=settings.seed)
    errors = linear_ae.reconstruction_error(series, params, whole=False).select(
        *wn.SEGMENT, F.col("end_ts").alias("ts"), F.col("error").alias("score"))
    scored = materialize(errors.join(hours.withColumnRenamed("forecast", "truth"), [*wn.SEGMENT, "ts"]))

    sweep = ev.threshold_sweep(scored.filter("partition = 'train'"), settings.terminating_recall)
    best = ev.best_threshold(sweep, settings.max_fpr, settings.threshold).first()
    highest = scored.filter("partition = 'train'").agg(F.max("score")).first()[0]
    model = modeling.FleetModel(scalers, params, features, fj.vocabulary(spark, data_dir), DEFAULTS.clean, settings.lookback,
                                best["threshold"], best["is_default"], highest, lookahead=settings.lookahead,
                                statistical_window=window)
    return model, scored


def train_forecast_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         settings: ModelParams = FORECAST) -> DataFrame:
    """Training entry point for forecasting: how well the windows of each machine warn of an anomaly in the hours ahead.

    With ``out_dir`` the folder ``forecast`` in it gets what scoring needs (``modeling.score_fleet`` can load it), the
    evaluation by partition, and the series that are too short for a window. Without a quiet window there is no model and no
    row.
    """
    clean = materialize(common.cleaned(spark, data_dir))
    split = fj.manifest(spark, data_dir)
    hours = wj.forecast_hours(clean, fj.vocabulary(spark, data_dir), settings.lookahead, drop_anomalous=False)
    hours = materialize(hours.join(split, "asset"))
    model, scored = fit_forecast_model(spark, data_dir, clean, hours, settings)
    pred = F.when((F.col("score") >= model.threshold) & (F.col("operating") != 0), 1).otherwise(0)
    keys = ["partition", "asset"]
    sizes = scored.groupBy(*keys).agg(F.count("*").alias("n_windows"), F.count_if(F.col("truth") == 1).alias("n_positive"))
    metrics = ev.pointwise_metrics(scored.withColumn("pred", pred), keys).select(*keys, "recall", "f1", "fpr")
    table = sizes.join(metrics, keys)
    if out_dir:
        folder = os.path.join(out_dir, "forecast")
        table = materialize(table)
        modeling.save_model(spark, model, folder)
        table.write.partitionBy("partition").parquet(os.path.join(folder, "evaluation"))
        lengths = wn.min_length_filter(hours, settings.lookback, model.statistical_window)
        lengths.filter("NOT kept").write.parquet(os.path.join(folder, "too_short"))
    return table
