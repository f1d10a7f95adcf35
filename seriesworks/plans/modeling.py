"""Model jobs: isolation forest and linear autoencoder fitted on normal training data, window scores, and the
training and inference entry points."""

from __future__ import annotations

import json
import math
import os
from dataclasses import asdict, dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS, CleanParams, ModelParams
from seriesworks.operators import evaluate as ev
from seriesworks.operators import iforest
from seriesworks.operators import linear_ae
from seriesworks.operators import scores as sc
from seriesworks.operators import windows as wn
from seriesworks.operators.clean import split_training_series
from seriesworks.plans import common
from seriesworks.plans import features as fj
from seriesworks.plans import windows as wj
from seriesworks.session import materialize, run_folder
from seriesworks.sources.tables import read_table

M = DEFAULTS.model


def hour_features(scaled: DataFrame, features: list[str]) -> DataFrame:
    """One fixed-layout vector per (asset, segment_id, ts) over the feature list; a measure the machine does not
    report takes 0, the centre of its robust scale."""
    pairs = F.map_from_entries(F.collect_list(F.struct("measure", "scaled")))
    label = [F.max("anomaly").alias("anomaly")] if "anomaly" in scaled.columns else []
    d = scaled.groupBy("asset", "segment_id", "ts").agg(pairs.alias("_m"), *label)
    vec = F.array(*[F.coalesce(F.col("_m")[f], F.lit(0.0)) for f in features])
    return d.withColumn("features", vec).drop("_m")


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = fj.scaled_series(spark, data_dir)
    return hour_features(scaled, common.feature_measures(spark, data_dir))


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of an isolation forest fitted on normal hours of the training machines."""
    hours = _hours(spark, data_dir)
    train = hours.join(fj.manifest(spark, data_dir).filter("partition = 'train'"), "asset").filter("anomaly = 0")
    return iforest.fit(train, M.n_estimators, M.max_samples, M.max_features, M.seed)


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score and outlier prediction (score above one half) of every cleaned hour."""
    hours = materialize(_hours(spark, data_dir))
    train = hours.join(fj.manifest(spark, data_dir).filter("partition = 'train'"), "asset").filter("anomaly = 0")
    nodes = iforest.fit(train, M.n_estimators, M.max_samples, M.max_features, M.seed)
    n_train = train.count()
    return iforest.score(hours, nodes, min(M.max_samples, max(n_train, 1)), ["asset", "segment_id", "ts"])


def fleet_series(scaled: DataFrame, features: list[str], ends: DataFrame | None = None) -> DataFrame:
    """Scaled rows (with ``fit``: whether the model is fitted on windows ending there) as one row per series in the fixed
    feature layout. Written once, as fitting reads it many times.

    With ``ends``, the distinct hours that fitting windows end in, the rows need no ``fit``. They meet the hours of the series,
    which are far fewer than the rows."""
    held = F.map_from_entries(F.collect_list(F.struct("measure", "scaled")))
    fit = [F.max("fit").alias("fit")] if ends is None else []
    hours = scaled.groupBy("asset", "segment_id", "ts").agg(held.alias("held"), *fit)
    if ends is not None:
        marks = ends.select("asset", "segment_id", "ts", F.lit(True).alias("_end"))
        hours = hours.join(marks, ["asset", "segment_id", "ts"], "left").withColumn("fit", F.col("_end").isNotNull())
    present = scaled.groupBy("asset", "segment_id").agg(F.collect_set("measure").alias("measures")).select(
        "asset", "segment_id", F.array(*[F.array_contains("measures", f) for f in features]).alias("present"))
    values = F.array(*[F.when(F.col("present")[i], F.col("held")[f]).otherwise(0.0) for i, f in enumerate(features)])
    hours = hours.join(present, ["asset", "segment_id"])
    return materialize(linear_ae.series_of(
        hours.select("asset", "segment_id", "ts", "present", values.alias("features"), "fit")))


def train_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fj.manifest(spark, data_dir).filter("partition = 'train'").select("asset").distinct()


def all_series(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Every cleaned series, fitted on at the normal hours of training machines."""
    clean = clean if clean is not None else materialize(common.cleaned(spark, data_dir))
    return normal_series(spark, data_dir, fj.scaled_series(spark, data_dir, clean))


def normal_series(spark: SparkSession, data_dir: str, scaled: DataFrame) -> DataFrame:
    """Scaled series, fitted on at the normal hours of training machines."""
    train = train_assets(spark, data_dir).withColumn("is_train", F.lit(True))
    fit = F.coalesce(F.col("is_train") & (F.col("anomaly") == 0), F.lit(False))
    return fleet_series(scaled.join(train, "asset", "left").withColumn("fit", fit),
                        common.feature_measures(spark, data_dir))


def fit_autoencoder(spark: SparkSession, data_dir: str, series: DataFrame) -> pd.DataFrame:
    """Linear autoencoder fitted on windows of training machines that end in a normal hour."""
    width = len(common.feature_measures(spark, data_dir))
    return linear_ae.fit(series, width, M.lookback, M.n_components, seed=M.seed)


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error of every window, over its last hour and over the whole window."""
    series = all_series(spark, data_dir)
    params = fit_autoencoder(spark, data_dir, series)
    return linear_ae.reconstruction_error(series, params)


def window_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent vector of every window under the fitted linear autoencoder."""
    series = all_series(spark, data_dir)
    return linear_ae.encode(series, fit_autoencoder(spark, data_dir, series))


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window errors attached to the hours of every cleaned series (null for hours without a window)."""
    clean = materialize(common.cleaned(spark, data_dir))
    hours = clean.select("asset", "segment_id", "ts").distinct()
    series = all_series(spark, data_dir, clean)
    errors = linear_ae.reconstruction_error(series, fit_autoencoder(spark, data_dir, series), whole=False)
    return wn.align_scores(hours, errors.select("asset", "segment_id", "end_ts", "error"))


@dataclass(frozen=True)
class FleetModel:
    """What training hands to scoring. ``params`` are the autoencoder's row or the nodes of the isolation forest."""

    scalers: DataFrame
    params: pd.DataFrame
    features: list[str]
    vocabulary: list[str]
    clean: CleanParams
    lookback: int
    threshold: float = M.threshold
    is_default: bool = True
    train_max_error: float | None = None
    kind: str = "autoencoder"
    lookahead: int = 0
    statistical_window: int = 0  # hours of the rolling statistics beside the scaled values; 0 for none


def _params_frame(spark: SparkSession, model: FleetModel) -> DataFrame:
    if model.kind == "forest":
        return spark.createDataFrame(model.params.to_dict("records"), iforest.NODE_SCHEMA)
    return linear_ae.params_frame(spark, model.params)


def save_model(spark: SparkSession, model: FleetModel, model_dir: str) -> None:
    """Write scalers, model and settings as tables under ``model_dir``, which must not hold any yet."""
    model.scalers.write.parquet(os.path.join(model_dir, "scalers"))
    _params_frame(spark, model).write.parquet(os.path.join(model_dir, "model"))
    row = (model.features, model.vocabulary, json.dumps(asdict(model.clean)), model.lookback, model.threshold,
           model.is_default, model.train_max_error, model.kind, model.lookahead, model.statistical_window)
    spark.createDataFrame([row], "features array<string>, vocabulary array<string>, clean string, lookback int, "
                                 "threshold double, is_default boolean, train_max_error double, kind string, "
                                 "lookahead int, statistical_window int").write.parquet(
        os.path.join(model_dir, "settings"))


def load_model(spark: SparkSession, model_dir: str) -> FleetModel:
    saved = spark.read.parquet(os.path.join(model_dir, "settings")).first().asDict()
    return FleetModel(scalers=spark.read.parquet(os.path.join(model_dir, "scalers")),
                      params=spark.read.parquet(os.path.join(model_dir, "model")).toPandas(),
                      **{**saved, "clean": CleanParams(**json.loads(saved["clean"]))})


def with_statistics(scaled: DataFrame, window: int, lookback: int) -> DataFrame:
    """Scaled rows (with ``fit``) and, as further measures, the rolling statistics of each measure.

    The statistics take the first hours of a series. Series without ``window`` hours more than a look-back are left out.
    """
    lengths = wn.min_length_filter(scaled.select(*wn.SEGMENT, "ts").distinct(), lookback, window)
    rows = fj.fe.statistical_features(scaled.join(lengths.filter("kept"), wn.SEGMENT, "left_semi"), window)
    values = [F.struct("measure", "scaled"), *[F.struct(F.concat("measure", F.lit(f"_{s}")).alias("measure"), F.col(s).alias("scaled"))
                                               for s in wn.STATISTICS]]
    return rows.select(*wn.SEGMENT, "ts", "fit", F.explode(F.array(*values)).alias("v")).select(*wn.SEGMENT, "ts", "fit", "v.*")


def model_series(scaled: DataFrame, features: list[str], window: int, lookback: int) -> DataFrame:
    """Scaled rows (with ``fit``) as the series that a model with this statistical window sees."""
    if not window:
        return fleet_series(scaled, features)
    names = [*features, *[f"{f}_{s}" for s in wn.STATISTICS for f in features]]
    return fleet_series(with_statistics(scaled, window, lookback), names)


def series_scores(series: DataFrame, params: pd.DataFrame) -> DataFrame:
    """The autoencoder's error of each window as ``score`` of its last hour, with the rows of :func:`machine_scores`."""
    errors = linear_ae.reconstruction_error(series, params, keep_failures=True, whole=False)
    return errors.select("asset", F.col("end_ts").alias("ts"), F.col("error").alias("score"), "failure")


def machine_scores(clean: DataFrame, model: FleetModel) -> DataFrame:
    """The model's score of each hour (the autoencoder's: of the window that ends there). A series that cannot be scored
    has one row without a time, with the reason in ``failure``."""
    scaled = fj.sc.apply_scaler(clean, model.scalers)
    if model.kind == "forest":
        nodes = _params_frame(clean.sparkSession, model)
        sampled = int(model.params.loc[model.params["node"] == 0, "size"].max())
        scored = iforest.score(hour_features(scaled, model.features), nodes, sampled, ["asset", "ts"])
        return scored.select("asset", "ts", "score", F.lit(None).cast("string").alias("failure"))
    series = model_series(scaled.withColumn("fit", F.lit(False)), model.features, model.statistical_window, model.lookback)
    return series_scores(series, model.params)


def with_operation(scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Scored hours with the machine's operating state."""
    flags = fj.fe.operating_flag(clean).select("asset", "ts", "operating")
    return scores.filter("failure IS NULL").drop("failure").join(flags, ["asset", "ts"])


def window_scores(clean: DataFrame, model: FleetModel) -> DataFrame:
    return with_operation(machine_scores(clean, model), clean)


def fit_model(spark: SparkSession, data_dir: str, settings: ModelParams = M,
              clean: DataFrame | None = None, cleaning: CleanParams = DEFAULTS.clean) -> tuple[FleetModel, DataFrame]:
    """The model fitted on the training windows, with the threshold that suits the validation machines, and the scored
    hours of all machines in the split with their truth.

    A training window ends in a normal operating hour with no anomaly ahead. What lies before that hour stays in the
    window: machines seldom run for a whole look-back without a stop. A caller passing ``clean`` has materialized it, and says
    with which settings it was cleaned.
    """
    clean = clean if clean is not None else materialize(common.cleaned(spark, data_dir))
    split = fj.manifest(spark, data_dir)
    features, vocabulary = common.feature_measures(spark, data_dir), fj.vocabulary(spark, data_dir)
    scalers = materialize(fj.sc.fit_scalers(clean, split))
    ends = wj.training_hours(clean, vocabulary, settings.lookahead).join(train_assets(spark, data_dir), "asset")
    # The series of all machines: the model is fitted on some of their windows and scores every one.
    series = fleet_series(fj.sc.apply_scaler(clean, scalers), features, ends)
    params = linear_ae.fit(series, len(features), settings.lookback, settings.n_components, seed=settings.seed)
    model = FleetModel(scalers, params, features, vocabulary, cleaning, settings.lookback)

    truth = clean.groupBy("asset", "ts").agg(F.max("anomaly").alias("truth"))
    hours = with_operation(series_scores(series, params), clean).join(truth, ["asset", "ts"]).join(split, "asset")
    hours = materialize(hours.withColumn("truth", F.when(F.col("operating") == 0, 0).otherwise(F.col("truth"))))
    sweep = ev.threshold_sweep(hours.filter("partition = 'val'"), settings.terminating_recall)
    best = ev.best_threshold(sweep, settings.max_fpr, settings.threshold).first()
    train_max = hours.filter("partition = 'train'").agg(F.max("score")).first()[0]
    return replace(model, threshold=best["threshold"], is_default=best["is_default"], train_max_error=train_max), hours


def threshold_choice(windows: DataFrame, settings: ModelParams = M) -> DataFrame:
    """Recall, F1 and false-positive rate of every candidate threshold over ``windows`` (``score``, ``truth``), and which one
    is ``chosen``: the highest recall with few enough false positives. Idle machines count like others."""
    sweep = materialize(ev.threshold_sweep(windows.withColumn("operating", F.lit(1)), settings.terminating_recall))
    best = ev.best_threshold(sweep, settings.max_fpr, settings.threshold).first()
    chosen = (F.col("threshold") == best["threshold"]) & F.lit(not best["is_default"])
    return sweep.withColumn("chosen", chosen)


def model_threshold_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ModelParams = M) -> DataFrame:
    """Train the autoencoder and choose its threshold on the training machines.

    Every window's error and truth go to ``window_errors`` in ``out_dir`` (a folder of this run if not given), by partition and
    machine. The table of candidates is made from what was written and saved as ``thresholds``, and the model with the
    chosen threshold and the largest training error beside it.
    """
    return choose_threshold(spark, data_dir, out_dir or run_folder(spark), settings, materialize(common.cleaned(spark, data_dir)))[0]


def choose_threshold(spark: SparkSession, data_dir: str, out_dir: str, settings: ModelParams,
                     clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What :func:`model_threshold_table` writes and returns, and the series that the model was fitted on and has scored."""
    features, vocabulary = common.feature_measures(spark, data_dir), fj.vocabulary(spark, data_dir)
    split = fj.manifest(spark, data_dir)
    scalers = materialize(fj.sc.fit_scalers(clean, split))
    series = normal_series(spark, data_dir, fj.sc.apply_scaler(clean, scalers))
    params = linear_ae.fit(series, len(features), settings.lookback, settings.n_components, seed=settings.seed)
    truth = fj.fe.engineer_features(clean, vocabulary, DEFAULTS.features.min_data_points).select(
        "asset", "ts", F.col("anomaly").alias("truth"))
    errors = linear_ae.reconstruction_error(series, params, whole=False).select(
        "asset", F.col("end_ts").alias("ts"), F.col("error").alias("score"))
    windows = errors.join(truth, ["asset", "ts"]).join(split, "asset")
    # Folder names are not read back as values, so that a machine called 007 keeps its name.
    folders = {f"{c}_folder": F.col(c) for c in ("partition", "asset")}
    written = os.path.join(out_dir, "window_errors")
    windows.withColumns(folders).repartition("asset").write.partitionBy(*folders).parquet(written)

    train = spark.read.schema("asset string, ts timestamp_ntz, score double, truth int, partition string").parquet(
        written).filter("partition = 'train'")
    table = threshold_choice(train, settings)
    table.write.parquet(os.path.join(out_dir, "thresholds"))
    table = spark.read.parquet(os.path.join(out_dir, "thresholds"))
    chosen = table.filter("chosen").first()
    threshold = chosen["threshold"] if chosen else settings.threshold
    highest = train.agg(F.max("score")).first()[0]
    save_model(spark, FleetModel(scalers, params, features, vocabulary, DEFAULTS.clean, settings.lookback, threshold, chosen is None,
                                 highest), out_dir)
    return table, series


def explain_alerts(spark: SparkSession, data_dir: str, model_dir: str | None = None, settings: ModelParams = M) -> DataFrame:
    """Every alert of the model in ``model_dir`` (trained first without one) with the measures behind it.

    An alert is a run of consecutive hours in which a machine operates and the error reaches the threshold. ``share`` is a
    measure's part of the squared error; ``actual`` and ``expected`` are mean values in the measure's own unit.
    """
    clean, series = materialize(common.cleaned(spark, data_dir)), None
    if not model_dir:
        model_dir = run_folder(spark)
        series = choose_threshold(spark, data_dir, model_dir, settings, clean)[1]
    model = load_model(spark, model_dir)
    if series is None:
        series = fleet_series(fj.sc.apply_scaler(clean, model.scalers).withColumn("fit", F.lit(False)), model.features)
    hours = linear_ae.explain(series, model.params).withColumnRenamed("end_ts", "ts")
    running = fj.fe.operating_flag(clean).filter("operating = 1").select("asset", "ts")
    alerts = split_training_series(hours.filter(F.col("error") >= model.threshold).join(running, ["asset", "ts"]))

    names = F.array(*[F.lit(f) for f in model.features])
    parts = alerts.select("asset", "segment_id", "run_id", "ts", F.explode(F.arrays_zip(
        names.alias("measure"), F.col("squares").alias("square"), F.col("expected").alias("rebuilt"))).alias("p"))
    parts = parts.select("asset", "segment_id", "run_id", "ts", "p.*").join(
        clean.select("asset", "measure", "ts", "value"), ["asset", "measure", "ts"])
    parts = fj.sc.with_parameters(parts, model.scalers)
    found = parts.groupBy("asset", "segment_id", "run_id", "measure").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_hours"), F.sum("square").alias("_sum"),
        F.avg("value").alias("actual"), F.avg(F.col("rebuilt") * F.col("scale") + F.col("center")).alias("expected"))
    alert = Window.partitionBy("asset", "segment_id", "run_id")
    share = F.try_divide("_sum", F.sum("_sum").over(alert))
    rank = F.row_number().over(alert.orderBy(F.desc("_sum"), "measure"))
    return found.select("asset", "start_ts", "end_ts", "n_hours", "measure", share.alias("share"), rank.alias("rank"), "actual", "expected")


def backtest_retraining(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ModelParams = M) -> DataFrame:
    """How well a model retrained before each month would have served in it, every machine counting as training.

    Months without a window to score or to fit on are left out. With ``out_dir`` each month's model goes to a folder of its
    name and the table to ``months``.
    """
    features = common.feature_measures(spark, data_dir)
    clean = materialize(common.cleaned(spark, data_dir))
    machines = clean.select("asset").distinct()
    vocabulary, everyone = fj.fe.application_vocabulary(machines), machines.withColumn("partition", F.lit("train"))
    states = materialize(fj.fe.engineer_features(clean, vocabulary, DEFAULTS.features.min_data_points).select(
        "asset", "ts", "operating", F.col("anomaly").alias("truth")))
    months, rows = [r.m for r in clean.select(F.trunc("ts", "month").alias("m")).distinct().orderBy("m").collect()], []
    for month in months[1:]:
        before = F.col("ts") < F.lit(month)
        scalers = materialize(fj.sc.fit_scalers(clean.filter(before), everyone))
        so_far = clean.filter(F.trunc("ts", "month") <= F.lit(month))
        scaled = fj.sc.apply_scaler(so_far, scalers).withColumn("fit", before & (F.col("anomaly") == 0))
        series = fleet_series(scaled, features)
        params = linear_ae.fit(series, len(features), settings.lookback, settings.n_components, seed=settings.seed)
        errors = linear_ae.reconstruction_error(series, params, whole=False).select(
            "asset", F.col("end_ts").alias("ts"), F.col("error").alias("score"))
        windows = materialize(errors.join(states, ["asset", "ts"]))
        chosen = threshold_choice(windows.filter(before), settings).filter("chosen").first()
        threshold = chosen["threshold"] if chosen else settings.threshold
        pred = F.when((F.col("score") >= threshold) & (F.col("operating") != 0), 1).otherwise(0)
        scored = windows.filter(~before).withColumn("pred", pred).withColumn("month", F.lit(month))
        for r in ev.pointwise_metrics(scored, ["month"]).collect():
            rows.append((month, int(params["n"].iloc[0]), r.tp + r.fp + r.fn + r.tn, r.tp + r.fn, threshold, r.recall, r.f1, r.fpr))
            if out_dir:
                save_model(spark, FleetModel(scalers, params, features, vocabulary, DEFAULTS.clean, settings.lookback, threshold,
                                             chosen is None), os.path.join(out_dir, f"{month:%Y-%m}"))
    table = spark.createDataFrame(rows, "month date, n_fit long, n_windows long, n_positive long, threshold double, "
                                        "recall double, f1 double, fpr double")
    if out_dir:
        table.write.parquet(os.path.join(out_dir, "months"))
    return table


def train_anomaly_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        settings: ModelParams = M) -> DataFrame:
    """Training entry point: scalers, training windows, linear autoencoder, validation threshold, evaluation table.

    With ``out_dir`` everything that scoring needs, the evaluation table and its summary are written there.
    """
    model, hours = fit_model(spark, data_dir, settings)
    pred = F.when((F.col("score") >= model.threshold) & (F.col("operating") != 0), 1).otherwise(0)
    table = ev.evaluation_table(hours.withColumn("pred", pred))
    if out_dir:
        save_model(spark, model, out_dir)
        table.write.parquet(os.path.join(out_dir, "evaluation"))
        ev.partition_summary(table).write.parquet(os.path.join(out_dir, "summary"))
    return table


def fleet_status(assets: DataFrame, clean: DataFrame, scores: DataFrame, lookback: int) -> DataFrame:
    """For each machine its hours, windows and scored windows, and whether it was scored or why not.

    ``scores`` are those of :func:`machine_scores`. A machine counts as failed if any of its series does.
    """
    hours = clean.groupBy("asset", "segment_id").agg(F.countDistinct("ts").alias("n"))
    hours = hours.groupBy("asset").agg(F.sum("n").alias("n_hours"),
                                       F.sum(F.greatest(F.col("n") - lookback + 1, F.lit(0))).alias("n_windows"))
    scored = scores.groupBy("asset").agg(F.count("score").alias("n_scored"), F.max("failure").alias("failure"))
    d = assets.select("asset").distinct().join(hours, "asset", "left").join(scored, "asset", "left")
    d = d.fillna(0, ["n_hours", "n_windows", "n_scored"])
    status = (F.when(F.col("n_hours") == 0, "empty").when(F.col("n_windows") == 0, "too_short")
              .when(F.col("failure").isNotNull(), "failed").when(F.col("n_scored") == 0, "unscaled").otherwise("scored"))
    d = d.withColumn("status", status)
    message = (F.when(F.col("status") == "empty", "no complete hours")
               .when(F.col("status") == "too_short", f"no series of {lookback} hours")
               .when(F.col("status") == "unscaled", "every window has a measure without scaling parameters")
               .when(F.col("status") == "failed", F.col("failure")))
    return d.select("asset", "status", "n_hours", "n_windows",
                    F.when(F.col("status") == "failed", 0).otherwise(F.col("n_scored")).cast("long").alias("n_scored"),
                    message.alias("message"))


def scoring_status(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every machine with the saved model (trained first without ``model_dir``) and say how it went for each."""
    clean = materialize(common.cleaned(spark, data_dir))
    if not model_dir:
        model_dir = run_folder(spark)
        save_model(spark, fit_model(spark, data_dir, clean=clean)[0], model_dir)
    model = load_model(spark, model_dir)
    return fleet_status(read_table(spark, data_dir, "sensor_readings"), clean, machine_scores(clean, model), model.lookback)


def scaler_round_trip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save and reload a model, and compare what the two scale and score.

    One row per machine and measure with the reloaded scaling parameters and the number of values that came out
    different. A different threshold, or a window with another error, is an error.
    """
    clean = materialize(common.cleaned(spark, data_dir))
    fitted, hours = fit_model(spark, data_dir, clean=clean)
    model_dir = model_dir or run_folder(spark)
    save_model(spark, fitted, model_dir)
    loaded = load_model(spark, model_dir)
    again = window_scores(clean, loaded).select("asset", "ts", F.col("score").alias("again"))
    same = F.abs(F.col("score") - F.col("again")) <= 1e-9 * F.greatest(F.abs("score"), F.lit(1.0))
    changed = hours.join(again, ["asset", "ts"], "left").filter(~F.coalesce(same, F.lit(False))).count()
    if changed or loaded.threshold != fitted.threshold:
        raise RuntimeError(f"the model saved in {model_dir} scores {changed} windows differently")

    first = fj.sc.apply_scaler(clean, fitted.scalers).withColumnRenamed("scaled", "first").drop("scope")
    both = fj.sc.apply_scaler(first, loaded.scalers)
    rows = both.groupBy("asset", "measure", "scope").agg(
        F.count("*").alias("n_rows"), F.min("scaled").alias("min_scaled"), F.max("scaled").alias("max_scaled"),
        F.count_if(~F.col("first").eqNullSafe(F.col("scaled"))).alias("n_changed"))
    own = F.when(F.col("scope") == "asset", F.col("asset"))
    params = loaded.scalers.select(F.col("scope").alias("of_scope"), F.col("asset").alias("of_asset"),
                                   F.col("measure").alias("of_measure"), "center", "scale")
    applies = (F.col("scope") == F.col("of_scope")) & (F.col("measure") == F.col("of_measure")) & own.eqNullSafe(
        F.col("of_asset"))
    return rows.join(params, applies, "left").select("asset", "measure", "scope", "center", "scale", "n_rows",
                                                     "min_scaled", "max_scaled", "n_changed")


def score_fleet(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Inference entry point: hourly predictions of every machine from its windows, without looking at labels.

    Cleans, scales and scores with what ``train_anomaly_model`` saved in ``model_dir``; without one, the model is
    trained first. With ``out_dir`` hourly and daily predictions are written per machine, and machines that could not be
    scored are listed in ``skipped``.
    """
    model = load_model(spark, model_dir) if model_dir else fit_model(spark, data_dir)[0]
    clean = materialize(common.cleaned_unlabelled(spark, data_dir, replace(DEFAULTS, clean=model.clean)))
    scores = machine_scores(clean, model)
    if out_dir:
        scores = materialize(scores)
    scored = with_operation(scores, clean)
    hourly = sc.inference_report(scored, model.threshold, model.lookahead)
    if out_dir:
        hourly.write.partitionBy("asset").parquet(os.path.join(out_dir, "hourly"))
        sc.daily_report(scored, model.threshold).write.partitionBy(
            "asset").parquet(os.path.join(out_dir, "daily"))
        status = fleet_status(read_table(spark, data_dir, "asset_registry"), clean, scores, model.lookback)
        status.filter("status != 'scored'").write.parquet(os.path.join(out_dir, "skipped"))
    return hourly


def compared_models(spark: SparkSession, data_dir: str, clean: DataFrame,
                    hours: DataFrame) -> dict[str, tuple[FleetModel, DataFrame]]:
    """Both kinds of model, fitted on the normal hours of the training machines, and ``hours`` with the scores of each.

    ``hours`` carry truth, operating state and partition.
    """
    features, vocabulary = common.feature_measures(spark, data_dir), fj.vocabulary(spark, data_dir)
    scalers = materialize(fj.sc.fit_scalers(clean, fj.manifest(spark, data_dir)))
    scaled = fj.sc.apply_scaler(clean, scalers)

    normal = hour_features(scaled, features).filter("anomaly = 0").join(train_assets(spark, data_dir), "asset")
    nodes = iforest.fit(materialize(normal), M.n_estimators, M.max_samples, M.max_features, M.seed).toPandas()
    # A score of exactly one half is still normal; predictions start at the threshold.
    forest = FleetModel(scalers, nodes, features, vocabulary, DEFAULTS.clean, 1, math.nextafter(0.5, 1), kind="forest")

    params = fit_autoencoder(spark, data_dir, normal_series(spark, data_dir, scaled))
    autoencoder = FleetModel(scalers, params, features, vocabulary, DEFAULTS.clean, M.lookback)
    errors = materialize(machine_scores(clean, autoencoder).join(hours, ["asset", "ts"]))
    sweep = ev.threshold_sweep(errors.filter("partition = 'train'"), M.terminating_recall)
    best = ev.best_threshold(sweep, M.max_fpr, M.threshold).first()
    autoencoder = replace(autoencoder, threshold=best["threshold"], is_default=best["is_default"])
    return {"forest": (forest, machine_scores(clean, forest).join(hours, ["asset", "ts"])),
            "autoencoder": (autoencoder, errors)}


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the isolation forest and the autoencoder and evaluate both on every machine of the split.

    With ``out_dir`` each model is saved in the folder of its name, where ``score_fleet`` can load it, with its evaluation
    and summary.
    """
    clean = materialize(common.cleaned(spark, data_dir))
    engineered = fj.fe.engineer_features(clean, fj.vocabulary(spark, data_dir), DEFAULTS.features.min_data_points)
    hours = materialize(engineered.select("asset", "ts", "operating", F.col("anomaly").alias("truth"))
                        .join(fj.manifest(spark, data_dir), "asset"))
    tables = []
    for name, (model, scores) in compared_models(spark, data_dir, clean, hours).items():
        pred = F.when((F.col("score") >= model.threshold) & (F.col("operating") != 0), 1).otherwise(0)
        scored = materialize(scores.withColumn("pred", pred))
        table = materialize(ev.evaluation_table(scored))
        if out_dir:
            folder = os.path.join(out_dir, name)
            save_model(spark, model, folder)
            table.write.parquet(os.path.join(folder, "evaluation"))
            ev.partition_summary(table).write.parquet(os.path.join(folder, "summary"))
        sizes = scored.groupBy("partition", "asset").agg(F.count("*").alias("n_hours"), F.sum("truth").alias("n_positive"))
        tables.append(sizes.join(table, ["partition", "asset"]).select(
            F.lit(name).alias("model"), "partition", "asset", "n_hours", "n_positive", *ev.METRICS))
    return tables[0].unionByName(tables[1])


def wide_hours(clean: DataFrame, features: list[str]) -> DataFrame:
    """One row per hour of each series, one column per feature."""
    return clean.groupBy("asset", "segment_id", "ts").pivot("measure", features).agg(F.first("value"))


def append_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned series with the latest hourly scores and predictions appended."""
    wide = wide_hours(common.cleaned(spark, data_dir), common.feature_measures(spark, data_dir))
    latest = sc.latest_scores(read_table(spark, data_dir, "model_scores"))
    return sc.append_predictions(wide, latest, M.threshold, M.lookahead)


def prepare_training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training data preparation: labelled, cleaned, segmented hourly features with engineered flags and the
    partition of each machine; written per partition and machine, with the vocabulary, when ``out_dir`` is given."""
    clean = materialize(common.cleaned(spark, data_dir))
    vocabulary = fj.vocabulary(spark, data_dir)
    eng = fj.fe.engineer_features(clean, vocabulary, DEFAULTS.features.min_data_points)
    wide = wide_hours(clean, common.feature_measures(spark, data_dir))
    out = wide.join(eng, ["asset", "segment_id", "ts"]).join(fj.manifest(spark, data_dir), "asset")
    if out_dir:
        out.write.partitionBy("partition", "asset").parquet(os.path.join(out_dir, "processed"))
        spark.createDataFrame([(vocabulary, json.dumps(asdict(DEFAULTS.clean)))],
                              "vocabulary array<string>, clean string").write.parquet(
            os.path.join(out_dir, "settings"))
    return out


def prepare_inference_data(spark: SparkSession, data_dir: str, training_dir: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Inference data preparation: ignore and cut-off filters without labels, cleaning and engineered flags.

    The cleaning settings and the vocabulary are those saved in ``training_dir`` by ``prepare_training_data`` or
    ``train_anomaly_model``; without one, the defaults and the machines of the split manifest.
    """
    settings, vocabulary = DEFAULTS, None
    if training_dir:
        saved = spark.read.parquet(os.path.join(training_dir, "settings")).first()
        settings, vocabulary = replace(DEFAULTS, clean=CleanParams(**json.loads(saved["clean"]))), saved["vocabulary"]
    clean = materialize(common.cleaned_unlabelled(spark, data_dir, settings))
    vocabulary = fj.vocabulary(spark, data_dir) if vocabulary is None else vocabulary
    eng = fj.fe.engineer_features(clean, vocabulary, DEFAULTS.features.min_data_points, label=None)
    out = wide_hours(clean, common.feature_measures(spark, data_dir)).join(eng, ["asset", "segment_id", "ts"])
    if out_dir:
        out.write.partitionBy("asset").parquet(os.path.join(out_dir, "processed"))
    return out
