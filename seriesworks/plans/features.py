"""Feature jobs: scaling, fitted scaler parameters, engineered flags, encodings and rolling statistics."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.functions.times import ntz
from seriesworks.operators import features as fe
from seriesworks.operators import scale as sc
from seriesworks.operators import split as sp
from seriesworks.operators.clean import by_asset
from seriesworks.plans import common
from seriesworks.session import materialize, run_folder
from seriesworks.sources.tables import read_table, save_by_machine

W = DEFAULTS.features.statistical_window
SCALED = ["asset", "segment_id", "measure", "ts", "scaled"]


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.scale_robust(common.cleaned(spark, data_dir)).select(*SCALED)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.scale_minmax(common.cleaned(spark, data_dir)).select(*SCALED)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.scale_standard(common.cleaned(spark, data_dir)).select(*SCALED)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_manifest").select("asset", "partition")


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling parameters per machine and global, from normal cleaned hours.

    The per-machine fit and the two passes of the exact global quantiles read the same cleaned rows, which are
    materialized once.
    """
    return sc.fit_scalers(materialize(common.cleaned(spark, data_dir)), manifest(spark, data_dir))


def scaled_series(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Cleaned series scaled with the fitted per-machine (or global) parameters.

    The cleaned rows feed both the fit and the scaling, so they are materialized once instead of being cleaned
    twice; a caller passing ``clean`` passes rows it has materialized itself.
    """
    clean = clean if clean is not None else materialize(common.cleaned(spark, data_dir))
    params = sc.fit_scalers(clean, manifest(spark, data_dir))
    return sc.apply_scaler(clean, params)


def series_by_machine(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The scaled series with few whole machines in each partition, for features that hold a series as an array."""
    return by_asset(scaled_series(spark, data_dir, clean), common.machine_partitions(spark, data_dir))


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_series(spark, data_dir).select("asset", "segment_id", "measure", "ts", "scaled", "scope")


def approx_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.approx_scaler_fit(common.cleaned(spark, data_dir))


def variable_speed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.variable_speed_flag(common.cleaned(spark, data_dir), DEFAULTS.features.min_data_points)


def operating_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.operating_flag(common.cleaned(spark, data_dir))


def drop_non_operating(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.drop_non_operating(operating_flag(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> list[str]:
    """Application vocabulary of the machines in the split manifest."""
    return fe.application_vocabulary(manifest(spark, data_dir))


def one_hot_application(spark: SparkSession, data_dir: str) -> DataFrame:
    assets = read_table(spark, data_dir, "sensor_readings").select("asset").distinct()
    return fe.one_hot_application(assets, vocabulary(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour flags and application encoding; the cleaned rows feed several branches, so they are saved once."""
    return fe.engineer_features(materialize(common.cleaned(spark, data_dir)), vocabulary(spark, data_dir),
                                DEFAULTS.features.min_data_points)


def rolling_median_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fe.rolling_median_diff(series_by_machine(spark, data_dir), W)
    return d.select("asset", "segment_id", "measure", "ts", "rolling_median_diff")


def rolling_iqr_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fe.rolling_iqr_diff(series_by_machine(spark, data_dir), W)
    return d.select("asset", "segment_id", "measure", "ts", "rolling_iqr_diff")


def statistical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    d = fe.statistical_features(series_by_machine(spark, data_dir), W)
    return d.select("asset", "segment_id", "measure", "ts", "scaled", "rolling_median_diff", "rolling_iqr_diff")


def stored_statistical_features(spark: SparkSession, data_dir: str, table: str | None = None,
                                folder: str | None = None) -> DataFrame:
    """Store the cleaned, scaled series by machine, and compute the rolling features from there without moving a row.

    ``table`` and ``folder`` name the new table and its place, for further jobs over the same series; without them, they
    are this run's own.
    """
    table = table or f"series_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = save_by_machine(scaled_series(spark, data_dir), table, folder or f"{run_folder(spark)}/series", buckets)
    d = fe.statistical_features(stored, W)
    return d.select("asset", "segment_id", "measure", "ts", "scaled", "rolling_median_diff", "rolling_iqr_diff")


# Scaling parameters are saved at this time; readings from then on can have drifted.
TRAINED = dt.datetime(2022, 1, 1)


def sensor_drift(spark: SparkSession, data_dir: str, trained: dt.datetime = TRAINED) -> DataFrame:
    """How far each machine's normal readings since ``trained`` have moved from the parameters fitted on those before."""
    clean = materialize(common.cleaned(spark, data_dir))
    params = sc.fit_scalers(clean.filter(F.col("ts") < ntz(trained)), manifest(spark, data_dir))
    return sc.drift(clean.filter((F.col("anomaly") == 0) & (F.col("ts") >= ntz(trained))), params)


def _save_split(table: DataFrame, out_dir: str) -> None:
    table.filter("partition IS NOT NULL").select("asset", "partition").write.parquet(os.path.join(out_dir, "split_manifest.parquet"))


def split_by_asset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A new stratified split of the machines; with ``out_dir`` it is saved there as a manifest."""
    m = DEFAULTS.model
    table = sp.split_by_asset(read_table(spark, data_dir, "sensor_readings"), m.test_size, m.seed)
    if out_dir:
        _save_split(table, out_dir)
    return table


def extend_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The saved split with new machines placed; with ``out_dir`` the manifest is saved there, and a report of the machines
    that are new in it or have no readings any more."""
    m = DEFAULTS.model
    table = sp.extend_split(read_table(spark, data_dir, "sensor_readings"), manifest(spark, data_dir), m.test_size, m.seed)
    if out_dir:
        table = materialize(table)
        _save_split(table, out_dir)
        table.filter("status != 'kept'").write.parquet(os.path.join(out_dir, "changed"))
    return table


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = common.cleaned(spark, data_dir).select("asset", "ts").distinct()
    return sp.split_by_time(hours, DEFAULTS.model.test_size)


def follow_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The partition that the saved split gives each machine. With ``out_dir`` two reports are written there: listed machines
    ``without_readings``, and machines ``not_listed``."""
    readings, saved = read_table(spark, data_dir, "sensor_readings"), manifest(spark, data_dir)
    if out_dir:
        sp.listed_without_readings(readings, saved).write.parquet(os.path.join(out_dir, "without_readings"))
        sp.missing_from_manifest(readings, saved).write.parquet(os.path.join(out_dir, "not_listed"))
    return sp.follow_split(readings, saved)
