"""Cleaning jobs: each step of the cleaning chain over the labelled readings, and reports on its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.functions.text import trim_ws
from seriesworks.operators import clean
from seriesworks.plans import common
from seriesworks.sources.tables import read_table

P = DEFAULTS.clean


def keep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.keep_features(common.labelled(spark, data_dir), common.feature_measures(spark, data_dir))


def negatives_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.negatives_to_null(keep_features(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.hourly(spark, data_dir)


def outliers_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.outliers_to_null(common.hourly(spark, data_dir), P.outlier_window, P.outlier_threshold)


def split_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.segmented(spark, data_dir)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(common.segmented(spark, data_dir))


def null_when_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.null_when_idle(common.segmented(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.forward_fill(null_when_idle(spark, data_dir))


def impute_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute(forward_fill(spark, data_dir), P.impute_window, P.impute_min_periods, centered=True)


def impute_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute(forward_fill(spark, data_dir), P.impute_window, P.impute_min_periods, centered=False)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_constant(impute_centered(spark, data_dir), P.condition_fill)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.round_half_even(fill_constant(spark, data_dir))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly segments of every machine, labelled."""
    return common.cleaned(spark, data_dir)


def normal_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normal_only(common.cleaned(spark, data_dir))


def split_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    d = clean.split_training_series(clean.normal_only(common.cleaned(spark, data_dir)))
    return d.select("asset", "segment_id", "run_id", "measure", "ts", "value")


def series_range_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.series_range_tag(common.cleaned(spark, data_dir))


def reported_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (asset, feature measure) pairs of the raw readings."""
    raw = read_table(spark, data_dir, "sensor_readings")
    feats = common.feature_measures(spark, data_dir)
    return raw.select("asset", trim_ws("measure").alias("measure")).filter(F.col("measure").isin(*feats)).distinct()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.quality_report(common.cleaned(spark, data_dir), reported_features(spark, data_dir))
