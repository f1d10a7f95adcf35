"""Jobs over the hourly model scores: predictions, daily roll-up, profiles and fleet alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.operators import scores as sc
from seriesworks.sources.tables import read_table, save_report

THRESHOLD = DEFAULTS.model.threshold


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.latest_scores(read_table(spark, data_dir, "model_scores"))


def with_partition(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of machines listed in the split manifest, with their partition."""
    return df.join(read_table(spark, data_dir, "split_manifest"), "asset", "inner")


def binarize_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.binarize_scores(read_table(spark, data_dir, "model_scores"), THRESHOLD)


def floor_non_operating(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.floor_non_operating(read_table(spark, data_dir, "model_scores"), THRESHOLD)


def daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions by machine and day; with ``out_dir`` they are written there, to ``daily_report``."""
    return save_report(sc.daily_report(latest(spark, data_dir), THRESHOLD), out_dir, "daily_report")


def inference_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions by machine and hour; with ``out_dir`` they are written there, to ``inference_report``."""
    report = sc.inference_report(latest(spark, data_dir), THRESHOLD, DEFAULTS.model.lookahead)
    return save_report(report, out_dir, "inference_report")


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = with_partition(latest(spark, data_dir).filter(F.col("score").isNotNull()), spark, data_dir)
    return sc.error_profile(scored)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.approx_score_quantiles(latest(spark, data_dir))


def site_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.site_daily_alerts(daily_report(spark, data_dir), read_table(spark, data_dir, "asset_registry"))
