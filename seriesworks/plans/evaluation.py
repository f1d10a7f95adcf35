"""Evaluation jobs: hourly scores against annotated truth, per machine and partition, and threshold choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.operators import evaluate as ev
from seriesworks.operators import scores as sc
from seriesworks.plans import common, ingest, scoring
from seriesworks.plans.scoring import latest, with_partition
from seriesworks.session import materialize
from seriesworks.sources.tables import save_report

M = DEFAULTS.model


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest hourly scores with floored truth and prediction."""
    return ev.truth_and_pred(latest(spark, data_dir), common.intervals(spark, data_dir), M.threshold)


def saved_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same hours, saved once for jobs that go through them several times."""
    return materialize(hours(spark, data_dir))


def partition_hours(spark: SparkSession, data_dir: str, only: str | None = None) -> DataFrame:
    """Saved hours of the machines in the split manifest, with their partition; of one partition if named."""
    d = with_partition(hours(spark, data_dir), spark, data_dir)
    return materialize(d.filter(F.col("partition") == only) if only else d)


def pointwise_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pointwise_metrics(hours(spark, data_dir))


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.label_segments(saved_hours(spark, data_dir))


def overlap_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overlap_confusion(saved_hours(spark, data_dir))


def overlap_true_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overlap_true_negatives(saved_hours(spark, data_dir))


def overlap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overlap_metrics(saved_hours(spark, data_dir))


def evaluate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pointwise and overlap metrics per partition and machine; with ``out_dir`` they are written there, to ``evaluation``."""
    return save_report(ev.evaluation_table(partition_hours(spark, data_dir)), out_dir, "evaluation")


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.partition_summary(materialize(evaluate_scores(spark, data_dir)))


def top_bottom_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_bottom_assets(evaluate_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(partition_hours(spark, data_dir, "val"), M.terminating_recall)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(threshold_sweep(spark, data_dir), M.max_fpr, M.threshold)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_curve(partition_hours(spark, data_dir))


def anomaly_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = sc.daily_report(latest(spark, data_dir), M.threshold)
    return ev.anomaly_spans(hours(spark, data_dir), daily)


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every annotated anomaly whether the hourly scores warned of it, and how far ahead."""
    current = ingest.upsert_annotations(spark, data_dir).filter("kind = 'ANOMALY' AND end_ts >= start_ts")
    return ev.alert_lead_times(current, scoring.inference_report(spark, data_dir))
