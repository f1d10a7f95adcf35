"""Shared first stages of the jobs: clean readings, annotation intervals, labelled and cleaned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS, Settings
from seriesworks.functions.times import parse_day_first
from seriesworks.operators import clean, labels
from seriesworks.session import MOST_READINGS_PER_TASK, READINGS_PER_TASK, partitions_for
from seriesworks.sources import annotations as ann
from seriesworks.sources import readings as rd
from seriesworks.sources.tables import read_table


def feature_measures(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the model features from the measure catalogue (a fixed table of 18 rows)."""
    rows = read_table(spark, data_dir, "measure_catalog").filter(F.col("is_feature")).select("measure").collect()
    return sorted(r["measure"] for r in rows)


def reading_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Into how many partitions jobs over the readings cut them; the row count comes from the files' footers."""
    return partitions_for(read_table(spark, data_dir, "sensor_readings"), READINGS_PER_TASK, MOST_READINGS_PER_TASK)


def machine_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Into how many partitions jobs over whole machines cut the fleet."""
    return partitions_for(read_table(spark, data_dir, "sensor_readings"))


def readings(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Clean readings of ``raw``, by default the whole table of readings."""
    raw = raw if raw is not None else read_table(spark, data_dir, "sensor_readings")
    return rd.ingest_readings(raw, read_table(spark, data_dir, "measure_catalog"), reading_partitions(spark, data_dir))


def intervals(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    s = settings.ingest
    return ann.ingest_annotations(read_table(spark, data_dir, "annotations"),
                                  read_table(spark, data_dir, "asset_registry"),
                                  s.asset_timezone, s.annotation_timezone)


def labelled(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS,
             raw: DataFrame | None = None) -> DataFrame:
    cut = parse_day_first(settings.ingest.cut_off_date)
    return labels.label_readings(readings(spark, data_dir, raw), intervals(spark, data_dir, settings), cut)


def labelled_for_hours(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS,
                       raw: DataFrame | None = None) -> DataFrame:
    """Labelled readings that also say whether an anomaly starts or ends in their hour, as the hourly resample wants."""
    return labels.mark_border_hours(labelled(spark, data_dir, settings, raw), intervals(spark, data_dir, settings))


def unlabelled(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Inference ingest: ignore and cut-off filters, no labels."""
    cut = parse_day_first(settings.ingest.cut_off_date)
    r = labels.cutoff_filter(readings(spark, data_dir).select("asset", "measure", "ts", "value"), cut)
    return labels.ignore_filter(r, intervals(spark, data_dir, settings))


def hourly(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Labelled feature readings on the hourly grid, partitioned by machine."""
    feats = feature_measures(spark, data_dir)
    d = clean.negatives_to_null(clean.keep_features(labelled_for_hours(spark, data_dir, settings), feats))
    return clean.resample_hourly(d, partitions=machine_partitions(spark, data_dir))


def segmented(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = settings.clean
    d = clean.outliers_to_null(hourly(spark, data_dir, settings), c.outlier_window, c.outlier_threshold)
    return clean.split_long_gaps(d, c.gap_threshold)


def cleaned(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS,
            raw: DataFrame | None = None) -> DataFrame:
    return clean.clean_series(labelled_for_hours(spark, data_dir, settings, raw), feature_measures(spark, data_dir),
                              settings.clean, partitions=machine_partitions(spark, data_dir))


def cleaned_unlabelled(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return clean.clean_series(unlabelled(spark, data_dir, settings), feature_measures(spark, data_dir),
                              settings.clean, label=None, partitions=machine_partitions(spark, data_dir))
