"""Ingest jobs: readings, annotations, labels and filters over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import DEFAULTS
from seriesworks.functions.text import application_of, asset_from_stem, file_stem
from seriesworks.functions.times import parse_day_first
from seriesworks.operators import labels
from seriesworks.plans import common
from seriesworks.sources import annotations as ann
from seriesworks.sources import readings as rd
from seriesworks.sources.tables import read_table


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, de-duplicated long readings table: one row per (asset, measure, ts).

    With ``out_dir`` the table is written there as ``readings``, rows without a time as ``quarantine``, and their numbers,
    counted while writing, as ``counts``.
    """
    if not out_dir:
        return common.readings(spark, data_dir)
    raw, seen = read_table(spark, data_dir, "sensor_readings"), Observation()
    watched = raw.observe(seen, F.count("*").alias("n_rows"), F.count_if(F.col("ts").isNull()).alias("n_quarantined"))
    common.readings(spark, data_dir, watched).write.parquet(os.path.join(out_dir, "readings"))
    counts = seen.get
    # The files' statistics let this read skip everything that has no row without a time.
    rd.quarantined(raw).write.parquet(os.path.join(out_dir, "quarantine"))
    spark.createDataFrame([counts], "n_rows long, n_quarantined long").write.parquet(os.path.join(out_dir, "counts"))
    return spark.read.parquet(os.path.join(out_dir, "readings"))


def combine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export files of each machine stacked, duplicates kept, with the date range of each file."""
    return rd.combine_files(read_table(spark, data_dir, "sensor_readings"))


def combine_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings of each export file as one wide frame with a column per measure of the catalogue."""
    names = sorted(r["measure"] for r in read_table(spark, data_dir, "measure_catalog").select("measure").collect())
    return rd.combine_measures(read_table(spark, data_dir, "sensor_readings"), names)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion lag per machine and day of reading."""
    return rd.late_arrival_report(read_table(spark, data_dir, "sensor_readings"))


def annotations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOMALY and IGNORE sheet rows with local start and end timestamps."""
    return ann.scan(read_table(spark, data_dir, "annotations")).select(
        "annotation_id", "sheet", "sheet_row", "asset", "kind", "start_local", "end_local")


def annotation_tz_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation sheet rows with times moved from the annotators' zone (UTC+8) to UTC."""
    s = DEFAULTS.ingest
    scanned = ann.scan(read_table(spark, data_dir, "annotations"))
    return ann.tz_shift(scanned, s.asset_timezone, s.annotation_timezone).select(
        "annotation_id", "sheet", "sheet_row", "asset", "kind", "start_ts", "end_ts")


def ingest_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC annotation intervals of registry machines across all sheets."""
    return common.intervals(spark, data_dir)


def upsert_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current interval table after merging the sheets in date order, one row per annotation id."""
    s = DEFAULTS.ingest
    return ann.current_intervals(read_table(spark, data_dir, "annotations"),
                                 read_table(spark, data_dir, "asset_registry"),
                                 s.asset_timezone, s.annotation_timezone)


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine with readings, its application from the name and from the registry, and its row count."""
    raw = read_table(spark, data_dir, "sensor_readings")
    reg = read_table(spark, data_dir, "asset_registry").select(
        "asset", F.col("application").alias("registry_application"), F.lit(True).alias("_in"))
    counts = raw.groupBy("asset").agg(F.count(F.lit(1)).alias("n_readings"))
    out = counts.join(reg, "asset", "left")
    return out.select("asset", application_of("asset").alias("application"), "registry_application",
                      F.coalesce("_in", F.lit(False)).alias("in_registry"), "n_readings")


def asset_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine name recovered from each export file name, and whether it matches the rows' machine."""
    raw = read_table(spark, data_dir, "sensor_readings")
    per_file = raw.groupBy("source_file").agg(F.collect_set("asset").alias("_assets"))
    stem = file_stem("source_file")
    out = per_file.select("source_file", stem.alias("stem"), "_assets")
    out = out.withColumn("asset_name", asset_from_stem("stem"))
    matches = (F.size("_assets") == 1) & (F.element_at("_assets", 1) == F.col("asset_name"))
    return out.select("source_file", "stem", "asset_name", matches.alias("matches"))


def extract_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application type of every machine name in the readings and the annotations, as typed."""
    names = (read_table(spark, data_dir, "sensor_readings").select("asset")
             .union(read_table(spark, data_dir, "annotations").select("asset")).distinct())
    return names.select("asset", application_of("asset").alias("application"))


def label_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading labelled 1 inside an ANOMALY interval of its machine, else 0."""
    r = common.readings(spark, data_dir).select("asset", "measure", "ts", "value")
    return labels.label_intervals(r, common.intervals(spark, data_dir))


def ignore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings after the end of each machine's latest IGNORE record."""
    r = common.readings(spark, data_dir).select("asset", "measure", "ts", "value")
    return labels.ignore_filter(r, common.intervals(spark, data_dir))


def cutoff_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings after the cut-off date."""
    r = common.readings(spark, data_dir).select("asset", "measure", "ts", "value")
    return labels.cutoff_filter(r, parse_day_first(DEFAULTS.ingest.cut_off_date))


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ingest: cut-off and ignore filters, then interval labels."""
    return common.labelled(spark, data_dir)


def annotation_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOMALY intervals reaching outside their machine's first and last reading."""
    return labels.annotation_out_of_range(common.intervals(spark, data_dir),
                                          read_table(spark, data_dir, "sensor_readings"))


def relabel_with_new_sheet(spark: SparkSession, data_dir: str, previous_dir: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Every reading time whose label changes with the latest annotation sheet.

    ``previous_dir`` is the ``out_dir`` of the last relabelling; without one, the old labels are made from the earlier sheets.
    With ``out_dir`` the labelled readings are written there as they are now.
    """
    cut, settings = parse_day_first(DEFAULTS.ingest.cut_off_date), DEFAULTS.ingest
    sheets, registry = read_table(spark, data_dir, "annotations"), read_table(spark, data_dir, "asset_registry")

    def intervals(rows: DataFrame) -> DataFrame:
        return ann.current_intervals(rows, registry, settings.asset_timezone, settings.annotation_timezone)

    readings = common.readings(spark, data_dir)
    new = intervals(sheets)
    if out_dir:
        labels.label_readings(readings, new, cut).write.parquet(out_dir)
    if previous_dir:
        old = spark.read.parquet(previous_dir).select("asset", "ts", "anomaly").distinct()
    else:
        latest = sheets.agg(F.max(ann.sheet_date(F.col("sheet"))).alias("_latest"))
        earlier = sheets.join(F.broadcast(latest), ann.sheet_date(F.col("sheet")) < F.col("_latest")).drop("_latest")
        old = labels.reading_labels(readings, intervals(earlier), cut)
    return labels.label_changes(old, labels.reading_labels(readings, new, cut))
