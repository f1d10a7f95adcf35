"""Labelling readings from annotation intervals; ignore and cut-off filters.

Annotations are few beside the readings, a handful for each machine, so what is made of them is broadcast. A shuffle of the
readings by machine would send all those of a machine that reports far more often than the rest to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.config import ANOMALY, IGNORE
from seriesworks.functions.times import hour_floor, ntz

# Column that marks readings in an hour with a border between normal and anomalous time.
BORDER = "at_border"


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """Union of each asset's closed intervals as disjoint (asset, start_ts, end_ts); empty intervals dropped.

    Annotation tables are small (a few rows per machine), so ordering each machine's intervals is cheap.
    """
    iv = intervals.filter(F.col("start_ts") <= F.col("end_ts")).select("asset", "start_ts", "end_ts")
    w = Window.partitionBy("asset").orderBy("start_ts", "end_ts")
    reach = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (iv.withColumn("_new", F.when(reach.isNull() | (F.col("start_ts") > reach), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy("asset", "_island")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
            .drop("_island"))


def flag_in_intervals(df: DataFrame, intervals: DataFrame, flag: str = "anomaly", ts: str = "ts") -> DataFrame:
    """Adds ``flag`` = 1 where ``ts`` lies in some interval of the row's asset (ends inclusive), else 0.

    Intervals are first merged into disjoint ones, so a row matches at most one and is never repeated. The join key is
    (asset, day): each merged interval is expanded to the days it touches, so a row is compared with those of its day only.
    """
    iv = (merged_intervals(intervals)
          .select(F.col("asset").alias("_a"), F.col("start_ts").alias("_s"), F.col("end_ts").alias("_e"),
                  F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("_d")))
    keyed = df.withColumn("_day", F.to_date(ts))
    cond = ((keyed["asset"] == iv["_a"]) & (keyed["_day"] == iv["_d"])
            & (keyed[ts] >= iv["_s"]) & (keyed[ts] <= iv["_e"]))
    out = keyed.join(F.broadcast(iv), cond, "left")
    return out.withColumn(flag, F.when(F.col("_a").isNotNull(), 1).otherwise(0)).drop("_a", "_s", "_e", "_d", "_day")


def label_intervals(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """``anomaly`` 1 for readings inside an ANOMALY interval of their machine, else 0."""
    return flag_in_intervals(readings, intervals.filter(F.col("kind") == ANOMALY), "anomaly")


def mark_border_hours(labelled: DataFrame, intervals: DataFrame) -> DataFrame:
    """Adds ``at_border``: whether an ANOMALY interval of the machine starts or ends in the reading's hour.

    In all other hours every reading of the machine has the same label.
    """
    merged = merged_intervals(intervals.filter(F.col("kind") == ANOMALY))
    hours = merged.select("asset", F.explode(F.array(hour_floor("start_ts"), hour_floor("end_ts"))).alias("_hour")).distinct()
    marks = F.broadcast(hours.withColumn("_b", F.lit(True)))
    out = labelled.withColumn("_hour", hour_floor("ts")).join(marks, ["asset", "_hour"], "left")
    return out.withColumn(BORDER, F.col("_b").isNotNull()).drop("_hour", "_b")


def ignore_cuts(intervals: DataFrame) -> DataFrame:
    """Per asset with IGNORE records: the latest end, before which all its data is discarded."""
    return (intervals.filter(F.col("kind") == IGNORE)
            .groupBy("asset").agg(F.max("end_ts").alias("_cut")))


def ignore_filter(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop each machine's readings up to (and at) the end of its latest IGNORE record."""
    cuts = ignore_cuts(intervals)
    out = readings.join(F.broadcast(cuts), "asset", "left")
    return out.filter(F.col("_cut").isNull() | (F.col("ts") > F.col("_cut"))).drop("_cut")


def cutoff_filter(readings: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Keep readings strictly after the cut-off time (a literal, so it reaches the scan as a pushed filter)."""
    return readings.filter(F.col("ts") > ntz(cut_off))


def annotation_out_of_range(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """ANOMALY intervals starting before a machine's first reading or ending after its last."""
    span = (readings.filter(F.col("ts").isNotNull()).groupBy("asset")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    an = intervals.filter(F.col("kind") == ANOMALY).select("asset", "start_ts", "end_ts")
    j = an.join(span, "asset", "inner")
    return (j.withColumn("starts_early", F.col("start_ts") < F.col("first_ts"))
            .withColumn("ends_late", F.col("end_ts") > F.col("last_ts"))
            .filter(F.col("starts_early") | F.col("ends_late"))
            .select("asset", "start_ts", "end_ts", "first_ts", "last_ts", "starts_early", "ends_late"))


def label_readings(readings: DataFrame, intervals: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Training ingest: cut-off filter, ignore filter, then interval labels."""
    kept = ignore_filter(cutoff_filter(readings.select("asset", "measure", "ts", "value"), cut_off), intervals)
    return label_intervals(kept, intervals).select("asset", "measure", "ts", "value", "anomaly")


def reading_labels(readings: DataFrame, intervals: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """The label of each distinct (asset, ts) that the filters of :func:`label_readings` keep."""
    times = readings.select("asset", "ts").distinct()
    kept = ignore_filter(cutoff_filter(times, cut_off), intervals)
    return label_intervals(kept, intervals).select("asset", "ts", "anomaly")


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Reading times whose label differs, null where a labelling drops the reading."""
    both = old.withColumnRenamed("anomaly", "old_anomaly").join(new.withColumnRenamed("anomaly", "new_anomaly"), ["asset", "ts"], "full")
    return both.filter(~F.col("old_anomaly").eqNullSafe(F.col("new_anomaly"))).select("asset", "ts", "old_anomaly", "new_anomaly")
