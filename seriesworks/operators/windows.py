"""Forecast labels and look-back windows over each (asset, segment) hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.times import hour_number

SEGMENT = ["asset", "segment_id"]


def drop_ambiguous_tail(df: DataFrame, lookahead: int = 24, label: str = "anomaly", keys: list[str] = SEGMENT) -> DataFrame:
    """Drop rows among the last ``lookahead`` of a series whose label and all later labels are 0."""
    if lookahead <= 0:
        return df
    back = Window.partitionBy(*keys).orderBy(F.desc("ts"))
    later = F.max(label).over(back.rowsBetween(Window.unboundedPreceding, 0))
    from_end = F.row_number().over(back)
    d = df.withColumn("_later", later).withColumn("_from_end", from_end)
    return d.filter(~((F.col("_from_end") <= lookahead) & (F.col("_later") == 0))).drop("_later", "_from_end")


def curve_shift(df: DataFrame, lookahead: int = 24, label: str = "anomaly", drop_anomalous: bool = True,
                keys: list[str] = SEGMENT) -> DataFrame:
    """``forecast`` = 1 if a row of the series within [ts, ts + lookahead hours] has label 1 (time based)."""
    w = Window.partitionBy(*keys).orderBy("_hn").rangeBetween(0, lookahead)
    d = df.withColumn("_hn", hour_number("ts")).withColumn("forecast", F.max(label).over(w).cast("int"))
    if drop_anomalous:
        d = d.filter(F.col(label) != 1)
    return d.drop("_hn")


def hour_vectors(scaled: DataFrame, value: str = "scaled", keys: list[str] = SEGMENT, label: str | None = None) -> DataFrame:
    """One row per hour: the machine's measures sorted by name and their values in that order, and the hour's ``label``."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("measure"), F.col(value).alias("v"))))
    labels = [label] if label else []
    return (scaled.groupBy(*keys, "ts").agg(pairs.alias("_p"), *[F.max(c).alias(c) for c in labels])
            .select(*keys, "ts", F.transform("_p", lambda x: x["measure"]).alias("measures"),
                    F.transform("_p", lambda x: x["v"]).alias("vector"), *labels))


STATISTICS = ["rolling_median_diff", "rolling_iqr_diff"]


def statistical_vectors(df: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """One row per hour: the machine's scaled values sorted by measure, then each rolling statistic in that order."""
    d = df.groupBy(*keys, "ts").agg(F.sort_array(F.collect_list(F.struct("measure", "scaled", *STATISTICS))).alias("_p"))
    names = [F.col("_p.measure"), *[F.transform("_p.measure", lambda m: F.concat(m, F.lit(f"_{s}"))) for s in STATISTICS]]
    return d.select(*keys, "ts", F.flatten(F.array(*names)).alias("measures"),
                    F.flatten(F.array(*[F.col(f"_p.{c}") for c in ("scaled", *STATISTICS)])).alias("vector"))


def sliding_windows(vectors: DataFrame, lookback: int = 336, keys: list[str] = SEGMENT, label: str | None = None) -> DataFrame:
    """One window per hour from the ``lookback``-th on: that hour's and the previous ``lookback``-1 vectors.

    ``label`` names a column of the hours that each window takes from its last one. A window is hundreds of times the size of
    an hour, so labels belong to the hours before the windows are formed, not joined to them afterwards.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    frame = w.rowsBetween(-(lookback - 1), 0)
    d = (vectors.withColumn("_rn", F.row_number().over(w))
         .withColumn("window", F.collect_list("vector").over(frame))
         .withColumn("start_ts", F.first("ts").over(frame)))
    return d.filter(F.col("_rn") >= lookback).select(*keys, F.col("ts").alias("end_ts"), "start_ts", "measures",
                                                    "window", *([label] if label else []))


def min_length_filter(hours: DataFrame, lookback: int = 336, statistical_window: int = 0,
                      keys: list[str] = SEGMENT) -> DataFrame:
    """Hours per series and whether the series is long enough (``lookback + statistical_window``)."""
    return (hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("kept", F.col("n_rows") >= lookback + statistical_window))


def align_scores(hours: DataFrame, window_scores: DataFrame, score: str = "error", keys: list[str] = SEGMENT) -> DataFrame:
    """Window scores attached to each series hour at the window's last hour; other hours get null."""
    s = window_scores.select(*keys, F.col("end_ts").alias("ts"), score)
    return hours.join(s, keys + ["ts"], "left")
