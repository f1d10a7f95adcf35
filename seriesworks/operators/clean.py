"""Cleaning of labelled long readings into complete hourly segments.

Rows are long: (asset, measure, ts, value[, anomaly]). After the hourly resample each machine's series is bounded by
the time span (hours x measures), whatever its raw reporting rate, so the per-machine windows below run on
evenly sized groups. All windows are partitioned by ``asset`` or a superset of it, so one hash exchange on ``asset``
serves the whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.config import CONDITION, SPEED, CleanParams
from seriesworks.functions.stats import linear_quantiles, nonzero_or_one
from seriesworks.functions.times import hour_floor, hour_number
from seriesworks.operators.labels import BORDER

UNBOUNDED = Window.unboundedPreceding


def keep_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows of the configured feature measures only."""
    return df.filter(F.col("measure").isin(*features))


def negatives_to_null(df: DataFrame) -> DataFrame:
    """Negative readings (including the error codes -1 and -9999) become missing."""
    return df.withColumn("value", F.when(F.col("value") < 0, F.lit(None).cast("double")).otherwise(F.col("value")))


def by_asset(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by machine once, for the chain of per-machine windows that follows.

    The number of partitions is given, by default the session's, so that adaptive execution does not put a few large machines
    and many windows into a handful of tasks. A large fleet needs more, as each task holds its machines in memory.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "asset")


def hourly_means(df: DataFrame, label: str | None = "anomaly", partitions: int | None = None) -> DataFrame:
    """One row per (asset, measure, hour ``_h``) with readings: their mean and, with a label, the mean label of the machine's
    distinct reading times in that hour. Partitioned by machine.

    Reading times are kept apart only where they matter: in the hours that ``at_border`` marks, or in all hours of rows
    without that column.
    """
    d = df.withColumn("_h", hour_floor("ts"))
    if not label:
        return by_asset(d.groupBy("asset", "measure", "_h").agg(F.avg("value").alias("value")), partitions)
    time = F.when(F.col(BORDER), F.col("ts")) if BORDER in df.columns else F.col("ts")
    parts = by_asset(d.groupBy("asset", "measure", "_h", time.alias("_t")).agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n"), F.max(label).cast("double").alias(label)), partitions)
    # Several measures share a reading time, which counts once.
    first = F.row_number().over(Window.partitionBy("asset", "_h", "_t").orderBy("measure")) == 1
    mean = F.avg(F.when(F.col("_first"), F.col(label))).over(Window.partitionBy("asset", "_h"))
    return (parts.withColumn("_first", first).withColumn(label, mean).groupBy("asset", "measure", "_h")
            .agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("value"), F.max(label).alias(label)))


def resample_hourly(df: DataFrame, label: str | None = "anomaly", partitions: int | None = None) -> DataFrame:
    """Hourly means on a complete grid from each machine's first to last hour, every measure at every hour.

    Each hour with readings also gives the empty ones up to the next, so the raw rows are read once and the grid needs no
    join. The label of an hour is the mean over the machine's distinct reading times in it, null if it has none. The result
    is partitioned by machine, into ``partitions``.
    """
    series, machine = Window.partitionBy("asset", "measure").orderBy("_h"), Window.partitionBy("asset")
    d = (hourly_means(df, label, partitions).withColumn("_lo", F.min("_h").over(machine)).withColumn("_hi", F.max("_h").over(machine))
         .withColumn("_before", F.lag("_h").over(series)).withColumn("_next", F.lead("_h").over(series)))
    since = F.when(F.col("_before").isNull(), F.col("_lo")).otherwise(F.col("_h"))
    until = F.when(F.col("_next").isNull(), F.col("_hi")).otherwise(F.col("_next") - F.expr("INTERVAL 1 HOUR"))
    d = d.withColumn("ts", F.explode(F.sequence(since, until, F.expr("INTERVAL 1 HOUR"))))
    own = F.col("ts") == F.col("_h")
    d = d.withColumn("value", F.when(own, F.col("value")))
    if label:
        d = d.withColumn(label, F.max(F.when(own, F.col(label))).over(Window.partitionBy("asset", "ts")))
    return d.select("asset", "measure", "ts", "value", *([label] if label else []))


def outlier_departure(df: DataFrame, window: int = 5) -> DataFrame:
    """Adds ``departure``: how far the robust z-score of a value lies from the trailing rolling median of z.

    That is the highest threshold at which the value counts as an outlier. z uses the whole (asset, measure) series; the
    rolling frame is the current and ``window``-1 preceding rows and must hold ``window`` non-null z values, else the
    departure is null.
    """
    # Both windows use the same partition and order, so one sort serves them; the whole-series quantiles take a
    # full frame.
    series = Window.partitionBy("asset", "measure").orderBy("ts")
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    q = linear_quantiles("value", [0.25, 0.5, 0.75]).over(whole)
    z = (F.col("value") - F.col("_q")[1]) / nonzero_or_one(F.col("_q")[2] - F.col("_q")[0])
    frame = series.rowsBetween(-(window - 1), 0)
    out = (df.withColumn("_q", q).withColumn("_z", z)
           .withColumn("_n", F.count("_z").over(frame))
           .withColumn("_m", F.percentile("_z", F.lit(0.5)).over(frame)))
    full = F.when(F.col("_n") == window, F.abs(F.col("_z") - F.col("_m")))
    return out.withColumn("departure", full).drop("_q", "_z", "_n", "_m")


def drop_departures(df: DataFrame, threshold: float) -> DataFrame:
    """Values whose ``departure`` is ``threshold`` or more become null."""
    bad = F.coalesce(F.col("departure") >= threshold, F.lit(False))
    return df.withColumn("value", F.when(~bad, F.col("value"))).drop("departure")


def outliers_to_null(df: DataFrame, window: int = 5, threshold: float = 99999.0) -> DataFrame:
    """Null values that depart by ``threshold`` or more from the trailing rolling median (see :func:`outlier_departure`)."""
    return drop_departures(outlier_departure(df, window), threshold)


def _has_data(label: str | None) -> Column:
    c = F.col("value").isNotNull()
    if label:
        c = c | F.col(label).isNotNull()
    return c


def split_long_gaps(df: DataFrame, threshold: int = 48, label: str | None = "anomaly") -> DataFrame:
    """Cut each machine's hourly series at runs of >= ``threshold`` empty hours, dropping those runs and the empty
    hours at either end; ``segment_id`` numbers the segments 0, 1, ... in time order.

    An hour is empty when all its measure values (and the label) are null. Gap-and-island on the hour number:
    the previous and next non-empty hour of every row come from range frames, so no row-level self join is needed.
    """
    line = Window.partitionBy("asset").orderBy("_hn")
    # The hour's rows are the peers of the current row in the machine's hour order, so the same sort serves this
    # frame and the running frames below.
    d = (df.withColumn("_hn", hour_number("ts"))
         .withColumn("_full", F.max(_has_data(label).cast("int")).over(line.rangeBetween(0, 0))))
    data_hour = F.when(F.col("_full") == 1, F.col("_hn"))
    # Both frames grow from the start of their ordering, which Spark evaluates in one pass; a frame running to
    # the unbounded end would be recomputed for every row.
    back = Window.partitionBy("asset").orderBy(F.desc("_hn"))
    d = (d.withColumn("_prev", F.max(data_hour).over(line.rangeBetween(UNBOUNDED, -1)))
         .withColumn("_next", F.min(data_hour).over(back.rangeBetween(UNBOUNDED, -1))))
    gap_before = F.col("_hn") - F.col("_prev") - 1
    keep = (F.col("_full") == 1) | (F.col("_prev").isNotNull() & F.col("_next").isNotNull()
                                     & (F.col("_next") - F.col("_prev") - 1 < threshold))
    start = (F.col("_full") == 1) & (F.col("_prev").isNull() | (gap_before >= threshold))
    kept = (d.filter(keep)
            .withColumn("_seg", F.max(F.when(start, F.col("_hn"))).over(line.rangeBetween(UNBOUNDED, 0))))
    seg = (F.dense_rank().over(Window.partitionBy("asset").orderBy("_seg")) - 1).cast("int")
    cols = ["asset", "segment_id", "measure", "ts", "value"] + ([label] if label else [])
    return kept.withColumn("segment_id", seg).select(*cols)


def null_when_idle(df: DataFrame, speed: str = SPEED, condition: str = CONDITION) -> DataFrame:
    """The condition reading becomes null in hours whose speed is exactly zero."""
    spd = F.max(F.when(F.col("measure") == speed, F.col("value"))).over(Window.partitionBy("asset", "ts"))
    idle = (F.col("measure") == condition) & (spd == 0)
    return df.withColumn("value", F.when(idle, F.lit(None).cast("double")).otherwise(F.col("value")))


def _series() -> Window:
    return Window.partitionBy("asset", "segment_id", "measure").orderBy("ts")


def forward_fill(df: DataFrame, measures: tuple[str, ...] = (CONDITION,)) -> DataFrame:
    """Nulls of the given measures take the latest earlier non-null value of their segment."""
    last = F.last("value", ignorenulls=True).over(_series().rowsBetween(UNBOUNDED, 0))
    target = F.col("measure").isin(*measures) & F.col("value").isNull()
    return df.withColumn("value", F.when(target, last).otherwise(F.col("value")))


def impute(df: DataFrame, window: int = 48, min_periods: int = 1, centered: bool = True,
           exclude: tuple[str, ...] = (CONDITION,), label: str | None = "anomaly") -> DataFrame:
    """Fill nulls with the mean of a rolling frame of the input values within each segment.

    Centred: rows i-(w-1-f) .. i+f with f = (w-1)//2 (one more row before than after for even w).
    Trailing: rows i-w .. i-1 (the current row excluded). A fill needs ``min_periods`` non-null values in the frame.
    The label is filled the same way; it is equal across measures of an hour and every measure of a segment
    covers the same hours, so each measure's frame yields the same label fill.
    """
    if centered:
        after = (window - 1) // 2
        frame = _series().rowsBetween(-(window - 1 - after), after)
    else:
        frame = _series().rowsBetween(-window, -1)

    def filled(c: str) -> Column:
        ok = F.count(c).over(frame) >= min_periods
        return F.when(F.col(c).isNull() & ok, F.avg(c).over(frame)).otherwise(F.col(c))

    out = df.withColumn("value", F.when(~F.col("measure").isin(*exclude), filled("value")).otherwise(F.col("value")))
    if label:
        out = out.withColumn(label, filled(label))
    return out


def fill_constant(df: DataFrame, value: float = -1.0, measures: tuple[str, ...] = (CONDITION,)) -> DataFrame:
    """Nulls of the given measures left after imputation get a constant marker."""
    target = F.col("measure").isin(*measures) & F.col("value").isNull()
    return df.withColumn("value", F.when(target, F.lit(float(value))).otherwise(F.col("value")))


def round_half_even(df: DataFrame, measures: tuple[str, ...] = (CONDITION,), label: str | None = "anomaly") -> DataFrame:
    """The condition reading and the label rounded to whole numbers, halves to even."""
    out = df.withColumn("value", F.when(F.col("measure").isin(*measures), F.bround("value", 0))
                        .otherwise(F.col("value")))
    if label:
        out = out.withColumn(label, F.bround(label, 0).cast("int"))
    return out


def drop_incomplete(df: DataFrame, label: str | None = "anomaly") -> DataFrame:
    """Keep an (asset, ts) only if none of its measure rows is null and its label is present."""
    bad = F.col("value").isNull()
    if label:
        bad = bad | F.col(label).isNull()
    worst = F.max(bad.cast("int")).over(Window.partitionBy("asset", "ts"))
    return df.withColumn("_bad", worst).filter(F.col("_bad") == 0).drop("_bad")


def clean_series(labelled: DataFrame, features: list[str], params: CleanParams = CleanParams(),
                 label: str | None = "anomaly", partitions: int | None = None) -> DataFrame:
    """The whole cleaning chain: features, negatives, hourly resample, outliers, gaps, idle condition,
    forward fill, imputation, constant fill, rounding, completeness."""
    d = resample_hourly(negatives_to_null(keep_features(labelled, features)), label, partitions)
    return clean_hours(outliers_to_null(d, params.outlier_window, params.outlier_threshold), params, label)


def clean_hours(d: DataFrame, params: CleanParams = CleanParams(), label: str | None = "anomaly") -> DataFrame:
    """The steps of the cleaning chain that follow the removal of outliers, over hourly rows."""
    d = split_long_gaps(d, params.gap_threshold, label)
    d = forward_fill(null_when_idle(d))
    d = impute(d, params.impute_window, params.impute_min_periods, params.impute_centered, label=label)
    d = round_half_even(fill_constant(d, params.condition_fill), label=label)
    return drop_incomplete(d, label)


def normal_only(df: DataFrame, label: str = "anomaly") -> DataFrame:
    """Rows labelled normal (0)."""
    return df.filter(F.col(label) == 0)


def split_training_series(df: DataFrame) -> DataFrame:
    """Number the runs of consecutive hours within each segment (``run_id`` 0, 1, ... in time order)."""
    seg = Window.partitionBy("asset", "segment_id")
    d = df.withColumn("_hn", hour_number("ts"))
    d = d.withColumn("_island", F.col("_hn") - F.dense_rank().over(seg.orderBy("_hn")))
    return d.withColumn("run_id", (F.dense_rank().over(seg.orderBy("_island")) - 1).cast("int")).drop("_hn", "_island")


def series_range_tag(clean: DataFrame) -> DataFrame:
    """Per segment its first and last hour and the ``YYYYMMDD-YYYYMMDD`` tag naming its output."""
    from seriesworks.functions.text import range_tag
    return (clean.groupBy("asset", "segment_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("tag", range_tag("first_ts", "last_ts"))
            .withColumn("name", F.concat_ws("_", "asset", "tag")))


def quality_report(clean: DataFrame, reported: DataFrame) -> DataFrame:
    """Missing values left per machine and feature measure, and whether the machine's cleaned series is empty.

    ``reported`` holds the distinct (asset, measure) feature pairs present in the raw readings.
    """
    counts = (clean.groupBy("asset", "measure")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")))
    present = clean.select("asset").distinct().withColumn("_has", F.lit(True))
    out = reported.join(counts, ["asset", "measure"], "left").join(present, "asset", "left")
    return out.select("asset", "measure",
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
                      F.col("_has").isNull().alias("empty"))


def empty_machines(clean: DataFrame, assets: DataFrame) -> DataFrame:
    """Machines with readings whose cleaned series came out empty."""
    return assets.select("asset").distinct().join(clean.select("asset").distinct(), "asset", "left_anti")
