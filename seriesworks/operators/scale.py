"""Scaling of each machine's features: robust, min-max, standard; fitted parameter tables and their use.

Per-series statistics run as window aggregates over (asset, measure), bounded by the hours of one machine. The
fleet-wide (global) robust parameters use ``exact_quantiles``, which never gathers one measure's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.distributed import exact_quantiles
from seriesworks.functions.stats import linear_quantiles, nonzero_or_one

SERIES = ["asset", "measure"]


def scale_robust(df: DataFrame, value: str = "value") -> DataFrame:
    """(x - median) / (q75 - q25) per (asset, measure), a zero spread replaced by one."""
    q = linear_quantiles(value, [0.25, 0.5, 0.75]).over(Window.partitionBy(*SERIES))
    d = df.withColumn("_q", q)
    scaled = (F.col(value) - F.col("_q")[1]) / nonzero_or_one(F.col("_q")[2] - F.col("_q")[0])
    return d.withColumn("scaled", scaled).drop("_q")


def scale_minmax(df: DataFrame, value: str = "value") -> DataFrame:
    """(x - min) / (max - min) per (asset, measure); 0 when the series is constant."""
    w = Window.partitionBy(*SERIES)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    d = df.withColumn("_lo", lo).withColumn("_hi", hi)
    rng = F.col("_hi") - F.col("_lo")
    scaled = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_lo")) / rng)
    return d.withColumn("scaled", scaled).drop("_lo", "_hi")


def scale_standard(df: DataFrame, value: str = "value") -> DataFrame:
    """(x - mean) / population deviation per (asset, measure); 0 when the deviation is 0."""
    w = Window.partitionBy(*SERIES)
    d = df.withColumn("_mu", F.avg(value).over(w)).withColumn("_sd", F.stddev_pop(value).over(w))
    scaled = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(F.col("_sd") == 0, F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_mu")) / F.col("_sd"))
    return d.withColumn("scaled", scaled).drop("_mu", "_sd")


def fit_scalers(clean: DataFrame, split: DataFrame, label: str = "anomaly") -> DataFrame:
    """Robust parameters from normal rows: per machine (any partition) and one global set from train machines.

    ``split`` is (asset, partition); machines missing from it are not used. ``asset`` is null in the global scope.
    """
    normal = clean.filter(F.col(label) == 0).filter(F.col("value").isNotNull()).join(split, "asset", "inner")
    per_asset = (normal.groupBy("asset", "measure")
                 .agg(linear_quantiles("value", [0.25, 0.5, 0.75]).alias("_q"), F.count("value").alias("n_rows"))
                 .select(F.lit("asset").alias("scope"), "asset", "measure", F.col("_q")[1].alias("center"),
                         nonzero_or_one(F.col("_q")[2] - F.col("_q")[0]).alias("scale"), "n_rows"))
    train = normal.filter(F.col("partition") == "train")
    glob = (exact_quantiles(train, ["measure"], "value", [0.25, 0.5, 0.75], ["_q25", "center", "_q75"])
            .select(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("asset"), "measure", "center",
                    nonzero_or_one(F.col("_q75") - F.col("_q25")).alias("scale"), F.col("n").alias("n_rows")))
    return per_asset.unionByName(glob)


def approx_scaler_fit(clean: DataFrame, label: str = "anomaly", accuracy: int = 10000) -> DataFrame:
    """Per-machine robust parameters from sketch quantiles (rank error at most n / accuracy)."""
    normal = clean.filter(F.col(label) == 0).filter(F.col("value").isNotNull())
    return (normal.groupBy("asset", "measure")
            .agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.count("value").alias("n"))
            .select("asset", "measure", F.col("_q")[1].alias("center"),
                    nonzero_or_one(F.col("_q")[2] - F.col("_q")[0]).alias("scale"), "n"))


def with_parameters(df: DataFrame, params: DataFrame) -> DataFrame:
    """Adds ``center`` and ``scale``: the machine's own for the measure, else the global ones; ``scope`` tells which.

    The tables have one row per feature measure, and per machine and measure. Both are small beside the hours, so they are
    broadcast and no hour moves.
    """
    own = F.broadcast(params.filter(F.col("scope") == "asset").select(
        "asset", "measure", F.col("center").alias("_c1"), F.col("scale").alias("_s1")))
    glob = F.broadcast(params.filter(F.col("scope") == "global").select(
        "measure", F.col("center").alias("_c2"), F.col("scale").alias("_s2")))
    d = df.join(own, ["asset", "measure"], "left").join(glob, "measure", "left")
    use_own = F.col("_c1").isNotNull()
    center = F.when(use_own, F.col("_c1")).otherwise(F.col("_c2"))
    scale = F.when(use_own, F.col("_s1")).otherwise(F.col("_s2"))
    scope = F.when(use_own, F.lit("asset")).when(F.col("_c2").isNotNull(), F.lit("global"))
    return d.withColumns({"center": center, "scale": scale, "scope": scope}).drop("_c1", "_s1", "_c2", "_s2")


def apply_scaler(df: DataFrame, params: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``scaled``, the value under its machine's own or the global parameters, and their ``scope``."""
    d = with_parameters(df, params).withColumn("scaled", (F.col(value) - F.col("center")) / F.col("scale"))
    return d.drop("center", "scale")


def drift(normal: DataFrame, params: DataFrame) -> DataFrame:
    """How far the values of each (asset, measure) have moved from the parameters they are scaled with.

    ``shift`` is the distance of their median from the centre and ``spread`` their interquartile range, both in units of the
    scale; null without parameters.
    """
    found = normal.groupBy(*SERIES).agg(F.count("*").alias("n_new"), linear_quantiles("value", [0.25, 0.5, 0.75]).alias("_q"))
    d = with_parameters(found, params)
    return d.select(*SERIES, "scope", "center", "scale", "n_new", F.col("_q")[1].alias("new_median"),
                    ((F.col("_q")[1] - F.col("center")) / F.col("scale")).alias("shift"),
                    ((F.col("_q")[2] - F.col("_q")[0]) / F.col("scale")).alias("spread"))
