"""Engineered features: variable-speed and operating flags, application encoding, rolling statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.config import FREQUENCY
from seriesworks.functions.text import application_of


def variable_speed_flag(clean: DataFrame, min_data_points: int = 24, frequency: str = FREQUENCY) -> DataFrame:
    """Per segment: how many frequency values are held for more than ``min_data_points`` hours; flag if over 2."""
    f = clean.filter((F.col("measure") == frequency) & F.col("value").isNotNull())
    per_value = f.groupBy("asset", "segment_id", "value").agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.groupBy("asset", "segment_id").agg(
        F.count(F.when(F.col("_n") > min_data_points, 1)).alias("n_values"))
    return out.select("asset", "segment_id", (F.col("n_values") > 2).cast("int").alias("variable_speed"), "n_values")


def operating_flag(clean: DataFrame, frequency: str = FREQUENCY) -> DataFrame:
    """One row per (asset, ts): the supply frequency and ``operating`` = 0 only where it is exactly 0."""
    hours = clean.groupBy("asset", "segment_id", "ts").agg(
        F.max(F.when(F.col("measure") == frequency, F.col("value"))).alias("frequency"))
    return hours.withColumn("operating", F.when(F.col("frequency") == 0, 0).otherwise(1).cast("int"))


def drop_non_operating(flags: DataFrame) -> DataFrame:
    return flags.filter(F.col("operating") == 1)


def application_vocabulary(assets: DataFrame) -> list[str]:
    """Sorted distinct applications of the given machines: the fitted encoder, one entry per machine type."""
    rows = assets.select(application_of("asset").alias("a")).distinct().collect()
    return sorted(r["a"] for r in rows)


def one_hot_application(assets: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One row per machine and vocabulary entry, ``is_app`` 1 where the machine's application equals it."""
    entries = F.array(*[F.struct(F.lit(v).alias("application"), F.lit(i).alias("position"))
                        for i, v in enumerate(vocabulary)]) if vocabulary else F.array().cast(
        "array<struct<application:string,position:int>>")
    d = assets.select("asset", application_of("asset").alias("_own"), F.explode(entries).alias("_e"))
    return d.select("asset", F.col("_e.application").alias("application"), F.col("_e.position").alias("position"),
                    (F.col("_own") == F.col("_e.application")).cast("int").alias("is_app"))


def engineer_features(clean: DataFrame, vocabulary: list[str], min_data_points: int = 24,
                      label: str | None = "anomaly") -> DataFrame:
    """Per (asset, ts): variable-speed flag of its segment, operating flag, application and whether it is known;
    the label forced to 0 in hours when the machine is not operating."""
    flags = operating_flag(clean)
    if label:
        labels = clean.groupBy("asset", "segment_id", "ts").agg(F.max(label).alias(label))
        flags = flags.join(labels, ["asset", "segment_id", "ts"])
    speed = variable_speed_flag(clean, min_data_points).select("asset", "segment_id", "variable_speed")
    d = flags.join(speed, ["asset", "segment_id"], "left")
    cols = ["asset", "segment_id", "ts",
            F.coalesce("variable_speed", F.lit(0)).cast("int").alias("variable_speed"), "operating",
            application_of("asset").alias("application"),
            application_of("asset").isin(*vocabulary).alias("known_application") if vocabulary
            else F.lit(False).alias("known_application")]
    if label:
        cols.append(F.when(F.col("operating") == 0, 0).otherwise(F.col(label)).cast("int").alias(label))
    return d.select(*cols)


SERIES_KEYS = ["asset", "segment_id", "measure"]


def frame_statistics(frames: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median and interquartile range of each row without its NaN; the quartiles take the midpoint of their neighbours."""
    ordered = np.sort(frames, axis=1)  # NaN goes last
    last = np.maximum((~np.isnan(frames)).sum(axis=1) - 1, 0)

    def at(q: float) -> np.ndarray:
        ends = np.floor(q * last).astype(int), np.ceil(q * last).astype(int)
        low, high = (np.take_along_axis(ordered, i[:, None], axis=1)[:, 0] for i in ends)
        return (low + high) / 2

    return at(0.5), at(0.75) - at(0.25)


def rolling_differences(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How far median and interquartile range of each trailing frame lie from those of the series, NaN until full."""
    values = np.asarray(values, dtype=float)
    out = np.full((2, len(values)), np.nan)
    if len(values) >= window:
        framed = frame_statistics(np.lib.stride_tricks.sliding_window_view(values, window))
        for row, whole, frame in zip(out, frame_statistics(values[None]), framed):
            row[window - 1:] = np.abs(whole - frame)
    return out[0], out[1]


def _rolled(df: DataFrame, window: int, value: str, keys: list[str]) -> DataFrame:
    """The rows with both rolling features and ``_pos``, their place in the series. Each series is read once, as an array
    bounded by its hours, of which only the values go to Python."""

    @F.pandas_udf("struct<rolling_median_diff: array<double>, rolling_iqr_diff: array<double>>")
    def differences(series: pd.Series) -> pd.DataFrame:
        found = [rolling_differences(values, window) for values in series]
        return pd.DataFrame({"rolling_median_diff": [m for m, _ in found], "rolling_iqr_diff": [q for _, q in found]})

    others = [c for c in df.columns if c not in keys and c != "ts"]
    rows = F.array_sort(F.collect_list(F.struct("ts", *others))).alias("_rows")
    series = df.groupBy(*keys).agg(rows).withColumn("_d", differences(F.col(f"_rows.{value}")))
    zipped = F.arrays_zip("_rows", F.col("_d.rolling_median_diff").alias("m"), F.col("_d.rolling_iqr_diff").alias("q"))
    flat = series.select(*keys, F.posexplode(zipped).alias("_pos", "_r"))
    features = [F.when(~F.isnan(f"_r.{c}"), F.col(f"_r.{c}")).alias(name)
                for c, name in (("m", "rolling_median_diff"), ("q", "rolling_iqr_diff"))]
    columns = [F.col(c) if c in keys else F.col(f"_r._rows.{c}").alias(c) for c in df.columns]
    return flat.select(*columns, *features, "_pos")


def rolling_median_diff(df: DataFrame, window: int = 24, value: str = "scaled", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """|median of the whole series - median of the current and ``window``-1 preceding rows|, null until full."""
    return _rolled(df, window, value, keys).drop("rolling_iqr_diff", "_pos")


def rolling_iqr_diff(df: DataFrame, window: int = 24, value: str = "scaled", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """|IQR of the whole series - IQR of the trailing frame|, quantiles by the midpoint rule, null until full."""
    return _rolled(df, window, value, keys).drop("rolling_median_diff", "_pos")


def statistical_features(df: DataFrame, window: int = 24, value: str = "scaled", keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Both rolling features, without the first ``window``-1 rows of each series."""
    return _rolled(df, window, value, keys).filter(F.col("_pos") >= window - 1).drop("_pos")
