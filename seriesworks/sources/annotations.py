"""Annotation sheets: kinds, timestamps, time-zone shift, machine-name matching, sheet-by-sheet merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.config import KINDS
from seriesworks.functions.text import squash_key, trim_ws
from seriesworks.functions.times import add_hours, combine_date_time


def kind_of(description) -> F.Column:
    return F.upper(trim_ws(description))


def scan(annotations: DataFrame, kinds: tuple[str, ...] | None = KINDS) -> DataFrame:
    """Annotation rows with ``kind`` normalised and local start/end timestamps; other kinds dropped if ``kinds``."""
    out = annotations.select(
        "annotation_id", "sheet", "sheet_row",
        trim_ws("asset").alias("asset"),
        kind_of(F.col("description")).alias("kind"),
        combine_date_time("start_date", "start_time").alias("start_local"),
        combine_date_time("end_date", "end_time").alias("end_local"),
        F.col("asset").alias("typed_asset"))
    if kinds is not None:
        out = out.filter(F.col("kind").isin(*kinds))
    return out


def tz_shift(scanned: DataFrame, asset_timezone: int = 0, annotation_timezone: int = 8) -> DataFrame:
    """Local annotation times moved to the readings' time zone."""
    shift = asset_timezone - annotation_timezone
    return (scanned.withColumn("start_ts", add_hours("start_local", shift))
            .withColumn("end_ts", add_hours("end_local", shift)))


def match_registry(df: DataFrame, registry: DataFrame, typed_col: str = "typed_asset") -> DataFrame:
    """Replace the typed machine name by the registry's name equal to it up to case and white space.

    Unmatched names stay as typed (trimmed) and get ``in_fleet`` false. The registry holds one row per machine;
    the planner broadcasts it when its measured size allows and joins by hash otherwise.
    """
    names = (registry.select(squash_key("asset").alias("_key"), F.col("asset").alias("_reg"))
             .groupBy("_key").agg(F.min("_reg").alias("_reg")))
    joined = df.join(names, squash_key(F.col(typed_col)) == names["_key"], "left")
    return (joined.withColumn("in_fleet", F.col("_reg").isNotNull())
            .withColumn("asset", F.coalesce(F.col("_reg"), F.col("asset")))
            .drop("_key", "_reg"))


def normalised_records(annotations: DataFrame, registry: DataFrame, kinds: tuple[str, ...] | None = KINDS,
                       asset_timezone: int = 0, annotation_timezone: int = 8) -> DataFrame:
    """Every sheet row as a UTC interval of a registry machine."""
    shifted = tz_shift(scan(annotations, kinds), asset_timezone, annotation_timezone)
    return match_registry(shifted, registry)


def ingest_annotations(annotations: DataFrame, registry: DataFrame, asset_timezone: int = 0,
                       annotation_timezone: int = 8) -> DataFrame:
    """One row per distinct (asset, kind, start_ts, end_ts) over all sheets, with the number of sheet rows behind it."""
    rec = normalised_records(annotations, registry, KINDS, asset_timezone, annotation_timezone)
    return (rec.groupBy("asset", "kind", "start_ts", "end_ts")
            .agg(F.max(F.col("in_fleet").cast("int")).cast("boolean").alias("in_fleet"),
                 F.count(F.lit(1)).alias("n_rows")))


def outside_registry(intervals: DataFrame) -> DataFrame:
    """Annotation intervals that name machines missing from the registry."""
    return intervals.filter(~F.col("in_fleet"))


def sheet_date(sheet) -> F.Column:
    return F.to_date(F.regexp_extract(sheet, r"(\d{8})", 1), "yyyyMMdd")


_FIELDS = ("asset", "kind", "start_ts", "end_ts")


def current_intervals(annotations: DataFrame, registry: DataFrame, asset_timezone: int = 0,
                      annotation_timezone: int = 8) -> DataFrame:
    """The interval table after merging all sheets in date order: per annotation id the latest sheet's version.

    Equivalent to applying ``merge_sheet`` sheet by sheet, computed in one aggregation per id.
    """
    rec = (normalised_records(annotations, registry, None, asset_timezone, annotation_timezone)
           .withColumn("_day", sheet_date(F.col("sheet"))))
    version = F.struct(*[F.col(c) for c in _FIELDS])
    order = F.struct(F.col("_day"), F.col("sheet"), F.col("sheet_row"))
    agg = (rec.groupBy("annotation_id")
           .agg(F.max_by(version, order).alias("_v"),
                F.min_by("sheet", order).alias("first_sheet"),
                F.max_by("sheet", order).alias("last_sheet"),
                F.count_distinct(version).alias("_versions")))
    return agg.select("annotation_id", *[F.col("_v")[c].alias(c) for c in _FIELDS],
                      "first_sheet", "last_sheet", (F.col("_versions") > 1).alias("revised"))


def merge_sheet(current: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Upsert one sheet's normalised records into the interval table, keyed by annotation id.

    ``current`` has the columns of ``current_intervals``; ``sheet_rows`` are ``normalised_records`` of one sheet.
    A later sheet replaces the fields of ids it holds; merging the same sheet again changes nothing.
    """
    incoming = (sheet_rows.groupBy("annotation_id")
                .agg(F.max_by(F.struct(*[F.col(c) for c in _FIELDS]), "sheet_row").alias("_v"),
                     F.first("sheet").alias("_sheet")))
    cur = current.alias("c")
    inc = incoming.alias("i")
    joined = cur.join(inc, F.col("c.annotation_id") == F.col("i.annotation_id"), "full")
    later = F.col("i._v").isNotNull() & (
        F.col("c.last_sheet").isNull() | (sheet_date(F.col("i._sheet")) >= sheet_date(F.col("c.last_sheet"))))
    new_v = F.col("i._v")
    changed = F.col("i._v").isNotNull() & F.col("c.annotation_id").isNotNull() & (
        F.struct(*[F.col(f"c.{c}") for c in _FIELDS]) != new_v)
    cols = [F.coalesce(F.col("c.annotation_id"), F.col("i.annotation_id")).alias("annotation_id")]
    for c in _FIELDS:
        cols.append(F.when(later, new_v[c]).otherwise(F.col(f"c.{c}")).alias(c))
    cols += [
        F.when(F.col("c.first_sheet").isNull(), F.col("i._sheet"))
         .when(F.col("i._sheet").isNull(), F.col("c.first_sheet"))
         .when(sheet_date(F.col("i._sheet")) < sheet_date(F.col("c.first_sheet")), F.col("i._sheet"))
         .otherwise(F.col("c.first_sheet")).alias("first_sheet"),
        F.when(F.col("i._sheet").isNull(), F.col("c.last_sheet"))
         .when(F.col("c.last_sheet").isNull(), F.col("i._sheet"))
         .when(later, F.col("i._sheet"))
         .otherwise(F.col("c.last_sheet")).alias("last_sheet"),
        (F.coalesce(F.col("c.revised"), F.lit(False)) | F.coalesce(changed, F.lit(False))).alias("revised"),
    ]
    return joined.select(*cols)
