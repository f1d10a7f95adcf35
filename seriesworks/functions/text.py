"""String expressions: white space, application and asset names, date-range tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` only strips blanks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def squash_key(col: Column | str) -> Column:
    """Matching key of a machine name: lower case, all white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"\s+", ""))


def application_of(col: Column | str) -> Column:
    """Application type of a machine or file name: its first run of ASCII letters, '' if there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"[A-Za-z]+", 0)


def file_stem(path: Column | str) -> Column:
    """Base name of a path without its final extension."""
    c = F.col(path) if isinstance(path, str) else path
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def asset_from_stem(stem: Column | str) -> Column:
    """Machine name of an export stem ``<asset>_<range>``: everything before the last '_', '' without one."""
    c = F.col(stem) if isinstance(stem, str) else stem
    return F.when(F.instr(c, "_") > 0, F.regexp_replace(c, r"_[^_]*$", "")).otherwise(F.lit(""))


def range_tag(first_ts: Column | str, last_ts: Column | str) -> Column:
    """``YYYYMMDD-YYYYMMDD`` tag of a time range, as used in file names."""
    return F.concat(F.date_format(first_ts, "yyyyMMdd"), F.lit("-"), F.date_format(last_ts, "yyyyMMdd"))


def file_range_dates(path: Column | str) -> tuple[Column, Column]:
    """The two dates of the ``YYYYMMDD-YYYYMMDD`` tag that ends a file's stem."""
    stem = file_stem(path)
    pattern = r"(\d{8})-(\d{8})$"
    start = F.to_date(F.nullif(F.regexp_extract(stem, pattern, 1), F.lit("")), "yyyyMMdd")
    end = F.to_date(F.nullif(F.regexp_extract(stem, pattern, 2), F.lit("")), "yyyyMMdd")
    return start, end
