"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII characters that count as white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE = "\t\n\x0b\x0c\r "


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was (``lower`` would also change e.g. É)."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def whole_text(name: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def attach(rows: DataFrame, found: DataFrame, id_name: str) -> DataFrame:
    """``rows`` left-joined with ``found`` on equal id and equal text hash; null ids match each other.

    Both sides carry ``id_name`` and ``text_hash``, so repeated ids with different texts stay apart.
    """
    found = found.withColumnsRenamed({id_name: "found_id", "text_hash": "found_hash"})
    same = F.col(id_name).eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, "left").drop("found_id", "found_hash")
