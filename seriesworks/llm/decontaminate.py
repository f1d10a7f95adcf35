"""Benchmark decontamination: find benchmark windows that occur word for word in documents.

This is a prefix-filtered set join for full containment. A window of an item can only occur where all its words do, so
its necessary prefix is one word: the one that is rarest in the documents. Documents are joined on that word alone;
the word's place in the window then fixes where the window must start, which the document's bounds may rule out, and the
words at that place are compared exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import attach, lower_ascii, whole_text
from seriesworks.session import materialize

# Everything in ASCII that is neither digit nor letter separates words; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """One row per item and distinct window (an array of words); an item shorter than ``size`` is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             words_of(whole_text(text_col)).alias("words")).filter(F.size("words") > 0)
    starts = items.select("item_id", "words", F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("start"))
    return starts.select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct()


def _in_blocks(table: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    """``table`` cut by a hash of ``key`` into parts of about ``block_rows`` rows, each small enough to broadcast."""
    blocks = max(1, math.ceil(table.count() / block_rows))
    return [F.broadcast(table.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == b)) for b in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 10,
               block_rows: int = 200_000) -> DataFrame:
    """How much of each document is made of benchmark windows, and from which items.

    Returns ``id_col``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``item_ids``
    (sorted, distinct) - one row per row of ``docs``. Benchmarks of any size are handled: their windows are broadcast
    in blocks of ``block_rows``. Null and empty texts have no words and match nothing; items with a null id count as
    hits but are not listed; repeated rows get equal results.
    """
    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    texts = texts.select(id_col, F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))

    pairs = materialize(item_windows(benchmark, item_col, item_text_col, size)
                        .withColumn("window_id", F.xxhash64("window")))
    windows = pairs.select("window_id", "window").distinct()

    # Rarity of the benchmark's words in the documents.
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct())
    spoken = texts.select(F.explode("words").alias("word"))
    counts = reduce(DataFrame.union, [spoken.join(part, "word").groupBy("word").agg(F.count("*").alias("n"))
                                      for part in _in_blocks(vocabulary, "word", block_rows)])
    places = windows.select("window_id", "window", F.posexplode("window").alias("offset", "word"))
    # A window with a word that no document has cannot occur, hence the inner joins.
    rarest = (places.join(counts, "word", "left")
              .groupBy("window_id", "window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare"))
              .filter(F.col("rare.n") > 0)
              .select("window_id", "window", F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset")))
    rarest = materialize(rarest)

    placed = texts.select(id_col, "text_hash", "words", F.posexplode("words").alias("pos", "word"))
    start, length = F.col("pos") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    hits = reduce(DataFrame.union, [
        placed.join(part, "word").filter(fits)
        .filter(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
        .select(id_col, "text_hash", start.alias("start"), (start + length).alias("end"), "window_id")
        for part in _in_blocks(rarest, "window_id", block_rows)])
    hits = materialize(hits.distinct())

    # Words covered by the union of the intervals, taken in order of their starts.
    spans = hits.groupBy(id_col, "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    spans = spans.select(id_col, "text_hash", covered.alias("n_hit"))
    items = (hits.join(pairs.select("window_id", "item_id"), "window_id")
             .groupBy(id_col, "text_hash").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))

    counted = texts.select(id_col, "text_hash", F.size("words").cast("long").alias("n_words"))
    return attach(counted, attach(spans, items, id_col), id_col).select(
        id_col, "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
