"""Line deduplication against everything seen before, kept as levelled sorted runs of line hashes.

A store of runs works like a log-structured merge tree. Each batch of documents reduces its lines to one row per
distinct line, merge-joins them with the runs to find the lines never seen, and adds those as a new sorted run. When a
level holds ``fanout`` runs they are merged into one run of the next level, so a line is rewritten only a logarithmic
number of times. A run holds two hashes for a line (96 bits), never its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import ASCII_SPACE, attach, lower_ascii, whole_text
from seriesworks.session import materialize

KEY = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return lower_ascii(F.trim(line, F.lit(ASCII_SPACE)))


class LineRuns:
    """The lines seen so far. Keep the object to go on with later batches."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose line is in no run."""
        runs = [run.select(*KEY) for level in self.levels for run in level]
        if not runs:
            return keys
        return keys.join(reduce(DataFrame.union, runs).hint("merge"), KEY, "left_anti")

    def add(self, run: DataFrame) -> None:
        """Take in a written run of new lines and merge full levels."""
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            merged = reduce(DataFrame.union, (r.select(*KEY) for r in self.levels[level]))
            run = materialize(merged.repartition(*KEY).sortWithinPartitions(*KEY))
            self.levels[level] = []
            level += 1


def dedup_batch(docs: DataFrame, runs: LineRuns, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 10) -> DataFrame:
    """Drop the lines of one batch that an earlier batch, or a document of smaller id in this batch, already had.

    Returns ``id_col``, ``kept_text``, ``n_lines``, ``n_dropped`` and ``row`` (the other columns of ``docs`` as a struct),
    one row per row of ``docs``; adds the batch's new lines to ``runs``. Lines whose key has fewer than ``min_chars`` characters always stay, and so do
    all copies of a line inside the first document that holds it. A null text is one empty line. A row with a null id
    keeps all its lines and hides none of others. Repeated rows get equal results.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    texts = docs.select(F.col(id_col), F.struct(*others).alias("row"), whole_text(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select(id_col, "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("key", line_key(F.col("line")))
    counts = F.char_length("key") >= min_chars
    lines = lines.select(id_col, "text_hash", "pos", F.when(counts, F.xxhash64("key")).alias("line_hash"),
                         F.when(counts, F.hash("key")).alias("line_check"))

    keys = (lines.filter(F.col("line_hash").isNotNull() & F.col(id_col).isNotNull())
            .groupBy(*KEY).agg(F.min(id_col).alias("first_id")))
    run = materialize(runs.unseen(keys).sortWithinPartitions(*KEY))
    runs.add(run)

    # The first document is part of the join key, so a line that very many documents share spreads over all tasks.
    first = run.select(*KEY, F.col("first_id").alias(id_col), F.lit(True).alias("is_first"))
    stays = F.col("line_hash").isNull() | F.col("is_first").isNotNull() | F.col(id_col).isNull()
    flags = (lines.join(first, [*KEY, id_col], "left")
             .groupBy(id_col, "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("pos", stays.alias("stays")))).alias("flags")))
    flags = flags.filter(F.exists("flags", lambda f: ~f["stays"]))

    joined = attach(texts, flags, id_col).withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda line, i: F.get(F.col("flags"), i)["stays"])
    return (joined
            .withColumn("kept", F.when(F.col("flags").isNotNull(), kept))
            .select(id_col, "row",
                    F.coalesce(F.array_join("kept", "\n"), F.col("text")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("flags").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
                    .cast("long").alias("n_dropped")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                batches: int = 4, fanout: int = 2) -> DataFrame:
    """Deduplicate the lines of a whole table, taking it in ``batches`` ranges of ascending numeric id.

    The smallest id that holds a line comes first and keeps it, so the result does not depend on ``batches``. Columns
    and odd rows are as in :func:`dedup_batch`; an empty table gives an empty result.
    """
    runs = LineRuns(fanout)
    shares = [i / batches for i in range(1, batches)]
    found = docs.agg(F.percentile_approx(id_col, shares, 1_000).alias("cuts")).first().cuts if shares else None
    cuts = sorted(set(found or []))
    bounds = list(zip([None, *cuts], [*cuts, None]))
    parts = []
    for low, high in bounds:
        inside = F.lit(True) if low is None else F.col(id_col) > low
        if high is not None:
            inside = inside & (F.col(id_col) <= high)
        if low is None:
            inside = inside | F.col(id_col).isNull()
        parts.append(dedup_batch(docs.filter(inside), runs, id_col, text_col, min_chars))
    return reduce(DataFrame.union, parts)
