"""From raw documents to token ids: identify languages, drop repeated lines, near copies and benchmark leaks, encode.

Each stage takes (spark, docs, data_dir) and returns what the next one works on. ``run`` writes every stage's result to
the shared folder in ``spark.checkpoint.dir`` and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm import bpe, decontaminate, jaccard_join, language, line_dedup
from seriesworks.llm.common import whole_text
from seriesworks.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and undecided ones go."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    found = language.identify(docs.select("text", others), language.train_dictionaries(docs)).filter("NOT rejected")
    return found.select(*["text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents have; those with nothing left go."""
    kept = line_dedup.dedup_lines(docs).filter((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    values = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select(*[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c in values or c != "text"])


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``found``, which names them by ``doc_id`` and ``text_hash``; null ids match each other."""
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(whole_text("text")) == found["found_hash"])
    return docs.join(found, same, "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group linked by 80 % of their five-word shingles.

    Documents without an id stay, and so do rows that share the smallest id of their group.
    """
    groups = jaccard_join.similar_groups(docs, width=5, percent=80)
    return _without(docs, groups.filter("component_id != doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item. Of rows that share an id, or have none, only leaks go."""
    return _without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).filter("n_hit > 0"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with its token ids, and its text as decoded from them.

    ``ids`` and ``n_tokens`` take the place of columns that have these names already. The ids are saved in between: a task
    that did both would need two Python workers at a time.
    """
    tokens = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    kept = [c for c in docs.columns if c not in ("ids", "n_tokens")]
    others = F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("row")
    decoded = bpe.decode_ids(materialize(bpe.encode_texts(docs.select("text", others), tokens, id_col="row")), tokens)
    columns = [F.col("decoded").cast("string").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in kept]
    return decoded.select(*columns, "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
