"""The text operators applied to whole tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm import (bpe, chat_format, decontaminate, jaccard_join, language, line_dedup, quality_cnn,
                             quality_rules, spelling, token_counts, token_files, token_links, url_filter)
from seriesworks.llm.common import lower_ascii
from seriesworks.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _tokenizer(folder: str | None, name: str) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def _share(folds: int) -> Column:
    """A fixed fold for each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    dictionaries = language.train_dictionaries(docs.filter(_share(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (_share(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the multilingual byte-level BPE vocabulary and decoded again, as digests."""
    tokens = bpe.read_ranks(spark, _tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, data_dir, "documents"), tokens), tokens)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha(ids).alias("ids_sha256"),
                          _sha(F.col("decoded")).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether that is over 512."""
    spec = token_counts.read_tokenizer(spark, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), spec)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of good quality for every document, learned from labels outside the held-out fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    network = quality_cnn.train(docs, _table(spark, data_dir, "labels").filter(_share(4) != 2))
    scored = quality_cnn.score_texts(docs, network)
    return scored.select("doc_id", (_share(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def weak_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether weakly supervised rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants, with the spans to learn."""
    return chat_format.rotate_perspectives(_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and how many of their words those cover."""
    found = decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str, block_list: str | None = None) -> DataFrame:
    """Which pages may be used, by host and path rules and the list of blocked domains.

    ``block_list`` is the path of a parquet table with a column ``domain``; without it, a short list of the library's is used.
    """
    if block_list:
        domains = spark.read.parquet(block_list).select(lower_ascii(F.col("domain")).alias("domain"))
    else:
        domains = spark.createDataFrame([(d,) for d in url_filter.BLOCKED_DOMAINS], "domain string")
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), domains)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a document of smaller id already had."""
    kept = line_dedup.dedup_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha(F.col("kept_text")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90 % of their three-word shingles."""
    groups = jaccard_join.similar_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def linked_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document, and how common their pairs are in all."""
    spec = token_counts.read_tokenizer(spark, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    model = token_links.read_model(spark, _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    aligned = token_links.align_tokens(_table(spark, data_dir, "documents"), spec, model)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha(F.col("groups")))
    counted = token_links.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", *token_links.COUNTED, "n_best", "count_sum", "groups_sha256")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every document's token ids written to files in ``out_dir``, and each one's place and checksum as read from there."""
    spec = token_counts.read_tokenizer(spark, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    folder = f"{out_dir or run_folder(spark)}/tokens"
    token_files.write_tokens(_table(spark, data_dir, "documents"), spec, folder, end_id=2)
    return token_files.with_checksums(token_files.read_tokens(spark, folder))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, with a typing error in one of 97, and the form that each is probably a variant of."""
    return spelling.group_variants(spelling.count_words(_table(spark, data_dir, "documents"), slip=97))
