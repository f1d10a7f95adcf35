"""Token counts of documents from their pre-tokens, without making token ids.

A tokenizer first cuts text into pre-tokens and then encodes each on its own, so a document has as many tokens as its
pre-tokens together. Each distinct pre-token is encoded once; documents are reduced to how often each occurs in them
and joined with those counts. The pre-tokens in widest use travel to the documents in a table of bounded size; the long
tail is joined by a shuffle.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesworks.llm.bpe import SPLIT_PATTERN
from seriesworks.llm.common import whole_text
from seriesworks.session import materialize


def read_tokenizer(spark, path: str) -> str:
    """The text of a tokenizer file, read through Spark so that any store will do."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


class PreTokens:
    """Cuts text as a byte-level tokenizer does: special tokens first, then words, numbers, marks and white space."""

    def __init__(self, tokenizer: Tokenizer):
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pattern = regex.compile(SPLIT_PATTERN)

    def count(self, text: str) -> Counter:
        if self.special is None or self.special.search(text) is None:
            return Counter(self.pattern.findall(text))
        parts = self.special.split(text)
        found = Counter(parts[1::2])
        for part in parts[::2]:
            found.update(self.pattern.findall(part))
        return found


def _load(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(spec)


def count_pieces(pieces: DataFrame, spec: str) -> DataFrame:
    """``piece`` and ``piece_tokens`` for a table of distinct pre-tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _load(spec)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch["piece"].tolist(), add_special_tokens=False)
            yield pd.DataFrame({"piece": batch["piece"], "piece_tokens": [len(e) for e in encoded]})

    return pieces.select("piece").mapInPandas(count, "piece string, piece_tokens long")


def common_pieces(texts: DataFrame, spec: str, limit: int, sample_rows: int) -> dict[str, int]:
    """Token counts of up to ``limit`` pre-tokens that are frequent in a sample of about ``sample_rows`` texts."""
    rows = texts.count()
    sample = texts.select("text") if rows <= sample_rows else texts.select("text").sample(sample_rows / rows, seed=7)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = PreTokens(_load(spec))
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(cut.count(text))
            yield pd.DataFrame({"piece": list(found), "n": list(found.values())})

    found = sample.mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    found = found.filter((F.col("n") > 1) & (F.length("piece") <= 32)).orderBy(F.desc("n"), "piece").limit(limit)
    return {r.piece: r.piece_tokens for r in count_pieces(found, spec).collect()}


def count_tokens(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                 common_limit: int = 200_000, sample_rows: int = 10_000) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row, as the byte-level tokenizer in ``spec`` gives them.

    ``common_limit`` and ``sample_rows`` bound the table of common pre-tokens, which changes how much is shuffled and
    never the counts. Special tokens written out in a text count as one token, no others are added. Null and empty
    texts have no tokens. Repeated rows each get their own row and count.
    """
    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_pieces(texts, spec, common_limit, sample_rows))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut, known = PreTokens(_load(spec)), common.value
        for batch in batches:
            tokens, rare = [], []
            for text in batch["text"]:
                found = cut.count(text)
                tokens.append(sum(n * known[piece] for piece, n in found.items() if piece in known))
                rare.append([(piece, n) for piece, n in found.items() if piece not in known])
            yield batch[["row", id_col, "n_bytes"]].assign(tokens=tokens, rare=rare)

    kind = dict(texts.dtypes)[id_col]
    texts = texts.select(F.monotonically_increasing_id().alias("row"), id_col, F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = materialize(texts.mapInPandas(
        frequencies, f"row long, `{id_col}` {kind}, n_bytes long, tokens long, rare array<struct<piece:string,n:long>>"))

    tail = counted.select("row", F.explode("rare").alias("r")).select("row", "r.piece", "r.n")
    pieces = materialize(count_pieces(tail.select("piece").distinct(), spec))
    rest = (tail.join(pieces, "piece").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("piece_tokens")).alias("more")))
    return counted.select("row", id_col, "n_bytes", "tokens").join(rest, "row", "left").select(
        id_col, "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
