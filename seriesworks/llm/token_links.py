"""Which tokens of two tokenizers cover the same text, and how often each pair of them does so in a whole corpus.

Counting works like an external sort. Each task keeps the pairs of its documents until they fill a buffer, sorts them and
spills them as compressed runs, dealt by the second tokenizer's id. Runs are merged by a heap, few at a time, until each
deal has one run of all pairs with their counts. As that is ordered by the second id first, the highest count of each such
id is known when its pairs have passed. A run's own pairs then meet those counts and hand them to its documents.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesworks.llm.common import whole_text
from seriesworks.llm.segments import SegmentTable
from seriesworks.session import materialize

# Ids dealt out, links held before a spill, runs merged at a time, and the size up to which the counts are broadcast.
DEALS, HELD, FAN_IN, BROADCAST_BYTES = 32, 3_000_000, 64, 64 << 20
# A pair is one number: the second tokenizer's id above, the first one's below.
SHIFT = 32
COUNTED = ["n_a", "n_b", "n_groups", "n_links"]


def read_model(spark, path: str) -> bytes:
    """A sentence-piece model, read through Spark so that any store will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def matched(a: list[int], b: list[int], a_bytes: list[int], b_bytes: list[int]) -> tuple[str, list[tuple[int, int]]]:
    """The groups ``a1,a2|b1;...`` between common borders, and every two ids whose bytes overlap.

    ``a_bytes`` and ``b_bytes`` are the tokens' lengths, with equal sums.
    """
    links, groups = [], []
    i = j = from_i = from_j = 0
    end_a = end_b = 0
    while i < len(a):
        links.append((a[i], b[j]))
        next_a, next_b = end_a + a_bytes[i], end_b + b_bytes[j]
        if next_a <= next_b:
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
            from_i, from_j = i, j
    return ";".join(groups), links


@lru_cache(maxsize=1)
def _table(spec: str, model: bytes) -> SegmentTable:
    """For each segment its counts, groups and links, or None where the second tokenizer changes the text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first, second = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    # A byte-level token has one character for each byte.
    a_bytes = [len(first.id_to_token(i) or "") for i in range(first.get_vocab_size())]
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
              second.id_to_piece(i).replace("▁", " ").encode() for i in range(second.get_piece_size())]
    space = second.piece_to_id("▁")

    def describe(new: list[str]) -> Iterator:
        encoded = first.encode_batch_fast(new, add_special_tokens=False)
        # The model puts a space in front itself.
        for text, a, b in zip(new, encoded, second.encode([s[1:] for s in new], num_threads=1)):
            a, b = a.ids, b or [space]
            found = [pieces[i] for i in b]
            if b"".join(found) != text.encode():
                yield None
                continue
            groups, links = matched(a, b, [a_bytes[i] for i in a], [len(p) for p in found])
            codes = np.array([(y << SHIFT) | x for x, y in links], dtype="int64").tobytes()
            yield len(a), len(b), groups.count(";") + 1, groups, codes

    return SegmentTable(describe)


def _pack(*columns: np.ndarray) -> bytes:
    """Integer columns of equal length, compressed. The first one is kept as steps, which are small where it is in order."""
    first = np.diff(columns[0], prepend=0)
    return zstandard.compress(np.concatenate([first, *columns[1:]]).astype("<i8").tobytes(), 1)


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed), dtype="<i8").reshape(n_columns, -1).copy()
    columns[0] = np.cumsum(columns[0])
    return columns


def _spill(codes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A run for each deal: its pairs with their totals, and for each pair its documents with their numbers of links."""
    order = np.argsort(codes, kind="stable")  # the rows are in order already
    codes, rows = codes[order], rows[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(codes) != 0) | (np.diff(rows) != 0)]))
    n = np.diff(starts, append=len(codes))
    codes, rows = codes[starts], rows[starts]
    deals = (codes >> SHIFT) % DEALS
    for deal in np.unique(deals):
        own = deals == deal
        pairs, first, members = np.unique(codes[own], return_index=True, return_counts=True)
        yield int(deal), _pack(pairs, np.add.reduceat(n[own], first), members), _pack(rows[own], n[own])


def align_tokens(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens under a byte-level tokenizer (``spec``) and a sentence-piece model, matched by their bytes.

    Both encode the text with a space in front and take special tokens in it as plain text. Rows with a ``row`` are
    documents: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, which lists the ids between common
    token borders as ``a1,a2|b1;a3|b2,b3``. The other rows are spilled runs of pairs for :func:`count_links`.

    Null and empty texts, and those that the model alters, have no tokens. Repeated rows count each time.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    fields = ["row", "id", *COUNTED, "groups", "chunk", "deal", "pairs", "holders"]
    kind = dict(texts.dtypes)["id"]
    kinds = ["long", kind, "long", "long", "long", "long", "string", "long", "int", "binary", "binary"]
    types = pa.schema([("row", "int64"), *[(c, "int64") for c in COUNTED], ("groups", "string"), ("chunk", "int64"), ("deal", "int32"),
                       ("pairs", "binary"), ("holders", "binary")])

    def document(table: SegmentTable, text: str) -> tuple:
        found = list(table.look_up(" " + text)) if text else []
        if not found or None in found:
            return 0, 0, 0, "", b""
        a, b, groups, lists, codes = zip(*found)
        return sum(a), sum(b), sum(groups), ";".join(lists), b"".join(codes)

    def rows_of(columns: dict, ids: pa.Array | None, id_type: pa.DataType) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in types]
        arrays.insert(1, ids if ids is not None else pa.nulls(n, id_type))
        return pa.RecordBatch.from_arrays(arrays, fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, chunk, id_type = _table(spec, model), [], None, None

        def spilled() -> pa.RecordBatch:
            codes = np.concatenate([np.frombuffer(c, dtype="int64") for _, c in held])
            numbers = np.repeat([row - chunk for row, _ in held], [len(c) // 8 for _, c in held])
            deals, pairs, holders = zip(*_spill(codes, numbers))
            return rows_of({"deal": deals, "pairs": pairs, "holders": holders, "chunk": [chunk] * len(deals)}, None, id_type)

        size = 0
        for batch in batches:
            id_type = batch["id"].type
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = []
                for row, text in zip(part["row"].to_pylist(), part["text"].to_pylist()):
                    *counts, groups, codes = document(table, text)
                    found.append((row, *counts, len(codes) // 8, groups))
                    if codes:
                        chunk = row if not held else chunk
                        held.append((row, codes))
                        size += len(codes) // 8
                    if size >= HELD:
                        yield spilled()
                        held.clear()
                        size = 0
                yield rows_of(dict(zip(["row", *COUNTED, "groups"], zip(*found))), part["id"], id_type)
        if held:
            yield spilled()

    schema = ", ".join(f"{name} {k}" for name, k in zip(fields, kinds))
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    """One run from several: equal pairs from the top of a heap are added up."""
    streams = (zip(*(column.tolist() for column in _unpack(packed, 3)[:2])) for packed in runs["pairs"])
    pairs, totals = [], []
    for pair, same in groupby(heapq.merge(*streams), itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(n for _, n in same))
    pairs, totals = np.array(pairs), np.array(totals)
    starts = np.flatnonzero(np.diff(pairs >> SHIFT, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(pairs)))
    return pd.DataFrame({"deal": [runs["deal"].iloc[0]], "part": [runs["part"].iloc[0]], "pairs": [_pack(pairs, totals, highest)]})


def merged_counts(runs: DataFrame) -> DataFrame:
    """``deal`` and ``pairs``: for each deal of ids all pairs in order, with their counts and their second id's highest."""
    chunks = runs.select("chunk").distinct()
    left = chunks.count()
    merged = runs.select("deal", F.xxhash64("chunk").alias("part"), "pairs")
    while True:
        left = -(-left // FAN_IN)
        merged = merged.withColumn("part", F.pmod("part", F.lit(left)))
        merged = materialize(merged.groupBy("deal", "part").applyInPandas(_merge, "deal int, part long, pairs binary"))
        if left <= 1:
            return merged.select("deal", F.col("pairs").alias("counts"))


def count_links(aligned: DataFrame) -> DataFrame:
    """The documents of :func:`align_tokens` with ``count_sum`` and ``n_best``.

    A pair of ids counts as often as it is linked in all documents. ``count_sum`` adds that up over a document's links, and
    ``n_best`` says how many of them are the most frequent ones for their second id, ties included. Columns that were added
    to ``aligned`` stay.
    """
    aligned = materialize(aligned)
    runs = aligned.filter("row IS NULL").select("chunk", "deal", "pairs", "holders")
    counts = merged_counts(runs)
    size = counts.agg(F.sum(F.octet_length("counts"))).first()[0] or 0
    with_counts = runs.join(F.broadcast(counts) if size <= BROADCAST_BYTES else counts, "deal")

    def hand_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                pairs, _, members = _unpack(run.pairs, 3)
                known, totals, highest = _unpack(run.counts, 3)
                at = np.searchsorted(known, pairs)
                numbers, n = _unpack(run.holders, 2)
                total, best = np.repeat(totals[at], members), np.repeat(totals[at] == highest[at], members)
                sums = np.zeros((2, numbers.max() + 1), dtype="int64")
                np.add.at(sums[0], numbers, n * total)
                np.add.at(sums[1], numbers, n * best)
                held = np.flatnonzero(sums[0])
                yield pd.DataFrame({"row": held + run.chunk, "more": sums[0][held], "best": sums[1][held]})

    given = with_counts.select("chunk", "pairs", "holders", "counts").mapInPandas(hand_back, "row long, more long, best long")
    sums = given.groupBy("row").agg(F.sum("more").alias("count_sum"), F.sum("best").alias("n_best"))
    documents = aligned.filter("row IS NOT NULL").drop("chunk", "deal", "pairs", "holders")
    return documents.join(sums, "row", "left").drop("row").fillna(0, ["count_sum", "n_best"])
