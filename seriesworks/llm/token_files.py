"""Token ids of documents in Parquet files, readable by document and by column.

Documents lie in the order of their ids, with the tokens of one in one list column. Values are dictionary or delta
encoded, row groups are small and every page has its range in the file's index. A reader that filters on the id opens
only the pages concerned, and one that asks for lengths and positions never touches the tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesworks.llm.common import whole_text
from seriesworks.llm.segments import SegmentTable

ENCODINGS = {"dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
             "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"}}


@lru_cache(maxsize=1)
def _table(spec: str) -> SegmentTable:
    """Little-endian ids of segments. Kept from task to task in a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)

    def describe(new: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        return [np.array(e.ids, dtype="<i4").tobytes() for e in found]

    return SegmentTable(describe)


def write_tokens(docs: DataFrame, spec: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int | None = None, encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                 page_bytes: int = 256 << 10) -> None:
    """Encode every document with the byte-level tokenizer in ``spec`` and write the ids to the new folder ``folder``.

    The files have the columns ``id_col``, ``part`` and ``part_start`` (see :func:`read_tokens`), ``n_tokens`` and
    ``tokens``; other columns of ``docs`` are not used. ``end_id`` is appended to each document. A special token written out
    in a text is that token. ``encoding`` is that of the files: ``dictionary`` or ``delta``.

    Null and empty texts have no tokens but the end id. Null ids come first. Rows with the same id are ordered by a hash of
    their text and each kept, repeated ones too. An empty table gives files without rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["id", "text_hash", "row"]
    texts = texts.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    texts = texts.select("id", "text", F.spark_partition_id().alias("part"))
    end = b"" if end_id is None else np.array([end_id], dtype="<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start = _table(spec), 0
        for batch in batches:
            for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids = [b"".join(table.look_up(text)) + end for text in rows["text"].to_pylist()]
                ends = start + np.cumsum([len(i) // 4 for i in ids], dtype="int64")
                starts = np.concatenate([[start], ends[:-1]])
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends - start]).astype("int32")),
                                                  pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays([rows["id"], rows["part"], pa.array(starts), pa.array(ends - starts), tokens],
                                                 ["id", "part", "part_start", "n_tokens", "tokens"])

    kind = dict(texts.dtypes)["id"]
    encoded = texts.mapInArrow(encode, f"id {kind}, part int, part_start long, n_tokens long, tokens array<int>")
    (encoded.withColumnRenamed("id", id_col).write.options(**ENCODINGS[encoding], compression="zstd")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.page.row.count.limit", 2000).parquet(folder))


def read_tokens(spark, folder: str) -> DataFrame:
    """The documents written to ``folder`` with ``start``, the number of tokens of all documents before each.

    A file knows only the positions inside its own part of the documents. The parts' totals, one row for each writing task,
    put them together.
    """
    stored = spark.read.parquet(folder)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = accumulate((r.n for r in totals), initial=0)
    offsets = spark.createDataFrame([(r.part, s) for r, s in zip(totals, starts)], "part int, before long")
    placed = stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("part_start"))
    return placed.select(stored.columns[0], "start", "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32``, the CRC-32 of each document's ids as little-endian 32-bit integers, in place of ``tokens``."""
    others = [c for c in tokens.columns if c != "tokens"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            values, ends = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(sums, "int64")], [*others, "ids_crc32"])

    kinds = dict(tokens.dtypes)
    return tokens.mapInArrow(check, ", ".join(f"`{c}` {kinds[c]}" for c in others) + ", ids_crc32 long")
