"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can come last in its BPE encoding. Storing that token for each
prefix makes encoding linear in the length of the piece, lets text be appended without encoding the rest again, and lets
an edit be absorbed near its place. Two neighbouring tokens are valid when no merge could have joined them across their
border; a sequence is the BPE encoding of its bytes when all its neighbours are valid.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text

# Text is cut into these pieces first; tokens never cross their borders. The pattern belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = float("inf")
CACHED_PIECES = 80_000
CACHED_PAIRS = 250_000


def read_ranks(spark, path: str) -> list[bytes]:
    """The tokens of a rank file (lines of base64 token and rank), by id. Ranks must run from 0 without holes."""
    lines = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not run from 0 to {len(tokens) - 1}")
    return [tokens[i] for i in range(len(tokens))]


class Vocabulary:
    """Tokens by id, where the id is also the merge rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def __reduce__(self):
        return Vocabulary, (self.tokens,)

    @cached_property
    def halves(self) -> list[tuple[int, int] | None]:
        """The two tokens whose merge makes each token; None for single bytes and for tokens that merging never makes."""
        return [self._last_merge(token) for token in self.tokens]

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 else None

    @cached_property
    def made(self) -> dict[bytes, int]:
        """The tokens that merging can make, with their ids."""
        return {token: i for i, token in enumerate(self.tokens) if len(token) == 1 or self.halves[i]}

    @cached_property
    def lengths(self) -> dict[bytes, list[int]]:
        """How long the tokens are that end in three given bytes, longest first; the two shortest lengths come last."""
        out: dict[bytes, set[int]] = {}
        for token in self.made:
            if len(token) > 2:
                out.setdefault(token[-3:], {1, 2}).add(len(token))
        return {end: sorted(found, reverse=True) for end, found in out.items()}

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float, float]]:
        """The tokens that stood at one edge (0 left, 1 right) while ``token`` was merged: (bytes, from rank, to rank)."""
        out, until = [], NEVER
        while True:
            halves = self.halves[token]
            out.append((self.tokens[token], token if halves else -1, until))
            if not halves:
                return out
            until, token = token, halves[side]

    def valid_pair(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between these two tokens.

        It does not if at some time the tokens at the border could merge before either was merged on its own side. At
        equal rank the merge further left comes first.
        """
        starts = self._edge(right, 0)
        valid = True
        for a, a_from, a_to in self._edge(left, 1):
            for b, b_from, b_to in starts:
                rank = self.ids.get(a + b)
                if rank is not None and max(rank, a_from, b_from) < a_to and max(rank, a_from, b_from) <= b_to:
                    valid = False
        if len(self.known_pairs) >= CACHED_PAIRS:
            self.known_pairs.clear()
        self.known_pairs[left, right] = valid
        return valid


class PrefixTable:
    """The encoding of one piece: for every prefix, the token that comes last in it, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self._last: list[int | None] = []
        self.append(data)

    def last(self, end: int) -> int:
        """The last token of the prefix of ``end`` bytes."""
        token = self._last[end - 1]
        if token is not None:
            return token
        made, known, data = self.vocabulary.made, self.vocabulary.known_pairs, self.data
        for length in self.vocabulary.lengths.get(data[end - 3:end], (2, 1)) if end > 2 else range(end, 0, -1):
            start = end - length
            token = made.get(data[start:end]) if start >= 0 else None
            if token is None:
                continue
            if start:
                pair = self._last[start - 1] or self.last(start), token
                valid = known.get(pair)
                if not (self.vocabulary.valid_pair(*pair) if valid is None else valid):
                    continue
            self._last[end - 1] = token
            return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def append(self, more: bytes) -> None:
        """Go on after the present end; nothing before it is worked out again."""
        begin = len(self.data)
        self.data += more
        self._last += [None] * len(more)
        # Now and then an entry is filled in, so that looking one up never goes far back.
        for end in range(begin + 100, len(self.data), 100):
            self.last(end)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes [start, end) and return how many entries were worked out anew.

        Behind the edit, entries depend on as many bytes and entries as the longest token has. Once that many in a row
        are as they were before, so are all that follow.
        """
        old = PrefixTable(self.vocabulary)
        old.data, old._last = self.data, self._last
        shift = len(new) - (end - start)
        self.data = old.data[:start] + new + old.data[end:]
        self._last = old._last[:start] + [None] * (len(self.data) - start)
        reach, same = max(map(len, self.vocabulary.made)), 0
        for at in range(start, len(self.data)):
            if same >= reach:
                self._last[at:] = old._last[at - shift:]
                return at - start
            token = self.last(at + 1)
            same = same + 1 if at >= start + len(new) and token == old.last(at - shift + 1) else 0
        return len(self.data) - start

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last(end))
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts piece by piece and remembers the pieces in use."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self._recent: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def _ids(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        # A piece that is a token stands for itself, also where merging would not make it.
        whole = self.vocabulary.ids.get(data)
        return tuple(PrefixTable(self.vocabulary, data).ids()) if whole is None else (whole,)

    def encode(self, text: str) -> np.ndarray:
        recent, out = self._recent, []
        for piece in self.pattern.findall(text):
            ids = recent.get(piece)
            if ids is None:
                ids = self._older.get(piece) or self._ids(piece)
                if len(piece) <= 64:
                    recent[piece] = ids
            out += ids
        if len(recent) > CACHED_PIECES:
            self._recent, self._older = {}, recent
        return np.array(out, np.int32)


def encode_texts(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text. A null text is empty and gives no ids."""
    vocabulary = Vocabulary(tokens)
    halves = vocabulary.halves  # worked out here once, not by every task

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(tokens)
        own.halves = halves
        encoder = Encoder(own, pattern)
        for batch in batches:
            for part in _slices(batch):
                rows = [encoder.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "ids"])

    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    return texts.mapInArrow(encode, f"`{id_col}` {dict(texts.dtypes)[id_col]}, ids array<int>")


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for. Null ids give null bytes."""
    names = [c for c in encoded.columns if c != "decoded"]
    at = names.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array([len(t) for t in tokens])
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            for part in _slices(batch):
                texts = []
                for row in part.column(at):
                    if row.values is None:
                        texts.append(None)
                        continue
                    ids = row.values.to_numpy()
                    size = sizes[ids]
                    # Where each byte of the text lies in the joined tokens.
                    places = np.arange(size.sum()) + np.repeat(begins[ids] - (np.cumsum(size) - size), size)
                    texts.append(letters[places].tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    rows = encoded.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{schema}, decoded binary")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small parts of a batch, so that long texts do not pile up as Python objects."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
