"""Quality classifier: a convolutional network over the bytes of a document, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each chunk, the strongest answer
of each filter is kept (max pooling), chunk answers are averaged over the document, and a logistic unit turns them into
one probability. A filter sees eight bytes at a time, in steps of four.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text

CHUNK, STEP, BLOCK = 1024, 960, 4
PAD = 256
BATCH = 256


def cut(data: bytes) -> np.ndarray:
    """The overlapping chunks of a text, one a row, filled up with ``PAD``; an empty text is one chunk of padding."""
    starts = range(0, max(len(data) - (CHUNK - STEP), 1), STEP)
    out = np.full((len(starts), CHUNK), PAD, dtype=np.int16)
    values = np.frombuffer(data, dtype=np.uint8)
    for row, start in zip(out, starts):
        part = values[start:start + CHUNK]
        row[:len(part)] = part
    return out


@dataclass
class ByteNetwork:
    letters: np.ndarray  # a vector for each byte value and one for padding
    filters: np.ndarray  # two blocks of bytes x filters
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator, width: int = 8, filters: int = 24) -> ByteNetwork:
        def draw(scale, *shape):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(0.5, 257, width), draw(0.2, 2, BLOCK * width, filters), np.zeros(filters, np.float32),
                   draw(0.1, filters), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.letters, self.filters, self.offsets, self.weights, self.bias]

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk and filter the strongest answer, at least 0, and the block at which it was given."""
        best = np.empty((len(chunks), len(self.weights)), np.float32)
        at = np.empty(best.shape, np.int64)
        for start in range(0, len(chunks), BATCH):
            part = slice(start, start + BATCH)
            blocks = self.letters[chunks[part]].reshape(-1, CHUNK // BLOCK, BLOCK * self.letters.shape[1])
            answers = blocks[:, :-1] @ self.filters[0]
            answers += blocks[:, 1:] @ self.filters[1]
            at[part] = answers.argmax(axis=1)
            best[part] = np.take_along_axis(answers, at[part][:, None], axis=1)[:, 0] + self.offsets
        return np.maximum(best, 0), at

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality for each text."""
        sums = np.zeros((len(texts), len(self.weights)), np.float32)
        counts = np.zeros(len(texts))
        held, owners = [], []

        def flush():
            if held:
                np.add.at(sums, np.array(owners), self.pool(np.stack(held))[0])
                held.clear()
                owners.clear()

        for i, text in enumerate(texts):
            # A long text is cut a stretch at a time, so its chunks are never all in memory.
            for start in range(0, max(len(text) - (CHUNK - STEP), 1), STEP * BATCH):
                chunks = cut(text[start:start + STEP * BATCH + CHUNK - STEP])
                counts[i] += len(chunks)
                for chunk in chunks:
                    held.append(chunk)
                    owners.append(i)
                    if len(held) == BATCH:
                        flush()
        flush()
        logits = sums / counts[:, None] @ self.weights + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))


def _gradients(net: ByteNetwork, chunks: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss. Only the blocks that won the pooling are passed through."""
    pooled, at = net.pool(chunks)
    share = 1 / np.bincount(owners, minlength=len(labels))[owners].astype(np.float32)
    features = np.zeros((len(labels), pooled.shape[1]), np.float32)
    np.add.at(features, owners, pooled * share[:, None])
    error = (1 / (1 + np.exp(-(features @ net.weights + net.bias[0]))) - labels).astype(np.float32) / len(labels)
    back = error[owners, None] * share[:, None] * net.weights * (pooled > 0)
    letters, filters = np.zeros_like(net.letters), np.zeros_like(net.filters)
    blocks = chunks.reshape(len(chunks), CHUNK // BLOCK, BLOCK)
    rows = np.arange(len(chunks))[:, None]
    for half in (0, 1):
        seen = blocks[rows, at + half]  # chunk x filter x byte in block
        vectors = net.letters[seen].reshape(*at.shape, -1)
        filters[half] = np.einsum("cf,cfd->df", back, vectors)
        to_letters = back[:, :, None] * net.filters[half].T
        np.add.at(letters, seen.ravel(), to_letters.reshape(-1, letters.shape[1]))
    letters[PAD] = 0
    return [letters, filters, back.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def fit(texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 32, seed: int = 5) -> ByteNetwork:
    """Train with Adam on whole texts. Without any example the network answers one half everywhere."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.start(rng)
    net.letters[PAD] = 0
    if not texts:
        net.weights[:] = 0
        return net
    targets, cuts = np.array(labels, np.float32), [cut(t) for t in texts]
    net.bias[0] = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    first, second, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        rate = 0.01 * (1 - epoch / epochs)
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            owners = np.repeat(np.arange(len(chosen)), [len(cuts[j]) for j in chosen])
            step += 1
            found = _gradients(net, np.concatenate([cuts[j] for j in chosen]), owners, targets[chosen])
            for part, g, m, v in zip(net.parts(), found, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          examples: int = 4_000) -> ByteNetwork:
    """Fit the network on the whole texts of at most ``examples`` labelled rows, drawn by a hash of their id.

    Rows without a label or without text teach nothing; a repeated row counts as often as it is there.
    """
    draw = F.xxhash64(id_col, F.lit("example"))
    chosen = (labels.select(id_col, F.col(label_col).alias("label")).dropna().distinct()
              .orderBy(draw, id_col, "label").limit(examples))
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
            .filter("text IS NOT NULL"))
    found = sorted(rows.collect(), key=lambda r: (r[id_col], r["label"], r["text"]))
    return fit([r["text"].encode() for r in found], [int(r["label"]) for r in found])


def score_texts(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row's whole text; a null text is scored as the empty one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                yield pd.DataFrame({id_col: part[id_col], "score": network.score([t.encode() for t in part["text"]])})

    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    return texts.mapInPandas(run, f"`{id_col}` {dict(texts.dtypes)[id_col]}, score double")
