"""Spelling variants: words one edit apart, each tied to the more frequent form it is probably a variant of.

Two words differ by one inserted, deleted or replaced character exactly if their common prefix and common suffix together
reach the longer word's length less one. One of the two then covers half of that length, so only words that share half a
word, at the front or at the end, are ever compared. Those are laid out as matrices of code points, block against block.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text
from seriesworks.session import materialize

RUN = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task adds up before it hands them on.
HELD = 200_000
# Comparisons of single characters made at a time.
CELLS = 1 << 24
PAIR = "word string, n long, other string, other_n long"


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 5, min_count: int = 3,
                slip: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower case.

    With ``slip`` a reproducible typing error is made in one of so many words of a document: where it divides the CRC-32
    of ``id:word``, the character at that number modulo the word's length goes. Null texts have no words; a null id counts
    as an empty one. Repeated rows count each time.
    """

    def words(name: str, text: str) -> Iterator[tuple[str, int]]:
        seed = zlib.crc32(f"{name}:".encode())
        # On bytes, lower() changes A-Z alone.
        for word, n in Counter(RUN.findall(text.encode().lower().decode())).items():
            if slip and (h := zlib.crc32(word.encode(), seed)) % slip == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1:]
            if len(word) >= min_chars:
                yield word, n

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                for word, n in words(name, text):
                    found[word] += n
                if len(found) > HELD:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), whole_text(text_col).alias("text"))
    counted = texts.mapInPandas(add_up, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def _codes(words: list[str], width: int, pad: int, from_end: bool) -> np.ndarray:
    """One row of code points for each word, padded at the end, or at the front to line up the ends."""
    out = np.full((len(words), width), pad, dtype=np.int32)
    for row, word in zip(out, words):
        points = np.frombuffer(word.encode("utf-32-le"), dtype=np.int32)
        row[width - len(word) if from_end else 0:width if from_end else len(word)] = points
    return out


def one_edit(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``left`` and ``right`` of words exactly one edit apart, and the lengths of their common prefixes."""
    width = max(map(len, [*left, *right])) + 1  # a column of padding ends every common prefix and suffix
    fronts, ends = ([_codes(words, width, pad, end) for words, pad in ((left, -1), (right, -2))] for end in (False, True))
    sizes = np.array([*map(len, left)]), np.array([*map(len, right)])
    found = []
    step = max(1, CELLS // (width * len(right)))
    for i in range(0, len(left), step):
        prefix = np.argmin(fronts[0][i:i + step, None] == fronts[1][None], axis=2)
        suffix = np.argmin((ends[0][i:i + step, None] == ends[1][None])[:, :, ::-1], axis=2)
        longer = np.maximum(sizes[0][i:i + step, None], sizes[1][None])
        shorter = np.minimum(sizes[0][i:i + step, None], sizes[1][None])
        same = (longer == shorter) & (prefix == longer)
        a, b = np.nonzero((prefix + suffix >= longer - 1) & (longer - shorter <= 1) & ~same)
        found.append((a + i, b, prefix[a, b]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def near_words(words: DataFrame, block: int = 1024) -> DataFrame:
    """Every two of the distinct ``words`` (``word``, ``n``) that are one edit apart, in both orders.

    Words that share half a word are split into blocks of about ``block``, and every two blocks are compared in a row of
    their own, so a very common beginning or ending is spread over many tasks.
    """
    size = F.char_length("word")
    longest = F.explode(F.array(size, size + 1)).alias("longest")
    halves = words.select("word", "n", longest).withColumn("half", F.floor(F.col("longest") / 2).cast("int"))
    sides = F.explode(F.array(F.struct(F.lit(True).alias("front"), F.expr("left(word, half)").alias("share")),
                              F.struct(F.lit(False).alias("front"), F.expr("right(word, half)").alias("share"))))
    entries = halves.select("word", "n", "longest", "half", sides.alias("s")).select("*", "s.*").drop("s")
    key = ["front", "longest", "half", "share"]
    groups = entries.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("members"))
    entries = entries.join(groups.filter("members > 1"), key)
    entries = entries.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    packed = materialize(entries.groupBy(*key, "block").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")))
    other = packed.withColumnsRenamed({"block": "other_block", "words": "other_words", "counts": "other_counts"})
    tiles = packed.join(other, key).filter("block <= other_block")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for t in batch.itertuples():
                a, b, prefix = one_edit(list(t.words), list(t.other_words))
                longer = np.maximum(*(np.array([*map(len, w)])[i] for w, i in ((t.words, a), (t.other_words, b))))
                # A pair that shares both halves is taken at the front, and each pair once from a block with itself.
                keep = (longer == t.longest) & (t.front | (prefix < t.half)) & ((t.block < t.other_block) | (a < b))
                found += [(t.words[i], t.counts[i], t.other_words[j], t.other_counts[j]) for i, j in zip(a[keep], b[keep])]
            if found:
                yield pd.DataFrame(found, columns=["word", "n", "other", "other_n"])

    pairs = tiles.mapInPandas(compare, PAIR)
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it, for every row of ``forms`` (``word``, ``form``).

    Each round doubles the steps taken. A form is more frequent than its word, so no chain comes back to where it began.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = step.drop("moved")
        if step.filter("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """For every distinct word its probable correct ``form``: of the words one edit away the most frequent, the first in
    code-point order on ties, if it occurs at least ``times`` as often. Else null.

    Also ``root`` (from form to form to the last one; the word itself if it has none), ``n_near`` (how many words are one
    edit away) and ``form_n``.
    """
    words = materialize(words)
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.minus"))
    is_form = F.col("form_n") >= times * F.col("n")
    tied = materialize(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
                                     F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = follow_forms(tied.filter("form IS NOT NULL"))
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
