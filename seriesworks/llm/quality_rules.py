"""Quality rules under weak supervision.

Each rule looks at a few measurements of a document and votes for good (1), votes for bad (0) or abstains (-1). How far
a rule can be trusted is not known; expectation-maximisation estimates it from how the rules agree over all documents.
A document is kept when its posterior probability of being good is high enough, not when it passes every rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text
from seriesworks.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
SENTENCE_END = re.compile(r"[.!?…][\"'”’)]*(?=\s|$)")
REPEAT_WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ends", "n_distinct",
            "n_plain", "n_upper"]


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    often = {w for w, n in Counter(windows).items() if n > 1} if len(set(windows)) < len(windows) else ()
    repeated, covered = 0, 0
    if often:
        for start, window in enumerate(windows):
            if window in often:
                repeated += start + REPEAT_WINDOW - max(start, covered)
                covered = start + REPEAT_WINDOW
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated,
            len(lines), len(SENTENCE_END.findall(text)), len(set(words)), sum(map(str.isalpha, words)),
            sum(map(str.isupper, words)))


def measure_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([measure(text) for text in batch["text"]], dtype=np.int64).reshape(len(batch), -1)
            yield pd.concat([batch[[id_col]].reset_index(drop=True), pd.DataFrame(rows, columns=MEASURES)], axis=1)

    texts = docs.select(F.col(id_col), whole_text(text_col).alias("text"))
    return texts.mapInPandas(run, f"`{id_col}` {dict(texts.dtypes)[id_col]}, " + ", ".join(f"{m} long" for m in MEASURES))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1).otherwise(-1)


def rule_votes() -> dict[str, Column]:
    """The rules, as columns over the measurements."""
    c, words = F.col, F.greatest(F.col("n_words"), F.lit(1))
    mean = c("word_chars") / words
    return {
        "word_length": _vote(mean.between(3.5, 9), (mean < 2.5) | (mean > 14)),
        "symbols": _vote(c("n_symbols") * 100 <= words, c("n_symbols") * 10 > words),
        "repeated_lines": _vote(c("n_dup_lines") == 0, c("n_dup_lines") * 10 > c("n_lines") * 3),
        "repeated_words": _vote(c("n_repeat_words") * 100 <= words, c("n_repeat_words") * 10 > words),
        "sentences": _vote(c("n_ends") * 50 >= words, c("n_ends") * 200 < words),
        "varied_words": _vote(c("n_distinct") * 5 >= F.least(words, F.lit(500)), c("n_distinct") * 10 < F.least(words, F.lit(500))),
        "shouting": _vote(c("n_upper") * 10 <= words, c("n_upper") * 2 > words),
        "plain_words": _vote(c("n_plain") * 10 >= words * 7, c("n_plain") * 2 < words),
    }


# At first, the share of bad and of good documents that a rule votes good.
PASSES = np.array([[0.6], [0.95]])


def estimate(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.8, rounds: int = 200) -> np.ndarray:
    """The probability of good for each vote pattern.

    ``patterns`` has a row for each combination of votes and ``counts`` how many documents gave it. Votes count as
    independent given the truth. Each rule looks for one fault, and a bad document need not have that one: rules start
    by passing 95 % of the good and 60 % of the bad, and pseudo-counts of the same rates keep a rule that hardly ever
    votes from being taken as certain.
    """
    yes, no = patterns == 1, patterns == 0
    good, says_yes = prior, np.tile(PASSES, patterns.shape[1])
    posterior = np.full(len(patterns), prior)
    for _ in range(rounds):
        logs = [np.log(p) + yes @ np.log(s) + no @ np.log(1 - s) for p, s in ((1 - good, says_yes[0]), (good, says_yes[1]))]
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        weights = np.stack([(1 - posterior) * counts, posterior * counts])
        extra = 0.01 * counts.sum() + 1
        says_yes = (weights @ yes + extra * PASSES) / (weights @ (yes | no) + extra)
        good = (weights[1].sum() + extra * prior) / (counts.sum() + extra)
        if np.abs(posterior - before).max() < 1e-9:
            break
    return posterior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10,
                  max_repeated: float = 0.2, threshold: float = 0.5) -> DataFrame:
    """Measurements, ``base_failed``, ``quality`` (posterior probability) and ``kept`` for every row.

    Documents of fewer than ``min_words`` words, or with more than ``max_repeated`` of them in repeated passages, fail
    outright and take no part in the estimate. Null and empty texts have no words and fail. Rows of equal text are
    judged alike. The driver only gets the counts of the vote patterns, at most three to the power of the rule count.
    """
    rules = rule_votes()
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(max_repeated * 100))
    measured = measure_texts(docs, id_col, text_col).withColumn("base_failed", failed)
    measured = materialize(measured.withColumn("votes", F.array(*rules.values())))
    seen = measured.filter("NOT base_failed").groupBy("votes").count().collect()
    chances = measured.sparkSession.createDataFrame([], "votes array<int>, quality double")
    if seen:
        seen.sort(key=lambda r: r["votes"])
        quality = estimate(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], dtype=float))
        chances = measured.sparkSession.createDataFrame(
            [(r["votes"], float(q)) for r, q in zip(seen, quality)], "votes array<int>, quality double")
    judged = measured.join(F.broadcast(chances), "votes", "left")
    quality = F.when(F.col("base_failed"), 0.0).otherwise(F.col("quality"))
    return judged.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (quality >= threshold))
