"""Language identification by compression.

Text is shortest when compressed with a dictionary of its own language. One dictionary per language is raw sample text;
a document's blocks are compressed with each of them, and the language with the smallest total wins. Where the runner-up
is nearly as small, the answer is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 6
BLOCK = 4096


def train_dictionaries(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                       samples: int = 200) -> dict[str, bytes]:
    """One dictionary per language: up to ``samples`` of its labelled texts, whole and in lower case.

    Texts are chosen by a hash of their content. Rows without a language, or without a letter, teach nothing. All
    dictionaries are as long as the longest: the others have their text repeated.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = texts.select("lang", "draw").distinct().withColumn("rank", rank).filter(F.col("rank") <= samples)
    chosen = (texts.join(F.broadcast(drawn), ["lang", "draw"])
              .groupBy("lang", "rank").agg(F.min("text").alias("text")))
    found: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        found.setdefault(row.lang, []).append(row.text.lower())
    joined = {lang: "\n".join(texts).encode() + b"\n" for lang, texts in found.items()}
    # Dictionaries of equal size, so that no language wins by having seen more.
    size = max(map(len, joined.values()), default=0)
    return {lang: (text * -(-size // len(text)))[:size] for lang, text in joined.items()}


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


class Identifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = [_compressor(dictionaries[lang]) for lang in self.languages]

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes by language.

        Blocks are compressed apart, as a long text would else become its own dictionary.
        """
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return [sum(len(compressor.compress(b)) for b in blocks) for compressor in self.compressors]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
             min_margin: float = 0.002) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; columns of these names are replaced.

    ``score`` is how much smaller the best size is than the runner-up, as a share of it (0 to 1); below ``min_margin``
    the row is rejected. Ties go to the language first in the alphabet and score 0. A null text or one without a letter
    is ``und``, score 0, rejected; so is every text when nothing was learned.
    """
    identifiers: list[Identifier] = []

    def judge(text: str | None) -> tuple[str, float]:
        identifier = identifiers[0]
        if text is None or not identifier.languages:
            return UNKNOWN, 0.0
        sizes = identifier.sizes(text)
        if len(sizes) == 1:
            return identifier.languages[0], 1.0
        best, second = sorted(sizes)[:2]
        return identifier.languages[sizes.index(best)], 1 - best / second

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifiers[:] = [Identifier(dictionaries)]
        for texts in batches:
            yield pd.DataFrame([judge(text) for text in texts], columns=["lang_pred", "score"])

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    found = docs.drop("lang_pred", "score", "rejected", "found").withColumn("found", predict(text))
    found = found.select("*", "found.*").drop("found")
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_margin))
