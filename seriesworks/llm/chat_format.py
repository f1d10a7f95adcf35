"""Chat formatting from every participant's point of view.

One dialogue gives one training text per participant. In each, that participant is the assistant, whose words are
learned, and all others are users with a name. Turns are framed as ``<|im_start|>role`` ... ``<|im_end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """A speaker's words cannot open or close a turn: the bar of a frame mark is set apart."""
    return F.replace(F.replace(text, F.lit("<|im_"), F.lit("< |im_")), F.lit("_end|>"), F.lit("_end| >"))


def _name(speaker: Column) -> Column:
    return F.regexp_replace(speaker, r"[\s<>|]+", "_")


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", narrator: str = "system",
                        turns_per_part: int = 256) -> DataFrame:
    """Render each dialogue once for each participant.

    Returns ``conv_id``, ``part``, ``assistant`` (the participant), ``text``, ``n_turns`` and ``mask``: the spans
    [start, end) of ``text``, in characters, that the model should learn, i.e. the participant's own words with their
    closing mark. Speaker ``narrator`` gives the system turns and is nobody's perspective.

    Turns are ordered by number, then speaker and text; a null number comes first. Exact repeats of a turn count once.
    A null speaker is ``unknown``, a null text is empty. A dialogue of the narrator alone gives no row. Dialogues are
    cut into parts by ``turn div turns_per_part``, so one of any length is spread over many rows; every
    participant gets every part, with an empty mask where they are silent. Parts joined in order are the whole dialogue.
    """
    said = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.floor(F.coalesce(F.col(turn_col), F.lit(0)) / turns_per_part).cast("long").alias("part"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        whole_text(text_col).alias("text"))
    # Who takes part in a dialogue of several parts is told to each part by a row of its own, so no text is moved for it.
    told = (said.groupBy("conv_id").agg(F.collect_set("part").alias("parts"), F.collect_set("speaker").alias("everyone"))
            .filter(F.size("parts") > 1).select("conv_id", F.explode("parts").alias("part"), "everyone"))
    parts = (said.select("conv_id", "part", F.struct("turn", "speaker", "text").alias("said"))
             .unionByName(told, allowMissingColumns=True).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_set("said")).alias("turns"), F.first("everyone", ignorenulls=True).alias("everyone")))
    speakers = F.array_remove(F.coalesce("everyone", F.array_distinct(F.col("turns.speaker"))), narrator)
    views = parts.select("conv_id", "part", "turns", F.explode(speakers).alias("assistant"))

    def head(turn: Column) -> Column:
        role = (F.when(turn["speaker"] == F.col("assistant"), "assistant")
                .when(turn["speaker"] == narrator, "system")
                .otherwise(F.concat(F.lit("user name="), _name(turn["speaker"]))))
        return F.concat(F.lit(START), role, F.lit("\n"))

    framed = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(_plain(t["text"]), F.lit(END + "\n")).alias("body"),
        (t["speaker"] == F.col("assistant")).alias("own")))
    views = views.select("conv_id", "part", "assistant", framed.alias("turns"))
    sizes = F.transform("turns", lambda t: F.char_length(t["head"]) + F.char_length(t["body"]))
    views = views.withColumn("sizes", sizes)
    # Where each turn begins: the sizes of all turns before it.
    spans = F.transform("turns", lambda t, i: F.struct(
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.char_length(t["head"])).alias("start"),
        (F.aggregate(F.slice("sizes", F.lit(1), i + 1), F.lit(0), lambda a, b: a + b) - 1).alias("end"),
        t["own"].alias("own")))
    mask = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"], s["end"]))
    return views.select(
        "conv_id", "part", "assistant",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.size("turns").alias("n_turns"), mask.alias("mask"))
