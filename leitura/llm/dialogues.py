"""Conversations from each speaker's point of view, as training examples.

A dialogue among several people teaches a model most when it plays each of
them once: for every participant the dialogue is written out with that
speaker as the assistant and all others as users, by name. Only the assistant's
words are to be learnt from, so their places in the text come along as a mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.expressions import let, starts

#: Turns written into one example; longer dialogues give several, in order.
TURNS = 64


def _plain(text: Column) -> Column:
    """``text`` in which nothing reads as a control mark: a backslash goes into
    ``<|`` and ``|>``, and one more where some stand already, so that taking one
    away gives the text back."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|"), r"\|(\\*)>", r"|$1\\>")


def _message(turn: Column, speaker: Column) -> Column:
    """Head and words of one turn, as a struct (head, words, own)."""
    own = turn["speaker"] == speaker
    role = F.when(turn["speaker"] == "system", "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), _plain(turn["speaker"])))
    return F.struct(
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"), F.concat(_plain(turn["text"]), F.lit("<|end|>\n")).alias("words"), own.alias("own")
    )


def rotate_speakers(messages: DataFrame) -> DataFrame:
    """(conv_id, part, speaker, text, mask) for every participant of every
    conversation in ``messages`` (conv_id, turn, role, text).

    ``mask`` lists the stretches of ``text`` (characters, end exclusive) that
    ``speaker`` says, with the end sign. The role ``system`` sets the scene and
    takes no part. Each part covers up to TURNS turn numbers, in which equal
    rows count once and turns with one number are ordered by speaker and text.
    Every participant gets every part, with an empty mask where they are silent,
    and each part opens with the system messages that came before it; but for
    these, a speaker's parts joined in order are the whole dialogue.

    Messages without a turn number stand alone in parts of their own, below 0,
    after all system messages; a system message without one opens part 0. A
    NULL role speaks as ``unknown``, a NULL text is empty, and messages with no
    conversation are left out. Control marks inside texts and names are written
    with a backslash, so no message can pass for another turn.
    """
    clean = messages.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    )
    system = F.col("speaker") == "system"
    alone = F.when(system, 0).otherwise(-1 - F.pmod(F.xxhash64("speaker", "text"), F.lit(2**62)))
    clean = clean.withColumn("part", F.coalesce(F.floor(F.col("turn") / TURNS), alone))
    turn = F.struct("turn", "speaker", "text")
    parts = clean.distinct().groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    # What a part of a longer conversation can't tell by itself. It is dealt out
    # by part, so that no machine has to hold a whole conversation.
    longer = clean.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"),
        F.collect_set(F.when(~system, F.col("speaker"))).alias("everyone"),
        F.collect_set(F.when(system, F.struct("part", turn.alias("said")))).alias("scene"),
    ).where(F.size("parts") > 1).select("conv_id", F.explode("parts").alias("part"), "everyone", "scene")
    before = F.filter("scene", lambda s: (F.col("part") < 0) | (s["part"] < F.col("part")))
    longer = longer.select("conv_id", "part", "everyone", F.transform(F.array_sort(before), lambda s: s["said"]).alias("before"))

    present = F.array_remove(F.array_distinct(F.transform("turns", lambda t: t["speaker"])), "system")
    views = parts.join(longer, ["conv_id", "part"], "left").select(
        "conv_id", "part", F.coalesce(F.concat("before", "turns"), "turns").alias("turns"), F.explode(F.coalesce("everyone", present)).alias("speaker")
    )
    said = views.select("conv_id", "part", "speaker", F.transform("turns", lambda t: _message(t, F.col("speaker"))).alias("said"))
    lengths = F.transform("said", lambda m: F.length(m["head"]) + F.length(m["words"]))

    def spans(begin: Column) -> Column:
        def span(m: Column, i: Column) -> Column:
            at = F.get(begin, i) + F.length(m["head"])
            return F.when(m["own"], F.struct(at.alias("start"), (at + F.length(m["words"]) - 1).alias("end")))

        return F.filter(F.transform("said", span), lambda x: x.isNotNull())

    text = F.array_join(F.transform("said", lambda m: F.concat(m["head"], m["words"])), "")
    return said.select("conv_id", "part", "speaker", text.alias("text"), let(starts(lengths), spans).alias("mask"))


def speaker_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation under ``root`` from every participant's view."""
    return rotate_speakers(spark.read.parquet(f"{root}/conversations.parquet"))
