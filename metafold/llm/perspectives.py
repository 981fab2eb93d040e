"""Training dialogues from every participant's point of view.

For each participant of a conversation the whole dialogue is rendered once more: their
turns as the assistant's, everyone else's as a named user's, with a mask that trains on
the assistant's words only.

Dialogues are rendered one message a row, and in parts of a bounded number of turns, so
no task gathers a whole conversation, however long it is. A dialogue is its parts in
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, speaker and part of the dialogue.

    Input: conv_id, turn, role (who speaks) and text. Output: conv_id, speaker, part,
    text, and mask, the [start, end) character spans of ``text`` to train on.

    - Parts hold the turns of one range of turn numbers; turns without a number are last.
    - Turns with the same number are ordered by speaker and text. A turn that is there
      twice (same number, speaker and text) is rendered once.
    - A null text is empty, a null role speaks as "unknown". System turns set the scene
      for all and are nobody's perspective.
    - Turns without a conv_id are one conversation, whose conv_id is null.
    - Markers inside a text or a speaker's name are broken up and a name has no line
      breaks, so neither can end its own turn.
    """

    def safe(text):
        return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")

    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), safe(F.coalesce("text", F.lit(""))).alias("said"), F.floor(F.col("turn") / part_turns).alias("range")
    ).distinct()
    speakers = plain.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    header = F.when(own, "assistant").when(F.col("role") == "system", "system").otherwise(F.concat(F.lit("user name="), safe(F.regexp_replace("role", r"\s", " "))))
    seen = plain.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id",
        "speaker",
        "range",
        F.struct(
            F.col("turn").isNull().alias("last"),
            "turn",
            "role",
            "said",
            own.alias("own"),
            F.concat(F.lit(START), header, F.lit("\n")).alias("head"),
        ).alias("message"),
    )
    parts = seen.groupBy("conv_id", "speaker", "range").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    rendered = F.transform("messages", lambda m: F.concat(m["head"], m["said"], F.lit(END + "\n")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(done, m):
        start = done["at"] + F.char_length(m["head"])
        # The end marker is trained too: the assistant has to learn to stop.
        end = start + F.char_length(m["said"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    order = Window.partitionBy("conv_id", "speaker").orderBy(F.col("range").asc_nulls_last())
    return parts.select(
        "conv_id",
        "speaker",
        (F.row_number().over(order) - 1).alias("part"),
        F.array_join(rendered, "").alias("text"),
        F.aggregate("messages", empty, add)["mask"].alias("mask"),
    )


def perspectives_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return perspectives(spark.read.parquet(f"{root}/conversations.parquet"))
