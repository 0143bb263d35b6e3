"""Chat training texts from every participant's point of view.

A dialogue of several speakers becomes one training text for each of them: that speaker is the
assistant, whose words are learned, and everyone else is a named user. System messages stay what they are
and speak for nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A rendered dialogue is cut between messages after about this many characters; nothing is left out.
PART_CHARS = 100_000
#: Messages are ordered and measured in ranges of so many turns, so no task gets a whole long conversation.
TURNS = 256
END = "<|end|>\n"


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """(conv_id, assistant, part, text, learned, n_messages) for each speaker of each conversation.

    messages has conv_id, turn, role (the speaker, or system) and text. learned lists the spans
    [start, end) of text, in characters, that the assistant says, each with its end mark. Messages go by turn,
    nulls first, and ties by role and text; repeated rows are repeated messages. A null role is the speaker "unknown", a null text an empty
    message, and a null conv_id a conversation like any other. A conversation of system messages alone has no
    perspective. "<|" within a message or name becomes "< |", so only this job writes marks.
    """
    turns = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(2**63)))  # a missing turn comes first
    said = messages.select(
        F.struct("conv_id").alias("conv"), "turn", turns.alias("turns"), F.coalesce(_plain("role"), F.lit("unknown")).alias("speaker"), F.coalesce(_plain("text"), F.lit("")).alias("content")
    )
    speakers = said.filter("speaker != 'system'").select("conv", F.col("speaker").alias("assistant")).distinct()
    seen = said.join(said.select("conv", "turns").distinct().join(speakers, "conv"), ["conv", "turns"])
    own = F.col("speaker") == F.col("assistant")
    head = F.when(own, F.lit("<|assistant|>\n")).when(F.col("speaker") == "system", F.lit("<|system|>\n")).otherwise(F.concat(F.lit("<|user "), "speaker", F.lit("|>\n")))
    seen = seen.withColumns({"own": own, "head": F.length(head), "message": F.concat(head, "content", F.lit(END))})

    earlier = W.partitionBy("conv", "assistant").orderBy("turns").rowsBetween(W.unboundedPreceding, -1)
    sizes = seen.groupBy("conv", "assistant", "turns").agg(F.sum(F.length("message")).alias("size"))
    sizes = sizes.select("conv", "assistant", "turns", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("earlier"))
    order = W.partitionBy("conv", "assistant", "turns").orderBy("turn", "speaker", "content")
    before = F.coalesce(F.sum(F.length("message")).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    seen = seen.join(sizes, ["conv", "assistant", "turns"]).withColumn("start", F.col("earlier") + before).withColumn("part", F.floor(F.col("start") / PART_CHARS).cast("int"))
    lines = F.array_sort(F.collect_list(F.struct("start", "message", "own", "head")))
    whole = seen.groupBy("conv", "assistant", "part").agg(lines.alias("lines"))

    def span(line: Column) -> Column:
        begin = line["start"] - F.element_at("lines", 1)["start"]
        return F.struct((begin + line["head"]).alias("start"), (begin + F.length(line["message"])).alias("end"))

    text = F.array_join(F.transform("lines", lambda line: line["message"]), "")
    learned = F.transform(F.filter("lines", lambda line: line["own"]), span)
    return whole.select("conv.conv_id", "assistant", "part", text.alias("text"), learned.alias("learned"), F.size("lines").alias("n_messages"))


def _plain(column: str) -> Column:
    return F.replace(F.col(column), F.lit("<|"), F.lit("< |"))
