"""Formatting conversations for training, one example for each assistant reply.

A conversation becomes text by marking every turn with its role. Each assistant turn gives one
example: the conversation up to and including that turn, with a loss mask over the reply's own text
alone. When turns follow the last reply, one more example without a mask carries the whole
conversation, so the formatted data holds every turn and can be read back.

Control strings inside texts, including those of other common templates, are escaped by a backslash
after their first character, and longer runs of backslashes by one more, so unescaping is exact.

Defined results: a null text or role is empty, rows are ordered by turn (null first), then role and
text; repeated rows are turns of their own. A conversation is one value and has to fit into a row.
The examples of a long conversation repeat its beginning: their total length grows with the square
of its turns, as that is what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of <s> </s> [INST] [/INST] <<SYS>> <</SYS>> <|im_start|>
# <|im_end|> <|endoftext|>.
_CONTROL = r"(/?s>|/?INST\]|/?SYS>>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
REPLY = "assistant"


def escape(text: str | Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: str | Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Training examples of `turns` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, example (from 1), text, loss_start (characters before the trainable reply),
    loss_chars (0 without a reply) and closes (whether it is the conversation's longest example).
    """
    turns = turns.select(
        "conv_id", "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    marked = turns.select(
        "conv_id",
        F.row_number().over(in_order).alias("n"),
        (F.col("role") == REPLY).alias("reply"),
        F.length(head).alias("head_chars"),
        F.concat(head, escape("text"), F.lit(END)).alias("marked"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.withColumn("stop", F.sum(F.length("marked")).over(so_far))
    talks = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "reply", "head_chars", "stop", "marked"))).alias("turns")
    )
    talks = talks.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["marked"]), "").alias("whole"),
        F.filter("turns", lambda t: t["reply"] | (t["n"] == F.size("turns"))).alias("targets"),
    )
    last = F.size("targets")
    start = F.col("target.stop") - F.length("target.marked") + F.col("target.head_chars")
    return (
        talks.select("conv_id", "whole", last.alias("last"), F.posexplode("targets").alias("position", "target"))
        .select(
            "conv_id",
            (F.col("position") + 1).alias("example"),
            F.substring("whole", F.lit(1), F.col("target.stop").cast("int")).alias("text"),
            start.alias("loss_start"),
            F.when(F.col("target.reply"), F.col("target.stop") - len(END) - start).otherwise(0).alias("loss_chars"),
            (F.col("position") + 1 == F.col("last")).alias("closes"),
        )
    )


def read_turns(text: str | Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(text, END.replace("|", r"\|"), -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            F.url_decode(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"),
            unescape(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def trainable_text(examples: DataFrame) -> Column:
    """The unescaped text under an example's loss mask."""
    start, chars = (F.col(name).cast("int") for name in ("loss_start", "loss_chars"))
    return unescape(F.substring(examples["text"], start + 1, chars))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns` and read them back: per conversation its turns and trainable text as digests."""
    examples = reply_examples(turns)
    read = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.when(F.col("loss_chars") > 0, F.struct("example", trainable_text(examples).alias("text"))).alias("reply"),
        F.when(F.col("closes"), F.col("text")).alias("whole"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r["text"]), "").alias("loss"),
        read_turns(F.max("whole")).alias("turns"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
