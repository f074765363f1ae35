"""Chat transcripts as single training texts, built from Spark expressions only.

A conversation's turns are collected as structs, sorted, and joined under a template::

    <|im_start|>user
    first question<|im_part|>a second message of the same speaker<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Neighbouring turns of one role share a header. A control string inside a message is
written with a backslash after ``<``, so the template can always be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"
_TURN_MARK = r"<\|im_(?:start|part)\|>"


def escaped(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` is the loss mask: for every turn of ``trained_role``, the number of its
    turn mark in the text (from 0) and the start and length, in characters after that mark,
    of what is trained on. Rows are ordered by turn, then role and text; rows without a
    turn number come last, and repeated rows are turns of their own. A null text counts as
    empty, a null role as an unnamed one, and rows without a conversation id form one
    conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.col(turn_col).isNull().alias("unnumbered"),
        F.col(turn_col).alias("turn"),
        F.url_encode(F.coalesce(F.col(role_col), F.lit(""))).alias("role"),
        escaped(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def same_speaker(t: Column, i: Column) -> Column:
        return (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])

    def piece(t: Column, i: Column) -> Column:
        header = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), t["role"], F.lit("\n"))
        return F.concat(F.when(same_speaker(t, i), F.lit(PART)).otherwise(header), t["text"])

    def span(t: Column, i: Column) -> Column:
        start = F.when(same_speaker(t, i), 0).otherwise(F.char_length(t["role"]) + 1)
        return F.struct(t["role"].alias("role"), i.alias("mark"), start.alias("start"), F.char_length(t["text"]).alias("length"))

    spans = F.filter(F.transform("turns", span), lambda s: s["role"] == trained_role)
    return sorted_turns.select(
        "conv_id",
        F.concat(F.array_join(F.transform("turns", piece), ""), F.lit(END)).alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["mark"], s["start"], s["length"])).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text) in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        start = F.char_length(role) + 2
        body = F.substring(block, start, F.char_length(block) - start - len(END) + 1)
        return F.transform(
            F.split(body, r"<\|im_part\|>"), lambda t: F.struct(F.url_decode(role).alias("role"), unescaped(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as the speakers wrote it, with nothing in between."""
    after_marks = F.split(formatted, _TURN_MARK)
    texts = F.transform(loss_spans, lambda s: unescaped(F.substring(F.get(after_marks, s["mark"] + 1), s["start"] + 1, s["length"])))
    return F.array_join(texts, "")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what ``format_conversations`` wrote, read back from its output."""
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
