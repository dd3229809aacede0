"""Chat formatting: conversations as training text, with a mask of what to learn.

A conversation's turns are collected as structs and sorted, adjacent turns of one role
are merged into a block, and the blocks are joined into text, with Spark expressions only:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    ...

Control strings start with "<|". A text that holds one is escaped by a backslash,
"<\\|", and one that holds "<\\|" gets one more, so that every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_line|>"
#: The role whose texts are learned.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings: one more backslash between each "<" and "|"."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id and `segments`, an array of (text, learn).

    The segments' texts, joined, are the formatted conversation; a trainer encodes them
    one by one and computes its loss on those to learn: each text of an assistant, without
    the marks around it. Turns go by number; null numbers come first, and turns of one number
    go by role and text, so repeated rows stay as turns of their own. A null role or text
    counts as empty, and a null id is a conversation too. Other columns are ignored. A
    conversation becomes one training record, so it has to fit into a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    sorted_turns = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    # A block starts wherever the role differs from the turn before.
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (k == 1) | (
        F.element_at("turns", k)["role"] != F.element_at("turns", F.greatest(k - 1, F.lit(1)))["role"]))
    merged = sorted_turns.withColumn("starts", starts).withColumn("blocks", F.transform("starts", lambda start, k: F.struct(
        F.element_at("turns", start)["role"].alias("role"),
        F.slice("turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start)["text"].alias("texts"))))

    def segments(block: Column) -> Column:
        """Heading, texts with marks between them, and end of a block."""
        head = F.concat(F.lit(START), F.replace(escape(block["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        learn = block["role"] == LEARNED
        return F.flatten(F.transform(block["texts"], lambda text, k: F.array(
            F.struct(F.when(k == 0, head).otherwise(F.lit(BETWEEN)).alias("text"), F.lit(False).alias("learn")),
            F.struct(escape(text).alias("text"), learn.alias("learn")),
            F.struct(F.when(k == F.size(block["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("text"),
                     F.lit(False).alias("learn")))))

    return merged.select(F.col("id").alias(id_col), F.filter(
        F.flatten(F.transform("blocks", segments)), lambda s: s["learn"] | (s["text"] != "")).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order and as they were given."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, k: k > 0)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n")))
        texts = F.regexp_extract(block, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)
        return F.transform(F.split(texts, r"<\|im_sep\|>"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text to learn, unescaped and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_back(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of what formatted conversations hold, read from their text and mask alone.

    Per conversation: id, n_turns, turns_sha256 (role, line break, text and line break of
    each turn), loss_chars and loss_sha256 of the text to learn, formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = conversations.withColumns({"formatted": formatted_text(F.col("segments")),
                                      "learned": learned_text(F.col("segments"))}) \
        .withColumn("turns", read_turns(F.col("formatted")))
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
