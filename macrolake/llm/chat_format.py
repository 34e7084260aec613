"""Chat transcripts as training text, with the spans a model is trained on.

A conversation's turns are sorted, adjacent turns of one role are merged into one
message, and messages are written one after the other:

    <|im_start|>role
    text<|im_end|>

Merged turns are parted by ``<|im_sep|>``.  Strings in a role or text that this
or another common chat template treats as control (``<|``, ``<s>``, ``</s>``,
``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``) get a backslash after their
first bracket, so no text can open or close a turn; `read_turns` and `loss_text`
take it out again.  Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with every control string, escaped or not, escaped once more."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def format_chats(turns: DataFrame, id_col: str = "conv_id", trained_role: str = "assistant"
                 ) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length), counted in characters from 1, of each
    text of ``trained_role``.  Turns are ordered by ``turn`` (null first), then role
    and text, so ties and repeated rows, which are all kept, have a fixed place.  A
    null role or text counts as empty, and a line end inside a role as a space.
    Other columns are ignored; an empty table gives an empty result.
    """
    role = F.translate(F.coalesce(F.col("role"), F.lit("")), "\n", " ")
    turn = F.struct(F.col("turn"), escape(role).alias("role"),
                    escape(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    empty_messages = F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)")

    def merge(messages: Column, t: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        joined = F.struct(t["role"].alias("role"),
                          F.concat(last["texts"], F.array(t["text"])).alias("texts"))
        single = F.struct(t["role"].alias("role"), F.array(t["text"]).alias("texts"))
        return F.when(last["role"] == t["role"], F.concat(
            F.slice(messages, F.lit(1), F.size(messages) - 1), F.array(joined))
        ).otherwise(F.concat(messages, F.array(single)))

    messages = chats.select("id", F.aggregate("turns", empty_messages, merge).alias("messages"))
    formatted = F.array_join(F.transform("messages", lambda m: F.concat(
        F.lit(START), m["role"], F.lit("\n"), F.array_join(m["texts"], SEPARATOR),
        F.lit(END + "\n"))), "")

    # A running position over all texts; each text is followed by a separator or the
    # message's end, and the first of a message comes after its start, role and line end.
    pieces = F.flatten(F.transform("messages", lambda m: F.transform(m["texts"], lambda x, i: F.struct(
        (m["role"] == trained_role).alias("trained"),
        F.when(i == 0, F.length(m["role"]) + len(START) + 1).otherwise(0).alias("before"),
        F.length(x).alias("length"),
        F.when(i == F.size(m["texts"]) - 1, len(END) + 1).otherwise(len(SEPARATOR)).alias("after")))))
    start = F.expr("struct(1 as at, cast(array() as array<struct<start:int,length:int>>) as spans)")

    def step(acc: Column, p: Column) -> Column:
        span = F.struct((acc["at"] + p["before"]).alias("start"), p["length"].alias("length"))
        return F.struct(
            (acc["at"] + p["before"] + p["length"] + p["after"]).alias("at"),
            F.when(p["trained"], F.concat(acc["spans"], F.array(span)))
            .otherwise(acc["spans"]).alias("spans"))

    return messages.select(F.col("id").alias(id_col), formatted.alias("formatted"),
                           F.aggregate(pieces, start, step)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, merged ones parted again."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(
            unescape(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"),
            unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back, as counts and digests.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` covers the text under the loss mask.
    """
    read_back = format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    transcript = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
