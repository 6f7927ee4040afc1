"""Chat formatting: turns become template segments with loss flags, and can be read back exactly."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles that are learned, and the order of roles that is valid.

    ``order`` maps a state to the state each role leads to; ``ends`` are the states a conversation may
    stop in. Marks must not contain a backslash, which escapes them inside texts.
    """

    open: str = "<turn>"
    body: str = "<text>"
    close: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    ends: tuple[str, ...] = ("answered",)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double backslashes, then break each mark by a backslash behind its first character."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.open, template.body, template.close):
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: id, ``segments`` (text, loss), ``valid`` and ``state``.

    ``turns`` has the id, turn, role and text. Rows are ordered by turn, equal turns by role and text; all
    rows are kept, so a repeated row is a repeated turn. Null roles and texts count as empty; rows without
    an id form one conversation. The segments joined are the formatted conversation. ``valid`` says whether
    the roles follow the template's order; a conversation out of order is formatted all the same, and
    ``state`` tells where it stopped. A conversation is one value here, so it must fit a row.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select(F.col(id_col), row.alias("row")).groupBy(id_col).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    step = F.create_map(*[F.lit(x) for state, ways in template.order.items() for role, to in ways.items() for x in (f"{state} {role}", to)])
    state = F.aggregate("rows", F.lit("start"), lambda s, r: F.coalesce(F.try_element_at(step, F.concat(s, F.lit(" "), r["role"])), F.lit("out of order")))
    text = lambda x, loss: F.struct(x.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("rows", lambda r: F.array(
        text(F.concat(F.lit(template.open), escape(r["role"], template), F.lit(template.body)), F.lit(False)),
        text(escape(r["text"], template), r["role"].isin(*template.loss_roles)),
        text(F.lit(template.close), F.lit(False)))))
    return talks.select(id_col, segments.alias("segments"), state.alias("state")).withColumn("valid", F.col("state").isin(*template.ends))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    parts = F.split(formatted, re.escape(template.close), -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, template.body, 1), F.lit(len(template.open) + 1))).alias("role"),
        unescape(F.substr(t, F.instr(t, template.body) + len(template.body))).alias("text")))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from each formatted conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the text under the loss flags. Rows and nulls as in :func:`format_chats`.
    """
    made = format_chats(turns, template, id_col)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    texts = made.select(id_col, "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), F.array_join(learned, "").alias("learned"))
    read = texts.withColumn("read", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda x: F.sha2(x.cast("binary"), 256)
    return read.select(
        id_col, F.size("read").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "valid")
