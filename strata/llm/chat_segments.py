"""Formatting conversations as segments of text with a training loss flag each.

A template names the marks around a turn and the roles whose texts are learned. A finite-state
machine over the roles tells whether the turns come in a valid order. Control strings inside
texts are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks begin with ``<|`` and a letter. Inside texts ``<|`` is written ``<||``, so none can occur there."""

    begin: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: For each state (the role before, or "start") the roles that may follow.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


TEMPLATE = ChatTemplate()


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss): joined, the texts are the formatted conversation, and
    the segments with ``loss`` hold just what learned roles say. ``valid`` tells whether the order
    of roles is allowed; conversations with other orders are formatted as well. Missing texts and
    roles count as empty. Rows of one turn number stand in order of role and text; repeated rows stay.
    """
    spoken = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(spoken)).alias("turns"))

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for before, roles in template.follows.items():
            allowed = allowed | ((state == before) & turn["role"].isin(*roles))
        return F.when(allowed, turn["role"]).otherwise("rejected")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.begin), _escape(turn["role"]), F.lit(template.after_role))
        return F.array(segment(head, F.lit(False)), segment(_escape(turn["text"]), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.end + "\n"), F.lit(False)))

    return chats.select("conv_id", F.aggregate("turns", F.lit("start"), step).isin(*template.final).alias("valid"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(chats: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Read formatted conversations back: their ``formatted`` text, their ``turns`` as an array of
    (role, text), and ``learned``, the text of the segments under the loss."""
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
    marks = "|".join(f"\\Q{mark}\\E" for mark in (template.after_role, template.end))

    def turn(text: Column) -> Column:
        parts = F.split(text, marks)
        return F.struct(_unescape(F.get(parts, F.lit(0))).alias("role"), _unescape(F.get(parts, F.lit(1))).alias("text"))

    read = chats.withColumn("formatted", joined).withColumn("learned", learned)
    after_first = F.split("formatted", f"\\Q{template.begin}\\E")
    return read.withColumn("turns", F.transform(F.slice(after_first, 2, 1 << 30), turn))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what was read, one row per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
