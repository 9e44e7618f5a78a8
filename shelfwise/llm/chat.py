"""Conversations as training text, one piece per turn, that can be read back.

A turn's content is a list of typed parts. A visitor turns each part into text
of the piece: text parts with their control strings escaped; images, audio and
documents as placeholders in order, their references recorded beside the piece.
A conversation's text is its pieces end to end, so no row has to hold a whole
conversation unless ``joined`` is asked for one.

Escaping puts a backslash after the first character of a control string, and one
more where backslashes stand there already. A text then holds no control string,
all else in it stays as it is, and taking those backslashes away restores it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTACHED = ("image", "audio", "document")
PART = "struct<kind:string,text:string,reference:string,amount:double>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of turns, strings that texts may not hold, the role to learn from, and what attachments cost.

    Marks and control strings have two characters at least, hold no backslash,
    and none begins inside another.
    """

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learnt_role: str = "assistant"
    image_tokens: float = 1.0  # for each patch of an image
    audio_tokens: float = 25.0  # for each second of sound
    document_tokens: float = 600.0  # for each page of a document

    def mark(self, kind: str) -> str:
        """The placeholder of an attachment; that of "text" parts two texts that follow one another."""
        return f"<|{kind}|>"

    def escaped(self, text: Column) -> Column:
        """``text`` without marks and control strings."""
        return F.regexp_replace(text, self._controls("{first}(?={rest})"), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """The text that ``escaped`` was given."""
        return F.regexp_replace(text, self._controls(r"(?<={first})\\(?={rest})"), "")

    def _controls(self, form: str) -> str:
        rests: dict[str, list[str]] = {}
        for c in (self.turn, self.says, self.end, *map(self.mark, ("text", *ATTACHED)), *self.control):
            rests.setdefault(re.escape(c[0]), []).append(re.escape(c[1:]))
        return "|".join(form.format(first=f, rest=rf"\\*+(?:{'|'.join(r)})") for f, r in rests.items())


class PartVisitor:
    """What becomes of each kind of part: its text in the piece, the runs of its loss mask, its attachment."""

    def __init__(self, template: ChatTemplate, learnt: Column):
        self.template = template
        self.learnt = learnt

    def visit(self, part: Column, after_text: Column) -> Column:
        """Dispatch on the part's kind; a part of no known kind counts as text."""
        out = self.text(part, after_text)
        for kind in ATTACHED:
            out = F.when(part["kind"] == kind, getattr(self, kind)(part)).otherwise(out)
        return out

    def text(self, part: Column, after_text: Column) -> Column:
        mark = F.when(after_text, self.template.mark("text")).otherwise("")
        text = self.template.escaped(F.coalesce(part["text"], F.lit("")))
        runs = F.array(_run(F.length(mark), F.lit(False)), _run(F.length(text), self.learnt))
        return _visited(F.concat(mark, text), runs, F.lit(None))

    def image(self, part: Column) -> Column:
        return self._attachment("image", part, self.template.image_tokens)

    def audio(self, part: Column) -> Column:
        return self._attachment("audio", part, self.template.audio_tokens)

    def document(self, part: Column) -> Column:
        return self._attachment("document", part, self.template.document_tokens)

    def _attachment(self, kind: str, part: Column, rate: float) -> Column:
        mark = self.template.mark(kind)
        tokens = F.ceil(F.coalesce(part["amount"], F.lit(1.0)) * rate)
        recorded = F.struct(F.lit(kind).alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))
        return _visited(F.lit(mark), F.array(_run(F.lit(len(mark)), F.lit(False))), recorded)


def formatted_turns(
    messages: DataFrame, content: Column | None = None, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One piece of training text per row of ``messages``, which needs ``conv_id``, ``turn`` and ``role``.

    ``content`` is an array of parts (``PART``); without it, the column ``text``
    is each turn's only part. Columns: conv_id, place (from 0, by turn; null
    turns last, ties by role and content), piece, mask (runs of characters and
    whether they are learnt, over the whole piece), attachments (kind, reference
    and the tokens that the placeholder stands for) and attached_tokens.

    Null roles and texts count as empty, a null content as no parts, and an
    attachment without an amount as one patch, second or page. Repeated rows are
    turns of their own. Other columns are ignored.
    """
    if content is None:
        null = F.lit(None)
        content = F.array(F.struct(F.lit("text"), F.col("text").cast("string"), null, null))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"), F.coalesce(content, F.array()).cast(f"array<{PART}>").alias("content")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "content")
    turns = turns.withColumn("place", F.row_number().over(in_order) - 1)

    visitor = PartVisitor(template, F.col("role") == template.learnt_role)
    is_text = lambda part: ~F.coalesce(part["kind"].isin(*ATTACHED), F.lit(False))
    after_text = lambda at: (at > 0) & is_text(F.get("content", at - 1))
    visited = F.transform("content", lambda part, at: visitor.visit(part, after_text(at)))
    head = F.concat(F.lit(template.turn), template.escaped(F.col("role")), F.lit(template.says))
    runs = F.concat(
        F.array(_run(F.length("head"), F.lit(False))),
        F.flatten("visited.runs"),
        F.array(_run(F.lit(len(template.end)), F.lit(False))),
    )
    attachments = F.filter("visited.attachment", lambda a: a.isNotNull())
    return (
        turns.select("conv_id", "place", head.alias("head"), visited.alias("visited"))
        .select(
            "conv_id",
            "place",
            F.concat("head", F.array_join("visited.text", ""), F.lit(template.end)).alias("piece"),
            F.filter(runs, lambda r: r["length"] > 0).alias("mask"),
            attachments.alias("attachments"),
        )
        .withColumn("attached_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))
    )


def joined(pieces: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, text, and mask and attachments over the whole text."""
    each = F.struct("place", "piece", "mask", "attachments")
    return pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(each)).alias("all")).select(
        "conv_id",
        F.array_join("all.piece", "").alias("text"),
        F.flatten("all.mask").alias("mask"),
        F.flatten("all.attachments").alias("attachments"),
    )


def read_turns(pieces: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the turns said, read from pieces and masks alone: conv_id, place, role, text, learnt, size.

    ``text`` is all text of the turn without its attachments, ``learnt`` the text under the mask,
    and ``size`` the number of characters of the piece.
    """
    marks = "|".join(re.escape(template.mark(kind)) for kind in ("text", *ATTACHED))
    inner = F.substr("piece", F.lit(len(template.turn) + 1), F.length("piece") - len(template.turn + template.end))
    says = F.instr("inner", template.says)
    text = F.array_join(F.transform(F.split("body", marks, -1), template.unescaped), "")
    return (
        pieces.select("conv_id", "place", "piece", "mask", inner.alias("inner"))
        .withColumn("role", template.unescaped(F.substr("inner", F.lit(1), says - 1)))
        .withColumn("body", F.substr("inner", says + len(template.says)))
        .select("conv_id", "place", "role", text.alias("text"), _under_mask(template).alias("learnt"), F.length("piece").alias("size"))
    )


def _under_mask(template: ChatTemplate) -> Column:
    def read(seen: Column, run: Column) -> Column:
        part = template.unescaped(F.substr(F.col("piece"), seen["at"], run["length"]))
        text = F.when(run["learnt"], F.concat(seen["text"], part)).otherwise(seen["text"])
        return F.struct((seen["at"] + run["length"]).alias("at"), text.alias("text"))

    return F.aggregate("mask", F.struct(F.lit(1).alias("at"), F.lit("").alias("text")), read)["text"]


def _run(length: Column, learnt: Column) -> Column:
    return F.struct(length.alias("length"), learnt.alias("learnt"))


def _visited(text: Column, runs: Column, attachment: Column) -> Column:
    recorded = attachment.cast("struct<kind:string,reference:string,tokens:bigint>")
    return F.struct(text.alias("text"), runs.alias("runs"), recorded.alias("attachment"))
