"""Conversations as training texts: typed content parts, turn marks, a loss mask, and the way back.

A turn is a role and an array of parts ``kind``, ``text``, ``ref`` and ``units``. A visitor per
kind flattens them: text is escaped, anything else leaves a placeholder whose attachment is
listed in the same order. Built-in Spark functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, strings with a meaning to the model, and tokens per unit of an attachment.

    A unit is an image patch, a second of audio or a document page. Inside texts, the first
    character of every control string becomes a percent code, and so does the percent sign, so
    no text can pass for a mark and every text can be read back.
    """

    start: str = "<s>"
    end: str = "</s>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")
    tokens_per_unit: tuple[tuple[str, int], ...] = (("image", 1), ("audio", 25), ("document", 600))
    trained_role: str = "assistant"


def _code(char: str) -> str:
    return f"%{ord(char):02X}"


def escaped(text: Column, template: Template) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("%"), F.lit(_code("%")))
    for mark in template.control:
        text = F.replace(text, F.lit(mark), F.lit(_code(mark[0]) + mark[1:]))
    return text


def unescaped(text: Column, template: Template) -> Column:
    for char in dict.fromkeys(mark[0] for mark in template.control):
        text = F.replace(text, F.lit(_code(char)), F.lit(char))
    return F.replace(text, F.lit(_code("%")), F.lit("%"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(
        f"array<{PART}>"
    )


def flattened(parts: Column, template: Template) -> Column:
    """The text of a turn: its texts escaped, with a placeholder for any other part.

    Texts side by side are joined before they are escaped, so that no mark can hide in two parts.
    """
    plain = lambda state: F.concat(state["done"], escaped(state["open"], template))

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), escaped(part["kind"], template), F.lit("|>"))
        longer = F.struct(state["done"].alias("done"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        return F.when(part["kind"] == "text", longer).otherwise(F.struct(F.concat(plain(state), placeholder).alias("done"), F.lit("").alias("open")))

    joined = F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit, plain)
    only = parts[0]  # most turns are one text
    return F.when((F.size(parts) == 1) & (only["kind"] == "text"), escaped(only["text"], template)).otherwise(joined)


def _tokens(part: Column, template: Template) -> Column:
    """Tokens that a placeholder stands for; one per unit for kinds that the template doesn't know."""
    each = F.lit(1)
    for kind, n in template.tokens_per_unit:
        each = F.when(part["kind"] == kind, F.lit(n)).otherwise(each)
    return (F.coalesce(part["units"], F.lit(1)) * each).cast("long")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``formatted`` is the text, ``loss_spans`` the code points (end exclusive) of what the trained
    role said, ``attachments`` the parts behind the placeholders in order, each with its
    ``tokens``, and ``attachment_tokens`` their sum. Turns are ordered by ``turn``; equal or null
    turns by role and text, so that the result doesn't depend on the order of rows, and repeated
    rows are repeated turns. Null roles, texts and part lists count as empty.
    """
    parts = F.coalesce(F.col("parts"), F.expr(f"cast(array() as array<{PART}>)"))
    attached = F.transform(
        F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p, template).alias("tokens")),
    )
    role = F.coalesce(F.col("role"), F.lit(""))
    flat = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            flattened(parts, template).alias("text"),
            attached.alias("attachments"),
        ).alias("said"),
    )
    said = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    head = lambda t: F.concat(
        F.lit(template.start), F.replace(escaped(t["role"], template), F.lit("\n"), F.lit(_code("\n"))), F.lit("\n")
    )
    pieces = F.transform(
        "said",
        lambda t: F.struct(
            head(t).alias("head"), t["text"].alias("text"), (t["role"] == template.trained_role).alias("trained")
        ),
    )
    placed = said.withColumn("pieces", pieces)
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["text"]) + len(template.end)).alias("at"),
            F.when(
                p["trained"],
                F.concat(
                    s["spans"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(p["head"])).alias("start"),
                            (s["at"] + F.length(p["head"]) + F.length(p["text"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    attachments = F.flatten(F.transform("said", lambda t: t["attachments"]))
    return placed.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(template.end))), "").alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, rf"\Q{template.end}\E", -1), lambda x: x.startswith(template.start))
    return F.transform(
        turns,
        lambda x: F.struct(
            unescaped(
                F.replace(F.substring_index(F.substring(x, len(template.start) + 1, F.length(x)), "\n", 1), F.lit(_code("\n")), F.lit("\n")),
                template,
            ).alias("role"),
            unescaped(F.substring(x, F.locate("\n", x) + 1, F.length(x)), template).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_spans: Column, template: Template = Template()) -> Column:
    """What lies under the loss mask, read from the formatted text and unescaped."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]), template)), ""
    )


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats rows of ``conv_id``, ``turn``, ``role`` and ``text`` and returns digests of what is read back.

    ``turns_sha256`` covers role, line feed, text and line feed per turn; ``loss_sha256`` and
    ``loss_chars`` all text under the loss mask.
    """
    done = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")), template)
    read = done.select(
        "conv_id",
        read_turns(F.col("formatted"), template).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans"), template).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )
