"""Training text of conversations, with the parts that a model learns from marked.

A template says how each role's turns begin and end, which roles may follow
each other, and whose texts carry loss. The roles are the states of a finite
machine: a turn is in order if its role may follow the one before it. Each
turn becomes three segments, its opening, its text and its end, and only texts
of the loss roles are flagged. Control strings inside texts are escaped by a
backslash, so that the formatted text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn, the roles that may follow each role ("" at the start), and the loss roles."""

    opening: str = "### "
    after_role: str = ": "
    end: str = " </turn>\n"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    loss: tuple[str, ...] = ("assistant",)

    @property
    def control(self) -> list[str]:
        return ["\\", self.opening.strip(), self.end.strip()]


CHAT = Template()
DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]


def escaped(text: Column, template: Template) -> Column:
    """Text with a backslash before each control string."""
    pattern = "|".join("\\Q" + mark + "\\E" for mark in template.control)
    return F.regexp_replace(text, f"({pattern})", "\\\\$1")


def chat_segments(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, turn_number, segment, text, loss, in_order): three segments for each turn.

    Turns are taken in the order of ``turn``, ties and nulls by role and text,
    and numbered from 1. A null text is empty; a null role is written as an
    empty one. Turns out of order are formatted like others and flagged, so
    that the caller decides. Roles are written as they come; their case doesn't
    matter to the template. Repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    step = F.lower(F.concat_ws(">", F.coalesce(F.lag(role).over(order), F.lit("")), role))
    numbered = turns.select("conv_id", role.alias("role"), text.alias("text"), F.row_number().over(order).alias("turn_number"),
                            F.array_contains(steps, step).alias("in_order"))
    parts = F.array(
        F.struct(F.concat(F.lit(template.opening), escaped(F.col("role"), template), F.lit(template.after_role)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text"), template).alias("text"), F.lower("role").isin(*template.loss).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
    )
    return numbered.select("conv_id", "turn_number", "in_order", F.posexplode(parts).alias("segment", "part")).select(
        "conv_id", "turn_number", "segment", "part.text", "part.loss", "in_order"
    )


def read_turn(formatted: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head, _, rest = formatted.removeprefix(template.opening).partition(template.after_role)
    return unescaped(head), unescaped(rest.removesuffix(template.end))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def conversation_digests(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each conversation, read back from its segments.

    A task reads its conversations turn by turn and keeps only running digests,
    so a conversation may be of any length.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            in_order = True
            for _, turn in groupby(own, key=lambda row: row[1]):
                parts = list(turn)
                formatted = "".join(part[3] for part in parts)
                role, text = read_turn(formatted, template)
                turns.update(f"{role}\n{text}\n".encode())
                learnt = "".join(unescaped(part[3]) for part in parts if part[4])
                loss.update(learnt.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learnt), chars + len(formatted)
                in_order &= bool(parts[0][5])
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, in_order

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = digests(row for batch in batches for row in batch.itertuples(index=False, name=None))
        while rows := list(islice(found, 5000)):
            yield pd.DataFrame(rows, columns=DIGESTS)

    types = ["bigint", "bigint", "string", "bigint", "string", "bigint", "boolean"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(DIGESTS, types, strict=True))
    columns = ["conv_id", "turn_number", "segment", "text", "loss", "in_order"]
    return segments.select(columns).repartition("conv_id").sortWithinPartitions(columns[:3]).mapInPandas(run, schema)
