"""Bring chat records of different layouts into one training format.

Data sets store chats in different shapes: prompt and response, instruction and
output, or a list of messages. The nested field names of a record, without its
values, are hashed to a fingerprint; the fingerprint selects a declared mapping
to canonical turns. The turns are then written with markers, and the parts that
a model should learn to say are given as spans of the written text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: Strings that mark turns, and how they are written inside a text. A backslash
#: of the text itself is doubled, so a single one always belongs to these.
ESCAPES = (("\\", "\\\\"), ("### ", "#\\## "), ("</turn>", "<\\/turn>"))
SCALAR_TYPES = r": (STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|DECIMAL\(\d+,\d+\))"


@dataclass(frozen=True)
class Fields:
    """One turn per field: (role, field name), in speaking order."""

    turns: tuple[tuple[str, str], ...]

    def shape(self) -> str:
        return f"OBJECT<{', '.join(sorted(name for _, name in self.turns))}>"

    def read(self, record: Column) -> Column:
        return F.array(*[F.struct(
            F.lit(role).alias("role"),
            F.coalesce(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")).alias("text"))
            for role, name in self.turns])


@dataclass(frozen=True)
class Messages:
    """A list of turns under ``name``, each with a role and a text field; ``roles`` renames roles."""

    name: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def shape(self) -> str:
        return f"OBJECT<{self.name}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def read(self, record: Column) -> Column:
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"

        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            for old, new in self.roles.items():
                role = F.when(message[self.role] == old, new).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(F.try_variant_get(record, f"$.{self.name}", kind), turn)


LAYOUTS: tuple[Fields | Messages, ...] = (
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
)


def fingerprint(record: Column) -> Column:
    """Hash of a record's nested field names; types and values do not count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALAR_TYPES, ""))


def canonical_turns(record: Column, layouts: tuple[Fields | Messages, ...] = LAYOUTS) -> Column:
    """Turns (role, text) of a variant record; null where no layout has its fingerprint."""
    shape = fingerprint(record)
    choice = F.when(F.lit(False), F.lit(None))
    for layout in layouts:
        choice = choice.when(shape == F.xxhash64(F.lit(layout.shape())), layout.read(record))
    return choice


def escaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def format_chats(chats: DataFrame, layouts: tuple[Fields | Messages, ...] = LAYOUTS) -> DataFrame:
    """``chats`` with its column record (JSON text) written as marked turns.

    Adds formatted, the text of all turns, and loss_spans, the places
    (start from 0, length; in characters) of the assistant's words in it. They
    replace columns of the same name.

    * A missing role or text is empty. A chat without turns becomes an empty text.
    * Null, malformed or unknown records give null in both columns.
    * Markers inside texts are escaped; ``read_chat`` gives the turns back exactly.
    """
    turns = canonical_turns(F.try_parse_json("record"), layouts)
    parts = F.transform(turns, lambda turn: F.struct(
        (turn["role"] == "assistant").alias("learn"),
        F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit(ROLE_END)).alias("head"),
        escaped(turn["text"]).alias("body")))
    kept = [name for name in chats.columns if name not in ("formatted", "loss_spans")]
    written = chats.withColumn("_parts_of_chat", parts)

    def add_span(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct(
            (start + F.length(part["body"]) + len(TURN_END)).alias("at"),
            F.when(part["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return written.select(
        *kept,
        F.array_join(F.transform("_parts_of_chat", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
        .alias("formatted"),
        F.aggregate("_parts_of_chat", nothing, add_span, lambda state: state["spans"]).alias("loss_spans"))


def read_chat(formatted: Column) -> Column:
    """The turns (role, text) of a text that ``format_chats`` wrote."""
    pieces = F.split(formatted, TURN_END)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ROLE_END, 1)
        return F.struct(F.url_decode(F.substring(head, len(TURN_START) + 1, 2**31 - 1)).alias("role"),
                        unescaped(F.substr(piece, F.length(head) + len(ROLE_END) + 1)).alias("text"))

    return F.transform(F.filter(pieces, lambda piece: piece != ""), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(
        F.substr(formatted, span["start"] + 1, span["length"]))), "")
