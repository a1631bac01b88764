"""Chat formatting: one canonical layout and one template for differently shaped conversation records.

A record's shape is the set of its nested field paths. Its hash selects a
declarative mapping that names where the turns are: in a list of messages, or
in fields such as a prompt and its completion. Canonical turns are rows
(conversation, turn, role, text), so a long conversation is no wide row until
its text is assembled.

The template puts each turn between ``<turn ROLE>`` and ``</turn>``. Where a text
itself has such a marker, a backslash is put after its ``<``; where backslashes
stand there already, one is added, so reading back is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = "struct<role:string,text:string>"


class Listed(NamedTuple):
    """Turns in a list: its field, and the fields of role and text in each element."""

    turns: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def shape(self) -> str:
        return _shape({self.turns: [sorted((self.role, self.text))]})

    def canonical(self, record: Column) -> Column:
        items = F.variant_get(record, f"$.{self.turns}", f"array<struct<`{self.role}`:string,`{self.text}`:string>>")
        names = F.create_map(*[F.lit(x) for pair in {"": "", **self.roles}.items() for x in pair])
        role = lambda item: F.coalesce(F.try_element_at(names, item[self.role]), item[self.role])
        return F.transform(items, lambda item: F.struct(role(item).alias("role"), item[self.text].alias("text")))


class Fields(NamedTuple):
    """Turns in fields of the record: (role, fields whose texts are joined by an empty line)."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def shape(self) -> str:
        return _shape(sorted(name for _, names in self.turns for name in names))

    def canonical(self, record: Column) -> Column:
        turns = []
        for role, names in self.turns:
            parts = [F.nullif(F.variant_get(record, f"$.{name}", "string"), F.lit("")) for name in names]
            turns.append(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *parts).alias("text")))
        return F.array(*turns)


def _shape(fields: dict | list) -> str:
    """The text that ``fingerprint`` hashes, for field names in order or a named list of records."""
    if isinstance(fields, dict):
        return ",".join(f"{name}:ARRAY<OBJECT<{','.join(names)}>>" for name, [names] in fields.items()).join(("OBJECT<", ">"))
    return f"OBJECT<{','.join(fields)}>"


MAPPINGS = (
    Listed("messages", "role", "content"),
    Listed("turns", "role", "text"),
    Listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT; values, their types and the order of fields don't matter."""
    scalars = "(?<=[a-zA-Z0-9_`]): (?!ARRAY<|OBJECT<)[A-Z]+(\\([0-9, ]+\\))?"
    paths = F.regexp_replace(F.schema_of_variant(record), scalars, "")
    return F.xxhash64(F.regexp_replace(paths, "(?<=[,:]) |`", ""))


def canonical_turns(records: DataFrame, mappings: Sequence[Listed | Fields] = MAPPINGS) -> DataFrame:
    """(conv_id, turn, role, text): the turns of ``records`` (conv_id, record: VARIANT).

    Null roles and texts become empty. A record whose shape has no mapping, or
    with an empty list of turns, gives one row with null turn, role and text.
    """
    known = F.col("_shape")
    turns = F.lit(None).cast(f"array<{_TURN}>")
    for mapping in mappings:
        turns = F.when(known == F.xxhash64(F.lit(mapping.shape())), mapping.canonical(F.col("record"))).otherwise(turns)
    rows = records.select("conv_id", "record", fingerprint(F.col("record")).alias("_shape"))
    rows = rows.select("conv_id", F.posexplode_outer(turns).alias("turn", "_turn"))
    filled = lambda name: F.when(F.col("turn").isNotNull(), F.coalesce(f"_turn.{name}", F.lit(""))).alias(name)
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def formatted(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, segments): per conversation the pieces of its formatted text, in order.

    ``turns`` is (conv_id, turn, role, text); turns with equal numbers go by role
    and text. Each segment is (text, loss); ``loss`` marks the texts of the roles
    to learn from. The formatted conversation is the segments' texts joined.
    """
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("_turn"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        piece(F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")), F.lit(False)),
        piece(t["text"], t["role"].isin(*learn)),
        piece(F.lit("</turn>\n"), F.lit(False)),
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))
    return gathered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def parsed(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.filter(F.split(conversation, "</turn>\n"), lambda part: part != "")
    role = lambda part: F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>\n", 1))
    text = lambda part: unescaped(F.regexp_replace(part, "^<turn [^>]*>\n", ""))
    return F.transform(parts, lambda part: F.struct(role(part).alias("role"), text(part).alias("text")))
