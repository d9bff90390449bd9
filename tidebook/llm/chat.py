"""Formatting conversations of typed content parts for training, in built-in functions only."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tidebook.errors import ConfigurationError
from tidebook.llm.documents import let
from tidebook.operators.hot_groups import OrderedGroups

CONV_ID = "conv_id"
SEGMENT = "segment"
FORMATTED = "formatted"
LOSS_SPANS = "loss_spans"

_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in _PART_FIELDS.items())}>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that mark turns and attachments, and what an attachment expands to in the model.

    ``reserved`` are further strings that a tokenizer would take for commands. Within a text, each
    of all these control strings gets a backslash after its first character, and one that has
    backslashes there already gets one more. So escaping is reversible, and leaves other text alone.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self._controls}
        for control in self._controls:
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ConfigurationError(
                    f"{control!r} is too short, has a backslash or overlaps another"
                )

    def escape(self, text: Column) -> Column:
        """The text without any control string; null becomes empty."""
        openers = "|".join(f"{first}{rest}" for first, rest in self._patterns)
        return regexp_replace(coalesce(text, lit("")), openers, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        places = "|".join(rf"(?<={first}\\){rest}" for first, rest in self._patterns)
        return regexp_replace(text, rf"\\(?:{places})", "")

    @property
    def _controls(self) -> tuple[str, ...]:
        markers = (self.turn_start, self.role_end, self.turn_end)
        return (*markers, self.image, self.audio, self.document, *self.reserved)

    @property
    def _patterns(self) -> list[tuple[str, str]]:
        """Per first character, itself and a lookahead for backslashes and the rest of a control."""
        rests: dict[str, list[str]] = {}
        for control in self._controls:
            rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
        return [
            (first, rf"(?=\\*+(?:{'|'.join(own)}))") for first, own in rests.items()
        ]


class PartVisitor(ABC):
    """Builds an expression over a content part from one expression per type of part."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part, or one of an unknown type, counts as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """For a part with a ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """For a part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """For a part with a ``uri`` and a length in ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """For a part with a ``uri`` and a number of ``pages``."""


@dataclass(frozen=True)
class _Flattener(PartVisitor):
    """A part's ``surface`` in the output and, for an attachment, the ``n_tokens`` it expands to."""

    template: ChatTemplate

    def text(self, part: Column) -> Column:
        return self._flat(self.template.escape(part["text"]), lit(None))

    def image(self, part: Column) -> Column:
        across, down = (
            ceil(greatest(part[side], lit(1)) / self.template.patch_pixels)
            for side in ("width", "height")
        )
        return self._placeholder(self.template.image, across * down)

    def audio(self, part: Column) -> Column:
        frames = ceil(part["seconds"] * self.template.tokens_per_second)
        return self._placeholder(self.template.audio, frames)

    def document(self, part: Column) -> Column:
        n_tokens = part["pages"].cast("long") * self.template.tokens_per_page
        return self._placeholder(self.template.document, n_tokens)

    def _placeholder(self, marker: str, n_tokens: Column) -> Column:
        return self._flat(lit(marker), greatest(n_tokens.try_cast("int"), lit(1)))

    def _flat(self, surface: Column, n_tokens: Column) -> Column:
        return struct(surface.alias("surface"), n_tokens.cast("long").alias("n_tokens"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    given = {"type": lit("text"), "text": text}
    fields = (given.get(name, lit(None)).alias(name) for name in _PART_FIELDS)
    return array(struct(*fields)).cast(PARTS_TYPE)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS_TYPE``).

    The result has a row per conversation and ``segment`` of at most ``segment_turns``, named by the
    place of its first turn. So an endless conversation spreads over tasks, and its segments in
    order make up the whole. Beside ``formatted`` and ``n_turns`` there are, in code points from 0:

    - ``loss_spans``: the ``start`` and ``length`` of each text part of one of the ``loss_roles``;
    - ``attachments``: each placeholder's ``start``, ``type``, ``uri`` and ``n_tokens``, in order;
    - ``attachment_tokens``: the sum of those. An unknown or absurd size counts as one token.

    Parts of a turn are separated by a line feed. Null roles, texts and lists of parts are empty.
    Every row is a turn, also a repeated one; ties go by role and content, and turns without a
    number come last. Null ids form one conversation. Further columns are ignored, and an empty
    table gives an empty result. The turns are read more than once.
    """
    content = when(size("parts") > 0, col("parts")).otherwise(text_parts(lit("")))
    role = coalesce("role", lit(""))
    filled = turns.select(CONV_ID, "turn", role.alias("role"), content.alias("parts"))
    placed = OrderedGroups.of(
        filled, [CONV_ID], ["turn", "role", "parts"]
    ).with_position("place")
    segment_key = (*placed.slice_key, "range")
    segment = Window.partitionBy(*segment_key)
    parts = placed.rows.withColumns(
        {"range": floor((col("place") - 1) / segment_turns), "n_parts": size("parts")}
    ).select("*", posexplode("parts").alias("index", "part"))

    header = (
        lit(template.turn_start),
        template.escape(col("role")),
        lit(template.role_end),
    )
    before = when(col("index") == 0, concat(*header)).otherwise("\n")
    after = when(col("index") == col("n_parts") - 1, template.turn_end).otherwise("")
    reached = F.sum(length("piece")).over(segment.orderBy("place", "index"))
    pieces = (
        parts.select("*", inline(array(_Flattener(template).visit(col("part")))))
        .withColumns(
            {"piece": concat(before, "surface", after), "length": length("surface")}
        )
        .withColumn("start", reached - length(after) - col("length"))
    )

    def in_order(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_text = col("n_tokens").isNull()
    segments = pieces.groupBy(*segment_key).agg(
        F.min("place").alias(SEGMENT),
        array_join(in_order(lit(True), "piece")["piece"], "").alias(FORMATTED),
        count_if(col("index") == 0).alias("n_turns"),
        in_order(is_text & col("role").isin(*loss_roles), "length").alias(LOSS_SPANS),
        in_order(~is_text, "part.type", "part.uri", "n_tokens").alias("attachments"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("attachment_tokens"),
    )
    return segments.drop(*(name for name in segment_key if name != CONV_ID))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn in formatted output, unescaped."""

    def named(fields: Column) -> Column:
        role, text = map(template.unescape, (fields[0], fields[1]))
        return struct(role.alias("role"), text.alias("text"))

    ends = f"{re.escape(template.role_end)}|{re.escape(template.turn_end)}"
    turns = array_remove(split(formatted, re.escape(template.turn_start)), "")
    return transform(turns, lambda turn: let(split(turn, ends), named))


def masked_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The text under these spans of formatted output, unescaped and with nothing in between."""

    def under(span: Column) -> Column:
        return template.unescape(
            substring(formatted, span["start"] + 1, span["length"])
        )

    return array_join(transform(spans, under), "")
