"""Render canonical turns as training text with a loss mask, and parse both back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, record
from paysieve.llm.columns import bind, sanitize_text, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Escaping prevents roles and texts from injecting these markers or the ``reserved`` strings of
    other templates: ``escape`` is inserted after their first character, and a literal ``escape``
    is doubled. Concatenating a conversation's formatted parts gives the formatted conversation.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self._controls
        ):
            raise ValueError(
                "Control strings need two characters, none of them the one escape"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "A marker's first character must not occur later in any marker"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another")

    def format(self, df: DataFrame, turns_col: str = "turns") -> DataFrame:
        """Add the ``formatted`` text and its ``loss_spans``, which cover only the texts of the
        ``trained_roles``. Each span has a zero-based ``start`` and a ``length``, in code points.

        Null roles and texts are treated as empty. An empty turns array gives an empty string, and
        a null array gives nulls. Each row is formatted in full and independently; empty input
        produces empty output.
        """

        def render_turn(turn: Column) -> Column:
            role = sanitize_text(turn["role"])
            return record(
                head=F.concat(
                    F.lit(self.start), self._escaped(role), F.lit(self.separator)
                ),
                body=self._escaped(sanitize_text(turn["text"])),
                trained=role.isin(*self.trained_roles),
            )

        return with_struct_fields(
            df, bind(F.transform(column(turns_col), render_turn), self._joined)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            parts = F.split(rendered_turn, _escape_java_regex(self.separator))
            role = F.substr(parts[0], F.lit(len(self.start) + 1))
            return record(
                role=self._unescaped(role), text=self._unescaped(F.get(parts, 1))
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_java_regex(self.end)), ""),
            parse_turn,
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self._unescaped(
                F.substr(formatted, span["start"] + 1, span["length"])
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _joined(self, turns: Column) -> Column:
        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + F.length(turn["head"])
            length = F.length(turn["body"])
            extended = F.array_append(acc["spans"], record(start=start, length=length))
            spans = F.when(turn["trained"], extended).otherwise(acc["spans"])
            return record(offset=start + length + len(self.end), spans=spans)

        empty_spans = F.array().cast("array<struct<start: int, length: int>>")
        texts = F.transform(
            turns, lambda t: F.concat(t["head"], t["body"], F.lit(self.end))
        )
        spans = F.aggregate(
            turns, record(offset=F.lit(0), spans=empty_spans), merge_turn
        )["spans"]
        return record(formatted=F.array_join(texts, ""), loss_spans=spans)

    def _escaped(self, text: Column) -> Column:
        pattern = "|".join(map(_escape_java_regex, [*self._controls, self.escape]))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def _unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){_escape_java_regex(self.escape)}(.)", "$1")


def _escape_java_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
