"""Normalize chat records with different layouts into canonical turns.

A record's layout is detected from its nested field paths, such as ``messages[].role``. The hash
of those paths is its schema fingerprint. Each fingerprint is matched once to a declarative mapping,
which is then applied to all records with that fingerprint. Counting unmatched fingerprints shows
which layouts in a dataset still need a mapping.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import xxhash
from pyspark.sql import DataFrame

from paysieve.llm.columns import make_scalar_udf, sanitize_text, with_struct_fields


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, built by joining the texts at ``paths`` with blank lines.

    An ``optional`` turn is omitted if it has no text.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, value: Any) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(filter(None, (_text_at(value, path) for path in self.paths)))
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class DynamicRoleTurn:
    """A turn with its text at ``paths`` and its role at ``role_path``, mapped through ``roles``."""

    role_path: str
    paths: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, value: Any) -> Iterator[tuple[str, str]]:
        role = _text_at(value, self.role_path)
        yield self.roles.get(role, role), "".join(
            _text_at(value, path) for path in self.paths
        )


@dataclass(frozen=True)
class ForEach:
    """Applies ``steps`` to each element of the list at ``path``, using element-relative paths."""

    path: str
    steps: tuple[FixedRoleTurn | DynamicRoleTurn | ForEach, ...]

    def turns(self, value: Any) -> Iterator[tuple[str, str]]:
        for element in _values_at(value, f"{self.path}[]"):
            for step in self.steps:
                yield from step.turns(element)


@dataclass(frozen=True)
class Layout:
    """A mapping whose ``steps`` extract turns from any record with all the ``required`` paths."""

    name: str
    required: tuple[str, ...]
    steps: tuple[FixedRoleTurn | DynamicRoleTurn | ForEach, ...]


_SYSTEM_TURN = FixedRoleTurn("system", ("system", "system_prompt"), optional=True)

# Common chat layouts, in priority order: the first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            ForEach(
                "messages", (DynamicRoleTurn("role", ("content", "content[].text")),)
            ),
        ),
    ),
    Layout(
        "from_value",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            ForEach(
                "conversations",
                (
                    DynamicRoleTurn(
                        "from", ("value",), {"human": "user", "gpt": "assistant"}
                    ),
                ),
            ),
        ),
    ),
    Layout(
        "contents_parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            FixedRoleTurn(
                "system", ("system_instruction.parts[].text",), optional=True
            ),
            ForEach(
                "contents",
                (DynamicRoleTurn("role", ("parts[].text",), {"model": "assistant"}),),
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "instruction_context",
        ("instruction", "response"),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role", "completion[].role"),
        (
            ForEach("prompt", (DynamicRoleTurn("role", ("content",)),)),
            ForEach("completion", (DynamicRoleTurn("role", ("content",)),)),
        ),
    ),
    Layout(
        "prompt_completion",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            ForEach(
                "history",
                (
                    FixedRoleTurn("user", ("prompt",)),
                    FixedRoleTurn("assistant", ("completion",)),
                ),
            ),
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "question_answer",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("question",)),
            FixedRoleTurn("assistant", ("answer",)),
        ),
    ),
)

_RESULT_TYPE = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
_FINGERPRINT_CACHE_SIZE = 100_000


def extract_turns(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, json_col: str = "record"
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) columns for each JSON record.

    The fingerprint ignores field order, list lengths and values. Null or missing roles and texts
    become empty strings. A record that matches no layout keeps its fingerprint and has null
    turns; null or invalid JSON also has a null fingerprint. Each row is converted in full and
    independently, so duplicates are preserved and empty input produces empty output.
    """
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(text: str) -> tuple:
        try:
            value = json.loads(text, parse_int=str, parse_float=str)
            paths = set(_paths(value, ""))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if paths.issuperset(layout.required)
            )
            layout_cache[fingerprint] = next(matches, None)
        if (layout := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            [turn for s in layout.steps for turn in s.turns(value)],
        )

    return with_struct_fields(
        df, make_scalar_udf(parse_record, _RESULT_TYPE)(sanitize_text(json_col))
    )


def _paths(value: Any, prefix: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _paths(child, f"{prefix}.{name}" if prefix else name)
    elif isinstance(value, list):
        for element in value:
            yield from _paths(element, f"{prefix}[]")
    else:
        yield prefix


def _values_at(value: Any, path: str) -> list:
    values = [value]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [
            parent[name]
            for parent in values
            if isinstance(parent, dict) and name in parent
        ]
        if name != segment:
            values = [
                item for parent in values if isinstance(parent, list) for item in parent
            ]
    return values


def _text_at(value: Any, path: str) -> str:
    """Concatenate the strings and numbers at ``path``, replacing lone surrogates with ``?``."""
    text = "".join(item for item in _values_at(value, path) if isinstance(item, str))
    return text.encode(errors="replace").decode()
