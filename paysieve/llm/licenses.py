"""Detect short license notices in text using fuzzy matching.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so at least one must match exactly.
An Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching runs only on a
small window around each hit. Case and punctuation do not count as edits: text is normalized to
words separated by single spaces, with ASCII letters lowercased.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from paysieve.llm.columns import make_scalar_udf, sanitize_text, with_struct_fields


class Phrase(NamedTuple):
    """A phrase that identifies the license ``label``, with its maximum edit distance."""

    label: str
    words: str
    max_edits: int


# Common short notices. Names within an edit or two of another license's must match exactly.
PHRASES = (
    Phrase("agpl", "gnu affero general public license", 3),
    Phrase("all-rights-reserved", "all rights reserved", 2),
    Phrase("apache-1", "apache license version 1", 0),
    Phrase("apache-2", "apache license version 2", 2),
    Phrase("apache-2", "apache license 2 0", 1),
    Phrase("apache-2", "spdx license identifier apache 2 0", 0),
    Phrase("bsd", "under the bsd license", 1),
    Phrase("bsd", "redistribution and use in source and binary forms", 4),
    Phrase("bsd", "spdx license identifier bsd", 0),
    Phrase("cc-by", "cc by 4 0", 0),
    Phrase("cc-by", "creative commons attribution 4 0", 2),
    Phrase("cc-by-nc", "cc by nc", 0),
    Phrase("cc-by-nc", "creative commons attribution noncommercial", 3),
    Phrase("cc-by-nd", "cc by nd", 0),
    Phrase("cc-by-nd", "creative commons attribution noderivatives", 3),
    Phrase("cc-by-sa", "cc by sa", 0),
    Phrase("cc-by-sa", "creative commons attribution sharealike", 3),
    Phrase("cc0", "cc0 1 0", 0),
    Phrase("gpl", "gnu general public license", 2),
    Phrase("gpl", "spdx license identifier gpl", 0),
    Phrase("isc", "under the isc license", 1),
    Phrase("lgpl", "gnu lesser general public license", 3),
    Phrase("mit", "under the mit license", 2),
    Phrase("mit", "permission is hereby granted free of charge", 4),
    Phrase("mit", "spdx license identifier mit", 0),
    Phrase("mpl", "under the mpl license", 0),
    Phrase("mpl", "mozilla public license", 2),
    Phrase("public-domain", "released into the public domain", 3),
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_RESULT_TYPE = """n_words long, notices array<struct<
    first_word: long, start: long, end: long, label: string, phrase: string, edits: int
>>"""


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Phrase] = PHRASES, text_col: str = "text"
) -> DataFrame:
    """Scan each document's full text and add ``n_words`` and ``notices``, ordered by position.

    A notice spans whole words. It holds the ``first_word`` index, the ``start`` and ``end`` code
    point offsets in the original text (all zero-based), the ``label``, the ``phrase`` and the
    minimum number of ``edits``. Every exact match is reported. A fuzzy match is dropped if it
    overlaps a notice with fewer edits, or with the same number of edits and an earlier start.

    Null or empty text yields no words and no notices. Rows are scanned independently, so duplicate
    rows are preserved and empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        make_scalar_udf(NoticeFinder(phrases).scan, _RESULT_TYPE)(
            sanitize_text(text_col)
        ),
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    phrase_no: int


class NoticeFinder:
    """Finds exact and fuzzy matches of a set of phrases in a single text."""

    def __init__(self, phrases: Sequence[Phrase]):
        self._phrases = [
            p._replace(words=b" ".join(_tokenize(p.words)).decode()) for p in phrases
        ]
        if not phrases or any(len(p.words) <= 2 * p.max_edits for p in self._phrases):
            raise ValueError(
                "There must be phrases, each over twice as long as its edits"
            )
        seeds = defaultdict(list)
        for phrase_index, (_, words, max_edits) in enumerate(self._phrases):
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                seeds[words[start:end]].append((phrase_index, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, phrase_offsets in seeds.items():
            self._seeds.add_word(seed, phrase_offsets)
        self._seeds.make_automaton()
        self._patterns = [
            [_compile_fuzzy_pattern(edits, words) for edits in range(max_edits + 1)]
            for _, words, max_edits in self._phrases
        ]

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the notices. See ``scan_licenses`` for details."""
        words = _tokenize(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        matches = list(_resolve_overlaps(set(self._matches(normalized))))
        if not matches:
            return len(words), []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        starts = list(accumulate((end - start + 1 for start, end in spans), initial=1))
        notices = []
        for edits, start, end, phrase_index in matches:
            first = bisect_right(starts, start) - 1
            last = bisect_right(starts, end) - 1
            label, phrase, _ = self._phrases[phrase_index]
            notices.append(
                (first, spans[first][0], spans[last][1], label, phrase, edits)
            )
        return len(words), sorted(notices)

    def _matches(self, normalized: str) -> Iterator[_Match]:
        """Yield the match with the fewest edits, if any, near each candidate from a seed hit."""
        candidates = {
            (phrase_index, seed_end - offset)
            for seed_end, phrase_offsets in self._seeds.iter(normalized)
            for phrase_index, offset in phrase_offsets
        }
        for phrase_index, start in candidates:
            end = start + len(self._phrases[phrase_index].words)
            for edits, pattern in enumerate(self._patterns[phrase_index]):
                if match := pattern.search(
                    normalized, max(start - edits - 1, 0), end + edits + 1
                ):
                    yield _Match(
                        edits, match.start() + 1, match.end() - 1, phrase_index
                    )
                    break


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _compile_fuzzy_pattern(max_edits: int, phrase: str) -> regex.Pattern:
    """Compile a regex matching the space-delimited phrase within edit distance ``max_edits``."""
    return regex.compile(rf" (?:{regex.escape(phrase)}){{e<={max_edits}}} ")


def _resolve_overlaps(matches: set[_Match]) -> Iterator[_Match]:
    covered_positions: set[int] = set()
    for match in sorted(matches):
        positions = range(match.start, match.end)
        if not match.edits or covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield match
