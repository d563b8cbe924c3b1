"""Counts that describe a whole text, computed within its row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import record
from paysieve.llm.columns import WORD_PATTERN, bind, sanitize_text

WINDOW_WORDS = 3

# The kinds of characters that are counted.
_CHAR_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}


def text_statistics(text: Column | str) -> Column:
    """A struct of longs, all zero for a null or empty text.

    ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points) describe the words.
    ``n_lines`` counts the lines with a word and ``n_dup_lines`` those of them that equal an
    earlier line. ``n_repeat_words`` counts the words inside any run of three that the text has
    twice or more. ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_stops`` count characters.
    """

    def of_text(whole: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
        parts = record(
            words=F.regexp_extract_all(whole, F.lit(WORD_PATTERN), 0), lines=lines
        )
        return bind(
            parts,
            lambda split: _build_counts_struct(whole, split["words"], split["lines"]),
        )

    return bind(sanitize_text(text), of_text)


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        **{
            name: F.regexp_count(text, F.lit(kind))
            for name, kind in _CHAR_CLASS_PATTERNS.items()
        },
    }
    return record(**{name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, so the work is not quadratic in the text.

    A quick sort of numbers, each a window's hash above its start, leaves the few windows that
    may repeat. Only those are sorted by their words, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return record(words=F.concat_ws(" ", *window(start)), start=start)

    def places(entry: Column) -> Column:
        return F.sequence(entry["start"], entry["start"] + WINDOW_WORDS - 1)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    suspects = _filter_shared_prefix(
        F.transform(starts, hashed), lambda entry: F.shiftright(entry, 32)
    )
    repeats = _filter_shared_prefix(
        F.transform(suspects, spelled), lambda entry: entry["words"]
    )
    return F.size(F.array_distinct(F.flatten(F.transform(repeats, places))))


def _filter_shared_prefix(entries: Column, leading_part) -> Column:
    """The entries whose leading part another entry has too."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def is_shared(entry: Column, place: Column) -> Column:
            before, after = (
                leading_part(F.get(ordered, place + step)) for step in (-1, 1)
            )
            return (leading_part(entry) == before) | (leading_part(entry) == after)

        return F.filter(ordered, is_shared)

    return bind(F.sort_array(entries), with_equal_neighbour)
