"""Test license detection against a brute-force reference. Misspelled notices are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from paysieve.llm import corpus, queries
from paysieve.llm.licenses import PHRASES, NoticeFinder, Phrase, scan_licenses
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_extra_columns,
)
from tests.support import data_dir, collect_dicts, collect_tuples, write_parquet

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FINDER = NoticeFinder(PHRASES)


def plain_base(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_seeded_search_finds_all_matches_within_max_edits():
    phrase = Phrase("mit", "under the mit license", 2)
    rng = Random(1)
    finder = NoticeFinder([phrase])
    for _ in range(600):
        chars = list(phrase.words)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "x", " "])
        words = f"it is {''.join(chars)} e now".split()
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_edits = min(
            edit_distance(ngram, phrase.words)
            for ngram in ngrams
            if 15 < len(ngram) < 28
        )
        actual = [notice[-1] for notice in finder.scan(" ".join(words))[1]]
        assert actual == ([min_edits] if min_edits <= 2 else []), words


def test_span_offsets_refer_to_original_text():
    text = "\U0001f600 İ... Licensed UNDER  the\nMIT-Licence! (CC BY-NC)"
    n_words, notices = FINDER.scan(text)
    assert n_words == 10
    assert [(n[0], text[n[1] : n[2]], n[3], n[5]) for n in notices] == [
        (3, "UNDER  the\nMIT-Licence", "mit", 1),
        (7, "CC BY-NC", "cc-by-nc", 0),
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("under the MPL license", ["mpl"]),
        ("Apache License, Version 1.1", ["apache-1"]),
        ("GNU Lesser General Public Licence", ["lgpl"]),
        ("CC BY-ND", ["cc-by-nd"]),
        ("acc by ncx", []),
    ],
)
def test_distinguishes_similar_licenses(text, labels):
    assert [notice[3] for notice in FINDER.scan(text)[1]] == labels


def test_reports_all_overlapping_exact_matches():
    notices = NoticeFinder([Phrase("echo", "la la la", 1)]).scan("la la la la la")[1]
    assert [(notice[0], notice[5]) for notice in notices] == [(0, 0), (1, 0), (2, 0)]


def test_rejects_phrase_too_short_for_max_edits():
    with pytest.raises(ValueError):
        NoticeFinder([Phrase("mit", "mit", 2)])


def test_base_phrase_positions_match_reference_on_sample_and_edge_cases(
    spark, tmp_path
):
    texts = [
        doc["text"]
        for doc in collect_dicts(corpus.read_documents(spark, data_dir("sf0.01")))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc_by_nc " * 3000,
        generate_prose(Random(1), 100_000) + " under the MIT license",
    ]
    texts += [
        "under the mit license version 2",
        "apache license version 20",
        "cc by\xa0nc",
    ]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    actual = collect_dicts(
        queries.license_notices(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert [tuple(row.values())[1:6] for row in actual] == list(map(plain_base, texts))
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_extra_columns(documents(spark, ["cc by nc"]), "notices", "n_words")
    scanned = scan_licenses(docs.union(docs))
    assert (
        collect_tuples(scanned.select("n_words", "notices.label"))
        == [(3, ["cc-by-nc"])] * 2
    )
    assert scan_licenses(docs.limit(0)).isEmpty()
