"""Tests for the tree-reduction BPE tokenizer, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import bpe, corpus, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_extra_columns,
)
from tests.support import data_dir, collect_dicts, table, collect_tuples

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected(ranks):
    return build_tiktoken_encoder(ranks)


@pytest.fixture(scope="module", params=[(1, 1), (3, 2), (1024, 24)], ids=str)
def tokenizer(request, ranks) -> bpe.Tokenizer:
    return bpe.Tokenizer(ranks, *request.param)


@settings(max_examples=300, deadline=None)
@given(text=st.text(" \n\t'lrevsa1.é漢\U0001f600\x1c\xa0", max_size=60))
def test_encoding_is_independent_of_chunk_boundaries(tokenizer, expected, text):
    ids = tokenizer.encode(text).tolist()
    assert ids == expected(text)
    assert tokenizer.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=80),
)
def test_matches_tiktoken_for_arbitrary_merge_ranks(merged_tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(merged_tokens)
    }
    expected = build_tiktoken_encoder(ranks)
    assert bpe.Tokenizer(ranks, 7, 1).encode(text).tolist() == expected(text)
    assert bpe.Tokenizer(ranks, 999, 999).encode(text * 9).tolist() == expected(
        text * 9
    )


def test_full_piece_cache_does_not_affect_encoding(ranks, expected, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 40)
    text = generate_prose(Random(2), 3000)
    assert bpe.Tokenizer(ranks).encode(text).tolist() == expected(text)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "\n", "7", "'ll", "é", "!"])
def test_long_repeats_across_chunk_boundaries_match_tiktoken(ranks, expected, unit):
    text = "x" + unit * 20_001 + "y"
    assert bpe.Tokenizer(ranks).encode(text).tolist() == expected(text)


@pytest.mark.parametrize("lead", ["a", "1", "\t"])
def test_code_point_classification_matches_tiktoken(lead):
    # The leading character merges with any following byte, so the token IDs show whether
    # pre-tokenization put both in the same piece.
    ranks = SINGLE_BYTE_RANKS | {
        lead.encode() + byte: 256 + rank for byte, rank in SINGLE_BYTE_RANKS.items()
    }
    tokenizer = bpe.Tokenizer(ranks)
    expected = build_tiktoken_encoder(ranks)
    for code_points in (range(0xD800), range(0xE000, 0x40000), range(0xE0000, 0xE1000)):
        text = "".join(lead + chr(code_point) for code_point in code_points)
        assert np.array_equal(tokenizer.encode(text), expected(text))


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, ranks, expected):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 300_000)]
    tokenizer = bpe.Tokenizer(ranks)
    docs_df = with_extra_columns(documents(spark, texts), "ids", "N_TOKENS", "decoded")
    decoded_df = bpe.decode(
        bpe.encode(docs_df.union(docs_df.limit(2)), tokenizer), tokenizer
    )
    assert decoded_df.columns[3:] == ["a.`b", "tags", "n_tokens", "ids", "decoded"]
    rows = collect_dicts(decoded_df)
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["ids"] == expected(row["text"] or "") and row["n_tokens"] == len(
            row["ids"]
        )
        assert row["decoded"] == (row["text"] or "").encode()
    assert bpe.round_trip(docs_df.limit(0), tokenizer).isEmpty()


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    (row,) = (
        bpe.round_trip(invalid_df, bpe.Tokenizer(SINGLE_BYTE_RANKS))
        .select("decoded")
        .collect()
    )
    assert row.decoded == "a�".encode()


def test_unknown_ids_decode_to_null(spark):
    id_arrays = [[97, 0], None, [999], [-2], [None]]
    df = table(spark, [{"ids": ids} for ids in id_arrays], "ids ARRAY<INT>")
    decoded_df = bpe.decode(df, bpe.Tokenizer(SINGLE_BYTE_RANKS)).select("decoded")
    assert collect_tuples(decoded_df) == [
        (b"a\x00",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_sample_token_digests_match_tiktoken(spark, expected):
    sample_dir = data_dir("sf0.001")
    expected_rows = []
    for doc in collect_dicts(corpus.read_documents(spark, sample_dir)):
        ids = expected(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected_rows.append(
            (
                doc["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert sorted(collect_tuples(queries.token_digests(spark, sample_dir))) == sorted(
        expected_rows
    )
