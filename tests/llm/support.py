"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One two THREE",
    "a b c a b c",
    "x x x x",
    "same line\nsame line\n \n \nsame line\r\n",
    "non\xa0breaking spaces\x1cstay\x85inside words\x00",
    "İstanbul ÀÉ KK ß \U0001f600\U0001f600 漢字",
    "it's they'll 'r <|endoftext|> #*$%&|<> 12 345",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: Random, num_words: int) -> str:
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti".split()

    def generate_word() -> str:
        letters = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return letters + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus two edge cases: a map column and a name containing a dot."""
    extra_cols = [F.lit("extra").alias(name) for name in [*names, "a.`b"]]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
