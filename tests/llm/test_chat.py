"""Tests for chat layouts and chat template round trips. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.llm.chat_audit import audit_formatted
from paysieve.llm.chat_layouts import Layout, FixedRoleTurn, extract_turns
from paysieve.llm.chat_rows import collect_turns
from paysieve.llm.chat_template import ChatTemplate
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, collect_dicts, table, collect_tuples

TURNS_SCHEMA = "no INT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
TURN_ROWS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
ASKED, ANSWERED = ({"role": role, "content": text} for role, text in EXCHANGE)


def convert_to_turns(spark, records, **options) -> list[dict]:
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in records
    ]
    rows = [{"no": i, "record": text} for i, text in enumerate(texts)]
    df = table(spark, rows, "no INT, record STRING")
    return collect_dicts(
        extract_turns(with_extra_columns(df, "turns", "layout"), **options).orderBy(
            "no"
        )
    )


def pairs(turns) -> list[tuple]:
    return [(turn["role"], turn["text"]) for turn in turns]


def test_normalizes_each_layout_to_canonical_turns(spark):
    sharegpt_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    multipart_message = {
        "role": "user",
        "content": [{"text": "Q"}, {"image": "x"}, {"text": "!"}],
    }
    history = [{"prompt": "Q", "completion": "A"}]
    cases = [
        ({"messages": [ASKED, ANSWERED], "id": 1}, EXCHANGE),
        (
            {"system": "S", "messages": [multipart_message]},
            [("system", "S"), ("user", "Q!")],
        ),
        ({"messages": [{"role": None, "content": None}, 3]}, [("", ""), ("", "")]),
        ({"conversations": sharegpt_messages}, EXCHANGE),
        ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, EXCHANGE[1:]),
        ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        ({"prompt": [ASKED], "completion": [ANSWERED]}, EXCHANGE),
        ({"history": history, **history[0]}, EXCHANGE * 2),
        ({"question": "\ud800", "answer": 4.5}, [("user", "?"), ("assistant", "4.5")]),
    ]
    rows = convert_to_turns(spark, [record for record, _ in cases])
    assert [pairs(row["turns"]) for row in rows] == [turns for _, turns in cases]


def test_fingerprint_depends_only_on_field_paths(spark):
    reordered_message = dict(reversed(ANSWERED.items()))
    records = [
        {"messages": [ASKED]},
        {"messages": [reordered_message] * 3},
        {"messages": ASKED},
    ]
    baseline, same_paths, different_paths = (
        row["fingerprint"] for row in convert_to_turns(spark, records)
    )
    assert baseline == same_paths != different_paths


def test_keeps_unmapped_records_and_supports_custom_layouts(spark):
    records = [{"ticket": {"body": "Q"}}, None, "", "{broken", "[" * 100_000]
    rows = convert_to_turns(spark, records)
    assert [(bool(row["fingerprint"]), row["turns"]) for row in rows] == [
        (True, None),
        *[(False, None)] * 4,
    ]
    ticket_layout = Layout(
        "ticket", ("ticket.body",), (FixedRoleTurn("user", ("ticket.body",)),)
    )
    assert (
        pairs(convert_to_turns(spark, records, layouts=[ticket_layout])[0]["turns"])
        == EXCHANGE[:1]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[a]", "[b]", "$c", escape="\\")]
)
def test_escaping_prevents_turn_injection(spark, template):
    markers = [template.start, template.separator, template.end]
    fragments = [
        *markers,
        *template.reserved,
        template.escape,
        *"<[$\\\n\U0001f600",
        "|end|>",
        "a]",
    ]
    rng = Random(1)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(i % 6)
        ]
        for i in range(300)
    ]
    chats.append([("assistant", "</s>long " * 200_000)])
    df = table(
        spark, [{"no": i, "turns": chat} for i, chat in enumerate(chats)], TURNS_SCHEMA
    )
    formatted = F.col("formatted")
    parsed_df = template.format(with_extra_columns(df, "formatted")).withColumns(
        {
            "turns": template.read_turns(formatted),
            "loss": template.read_loss_text(formatted, F.col("loss_spans")),
        }
    )
    for row, chat in zip(collect_dicts(parsed_df.orderBy("no")), chats, strict=True):
        assert pairs(row["turns"]) == chat
        assert row["loss"] == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert {row["formatted"].count(marker) for marker in markers} == {len(chat)}
        assert not any(token in row["formatted"] for token in template.reserved)


def test_format_returns_text_and_loss_spans(spark):
    chats = [EXCHANGE, None, [(None, None)]]
    df = table(
        spark, [{"no": i, "turns": chat} for i, chat in enumerate(chats)], TURNS_SCHEMA
    )
    assert collect_tuples(
        ChatTemplate().format(df).orderBy("no").drop("no", "turns")
    ) == [
        (
            "<|turn|>user<|text|>Q<|end|><|turn|>assistant<|text|>A<|end|>",
            [{"start": 53, "length": 1}],
        ),
        (None, None),
        ("<|turn|><|text|><|end|>", []),
    ]


@pytest.mark.parametrize(
    "options", [{"end": "\n"}, {"escape": "|"}, {"end": "##"}, {"end": "<|t"}]
)
def test_rejects_ambiguous_templates(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_edge_case_turns_round_trip_across_multiple_parts(spark, like_a_cluster):
    long_chat = [(1, i, EXCHANGE[i % 2][0], f"text {i}") for i in range(-5, 40)]
    edge_case_chat = [
        (2, 0, None, "b"),
        (2, 0, "user", "a"),
        *[(2, 1, "assistant", "é")] * 2,
    ]
    edge_case_chat += [(2, None, "assistant", None)]
    chats = {1: long_chat, 2: edge_case_chat, None: [(None, 0, "user", "")]}
    columns = ["conv_id", "turn", "role", "text"]
    rows = [
        dict(zip(columns, row)) for chat in chats.values() for row in reversed(chat)
    ]
    parts_df = collect_turns(
        with_extra_columns(table(spark, rows, TURN_ROWS_SCHEMA), "part", "turns"),
        turns_per_part=4,
    )
    assert parts_df.filter("conv_id = 1").count() > 10

    expected, template = [], ChatTemplate()
    for conv_id, chat in chats.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in chat
        )
        loss_text = "".join(
            text or "" for _, _, role, text in chat if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(chat), transcript_digest, len(loss_text), loss_digest)
        )
    audit_df = audit_formatted(template.format(parts_df), template)
    assert_same_rows(audit_df.drop("formatted_chars"), expected)
    assert audit_formatted(template.format(parts_df.limit(0)), template).isEmpty()


def test_part_size_is_bounded_with_duplicate_turn_keys(spark, like_a_cluster):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "bigint(NULL) AS conv_id",
        "0 AS turn",
        "'user' AS role",
        "string(least(id, 500)) AS text",
    )
    parts = sorted(
        collect_dicts(collect_turns(df, turns_per_part=50)), key=lambda row: row["part"]
    )
    assert max(len(row["turns"]) for row in parts) <= 50
    texts = [turn["text"] for row in parts for turn in row["turns"]]
    assert texts == sorted(str(min(i, 500)) for i in range(3000))
