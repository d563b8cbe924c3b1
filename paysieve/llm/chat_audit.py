"""Compute digests of formatted conversations for validation against their sources."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.functions.columns import column, alias_columns
from paysieve.llm.chat_template import ChatTemplate

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 1000


def audit_formatted(
    parts: DataFrame,
    template: ChatTemplate,
    key: str = "conv_id",
    colocated: bool = False,
) -> DataFrame:
    """Compute conversation digests from ``formatted`` and ``loss_spans``, in ``part`` order.

    Returns one row per ``key`` with ``n_turns``, the SHA-256 of all turns (each as role, newline,
    text, newline), the code point count and SHA-256 of the text under the loss mask, and the
    formatted length. Null parts are skipped. SHA-256 is sequential, so a conversation's parts are
    streamed through a single task without being loaded all at once. The input is repartitioned by
    ``key`` unless ``colocated`` indicates that each conversation is already in one partition.
    """
    schema = StructType([parts.schema[key], *DataType.fromDDL(_DIGEST_SCHEMA)])
    result_type = pa.struct(to_arrow_schema(schema))
    formatted = F.col("formatted")
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parsed_df = (
        (parts if colocated else parts.repartition(column(key)))
        .sortWithinPartitions(column(key), "part")
        .withColumn("turns", template.read_turns(formatted))
        .select(
            *alias_columns(
                key=column(key),
                n_turns=F.array_size(turns),
                lines=F.concat_ws("", lines),
            ),
            *alias_columns(
                loss=template.read_loss_text(formatted, F.col("loss_spans"))
            ),
            *alias_columns(chars=F.length(formatted)),
        )
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(conv_parts))
            for conv_id, conv_parts in groupby(rows, itemgetter("key"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    return parsed_df.mapInArrow(digest_partition, schema)


def _digest_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        if part["loss"] is not None:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
