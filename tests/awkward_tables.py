"""Generate a small synthetic dataset with many ties, boundary values and malformed records."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from paysieve.schema import COLUMNS, FEED_SCHEMA, RAW_SCHEMA
from tests.support import NAN, at, payment, write_parquet

_ADDRESSES = ["hub"] * 5 + ["a", "A", "a ", "b", "c", "d", "", "\uffee", "\U0001d11e"]
_AMOUNTS = [
    "5",
    "5.0",
    " 5.00 ",
    "+5",
    "500e-2",
    ".5",
    "7.25",
    "7.25",
    "12.",
    "300",
    "9000",
] * 3
_INVALID_AMOUNTS = [
    "0",
    "-0.00",
    "-3",
    "-Infinity",
    "NaN",
    "",
    "n/a",
    "12,50",
    "1e-400",
]
_REGIONS = ["north"] * 5 + ["North", "north ", "south", "São", "Sa\u0303o", 'a,"b"', ""]
_ARCHIVE_SCHEMA = (
    "timestamp BIGINT, sending_address STRING, receiving_address STRING, amount DOUBLE, "
    "transaction_type STRING, location_region STRING, ip_prefix STRING, login_frequency INT, "
    "session_duration INT, purchase_pattern STRING, age_group STRING, risk_score STRING, "
    "anomaly STRING"
)
_LOG_SCHEMA = (
    "id BIGINT, task_name STRING, status STRING, message STRING, dag_name STRING, "
    "timestamp TIMESTAMP"
)


def write_edge_case_tables(output_dir: Path, size: int, seed: int = 7) -> Path:
    rng = Random(seed)
    raw_rows = _generate_transactions(rng, size, [])
    tables = {
        "transactions": (raw_rows, RAW_SCHEMA),
        "txn_feed": (
            _generate_feed(rng, _generate_transactions(rng, size, raw_rows)),
            FEED_SCHEMA,
        ),
        "txn_archive": (
            [_to_archive_row(rng, row) for row in raw_rows[::2]],
            _ARCHIVE_SCHEMA,
        ),
        "csv_lines": (
            _generate_csv_lines(rng, raw_rows),
            "file_id BIGINT, line_no BIGINT, line STRING",
        ),
        "task_logs": ([_generate_log_entry(rng, i) for i in range(size)], _LOG_SCHEMA),
    }
    amount_col_by_table = {
        "events": "value",
        "orders": "o_totalprice",
        "lineitem": "l_extendedprice",
    }
    for name, amount_col in amount_col_by_table.items():
        rows = [
            {
                "a.b": rng.choice(["x", "X", None]),
                amount_col: rng.choice([1, 0, -1, NAN, None]),
            }
            for _ in range(size)
        ]
        tables[name] = (rows, f"`a.b` STRING, {amount_col} DOUBLE")
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return output_dir


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.02:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            microseconds=rng.choice([-1, 0])
        )
    return at(
        days=rng.choice([-70, -8, -7, -1, 0, 0, 0, 1]),
        minutes=rng.choice([-30, -1, 0, 0, 1, 30, 60, 90, 150, 180, 210]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_transactions(rng: Random, size: int, history: list[dict]) -> list[dict]:
    rows: list[dict] = []
    for _ in range(size):
        row = payment(
            rng.choice(_ADDRESSES),
            rng.choice(_ADDRESSES),
            rng.choice(_AMOUNTS + _INVALID_AMOUNTS),
            _random_timestamp(rng),
            transaction_type=rng.choice(
                ["sale"] * 4 + ["refund", "refund", "Sale", "swap"]
            ),
            location_region=rng.choice(_REGIONS),
            session_duration=rng.choice([20.0] * 20 + [-1.0, NAN]),
            risk_score=rng.choice(
                [-5.0, 0.0, 9.75, 10.0, 40.0, 55.5, 99.0, 120.0] * 3 + [NAN]
            ),
            anomaly=rng.choice(["normal"] * 9 + ["watch", "flagged", "Flagged", ""]),
        )
        if rows and rng.random() < 0.3:
            changed_cols = rng.choice(
                [[], [], ["amount"], ["risk_score"], ["timestamp"]]
            )
            row = rng.choice(history + rows) | {
                name: row[name] for name in changed_cols
            }
        if rng.random() < 0.1:
            row |= dict.fromkeys(
                rng.sample(COLUMNS, rng.choice([1, 1, 2, len(COLUMNS)]))
            )
        rows.append(row)
    # Tied sales at the latest timestamp; in the feed, they exceed every historical amount.
    latest_sales = [
        payment("hub", receiver, str(9000 + len(history)), at(days=2))
        for receiver in "dcbba"
    ]
    return rows + latest_sales[:size] + [payment("hub", "a", "5")] * (size // 3)


def _generate_feed(rng: Random, rows: list[dict]) -> list[dict]:
    delays = [timedelta(0)] * 3 + [timedelta(days=1), timedelta(days=1, microseconds=1)]
    messages = [
        {
            "message_id": message_id,
            "batch_no": rng.choice([1, 2, 5, 10]),
            "arrived_at": (row["timestamp"] or at()) + rng.choice(delays),
            **row,
        }
        for message_id, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]
    return messages + messages[::9]


def _to_archive_row(rng: Random, row: dict) -> dict:
    epoch_seconds = int(row["timestamp"].timestamp()) if row["timestamp"] else None
    return row | {
        "timestamp": rng.choice([epoch_seconds] * 20 + [2**62, -(2**62)]),
        "amount": rng.choice([5.0, 5.0, 7.25, NAN, None]),
        "session_duration": 20,
        "risk_score": rng.choice(["40", " 10.0", "99", "NaN", "41%", None]),
    }


def _generate_csv_lines(rng: Random, rows: list[dict]) -> list[dict]:
    headers_by_file = {
        -3: COLUMNS,
        2: [*reversed(COLUMNS), "memo", "amount", "memo"],
        9: COLUMNS[:-2],
        10: ["memo", *COLUMNS],
    }
    lines = (
        [{"file_id": 11, "line_no": 4, "line": "a file,without a header"}]
        if rows
        else []
    )
    for file_id, header in headers_by_file.items() if rows else []:
        file_lines = ["\ufeff" + _joined(header, csv.QUOTE_ALL)]
        for row in rng.sample(rows, len(rows) // 6):
            fields = [
                _format_csv_field(rng, row.get(name, 'says "hi", twice'))
                for name in header
            ]
            ragged_fields = rng.choice(
                [fields] * 20 + [fields[:4], [*fields, ""], header, []]
            )
            file_lines.append(
                _joined(ragged_fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            )
        lines += [
            {"file_id": file_id, "line_no": line_no, "line": text}
            for line_no, text in enumerate(file_lines, 1)
            if line_no % 11
        ]
    return rng.sample(lines, len(lines))


def _format_csv_field(rng: Random, value: object) -> str:
    if isinstance(value, datetime):
        naive = value.replace(tzinfo=None)
        valid_timestamps = [
            str(naive),
            f"{naive.isoformat()}Z",
            f"{naive}-03:00",
            str(int(value.timestamp())),
        ]
        return rng.choice(
            valid_timestamps * 5
            + ["2024-02-30 00:00:00", "2024-03-01", "now", "9" * 25]
        )
    return "" if value is None else str(value).replace("nan", "NaN")


def _joined(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_log_entry(rng: Random, index: int) -> dict:
    task = rng.choice(["clean"] * 4 + ["quality", "always failing", None])
    statuses = ["failed"] * 12 + ["success"] * 3 + ["SUCCESS", None]
    return {
        "id": index * 7919 % 100_003,
        "task_name": task,
        "status": "failed" if task == "always failing" else rng.choice(statuses),
        "message": rng.choice([f"message {index}", None]),
        "dag_name": rng.choice(["busy"] * 6 + ["quiet", None]),
        "timestamp": rng.choice([_random_timestamp(rng)] * 20 + [None]),
    }
