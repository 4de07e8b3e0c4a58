"""Test row and table builders. All accounts, names and messages are synthetic; malformed ones are intentional."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.schema import LANDED, TRANSACTION
from ledgerloom.sources.tables import INPUT_SCHEMAS

MESSAGE_FILES = 3

START = datetime(2024, 3, 1, tzinfo=UTC)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from `START`, which is midnight on a Friday."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def transaction(
    event_time: datetime = START, amount: float | str = 1, sender: str = "A", **fields
) -> dict:
    """Build a landed transaction row. Unspecified optional fields are null, and the id defaults to a placeholder."""
    required = {
        "transaction_id": "t",
        "timestamp": event_time,
        "sender_account_id": sender,
        "amount": money(amount),
    }
    return (
        dict.fromkeys(LANDED.names)
        | required
        | {"transaction_date": event_time.date()}
        | fields
    )


def transfer(
    sender: str,
    receiver: str,
    event_time: datetime = START,
    amount: float | str = 1_000,
    **fields,
) -> dict:
    return transaction(
        event_time,
        amount,
        sender,
        transaction_type="TRANSFER",
        receiver_account_id=receiver,
        **fields,
    )


def to_payload(row: dict) -> str:
    fields = {name: row[name] for name in TRANSACTION.names}
    fields["timestamp"] = row["timestamp"].replace(tzinfo=None).isoformat()
    return json.dumps(fields, default=float)


def message(
    offset: int,
    content: dict | str | None,
    arrived_at: datetime | None = None,
    partition: int = 0,
) -> dict:
    """Build a stored message from a row or raw payload. A row's arrival time defaults to its event time."""
    is_row = isinstance(content, dict)
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "arrived_at": arrived_at or (content["timestamp"] if is_row else START),
        "payload": to_payload(content) if is_row else content,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def landed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, LANDED, rows)


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are empty; messages are split across files."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        path = folder / f"{name}.parquet"
        num_files = MESSAGE_FILES if name == "txn_messages" and rows else 1
        path.mkdir(parents=True)
        for index in range(num_files):
            pq.write_table(
                _to_arrow_table(schema, rows[index::num_files]),
                path / f"part-{index}.parquet",
            )
    return str(folder)


# Strings that differ only in case, padding or Unicode normalization, plus two that UTF-16 sorts out of code point order.
_EDGE_CASE_STRINGS = ["a", "A", " a", "", "é", "é", "～", "\U0001f600"]
_SENDERS = [
    *_EDGE_CASE_STRINGS,
    *(f"AC{number}" for number in range(14)),
    "ownerless",
    "unlisted",
    "unknown",
    "stranger",
]
_AMOUNTS = [
    0,
    0.01,
    5,
    5,
    5,
    20.5,
    -20.5,
    900,
    1_000,
    1_000,
    1_100,
    5_000,
    6_000,
    10_000,
    10_000.01,
    -10_000,
]
_PRODUCTS = [None] * 6 + ["tea", "Tea", "", "jam", "rye", "oil", "figs", "\U0001f600"]
# Durations that fall exactly on the rules' time thresholds.
_BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 30, 60, 120, 24 * 60, 48 * 60, 72 * 60)
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "42",
    "{}",
    '{"transaction_id": "cut off", "timest',
    '[{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00", "sender_account_id": "A", "amount": 1}]',
    '{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00", "sender_account_id": "A", "amount": 1} and more',
    '{"transaction_id": "x", "timestamp": "2024-02-30T10:00:00", "sender_account_id": "A", "amount": 1}',
    '{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00", "sender_account_id": "A", "Amount": 1}',
    '{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00", "sender_account_id": "A", "amount": 1e9}',
    '{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00", "sender_account_id": null, "amount": 1, "tag": null}',
    '{"transaction_id": 7, "timestamp": "2024-03-31 01:00:00+05:30", "sender_account_id": "A", "amount": "12.345"}',
    '{"transaction_id": "x", "timestamp": "2024-03-30T10:00:00Z", "sender_account_id": "A", "amount": 1,'
    '\n "transaction_fee": "waived", "tag": 1}',
]
# Common sentinel values for a missing date. With their UTC offsets they fall in the years 0 and 10000.
_EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:59:59",
    "9999-12-31T23:59:59-01:00",
]


def _edge_case_rows(
    rng: random.Random, count: int, days: Sequence[int], id_prefix: str
) -> list[dict]:
    """Generate time-clustered rows with one hot sender (a third of the rows) and one heavily duplicated row."""
    rows = []
    for _ in range(count):
        event_time = at(
            rng.choice([0, 0, 0, 8.5, 17, 23.5]), days=rng.choice(days)
        ) + rng.choice(_BOUNDARY_OFFSETS)
        row = transaction(
            event_time + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1])),
            rng.choice(_AMOUNTS) if rng.random() < 0.99 else "99999999.99",
            "hot" if rng.random() < 1 / 3 else rng.choice(_SENDERS),
            transaction_id=f"{id_prefix}{rng.randrange(4 * count)}",
            transaction_type=rng.choice(
                ["TRANSFER"] * 4 + ["CREDIT"] * 4 + ["DEBIT", "credit", "", None]
            ),
            receiver_account_id=rng.choice(
                [*_SENDERS, *["hot"] * 9, "EX1", "idle", None, None]
            ),
            transaction_fee=rng.choice([None, money(0), money(0.3)]),
            device_type=rng.choice(
                ["web"] * 20 + ["Web ", "atm", " ", None, f"kiosk {rng.randrange(9)}"]
            ),
            location=rng.choice(
                [*_EDGE_CASE_STRINGS, None, f"town {rng.randrange(99)}"]
            ),
            product_name=rng.choice(_PRODUCTS),
            transaction_message=rng.choice(
                [None, 'a "quote"\nand a second line', "\U0001f600\\"]
            ),
        )
        rows += [row, *_follow_up_transactions(rng, row)]
    return (
        rows
        + rng.choices(rows, k=count // 20)
        + [transfer("hot", "a", at(days=days[0]))] * (count // 4)
    )


def _follow_up_transactions(rng: random.Random, row: dict) -> list[dict]:
    """Occasionally generate a duplicate charge, reversal or circular transfer for `row`, timed at a rule boundary."""
    sender = row["sender_account_id"]
    receiver = row["receiver_account_id"] or "EX2"
    event_time = row["timestamp"]
    routes = [
        [(sender, receiver)],
        [(receiver, sender)],
        [(receiver, "AC0"), ("AC0", sender)],
        *[[]] * 6,
    ]
    follow_ups = []
    for hop, (source, target) in enumerate(rng.choice(routes)):
        event_time += rng.choice(_BOUNDARY_OFFSETS) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
        account_fields = {"sender_account_id": source, "receiver_account_id": target}
        time_fields = {"timestamp": event_time, "transaction_date": event_time.date()}
        follow_ups.append(
            row
            | account_fields
            | time_fields
            | {"transaction_id": f"{row['transaction_id']}.{hop}"}
        )
    return follow_ups


def edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate a small bank dataset with ties, duplicates, nulls, late messages and boundary values for every limit."""
    rng = random.Random(seed)
    history = _edge_case_rows(
        rng, 600, [-170, -150, -61, -58, -31, -15, -1, 2, 11], "t"
    )
    history.append(
        transaction(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), sender="ancient")
    )

    source_by_id = {
        row["transaction_id"]: row
        for row in rng.sample(history, 200) + _edge_case_rows(rng, 20, [11], "s")
    }
    corrections = [
        {"amount": money(0)},
        {"amount": None},
        {"timestamp": None},
        {"timestamp": at(days=12)},
    ]
    corrections += [
        {"sender_account_id": None},
        {"transaction_fee": money(0)},
        {"location": "elsewhere"},
        *[{}] * 9,
    ]

    stream_rows = _edge_case_rows(rng, 300, [29, 31, 32], "m") + rng.sample(history, 15)
    delays = [*_BOUNDARY_OFFSETS, *[timedelta(0)] * 9, timedelta(hours=-30)]
    arrivals = [
        (max(row["timestamp"] + rng.choice(delays), at(days=28)), row)
        for row in stream_rows
    ]
    arrivals += [
        (at(days=rng.randrange(28, 36)), payload) for payload in _MALFORMED_PAYLOADS
    ]
    for day, (sender, receiver) in ((28, ("hot", "A")), (36, ("A", "hot"))):
        payloads = (
            to_payload(transfer(sender, receiver, transaction_id=f"{day} {ts}"))
            for ts in _EXTREME_TIMESTAMPS
        )
        extreme_payloads = (
            text.replace("2024-03-01T00:00:00", ts)
            for text, ts in zip(payloads, _EXTREME_TIMESTAMPS, strict=True)
        )
        arrivals += [(at(days=day), text) for text in extreme_payloads]
    arrivals.sort(key=lambda arrival: arrival[0])
    offsets, messages = [0, 0, 0], []
    for arrived_at, content in arrivals:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 50])
        messages.append(message(offsets[partition], content, arrived_at, partition))

    incomes = [None, *map(money, [-1, 19_999.99, 20_000, 69_999.99, 70_000])]
    customer_accounts = [*_SENDERS[:-4], "hot", "idle", "ancient"]
    for payee, days in (
        ("EX1", (-170, -142, -111, -79, -49, -21)),
        ("EX2", (-61, -30, -1, -1)),
    ):
        history += [
            transaction(at(days=day), 900, "AC1", receiver_account_id=payee)
            for day in days
        ]
    transaction_ids = sorted({row["transaction_id"] for row in history + stream_rows})
    return {
        "landed_transactions": rng.sample(history, len(history)),
        "source_transactions": [
            row | rng.choice(corrections) for row in source_by_id.values()
        ],
        "txn_messages": rng.sample(messages, len(messages)),
        "bank_accounts": [
            ("ownerless", None),
            ("unlisted", 99),
            *((account_id, rng.randrange(14)) for account_id in customer_accounts),
        ],
        "bank_customers": [
            (
                customer_id,
                rng.choice(["Kim Test", " Kim Test", None]),
                rng.choice(incomes),
                rng.choice(["Retail", "", None]),
            )
            for customer_id in range(16)
        ],
        "alert_marks": [
            (account_id, at(days=28) - rng.choice(_BOUNDARY_OFFSETS))
            for account_id in ["hot", "gone", *_EDGE_CASE_STRINGS]
        ],
        "fraud_reviews": [
            (
                transaction_id,
                at(days=rng.randrange(-90, 40)),
                rng.choice([True, False, False, None]),
            )
            for transaction_id in rng.sample(transaction_ids, 150)
        ],
    }
