"""Tests for message parsing and serialization. All payloads are synthetic, and some are deliberately malformed."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from ledgerloom.ingest.audits import audit_message_fields
from ledgerloom.ingest.export import run_export_json, to_messages
from ledgerloom.ingest.parse import parse_messages, parse_valid_transactions
from ledgerloom.schema import MESSAGE, MONEY_FIELDS
from ledgerloom.sources.tables import Tables
from tests.compare import run_sql, assert_rows_equal, collect_rows
from tests.made_up import at, frame, landed, message, money, transaction

pytestmark = pytest.mark.usefixtures("far_from_utc")

VALID_FIELDS = {
    "transaction_id": '"t"',
    "timestamp": '"2024-03-01T00:00:00"',
    "sender_account_id": '"A"',
    "amount": "1",
}


def payload(**overrides: str | None) -> str:
    """Build a payload from valid defaults and raw JSON overrides, omitting fields set to None."""
    return (
        "{"
        + ", ".join(
            f'"{key}": {value}'
            for key, value in (VALID_FIELDS | overrides).items()
            if value is not None
        )
        + "}"
    )


def parse_payload_column(spark, payloads, column: str) -> list:
    messages_df = frame(
        spark, MESSAGE, [message(offset, text) for offset, text in enumerate(payloads)]
    )
    return [
        value
        for _, value in sorted(
            collect_rows(parse_messages(messages_df).select("topic_offset", column))
        )
    ]


@pytest.mark.parametrize("field", MONEY_FIELDS)
def test_money_is_rounded_to_cents_or_null_if_invalid(spark, field):
    cases = {
        "0": "0",
        "-3": "-3",
        '"12.5"': "12.5",
        "1.239": "1.24",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1",
        "1e2": "100",
        "12345678.905": "12345678.91",
        "99999999.99": "99999999.99",
        "99999999.995": None,
        "123456789012.5": None,
        "1e400": None,
        '"1,000"': None,
        '"NaN"': None,
        '""': None,
        "true": None,
        "[1]": None,
        "null": None,
    }
    actual = parse_payload_column(
        spark, [payload(**{field: raw}) for raw in cases], field
    )
    assert dict(zip(cases, actual, strict=True)) == {
        raw: text and Decimal(text) for raw, text in cases.items()
    }


def test_timestamps_default_to_utc_without_explicit_offset(spark):
    cases = {
        "2024-03-01T09:05:00": at(9, minutes=5),
        "2024-03-01 09:05:00.25": at(9, minutes=5, milliseconds=250),
        "2024-03-01T09:05": at(9, minutes=5),
        "2024-03-01T09:05:00Z": at(9, minutes=5),
        "2024-03-01T05:30:00+05:30": at(0),
        "2024-02-29T19:00:00-05:00": at(0),
        "2024-03-01": at(0),
        "2023-02-29T00:00:00": None,
        "2024-03-01T25:00:00": None,
        "01/03/2024 12:00": None,
        "now": None,
        "2024": None,
        "": None,
    }
    actual = parse_payload_column(
        spark, [payload(timestamp=f'"{text}"') for text in cases], "timestamp"
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_transaction_date_is_derived_in_utc(spark):
    assert parse_payload_column(
        spark, [payload(timestamp='"2024-03-01T02:00:00+05:30"')], "transaction_date"
    ) == [date(2024, 2, 29)]


def test_string_fields_preserve_text_and_serialize_other_types_as_json(spark):
    cases = {
        '" Ab\\n\\u00e9 "': " Ab\né ",
        '""': "",
        "17": "17",
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
    }
    assert parse_payload_column(
        spark, [payload(location=raw) for raw in cases], "location"
    ) == list(cases.values())


def test_rejection_reason_is_first_failed_validation(spark):
    cases = {
        payload(): None,
        "\n "
        + payload(transaction_id='""', transaction_fee='"waived"', extra="[]"): None,
        None: "malformed",
        "": "malformed",
        "null": "malformed",
        "42": "malformed",
        payload()[:-1]: "malformed",
        payload().replace('"', "'"): "malformed",
        payload(amount="NaN"): "malformed",
        f"[{payload()}]": "malformed",
        f"{payload()} and more": "malformed",
        f"{payload()},{payload()}": "malformed",
        payload() + "]": "malformed",
        payload() + "}": "malformed",
        payload() + ', "more": {}': "malformed",
        payload(location='"} ]"', extra='{"nested": {}}') + "\n": None,
        "{}": "no_transaction_id",
        payload(sender_account_id="null", amount=None): "no_sender",
        payload(amount=None, Amount="1", timestamp=None): "bad_amount",
        payload(timestamp="1709251200"): "bad_timestamp",
    }
    assert (
        dict(zip(cases, parse_payload_column(spark, cases, "reason"), strict=True))
        == cases
    )


def test_audit_counts_duplicate_key_once_using_last_value(spark):
    text = '{"amount": 1, "amount": null, "location": null, "location": "x", "tag": 1, "tag": null, "a.b/c": 2}'
    audit_df = audit_message_fields(frame(spark, MESSAGE, [message(0, text)]))
    assert_rows_equal(
        audit_df.filter("missing_count = 0").select(
            "field", "declared", "null_count", "readable_count"
        ),
        [
            ("amount", True, 1, 0),
            ("location", True, 0, 1),
            ("tag", False, 1, 0),
            ("a.b/c", False, 0, 1),
        ],
    )


@pytest.mark.parametrize("bank", ["awkward_bank", "small_bank"])
def test_exported_messages_deserialize_to_source_rows(spark, request, bank):
    inputs = request.getfixturevalue(bank)
    source_rows = run_sql(inputs, "SELECT * FROM source_transactions").to_pylist()
    exported_by_id = {
        row[0]: row[1:] for row in collect_rows(run_export_json(spark, inputs))
    }
    assert len(exported_by_id) == len(source_rows)
    for row in source_rows:
        iso_timestamp = (
            row["timestamp"] and row["timestamp"].replace(tzinfo=None).isoformat()
        )
        expected = (
            row
            | {name: row[name] or None for name in MONEY_FIELDS}
            | {"timestamp": iso_timestamp}
        )
        value, *extra_columns = exported_by_id[row["transaction_id"]]
        assert list(json.loads(value, parse_float=Decimal).items()) == list(
            expected.items()
        )
        assert extra_columns == [
            iso_timestamp,
            expected["amount"],
            expected["transaction_fee"],
        ]


def test_round_trip_is_lossless_when_zeros_are_preserved(spark, awkward_bank):
    df = Tables(spark, awkward_bank).transactions
    assert_rows_equal(
        parse_valid_transactions(to_messages(df, zero_as_null=False)), collect_rows(df)
    )


def test_default_round_trip_nulls_zero_fee_and_rejects_zero_amount(spark):
    df = landed(
        spark, [transaction(amount=0), transaction(amount=5, transaction_fee=money(0))]
    )
    assert_rows_equal(
        parse_valid_transactions(to_messages(df)).select("amount", "transaction_fee"),
        [(5, None)],
    )


def test_serializes_timestamp_in_local_dst_gap(spark):
    df = landed(spark, [transaction(datetime(2024, 9, 29, 3, tzinfo=UTC))])
    assert (
        json.loads(to_messages(df).first().payload)["timestamp"]
        == "2024-09-29T03:00:00"
    )


def test_string_fields_preserve_numeric_literals(spark):
    numbers = [
        "12345678.5",
        "1e400",
        "-1E-400",
        "1.10",
        "-0",
        "7",
        "20240301000000000001.0",
        "20240301000000000002.0",
    ]
    nested = ['[1.10,"2.50",true]', '{"a1":{"b":-2e3}}']
    payloads = [payload(transaction_id=raw) for raw in numbers + nested]
    assert parse_payload_column(spark, payloads, "transaction_id") == numbers + nested


def test_numeric_literal_in_string_field_does_not_affect_other_fields(spark):
    text = 'say "1.50", 2e3 \\ [-1] é\U0001f600\n'
    fields = {
        "transaction_message": json.dumps(text),
        "location": '"1.50"',
        "amount": "1.005",
        "subtype": "false",
    }
    messages_df = frame(
        spark,
        MESSAGE,
        [message(0, payload(transaction_id=raw, **fields)) for raw in ("1.0", '"t"')],
    )
    first_row, second_row = collect_rows(
        parse_valid_transactions(messages_df).drop("transaction_id")
    )
    assert first_row == second_row and text in first_row


def test_repeated_export_returns_only_newly_written_messages(
    spark, tmp_path, awkward_bank
):
    row_count = Tables(spark, awkward_bank).source.count()
    assert [
        run_export_json(spark, awkward_bank, str(tmp_path)).count() for _ in range(2)
    ] == [row_count, row_count]
    assert spark.read.text(str(tmp_path)).count() == 2 * row_count
