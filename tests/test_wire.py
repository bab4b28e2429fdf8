"""Test the JSON wire formats against Python's parser. All payloads are synthetic, and many deliberately corrupted."""

import json
import math
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_payment,
    get_query_plan,
    collect_records,
)
from tillguard.operators import wire
from tillguard.operators.frames import from_records, from_values
from tillguard.schemas import (
    REQUEST_BODY_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)

NUMBERS = [
    "7",
    "-0",
    "0.5",
    "7.0",
    "7e0",
    "1E+3",
    "-1.5e-3",
    "1e999",
    "07",
    "+7",
    "7.",
    ".5",
    "NaN",
    "-Infinity",
]
BOUNDARY_NUMBERS = [
    str(2**31 - 1),
    str(2**31),
    str(-(2**31)),
    str(2**63 - 1),
    str(2**63),
    "9.223372036854775808e18",
    "9" * 400,
]
STRINGS = [
    '"7"',
    '"+007"',
    '"-7"',
    '"7.0"',
    '"1e3"',
    '" 7"',
    '"7 "',
    '"7\\n"',
    '"\\u0037"',
    '"٧"',
    '""',
    '"NaN"',
]
MISC_VALUES = [
    "null",
    "true",
    "[7]",
    "{}",
    '{"a":1,"a":2}',
    "'7'",
    '"\\x"',
    '"a\tb"',
    '"\\"7"',
    '"\\\\"',
    '"[1,2]"',
]
TIMESTAMPS = [
    '"2024-06-01 13:00:00"',
    '"2024-06-01T13:00:00.5Z"',
    '"2024-06-01T00:30:00.000001+03:00"',
    '"1969-12-31T23:59:59.999999-09:30"',
    '"2024-02-29T23:59:59-00:00"',
    '"2023-02-29T00:00:00"',
    '"2024-06-01T24:00:00"',
    '"2024-06-01T13:00:60"',
    '"0000-01-01T00:00:00"',
    '"2024-06-01T13:00:00.1234567"',
    '"2024-06-01T13:00:00+0300"',
    '"2024-06-01T13:00:00+03:60"',
    '"2024-06-01T13:00:00z"',
    '"2024-06-01T13:00"',
    '"2024-06-01"',
    '" 2024-06-01 13:00:00"',
    '"2024-06-01 13:00:00\\n"',
]
# Numeric literals that would lose precision as doubles, mapped to their expected IDs.
EXACT_INTEGER_CASES = {
    "9007199254740993.0": 9007199254740993,
    "5000000000.0000001": None,
    "1e-400": None,
    "-9223372036854775809.0": None,
    "9223372036854775807.0": 2**63 - 1,
    "-0.00120E4": -12,
    "0.0e-999": 0,
}
VALUES = (
    NUMBERS
    + list(EXACT_INTEGER_CASES)
    + BOUNDARY_NUMBERS
    + STRINGS
    + MISC_VALUES
    + TIMESTAMPS
)
CORRUPTION_FRAGMENTS = [
    b"",
    b" ",
    b"\n",
    b",",
    b'"',
    b"\\",
    b"}",
    b"]",
    b"{}",
    b"\x00",
    b"\xff",
    b"\xef\xbb\xbf",
    b"x",
]
MALFORMED_SUFFIXES = [
    b',{"end":""}]}',
    b'],"x":[1',
    b',{"tx_amount":1}',
    b'],"items":[{}',
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"text"',
    b"[]",
    b"[{}]",
    b"{}",
    b" {} \r\n",
    b"{},{}",
    b"{}]}",
]


def make_fuzzed_payload(rng: random.Random, members: list[tuple[str, str]]) -> bytes:
    members = [
        (name, rng.choice(VALUES) if rng.random() < 0.12 else value)
        for name, value in members
    ]
    if rng.random() < 0.3:
        name = rng.choice(members)[0]
        name = rng.choice(
            [
                name,
                name,
                name.upper(),
                " " + name,
                f"\\u{ord(name[0]):04x}{name[1:]}",
                "end",
                "error",
            ]
        )
        members.insert(rng.randrange(len(members) + 1), (name, rng.choice(VALUES)))
    if rng.random() < 0.2:
        members = rng.sample(members, len(members) - 1)
    padding = rng.choice(["", "", "", " \n"])
    payload = (
        "{"
        + ",".join(
            f'{padding}"{name}"{padding}:{padding}{value}' for name, value in members
        )
        + "}"
    ).encode()
    if rng.random() < 0.15:
        offset = rng.randrange(len(payload) + 1)
        payload = (
            payload[:offset]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + payload[offset + rng.choice([0, 1, 1000]) :]
        )
    return (
        payload + rng.choice(CORRUPTION_FRAGMENTS + MALFORMED_SUFFIXES)
        if rng.random() < 0.05
        else payload
    )


def generate_flat_payloads(names: list[str]) -> list[bytes | None]:
    rng = random.Random(3)

    def make_members() -> list[tuple[str, str]]:
        return [
            (
                name,
                (
                    rng.choice(TIMESTAMPS[:5] * 5 + TIMESTAMPS)
                    if name == "tx_datetime"
                    else "7"
                ),
            )
            for name in names
        ]

    return EDGE_CASE_PAYLOADS + [
        make_fuzzed_payload(rng, make_members()) for _ in range(6000)
    ]


def parse_json_object(payload: bytes | str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        value = json.loads(text, parse_constant=reject_constant, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_expected_value(value, data_type: str, lenient: bool = False):
    if data_type == "timestamp":
        pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
        try:
            timestamp = datetime.fromisoformat(
                re.fullmatch(pattern, value, re.ASCII)[0]
            )
        except (TypeError, ValueError):
            return None
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    if data_type == "double":
        if (
            lenient
            and isinstance(value, str)
            and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.A)
        ):
            value = float(value)
        return (
            float(value)
            if type(value) in (int, float, Decimal) and math.isfinite(Decimal(value))
            else None
        )
    if lenient and isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        value = int(value)
    if (
        lenient
        and isinstance(value, Decimal)
        and math.isfinite(value)
        and value == value.to_integral_value()
    ):
        value = int(value)
    limit = 2**63 if data_type == "bigint" else 2**31
    return value if type(value) is int and -limit <= value < limit else None


def parse_expected_fields(
    members: dict | None, schema, required, lenient: bool = False
) -> dict:
    row = {
        f.name: parse_expected_value(
            (members or {}).get(f.name), f.dataType.simpleString(), lenient
        )
        for f in schema
    }
    first_missing = next((name for name in required if row[name] is None), None)
    return row | {"reject_reason": "malformed" if members is None else first_missing}


@pytest.fixture(scope="module")
def requests() -> list[dict]:
    bodies = (
        None if body is None else body.decode(errors="replace")
        for body in generate_flat_payloads(REQUEST_BODY_SCHEMA.names)
    )
    return [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]


def test_decodes_transaction_fields_independently(spark):
    messages = [
        {"payload": payload} for payload in generate_flat_payloads(TRANSACTION_COLUMNS)
    ]
    required = ["tx_datetime", "terminal_id", "tx_amount"]
    expected = [
        row
        | parse_expected_fields(
            parse_json_object(row["payload"]), TRANSACTION_SCHEMA, required
        )
        for row in messages
    ]
    assert {row["reject_reason"] for row in expected} == {None, "malformed", *required}
    assert (
        collect_records(
            wire.decode_transactions(from_records(spark, messages, "payload binary"))
        )
        == expected
    )


def test_requests_accept_numbers_as_strings(spark, requests):
    names = REQUEST_BODY_SCHEMA.names
    expected = [
        row
        | parse_expected_fields(
            parse_json_object(row["body"]), REQUEST_BODY_SCHEMA, names, lenient=True
        )
        for row in requests
    ]
    assert {row["reject_reason"] for row in expected} == {None, "malformed", *names}
    assert (
        collect_records(
            wire.validate_requests(
                from_records(spark, requests, "request_id long, body string")
            )
        )
        == expected
    )


def test_request_transaction_ids_are_parsed_without_precision_loss(spark):
    bodies_df = from_values(
        spark,
        "body string",
        (
            f'{{"note": ": 1.5", "transaction_id": {text}}}'
            for text in EXACT_INTEGER_CASES
        ),
    )
    assert [
        row.transaction_id for row in wire.validate_requests(bodies_df).collect()
    ] == list(EXACT_INTEGER_CASES.values())


def test_reports_all_validation_errors_per_request(spark, requests):
    expected = []
    for request in requests:
        members = parse_json_object(request["body"])
        values = parse_expected_fields(members, REQUEST_BODY_SCHEMA, [], lenient=True)
        problems = {"body": "malformed"}
        if members is not None:
            failed_fields = (
                name for name in REQUEST_BODY_SCHEMA.names if values[name] is None
            )
            error_types = {
                name: "null" if value is None else "invalid"
                for name, value in members.items()
            }
            problems = {
                name: error_types.get(name, "missing") for name in failed_fields
            }
        expected += [
            {"request_id": request["request_id"], "field": f, "problem": p}
            for f, p in problems.items()
        ]
    errors_df = wire.request_errors(
        from_records(spark, requests, "request_id long, body string")
    )
    assert_same_rows(collect_records(errors_df), expected)


def test_results_require_id_two_probabilities_and_prediction(spark):
    rng = random.Random(5)

    def make_result() -> bytes:
        values = [
            rng.choice(VALUES) if rng.random() < 0.1 else repr(rng.random() ** 9)
            for _ in range(3)
        ]
        array = "[" + ",".join(values[: rng.choice([0, 1, 3] + [2] * 12)]) + "]"
        vector = make_fuzzed_payload(rng, [("type", "1"), ("values", array)]).decode(
            errors="replace"
        )
        vector = json.dumps(vector) if rng.random() < 0.03 else vector
        return make_fuzzed_payload(
            rng,
            [("transaction_id", "7"), ("probability", vector), ("prediction", "1.0")],
        )

    messages = [
        {"payload": payload}
        for payload in EDGE_CASE_PAYLOADS + [make_result() for _ in range(6000)]
    ]
    expected = []
    for row in messages:
        members = parse_json_object(row["payload"]) or {}
        values = (
            members["probability"].get("values")
            if isinstance(members.get("probability"), dict)
            else None
        )
        good_prob, fraud_prob = (
            values if isinstance(values, list) and len(values) == 2 else (None, None)
        )
        fields = {
            "transaction_id": parse_expected_value(
                members.get("transaction_id"), "bigint"
            ),
            "good_probability": parse_expected_value(good_prob, "double"),
            "fraud_probability": parse_expected_value(fraud_prob, "double"),
            "prediction": parse_expected_value(members.get("prediction"), "double"),
        }
        if None not in fields.values():
            expected.append(row | fields)
    assert len(expected) > 500
    assert (
        collect_records(
            wire.decode_valid_results(from_records(spark, messages, "payload binary"))
        )
        == expected
    )


def test_round_trip_is_lossless_except_for_non_finite_amounts(spark):
    rows = [
        make_payment(
            2**63 - 1,
            tx_datetime=parse_utc("1969-12-31 23:59:59.000001"),
            tx_amount=1e-300,
        ),
        make_payment(
            -(2**63),
            tx_datetime=parse_utc("9999-12-31 12:00:00.999999"),
            tx_amount=12345678.9,
        ),
        make_payment(None, tx_amount=math.nan),
        make_payment(3, tx_amount=-math.inf),
        dict.fromkeys(TRANSACTION_COLUMNS),
    ]
    payloads_df = from_records(spark, rows, TRANSACTION_SCHEMA).select(
        wire.transaction_payload()
    )
    decoded_df = wire.decode_transactions(payloads_df).select(*TRANSACTION_COLUMNS)
    assert collect_records(decoded_df) == rows[:2] + [
        row | {"tx_amount": None} for row in rows[2:]
    ]
    parsed = [parse_json_object(row.payload) for row in payloads_df.collect()]
    assert (
        parsed[2]["tx_amount"] == "NaN"
        and "transaction_id" not in parsed[2]
        and parsed[4] == {}
    )


def test_result_payload_round_trip(spark):
    scored = {"transaction_id": 7, "fraud_probability": 0.25, "prediction": 0.0}
    schema = "transaction_id long, fraud_probability double, prediction double"
    (result,) = collect_records(
        wire.decode_valid_results(
            from_records(spark, [scored], schema).select(wire.result_payload())
        )
    )
    payload = '{"transaction_id":7,"probability":{"type":1,"values":[0.75,0.25]},"prediction":0.0}'
    assert result == scored | {"good_probability": 0.75, "payload": payload}


def test_long_unknown_fields_are_fully_parsed(spark):
    body = json.dumps({"trace": 'a"b' * 200_000, "tx_amount": 5})
    decoded_df = wire.decode_transactions(
        from_values(spark, "payload string", [body, body[:-1]])
    )
    assert decoded_df.select("tx_amount", "reject_reason").collect() == [
        (5.0, "tx_datetime"),
        (None, "malformed"),
    ]


def test_filters_do_not_reparse_payloads(spark, tiny_dir):
    scorable_df = wire.scorable_transactions(
        spark.read.parquet(f"{tiny_dir}/tx_messages.parquet")
    ).filter("tx_fraud = 1")
    plan = get_query_plan(scorable_df, "optimizedPlan")
    # One regexp_replace matches the standard payload layout; the other protects decimals from the JSON parser.
    assert (plan.count("from_json("), plan.count("regexp_replace(")) == (1, 2)
