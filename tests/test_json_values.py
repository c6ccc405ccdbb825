"""Test the strict JSON reader against Python's parser. All payloads are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_distinct, struct, transform
from pyspark.sql.types import DataType

from stagewright.functions import json_values
from stagewright.operators.records import parse_records

JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    int: "integer",
    float: "float",
}

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"a"',
    "[]",
    '[{"a": 1}]',
    "{}",
    ' \n{"a": true}\t',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}, {"end": 0}] x',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 01}',
    '{"a": +1}',
    '{"a": 1.}',
    '{"a": NaN}',
    '{"a": "tab\there"}',
    '{"a": "\\x"}',
    '{"a": 1 /* note */}',
    '{"a": 1, "a": "last"}',
    '{"a": 1, "a": null}',
    '{"a": 1, "A": 2.0, "": 3, "\\u0061": false}',
    '{"a": {"b": 1, "b": ["s", "\\"s"]}}',
    '{"a": -0, "b": 1e2, "c": 1.0, "d": 1e999, "e": 99999999999999999999999}',
    '{"a": "true", "b": "7", "c": "[1]", "d": "null", "e": "s", "f": "\\\\"}',
    '{"a": "\\ud83d\\ude00 \\u0000 \\n"}',
    json.dumps({"a": 'long \\ "' * 20_000}),
]


def parse_json_object_reference(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def generate_corrupted_payloads(count: int) -> list[str]:
    rng = random.Random(0)
    valid_payload = (
        '{"a": "x\\"y", "b": [1, {"c": null}], "d": -2.5, "a": 7, "e": true}'
    )
    payloads = []
    for _ in range(count):
        chars = list(valid_payload)
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.choice([0, 1])] = rng.choice(
                ["", *'{}[]",:\\ 1e-s']
            )
        payloads.append("".join(chars))
    return payloads


def test_object_parsing_matches_python_json(frame):
    payloads = EDGE_CASE_PAYLOADS + generate_corrupted_payloads(5000)
    parsed_df = parse_records(
        frame(enumerate(payloads), "n int, payload string"), keep_malformed=True
    )

    def describe_field(name):
        token = json_values.get_field_token(name)
        readers = (json_values.json_type, json_values.as_string, json_values.as_number)
        return struct(
            name, *(read(token) for read in readers), json_values.as_json(token)
        )

    actual = dict(
        parsed_df.select(
            "n", transform(array_distinct("names"), describe_field)
        ).collect()
    )
    for index, payload in enumerate(payloads):
        expected = parse_json_object_reference(payload)
        assert (actual[index] is None) == (expected is None), payload
        assert {field[0] for field in actual[index] or []} == set(
            expected or []
        ), payload
        for name, json_type, text, numeric, nested in actual[index] or []:
            value = expected[name]
            assert json_type == JSON_TYPE_NAMES[type(value)], payload
            assert text == (value if json_type == "string" else None), payload
            assert numeric == (
                float(value) if json_type in ("integer", "float") else None
            ), payload
            is_nested = json_type in ("array", "object")
            assert (nested and json.loads(nested)) == (
                value if is_nested else None
            ), payload


@pytest.mark.parametrize(
    ("data_type", "quoted_digits", "cases"),
    [
        (
            "bigint",
            False,
            {
                "7": 7,
                '"7"': None,
                "7.0": None,
                str(-(2**63)): -(2**63),
                str(2**63): None,
            },
        ),
        (
            "bigint",
            True,
            {
                '"007"': 7,
                '"-7"': None,
                '" 7"': None,
                '"7\\n"': None,
                '""': None,
                '"٧"': None,
            },
        ),
        ("int", False, {"7": 7, str(2**31): None}),
        ("double", False, {"7": 7.0, "2.5e1": 25.0, '"2.5"': None, "true": None}),
        ("decimal(5,2)", False, {"1.25": Decimal("1.25"), "12345": None}),
        ("boolean", False, {"true": True, "false": False, '"true"': None, "1": None}),
        ("string", False, {'""': "", '" a "': " a ", "7": None, "null": None}),
        ("date", False, {'"2024-02-29"': date(2024, 2, 29), '"2023-02-29"': None}),
        ("array<string>", False, {'["s", "b"]': ["s", "b"], '"a"': None}),
        (
            "timestamp_ntz",
            False,
            {
                '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
                '"0001-01-01 00:00:00.5"': datetime(1, 1, 1, 0, 0, 0, 500_000),
                '"2024-02-29 23:59:59.999999"': datetime(
                    2024, 2, 29, 23, 59, 59, 999_999
                ),
                '"2024-02-29 23:59:59.9999999"': None,
                '"2023-02-29 00:00:00"': None,
                '"2024-01-01 24:00:00"': None,
                '"2024-01-01 00:00:60"': None,
                '"0000-01-01 00:00:00"': None,
                '"2024-01-01 00:00:00Z"': None,
                '"2024-01-01 00:00:00\\n"': None,
                '"2024-01-01 00:00:00."': None,
                '"2024-01-01"': None,
            },
        ),
    ],
)
def test_casts_only_compatible_json_values(frame, data_type, quoted_digits, cases):
    records_df = frame(
        [(text, f'{{"v": {text}}}') for text in cases], "text string, payload string"
    )
    token = json_values.get_field_token("v")
    value = json_values.as_type(token, DataType.fromDDL(data_type), quoted_digits)
    assert dict(parse_records(records_df).select("text", value).collect()) == cases
