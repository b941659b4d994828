"""Tests for decoding messages, flat records and history lines. Malformed inputs are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.delimited import format_flat_record, split_lines
from fleetlens.functions.json_text import message_to_json
from fleetlens.operators import decoding, quality
from tests.building import make_dataframe, lake, make_message, payload, records, values
from tests.comparing import assert_same_rows


def payload_with_member(member: str) -> str:
    return f"{payload()[:-1]}, {member}}}"


DECODING_CASES = {
    "no options": (payload(), None),
    "null option": (payload_with_member('"image": null'), None),
    "unknown field": (payload_with_member('"link": {"battery": "ok"}'), None),
    "field named like the parser's own": (
        payload_with_member('"_unparsed": "x"'),
        None,
    ),
    "leading white space": (f" \t\r\n{payload()}", None),
    "text after the object": (payload() + ' }{ "', None),
    "bad type put right by a repeat": ('{"battery": "low", ' + payload()[1:], None),
    "overlarge number": (payload_with_member('"battery": -1e999'), None),
    "very long number": (payload_with_member(f'"battery": {"9" * 1500}.5'), None),
    "very deep unknown field": (
        payload_with_member(f'"deep": {"[" * 1200}{"]" * 1200}'),
        None,
    ),
    "unrelated object": ('{"firmware": 2}', "missing_field"),
    "empty object": ("{}", "missing_field"),
    "required field null": (payload_with_member('"time": null'), "missing_field"),
    "wrong case": (payload().replace("time", "Time"), "missing_field"),
    "fields one level down": (f'{{"data": {payload()}}}', "missing_field"),
    "quoted number": (payload(battery="80"), "wrong_type"),
    "quoted NaN": (payload(battery="NaN"), "wrong_type"),
    "quoted Infinity": (payload(battery="Infinity"), "wrong_type"),
    "empty string": (payload(image=""), "wrong_type"),
    "boolean option": (payload(violation_code=True), "wrong_type"),
    "array option": (payload(image=[1]), "wrong_type"),
    "good type spoilt by a repeat": (
        payload_with_member('"battery": {}'),
        "wrong_type",
    ),
    "wrong type comes before missing": ('{"battery": "low"}', "wrong_type"),
    "null": (None, "malformed"),
    "empty": ("", "malformed"),
    "blank": (" \n", "malformed"),
    "cut off": (payload()[:-1], "malformed"),
    "mistyped and cut off": (payload(battery="80")[:-1], "malformed"),
    "single quotes": (payload().replace('"', "'"), "malformed"),
    "bare NaN": (payload(battery=math.nan), "malformed"),
    "trailing comma": (payload_with_member(""), "malformed"),
    "leading zero": (payload_with_member('"image": 07'), "malformed"),
    "raw line break in a string": (payload_with_member('"note": "a\nb"'), "malformed"),
    "byte order mark": (chr(0xFEFF) + payload(), "malformed"),
    "array of a message": (f"[{payload()}]", "malformed"),
    "number": ("4", "malformed"),
    "the word null": ("null", "malformed"),
}


@pytest.fixture(scope="module")
def reasons(spark):
    cases = [(name, text) for name, (text, _) in DECODING_CASES.items()]
    decoded_df = decoding.decode_messages(
        make_dataframe(spark, "name STRING, payload STRING", cases)
    )
    return dict(decoded_df.select("name", "reject_reason").collect())


@pytest.mark.parametrize("case", DECODING_CASES)
def test_reject_reason(reasons, case):
    assert reasons[case] == DECODING_CASES[case][1]


def leading_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_in_python(text: str) -> tuple:
    json_object = leading_object(text)
    null_fields = (None,) * 9
    if json_object is None:
        return *null_fields, "malformed"
    fields = [json_object.get(name) for name in schemas.MESSAGE_FIELDS]
    if not all(value is None or isinstance(value, float) for value in fields):
        return *null_fields, "wrong_type"
    return (*null_fields, "missing_field") if None in fields[:7] else (*fields, None)


@pytest.fixture(scope="module")
def mutants() -> list[str]:
    rng = random.Random(1)
    seed_payloads = (
        payload(violation_code=4, image=12),
        payload_with_member(
            r'"note": "a\"b\\", "link": {"image": [1, {"x": "}"}], "up": true}'
        ),
        '{"battery": "low", "image": false, "image": 3e2, '
        + payload(temperature=-0.5)[1:],
    )
    fragments = [
        *'"\\{}[],:-+.eE09 \t\né',
        "",
        "null",
        "1e999",
        '"image":',
        '"time":7,',
        "\\u0041",
    ]
    payloads = []
    for _ in range(6000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.choice((1, 1, 2))):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice((0, 0, 1, 3)) :]
            )
        payloads.append(text)
    return payloads


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark, mutants):
    decoded_df = decoding.decode_messages(
        make_dataframe(spark, schemas.TEXT_TOPIC_SCHEMA, records(mutants))
    )
    expected = [
        (offset, text, *decode_in_python(text)) for offset, text in enumerate(mutants)
    ]
    assert {row[-1] for row in expected} == {None, *decoding.REJECT_REASONS}
    assert (
        sorted(map(tuple, decoded_df.drop("arrived_at", "msg_key").collect()))
        == expected
    )


def test_json_field_profile_matches_strict_parser(spark, mutants):
    json_types = {
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = {}
    for json_object in filter(None, map(leading_object, mutants)):
        for field, value in json_object.items():
            key = field, json_types.get(type(value), "null")
            expected[key] = expected.get(key, 0) + 1
    profile_df = quality.profile_json_fields(
        make_dataframe(spark, schemas.TEXT_TOPIC_SCHEMA, records(mutants))
    )
    assert {
        (row.field, row.json_type): row.records for row in profile_df.collect()
    } == expected


def test_prefilter_keeps_all_messages_with_optional_field(spark):
    escaped_payload = payload(image=2).replace("image", "\\u0069mage")
    payloads = [
        payload(image=1),
        escaped_payload,
        payload(),
        payload_with_member('"note": "image"'),
        None,
    ]
    decoded_df = decoding.decode_messages_with_field(
        make_dataframe(spark, schemas.TEXT_TOPIC_SCHEMA, records(payloads)), "image"
    )
    assert_same_rows(decoded_df.select("image"), [(1,), (2,)])


def test_json_round_trip_preserves_exact_values(spark):
    numbers = (
        0.1 + 0.2,
        1e-320,
        1.7976931348623157e308,
        -math.inf,
        math.inf,
        2.0**53 + 2,
        2e-3,
    )
    messages = [make_message(battery=number, image=number) for number in numbers] + [
        make_message()
    ]
    payloads_df = lake(spark, messages).select(
        "msg_offset", message_to_json().alias("payload")
    )
    decoded_rows = sorted(decoding.decode_valid_messages(payloads_df).collect())
    assert [tuple(row)[2:] for row in decoded_rows] == list(map(values, messages))
    assert not any(
        character.isspace() for row in decoded_rows for character in row.payload
    )
    assert list(json.loads(decoded_rows[0].payload)) == [
        *schemas.REQUIRED_FIELDS,
        "image",
    ]
    assert list(json.loads(decoded_rows[-1].payload)) == list(schemas.REQUIRED_FIELDS)


def test_flat_records_round_half_away_from_zero(spark):
    messages = [
        make_message(battery=0.25, violation_code=4, image=9),
        make_message(battery=0.15, violation_code=2),
        make_message(battery=0.04, image=1e7, temperature=5e-7),
        make_message(battery=-0.04, temperature=-math.inf),
    ]
    prefix = "1.000000;48.500000;2.250000;1744416000.000000"
    assert [
        row[0] for row in lake(spark, messages).select(format_flat_record()).collect()
    ] == [
        f"{prefix};0.3;15.000000;4.000000;9.000000",
        f"{prefix};0.2;15.000000;2.000000;None",
        f"{prefix};0.0;0.000001;None;10000000.000000",
        f"{prefix};-0.0;-Infinity;None;None",
    ]


def test_flat_record_fields_decode_to_number_or_null(spark):
    expected = [
        ("1;2;3;4;5;6;None; 8.5 ;extra", 1, 2, 3, 4, 5, 6, None, 8.5, True),
        ("1;2;3;4;5;6;none;8", 1, 2, 3, 4, 5, 6, None, 8, False),
        ("1,5;12.;.5;+1;1e3;NaN;Infinity;-7", *[None] * 7, -7, False),
        ("1;2;3;4;5;6;7", 1, 2, 3, 4, 5, 6, 7, None, False),
        ("1;2;3;4;5;6;7;8\n", 1, 2, 3, 4, 5, 6, 7, None, False),
        (None, *[None] * 8, False),
    ]
    lines_df = make_dataframe(
        spark, "text STRING, line STRING", [(row[0], row[0]) for row in expected]
    )
    assert_same_rows(decoding.decode_flat_records(lines_df), expected)


def test_history_fields_are_parsed_by_position(spark):
    expected = [
        (' 7 ; 1 ;  "Rue  A", é ; 4 ', 7, 1, '"Rue  A", é', 4, True),
        ("7;1; ;", 7, 1, None, None, True),
        ('7;1;"a;b";4', 7, 1, '"a', None, False),
        ("7;1;a;4;", 7, 1, "a", 4, False),
        ("7;1;a;n/a", 7, 1, "a", None, False),
        ("7;1", 7, 1, None, None, False),
        (None, None, None, None, None, False),
    ]
    assert_same_rows(
        decoding.decode_history(make_dataframe(spark, "payload STRING", expected)),
        expected,
    )


def test_split_lines_handles_all_line_endings(spark):
    texts = ["", "\n", "a", "a\n", "a\r\nb\rc\n\n", "a\r\r\n", "\n\rb"]
    files_df = make_dataframe(spark, "content STRING", [(text,) for text in texts])
    lines_df = files_df.select("content", split_lines(F.col("content")))
    assert dict(lines_df.collect()) == {text: text.splitlines() for text in texts}
