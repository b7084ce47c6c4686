"""Tests for parsing and validating raw lines. All lines, including corrupt ones, are synthetic."""

import json
import random
import re
from datetime import date

import pytest

from starcast.cluster import create_small_df
from starcast.schemas import LINES
from starcast.sources import parsing
from tests.odd_data import business_profile, user_profile
from tests.support import assert_same_rows


@pytest.fixture
def lines(spark):
    return lambda raw_lines: create_small_df(
        spark, enumerate(raw_lines, start=1), LINES
    )


def outcomes(parsed_df):
    return {row.raw_line: tuple(row[2:]) for row in parsed_df.collect()}


def test_parse_ratings_validates_field_count_and_stars(lines):
    bad_fields = ["", "u,b", "u,b,4,0", "u;b;4", '"u,1",b,4']
    bad_stars = ["user_id, business_id, stars"] + [
        f"u,b,{stars}"
        for stars in (
            "",
            "0.9",
            "5.01",
            "4.",
            ".5",
            "+4",
            "4e0",
            "NaN",
            "\t4",
            "٤",
            "10",
        )
    ]
    expected = {
        "u,b,4.5": ("ok", "u", "b", 4.5),
        ' U ,"b", 05.00 ': ("ok", " U ", '"b"', 5.0),
        ",,1": ("ok", "", "", 1.0),
        **dict.fromkeys(bad_fields, ("bad_fields", None, None, None)),
        **dict.fromkeys(bad_stars, ("bad_stars", None, None, None)),
    }
    raw_lines = [parsing.RATINGS_HEADER, *expected, parsing.RATINGS_HEADER]
    assert outcomes(parsing.parse_ratings(lines(raw_lines))) == expected


def test_optional_labels_may_be_missing_but_not_malformed(lines):
    expected = {
        "u,b": ("ok", "u", "b", None),
        "u,b, ": ("ok", "u", "b", None),
        "u,b,3": ("ok", "u", "b", 3.0),
        "u,b,n/a": ("bad_stars", None, None, None),
        "u": ("bad_fields", None, None, None),
    }
    assert (
        outcomes(parsing.parse_ratings(lines(expected), require_stars=False))
        == expected
    )


def test_parse_pairs_always_treats_first_line_as_header(lines):
    raw_lines = [
        "u1,b1",
        "u2, b2,extra,",
        "u1,b1",
        "user_id,business_id",
        ",",
        "cut",
        "",
    ]
    assert outcomes(parsing.parse_pairs(lines(raw_lines))) == {
        "u2, b2,extra,": ("ok", "u2", " b2"),
        "user_id,business_id": ("ok", "user_id", "business_id"),
        ",": ("ok", "", ""),
        "cut": ("bad_fields", None, None),
        "": ("bad_fields", None, None),
    }
    assert parsing.parse_pairs(lines([])).isEmpty()


def _raise_value_error(text):
    raise ValueError(text)


def _read_field(field, record):
    if record.get(field.name) is None:
        return (
            None
            if (field.nullable if field.name in record else field.optional)
            else _raise_value_error(field)
        )
    value = record[field.name]
    if (
        field.type == "DATE"
        and isinstance(value, str)
        and re.fullmatch(r"\d{4}-\d\d?-\d\d?", value)
    ):
        return date(*map(int, value.split("-")))
    if field.type == "DOUBLE" and type(value) in (int, float):
        return float(value)
    if field.type == "BIGINT" and type(value) is int and -(2**63) <= value < 2**63:
        return value
    return (
        value
        if field.type == "STRING" and isinstance(value, str)
        else _raise_value_error(field)
    )


def reference_parse_line(line, fields):
    null_values = [None] * len(fields)
    try:
        record = json.loads(line, parse_constant=_raise_value_error)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "bad_json", *null_values
    try:
        return "ok", *[_read_field(field, record) for field in fields]
    except ValueError:
        return "bad_field", *null_values


def generate_json_edge_cases(profile, rng):
    valid = json.dumps(profile)
    values = [
        *f"null true 7 -0 7.0 1e2 1e999 07 NaN [7] {{}} {2**63 - 1} {2**63}".split(),
        *(
            '"7"',
            '"NaN"',
            '""',
            "'x'",
            '"\\u00e9\\ud83d\\ude00\\n"',
            '"2016-2-29"',
            '"2015-2-29"',
            '{"a":1,"a":2}',
        ),
    ]
    yield from (
        valid,
        f" {valid}\t",
        valid + "x",
        valid + "]",
        valid + "]}",
        f"{valid},{valid}",
        valid * 2,
    )
    yield from (
        f"[{valid}]",
        json.dumps(valid),
        "",
        " ",
        "null",
        "7",
        "{}",
        valid.upper(),
    )
    yield from (
        valid[:-1] + ",}",
        valid[:-1] + f',"nested":{valid}}}',
        valid[:-1] + ',"_seal":1}',
    )
    for key in profile:
        yield from (f'{valid[:-1]},"{key}":{value}}}' for value in values)
        yield f'{{"{key}":[true],{valid[1:]}'
    for _ in range(600):
        offset = rng.randrange(len(valid))
        yield (
            valid[:offset]
            + rng.choice(['"', "\\", ",", ":", "{", "}", "[", "]", "1", ""])
            + valid[offset + rng.randrange(2) :]
        )
        yield valid[:offset]


@pytest.mark.parametrize(
    ("fields", "make_profile"),
    [(parsing.USER_FIELDS, user_profile), (parsing.BUSINESS_FIELDS, business_profile)],
)
def test_parse_records_matches_strict_json_parser(lines, fields, make_profile):
    rng = random.Random(3)
    raw_lines = list(generate_json_edge_cases(make_profile(rng, "id"), rng))
    expected = [
        (line_no, text, *reference_parse_line(text, fields))
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    assert {row[2] for row in expected} == {"ok", "bad_json", "bad_field"}
    assert_same_rows(parsing.parse_records(lines(raw_lines), fields), expected)
