"""Unit tests for column expressions. The malformed CSV lines and JSON payloads are synthetic."""

from __future__ import annotations

import csv
import itertools
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from runwatch import schemas
from runwatch.config import BUSINESS_TIMEZONE, Teams
from runwatch.functions import text, times
from runwatch.functions.csv_lines import csv_field, is_csv_record
from runwatch.functions.identity import stable_uuid
from runwatch.functions.json_values import json_type, typed_field, with_json_object
from tests.builders import frame, utc
from tests.comparison import records, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each input to its expected output."""

    def assert_expression(
        expression, data_type: str, expected: dict, prepare=lambda rows: rows
    ) -> None:
        input_df = prepare(
            frame(spark, f"x {data_type}", [(x,) for x in expected]).repartition(1)
        )
        results = records(input_df.select("x", expression.alias("y")))
        assert {row["x"]: row["y"] for row in results} == expected

    return assert_expression


def test_normalize_name_trims_only_spaces_and_uppercases_unicode(check):
    expected = {
        " tsk_a ": "TSK_A",
        "a\t": "A\t",
        "\u00a0a": "\u00a0A",
        "größe": "GRÖSSE",
        None: None,
    }
    check(text.normalize_name("x"), "string", expected)


def test_unknown_labels_fall_back_to_default_team(check):
    expected = {"ops": "ops", "web": "web", "OPS": "data", "ops ": "data", None: "data"}
    check(text.classify_team("x", Teams(("ops", "web"), "data")), "string", expected)


def test_procedure_name_extracts_text_after_last_dot(check):
    expected = {
        "CALL A.B.P();": "P();",
        "nodot": "nodot",
        "ends.": None,
        "CALL A.P(1.5)": "5)",
        "a.b\nc\n": "b\nc\n",
        "": None,
        None: None,
    }
    check(text.procedure_name("x"), "string", expected)


def test_error_text_is_sanitized_differently_for_ledger_and_message(check):
    error = "Object 'T_1' missing:\nline 3, né."
    check(text.strip_quotes("x"), "string", {error: "Object T_1 missing:\nline 3, né."})
    check(
        text.sanitize_message("x"),
        "string",
        {error: "Object T_ missingline , n.", "42": ""},
    )


def test_column_widths_count_characters_including_trailing_spaces(check):
    expected = {"\U0001f69a" * 3: None, "abc ": "x", None: None}
    check(text.first_oversized_column({"x": 3}), "string", expected)


def test_local_dates_account_for_dst(check):
    expected = {
        utc("2024-01-16 07:00"): date(2024, 1, 15),
        utc("2024-07-16 07:00"): date(2024, 7, 16),
        utc("2024-11-04 07:59:59.999999"): date(2024, 11, 3),
        utc("1969-12-31 07:59:59.999999"): date(1969, 12, 30),
        None: None,
    }
    check(times.local_date("x", BUSINESS_TIMEZONE), "timestamp", expected)
    midnights = {
        date(2024, 11, 3): utc("2024-11-03 07:00"),
        date(2024, 11, 4): utc("2024-11-04 08:00"),
    }
    check(times.local_midnight("x", BUSINESS_TIMEZONE), "date", midnights)


def test_next_poll_boundary_is_inclusive(check):
    expected = {
        utc("2024-12-03 00:00"): utc("2024-12-03 00:00"),
        utc("2024-12-03 00:00:00.000001"): utc("2024-12-03 07:00"),
        utc("2024-12-03 07:00:01"): utc("2024-12-04 00:00"),
    }
    check(times.next_poll("x", (0, 7)), "timestamp", expected)
    check(
        times.next_poll("x", (5,)),
        "timestamp",
        {utc("2024-12-03 06:00"): utc("2024-12-04 05:00")},
    )


def test_parses_and_formats_wall_times_around_dst_transitions(check):
    expected = {
        "2024-11-03 01:30:00.250": utc("2024-11-03 08:30:00.250"),
        "2024-03-10 02:30:00.000": utc("2024-03-10 10:30"),
        "2024-02-30 10:00:00.000": None,
        "2024-02-10 23:59:60.000": None,
        "2024-02-10 10:00:00": None,
        "2024-02-10T10:00:00.000": None,
    }
    check(times.parse_wall_time("x", BUSINESS_TIMEZONE), "string", expected)
    expected_formatted = {
        utc("2024-11-03 09:30:00.250999"): "2024-11-03 01:30:00.250",
        None: None,
    }
    check(
        times.format_wall_time("x", BUSINESS_TIMEZONE), "timestamp", expected_formatted
    )


def test_to_utc_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.to_utc(datetime(2024, 12, 4, 7))


def test_stable_uuids_are_well_formed_and_distinct_for_similar_inputs(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("abc", "null"),
        ("abc", ""),
    ]
    ids = values(
        frame(spark, "a string, b string", pairs).withColumn(
            "id", stable_uuid("a", "b")
        ),
        "id",
    )
    assert len(set(ids)) == len(pairs)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row_id)
        for row_id in ids
    )


def test_csv_quoting_rules(check):
    well_formed = [
        "",
        "a,,b",
        '"a,b","c ""d"""',
        '"two\nlines"',
        '"' + 'x""' * 50_000 + '"',
    ]
    malformed = ['"open', 'in"side', '"a"b', ' "a"', "two\nlines", "a\n"]
    check(
        is_csv_record("x"),
        "string",
        dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False),
    )


def test_csv_field_matches_stdlib_parser_on_all_short_records(spark):
    lines = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product('a," \\#\r\n', repeat=n)
    ]
    lines += [
        "\ufeffa,b",
        "a\0,\0",
        "\0a",
        "a\uffffb,c",
        "a,b,c" + ",d" * 30_000,
        "null,NULL,\\N",
    ]
    valid_df = frame(spark, "x string", [(line,) for line in lines]).filter(
        is_csv_record("x")
    )
    for row in records(
        valid_df.select(
            "x", F.array(*[csv_field("x", i) for i in range(3)]).alias("fields")
        )
    ):
        expected = [field or None for field in next(csv.reader([row["x"]]))] + [
            None
        ] * 3
        assert row["fields"] == expected[:3], repr(row["x"][:20])


def _parse_json(rows):
    return with_json_object(rows, "x", "document")


def test_json_parser_accepts_only_single_complete_object(check):
    valid = ["{}", ' {"a": 1}\n']
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1',
        "[{}]",
        "{'a': 1}",
        "null",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(F.isnotnull("document"), "string", expected, _parse_json)


def test_json_fields_are_not_coerced(check):
    string_cases = {'{"k": "\\u00e9"}': "é", '{"k": "null"}': "null", '{"k": ""}': ""}
    string_cases |= dict.fromkeys(
        ['{"k": 1}', '{"k": null}', '{"k": ["a"]}', '{"K": "a"}', '{"k": 1e999}']
    )
    check(
        typed_field("document", StructField("k", schemas.STRING)),
        "string",
        string_cases,
        _parse_json,
    )
    array_cases = {'{"k": ["a", "b"]}': ["a", "b"], '{"k": []}': []}
    array_cases |= dict.fromkeys(
        ['{"k": "a"}', '{"k": ["a", 1]}', '{"k": ["a", null]}', '{"k": [["a"]]}']
    )
    check(
        typed_field("document", StructField("k", schemas.STRING_ARRAY)),
        "string",
        array_cases,
        _parse_json,
    )


def test_json_types(check):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e99": "number",
        "true": "boolean",
    }
    expected |= {"[]": "array", "{}": "object", "null": "null"}
    check(json_type(F.parse_json("x")), "string", expected)
