"""Tests for column expressions on hand-picked inputs. The malformed strings are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flowlytics.functions import dates, json_values, phones, text
from flowlytics.sources.schemas import RUN_SCHEMA
from tests.support import collect_sorted_rows


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against an {input: expected} dict."""

    def assert_cases(expression, cases: dict, input_type: str = "string"):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, input {input_type}"
        )
        rows = collect_sorted_rows(
            input_df, "place", "input", expression(F.col("input")).alias("output")
        )
        assert {
            input_value: output_value for _, input_value, output_value in rows
        } == cases

    return assert_cases


def test_scrub_text_removes_special_characters_before_crlf(check):
    cases = {
        'a,"b";c': "abc",
        "a\r,\nb": "ab",
        "a\nb": "a\nb",
        "\r\r\n\n": "\r\n",
        None: None,
    }
    check(text.scrub_text, cases | {" it's – ok… ⏎": " its  ok ⏎"})


def test_to_printable_ascii_replaces_each_unsupported_code_point_with_space(check):
    check(
        text.to_printable_ascii,
        {"año\t1": "a o 1", "a😀b": "a b", "~\x7f": "~ ", None: ""},
    )


def test_fold_accents_lowercases_only_accented_letters(check):
    check(text.fold_accents, {"Ñandú $5 1ª ü": "nandu 5 1 ü", "ÁRBOL": "aRBOL"})


def test_clean_cell_matches_null_markers_before_trimming(check):
    cases = {"007": "007", "NA": "", " NA": "NA", "#N/A N/A": "", "na": "na", None: ""}
    check(
        text.clean_cell,
        cases | {"\t\xa0x y\N{IDEOGRAPHIC SPACE}\r\n": "x y", "à ": "à"},
    )


def test_full_match_rejects_trailing_newline(check):
    check(
        lambda col: text.matches(col, "[0-9]+|x"),
        {"12": True, "12\n": False, "1x": False},
    )


def test_phone_urn_is_null_for_blank_phones(check):
    cases = {
        "55 0000 0001": "tel:+525500000001",
        "55-1": "tel:+5255-1",
        " ": None,
        None: None,
    }
    check(lambda raw_phone: phones.phone_urn(phones.normalize_phone(raw_phone)), cases)


def test_date_remarks_become_null_without_date_parsing(check):
    cases = {"a punto": None, "finales de mayo": None, "99/99/9999": "99/99/9999"}
    check(dates.without_date_remarks, cases)


def test_parse_typed_date_requires_valid_date_and_exact_format(check):
    valid = {"6/5/2016": date(2016, 5, 6), "29/02/2016": date(2016, 2, 29)}
    invalid = [
        "31/02/2016",
        "29/2/1900",
        "06/05/16",
        "2016-05-06",
        " 6/5/2016",
        "1/1/3000",
        "",
    ]
    check(dates.parse_typed_date, valid | dict.fromkeys(invalid))


def test_server_timestamps_are_parsed_and_formatted_in_utc(check):
    valid_cases = {
        "2016-03-13T02:30:00.000007Z": utc(2016, 3, 13, 2, 30, 0, 7),
        "1969-12-31T23:59:59.500000Z": utc(1969, 12, 31, 23, 59, 59, 500_000),
    }
    invalid_cases = dict.fromkeys(
        ["pendiente", "2016-02-30T06:00:00.000000Z", "2016-05-06"]
    )
    check(dates.parse_server_time, valid_cases | invalid_cases)
    format_cases = {
        timestamp: formatted for formatted, timestamp in valid_cases.items()
    }
    check(dates.format_server_time, format_cases | {None: None}, "timestamp")


def test_local_day_starts_at_6am_utc(check):
    cases = {utc(2016, 5, 1, 5, 59, 59, 999_999): date(2016, 4, 30)}
    check(dates.local_day, cases | {utc(2016, 5, 1, 6): date(2016, 5, 1)}, "timestamp")


def test_localized_text_extracts_language_or_returns_input_unchanged(check):
    unchanged = [
        "espacio",
        '{"eng": "Hi"}',
        '{"spa": 7}',
        '{"spa": "x"} y',
        '["spa"]',
        "",
        None,
    ]
    cases = {'{"spa": "a\\u00f1o\\n"}': "año\n", '{"spa": ""}': ""}
    cases |= {msg: msg for msg in unchanged}
    check(lambda msg: json_values.localized_text(msg, "spa"), cases)


def test_parse_document_rejects_trailing_content_and_invalid_json(check):
    invalid = ["{} x", "{}{}", "{},{}", "{}]", "{'a': 1}", "[NaN]", "[01]", "", None]
    cases = {" {}\n": True, "7": True} | dict.fromkeys(invalid, False)
    check(lambda body: json_values.parse_document(body).isNotNull(), cases)


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = """{"id": "7", "flow": [], "responded": 1, "exit_type": "expired", "extra": {},
        "path": [5, {"node": "a", "time": "later"}], "values": {"z": {"value": 3}, "a": null}}"""
    parsed = json_values.from_json_strict(
        F.lit(body), json_values.to_variant_schema(RUN_SCHEMA)
    )
    [(record,)] = collect_sorted_rows(
        spark.range(1), json_values.cast_record(parsed, RUN_SCHEMA)
    )

    assert (record["id"], record["flow"], record["responded"]) == (None, None, None)
    assert record["exit_type"] == "expired"
    assert record["path"] == [None, {"node": "a", "time": None}]
    assert [label for label, _ in record["values"]] == ["z", "a"]
    assert record["values"][0][1]["value"] == "3"
