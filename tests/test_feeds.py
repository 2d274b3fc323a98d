"""Tests for feed response parsing. All bodies are synthetic and most are deliberately malformed."""

import json
from datetime import date

import pytest

from curvewright.operators import feeds
from curvewright.sources.replies import (
    extract_all_values,
    land_responses,
    read_landed_responses,
)
from tests.support import assert_same_rows, timestamp_at, collect_column, day, make_df


def make_responses_df(spark, *bodies, status=200, series_id="X"):
    rows = [
        (n, series_id, timestamp_at(0), day(0), day(9), status, body)
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, "feed_payloads", rows)


def body(*pairs, series_id="X"):
    return json.dumps(
        {"observations": [{"d": d, series_id: {"v": v}} for d, v in pairs]}
    )


def load_values_by_day(responses_df):
    observations = feeds.load_observations(
        responses_df, date(2024, 1, 2), date(2024, 1, 8)
    ).collect()
    return {row.obs_date.day: row.obs_value for row in observations}


def test_keeps_last_valid_element_per_date_in_range(spark):
    first_body = body(
        ("2024-01-01", "1"),
        ("2024-01-02", "3.10"),
        ("2024-01-02", "3.25"),
        ("2024-01-02", "n/a"),
        ("2024-01-03", ""),
        ("2024-01-05", "9"),
        ("2024-01-08", "2"),
        ("2024-01-09", "1"),
    )
    second_body = body(("2024-01-05", 0), ("2024-01-08", "NaN"))
    assert load_values_by_day(make_responses_df(spark, first_body, second_body)) == {
        2: 3.25,
        5: 0.0,
        8: None,
    }


def test_ignores_values_from_failed_requests(spark):
    for status in (None, 400, 503):
        assert (
            load_values_by_day(
                make_responses_df(spark, body(("2024-01-02", "1")), status=status)
            )
            == {}
        )


def test_series_id_allows_special_characters_and_is_case_sensitive(spark):
    special_id = 'a.b[0] "é" \'$'
    matching_body, uppercase_body = (
        body(("2024-01-02", "1"), series_id=key)
        for key in (special_id, special_id.upper())
    )
    assert load_values_by_day(
        make_responses_df(spark, matching_body, series_id=special_id)
    ) == {2: 1.0}
    assert (
        load_values_by_day(
            make_responses_df(spark, uppercase_body, series_id=special_id)
        )
        == {}
    )


@pytest.mark.parametrize(
    "members",
    [
        '"d":"2024-01-03","X":{"v":"9","v":"2"}',
        '"d":"2024-01-03","X":{"v":2},"note":{"a":1,"a":2}',
        '"n":1,"n":2,"d":"2024-01-03","X":{"v":"2"}',
        '"d":"x","X":{"v":"9"},"d":"2024-01-03","\\u0058":{"v":"2"}',
    ],
)
def test_duplicate_json_key_uses_last_value_without_dropping_elements(spark, members):
    valid_body = body(("2024-01-02", "1"), ("2024-01-04", "3"))
    responses_df = make_responses_df(
        spark, valid_body.replace("}, {", "}, {" + members + "}, {")
    )
    assert load_values_by_day(responses_df) == {2: 1.0, 3: 2.0, 4: 3.0}
    assert (
        collect_column(feeds.validate_elements(responses_df), "verdict", order="pos")
        == ["ok"] * 3
    )
    assert feeds.response_outcomes(responses_df).first()[-2:] == ("served", 3)


def test_duplicate_json_key_does_not_affect_edge_case_elements(spark):
    element = {"d": "2024-01-02", "X": {"v": '_"1\\'}}
    edge_cases = [
        element,
        json.dumps(element),
        {"d": 7, "X": '{"v":1}', "_": {}},
        {"d": None},
        {},
        None,
        [element],
    ]
    payload = json.dumps({"observations": [*edge_cases, {"a": 1}]})
    baseline_df, duplicate_key_df = (
        make_responses_df(spark, text)
        for text in (payload, payload.replace('"a"', '"a": 0, "a"'))
    )
    assert_same_rows(
        extract_all_values(duplicate_key_df), extract_all_values(baseline_df)
    )
    assert_same_rows(
        feeds.validate_elements(duplicate_key_df), feeds.validate_elements(baseline_df)
    )


def test_body_with_trailing_content_is_unreadable(spark):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        "]}",
        ",{}]} junk",
        ',{"a":1,"a":2}',
    ]
    malformed_df = make_responses_df(
        spark, *(body(("2024-01-02", "1")) + suffix for suffix in suffixes)
    )
    assert {row.outcome for row in feeds.response_outcomes(malformed_df).collect()} == {
        "unreadable"
    }
    assert (
        load_values_by_day(malformed_df) == {}
        and feeds.validate_elements(malformed_df).isEmpty()
    )


def test_value_validation(spark):
    cases = {
        "ok": ["0", 0, " 3.10 ", "+3.10", "-.5", "5.", "3.1e+00", 2.5],
        "missing_value": [None, "", "  "],
        "not_finite": ["NaN", "-inf", "+Infinity", "1e999"],
        "bad_value": [
            "3,10",
            "3.10%",
            "1d",
            "1_000",
            "0x10",
            ".",
            "1\n",
            "٣",
            True,
            [1],
        ],
    }
    payload = body(
        *(("2024-01-02", value) for values in cases.values() for value in values)
    )
    expected = [verdict for verdict, values in cases.items() for _ in values]
    assert (
        collect_column(
            feeds.validate_elements(make_responses_df(spark, payload)),
            "verdict",
            order="pos",
        )
        == expected
    )


def test_rejects_invalid_and_non_iso_dates(spark):
    invalid_dates = [
        None,
        "",
        "2024",
        "2024-1-2",
        "2023-02-29",
        " 2024-01-02",
        "2024-01-02T00:00",
    ]
    payload = body(*((raw_date, "1") for raw_date in [*invalid_dates, 20240102]))
    elements = feeds.validate_elements(make_responses_df(spark, payload)).collect()
    assert {element[-3:] for element in elements} == {(None, None, "bad_date")}


def test_response_outcomes(spark):
    valid_body = body(("2024-01-02", "1"))
    malformed_bodies = [valid_body[:-1], valid_body + "}", f"{valid_body},{valid_body}"]
    cases = {
        "served": [valid_body, f" \n{valid_body}\n", '{"observations":[null]}'],
        "empty": [
            "{}",
            '{"observations":[]}',
            '{"observations":null}',
            '{"observations":5}',
        ],
        "unreadable": [None, "", "null", "[]", '{"a":NaN}', *malformed_bodies],
    }
    outcomes_df = feeds.response_outcomes(
        make_responses_df(spark, *sum(cases.values(), []))
    )
    expected = [outcome for outcome, bodies in cases.items() for _ in bodies]
    assert collect_column(outcomes_df, "outcome", order="payload_id") == expected


def test_extracts_raw_values_verbatim_for_all_series(spark):
    element = '{"Y":{"v" : 3.10},"d":"x","X":{"v":" \\u00e9"},"Z":1,"W":{"v":1E2}}'
    payload = '{"observations":[7,' + element + "]}"
    assert sorted(extract_all_values(make_responses_df(spark, payload)).collect()) == [
        (0, 1, "W", "x", "1E2"),
        (0, 1, "X", "x", " é"),
        (0, 1, "Y", "x", "3.10"),
        (0, 1, "Z", "x", None),
    ]


def test_landed_responses_round_trip_despite_truncated_file(spark, tmp_path):
    responses_df = make_responses_df(spark, '{\r\n"é":1}', None, "")
    land_responses(responses_df, str(tmp_path))
    (tmp_path / "torn.json").write_text('{"payload_id":9,"series_id":"X","body_te')
    assert_same_rows(read_landed_responses(spark, str(tmp_path)), responses_df)
