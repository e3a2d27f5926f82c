"""Tests for classifying and flattening responses. The malformed bodies and the access key are synthetic."""

import json

from pyspark.sql import functions as F

from skyledger.functions.documents import parse_body
from skyledger.operators.responses import (
    classify_responses,
    decode,
    flatten,
    get_rejected_responses,
    filter_storable_responses,
)
from skyledger.reports.json_paths import profile_json_paths
from skyledger.schema import DOUBLE, FIELDS_BY_NAME, FIELDS, Field
from skyledger.sources.inputs import read_responses
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import ABSENT, make_document, flat, make_response, responses


def flatten_to_dicts(spark, *documents):
    responses_df = responses(
        spark, *(make_response(seq, document) for seq, document in enumerate(documents))
    )
    return [
        row.asDict()
        for row in flatten(responses_df)
        .orderBy("ingest_seq")
        .drop("ingest_seq")
        .collect()
    ]


def test_extracts_each_field_from_its_json_path(spark):
    body = """{"coord": {"lon": 2.0, "lat": 1.0},
        "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}, {"id": 1}],
        "base": "stations",
        "main": {"temp": 283.15, "feels_like": 282.15, "temp_min": 281.15, "temp_max": 285.15,
                 "pressure": 1010, "humidity": 80, "sea_level": 1011, "grnd_level": 1005},
        "visibility": 9000, "wind": {"speed": 5, "deg": 200, "gust": 8.5},
        "rain": {"1h": 0.25}, "clouds": {"all": 75}, "dt": 1704088800,
        "sys": {"type": 1, "id": 7, "country": "AA", "sunrise": 1704088000, "sunset": 1704131200},
        "timezone": 0, "id": 42, "name": "A", "cod": 200, "Visibility": 1}"""
    assert flatten_to_dicts(spark, json.loads(body)) == [flat(sea_level=1011)]


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    field_names = [field.name for field in FIELDS]
    absent_row, null_row = flatten_to_dicts(
        spark,
        make_document(**dict.fromkeys(field_names, ABSENT)),
        make_document(**dict.fromkeys(field_names)),
    )
    string_fields = [
        "weather_main",
        "weather_description",
        "weather_icon",
        "base",
        "country",
        "city_name",
    ]
    assert absent_row == dict.fromkeys(field_names) | dict.fromkeys(
        string_fields, ""
    ) | {"weather_id": 0, "cod": 0, "rain_1h": 0}
    assert null_row == dict.fromkeys(field_names)


def test_numeric_strings_are_cast_and_other_strings_become_null(spark):
    cases = dict.fromkeys(["54", " 54 ", "54.0", "5.4e1"], 54) | dict.fromkeys(
        ["n/a", "", "72F", "NaN", "inf"]
    )
    rows = flatten_to_dicts(
        spark,
        *(make_document(temp=text, humidity=text, rain_1h=text) for text in cases),
    )
    assert [(row["temp"], row["humidity"], row["rain_1h"]) for row in rows] == [
        (n, n, n) for n in cases.values()
    ]


def test_parses_doubles_without_precision_loss(spark):
    values = [
        0.1 + 0.2,
        1e-7,
        -179.99999999999997,
        5e-324,
        1.7976931348623157e308,
        25.276987,
    ]
    assert [
        row["temp"]
        for row in flatten_to_dicts(
            spark, *(make_document(temp=value) for value in values)
        )
    ] == values


def test_assigns_first_matching_rejection_reason(spark):
    valid_body = json.dumps(make_document())
    without_wind = {
        key: value for key, value in make_document().items() if key != "wind"
    }
    cases = [
        ("network", {"error": "reset", "http_status": 500}),
        ("network", {"http_status": None}),
        ("http", {"http_status": 400, "body": "<html>"}),
        *(
            ("not_json", {"body": body})
            for body in (
                None,
                "",
                valid_body[:-1],
                valid_body + "<br>",
                "404 Not Found",
                "1]",
            )
        ),
        *(
            ("malformed", {"body": body})
            for body in ("null", f"[{valid_body}]", json.dumps(without_wind))
        ),
        *(
            ("malformed", {"body": json.dumps(make_document() | overrides)})
            for overrides in ({"weather": []}, {"rain": None})
        ),
        ("null_key", {"body": json.dumps(make_document() | {"coord": {}})}),
        ("null_key", {"body": json.dumps(make_document(dt="soon"))}),
        (None, {"http_status": 399}),
        (
            None,
            {
                "body": json.dumps(
                    make_document() | {"weather": [{}], "rain": {}, "wind": {}}
                )
            },
        ),
    ]
    responses_df = responses(
        spark,
        *(make_response(seq, **columns) for seq, (_, columns) in enumerate(cases)),
    )
    reasons = (
        classify_responses(responses_df)
        .orderBy("ingest_seq")
        .select("reason")
        .collect()
    )
    assert [row.reason for row in reasons] == [reason for reason, _ in cases]


def test_fast_and_slow_parsing_paths_match(spark, medium_data, odd_data):
    recorded_df = read_responses(spark, medium_data).union(
        read_responses(spark, odd_data)
    )
    # A null anywhere in the body forces the slow parsing path.
    slow_path_df = recorded_df.withColumn(
        "body", F.regexp_replace("body", r'^\{(?=\s*")', '{"extra": null,')
    )
    assert slow_path_df.filter("contains(body, 'extra')").count() > 4_000
    assert_same_rows(
        classify_responses(slow_path_df, FIELDS_BY_NAME).drop("body"),
        classify_responses(recorded_df, FIELDS_BY_NAME).drop("body"),
    )


def test_rejects_invalid_json_that_lenient_parsers_accept(spark):
    valid_body = json.dumps(make_document())
    bodies = [
        valid_body.replace('"', "'"),
        valid_body.replace("light rain", "light\nrain"),
        valid_body.replace('"all": 75', '"all": 75,'),
        valid_body.replace('"all": 75', '"all": 075'),
        valid_body.replace('"all": 75', '"all": 75 /* percent */'),
        *(
            valid_body + suffix
            for suffix in (",{}", ',"x":1', "]}", ",{}]}", "}", ',"end of body"')
        ),
        '{}],"items":[' + valid_body,
    ]
    responses_df = responses(
        spark, *(make_response(seq, body=body) for seq, body in enumerate(bodies))
    )
    assert [row.failure for row in decode(responses_df).collect()] == [
        "not_json"
    ] * len(bodies)


def test_body_is_parsed_once_with_multiple_filters(spark, small_data):
    plan = get_physical_plan(
        filter_storable_responses(
            read_responses(spark, small_data), FIELDS_BY_NAME
        ).filter("temp > 0")
    )
    assert plan.count("from_json(") == 1


def test_new_field_requires_only_a_field_definition(spark):
    snowfalls = [
        {"snow": {"1h": 1.5}},
        {"snow": {"1h": "2"}},
        {"snow": {"1h": None}},
        {},
    ]
    responses_df = responses(
        spark,
        *(
            make_response(seq, make_document() | snow)
            for seq, snow in enumerate(snowfalls)
        ),
    )
    parsed_df = responses_df.select(
        "ingest_seq", parse_body("body", [Field("snow_1h", DOUBLE, "snow.1h", 0)])
    )
    assert_same_rows(
        parsed_df.select("ingest_seq", "snow_1h"), enumerate([1.5, 2.0, None, 0.0])
    )


def test_redacts_access_key_in_rejected_responses(spark):
    responses_df = responses(
        spark,
        make_response(
            1, error="/a?appid=made-up&lat=1 then\nappid=made-up\tand appid=made-up"
        ),
    )
    rejected_df = get_rejected_responses(classify_responses(responses_df))
    assert "error" not in rejected_df.columns
    assert (
        rejected_df.select("detail").first().detail
        == "/a?appid=***&lat=1 then\nappid=***\tand appid=***"
    )


def test_profiles_json_paths_in_large_and_deeply_nested_bodies(spark):
    nested_value = 1.5
    for _ in range(300):
        nested_value = [nested_value]
    document = {
        "text": '\\"7": ' * 200_000,
        "many": list(range(100_000)),
        "deep": nested_value,
        "-1e5": "x",
    }
    actual_paths = {
        (row.path, row.json_type)
        for row in profile_json_paths(
            responses(spark, make_response(1, document))
        ).collect()
    }
    nested_paths = {("$.deep" + "[]" * depth, "array") for depth in range(300)} | {
        ("$.deep" + "[]" * 300, "number")
    }
    shallow_paths = {
        ("$.text", "string"),
        ("$.many", "array"),
        ("$.many[]", "number"),
        ("$.-1e5", "string"),
    }
    assert actual_paths == {("$", "object")} | shallow_paths | nested_paths
