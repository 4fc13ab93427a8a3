"""Test column expressions against Python's handling of JSON, UTF-8, tokenization and dates."""

import json
import math
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from newslens.functions import clock, payload, text
from newslens.functions.articles import label_sentiment
from newslens.functions.columns import coalesce_non_empty
from newslens.schemas import (
    BINARY,
    DOUBLE,
    STRING,
    TIMESTAMP,
    struct_schema,
    string_schema,
)
from tests.support import FEW_EXAMPLES, make_df, rows, words_of


def evaluate(spark, expression, values, data_type=STRING) -> list:
    input_df = make_df(
        spark, [(value,) for value in values], struct_schema(value=data_type)
    )
    return [result for (result,) in rows(input_df.select(expression))]


def strict_object(document: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(document, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


# Synthetic JSON documents, most of them intentionally malformed.
DOCUMENTS = [
    *(
        None,
        "",
        " ",
        "null",
        "17",
        '"a"',
        "ping",
        "[]",
        '[{"a":"x"}]',
        "{}",
        ' {"a":"x"}\n',
    ),
    *('{"a":"x"} y', '{"a":"x"}{"a":"y"}', '{"a":"x"},{}', '{"a":"x"}}', '{"a":"x"}]}'),
    *(
        '{"a":"x"',
        '{"a":"x","b":"cu',
        '{"a":"x",}',
        "{'a':'x'}",
        '{a:"x"}',
        '{"a":NaN}',
    ),
    *(
        '{"a":01}',
        '{"a":"x\n}',
        '{"b":"x\ny"}',
        '{"b":"\\x"}',
        '﻿{"a":"x"}',
        '{"A":"x"}',
    ),
    *('{"a":"x","a":"y"}', '{"a":"x","a":null}', '{"a":"\\u00e9\\ud83d\\ude42\\n"}'),
    *(
        '{"values":1,"closed":false,"unreadable":"x","a":"x"}',
        '{"b":{"a":"x","a":"y"}}',
    ),
]


def test_parse_json_object_accepts_only_valid_objects(spark):
    parsed = evaluate(
        spark, payload.parse_json_object("value", string_schema("a")), DOCUMENTS
    )
    expected = [strict_object(document) for document in DOCUMENTS]
    assert parsed == [None if obj is None else {"a": obj.get("a")} for obj in expected]


def test_parse_json_object_matches_python_on_fuzzed_input(spark):
    rng = random.Random(1)
    valid_json = '{"b": [1, {"c": null}, -2.5e3], "a": "x\\"y", "d": true}'

    def mutate_json() -> str:
        position = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *'{}[]",:\\ \n0x'])
        return (
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    documents = [mutate_json() for _ in range(3_000)]
    is_valid = evaluate(
        spark,
        payload.parse_json_object("value", string_schema("a")).isNotNull(),
        documents,
    )
    assert is_valid == [strict_object(document) is not None for document in documents]


def test_non_string_values_are_returned_as_json_text(spark):
    documents = [
        '{"a":12}',
        '{"a":1.5}',
        '{"a":true}',
        '{"a":[1, "x"]}',
        '{"a":{"b": null}}',
    ]
    texts = evaluate(
        spark, payload.parse_json_object("value", string_schema("a"))["a"], documents
    )
    assert texts == ["12", "1.5", "true", '[1,"x"]', '{"b":null}']


def test_malformed_json_cannot_escape_parser_wrapper(spark):
    # Intentionally malformed JSON.
    documents = [
        '{"a":"u","title":"x"}],"z":[1',
        '{"a":"u","title":"x"}],"closed":true} junk',
        '{"a":"u"}],"values":[{"a":"v"}',
        '{"a":"u"},{"#seal":"0"}]} junk',
        '{"a":"u"},{"a":"v"}',
        '{1.5:"u"}',
        '{"a":01.5}',
        '{"a":1.5.}',
    ]
    assert [strict_object(document) for document in documents] == [None] * len(
        documents
    )
    for schema in string_schema("a"), MapType(STRING, STRING):
        assert not any(
            evaluate(
                spark, payload.parse_json_object("value", schema).isNotNull(), documents
            )
        )
    body = '{"articles":[{"a":"u"}]}],"closed":true} <html>'
    articles_col = payload.parse_json_array_field(
        F.col("value"), "articles", string_schema("a")
    )
    assert evaluate(spark, articles_col, [body]) == [None]


def test_numbers_preserve_original_formatting(spark):
    numbers = [
        "1.50",
        "12345678.5",
        "1e999",
        "-0",
        "-0.0",
        "1E+2",
        "12345678901234567890.5",
        "7",
    ]
    documents = [
        f'{{"b": "x: 1.0 \\" 2.0", "c": 3, "a": {number} }}' for number in numbers
    ]
    expected = [
        json.loads(document, parse_float=str, parse_int=str) for document in documents
    ]
    assert (
        evaluate(
            spark,
            payload.parse_json_object("value", string_schema("b", "c", "a")),
            documents,
        )
        == expected
    )
    assert [
        dict(m) for m in evaluate(spark, payload.parse_json_map("value"), documents)
    ] == expected
    nested = evaluate(
        spark,
        payload.parse_json_object("value", string_schema("a"))["a"],
        ['{"a":[1.50,"2.50"]}'],
    )
    assert nested == ['[1.50,"2.50"]']
    bodies = ['{"articles":[{"a":1.50}]}', '{"articles":[2.0,{"a":1.50}]}']
    parsed_articles = evaluate(
        spark,
        payload.parse_json_array_field(F.col("value"), "articles", string_schema("a")),
        bodies,
    )
    assert parsed_articles == [[{"a": "1.50"}], [None, {"a": "1.50"}]]


def test_json_field_types_treats_quoted_numbers_as_strings_and_keeps_last_duplicate(
    spark,
):
    document = r'{"a":1,"b":"12","c":"{\"x\\","d":[1],"e":{"f":1,"f":2},"":null,"a":false,"n":-1e3}'
    (fields,) = evaluate(spark, payload.json_field_types("value"), [document])
    assert {field["field"]: field["json_type"] for field in fields} == {
        **{"a": "boolean", "b": "string", "c": "string", "d": "array"},
        **{"e": "object", "": "null", "n": "number"},
    }
    assert len(fields) == 7


@FEW_EXAMPLES
@given(st.lists(st.binary(max_size=12), min_size=50, max_size=200))
def test_invalid_utf8_replacement_matches_python(spark, values):
    values += [
        b"\xed\xa0\x80",
        b"\xf0\x9f\x99",
        b"a\xe2\x82",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    decoded = evaluate(spark, payload.decode_utf8("value"), values, BINARY)
    assert decoded == [value.decode("utf-8", "replace") for value in values]


def test_words_are_alphanumeric_sequences(spark):
    texts = [
        "",
        "--",
        "Carbon-Emissions, CO2!",
        "İstanbul ΟΔΟΣ",
        "é ²½ ٤٢ 𠀀𠀁🙂x",
        "a\tb c",
    ]
    assert evaluate(spark, text.words("value"), [*texts, None]) == [
        *map(words_of, texts),
        None,
    ]


def test_tokens_keep_ascii_apostrophes_and_align_with_case_preserving_tokens(spark):
    tokens_col = F.struct(
        text.tokens("value").alias("low"),
        text.case_preserving_tokens("value").alias("raw"),
    )
    (result,) = evaluate(spark, tokens_col, ["ISN'T isn’t 2x İyi"])
    assert result["raw"] == ["ISN'T", "isn", "t", "x", "İyi"]
    assert result["low"] == [token.lower() for token in result["raw"]]


def test_terms_match_whole_consecutive_words(spark):
    matches_col = text.find_matching_terms(
        ("carbon emissions", "--", "Net-Zero"), "value"
    )
    texts = [
        "CARBON—emissions",
        "carbon emission",
        "hydrocarbon emissions",
        "net zero",
        "",
        None,
    ]
    assert evaluate(spark, matches_col, texts) == [
        ["carbon emissions"],
        [],
        [],
        ["Net-Zero"],
        [],
        [],
    ]


def test_headline_requires_at_least_four_words(spark):
    titles = ["One, TWO  three-four!", "one two three", None]
    assert evaluate(spark, text.headline("value"), titles) == [
        "one two three four",
        None,
        None,
    ]


def test_coalesce_non_empty_skips_empty_values_but_keeps_whitespace(spark):
    filled = evaluate(spark, coalesce_non_empty("value", default="x"), [None, "", " "])
    assert filled == ["x", "x", " "]


@pytest.mark.parametrize(
    ("spelling", "instant"),
    [
        ("20260330T101500Z", datetime(2026, 3, 30, 10, 15)),
        ("2026-03-30T10:15:00Z", datetime(2026, 3, 30, 10, 15)),
        ("2026-03-30T12:15+02:00", datetime(2026, 3, 30, 10, 15)),
        ("2026-03-30T06:45:00.25-0330", datetime(2026, 3, 30, 10, 15, 0, 250_000)),
        ("2026-03-30T10:15:00", None),
        ("2026-03-30", None),
        ("20260230T101500Z", None),
        ("20261341T250000Z", None),
        ("20260330T101500Z\n", None),
        ("yesterday", None),
        ("", None),
    ],
)
def test_parse_timestamp_accepts_basic_and_extended_iso_formats(
    spark, spelling, instant
):
    assert evaluate(spark, clock.parse_timestamp("value"), [spelling]) == [instant]


def test_timestamp_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]

    def evaluate_on_timestamps(expression) -> list:
        return evaluate(spark, expression, timestamps, TIMESTAMP)

    assert evaluate_on_timestamps(clock.utc_date("value")) == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate_on_timestamps(clock.floor_to_period("value", clock.HOUR)) == hours
    assert evaluate_on_timestamps(clock.shift_timestamp("value", clock.DAY)) == [
        ts + clock.DAY for ts in timestamps
    ]
    assert evaluate_on_timestamps(clock.format_hour("value")) == [
        "2026-03-08 02:00",
        "1969-12-31 23:00",
    ]
    formatted = ["2026-03-08T02:30:05.000000+00:00", "1969-12-31T23:59:59.999999+00:00"]
    assert evaluate_on_timestamps(clock.format_timestamp("value")) == formatted


def test_label_thresholds_are_inclusive_and_missing_scores_are_neutral(spark):
    scores = [0.05, 0.0499, -0.0499, -0.05, None, math.nan]
    labels = evaluate(spark, label_sentiment("value"), scores, DOUBLE)
    assert labels == [
        "positive",
        "neutral",
        "neutral",
        "negative",
        "neutral",
        "neutral",
    ]
