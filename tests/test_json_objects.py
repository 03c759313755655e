"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df
from tests.comparing import assert_same_rows
from tickerflow.functions.json_objects import parse_object
from tickerflow.schemas import DOUBLE, INT, TEXT, build_struct

SCHEMA = build_struct(n=INT, x=DOUBLE, s=TEXT)
NOT_AN_OBJECT = (False, False, None, None, None)


def parsed(spark, texts):
    result = parse_object(F.col("text"), SCHEMA)
    parsed_df = make_df(
        spark, build_struct(text=TEXT), [{"text": text} for text in texts]
    ).select(result.alias("result"))
    return parsed_df.select(
        F.col("result.body").isNotNull(), "result.well_typed", "result.body.*"
    )


def test_parser_requires_exactly_one_complete_object(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"s"',
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1,}',
        "{'n': 1}",
        '{"n": 01}',
    ]
    texts += [
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]}',
        '﻿{"n": 1}',
    ]
    texts += [
        '{"x":2}],"complete":true} garbage',
        '{"x":3}],"y":[1',
        '{}],"items":[{},{"x":3}',
    ]
    assert_same_rows(parsed(spark, texts), [NOT_AN_OBJECT] * len(texts))


def test_json_types_are_validated_against_schema(spark):
    cases = {
        ' {\n"n": -7, "x": 2, "s": "é"}\n': (True, -7, 2.0, "é"),
        '{"N": 1, "other": {"n": 1}, "x": null}': (True, None, None, None),
        '{"x": NaN, "n": 2147483647}': (True, 2147483647, NAN, None),
        '{"x": -Infinity}': (True, None, -INF, None),
        '{"s": {"a": [1, true]}}': (True, None, None, '{"a":[1,true]}'),
        '{"s": 12}': (True, None, None, "12"),
        '{"s": NaN}': (True, None, None, "NaN"),
        '{"s": 12345678901234567890.5, "x": 1e2}': (
            True,
            None,
            100.0,
            "12345678901234567890.5",
        ),
        '{"s": 1.50}': (True, None, None, "1.50"),
        '{"s": "1.5", "n": 1}': (True, 1, None, "1.5"),
        '{"s": "a \\"b\\" \\u0022 c", "x": NaN}': (True, None, NAN, 'a "b" " c'),
        '{"x": "wrong at first", "x": 1.5}': (True, None, 1.5, None),
        '{"x": 1.5, "x": "wrong at last"}': (False, None, None, None),
        '{"x": "NaN", "n": 1}': (False, 1, None, None),
        '{"x": "1.5"}': (False, None, None, None),
        '{"x": ""}': (False, None, None, None),
        '{"x": true, "s": "kept"}': (False, None, None, "kept"),
        '{"x": [1], "n": 1}': (False, 1, None, None),
        '{"n": 2147483648, "x": 0.1}': (False, None, 0.1, None),
        '{"n": 5.0}': (False, None, None, None),
    }
    assert_same_rows(
        parsed(spark, cases),
        [(True, *expected) for expected in cases.values()],
        ordered=True,
    )


VALUES = (
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats()
    | st.text()
    | st.lists(st.integers())
)
OBJECTS = st.dictionaries(st.sampled_from(["n", "x", "X"]), VALUES).map(json.dumps)
TEXTS = OBJECTS | st.builds(
    lambda text, length: text[:length], OBJECTS, st.integers(0, 30)
)
SUFFIXES = st.lists(
    st.sampled_from(
        ["]", "}", "[", "{}", ",", " ", "1", '"items":', '"x":', '{"_seal":"0"}']
    )
)
TEXTS |= st.builds(lambda text, suffix: text + "".join(suffix), OBJECTS, SUFFIXES)


def reference_parse(text):
    try:
        fields = json.loads(text)
    except ValueError:
        return NOT_AN_OBJECT
    n, x = fields.get("n"), fields.get("x")
    valid_n = n if type(n) is int and -(2**31) <= n < 2**31 else None
    valid_x = float(x) if type(x) in (int, float) else None
    return (
        True,
        (valid_n is None) == (n is None) and (valid_x is None) == (x is None),
        valid_n,
        valid_x,
        None,
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=40, max_size=60))
def test_matches_python_json_parser(spark, texts):
    assert_same_rows(
        parsed(spark, texts), [reference_parse(text) for text in texts], ordered=True
    )
