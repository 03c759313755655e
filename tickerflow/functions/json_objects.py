"""Strict parsing of JSON objects against a declared schema.

``from_json`` alone is too permissive for message validation: it ignores trailing content after the object,
parses the string ``"NaN"`` as a number, and does not distinguish syntax errors from type mismatches.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tickerflow.functions.binding import bind
from tickerflow.schemas import DOUBLE, INT, TEXT, build_struct

_SENTINEL_KEY = "_seal"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity"

# Matches a whole line in the format the parser normalizes fractional or overflowing numbers to in string fields.
_NORMALIZED_NUMBER = r'(?m)^(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")$'


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a single JSON object and return a struct of ``body`` and ``well_typed``.

    ``body`` has the fields of ``schema`` and is null unless the text is exactly one complete object. A
    value of the wrong type is null in ``body``; if it is a top-level field, ``well_typed`` is also false.
    Unquoted ``NaN`` is a number, quoted numbers are not, and a string field accepts any value as its JSON text.

    Typical input needs a single typed pass. Only rows that fail that pass, or whose numbers it may have normalized,
    are reparsed with every value as a string. For duplicate keys, the last value is used.
    """
    text_field_names = [field.name for field in schema if field.dataType == TEXT]

    def accept_or_reparse(text: Column, parsed: Column) -> Column:
        maybe_normalized = F.concat_ws(
            "\n", *(parsed[name] for name in text_field_names)
        ).rlike(_NORMALIZED_NUMBER)
        return F.when(
            parsed.isNotNull() & ~maybe_normalized,
            _make_parse_result(parsed, F.lit(True)),
        ).otherwise(_reparse_with_markers(text, schema))

    def parse(text: Column) -> Column:
        return bind(
            _parse_strict(text, schema, allow_nan=False),
            lambda parsed: accept_or_reparse(text, parsed),
        )

    return bind(text, parse)


def marked_members(text: Column) -> Column:
    """Return a JSON object's top-level members, including duplicate keys, for ``member_name`` and ``member_type``.

    Parsed as strings, ``"7"`` and ``7`` are indistinguishable. A space is therefore inserted after every quote
    before parsing. This marks each string with a leading space and is insignificant whitespace outside strings.
    """
    return bind(
        _mark_strings(text),
        lambda marked: _parse_strict(marked, MapType(TEXT, TEXT), allow_nan=True),
    )


def member_name(marked_key: Column) -> Column:
    """Strip the markers from a ``marked_members`` key to restore the original name."""
    return F.replace(F.substr(marked_key, F.lit(2)), F.lit('" '), F.lit('"'))


def member_type(marked_value: Column) -> Column:
    """Return the JSON type of a ``marked_members`` value."""
    first_char = marked_value.substr(1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_strict(
    text: Column, data_type: StructType | MapType, allow_nan: bool
) -> Column:
    """Parse ``text`` as ``data_type``, returning null on any error or if it is not exactly one object.

    The text is wrapped in an array between two sentinels derived from its own hash, so the input cannot forge them.
    Any content after the first value then causes a syntax error, adds an element, or displaces the closing sentinel.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, *build_struct(**{_SENTINEL_KEY: TEXT})])
        if is_struct
        else data_type
    )
    options = {
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": "error",
    }

    def unwrap(document: Column, sentinel: Column) -> Column:
        first, value, last = (F.get(document["items"], index) for index in range(3))
        sentinels_intact = (
            (F.array_size(document["items"]) == 3)
            & (first[_SENTINEL_KEY] == sentinel)
            & (last[_SENTINEL_KEY] == sentinel)
        )
        return F.when(
            document["error"].isNull() & sentinels_intact,
            value.dropFields(_SENTINEL_KEY) if is_struct else value,
        )

    def parse(sentinel: Column) -> Column:
        prefix, suffix = f'{{"{_SENTINEL_KEY}":"', '"}'
        parts = [
            '{"items":[' + prefix,
            sentinel,
            suffix + ",",
            text,
            "," + prefix,
            sentinel,
            suffix + "]}",
        ]
        document = F.from_json(
            F.concat(*map(F.lit, parts)),
            build_struct(items=ArrayType(element_type), error=TEXT),
            options,
        )
        return bind(document, lambda parsed: unwrap(parsed, sentinel))

    return bind(F.hex(F.xxhash64(text)), parse)


def _make_parse_result(body: Column, well_typed: Column) -> Column:
    return F.struct(body.alias("body"), well_typed.alias("well_typed"))


def _mark_strings(text: Column) -> Column:
    return F.replace(text, F.lit('"'), F.lit('" '))


def _marked_schema(schema: StructType) -> StructType:
    """Build an all-string schema whose field names match the keys in marked JSON."""
    return build_struct(**{f" {name}": TEXT for name in schema.names})


def _reparse_with_markers(text: Column, schema: StructType) -> Column:
    """Parse non-string fields from the marked JSON, and string fields after quoting their numeric values."""
    text_fields = StructType([field for field in schema if field.dataType == TEXT])
    unquoted_number_pattern = rf'("(?:{"|".join(map(re.escape, text_fields.names))})"\s*:\s*)({_NUMBER})(?=\s*[,}}])'

    def cast_and_validate(marked: Column, text_values: Column | None) -> Column:
        values, checks = [], [marked.isNotNull()]
        for field in schema:
            if field.dataType == TEXT:
                value = text_values[field.name]
            else:
                value = _cast_marked_value(marked[f" {field.name}"], field.dataType)
                checks.append(marked[f" {field.name}"].isNull() | value.isNotNull())
            values.append(value.alias(field.name))
        return _make_parse_result(
            F.when(marked.isNotNull(), F.struct(*values)), reduce(operator.and_, checks)
        )

    def parse_fields(marked: Column) -> Column:
        if not text_fields.names:
            return cast_and_validate(marked, None)
        quoted = F.regexp_replace(text, unquoted_number_pattern, '$1"$2"')
        return bind(
            _parse_strict(quoted, text_fields, allow_nan=True),
            lambda text_values: cast_and_validate(marked, text_values),
        )

    return bind(
        _parse_strict(_mark_strings(text), _marked_schema(schema), allow_nan=True),
        parse_fields,
    )


def _cast_marked_value(value: Column, data_type: DataType) -> Column:
    """Cast a marked JSON value to ``data_type``, returning null on a type mismatch.

    NaN and the infinities are the only numbers that the parser returns in quotes.
    """
    if data_type in (DOUBLE, INT):
        return F.when(
            ~value.startswith(" "), F.btrim(value, F.lit('"')).try_cast(data_type)
        )
    if isinstance(data_type, ArrayType):
        elements = F.when(value.startswith("["), F.from_json(value, ArrayType(TEXT)))
        return F.transform(
            elements, lambda element: _cast_marked_value(element, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        raise TypeError(f"cannot read {data_type.simpleString()} from JSON")

    def cast_fields(members: Column) -> Column:
        return F.struct(
            *(
                _cast_marked_value(members[f" {field.name}"], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        )

    return bind(
        F.when(value.startswith("{"), F.from_json(value, _marked_schema(data_type))),
        cast_fields,
    )
