"""Strict JSON parsing of raw request bodies.

By default, ``from_json`` accepts single quotes, NaN and trailing content, rejects very long field
names, and parses fractional numbers as doubles. Requests must be validated against the JSON grammar
alone, with no loss of precision, so bodies with values other than strings and integers are
tokenized here.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from amparo.schemas import TEXT, build_schema

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Spark's parser rejects longer field names, and the limit is not configurable.
_MAX_NAME_LENGTH = 50_000

_NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_UP_TO_DELIMITER = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},:]++)*+.'
_NESTING_OR_FRACTION = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'

# A value that starts with any other character is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def parse_body(body: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless the body is one strict JSON object.

    Field names are case-sensitive, and duplicate keys resolve to the last value. Missing fields
    are null. Non-string values are returned as their raw JSON text.
    """
    is_simple = (octet_length(body) <= _MAX_NAME_LENGTH) & ~body.rlike(
        _NESTING_OR_FRACTION
    )

    def get_values(members: Column) -> Column:
        def get_value(name: Column) -> Column:
            last = try_element_at(
                F.filter(members, lambda m: m["field"] == name), lit(-1)
            )
            return _let(last["sent"], _decode_json_value)

        return transform(lit(list(fields)), get_value)

    def to_struct(values: Column) -> Column:
        return struct(*[values[i].alias(name) for i, name in enumerate(fields)])

    fallback = _let(_let(_extract_raw_fields(body), get_values), to_struct)
    parsed = _parse_single_object(body, build_schema(**dict.fromkeys(fields, TEXT)))
    return get(
        transform(parsed, lambda obj: when(is_simple, obj).otherwise(fallback)), 0
    )


def extract_body_fields(body: Column) -> Column:
    """Return the ``field`` and ``json_type`` of every top-level member, in source order.

    Duplicate keys are preserved. Returns null unless the body is one strict JSON object.
    """
    types = create_map(
        *[lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair]
    )

    def describe_member(member: Column) -> Column:
        json_type = coalesce(
            try_element_at(types, member["sent"].substr(1, 1)), lit("number")
        )
        return struct(member["field"].alias("field"), json_type.alias("json_type"))

    is_object = size(_parse_single_object(body, build_schema(seal=TEXT))) == 1
    return when(is_object, transform(_extract_raw_fields(body), describe_member))


def _parse_single_object(body: Column, schema: StructType) -> Column:
    """Return the parsed body in an array if it is exactly one JSON object, else empty or null.

    The body is wrapped in a JSON array, followed by its own hash as a sentinel. The sentinel is
    the second element only if the body is one complete value with no trailing content. A body that
    could exceed the field name limit is only validated, with all its valid strings emptied.
    """
    is_short = octet_length(body) <= _MAX_NAME_LENGTH
    payload = when(is_short, body).otherwise(
        regexp_replace(body, _NEXT_VALID_STRING, '$1""')
    )
    sentinel_key = schema.names[0]
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(
        lit("["), payload, lit(f',{{"{sentinel_key}":"'), sentinel, lit('"}]')
    )
    parsed = from_json(
        when(body.rlike(r"\A\s*\{"), wrapped), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed), lambda values: get(values, 1)[sentinel_key] == sentinel
    )
    return transform(valid, lambda values: values[0])


def _extract_raw_fields(body: Column) -> Column:
    """Return each top-level ``field`` of a valid object, with its raw JSON value in ``sent``.

    The body is split after every bracket, comma and colon outside a string. A token ends a key or
    value when its delimiter is a colon, comma or closing brace of the top-level object.
    """

    def scan_token(acc: Column, token: Column) -> Column:
        char = token.substr(-1, 1)
        depth = acc["depth"]
        pos = acc["place"] + 1
        is_boundary = (depth == 1) & char.isin(":", ",", "}")
        delta = when(char.isin("[", "{"), 1).when(char.isin("]", "}"), -1).otherwise(0)
        ends = when(is_boundary, concat(acc["ends"], array(pos))).otherwise(acc["ends"])
        return struct(
            (depth + delta).alias("depth"), pos.alias("place"), ends.alias("ends")
        )

    def parse_members(tokens: Column) -> Column:
        def split_members(ends: Column) -> Column:
            def get_segment(i: Column) -> Column:
                segment_tokens = F.slice(tokens, ends[i] + 1, ends[i + 1] - ends[i])
                text = regexp_replace(array_join(segment_tokens, ""), r".\z", "")
                return trim(text, lit(" \t\r\n"))

            def build_member(_: Column, i: Column) -> Column:
                name = _let(get_segment(2 * i), _decode_json_value)
                return struct(name.alias("field"), get_segment(2 * i + 1).alias("sent"))

            return transform(
                array_repeat(lit(0), shiftright(size(ends) - 1, 1)), build_member
            )

        initial = expr("named_struct('depth', 0, 'place', 0, 'ends', array(1))")
        return aggregate(
            tokens, initial, scan_token, lambda acc: split_members(acc["ends"])
        )

    return _let(regexp_extract_all(body, lit(_UP_TO_DELIMITER), 0), parse_members)


def _decode_json_value(sent: Column) -> Column:
    """Decode a JSON string, map JSON null to null, and return any other value unchanged."""
    json_array = concat(lit("["), sent, lit("]"))
    decoded = get(from_json(json_array, ArrayType(TEXT), _STRICT_JSON_OPTIONS), 0)
    return when(sent.startswith('"'), decoded).when(sent != "null", sent)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)
