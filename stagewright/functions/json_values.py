"""Strict parsing of JSON objects whose schema is not known in advance.

`from_json` alone is too permissive: it ignores trailing text, keeps the first value of a duplicate
key, and parses `7` and `"7"` as the same string. This module parses each object once into field
names and *tokens*. A token is the text of a value, prefixed with a tag if the value is a string,
or null for a JSON null. The `as_*` functions convert tokens to typed values and return null on a
type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_STRING_TAG = "s"
# Matches a JSON string after its opening quote. Possessive quantifiers prevent backtracking.
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER = r"\A-?[0-9]+\z"
_QUOTED_DIGITS = rf"\A{_STRING_TAG}[0-9]+\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_QUOTED_DATE = rf"\A{_STRING_TAG}{_DATE}\z"
_QUOTED_TIMESTAMP = (
    rf"\A{_STRING_TAG}{_DATE}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z"
)


def parse_object(payload: Column) -> Column:
    """Parse `payload` into an array containing one `(names, tokens)` struct.

    The array is empty unless `payload` is exactly one JSON object. Use with `inline` or
    `inline_outer`, which also prevent Spark from re-parsing on each field access. Fields are
    listed in reverse order, so a lookup returns the last value of a duplicate key.
    """
    tagged_json = regexp_replace(payload, '"' + _REST_OF_STRING, f'"{_STRING_TAG}$1')
    # The sentinel parses as the second element only if the payload is one complete value. Its key
    # is untagged, so no object in the payload can be mistaken for it.
    wrapped_json = concat(lit("["), tagged_json, lit(',{"end":0}]'))
    elements = from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(elements),
        lambda parsed: (size(parsed) == 2)
        & get(parsed, 0).isNotNull()
        & map_contains_key(get(parsed, 1), "end"),
    )
    return transform(
        validated,
        lambda parsed: struct(
            reverse(transform(map_keys(parsed[0]), _untag)).alias("names"),
            reverse(map_values(parsed[0])).alias("tokens"),
        ),
    )


def get_field_token(name: Column | str) -> Column:
    """Return a field's token from a parsed object, or null if it is missing or a JSON null."""
    return get(col("tokens"), (array_position(col("names"), name) - 1).cast("int"))


def _untag(token: Column) -> Column:
    return substr(token, lit(len(_STRING_TAG) + 1))


def as_string(token: Column) -> Column:
    return when(token.startswith(_STRING_TAG), _untag(token))


def as_boolean(token: Column) -> Column:
    return when(token.isin("true", "false"), token == "true")


def as_integer(token: Column, quoted_digits: bool = False) -> Column:
    """Parse a 64-bit JSON integer. With `quoted_digits`, also accept digit-only strings."""
    digits = when(token.rlike(_INTEGER), token)
    if quoted_digits:
        digits = digits.when(token.rlike(_QUOTED_DIGITS), _untag(token))
    return digits.try_cast("bigint")


def as_number(token: Column) -> Column:
    """Parse any JSON number as a double. Values that overflow arrive as a quoted "Infinity"."""
    return when(token.rlike(r'\A[-0-9"]'), btrim(token, lit('"')).try_cast("double"))


def as_date(token: Column) -> Column:
    return when(token.rlike(_QUOTED_DATE), _untag(token).try_cast("date"))


def as_timestamp(token: Column) -> Column:
    """Parse a valid timestamp string: `YYYY-MM-DD`, `T` or a space, then `HH:MM:SS[.ffffff]`."""
    return when(token.rlike(_QUOTED_TIMESTAMP), _untag(token).try_cast("timestamp_ntz"))


def as_json(token: Column) -> Column:
    """Return the JSON text of an array or object token."""
    is_nested = token.startswith("[") | token.startswith("{")
    return when(
        is_nested, regexp_replace(token, f'"{_STRING_TAG}{_REST_OF_STRING}', '"$1')
    )


def as_type(token: Column, data_type: DataType, quoted_digits: bool = False) -> Column:
    """Convert the token to `data_type`, returning null if the conversion fails."""
    match data_type:
        case StringType():
            return as_string(token)
        case BooleanType():
            return as_boolean(token)
        case IntegralType():
            return as_integer(token, quoted_digits).try_cast(data_type)
        case FractionalType():
            return when(as_number(token).isNotNull(), token.try_cast(data_type))
        case DateType():
            return as_date(token)
        case TimestampNTZType():
            return as_timestamp(token)
    return from_json(as_json(token), data_type)


def json_type(token: Column) -> Column:
    """Classify a token as 'null', 'string', 'boolean', 'array', 'object', 'integer' or 'float'."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_TAG), "string")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.rlike(_INTEGER), "integer")
        .otherwise("float")
    )


def value_kind(token: Column) -> Column:
    """Like `json_type`, but classify valid timestamp strings as 'timestamp'."""
    return when(as_timestamp(token).isNotNull(), "timestamp").otherwise(
        json_type(token)
    )
