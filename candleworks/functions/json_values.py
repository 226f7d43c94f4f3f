"""Helpers for parsing JSON without a reliable schema, built on `from_json`.

A typed `from_json` schema rejects an array if any element has the wrong type, and `VARIANT` rejects duplicate keys and
does not preserve key order. Reading values as strings avoids both problems, but makes `"12"` and `12` identical.
`parse_json_object` therefore prefixes every JSON string with a marker. The other functions take and return these
*marked values*, whose first character identifies their type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from candleworks.functions.logic import evaluate_once
from candleworks.functions.numbers import to_exact_bigint, finite_or_null
from candleworks.schemas import STRING, struct_of

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_STRING_MARKER = "$"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
# No marked string starts with a colon, so an unescaped quote followed by a colon always ends a key.
_MEMBER_NUMBER = r'"(?<!\\"):-?\d[\d.eE+-]*+'
_STRING_ARRAY = ArrayType(STRING)
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_object(text: Column) -> Column:
    """Return `text` as a marked value if it is exactly one complete JSON object, otherwise null."""
    marked_json = regexp_replace(text, _STRING_LITERAL, rf'"\{_STRING_MARKER}$1')
    # `from_json` ignores trailing content, so wrap the text in an array with an unmarked sentinel. The sentinel is
    # the second element only if the text contains exactly one value.
    items = from_json(
        concat(lit("["), marked_json, lit(',"end"]')),
        _STRING_ARRAY,
        STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        return when(
            (get(parsed, 1) == "end") & is_object(get(parsed, 0)), get(parsed, 0)
        )

    return evaluate_once(items, extract_single_object)


def zero_numbers(value: Column) -> Column:
    """Set a marked value's numeric members to 0, so most objects with the same structure compare equal."""
    return regexp_replace(value, _MEMBER_NUMBER, '":0')


def is_object(value: Column) -> Column:
    """Check whether a marked value is a JSON object."""
    return value.startswith("{")


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a marked value: number, string, boolean, null, object or array."""
    type_name = when(value.isNull(), "null")
    for first_char, json_type in _TYPE_BY_FIRST_CHAR.items():
        type_name = type_name.when(value.startswith(first_char), json_type)
    return type_name.otherwise("number")


def extract_fields(value: Column, names: Sequence[str]) -> Column:
    """Extract the named members into a struct, all null for non-objects. Duplicate keys use the last value."""
    marked_schema = struct_of(**{_STRING_MARKER + name: STRING for name in names})
    return from_json(value, marked_schema).cast(
        struct_of(**dict.fromkeys(names, STRING))
    )


def elements(value: Column) -> Column:
    """Return the marked elements of a JSON array, or an empty array for other types."""
    return coalesce(from_json(value, _STRING_ARRAY), array())


def extract_members(value: Column) -> Column:
    """Return an object's marked (key, value) pairs in source order, including duplicates; empty for non-objects."""
    return coalesce(map_entries(from_json(value, MapType(STRING, STRING))), array())


def last_per_key(pairs: Column) -> Column:
    """Deduplicate `extract_members` pairs by key, keeping each key's first position and last value."""
    keys = array_distinct(pairs["key"])

    def get_last_pair(key: Column) -> Column:
        return element_at(
            pairs, -array_position(reverse(pairs["key"]), key).cast("int")
        )

    return when(size(keys) == size(pairs), pairs).otherwise(
        transform(keys, get_last_pair)
    )


def as_string(value: Column) -> Column:
    """Return the unescaped text of a marked string or key, or null for other types."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_double(value: Column) -> Column:
    """Cast a marked number to double; null for other types and for the NaN and Infinity that some serializers emit."""
    return finite_or_null(value.try_cast("double"))


def as_bigint(value: Column) -> Column:
    """Cast a marked number to bigint if it is an integer in any notation; otherwise return null."""
    return coalesce(value.try_cast("bigint"), to_exact_bigint(as_double(value)))
