"""Strict JSON reading with built-in functions only.

On its own ``from_json`` is too forgiving for device traffic: it respells numbers (an id ``1.50``
becomes ``1.5``), reads ``true`` and ``"true"`` alike, cannot tell a null from an absent key, and
ignores whatever follows the first value. One ``regexp_replace`` therefore first turns every key
and scalar into a string that is tagged with what it was::

    {"n": 1.50, "ok": true, "u": "cm"}   becomes   {"=n": "=1.50", "=ok": "true=", "=u": "=cm"}

A *member* below is such a tagged value. Nested objects and arrays stay JSON text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    create_map,
    element_at,
    from_json,
    get,
    left,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rillwatch.functions.binding import with_pushdown_barrier, let
from rillwatch.functions.numbers import (
    JSON_INTEGER,
    JSON_NUMBER,
    parse_integer,
    parse_number,
)
from rillwatch.schemas import TEXT, record

# A string without escapes, whose value is just what stands between its quotes.
PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'

# Groups: 1 the inside of a string, 2 a number, 3 a literal. A bare token in front of a colon is
# left alone, because quoting it would turn an invalid key into a valid one.
_SCALAR_PATTERN = (
    rf'"((?:[^"\\]++|\\.)*+)"|(?:({JSON_NUMBER})|(true|false|null))(?!\s*+:)'
)
_UNTYPED_NUMBER_REPLACEMENT = '"$3=$1$2"'
_TYPED_NUMBER_REPLACEMENT = '"$2$3=$1"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# What a member's first character says about it when numbers are tagged apart from strings.
_JSON_TYPE_BY_PREFIX = {
    "=": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def _parse_strict(payload: Column, tagging: str, object_type: str) -> Column:
    """Parse the array ``[payload, end marker]``, which proves that nothing trails the object.

    A payload cannot forge the marker, since all of its own keys are tagged. The corrupt-record
    column reveals the syntax errors that the parser would otherwise step over.
    """
    tagged = regexp_replace(payload, _SCALAR_PATTERN, tagging)
    document = concat(lit('{"values":['), tagged, lit(',{"end":""}]}'))
    parsed = from_json(
        document, f"values array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def sole_object(result: Column) -> Column:
        values = result["values"]
        is_whole = (size(values) == 2) & get(values, 1)["end"].isNotNull()
        return when(result["corrupt"].isNull() & is_whole, get(values, 0))

    return with_pushdown_barrier(let(parsed, sole_object))


def members(payload: Column, keys: Sequence[str]) -> Column:
    """The top-level members ``keys`` of a payload, or null unless it is one strict JSON object.

    Of a repeated key the last value counts. Select the result as a column before using it.
    """
    fields = record(**{f"={key}": TEXT for key in keys}, end=TEXT)
    return _parse_strict(
        payload, _UNTYPED_NUMBER_REPLACEMENT, f"struct<{fields.toDDL()}>"
    )


def get_member(parsed: Column, key: str) -> Column:
    """One of the values that :func:`members` found; null only if the key is absent."""
    return parsed[f"={key}"]


def split_plain_json(payload: Column, layout: dict[str, str]) -> Column:
    """A payload cut at its quotes, or null unless it is an object of exactly this ``layout``.

    That names the keys in order, each with ``PLAIN_STRING`` or the pattern of a bare number. Such
    an object is strict JSON and needs no parser. Select the result as a column before using it.
    """
    pairs = ", ?".join(
        f'"{re.escape(key)}": ?{spelling}' for key, spelling in layout.items()
    )
    return with_pushdown_barrier(
        when(payload.rlike(rf"\A\{{{pairs}\}}\z"), split(payload, '"'))
    )


def extract_plain_values(pieces: Column, layout: dict[str, str]) -> dict[str, Column]:
    """The text of each key's value among :func:`plain_pieces`."""
    values, key_place = {}, 1
    for key, spelling in layout.items():
        if spelling == PLAIN_STRING_PATTERN:
            values[key] = pieces[key_place + 2]
            key_place += 4
        else:
            values[key] = btrim(pieces[key_place + 1], lit(":,} "))
            key_place += 2
    return values


def is_missing(value: Column) -> Column:
    """Whether a member is absent or a JSON null."""
    return value.isNull() | (value == "null=")


def as_text(value: Column) -> Column:
    """A string member, or a bare number as it was written."""
    return when(value.startswith("="), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """A member that is a finite number, bare or alone in quotes."""
    return parse_number(as_text(value), JSON_NUMBER)


def as_integer(value: Column) -> Column:
    """A member that is a 64-bit integer without fraction or exponent, bare or quoted."""
    return parse_integer(as_text(value), JSON_INTEGER)


def as_object(value: Column) -> Column:
    """A member that is an object, as a map for :func:`entries`."""
    return when(value.startswith("{"), from_json(value, "map<string,string>"))


def entries(parsed: Column) -> Column:
    """An object's ``(key, value)`` pairs in written order.

    A repeated key keeps its first place and its last value.
    """
    keys = map_keys(parsed)
    values = map_values(parsed)
    distinct = array_distinct(keys)

    def last_value(key: Column) -> Column:
        return element_at(values, -array_position(reverse(keys), key).cast("int"))

    def entry(key: Column, value: Column) -> Column:
        return struct(as_text(key).alias("key"), value.alias("value"))

    repeats = size(distinct) < size(keys)
    kept = when(repeats, transform(distinct, last_value)).otherwise(values)
    return zip_with(distinct, kept, entry)


def parse_all_members(payload: Column) -> Column:
    """Like :func:`members`, but a map of every key, for :func:`entries` and :func:`kind`."""
    return _parse_strict(payload, _TYPED_NUMBER_REPLACEMENT, "map<string,string>")


def kind(value: Column) -> Column:
    """How a value of :func:`all_members` was written: string, number, boolean, null and so on."""
    kinds = create_map(
        *[lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair]
    )
    return coalesce(try_element_at(kinds, left(value, lit(1))), lit("number"))
