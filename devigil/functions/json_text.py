"""JSON parsing with strict syntax validation, lenient type handling and consistent behavior at any input size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from devigil.functions.lambdas import let

_CORRUPT_RECORD_COLUMN = "_flaw"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Generated randomly per process so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex

# Parsing as StringType strips quotes, so a string can look like an array or object. This prefix disambiguates it.
_STRING_MARKER = "'"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_VALUE_PREFIX_PATTERN = rf'\G(?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+"'


def is_json(text: Column) -> Column:
    """Check whether the entire string is a single valid, non-null JSON value."""
    return _parse_single_value(text, StringType(), lit(_END_SENTINEL)).isNotNull()


def array_elements(text: Column) -> Column:
    """Return each array element as JSON text, or null unless the entire input is a single valid JSON array.

    Whitespace between tokens is removed, and numbers with a fraction or exponent are serialized as doubles.
    """

    def to_json_text(marked: Column) -> Column:
        quoted = regexp_extract(
            to_json(array(substr(marked, lit(2)))), r"(?s)\[(.*)\]", 1
        )
        return when(marked.startswith(_STRING_MARKER), quoted).otherwise(
            coalesce(_unmark_strings(marked), lit("null"))
        )

    def restore_quotes(elements: Column) -> Column:
        all_start_with_brace = forall(elements, lambda element: element.startswith("{"))
        are_objects = (
            all_start_with_brace & ~text.contains('"{') & ~text.contains('"\\u007')
        )
        reparsed = transform(_parse_array(_mark_strings(text)), to_json_text)
        return when(elements.isNull() | are_objects, elements).otherwise(reparsed)

    return let(
        _parse_single_value(text, ArrayType(StringType()), array(lit(_END_SENTINEL))),
        restore_quotes,
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse valid JSON into a struct, setting values of the wrong type to null. Return null for non-objects.

    `from_json` drops an entire array if one element has the wrong type, so those rare rows are reparsed recursively.
    """

    def reparse_if_corrupt(parsed: Column) -> Column:
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(_cast_or_null(_mark_strings(text), schema))

    return let(
        from_json(
            text,
            StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
            _JSON_OPTIONS,
        ),
        reparse_if_corrupt,
    )


def get_json_string(text: Column, path: Sequence[str]) -> Column:
    """Return the string at `path` in valid JSON, or null if the value is missing or not a string."""
    return _extract_marked_string(_get_value_at_path(text, path))


def get_json_string_array(text: Column, path: Sequence[str]) -> Column:
    """Return the array at `path` with non-string elements set to null, or null if there is no array."""
    return transform(
        _parse_array(_get_value_at_path(text, path)), _extract_marked_string
    )


def _parse_single_value(text: Column, data_type: DataType, sentinel: Column) -> Column:
    """Parse the input as `[text, sentinel]` to detect trailing content, which `from_json` would otherwise ignore."""
    wrapped = concat(lit("["), text, lit(","), substr(to_json(array(sentinel)), lit(2)))
    parsed = from_json(wrapped, ArrayType(data_type), _JSON_OPTIONS)
    return let(parsed, lambda items: when(get(items, 1) == sentinel, get(items, 0)))


def _mark_strings(text: Column) -> Column:
    return regexp_replace(
        text,
        f"({_STRING_VALUE_PREFIX_PATTERN})({_STRING_TAIL_PATTERN})",
        f"$1{_STRING_MARKER}$2",
    )


def _unmark_strings(marked: Column) -> Column:
    return regexp_replace(
        marked,
        f"({_STRING_VALUE_PREFIX_PATTERN}){_STRING_MARKER}({_STRING_TAIL_PATTERN})",
        "$1$2",
    )


def _extract_marked_string(marked: Column) -> Column:
    return let(
        marked,
        lambda value: when(value.startswith(_STRING_MARKER), substr(value, lit(2))),
    )


def _parse_array(marked: Column) -> Column:
    return from_json(marked, ArrayType(StringType()), _JSON_OPTIONS)


def _fields(marked: Column, field_names: Sequence[str]) -> Column:
    return from_json(
        marked,
        StructType([StructField(name, StringType()) for name in field_names]),
        _JSON_OPTIONS,
    )


def _get_value_at_path(text: Column, path: Sequence[str]) -> Column:
    return reduce(
        lambda value, name: _fields(value, [name])[name], path, _mark_strings(text)
    )


def _cast_or_null(marked: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            _parse_array(marked),
            lambda item: _cast_or_null(item, data_type.elementType),
        )
    if isinstance(data_type, StructType):

        def cast_fields(raw_fields: Column) -> Column:
            return struct(
                *[
                    _cast_or_null(raw_fields[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                ]
            )

        return when(
            marked.rlike(r"\A\s*\{"), let(_fields(marked, data_type.names), cast_fields)
        )
    return (
        when(marked.startswith(_STRING_MARKER), substr(marked, lit(2)))
        .otherwise(_unmark_strings(marked))
        .try_cast(data_type)
    )
