"""Strict parsing of JSON payloads with Spark's built-in parser.

`from_json` stops after the first value and ignores trailing content, so it would accept
`{"id": 1} garbage` as a record. To detect this without a second parse, a sentinel key is inserted
before the payload's last brace: the parser only reaches it if that brace closes the object. The key
is random and is never stored, so a producer cannot forge it.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substring,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from roadlake.functions.columns import ColumnLike, any_of, to_column, map_lookup

_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "__parse_error__"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_VALUE_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'
# Maps the prefix of a variant's Spark type to its JSON type. Unlisted types are numbers.
_JSON_TYPES = {
    "VOI": "null",
    "STR": "string",
    "BIG": "integer",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: ColumnLike = "msg_value") -> Column:
    """Decode a payload as UTF-8, returning null if the bytes are invalid."""
    return try_validate_utf8(to_column(value).cast("string"))


def is_blank(value: ColumnLike = "msg_value") -> Column:
    """Check whether a payload is null, empty or only JSON whitespace."""
    return coalesce(
        to_column(value).cast("string").rlike(rf"\A{_WHITESPACE_PATTERN}\z"), lit(True)
    )


def parse_keys(text: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse the top-level keys in `field_types` into a struct. Missing or mistyped fields are null.

    The fields are only reliable where `is_object` is true.
    """
    fields = {
        **field_types,
        _SENTINEL_KEY: BooleanType(),
        _CORRUPT_RECORD_COLUMN: StringType(),
    }
    schema = StructType(
        [StructField(key, data_type) for key, data_type in fields.items()]
    )
    return from_json(
        _append_sentinel_key(text),
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _append_sentinel_key(text: Column) -> Column:
    """Insert the sentinel key before the closing brace, avoiding a regex in the common case."""
    suffix = f',"{_SENTINEL_KEY}":true}}'
    body = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    fast_path = when(text.endswith("}"), concat(body, lit(suffix)))
    return fast_path.otherwise(
        regexp_replace(text, rf"\}}{_WHITESPACE_PATTERN}\z", suffix)
    )


def is_object(text: Column, parsed: Column | None = None) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    If the result of `parse_keys` is provided, only the few payloads with parse errors are reparsed.
    """
    is_well_formed = parse_keys(text, {})[_SENTINEL_KEY] | text.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )
    if parsed is not None:
        is_well_formed = (
            parsed[_SENTINEL_KEY] & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        ) | is_well_formed
    return coalesce(is_well_formed, lit(False))


def has_mistyped_key(parsed: Column) -> Column:
    """Check whether `parse_keys` found a type mismatch in a well-formed object."""
    return (
        parsed[_SENTINEL_KEY].isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    )


def has_non_string(text: Column, parsed: Column, keys: Sequence[str]) -> Column:
    """Check whether `parse_keys` coerced any of `keys` to a string from another JSON type.

    A payload is only reparsed if one of those strings looks like a serialized JSON value.
    """
    is_ambiguous = any_of(parsed[key].rlike(_JSON_VALUE_PATTERN) for key in keys)
    variants = from_json(
        text,
        StructType([StructField(key, VariantType()) for key in keys]),
        _STRICT_JSON_OPTIONS,
    )

    def has_non_string_variant(record: Column) -> Column:
        """Check for non-strings, including nested objects with duplicate keys, which parse to null variants."""
        return any_of(
            parsed[key].isNotNull() & ~is_json_string(record[key]).eqNullSafe(True)
            for key in keys
        )

    return when(
        is_ambiguous, exists(array(variants), has_non_string_variant)
    ).otherwise(False)


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_json_integer(value: Column) -> Column:
    """Check whether a variant is a 64-bit integer written without a fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def parse_entries(text: Column, value_type: str) -> Column:
    """Parse a JSON object into a map of its top-level keys and values."""
    return from_json(text, f"map<string,{value_type}>", _STRICT_JSON_OPTIONS)


def json_type(value: Column, value_text: Column) -> Column:
    """Return the JSON type of a variant, using 'integer' for numbers without a fraction or exponent.

    `value_text` is the same value as a string. It is only used for numbers that exceed 64 bits.
    """
    mapped_type = map_lookup(_JSON_TYPES, substring(schema_of_variant(value), 1, 3))
    is_oversized_integer = (
        F.abs(value.try_cast("double")) >= 2.0**63
    ) & value_text.rlike(r"\A-?\d+\z")
    return coalesce(
        mapped_type,
        when(value.isNull(), "null")
        .when(is_oversized_integer, "integer")
        .otherwise("number"),
    )
