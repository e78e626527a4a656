"""JSON parsing with stricter validation than `from_json` provides."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = "-?[0-9][0-9.eE+-]*+"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def match_json_object(text: Column, patterns: Mapping[str, str]) -> Column:
    """Extract values by regex from an object with exactly these fields in this order. Much cheaper than parsing.

    Each field's pattern must have one capture group, which must not match a comma. Returns an array of
    the captured values, all of which are empty strings if the text does not match.
    """
    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{pattern}' for name, pattern in patterns.items()
    )
    group_refs = ",".join(f"${index}" for index in range(1, len(patterns) + 1))
    return F.split(
        F.regexp_replace(text, rf"\A(?:\{{{fields_pattern}\}}|(?s:.*))\z", group_refs),
        ",",
    )


def parse_json_object(
    text: Column, fields_ddl: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse `text` as a struct of `fields_ddl` and apply `extract`; return null unless it is exactly one JSON object.

    `from_json` ignores trailing content after the first value. Wrapping the text in an envelope turns
    that content into a syntax error or an extra item. The final item is a sentinel holding the text's
    own hash, so the text cannot forge it by closing the envelope early.
    """
    sentinel = _seal(text)
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    item_ddl = ", ".join(filter(None, [fields_ddl, "_seal: string"]))

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["malformed"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["_seal"] == sentinel)
        )
        return F.when(is_valid & F.get(items, 0).isNotNull(), extract(F.get(items, 0)))

    parsed = F.from_json(
        envelope,
        f"items array<struct<{item_ddl}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), extract_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object."""
    return F.coalesce(parse_json_object(text, "", lambda _: F.lit(True)), F.lit(False))


def quote_numbers(text: Column) -> Column:
    """Rewrite each number in well-formed JSON as a sentinel-prefixed string, so that parsing loses no precision."""
    replacement = F.concat(F.lit('$1"'), _seal(text), F.lit(':$2"'))
    return F.regexp_replace(
        text, rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})', replacement
    )


def unquote_numbers(value: Column, text: Column) -> Column:
    """Restore the original numeric literals, including nested ones, in a `value` parsed from `quote_numbers(text)`."""
    return F.regexp_replace(
        value,
        F.concat(F.lit('"?'), _seal(text), F.lit(f':({_NUMBER_PATTERN})"?')),
        "$1",
    )


def blank_strings(text: Column) -> Column:
    """Empty each string value in well-formed JSON, so that it cannot be mistaken for another JSON type."""
    return F.regexp_replace(
        text, rf'\G((?:{_STRING_PATTERN}\s*+:|[^"]++)*+){_STRING_PATTERN}', '$1""'
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type of a value that was read as a string after `blank_strings`."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )


def _seal(text: Column) -> Column:
    """Return the hash of `text`, used as a sentinel that the text itself cannot contain."""
    return F.xxhash64(text).cast("string")
