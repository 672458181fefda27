"""SQL expressions for parsing and inspecting lists that exports store as strings."""

import json

from broadsheet.functions.text import null_if_empty, quoted, trim_whitespace
from broadsheet.functions.times import ISO_DATE_TIME

_JSON_OPTIONS = "map('allowNonNumericNumbers', 'false', 'timeZone', 'UTC')"

# List element patterns. Possessive quantifiers prevent stack overflows on long lists.
_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NUMBER_PATTERN = r"[-+.\deE]++"
_TIMESTAMP_PATTERN = rf"""-?\d++|"{ISO_DATE_TIME}"|'{ISO_DATE_TIME}'"""
# Timestamps that Spark parses directly: ISO strings with seconds and epochs that don't overflow.
_SIMPLE_TIMESTAMP_PATTERN = (
    rf"(?=-?\d{{1,12}}+(?!\d)|[\"'].{{16}}:)(?:{_TIMESTAMP_PATTERN})"
)


def _is_json_array_of(text: str, pattern: str) -> str:
    """Check that `text` is exactly one array whose elements are null or match `pattern`.

    from_json alone stops at the first closing bracket and coerces any value to a string.
    """
    item = rf"(?:{pattern}|null)\s*+"
    return f"{text} RLIKE " + quoted(
        rf"^\s*+\[\s*+(?:{item}(?:,\s*+{item})*+)?\]\s*+\z"
    )


def _from_json_array(text: str, element_type: str) -> str:
    return f"from_json({text}, 'array<{element_type}>', {_JSON_OPTIONS})"


def parse_json_array(text: str, element_type: str) -> str:
    """Parse a JSON array of strings or numbers, returning null if malformed or wrongly typed.

    Single quotes and null elements are allowed.
    """
    pattern = _STRING_PATTERN if element_type == "string" else _NUMBER_PATTERN
    return f"CASE WHEN {_is_json_array_of(text, pattern)} THEN {_from_json_array(text, element_type)} END"


def parse_timestamp_array(text: str) -> str:
    """Parse a JSON array of epoch seconds and ISO timestamps, returning null for other input.

    Epoch values that overflow a timestamp become null elements.
    """
    in_range = rf"regexp_replace({text}, r'([\[,\s])-?[1-9]\d{{12,}}', '$1null')"
    with_seconds = rf"regexp_replace({in_range}, r'([ T]\d\d:\d\d)(?!:)', '$1:00')"
    normalised = f"""
        CASE WHEN {_is_json_array_of(text, _SIMPLE_TIMESTAMP_PATTERN)} THEN {text}
             WHEN {_is_json_array_of(text, _TIMESTAMP_PATTERN)} THEN {with_seconds} END"""
    return _from_json_array(normalised, "timestamp")


def parse_delimited_list(text: str) -> str:
    """Remove brackets and whitespace, then split on commas, keeping quotes and empty elements."""
    return rf"split(regexp_replace({null_if_empty(text)}, r'[\[\]\s]', ''), ',')"


def split_list_lenient(text: str) -> str:
    """Remove brackets and quotes, then split on commas, tolerating malformed elements."""
    return rf"""split(regexp_replace({text}, '[\\[\\]"\']', ''), ',')"""


def length_or_missing(items: str) -> str:
    """Return the length of an array, or -1 if it is null."""
    return f"coalesce(array_size({items}), -1)"


def clean_page_ids(page_ids: str) -> str:
    """Trim page ids and drop null or blank ones, preserving order."""
    return f"filter(transform({page_ids}, raw -> {trim_whitespace('raw')}), clean -> clean != '')"


def distinct_page_ids(page_ids: str) -> str:
    """Return the distinct trimmed, non-blank page ids in an array."""
    return f"array_distinct({clean_page_ids(page_ids)})"


def collection_literal(value: list | dict, data_type: str) -> str:
    """Convert a small list or dict to an array or map expression that Catalyst constant-folds."""
    return f"from_json({quoted(json.dumps(value))}, '{data_type}')"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so downstream filters and lambdas reuse its value.

    Catalyst inlines a plain alias into each of them, but never inlines generator output.
    """
    return f"explode(array({expression}))"
