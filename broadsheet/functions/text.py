"""SQL expressions for ids and article text."""

from broadsheet.settings import EXISTING_USER, NEW_USER, NEW_USER_PREFIX

_ASCII_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"


def quoted(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; plain `trim` leaves tabs and line breaks."""
    return f"btrim({text}, {_ASCII_WHITE_SPACE})"


def null_if_empty(text: str) -> str:
    """Convert empty strings to null, since exports don't distinguish empty from missing fields."""
    return f"nullif({text}, '')"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or only whitespace. Never evaluates to null."""
    return f"coalesce({trim_whitespace(text)} = '', true)"


def extract_terms(text: str) -> str:
    """Extract lowercase tokens of two or more letters, digits or underscores from `text`."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}_]{{2,}}', 0)"


def is_new_user(user_id: str = "user_id") -> str:
    """Check whether the id has the prefix that the front end assigns to first-time visitors."""
    return f"startswith({user_id}, {quoted(NEW_USER_PREFIX)})"


def user_kind(user_id: str = "user_id") -> str:
    """Return the API label for a new or existing user, or null if `user_id` is null."""
    return (
        f"CASE WHEN {is_new_user(user_id)} THEN {quoted(NEW_USER)} "
        f"WHEN {user_id} IS NOT NULL THEN {quoted(EXISTING_USER)} END"
    )
