"""Parse the history export, whose records store a user's visits as string-encoded parallel lists."""

from pyspark.sql import DataFrame

from broadsheet.functions.lists import (
    clean_page_ids,
    evaluate_once,
    parse_delimited_list,
    parse_json_array,
    split_list_lenient,
    parse_timestamp_array,
)
from broadsheet.functions.text import null_if_empty, trim_whitespace
from broadsheet.functions.times import (
    valid_timestamp_or_null,
    is_valid_timestamp,
    parse_timestamp_lenient,
)
from broadsheet.settings import MAX_TIMESTAMPS

JSON_PAGES = parse_json_array("history", "string")
DELIMITED_PAGES = parse_delimited_list("history")

_USER_ID_EXPR = f"{null_if_empty('user_id')} AS user_id"
_TIMESTAMPS_EXPR = parse_timestamp_array("timestamp_history")

# Per-visit metrics and the SQL expressions that parse them from the export.
MEASURES = {
    "clicks": parse_json_array("number_of_clicks_history", "int"),
    "time_on_page": parse_json_array("time_on_page_history", "double"),
    "scroll_percentage": parse_json_array("scroll_percentage_history", "double"),
    "page_visits": parse_json_array("page_visits_count_history", "int"),
}


def is_json_export(records: DataFrame) -> bool:
    """Return whether any history is a non-empty JSON array. The scan stops at the first match."""
    return not records.filter(f"array_size({JSON_PAGES}) > 0").isEmpty()


def parse_list_columns(records: DataFrame, pages_expr: str | None = None) -> DataFrame:
    """Parse the six list columns into arrays, preserving positional alignment.

    An export has one list format: JSON if any record uses it, otherwise comma-separated. Pass
    `pages_expr` to skip detection when the format is known.
    """
    pages_expr = pages_expr or (
        JSON_PAGES if is_json_export(records) else DELIMITED_PAGES
    )
    return records.selectExpr(
        "* EXCEPT (user_id, user_type)",
        _USER_ID_EXPR,
        f"{null_if_empty('user_type')} AS user_type",
        f"{pages_expr} AS pages",
        f"{_TIMESTAMPS_EXPR} AS times",
        *(f"{expr} AS {name}" for name, expr in MEASURES.items()),
    )


def prepare(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the processed history table: parse lists, truncate timestamps and drop invalid ones."""
    valid_times = f"filter(slice(times, 1, {MAX_TIMESTAMPS}), time -> {is_valid_timestamp('time')})"
    return parse_list_columns(records).selectExpr(
        "record_id",
        "user_id",
        "user_type",
        "pages",
        f"coalesce({valid_times}, array()) AS times",
        *MEASURES,
        *extra_cols,
    )


def _explode_parallel_lists(
    records: DataFrame, extra_cols: list[str], array_exprs: dict[str, str]
) -> DataFrame:
    """Explode parallel arrays to one row per `position`, padding short or null arrays with nulls."""
    coalesced_exprs = (
        f"coalesce({expr}, array()) AS {name}" for name, expr in array_exprs.items()
    )
    return (
        records.selectExpr(*extra_cols, *coalesced_exprs)
        .selectExpr(
            *extra_cols,
            f"posexplode(arrays_zip({', '.join(array_exprs)})) AS (place, visit)",
        )
        .selectExpr(*extra_cols, "place + 1 AS position", "visit.*")
    )


def visits(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the output of `parse_list_columns` to one row per visit.

    Invalid timestamps become null so that later visits stay aligned.
    """
    array_exprs = {"page": "pages", "time": "times"} | {name: name for name in MEASURES}
    visits_df = _explode_parallel_lists(
        parsed_df, ["record_id", "user_id", *extra_cols], array_exprs
    ).selectExpr(
        "record_id",
        "position",
        "user_id",
        f"{trim_whitespace('page')} AS page",
        f"{valid_timestamp_or_null('time')} AS visited_at",
        *MEASURES,
        *extra_cols,
    )
    return visits_df.filter("page != ''")


def parse_visits_lenient(records: DataFrame) -> DataFrame:
    """Parse visits element-wise in any list format, falling back to `timestamp_history_new`."""
    array_exprs = {
        "page": split_list_lenient("history"),
        "main": split_list_lenient("timestamp_history"),
        "spare": split_list_lenient("timestamp_history_new"),
    }
    exploded_df = _explode_parallel_lists(
        records, ["record_id", "user_id"], array_exprs
    ).selectExpr(
        "record_id",
        "position",
        _USER_ID_EXPR,
        *(f"{trim_whitespace(name)} AS {name}" for name in array_exprs),
    )
    visits_df = (
        exploded_df.filter("page NOT IN ('', 'null')")
        .selectExpr("*", f"{parse_timestamp_lenient('main')} AS main_time")
        .selectExpr(
            "*",
            f"coalesce(main_time, {parse_timestamp_lenient('spare')}) AS visited_at",
        )
    )
    return visits_df.selectExpr(
        "record_id",
        "position",
        "user_id",
        "page",
        "visited_at",
        """CASE WHEN main_time IS NOT NULL THEN 'main'
                WHEN visited_at IS NOT NULL THEN 'fallback'
                ELSE 'none' END AS time_source""",
    )


def compare_list_formats(records: DataFrame) -> DataFrame:
    """Parse each history in both list formats and flag those the export-wide format would drop."""
    parsed_df = records.selectExpr(
        "record_id", f"{JSON_PAGES} AS json_pages", f"{DELIMITED_PAGES} AS split_pages"
    )
    classified_df = parsed_df.selectExpr(
        "*",
        """CASE WHEN json_pages IS NOT NULL THEN 'json'
                WHEN split_pages IS NOT NULL THEN 'delimited'
                ELSE 'missing' END AS format""",
    )
    return classified_df.selectExpr(
        "*", f"format = 'delimited' AND {is_json_export(records)} AS lost"
    )


def with_validation_outcome(records: DataFrame) -> DataFrame:
    """Validate each record independently.

    Adds the parsed `read_pages` and an `outcome` of 'accepted' or the rejection reason.
    """
    parsed_df = records.selectExpr(
        "*", f"{evaluate_once(clean_page_ids(JSON_PAGES))} AS read_pages"
    )
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN {null_if_empty("user_id")} IS NULL THEN 'no_user'
                 WHEN {null_if_empty("history")} IS NULL THEN 'no_history'
                 WHEN read_pages IS NULL THEN 'malformed'
                 WHEN array_size(read_pages) = 0 THEN 'no_pages'
                 ELSE 'accepted' END AS outcome""",
    )


def explode_pages(histories: DataFrame) -> DataFrame:
    """Explode processed histories to one row per non-blank `page`, keeping duplicates."""
    return histories.selectExpr(f"explode({clean_page_ids('pages')}) AS page")
