"""Build the catalogue of recommendable articles from article records."""

from pyspark.sql import DataFrame

from broadsheet.functions.text import is_blank, null_if_empty, trim_whitespace
from broadsheet.functions.times import valid_timestamp_or_null, is_valid_timestamp
from broadsheet.operators.ordering import with_row_number
from broadsheet.operators.summaries import aggregate

# The reason a record is excluded from the catalogue, or null if it is valid.
REJECTION_REASON = f"""
    CASE WHEN {is_blank("page")} THEN 'no_page'
         WHEN issued IS NULL THEN 'no_date'
         WHEN NOT {is_valid_timestamp("issued")} THEN 'implausible_date' END"""


def prepare(records: DataFrame) -> DataFrame:
    """Build the processed article table, adding a validated `published_at` and `content_text`."""
    return records.selectExpr(
        "record_id",
        *(f"{null_if_empty(column)} AS {column}" for column in ("page", "url")),
        "issued",
        "modified",
        *(
            f"{null_if_empty(column)} AS {column}"
            for column in ("title", "body", "caption")
        ),
        f"{valid_timestamp_or_null('issued')} AS published_at",
        "concat(coalesce(title, ''), ' ', coalesce(caption, '')) AS content_text",
    )


def catalogue(articles: DataFrame) -> DataFrame:
    """Deduplicate by trimmed page, keeping the latest validly dated record. Supports streaming."""
    return aggregate(
        articles.filter(
            f"{is_valid_timestamp('issued')} AND {trim_whitespace('page')} != ''"
        ),
        [f"{trim_whitespace('page')} AS page"],
        "max(record_id) AS record_id",
        "max_by(issued, record_id) AS published_at",
        "max_by(content_text, record_id) AS content_text",
    )


def with_index(catalogue: DataFrame) -> DataFrame:
    """Add the dense `article_idx`.

    The index is ordered by record_id, so rankings can break ties by record_id and skip this sort.
    """
    return with_row_number(catalogue, ["record_id"], "article_idx")
