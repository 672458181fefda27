"""Document schema conventions and column helpers shared by all operators.

A document table has an integer `doc_id`, a `text` column and optionally others. Null text is
treated as empty. Ids may be null or duplicated, so documents are keyed by both id and text.
"""

from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the document id cast to a long."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_key() -> Column:
    """Return the SHA-256 hash of the text, for use as a join key."""
    return F.unhex(F.sha2(text(), 256)).alias("text_key")


def temp_column_names(df: DataFrame, n: int) -> list[str]:
    """Generate `n` temporary column names that don't collide with the columns of `df`."""
    existing = {name.lower() for name in df.columns}
    return list(
        islice((name for i in count() if (name := f"_work{i}") not in existing), n)
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each (`doc_id`, `text_key`) in `selected_keys`."""
    key_col, row_number_col = temp_column_names(docs, 2)
    sort_cols = [f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*sort_cols).cast("string")
    )
    # Each task deduplicates locally before the single shuffle shared by the window and the join.
    return (
        docs.withColumn(key_col, F.struct(doc_id(), text_key()))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(
            selected_keys.select(F.struct("doc_id", "text_key").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )
