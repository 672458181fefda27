"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which is expected to have at least its declared columns."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
