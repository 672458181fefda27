"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import configure

# A record's position in the delivery (higher is later) and the number of its source file.
RECORD_NUMBERS = "record_id bigint, file_no int"

HISTORY_FIELDS = (
    "user_id string, user_type string, history_size string, history string, "
    "timestamp_history string, number_of_clicks_history string, time_on_page_history string, "
    "scroll_percentage_history string, page_visits_count_history string, "
    "timestamp_history_new string"
)
ARTICLE_FIELDS = (
    "page string, url string, issued timestamp, modified timestamp, "
    "title string, body string, caption string"
)

SCHEMAS = {
    "reading_histories": f"{RECORD_NUMBERS}, {HISTORY_FIELDS}",
    "articles": f"{RECORD_NUMBERS}, {ARTICLE_FIELDS}",
    "page_views": (
        "view_id bigint, user_id string, user_type string, page string, viewed_at timestamp, "
        "received_at timestamp, click_count int, time_on_page double, "
        "scroll_percentage double, page_visits int"
    ),
    "api_requests": "request_id bigint, received_at timestamp, payload string, latency_ms double",
    "rerank_requests": (
        "rerank_id bigint, requested_at timestamp, user_id string, "
        "candidates array<string>, top_k int"
    ),
    "saved_user_vectors": "user_id string, embedding array<float>",
    "saved_article_vectors": "page string, embedding array<float>",
    "saved_layers": (
        "layer_name string, n_in int, n_out int, weights array<float>, bias array<float>"
    ),
    "stop_words": "word string",
    "run_metrics": "run_id string, logged_at timestamp, metric_name string, metric_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, interpreting timezone-naive timestamps as UTC."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
