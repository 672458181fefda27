"""Jobs that parse and clean the raw histories and articles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.lists import collection_literal
from broadsheet.operators import articles, histories
from broadsheet.plans.preparation import dataset
from broadsheet.session import run_concurrently, resolve_work_folder
from broadsheet.sources import exports
from broadsheet.sources.tables import read_table
from broadsheet.sources.versioned import publish

_METADATA_SCHEMA = """
    n_records bigint, n_null_history bigint, n_with_history bigint, n_with_times bigint,
    mean_times double, min_times int, max_times int, n_articles bigint,
    first_published timestamp, last_published timestamp,
    min_year int, max_year int, max_timestamps int"""


def export_tables(spark: SparkSession, names: list[str], data_dir: str) -> list[str]:
    """Export raw tables in the source CSV layout and return their glob patterns."""

    def export_table(name: str) -> str:
        return exports.write_export(
            read_table(spark, data_dir, name), resolve_work_folder(spark)
        )

    return run_concurrently(spark, *(partial(export_table, name) for name in names))


def prepare_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the history CSV files, parse and clean the list columns, and publish the result."""
    (pattern,) = export_tables(spark, ["reading_histories"], data_dir)
    raw_df = dataset.require_history(exports.read_histories(spark, pattern))
    return publish(
        histories.prepare(raw_df), f"{resolve_work_folder(spark, output_dir)}/histories"
    )


def prepare_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the article CSV files, sanitise dates, build the text column and publish the result."""
    (pattern,) = export_tables(spark, ["articles"], data_dir)
    raw_df = exports.read_articles(spark, pattern)
    return publish(
        articles.prepare(raw_df), f"{resolve_work_folder(spark, output_dir)}/articles"
    )


def prepare_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full preparation stage, then reload its metadata and return it as a single row."""
    path = f"{resolve_work_folder(spark, output_dir)}/dataset"
    dataset.build(
        spark, *export_tables(spark, ["reading_histories", "articles"], data_dir), path
    )
    metadata = dataset.load(spark, path).metadata
    metadata_literal = collection_literal(
        metadata["counts"] | metadata["parameters"], _METADATA_SCHEMA
    )
    return spark.sql(f"SELECT inline(array({metadata_literal}))")


def parse_history_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each history as JSON and as a delimited list; flag those lost to format detection."""
    return histories.compare_list_formats(
        read_table(spark, data_dir, "reading_histories")
    )


def explode_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per visit, keeping the parallel arrays aligned by position."""
    parsed_df = histories.parse_list_columns(
        read_table(spark, data_dir, "reading_histories")
    )
    return publish(
        histories.visits(parsed_df), f"{resolve_work_folder(spark, output_dir)}/visits"
    )


def recover_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover visits in unbracketed lists and millisecond timestamps that strict parsing drops."""
    return histories.parse_visits_lenient(
        read_table(spark, data_dir, "reading_histories")
    )
