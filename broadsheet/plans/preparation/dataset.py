"""Preparation stage: convert raw CSV files into two processed tables and their metadata."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import articles, histories, quality
from broadsheet.session import run_concurrently
from broadsheet.settings import MAX_TIMESTAMPS, MAX_YEAR, MIN_YEAR
from broadsheet.sources import exports
from broadsheet.sources.bundles import Bundle, BundleStore, InvalidBundleError

log = logging.getLogger(__name__)

PARAMETERS = {
    "min_year": MIN_YEAR,
    "max_year": MAX_YEAR,
    "max_timestamps": MAX_TIMESTAMPS,
}


class StageResult(NamedTuple):
    """The output bundle of a restartable stage, and whether it was 'reused' or 'rebuilt'."""

    action: str
    bundle: Bundle


def require_history(df: DataFrame) -> DataFrame:
    """Return the raw history records unchanged, or raise if every history is null or empty."""
    if df.filter("history != ''").isEmpty():
        raise ValueError("Every history in the delivered files is null.")
    return df


def build(
    spark: SparkSession, history_pattern: str, article_pattern: str, path: str
) -> Bundle:
    """Process history and article files and publish to `path`, collecting metrics on write."""
    raw_histories_df, raw_articles_df = run_concurrently(
        spark,
        lambda: require_history(exports.read_histories(spark, history_pattern)),
        lambda: exports.read_articles(spark, article_pattern),
    )
    observations = (Observation(), Observation())

    def build_counts_json(*agg_exprs: str) -> Column:
        return F.expr(f"to_json(struct({', '.join(agg_exprs)})) AS counts")

    flagged_df = raw_histories_df.selectExpr(
        "*", "(history != '') IS NOT TRUE AS no_text"
    )
    history_counts = build_counts_json(
        "count_if(no_text) AS n_null_history", *quality.HISTORY_STATISTICS
    )
    article_counts = build_counts_json(*quality.ARTICLE_STATISTICS)
    observed_histories_df = histories.prepare(flagged_df, "no_text").observe(
        observations[0], history_counts
    )
    tables = {
        "histories": observed_histories_df.drop("no_text"),
        "articles": articles.prepare(raw_articles_df).observe(
            observations[1], article_counts
        ),
    }

    def build_metadata(_) -> dict:
        counts = json.loads(observations[0].get["counts"]) | json.loads(
            observations[1].get["counts"]
        )
        if not counts["n_articles"]:
            raise ValueError(f"The files matching {article_pattern} hold no article.")
        return {"counts": counts, "parameters": PARAMETERS}

    return BundleStore(spark, path).save(tables, build_metadata)


def load(spark: SparkSession, path: str) -> Bundle:
    """Load the current processed 'histories' and 'articles' tables with their metadata."""
    return BundleStore(spark, path).load()


def reuse_or_rebuild(
    spark: SparkSession, history_pattern: str, article_pattern: str, path: str
) -> StageResult:
    """Reuse the stored tables if the last build is complete and valid; otherwise rebuild them."""
    try:
        bundle = BundleStore(spark, path).load_last_attempt()
        bundle.check_rows(histories="n_records", articles="n_articles")
        return StageResult("reused", bundle)
    except InvalidBundleError as error:
        log.info("Preparing the dataset from the raw files: %s", error)
    return StageResult("rebuilt", build(spark, history_pattern, article_pattern, path))
