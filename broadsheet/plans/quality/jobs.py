"""Jobs that validate and profile the source data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import articles, histories, quality
from broadsheet.plans.corpus import Corpus
from broadsheet.session import materialise
from broadsheet.sources.tables import read_table

log = logging.getLogger(__name__)


def validate_and_warn(corpus: Corpus) -> DataFrame:
    """Return the eight-row validation report, logging a warning for each failed check."""
    report_df = materialise(
        quality.validation_report(corpus.histories, corpus.articles)
    )
    for check in report_df.collect():
        if not check.passed:
            log.warning(
                "Data check %s failed with %d faults", check.check_name, check.n_bad
            )
    return report_df


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for critical nulls, array length mismatches and missing articles; only warn on failure."""
    return validate_and_warn(Corpus(spark, data_dir))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise records, users, history lengths, articles and the publication date range."""
    corpus = Corpus(spark, data_dir)
    return quality.profile(corpus.histories, corpus.articles)


def history_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose declared size is unparseable or differs from the history length."""
    raw_df = read_table(spark, data_dir, "reading_histories")
    return quality.find_invalid_sizes(histories.parse_list_columns(raw_df))


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record's visit timestamp count and first and last timestamps after cleaning."""
    return quality.profile_timestamps(Corpus(spark, data_dir).histories)


def array_length_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose parallel arrays differ in length after processing."""
    return quality.find_length_mismatches(Corpus(spark, data_dir).histories)


def missing_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history pages that have no matching article record, with their read statistics."""
    corpus = Corpus(spark, data_dir)
    return quality.find_unmatched_pages(corpus.histories, corpus.articles)


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ID coverage in both directions between histories and catalogue; flag low coverage."""
    corpus = Corpus(spark, data_dir)
    return quality.id_overlap(corpus.histories, articles.catalogue(corpus.articles))


def training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the processed data is ready for training, with the supporting counts."""
    corpus = Corpus(spark, data_dir)
    return quality.check_training_readiness(corpus.histories, corpus.articles)


def mapping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, articles and histories left after indexing; raise if no history remains."""
    corpus = Corpus(spark, data_dir)
    report_df = materialise(
        quality.mapping_report(*corpus.together("histories", "catalogue"))
    )
    if not report_df.first().n_valid:
        raise ValueError("No user has a usable history.")
    return report_df
