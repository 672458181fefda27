"""Quality classifier based on a sparse ensemble of interpretable rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.learning import sample_labelled_documents
from broadsheet.llm.rule_ensemble import RuleEnsemble, RuleOptions, fit_rule_ensemble
from broadsheet.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    options: RuleOptions = RuleOptions(),
) -> RuleEnsemble:
    """Fit a rule ensemble to `labels` (`doc_id` and `label`, where 1 means high quality).

    At most `max_examples` documents are used, and only their statistics are collected to the driver.
    See `sample_labelled_documents` for how null and duplicate labels are handled. With no labels,
    every document scores 0.5. Print the returned model to inspect its rules.
    """
    examples = sample_labelled_documents(docs, labels, max_examples, options.seed)
    with_stats = examples.withColumn(
        "statistics", compute_text_statistics(F.col("text"))
    )
    sample = (
        with_stats.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rule_ensemble(features, sample["label"].to_numpy(), options)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add or replace the column `name` with the probability that each full text is high quality.

    Requires no shuffle. Null texts are scored as empty texts, whose statistics are all 0. The score
    depends only on the text, and all rows, ids and other columns are preserved.
    """
    (stats_col,) = documents.temp_column_names(docs.withColumn(name, F.lit(0)), 1)
    with_stats = docs.withColumn(stats_col, compute_text_statistics(documents.text()))
    return with_stats.withColumn(name, model.probability(F.col(stats_col))).drop(
        stats_col
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with their columns unchanged."""
    (score_col,) = documents.temp_column_names(docs, 1)
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
