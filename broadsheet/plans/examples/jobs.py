"""Jobs that sample, split and validate training examples."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import sampling
from broadsheet.plans.corpus import Corpus, TextCorpus
from broadsheet.plans.examples import stage
from broadsheet.session import resolve_work_folder
from broadsheet.settings import DEFAULT_SEED, EXAMPLE_BUDGET


def _compute_sampling_quotas(corpus: Corpus) -> DataFrame:
    return sampling.quotas(*corpus.together("histories", "indexed_catalogue"))


def _with_page(samples: DataFrame, corpus: Corpus) -> DataFrame:
    return sampling.with_page(samples, corpus.indexed_catalogue)


def sample_positives(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to 25 read articles per user, so that heavy readers don't dominate training."""
    corpus = Corpus(spark, data_dir)
    samples = sampling.draw(
        _compute_sampling_quotas(corpus), seed, labels=(sampling.POSITIVE,)
    )
    return _with_page(samples, corpus).select("user_id", "draw_no", "n_read", "page")


def sample_negatives(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one unread article per positive example for each user."""
    corpus = Corpus(spark, data_dir)
    samples = sampling.draw(
        _compute_sampling_quotas(corpus), seed, labels=(sampling.NEGATIVE,)
    )
    return _with_page(samples, corpus).select("user_id", "draw_no", "n_unread", "page")


def example_budget(
    spark: SparkSession, data_dir: str, budget: int = EXAMPLE_BUDGET
) -> DataFrame:
    """Flag the users that fit the training budget, keeping all or none of a user's examples."""
    users = sampling.with_budget(
        _compute_sampling_quotas(Corpus(spark, data_dir)), budget
    )
    return users.select(
        "user_id", "n_positive", "n_negative", "examples_before", "kept"
    )


def train_validation_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Order the labelled examples by user and hold out the last 20% for validation."""
    corpus = Corpus(spark, data_dir)
    examples = _with_page(
        sampling.split_by_position(_compute_sampling_quotas(corpus), seed), corpus
    )
    return examples.select("user_id", "label", "draw_no", "position", "split", "page")


def example_stats(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report the examples' class balance, index ranges and duplicate pairs before training."""
    corpus = Corpus(spark, data_dir)
    users, catalogue = corpus.together("user_index", "indexed_catalogue")
    examples = sampling.draw(
        _compute_sampling_quotas(corpus).join(users, "user_id"), seed
    )
    return sampling.example_report(examples, users, catalogue)


def build_training_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save balanced, labelled examples with their indexes and content vectors."""
    path = f"{resolve_work_folder(spark, output_dir)}/examples"
    bundle = stage.build(TextCorpus(spark, data_dir), path, stage.DrawOptions(seed))
    return stage.examples_of(bundle.tables)
