"""Commands that process exported files and live feeds, and list the resulting artifacts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from broadsheet.model import tracking
from broadsheet.model.averaging import JointTrainer, NetworkTrainer, TrainingOptions
from broadsheet.operators import quality
from broadsheet.operators.summaries import create_report
from broadsheet.plans.examples.stage import DrawOptions
from broadsheet.plans.preparation import dataset
from broadsheet.plans.quality.jobs import profile_dataset
from broadsheet.plans.serving.service import Service
from broadsheet.plans.training import workflow
from broadsheet.settings import (
    DEFAULT_CLOCK,
    DEFAULT_SEED,
    RERANKED_LIST_SIZE,
    SERVED_LIST_SIZE,
    VOCABULARY_SIZE,
)
from broadsheet.sources import exports, files
from broadsheet.sources.bundles import BundleStore
from broadsheet.sources.tables import SCHEMAS
from broadsheet.streaming import feeds
from broadsheet.streaming.jobs import STREAMS


def _load_stop_words(spark: SparkSession, language: str) -> DataFrame:
    words = StopWordsRemover.loadDefaultStopWords(language)
    return create_report(spark, [(word,) for word in words], SCHEMAS["stop_words"])


def import_exports(
    spark: SparkSession,
    histories: str,
    articles: str,
    data_dir: str,
    language: str = "portuguese",
) -> DataFrame:
    """Create the input tables from CSV files matching the `histories` and `articles` globs."""
    tables = {
        "reading_histories": exports.read_histories(spark, histories),
        "articles": exports.read_articles(spark, articles),
        "stop_words": _load_stop_words(spark, language),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return profile_dataset(spark, data_dir)


def prepare(
    spark: SparkSession, histories: str, articles: str, output_dir: str
) -> DataFrame:
    """Rebuild the dataset from CSV files matching the two globs and return its profile."""
    tables = dataset.build(spark, histories, articles, f"{output_dir}/dataset").tables
    return quality.profile(tables["histories"], tables["articles"])


def train(
    spark: SparkSession,
    histories: str,
    articles: str,
    output_dir: str,
    language: str = "portuguese",
    budget: int | None = None,
    joint: bool = False,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and publish a model. Run `prepare` first if the files changed since the last run.

    `budget` limits the number of examples, and `joint` trains the embeddings with the network.
    """
    workflow.train(
        histories,
        articles,
        _load_stop_words(spark, language),
        output_dir,
        TrainingOptions(seed=seed),
        DrawOptions(seed, budget=budget),
        JointTrainer if joint else NetworkTrainer,
        vocabulary_size,
    )
    return models(spark, output_dir)


def recommend(
    spark: SparkSession,
    folder: str,
    user_id: str,
    k: int | None = None,
    clock: datetime | None = None,
    candidates: Sequence[str] = (),
) -> DataFrame:
    """Return a user's recommendations as of `clock`, which defaults to now.

    If `candidates` is given, only those pages are ranked. `folder` is the output directory of
    `train`, or a directory of input tables that includes a saved model.
    """
    caller = create_report(spark, [(user_id,)], "user_id string")
    clock = clock or datetime.now(UTC)
    if files.exists(spark, f"{folder}/saved_layers.parquet"):
        service = Service(spark, folder, clock, callers=caller)
    else:
        service = workflow.published_service(caller, folder, clock)
    k = k or (RERANKED_LIST_SIZE if candidates else SERVED_LIST_SIZE)
    ranked = (
        service.reranked(user_id, candidates, k)
        if candidates
        else service.recommendations(k)
    )
    return ranked.orderBy("rank").limit(k)


def models(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the published model versions and show which one is current."""
    store = BundleStore(spark, f"{output_dir}/models")
    rows = []
    for version, stage in store.stages().items():
        metadata = store.load(version).metadata
        val_loss = metadata.get("metrics", {}).get("val_loss")
        rows.append(
            (version, stage, metadata["saved_at"], metadata.get("run_id"), val_loss)
        )
    schema = (
        "version int, stage string, saved_at string, run_id string, val_loss double"
    )
    return create_report(spark, rows, schema)


def runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the training runs and their outcomes."""
    return tracking.run_outcomes(tracking.read_events(spark, f"{output_dir}/runs"))


def follow(
    spark: SparkSession,
    stream: str,
    feeds_dir: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    model_dir: str | None = None,
) -> DataFrame:
    """Run a streaming job on the files that land in `<feeds_dir>/<table>/`.

    By default, the job processes the available files and stops. Set `every` to a trigger
    interval such as '1 minute' to keep it running.
    """
    if stream not in STREAMS:
        raise ValueError(
            f"No stream is called {stream}; choose from {', '.join(STREAMS)}"
        )
    job = STREAMS[stream](Service(spark, data_dir, clock, model_dir), output_dir)
    input_streams = (
        feeds.read_file_stream(spark, table, f"{feeds_dir}/{table}", job.file_format)
        for table in job.feeds
    )
    job.start(*input_streams, every=every).awaitTermination()
    return job.result()
