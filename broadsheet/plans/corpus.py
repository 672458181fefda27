"""The intermediate tables that most jobs start from."""

import threading
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from broadsheet.model.scoring import HybridModel
from broadsheet.model.store import Recommender
from broadsheet.operators import articles, histories, readers, signals
from broadsheet.operators.tfidf import Vocabulary
from broadsheet.session import run_concurrently, materialise, set_aside
from broadsheet.settings import VOCABULARY_SIZE
from broadsheet.sources.tables import read_table


def on_demand(build: Callable) -> property:
    """A property that is built once, even if several threads ask for it at the same time."""

    @wraps(build)
    def value(owner):
        state = vars(owner)
        with state.setdefault(f"_{build.__name__}_lock", threading.Lock()):
            if build.__name__ not in state:
                state[build.__name__] = build(owner)
            return state[build.__name__]

    return property(value)


class Corpus:
    """Processed histories and articles, and what follows from them.

    Nothing is read until it is asked for. Tables that several branches of a job share are
    stored, so that histories aren't parsed again for each.
    """

    catalogue_columns = ("page", "record_id", "published_at")

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **given):
        """Properties `given` by name, such as processed histories, are used as they are."""
        self.spark = spark
        self.data_dir = data_dir
        vars(self).update(given)

    def table(self, name: str) -> DataFrame:
        """One of the raw input tables."""
        return read_table(self.spark, self.data_dir, name)

    def together(self, *names: str) -> list:
        """Several properties by name, built concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @on_demand
    def histories(self) -> DataFrame:
        """The processed history table."""
        return histories.prepare(self.table("reading_histories"))

    @on_demand
    def articles(self) -> DataFrame:
        """The processed article table."""
        return articles.prepare(self.table("articles"))

    @on_demand
    def catalogue(self) -> DataFrame:
        """The recommendable articles."""
        return materialise(
            articles.catalogue(self.articles).select(*self.catalogue_columns)
        )

    @on_demand
    def indexed_catalogue(self) -> DataFrame:
        """The catalogue with article_idx."""
        return articles.with_index(self.catalogue)

    @on_demand
    def users(self) -> DataFrame:
        """The ids of all known users."""
        return readers.known_users(self.histories)

    @on_demand
    def user_index(self) -> DataFrame:
        """The known users with user_idx."""
        return readers.with_index(self.users)

    @on_demand
    def reads(self) -> DataFrame:
        """The read sets, as user_id, page and the history's record_id."""
        records, catalogue = self.together("histories", "catalogue")
        return set_aside(readers.read_sets(records, catalogue.select("page")))

    @on_demand
    def indexed_reads(self) -> DataFrame:
        """The read sets with both indexes."""
        catalogue, users = self.together("indexed_catalogue", "user_index")
        reads = readers.read_sets(
            self.histories, catalogue.select("page", "article_idx")
        )
        indexed = reads.join(users, "user_id")
        return indexed.select("user_id", "page", "record_id", "user_idx", "article_idx")

    @on_demand
    def popularity(self) -> DataFrame:
        """Each read page's n_interactions and popularity."""
        counts = materialise(signals.count_interactions(self.histories))
        return signals.with_popularity(counts, "n_interactions")

    @on_demand
    def reader_signals(self) -> DataFrame:
        """The catalogue with popularity by distinct readers and relative recency."""
        catalogue, reads = self.together("catalogue", "reads")
        popularity = signals.compute_reader_popularity(catalogue, reads)
        return signals.with_relative_recency(catalogue).join(popularity, "page")


class TextCorpus(Corpus):
    """A corpus whose catalogue carries the article text, for the jobs that look at content."""

    catalogue_columns = (*Corpus.catalogue_columns, "content_text")
    vocabulary_size = VOCABULARY_SIZE

    @on_demand
    def stop_words(self) -> DataFrame:
        """The words that say nothing about an article."""
        return self.table("stop_words")

    @on_demand
    def vocabulary(self) -> Vocabulary:
        """The TF-IDF vocabulary of the catalogue."""
        return Vocabulary.fit(self.catalogue, self.stop_words, self.vocabulary_size)

    @on_demand
    def article_terms(self) -> DataFrame:
        """The sparse content vectors, as page, record_id and terms."""
        weighted = self.vocabulary.with_terms(self.catalogue)
        return materialise(weighted.select("page", "record_id", "terms"))

    @on_demand
    def contents(self) -> DataFrame:
        """The dense content vectors, as page and content."""
        return self.vocabulary.with_content(self.catalogue).select("page", "content")

    @on_demand
    def indexed_contents(self) -> DataFrame:
        """The dense content vectors with article_idx."""
        vocabulary, catalogue = self.together("vocabulary", "indexed_catalogue")
        described = vocabulary.with_content(catalogue)
        return materialise(described.select("page", "article_idx", "content"))

    def recommender(self, model: HybridModel) -> Recommender:
        """`model` with the tables that it must be saved with."""
        vectors, reads = self.together("indexed_contents", "indexed_reads")
        vocabulary = self.vocabulary.to_frame(self.spark)
        return Recommender(
            model, vocabulary, vectors, self.user_index, self.indexed_catalogue, reads
        )
