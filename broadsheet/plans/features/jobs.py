"""Jobs that build the model's input features."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import articles, readers, tfidf
from broadsheet.plans.corpus import Corpus, TextCorpus
from broadsheet.session import materialise, resolve_work_folder
from broadsheet.sources.bundles import BundleStore
from broadsheet.sources.tables import read_table


def article_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a densely indexed catalogue from each page's latest record with a valid date."""
    catalogue = articles.catalogue(Corpus(spark, data_dir).articles)
    indexed = articles.with_index(catalogue)
    return indexed.select(
        "page", "article_idx", "record_id", "published_at", "content_text"
    )


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a dense index, in code point order of user_id."""
    return readers.with_index(
        readers.known_users(read_table(spark, data_dir, "reading_histories"))
    )


def user_read_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue articles in each user's latest valid reading history."""
    return Corpus(spark, data_dir).indexed_reads


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of the 100 most frequent title and caption terms, with their IDF."""
    corpus = TextCorpus(spark, data_dir)
    return tfidf.build_vocabulary(
        tfidf.count_terms(corpus.catalogue, corpus.stop_words), corpus.catalogue
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per catalogue article and vocabulary term, as a sparse table."""
    corpus = TextCorpus(spark, data_dir)
    return corpus.vocabulary.weights(corpus.catalogue)


def content_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fixed-length content vectors of all articles together with the vocabulary."""
    corpus = TextCorpus(spark, data_dir)
    tables = {
        "vectors": corpus.indexed_contents,
        "vocabulary": corpus.vocabulary.to_frame(spark),
    }
    store = BundleStore(
        spark, f"{resolve_work_folder(spark, output_dir)}/content_vectors"
    )
    return store.save(tables, {"vector_length": corpus.vocabulary.size}).tables[
        "vectors"
    ]


def content_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the article and token coverage of the content features."""
    corpus = TextCorpus(spark, data_dir)
    term_counts = materialise(tfidf.count_terms(corpus.catalogue, corpus.stop_words))
    vocabulary = tfidf.Vocabulary.from_frame(
        tfidf.build_vocabulary(term_counts, corpus.catalogue)
    )
    return tfidf.summarise_feature_quality(corpus.catalogue, term_counts, vocabulary)
