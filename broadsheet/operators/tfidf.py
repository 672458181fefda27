"""TF-IDF content features using raw term counts, smoothed IDF and L2 normalisation.

Fitting is a single aggregation over all documents. The fitted vocabulary is small and fixed in
size, so applying it is a shuffle-free projection on both batch and streaming DataFrames.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.lists import evaluate_once, collection_literal
from broadsheet.functions.text import is_blank, quoted, extract_terms
from broadsheet.operators.ordering import take_ordered
from broadsheet.operators.summaries import count_elements, merge_summaries, with_scalar
from broadsheet.settings import VOCABULARY_SIZE

VOCABULARY_SCHEMA = (
    "term string, slot int, total_count bigint, n_documents bigint, idf double"
)


def count_terms(catalogue: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count occurrences and documents per term in content_text, excluding stop words."""
    counts = count_elements(catalogue, extract_terms("content_text"), "term")
    return counts.join(
        stop_words.selectExpr("word AS term"), "term", "anti"
    ).selectExpr("term", "n_entries AS total_count", "n_lists AS n_documents")


def build_vocabulary(
    term_counts: DataFrame, catalogue: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the most frequent terms, assign slots in code point order and compute their IDF."""
    top_terms = take_ordered(term_counts, size, ["-total_count", "term"])
    return with_scalar(top_terms, "n_texts", catalogue, "count(*)").selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 1 AS slot",
        "total_count",
        "n_documents",
        "ln((1 + n_texts) / (1 + n_documents)) + 1 AS idf",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary that converts content_text into TF-IDF vectors of length `size`."""

    table: pa.Table
    size: int = VOCABULARY_SIZE

    @classmethod
    def fit(
        cls, catalogue: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Fit the vocabulary and IDF weights on all documents in `catalogue`."""
        return cls.from_frame(
            build_vocabulary(count_terms(catalogue, stop_words), catalogue, size), size
        )

    @classmethod
    def from_frame(cls, terms: DataFrame, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Collect the output of `build_vocabulary`, which has at most `size` rows."""
        return cls(terms.toArrow().sort_by("slot"), size)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a single-partition DataFrame for saving."""
        return spark.createDataFrame(self.table, VOCABULARY_SCHEMA).coalesce(1)

    def with_terms(self, articles: DataFrame) -> DataFrame:
        """Add `terms`, a sparse vector of (slot, term_count, weight) entries sorted by slot."""
        terms = self.table["term"].to_pylist()
        in_vocabulary = (
            f"word IN ({', '.join(map(quoted, terms))})" if terms else "false"
        )
        slots = collection_literal(
            {term: slot for slot, term in enumerate(terms)}, "map<string,int>"
        )
        idf = collection_literal(self.table["idf"].to_pylist(), "array<double>")
        token_slots_expr = f"""transform(
            filter({extract_terms("content_text")}, word -> {in_vocabulary}), word -> {slots}[word])"""
        counts_expr = """transform(sort_array(array_distinct(_found)), slot -> named_struct(
            'slot', slot, 'n', bigint(size(_found) - size(array_remove(_found, slot)))))"""
        weights_expr = f"""aggregate(
            _counted, 0D, (squares, t) -> squares + pow(t.n * {idf}[t.slot], 2),
            squares -> transform(_counted, t -> named_struct(
                'slot', t.slot,
                'term_count', t.n,
                'weight', t.n * {idf}[t.slot] / sqrt(squares))))"""
        return (
            articles.selectExpr("*", f"{evaluate_once(token_slots_expr)} AS _found")
            .selectExpr("* EXCEPT (_found)", f"{counts_expr} AS _counted")
            .selectExpr(
                "* EXCEPT (_counted)", f"{evaluate_once(weights_expr)} AS terms"
            )
        )

    def weights(self, articles: DataFrame) -> DataFrame:
        """Return one row per page and matching vocabulary term, with term_count and weight."""
        terms_literal = collection_literal(
            self.table["term"].to_pylist(), "array<string>"
        )
        entries = self.with_terms(articles).selectExpr("page", "inline(terms)")
        return entries.selectExpr(
            "page", f"{terms_literal}[slot] AS term", "term_count", "weight"
        )

    def with_content(self, articles: DataFrame) -> DataFrame:
        """Add `terms` and the dense vector `content` (all zeros if no vocabulary term matches)."""
        dense_expr = f"""aggregate(
            terms, cast(array() AS array<double>),
            (head, t) -> concat(head, array_repeat(0D, t.slot - size(head)), array(t.weight)),
            head -> concat(head, array_repeat(0D, {self.size} - size(head))))"""
        return self.with_terms(articles).selectExpr("*", f"{dense_expr} AS content")


def summarise_feature_quality(
    catalogue: DataFrame, term_counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return a one-row summary of the vocabulary's coverage of articles and tokens."""
    n_covered_tokens = sum(vocabulary.table["total_count"].to_pylist())
    return merge_summaries(
        vocabulary.with_terms(catalogue).selectExpr(
            "count(*) AS n_articles",
            f"count_if({is_blank('content_text')}) AS n_blank_texts",
            "count_if(size(terms) = 0) AS n_zero_vectors",
        ),
        term_counts.selectExpr(
            "count(*) AS n_distinct_terms",
            f"{vocabulary.table.num_rows} AS vocabulary_size",
            f"try_divide({n_covered_tokens}L, sum(total_count)) AS covered_share",
        ),
    )
