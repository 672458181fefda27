"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.conflict_packing import pack_without_conflicts
from broadsheet.llm.embedding_dedup import find_embedding_duplicates
from broadsheet.llm.exact_dedup import ascii_lowered, find_exact_duplicates
from broadsheet.llm.learning import assign_fold
from broadsheet.llm.mixing import MixtureLevel, lookup_or_default, mix_documents
from broadsheet.llm.near_dedup import find_near_duplicates
from broadsheet.llm.quality import fit_quality, score_quality
from broadsheet.llm.rule_ensemble import RuleEnsemble
from broadsheet.llm.substring_dedup import remove_repeated_passages
from broadsheet.llm.tables import read_table
from broadsheet.llm.token_matrices import write_token_matrices
from broadsheet.llm.tokenizer import Tokenizer
from broadsheet.llm.toxicity import fit_toxicity, score_toxicity
from broadsheet.llm.url_filter import UrlRule, apply_url_rules
from broadsheet.session import resolve_work_folder

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SEQUENCE_LENGTH = 2048

# Target mixture. Unlisted sources default to "web"; sources within a language are equally weighted.
DOMAIN_OF_SOURCE = {
    **dict.fromkeys(["src10", "src11", "src12", "src13", "src14"], "news"),
    **dict.fromkeys(["src15", "src16", "src17"], "books"),
    **dict.fromkeys(["src18", "src19"], "science"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.2, "books": 0.15, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01
MAX_EPOCHS = 2.0

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, ascii_lowered, keep_largest=True).drop(
        "text_key"
    )


def detect_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a weighted Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of long repeated passages from the documents."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that are linked by a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the 25% held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_quality(docs, train_quality_model(spark, data_dir))
    return scores.select(*_prediction_columns(_is_quality_holdout(), QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    model = fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), "evidence"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target mixture, with one row per document for each epoch in which it is sampled."""
    return mix_to_targets(
        read_table(spark, data_dir, "documents"), details="mix"
    ).selectExpr(
        "doc_id",
        "mix.leaf[0] AS domain",
        "lang",
        "source",
        "mix.epoch",
        "mix.n_tokens",
        "mix.leaf_tokens",
        "mix.leaf_budget",
    )


def build_packed_bins(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences that mix sources and separate duplicates."""
    return pack_into_bins(
        read_table(spark, data_dir, "documents"), Tokenizer.load(vocabulary)
    )


def export_token_matrices(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed matrices of token ids, and read their rows back."""
    docs = read_table(spark, data_dir, "documents")
    folder = resolve_work_folder(spark, output_dir)
    return write_token_matrices(
        docs, Tokenizer.load(vocabulary), folder, SEQUENCE_LENGTH
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents in `data_dir`, holding out 25%."""
    labels = _load_training_labels(spark, data_dir, "quality", _is_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def mix_to_targets(docs: DataFrame, details: str | None = None) -> DataFrame:
    """Resample documents by domain, language and source, using their word count as the budget."""
    levels = (
        MixtureLevel(
            lookup_or_default(F.col("source").cast("string"), DOMAIN_OF_SOURCE, "web"),
            DOMAIN_WEIGHTS,
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return mix_documents(docs, levels, max_epochs=MAX_EPOCHS, details=details)


def pack_into_bins(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Pack documents by their token counts; identical texts form a duplicate cluster."""
    doc_sizes = docs.select(
        "doc_id",
        "source",
        F.xxhash64(documents.text()).alias("cluster_id"),
        tokenizer.count(documents.text()).alias("n_tokens"),
    )
    return pack_without_conflicts(doc_sizes, SEQUENCE_LENGTH)


def _is_quality_holdout() -> Column:
    return assign_fold(4) == 2


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(name).alias("label"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    return [
        documents.doc_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
