"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import jobs
from broadsheet.llm.exact_dedup import ascii_lowered, drop_exact_duplicates
from broadsheet.llm.near_dedup import drop_near_duplicates
from broadsheet.llm.quality import drop_low_quality
from broadsheet.llm.tables import read_table
from broadsheet.llm.tokenizer import Tokenizer
from broadsheet.session import configure, set_aside


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a rule model trained on the labels in `sf_dir`."""
    return drop_low_quality(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the smallest ID."""
    configure(spark)
    return drop_exact_duplicates(docs, ascii_lowered)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target weights; upsampling adds identical rows."""
    configure(spark)
    return jobs.mix_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, keeping copies of a document in separate sequences."""
    configure(spark)
    return jobs.pack_into_bins(docs, Tokenizer.load())


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    See each stage's operator for how it handles nulls, duplicate rows and extra columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = set_aside(stage(spark, docs, sf_dir))
    return docs
