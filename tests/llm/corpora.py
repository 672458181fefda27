"""Helpers for building small test corpora. All texts, labels and addresses are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_work0 _WORK1 text_key kept keep_id run content node parent block bucket tile label copy "
    "count shard piece path tokens epoch score statistics owner digest key scope vector a.b"
).split()

_SYLLABLES = "ka to mi ré su lo ni ße da vu pe zo".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words; different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, n_changes: int, seed: int) -> str:
    """Replace `n_changes` random words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_changes):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame of documents with multiple partitions."""
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` that is missing from `df`."""
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def counted(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, or of each combination of values in `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
