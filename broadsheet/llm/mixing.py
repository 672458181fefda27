"""Resample a corpus to hierarchical mixture weights using only DataFrame operations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.session import set_aside

# Sampling-key prefix lengths used to narrow down each budget's cutoff. Each coarse pass sums one
# hash range in 256 buckets, so a task processes only 1 / 65,536 of a leaf at full resolution.
_HASH_PREFIX_BITS = (8, 16, 64)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy: a grouping key and the relative weights of siblings.

    Names missing from `weights`, including null, use `default`. A weight of 0 excludes a node.
    """

    key: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def name(self) -> Column:
        """Return the name of a document's node at this level."""
        return (F.col(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight(self, name: Column) -> Column:
        """Return the weight of the node called `name`."""
        return lookup_or_default(name, self.weights, self.default).cast("double")


def lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up `key` in `mapping`, falling back to `default`."""
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def word_count() -> Column:
    """Count the words in a document, splitting on ASCII whitespace."""
    return F.regexp_count(documents.text(), F.lit(r"\S+"))


def mix_documents(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 1.0,
    token_count: Column | None = None,
    seed: int = 0,
    details: str | None = None,
) -> DataFrame:
    """Upsample or downsample `docs` so that the token distribution follows the weights in `levels`.

    `allocate_budgets` assigns each leaf a token budget. Each leaf is then sampled epoch by epoch,
    with a different seeded order per epoch, and every document that starts within the budget is
    included. A leaf therefore exceeds its budget by less than the size of its last document.
    `token_count` gives a document's size and defaults to its word count. Texts are not shuffled as
    long as the table of leaves is small enough for Spark to broadcast.

    The result preserves the columns of `docs`, regardless of their names. If `details` is given, a
    struct column of that name holds `epoch`, `n_tokens`, `leaf`, `leaf_tokens` and `leaf_budget`.
    Null names form their own node. Null or negative counts are treated as 0, and a leaf without
    tokens produces no rows. Duplicate rows share a sampling key, so they are included or excluded
    together. Empty input gives empty output.
    """
    n_tokens = F.greatest(
        (word_count() if token_count is None else token_count).cast("bigint"), F.lit(0)
    )
    path = F.array(*(level.name() for level in levels))
    doc_hash = F.xxhash64(documents.doc_id(), documents.text())
    doc_sizes = set_aside(
        docs.select(path, doc_hash, n_tokens).toDF("path", "identity", "tokens")
    )
    leaves = set_aside(doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")))
    budgets = allocate_budgets(leaves, levels, total_tokens, max_epochs).filter(
        "budget > 0"
    )
    plans = _with_sampling_cutoffs(set_aside(budgets), doc_sizes, seed)

    plan_col, epoch_col = documents.temp_column_names(docs, 2)
    plan = F.col(plan_col)
    docs_with_plan = docs.join(
        set_aside(plans.select(F.struct("*").alias(plan_col))), path == plan.path
    )
    in_partial_epoch = _sampling_key(doc_hash, plan.epochs, seed) <= plan.last_draw
    n_copies = plan.epochs + F.when(in_partial_epoch, 1).otherwise(0)
    mixed = docs_with_plan.withColumn(
        epoch_col, F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    if details:
        detail_fields = {
            "epoch": F.col(epoch_col),
            "n_tokens": n_tokens,
            "leaf": plan.path,
            "leaf_tokens": plan.tokens,
            "leaf_budget": plan.budget,
        }
        mixed = mixed.withColumn(
            details, F.struct(*(col.alias(name) for name, col in detail_fields.items()))
        )
    return mixed.drop(plan_col, epoch_col)


def allocate_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add an integer `budget` to `leaves`, which has `path` (one name per level) and `tokens`.

    A leaf's capacity is `max_epochs` times its tokens, and a node's is the sum over its leaves. The
    total budget, which defaults to the corpus size, is allocated top-down by weight. Budget beyond
    a node's capacity is redistributed to its siblings, and only the amount beyond their combined
    capacity goes to the parent's siblings.
    """
    weights = [level.weight(F.col("path")[depth]) for depth, level in enumerate(levels)]
    is_included = reduce(and_, (weight > 0 for weight in weights))
    capacity = F.when(is_included, F.floor(F.col("tokens") * max_epochs)).otherwise(0)

    def aggregate_to_depth(depth: int) -> DataFrame:
        truncated = leaves.select(F.slice("path", 1, depth), "tokens", capacity)
        grouped = truncated.toDF("path", "tokens", "supply").groupBy("path")
        return grouped.agg(
            F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply")
        )

    target_tokens = F.col("tokens") if total_tokens is None else F.lit(total_tokens)
    nodes = aggregate_to_depth(0).withColumn("budget", F.least(target_tokens, "supply"))
    for depth, weight in enumerate(weights):
        parents = nodes.selectExpr("path AS parent", "budget AS pool")
        children = aggregate_to_depth(depth + 1).filter("supply > 0")
        children = children.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        nodes = _allocate_sibling_budgets(children.join(parents, "parent"))
    return leaves.join(nodes.select("path", "budget"), "path", "left").fillna(
        0, "budget"
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children using the water-filling algorithm.

    Each child gets min(supply, rate * weight), with the rate chosen so that the sum equals `pool`.
    """
    saturation_window = "PARTITION BY parent ORDER BY supply / weight, path"
    preceding_capacity = (
        f"sum(supply) OVER ({saturation_window} ROWS UNBOUNDED PRECEDING) - supply"
    )
    remaining_weight = (
        "sum(weight) OVER (PARTITION BY parent ORDER BY supply / weight DESC, path DESC"
        " ROWS UNBOUNDED PRECEDING)"
    )
    # Round the running total rather than each share so that the sum equals the parent's budget.
    return (
        children.selectExpr(
            "*", f"(pool - ({preceding_capacity})) / {remaining_weight} AS rate"
        )
        .selectExpr(
            "*", "least(supply, weight * max(rate) OVER (PARTITION BY parent)) AS share"
        )
        .selectExpr(
            "*",
            f"bigint(round(sum(share) OVER ({saturation_window} ROWS UNBOUNDED PRECEDING))) AS upto",
        )
        .selectExpr(
            "path",
            f"least(supply, upto - lag(upto, 1, 0) OVER ({saturation_window})) AS budget",
        )
    )


def _sampling_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return the seeded hash that orders a document within an epoch."""
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch, doc_hash)


def _with_sampling_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, seed: int
) -> DataFrame:
    """Add each leaf's number of full `epochs` and the cutoff key `last_draw` for its partial epoch."""
    plans = budgets.selectExpr(
        "*", "int(budget DIV tokens) AS epochs", "budget % tokens AS wanted"
    )
    cutoffs = plans.filter("wanted > 0").selectExpr(
        "path", "epochs", "wanted", "0L AS stretch"
    )
    sampling_key = _sampling_key(F.col("identity"), F.col("epochs"), seed)
    hash_prefix = F.lit(0)
    for n_bits in _HASH_PREFIX_BITS:
        candidates = doc_sizes.join(cutoffs, "path").filter(
            F.col("stretch") == hash_prefix
        )
        hash_prefix = F.shiftright(sampling_key, 64 - n_bits)
        cutoffs = set_aside(
            _find_cutoff_range(candidates.withColumn("stretch", hash_prefix))
        )
    return plans.join(
        cutoffs.selectExpr("path", "stretch AS last_draw"), "path", "left"
    )


def _find_cutoff_range(candidates: DataFrame) -> DataFrame:
    """Find the hash range (`stretch`) where each leaf's cumulative token count reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from that range.
    """
    totals = candidates.groupBy("path", "epochs", "wanted", "stretch").agg(
        F.sum("tokens").alias("n")
    )
    preceding_tokens = "sum(n) OVER (PARTITION BY path ORDER BY stretch) - n"
    remaining = totals.withColumn("wanted", F.expr(f"wanted - ({preceding_tokens})"))
    return remaining.filter("wanted BETWEEN 1 AND n").drop("n")
