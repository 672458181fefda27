"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_list_array
from broadsheet.llm import documents
from broadsheet.llm.arrays import sizes_to_offsets, pack, unpack
from broadsheet.llm.components import connected_components
from broadsheet.llm.shingle_weights import (
    DistinctTexts,
    WeightedSets,
    compute_shingle_weights,
)
from broadsheet.llm.weighted_minhash import WeightedJaccard, band_keys
from broadsheet.operators.ordering import with_exclusive_prefix_sum
from broadsheet.session import set_aside, get_compute_parallelism

# Similarities within this tolerance of the threshold are treated as equal to it.
_ROUNDING_TOLERANCE = 1e-12
_SIGNATURE_SCHEMA = (
    "node bigint, size bigint, is_anchor boolean, buckets array<bigint>, "
    "shingles binary, weights binary"
)
_LINK_SCHEMA = "node bigint, parent bigint"


@dataclass(frozen=True)
class NearDedupOptions:
    """Similarity threshold, LSH parameters and tile sizes for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^rows)^bands: by default 7e-5
    at the threshold and 5e-10 at 0.9. Tile sizes do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 5
    seed: int = 0
    tile_shingles: int = 1 << 17
    tile_texts: int = 1 << 9


def find_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Group documents into the connected components of their text similarity graph.

    Texts are split on whitespace and lowercased. A shingle's weight is its term frequency times its
    `smoothed_idf` over all distinct texts, scaled as in `compute_shingle_weights` so that the number
    of near-duplicates doesn't lower their similarity. Texts that share an LSH bucket match if their
    exact weighted Jaccard similarity reaches the threshold.

    The result is equivalent to verifying every pair in every bucket, but no bucket is collected or
    expanded into pairs. Texts are first compared within their tile (a size-bounded block of texts)
    and with their bucket leaders, which connects a group of any size in linear time. Only a text
    left outside the largest group of one of its buckets is then compared with that entire bucket,
    tile by tile. Pairs in which both texts have too much unique content to match, such as pages
    built from the same template, are never compared.

    Returns one row per input row: `doc_id`, `class_id` (the group's smallest id), `class_size`,
    `kept` and `text_key`. A text shorter than a shingle counts as one shingle, so null, empty and
    blank texts form one group. A null id is kept only if its group has no other id, and ties on id
    are broken by the smaller text key. Duplicate rows are each counted and get the same result.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = DistinctTexts(docs)
    components = _find_components(
        set_aside(_compute_signatures(texts, options)), options
    )
    text_components = texts.rows.join(components, "node", "left").selectExpr(
        "text_key", "coalesce(component, node) AS component"
    )
    doc_keys = docs.select(documents.doc_id(), documents.text_key())
    members = set_aside(doc_keys.join(text_components, "text_key"))
    groups = members.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, text_key)) AS first"),
        F.expr("count(*) AS size"),
    )
    return members.join(
        set_aside(groups.filter("size > 1")), "component", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(size, 1L) AS class_size",
        "size IS NULL OR (doc_id <=> first.doc_id AND text_key = first.text_key) AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return exactly one row of `docs`, with all columns, per `find_near_duplicates` group."""
    return documents.select_documents(
        docs, find_near_duplicates(docs, options).filter("kept")
    )


def _compute_signatures(texts: DistinctTexts, options: NearDedupOptions) -> DataFrame:
    """Compute the weighted shingles and LSH buckets of every text that could have a match.

    Every matching pair includes at least one anchor: a text with little weight in unique shingles.
    """
    n_texts = texts.n_texts

    def compute_block_signatures(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets, shared_fraction = compute_shingle_weights(
            block, frequencies, n_texts, options.shingle_words
        )
        # The fraction of a text's weight shared with other texts is an upper bound on similarity.
        is_candidate = shared_fraction >= options.threshold - _ROUNDING_TOLERANCE
        # In a matching pair, the text with the lower total weight shares at least this fraction.
        is_anchor = (
            shared_fraction
            >= 2 * options.threshold / (1 + options.threshold) - 2 * _ROUNDING_TOLERANCE
        )
        sizes = np.diff(sets.offsets)
        shingle_mask = np.repeat(is_candidate, sizes)
        sets = WeightedSets(
            sets.shingles[shingle_mask],
            sets.weights[shingle_mask],
            sizes_to_offsets(sizes[is_candidate]),
        )
        signatures = {
            "node": block["node"].filter(is_candidate),
            "size": sizes[is_candidate],
            "is_anchor": is_anchor[is_candidate],
            "buckets": to_list_array(
                band_keys(sets, options.bands, options.rows, options.seed)
            ),
            "shingles": pack(sets.shingles, sets.offsets),
            "weights": pack(sets.weights, sets.offsets),
        }
        return pa.table(signatures)

    return texts.with_frequencies(options.shingle_words).applyInArrow(
        compute_block_signatures, _SIGNATURE_SCHEMA
    )


def _find_components(signatures: DataFrame, options: NearDedupOptions) -> DataFrame:
    tiled = _assign_tiles(signatures, options)
    with_leaders = tiled.selectExpr(
        "tile", "explode(array_union(leaders, array(node))) AS node"
    )
    local_candidates = with_leaders.selectExpr(
        "tile AS low", "tile AS high", "*", "node AS label"
    )
    initial_components = connected_components(
        _verify_candidates(local_candidates, signatures, options)
    )
    labelled = tiled.join(initial_components, "node", "left").selectExpr(
        "node", "tile", "is_anchor", "buckets", "coalesce(component, node) AS label"
    )
    bucket_entries = set_aside(labelled).selectExpr(
        "* EXCEPT (buckets)", "explode(buckets) AS bucket"
    )
    return connected_components(
        _verify_candidates(
            _find_unresolved_candidates(bucket_entries), signatures, options
        ).union(initial_components)
    )


def _assign_tiles(signatures: DataFrame, options: NearDedupOptions) -> DataFrame:
    """Assign texts with shared `buckets` to tiles; `leaders` holds each bucket's lowest anchor id."""
    bucket_entries = signatures.selectExpr(
        "node", "size", "is_anchor", "explode(buckets) AS bucket"
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.expr("min(node) FILTER (WHERE is_anchor) AS leader"), F.expr("count(*) AS n")
    )
    candidates = (
        bucket_entries.join(
            set_aside(buckets.filter("n > 1 AND leader IS NOT NULL").drop("n")),
            "bucket",
        )
        .groupBy("node", "size", "is_anchor")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_set("leader").alias("leaders"),
        )
    )
    effective_size = f"greatest(size, {options.tile_shingles // options.tile_texts})"
    sort_keys = ["array_min(leaders)", "is_anchor", "node"]
    with_offsets = with_exclusive_prefix_sum(
        candidates, sort_keys, effective_size, "before"
    )
    return with_offsets.selectExpr("*", f"before DIV {options.tile_shingles} AS tile")


def _find_unresolved_candidates(bucket_entries: DataFrame) -> DataFrame:
    """For each pair of tiles, list the texts that could still match through a shared bucket.

    A candidate pair must include an anchor and a text outside the bucket's largest group. One text
    can satisfy both conditions.
    """
    group_sizes = bucket_entries.groupBy("bucket", "label").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, label)).label AS largest"),
        F.expr("count(*) AS n_groups"),
    )
    unresolved = set_aside(
        bucket_entries.join(
            set_aside(bucket_stats.filter("n_groups > 1")), "bucket"
        ).selectExpr(
            "bucket",
            "node",
            "tile",
            "label",
            "is_anchor",
            "label != largest AS is_outsider",
        )
    )
    tile_flags = unresolved.groupBy("bucket", "tile").agg(
        F.expr("bool_or(is_anchor) AS has_anchor"),
        F.expr("bool_or(is_outsider) AS has_outsider"),
        F.expr("bool_or(is_anchor AND is_outsider) AS has_both"),
    )
    # Pair a text only with tiles where a single text has every flag (anchor, outsider) it lacks.
    eligibility_expr = """stack(4,
        true, true, true,
        true, false, has_outsider,
        false, true, has_anchor,
        false, false, has_both) AS (is_anchor, is_outsider, is_welcome)"""
    target_tiles = tile_flags.selectExpr(
        "bucket", "tile AS host", eligibility_expr
    ).filter("is_welcome")
    candidates = unresolved.join(
        target_tiles, ["bucket", "is_anchor", "is_outsider"]
    ).filter("tile != host")
    return candidates.selectExpr(
        "least(tile, host) AS low",
        "greatest(tile, host) AS high",
        "node",
        "tile",
        "label",
    )


def _verify_candidates(
    candidates: DataFrame, signatures: DataFrame, options: NearDedupOptions
) -> DataFrame:
    """Verify the candidates of each (`low`, `high`) tile pair and return the resulting edges."""
    return (
        candidates.distinct()
        .join(signatures.drop("size"), "node")
        .repartition(get_compute_parallelism(signatures.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda texts: _verify_tile_pair(texts, options.threshold), _LINK_SCHEMA
        )
    )


def _verify_tile_pair(texts: pa.Table, threshold: float) -> pa.Table:
    """Compare unconnected pairs that share a bucket and return edges between the matched labels."""
    shingles, offsets = unpack(texts["shingles"], np.uint64)
    jaccard = WeightedJaccard(
        WeightedSets(shingles, unpack(texts["weights"], np.float64)[0], offsets)
    )
    buckets = (
        texts["buckets"].combine_chunks().flatten().to_numpy().reshape(len(texts), -1)
    )
    tiles = texts["tile"].to_numpy()
    initial_labels = texts["label"].to_numpy()
    is_same_tile = texts["low"][0] == texts["high"][0]
    labels = initial_labels.copy()
    is_anchor = texts["is_anchor"].to_numpy()
    for i in range(1, len(texts)):
        is_eligible = (labels[:i] != labels[i]) & (
            is_same_tile | (tiles[:i] != tiles[i])
        )
        is_eligible &= is_anchor[:i] | is_anchor[i]
        candidates = np.flatnonzero(
            is_eligible & (buckets[:i] == buckets[i]).any(axis=1)
        )
        # One match per group is enough, so verify the candidates in batches of increasing size.
        batch_size = 2
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            matches = batch[
                jaccard.similarities(i, batch) >= threshold - _ROUNDING_TOLERANCE
            ]
            if len(matches):
                labels[np.isin(labels, labels[matches])] = labels[i]
                candidates = candidates[labels[candidates] != labels[i]]
            batch_size *= 8
    return pa.table({"node": initial_labels, "parent": labels}).filter(
        initial_labels != labels
    )
