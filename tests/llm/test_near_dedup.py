"""Test weighted MinHash deduplication against all-pairs weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations
from statistics import median_high

import numpy as np
import pytest

from broadsheet.llm.arrays import splitmix64
from broadsheet.llm.near_dedup import (
    NearDedupOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from broadsheet.llm.shingle_weights import WeightedSets
from broadsheet.llm.weighted_minhash import draw_samples
from tests.llm.corpora import (
    counted,
    make_documents,
    replace_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts_by_text = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        s: 1 + math.log((1 + len(counts_by_text)) / (1 + n))
        for s, n in doc_freq.items()
    }

    def weight_shingles(counts: Counter) -> Counter:
        median_idf = median_high(idf[shingle] for shingle in counts)
        return Counter({s: n * min(idf[s] / median_idf, 1) for s, n in counts.items()})

    sets = [weight_shingles(counts_by_text[text]) for text in texts]

    def are_similar(left: Counter, right: Counter) -> bool:
        overlap = left.keys() & right.keys()
        return bool(overlap) and (left & right).total() >= 0.8 * (left | right).total()

    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if are_similar(sets[a], sets[b])
    ]
    return find_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize("tile_texts", [5, 512])
def test_clusters_match_brute_force(scattered, tile_texts):
    # Build a large group whose first member is an outlier, plus a chain of near duplicates.
    base = generate_text(0, 200)
    texts = [
        replace_words(base, 9, 0),
        *(replace_words(base, 1 + n % 3, n) for n in range(1, 70)),
        generate_text(1, 150),
    ]
    for n in range(100, 125):
        texts.append(replace_words(texts[-1], 2, n))
    for n in range(200, 230):
        texts += [generate_text(n, 100), replace_words(generate_text(n, 100), n % 5, n)]
    texts += [
        generate_text(2, 40) * 3,
        generate_text(2, 40) * 2,
        generate_text(2, 40) * 10,
        generate_text(2, 40) * 11,
    ]
    options = NearDedupOptions(tile_texts=tile_texts)
    actual = find_near_duplicates(make_documents(scattered, enumerate(texts)), options)
    clusters = brute_force_clusters(texts)
    sizes = Counter(clusters.values())
    assert max(sizes.values()) == 69
    expected = Counter(
        (n, root, sizes[root], n == root) for n, root in clusters.items()
    )
    assert counted(actual, "doc_id", "class_id", "class_size", "kept") == expected


def make_template_pages(n_pages: int) -> list[str]:
    return [
        f"{generate_text(0, 300)} {generate_text(n, 12)}" for n in range(1, n_pages + 1)
    ]


@pytest.mark.parametrize(
    "additions, n_classes",
    [([], 1), ([make_template_pages(40)[-1] + " x"], 1), ([generate_text(0, 300)], 1)],
)
def test_template_pages_with_little_unique_text_form_one_cluster(
    spark, additions, n_classes
):
    texts = make_template_pages(40) + additions
    actual = find_near_duplicates(
        make_documents(spark, enumerate(texts)), NearDedupOptions(tile_texts=5)
    )
    clusters = brute_force_clusters(texts)
    assert len(set(clusters.values())) == n_classes
    assert counted(actual, "doc_id", "class_id") == Counter(clusters.items())


@pytest.mark.parametrize(
    "additions, n_classes", [([], 40), ([generate_text(0, 300)], 1)]
)
def test_pages_with_more_unique_text_cluster_only_via_bare_template(
    spark, additions, n_classes
):
    texts = [
        f"{generate_text(0, 300)} {generate_text(n, 45)}" for n in range(1, 41)
    ] + additions
    actual = find_near_duplicates(
        make_documents(spark, enumerate(texts)), NearDedupOptions(tile_texts=5)
    )
    clusters = brute_force_clusters(texts)
    assert len(set(clusters.values())) == n_classes
    assert counted(actual, "doc_id", "class_id") == Counter(clusters.items())


def test_finds_all_near_duplicates_in_large_cluster(spark):
    # Four edits leave a Jaccard similarity of at least 0.81; copies with more edits are around 0.8.
    original = generate_text(0, 200)
    near_duplicates = [original, *(replace_words(original, 4, n) for n in range(120))]
    texts = near_duplicates + [
        replace_words(original, 5 + n % 2, n) for n in range(200, 240)
    ]
    actual = find_near_duplicates(
        make_documents(spark, enumerate(texts)), NearDedupOptions(tile_texts=9)
    )
    clusters = dict(actual.select("doc_id", "class_id").collect())
    assert {clusters[n] for n in range(len(near_duplicates))} == {0}
    assert clusters == brute_force_clusters(texts) and len(set(clusters.values())) > 10


def test_minhash_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = splitmix64(np.r_[0:30, 8:38].astype(np.uint64))
    weights = rng.uniform(1, 30, 60)
    left = np.r_[weights[:30], np.zeros(8)]
    right = np.r_[np.zeros(8), weights[30:]]
    salts = splitmix64(np.arange(1000, 9000, dtype=np.uint64))
    samples = draw_samples(
        WeightedSets(shingles, weights, np.array([0, 30, 60])), salts
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (samples[:, 0] == samples[:, 1]).mean() == pytest.approx(
        similarity, abs=0.015
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 120_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n",
                "Two words",
                "two  WORDS",
                "two",
                long_text,
                long_text + " more",
            ]
        )
    ]
    rows += [(9, generate_text(4, 50))] * 2 + [
        (9, generate_text(5, 50)),
        (None, generate_text(5, 50) + " x"),
        (None, "z"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = find_near_duplicates(docs)
    assert counted(actual, "doc_id", "class_id", "class_size", "kept") == Counter(
        [
            (0, 0, 3, True),
            (1, 0, 3, False),
            (2, 0, 3, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
        ]
        + [(5, 5, 1, True), (6, 6, 2, True), (7, 6, 2, False), *[(9, 9, 2, True)] * 3]
        + [(None, 9, 2, False), (None, None, 1, True)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert counted(deduped_df, "doc_id") == Counter(
        (n,) for n in (0, 3, 5, 6, 9, 9, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
