"""Test budget allocation against hand-computed values, and sampling against a sorted reference."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.mixing import MixtureLevel, allocate_budgets, mix_documents
from tests.llm.corpora import counted, make_documents, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.mark.parametrize(
    "total, max_epochs, budgets",
    [
        # No shortfall: split 3:1 between languages and evenly within each language.
        (40, 1, [15, 15, 5, 5, 0]),
        # The small English source's shortfall is reallocated entirely to its sibling.
        (120, 1, [20, 70, 15, 15, 0]),
        # German exceeds its target share only when English as a whole has a shortfall.
        (300, 1, [20, 100, 130, 50, 0]),
        (300, 1.5, [30, 150, 60, 60, 0]),
        (9999, 1, [20, 100, 500, 50, 0]),
        (0, 1, [0, 0, 0, 0, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, budgets
):
    counts = {
        ("en", "a"): 20,
        ("en", "b"): 100,
        ("de", "a"): 500,
        ("de", None): 50,
        ("xx", "a"): 9,
    }
    rows = [(list(path), tokens) for path, tokens in counts.items()]
    leaves = spark.createDataFrame(rows, "path array<string>, tokens bigint")
    levels = [
        MixtureLevel("lang", {"en": 3, "de": 1}, default=0),
        MixtureLevel("source"),
    ]
    actual = allocate_budgets(leaves, levels, total, max_epochs).collect()
    assert {tuple(row.path): row.budget for row in actual} == dict(zip(counts, budgets))


def test_fills_each_leaf_budget_in_seeded_epoch_order(scattered, capsys):
    rows = [
        (n, "w " * (n % 23), "en" if n % 4 else "de", f"s{n % 3 and n % 7}")
        for n in range(9000)
    ]
    docs = make_documents(scattered, rows, SCHEMA)
    levels = [MixtureLevel("lang"), MixtureLevel("source", {"s1": 2.5})]
    mixed = mix_documents(
        docs, levels, total_tokens=100_001, max_epochs=2.5, seed=7, details="mix"
    )
    budgets = {
        tuple(row.leaf): row.leaf_budget for row in mixed.select("mix.*").collect()
    }
    assert sum(budgets.values()) == 100_001

    epochs = docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch")
    expected, tokens_used = Counter(), Counter()
    sort_key = F.expr("xxhash64(7L, epoch, xxhash64(doc_id, text))")
    for row in epochs.orderBy("epoch", sort_key).collect():
        if tokens_used[row.lang, row.source] < budgets[row.lang, row.source]:
            tokens_used[row.lang, row.source] += len(row.text.split())
            expected[row.doc_id, row.epoch] += 1
    assert counted(mixed, "doc_id", "mix.epoch") == expected
    mixed.explain()
    assert not any(
        word in capsys.readouterr().out for word in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "w " * 500_000, "en", None),
    ]
    rows += [(2, None, "en", None), (3, "", "de", "only empty texts")]
    docs = with_conflicting_columns(make_documents(spark, rows, SCHEMA))
    mixed = mix_documents(
        docs,
        [MixtureLevel("lang"), MixtureLevel("source")],
        total_tokens=10**7,
        max_epochs=2,
    )
    assert mixed.dtypes == docs.dtypes
    assert counted(mixed, "doc_id") == {(1,): 4, (None,): 2, (2,): 2}
    assert counted(
        mix_documents(docs.where("doc_id = 1"), [MixtureLevel("lang")], 1), "doc_id"
    ) == {(1,): 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            make_documents(spark, [], SCHEMA), [MixtureLevel("lang")]
        ).collect()
        == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="Weights"):
        MixtureLevel("lang", {"en": -1})
