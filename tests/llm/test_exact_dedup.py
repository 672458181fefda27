"""Test exact deduplication against hard-coded results and an in-memory reference."""

from collections import Counter
from hashlib import sha256

from broadsheet.llm.exact_dedup import (
    ascii_lowered,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import counted, make_documents, with_conflicting_columns

LONG_TEXT = "word " * 600_000
EDGE_CASE_ROWS = [
    *enumerate(
        [
            "Été",
            "éTé",
            "ÉTé",
            None,
            "",
            " ",
            LONG_TEXT + "a",
            LONG_TEXT + "A",
            LONG_TEXT + "b",
        ]
    ),
    *[
        (20, "twice"),
        (20, "twice"),
        (20, "TWICE"),
        (20, "other"),
        (None, "other"),
        (None, "alone"),
    ],
]


def test_handles_edge_case_rows(scattered):
    actual = find_exact_duplicates(
        with_conflicting_columns(make_documents(scattered, EDGE_CASE_ROWS)),
        ascii_lowered,
        True,
    )
    assert counted(actual, "doc_id", "keep_id", "group_size", "kept") == Counter(
        [
            (0, 2, 2, False),
            (1, 1, 1, True),
            (2, 2, 2, True),
            (3, 4, 2, False),
            (4, 4, 2, True),
        ]
        + [(5, 5, 1, True), (6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)]
        + [(20, 20, 3, True)] * 3
        + [(20, 20, 2, True), (None, 20, 2, False), (None, None, 1, True)]
    )
    assert (
        actual.filter("doc_id = 2").first().text_sha256
        == sha256("Été".encode()).hexdigest()
    )


def test_keeps_one_complete_row_per_group(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs, ascii_lowered)
    assert deduped_df.dtypes == docs.dtypes and counted(deduped_df) <= counted(docs)
    assert counted(deduped_df, "doc_id") == Counter(
        (n,) for n in (0, 1, 3, 5, 6, 8, 20, 20, None)
    )


def test_merges_groups_across_range_partitions(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "24")
    prefix = "All of these texts open with the same long line. "
    texts = [
        prefix + ("hot", f"{n % 40}", f"{n}")[n % 3] if n % 7 else ""
        for n in range(3000)
    ]
    sizes = Counter(texts)
    actual = find_exact_duplicates(make_documents(scattered, enumerate(texts)))
    expected = Counter(
        (n, texts.index(text), sizes[text]) for n, text in enumerate(texts)
    )
    assert counted(actual, "doc_id", "keep_id", "group_size") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
