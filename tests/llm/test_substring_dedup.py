"""Test chunking against a byte-by-byte reference, and deduplication of injected passages."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.arrays import sizes_to_offsets
from broadsheet.llm.substring_dedup import (
    ChunkingOptions,
    gear_table,
    remove_repeated_passages,
)
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns


def chunk_byte_by_byte(data: bytes, chunking: ChunkingOptions) -> list[bytes]:
    gear, rolling_hash, start, words = gear_table().tolist(), 0, 0, []
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % (1 << 16)
        next_byte = data[end] if end < len(data) else 0
        char_width = (0x20 < next_byte < 0x80) + 2 * (next_byte >= 0xC0)
        char_width += (next_byte >= 0xE0) + (next_byte >= 0xF0)
        should_split = end - start >= 24 and rolling_hash >> 13 < char_width
        if byte <= 0x20 < next_byte or should_split or end == len(data):
            words.append((rolling_hash, end))
            rolling_hash, start = 0, end
    window_size = chunking.max_words
    minima = (
        min(words[i : i + window_size])[1] for i in range(len(words) - window_size + 1)
    )
    boundaries = sorted({0, *minima, len(data)})
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def chunk_texts(
    texts: list[bytes], chunking: ChunkingOptions = ChunkingOptions()
) -> list[bytes]:
    data = b"".join(texts)
    boundaries, _ = chunking.cuts(
        np.frombuffer(data, np.uint8), sizes_to_offsets(list(map(len, texts)))
    )
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=400)
        | st.integers(0, 99).map(lambda n: generate_text(n, n).encode())
    )
)
def test_batch_chunking_matches_per_text_reference(texts):
    chunking = ChunkingOptions(max_words=6)
    assert chunk_texts(texts, chunking) == [
        c for t in texts for c in chunk_byte_by_byte(t, chunking)
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(0, 3000).encode()
    original_chunks = set(chunk_texts([text]))
    for offset in range(0, len(text), 997):
        assert (
            len(
                original_chunks
                - set(chunk_texts([text[:offset] + b"inserted" + text[offset:]]))
            )
            <= 3
        )


def test_removes_long_duplicates_but_keeps_first_occurrence_and_short_lines(scattered):
    short_line = generate_text(1, 12)
    frequent_passage = generate_text(2, 55)
    passages = [
        (frequent_passage, generate_text(3000 + n // 9, 51), "")[n % 3]
        for n in range(270)
    ]
    texts = [
        f"{short_line}\n{generate_text(1000 + n, 30 + n)} {p} {generate_text(2000 + n, 40)}"
        for n, p in enumerate(passages)
    ]
    for row in remove_repeated_passages(
        make_documents(scattered, enumerate(texts))
    ).collect():
        passage = passages[row.doc_id]
        original = texts[row.doc_id].encode()
        assert (row.repeated_bytes > 0) == bool(passage)
        if not passage or passages.index(passage) == row.doc_id:
            assert (row.text, row.removed_spans, row.removed_bytes) == (
                texts[row.doc_id],
                [],
                0,
            )
        else:
            ((start, end),) = row.removed_spans
            assert (
                original[start:end].decode().strip() in texts[passages.index(passage)]
            )
            assert row.text.encode() == original[:start] + original[end:]
            assert row.removed_bytes == end - start > 100


@pytest.mark.parametrize("longest_word", [1, 3, 12, 40])
def test_detects_all_duplicate_passages_regardless_of_word_length(spark, longest_word):
    rng = random.Random(longest_word)

    def generate_words(n: int) -> str:
        sizes = (rng.randint(1, longest_word) for _ in range(n))
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrsé", k=size)) for size in sizes
        )

    passages = [generate_words(51) for _ in range(500)]
    texts = [
        f"{generate_words(n % 13)}\n{p} {generate_words(n % 17)}".strip()
        for n, p in enumerate(passages * 2)
    ]
    for row in remove_repeated_passages(
        make_documents(spark, enumerate(texts))
    ).collect():
        assert row.repeated_bytes > 0
        if row.doc_id < 500:
            assert row.text == texts[row.doc_id]
        else:
            assert passages[row.doc_id - 500] not in row.text


def test_keeps_text_composed_of_short_duplicates(spark):
    phrases = [generate_text(100 + n, 30) for n in range(20)]
    texts = [*phrases, " ".join(phrases)]
    actual = remove_repeated_passages(make_documents(spark, enumerate(texts))).collect()
    assert [(row.text, row.repeated_bytes) for row in sorted(actual)] == [
        (t, 0) for t in texts
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 400_000)
    passage = generate_text(5, 80)
    cjk_text = "".join(chr(0x4E00 + n * n % 9973) for n in range(600))
    rows = [
        *enumerate(
            [
                None,
                "",
                long_text,
                long_text,
                cjk_text,
                f"é{cjk_text}é",
                f"{generate_text(6, 90)} " * 3,
            ]
        )
    ]
    rows += [(9, passage), (9, passage), (None, passage)]
    actual = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    texts = {row.doc_id: row.text for row in actual}
    assert len(actual) == len(rows)
    assert [texts[n] for n in (0, 1, 2, 3, 4, 9, None)] == [
        "",
        "",
        long_text,
        "",
        cjk_text,
        passage,
        "",
    ]
    assert (
        texts[5][0] == texts[5][-1] == "é"
        and len(texts[5]) < 100
        and "\ufffd" not in texts[5]
    )
    assert texts[6].startswith(generate_text(6, 90)) and len(texts[6].split()) < 125


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
