"""Test both bin packers against a linear scan, and token matrices with an exact round trip."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import token_matrices
from broadsheet.llm.conflict_packing import Piece, best_fit, pack_without_conflicts
from broadsheet.llm.tokenizer import PATTERN, Tokenizer
from tests.llm.corpora import (
    counted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@pytest.fixture(scope="module")
def plain(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )


EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "'s",
    "'",
    "é",
    "7",
    "<|",
    "|>",
    "word",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_encoding_matches_tiktoken(encode, plain, texts):
    ids, offsets = encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain.encode_ordinary, texts)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 4), st.integers(0, 9))))
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-used, bin_idx)
            for bin_idx, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= 20
            and all(source != item[1] and cluster != item[2] for item in bin_items)
        ]
        used, bin_idx = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_idx == len(bins))
        bins[bin_idx].append((size, source, cluster))
        expected.append((bin_idx, -used))
    pieces = (
        Piece(size, 1 << source, 1 << source, 1 << cluster)
        for size, source, cluster in items
    )
    assert best_fit(pieces, 20) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.integers(0, 99)))
def test_best_fit_decreasing_selects_fullest_row_with_capacity(length, raw_sizes):
    sizes = np.array(raw_sizes, int) % length + 1
    rows, columns = token_matrices.best_fit_decreasing(sizes, length)
    used = Counter()
    for piece_idx in np.argsort(-sizes, kind="stable"):
        max_used = max(
            (n for n in used.values() if n + sizes[piece_idx] <= length), default=0
        )
        assert columns[piece_idx] == used[rows[piece_idx]] == max_used
        used[rows[piece_idx]] += sizes[piece_idx]


def test_packing_is_complete_conflict_free_and_deterministic(spark, scattered):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 260), f"s{n % 3 and rng.randrange(12)}", n % 5 and n % 400)
        for n in range(2000)
    ]
    packed_df, repacked_df = (
        pack_without_conflicts(
            docs_df, 100, rival_sources=[("s1", "s2")], shard_pieces=500
        )
        for docs_df in (
            make_documents(spark, rows, SIZES_SCHEMA),
            make_documents(scattered, rows[::-1], SIZES_SCHEMA),
        )
    )
    assert counted(packed_df) == counted(repacked_df)
    pieces = packed_df.toPandas()
    for doc_id, doc_pieces in pieces.sort_values("doc_offset").groupby("doc_id"):
        assert [*doc_pieces.doc_offset, rows[doc_id][1]] == [
            0,
            *doc_pieces.n_tokens.cumsum(),
        ]
    for _, bin_pieces in pieces.sort_values("bin_offset").groupby("bin_id"):
        assert list(bin_pieces.bin_offset + bin_pieces.n_tokens) == list(
            bin_pieces.n_tokens.cumsum()
        )
        assert bin_pieces.n_tokens.sum() <= 100 and not {"s1", "s2"} <= set(
            bin_pieces.source
        )
        assert bin_pieces.source.is_unique and bin_pieces.cluster_id.is_unique
    assert pieces.doc_id.nunique() == len(rows)
    assert pieces.n_tokens.sum() > 0.95 * 100 * pieces.bin_id.nunique()


def test_packs_all_edge_case_rows(spark):
    rows = [(1, 3, None, 7)] * 3 + [(None, 2, None, None)] * 2
    rows += [(2, None, "a", None), (3, -5, "a", None), (4, 100_000, "a", 8)]
    packed_df = pack_without_conflicts(
        with_conflicting_columns(make_documents(spark, rows, SIZES_SCHEMA)), 10, False
    )
    assert counted(packed_df, "doc_id", "copy", "n_tokens") == Counter(
        [
            (1, 0, 3),
            (1, 1, 3),
            (1, 2, 3),
            (None, 0, 2),
            (None, 1, 2),
            (2, 0, 0),
            (3, 0, 0),
        ]
        + [(4, 0, 10)] * 10_000
    )
    assert len(counted(packed_df, "bin_id")) == 10_003


def test_written_matrices_decode_to_original_documents(
    spark, tokenizer, plain, tmp_path
):
    rows = [(n, generate_text(n, n * 3)) for n in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (None, "<|endoftext|> <| |> 😀"),
        *[(202, "twice")] * 2,
    ]
    rows += [
        (203, generate_text(0, 60_000)),
        (204, "é" * 40_001),
        (205, " " * 100_000 + "x"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    token_matrices.write_token_matrices(
        docs_df, tokenizer, f"{tmp_path}/out", length=128
    )

    layout = json.loads((tmp_path / "out" / token_matrices.LAYOUT_FILE).read_text())
    table = pq.read_table(tmp_path / "out")
    ids, positions = (
        token_matrices.to_matrix(table, column, layout)
        for column in ("input_ids", "position_ids")
    )
    pieces = defaultdict(dict)
    for row_idx, row in enumerate(
        table.drop_columns(["input_ids", "position_ids"]).to_pylist()
    ):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (ids[row_idx, bounds[-1] :] == layout["end_of_text"]).all()
        for doc_id, doc_no, offset, start, end in zip(
            row["doc_ids"],
            row["doc_nos"],
            row["doc_offsets"],
            bounds[:-1],
            bounds[1:],
            strict=True,
        ):
            assert positions[row_idx, start:end].tolist() == list(range(end - start))
            pieces[doc_id, row["matrix_id"], doc_no][offset] = ids[row_idx, start:end]
    decoded = Counter()
    for (doc_id, _, _), parts in pieces.items():
        *tokens, last_token = np.concatenate(
            [parts[offset] for offset in sorted(parts)]
        ).tolist()
        assert last_token == layout["end_of_text"]
        decoded[doc_id, plain.decode(tokens)] += 1
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)
    assert sum(table["n_tokens"].to_pylist()) > 0.98 * ids.size


def test_single_partition_is_split_into_size_limited_matrices(spark, tokenizer, plain):
    docs_df = make_documents(
        spark, [(n, generate_text(n, 50)) for n in range(100)]
    ).coalesce(1)
    packed = token_matrices.pack_token_matrices(
        docs_df, tokenizer, 512, matrix_bytes=4000
    ).toPandas()
    counts = docs_df.select("text", tokenizer.count(docs_df.text)).collect()
    assert all(
        n_tokens == len(plain.encode_ordinary(text)) + 1 for text, n_tokens in counts
    )
    assert packed.n_tokens.sum() == sum(n_tokens for _, n_tokens in counts)
    assert (
        packed.matrix_id.nunique() >= 10
        and not packed.duplicated(["matrix_id", "row"]).any()
    )


def test_empty_input_returns_no_rows(spark, tokenizer, tmp_path):
    assert (
        pack_without_conflicts(make_documents(spark, [], SIZES_SCHEMA)).collect() == []
    )
    written_df = token_matrices.write_token_matrices(
        make_documents(spark, []), tokenizer, f"{tmp_path}/out"
    )
    assert written_df.collect() == []
