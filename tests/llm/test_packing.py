"""Tests that packing preserves all tokens, respects sequence capacity, and uses a near-optimal number of sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.errors import SettingError
from latewatch.llm import jobs, tokenizing
from latewatch.llm.configuration_lp import solve_knapsack, pack_histogram, solve
from latewatch.llm.packing import assemble_sequences, pack_pieces
from latewatch.llm.tokenizing import CachingEncoder, load_tokenizer, token_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_input_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(jobs.TOKENIZER)


def expected_chunks(tokenizer, rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return chunks


def count_sequences(placements, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_packing_plan_is_optimal_on_sample_corpus(spark, medium_data, tokenizer):
    placements = jobs.packing_plan(spark, medium_data).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input_table(medium_data)]
    assert_same_rows(
        [row[:5] for row in placements], expected_chunks(tokenizer, rows, 4096)
    )
    assert count_sequences(placements, 4096) == -(
        -sum(row.length for row in placements) // 4096
    )


def test_large_scale_query_plans_handle_edge_case_rows_and_length_skew(
    strained, tokenizer
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "the same text") for doc_id in range(600)),
        (700, "a " * 4095),
        (701, "a " * 4096),
    ]
    placements = jobs.plan_packing(
        with_clashing_columns(create_documents_df(strained, rows))
    ).collect()
    assert_same_rows(
        [row[:5] for row in placements], expected_chunks(tokenizer, rows, 4096)
    )
    assert count_sequences(placements, 4096) == -(
        -sum(row.length for row in placements) // 4096
    )


def test_sequences_decode_to_original_documents(spark):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    texts = {doc_id: generate_prose(doc_id, doc_id) for doc_id in range(60)}
    placements_df = pack_pieces(
        token_pieces(create_documents_df(spark, texts), tokenizer, 128, 50256), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(placements_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for row in sorted(placements_df.collect()):
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == texts


def test_empty_input_returns_no_chunks_and_missing_tokenizer_raises(spark, tmp_path):
    assert jobs.plan_packing(create_documents_df(spark, [])).collect() == []
    with pytest.raises(SettingError):
        jobs.plan_packing(create_documents_df(spark, []), str(tmp_path))


def test_per_word_encoding_matches_full_text_encoding_even_when_cache_is_full(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 1000)
    encoder = CachingEncoder(tokenizer, by_word=True)
    rng = np.random.default_rng(0)
    fragments = [
        "a",
        "Σ",
        "'s",
        "7",
        ".",
        "^",
        " ",
        "\n",
        "\u0301",
        "\u00a0",
        "\x1c",
        "İ",
        "<|endoftext|>",
        "\U0001f600",
    ]
    for _ in range(200):
        texts = [
            "".join(rng.choice(fragments, rng.integers(0, 12)))
            for _ in range(rng.integers(1, 4))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**10), max_size=25
    )
)
def test_every_item_is_packed_once(histogram):
    bins = pack_histogram(histogram, 100, n_classes=16, max_steps=100)
    packed_counts = Counter()
    for lengths, n_bins in bins.items():
        assert 0 < sum(lengths) <= 100 and n_bins > 0
        for length in lengths:
            packed_counts[length] += n_bins
    assert packed_counts == histogram


def test_configuration_lp_beats_best_fit_decreasing_worst_case():
    # On this input, best-fit decreasing uses 11/9 times the optimal number of bins.
    histogram = {2088: 6 * 10**8, 1104: 6 * 10**8, 1064: 6 * 10**8, 944: 12 * 10**8}
    assert sum(pack_histogram(histogram, 4096).values()) <= 9.05 * 10**8


def test_fractional_solution_covers_demand_and_is_near_optimal():
    # The optimum is 90 bins: 40 holding (7, 3) and 50 holding (5, 5).
    solution = solve(
        np.array([3, 5, 7]), np.array([40.0, 100.0, 40.0]), 10, 3000, 0.005
    )
    for size, demand in ((3, 40), (5, 100), (7, 40)):
        assert (
            sum(lengths.count(size) * n_bins for lengths, n_bins in solution.items())
            >= demand - 1e-6
        )
    assert sum(solution.values()) <= 90 * 1.02


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 7, 8, 13])
    for prices in np.random.default_rng(0).random((30, 4)) * sizes:
        item_counts = solve_knapsack(sizes, prices, 29)
        best_value = max(
            prices @ candidate
            for candidate in product(*(range(29 // size + 1) for size in sizes))
            if sizes @ candidate <= 29
        )
        assert sizes @ item_counts <= 29 and prices @ item_counts == pytest.approx(
            best_value
        )


def test_packs_large_dense_histogram_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 300_000).astype(int) % 4096 + 1
    n_bins = sum(pack_histogram(Counter(lengths.tolist()), 4096).values())
    assert n_bins <= 1.0002 * lengths.sum() / 4096
