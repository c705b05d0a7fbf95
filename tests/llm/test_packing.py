from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cyclefloor.llm.configuration_lp import knapsack, plan_sequences, solve_relaxation
from cyclefloor.llm.packing import assemble_sequences, pack_pieces
from cyclefloor.llm.tokenizing import tokenize_pieces, tokenizer_path
from tests.llm.support import (
    make_df,
    kept_clashing_columns,
    prose,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
TEXTS = [
    None,
    "",
    " \t\n",
    "It's  DON'T we'll, 'tis. 12.5%!! end.\r\n",
    "ΟΔΟΣ. İstanbul é ́x 語 😀 a b c \x1c\x85",
    "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|>",
    "twice",
    "twice",
    prose(1, 90_000),
]


def make_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20) | st.integers(1, 10**11)))
def test_plan_places_every_piece_once_within_capacity(counts):
    placed_counts = Counter()
    for configuration, copies in plan_sequences(make_histogram(counts, 30)).items():
        assert sum(configuration) <= 30 and copies > 0
        for length in configuration:
            placed_counts[length] += copies
    assert placed_counts == counts


def test_knapsack_allows_repeated_lengths_and_unused_capacity():
    assert knapsack(np.array([0, 0, 3, 5, 0, 0, 0, 0.0])).tolist() == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]


def test_lp_beats_best_fit_decreasing_on_its_worst_case():
    # Best fit decreasing needs 11,000 sequences here, and the optimum is 9,000.
    histogram = make_histogram({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert sum(solve_relaxation(histogram).values()) == pytest.approx(9_000, rel=0.01)
    assert sum(plan_sequences(histogram).values()) == pytest.approx(9_000, rel=0.01)


@pytest.mark.parametrize("n_pieces", [300, 1_000_000])
def test_packing_is_near_optimal_for_realistic_document_lengths(n_pieces):
    lengths = np.random.default_rng(0).lognormal(5, 1, n_pieces).astype(int) % 1024 + 1
    n_sequences = sum(plan_sequences(np.bincount(lengths, minlength=1025)).values())
    assert n_sequences <= 1.001 * lengths.sum() / 1024 + 2


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_round_trip_through_packed_sequences(spark, file_name, by_word):
    path = tokenizer_path(file_name)
    docs = with_conflicting_columns(make_df(spark, enumerate(TEXTS)))
    pieces = tokenize_pieces(docs, path, end_id=1, max_length=500, by_word=by_word)
    packed_df = pack_pieces(pieces, 500)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = [[] for _ in TEXTS]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        assert len(ids) <= 500 and row.offset in sequences[row.sequence_id].offsets
        assert row.start == len(restored_ids[row.doc_id]) == 500 * row.piece
        restored_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(path)
    for ids, text in zip(restored_ids, TEXTS, strict=True):
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_with_null_or_duplicate_keys_get_distinct_positions(spark):
    df = make_df(
        spark, [(None, 0, 5)] * 2 + [(1, 0, 5)] * 98, "doc_id long, piece int, n int"
    )
    packed_rows = pack_pieces(
        with_conflicting_columns(df), 10, length_col="n"
    ).collect()
    positions = sorted((row.sequence_id, row.offset) for row in packed_rows)
    assert positions == [
        (sequence_id, offset) for sequence_id in range(50) for offset in (0, 5)
    ]
    assert all(map(kept_clashing_columns, packed_rows))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_input_returns_no_sequences(spark):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_pieces(
        make_df(spark, []), path, end_id=1, max_length=8, by_word=True
    )
    assert assemble_sequences(pack_pieces(pieces, 8)).collect() == []
