"""Tests for splitting documents into pieces and packing them into token sequences."""

import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    sum_of_squares_packing,
)
from riskloom.llm.tokens import build_text_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_checksum,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
)


def reference_bin_gaps(lengths: list[int], capacity: int, free_bins: int) -> list[int]:
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            [*gaps[:i], *gaps[i + 1 :], gap - length]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if not candidates or len(gaps) < free_bins:
            candidates.append([*gaps, capacity - length])
        gaps = min(
            candidates, key=lambda candidate: (sum_of_squares(candidate), candidate[-1])
        )
    return sorted(gaps)


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(0, 60))
def test_each_placement_minimises_sum_of_squares(lengths, free_bins):
    bins, _ = sum_of_squares_packing(np.array(lengths, int), 12, free_bins)
    assert sorted(12 - np.bincount(bins, lengths)) == reference_bin_gaps(
        lengths, 12, free_bins
    )


def test_packs_all_pieces_contiguously_with_near_optimal_sequence_count(
    spark, sample_folder, sample_documents
):
    packed_rows = (
        queries.packed_pieces(spark, sample_folder).orderBy("offset").collect()
    )
    expected = []
    for document in sample_documents:
        token_ids = reference_token_ids(document.text, 0)
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    document.doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    token_checksum(piece_tokens),
                )
            )
    assert sorted(row[:5] for row in packed_rows) == expected

    seq_lengths = defaultdict(int)
    for row in packed_rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 2048 and len(seq_lengths) <= 1.005 * math.ceil(
        sum(seq_lengths.values()) / 2048
    )


def test_edge_case_rows_round_trip_through_sharded_packing(spark):
    pieces_df = split_into_pieces(
        make_edge_case_documents(spark),
        build_text_encoder(spark, resolve_tokenizer_path(queries.TOKENIZER), 0),
        512,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 512, shard_pieces=40)
    ).collect():
        assert len(sequence.token_ids) <= 512
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        ):
            actual[doc_id, *sequence.token_ids[start:end]] += 1

    encoded = [
        (doc_id, reference_token_ids(text, 0)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, *ids[i : i + 512])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 512)
    )


def test_empty_input_produces_no_sequences(spark):
    assert queries.build_packing_plan(make_documents(spark, [])).isEmpty()
