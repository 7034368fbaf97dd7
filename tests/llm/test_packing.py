"""Tests for best-fit sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    sample,
    get_token_ids,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.packing import assemble_sequences, best_fit, tokenize_and_split, pack
from tillworks.llm.tokens import resolve_tokenizer_path


def compute_expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array([*get_token_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def create_lengths_df(spark, lengths):
    return create_df(spark, "item long, length long", enumerate(lengths))


def test_best_fit_selects_fullest_bin_that_fits():
    lengths = random.Random(1).choices(range(1, 41), k=500)
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 40)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(n for n in bin_loads.values() if n + length <= 40)
        )
        bin_loads[bin_id] += length


def test_sample_pieces_match_reference_and_pack_efficiently(spark):
    packed_rows = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    expected = compute_expected_pieces(sample(spark), 2048)
    assert_rows_equal(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= 1.02 * sum(row.length for row in packed_rows) / 2048 + 1
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = make_edge_case_rows()
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        256,
        0,
    )
    packed_df = pack(pieces_df, 256, group_size=40, fan_in=4).cache()
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), compute_expected_pieces(rows, 256)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(packed_df.collect(), 256) == len(sequences)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_merges_underfilled_bins_across_groups(spark):
    lengths = random.Random(2).choices(range(1, 20), k=1_000)
    packed_rows = pack(
        create_lengths_df(spark, lengths), 1_000, group_size=16, fan_in=4
    ).collect()
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    # Without merging, each of the 63 groups would need a sequence of its own.
    assert count_sequences(packed_rows, 1_000) <= 17


def test_equal_length_items_over_half_capacity_get_separate_sequences(spark):
    packed_rows = pack(
        create_lengths_df(spark, [6] * 300), 10, group_size=50, fan_in=8
    ).collect()
    assert count_sequences(packed_rows, 10) == len(packed_rows) == 300


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(create_lengths_df(spark, [5, length]), 10)
